"""Split texts into the pieces that byte-pair merges never cross.

The patterns below name letters and digits one by one, for texts made of the
characters of ``PLAIN`` only; there they split as the tokenizers library
does. Texts with other characters, and texts that spell a special token, go
to the library whole.
"""

from __future__ import annotations

import re

_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿŒœ"
_DIGITS = "0-9²³¹¼-¾"
#: Latin-1 without the four separator controls, which Python alone takes as white space, and the French ligature.
PLAIN = re.compile(r"[\x00-\x1b\x20-\xffŒœ]*")

_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
#: A word, number or run of signs with the space before it, or white space.
WITH_SPACE = re.compile(
    rf"{_ENDINGS}| ?[{_LETTERS}]+| ?[{_DIGITS}]+| ?[^\s{_LETTERS}{_DIGITS}]+|\s+(?!\S)|\s+"
)
#: A word, single digit or run of signs; white space is dropped.
WITHOUT_SPACE = re.compile(rf"{_ENDINGS}|[{_LETTERS}]+|[{_DIGITS}]|[^\s{_LETTERS}{_DIGITS}]+")


def is_plain(text: str, special: list[str]) -> bool:
    """Whether the patterns above hold for a text."""
    return PLAIN.fullmatch(text) is not None and not any(s in text for s in special)
