"""Byte-pair encoding by tree concatenation, and decoding.

Pre-tokens are encoded one by one. A long stretch without a break is cut into
halves, these again, and the leaves are encoded side by side. Two halves are
joined by encoding a window around the cut, which grows until it has a token
in common with either half. That makes the join exact: a token sequence is
what the merges give when each pair of neighbours is, and every pair then lies
within one of the three correct sequences.
"""

from __future__ import annotations

import os
from itertools import accumulate, chain
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seqwatch.llm.pretokens import WITHOUT_SPACE, is_plain
from seqwatch.llm.scan import scan_texts
from seqwatch.sources.tables import read_table

ENCODED = "doc_id bigint, n_tokens bigint, ids array<int>"
#: Characters in a leaf of the tree, and to either side of a cut at first.
LEAF, REACH = 512, 32
#: Encoded pre-tokens that a task keeps before it starts afresh.
KEPT = 300_000

Tokens = list[tuple[int, int]]  # id, characters


class Codec(dict):
    """Ids of pre-tokens, and of whole texts, under a tokenizer that drops white space."""

    def __init__(self, model: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.plain_decoder = self.tokenizer.decoder is None

    def __missing__(self, piece: str) -> list[int]:
        if len(self) >= KEPT:
            self.clear()
        if len(piece) > LEAF:
            return [i for i, _ in self.tree(piece)]
        self[piece] = ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return ids

    def encode(self, text: str) -> list[int]:
        if is_plain(text, self.special):
            return list(chain.from_iterable(map(self.__getitem__, WITHOUT_SPACE.findall(text.lower()))))
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def decode(self, ids: list[int]) -> str:
        if self.plain_decoder:
            return " ".join(map(self.names.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)

    def _encode_all(self, pieces: list[str]) -> list[Tokens]:
        found = []
        for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False):
            # A character of several bytes can be split over tokens; it counts where it ends.
            ends = [b for _, b in e.offsets]
            starts = [a for a, _ in e.offsets]
            ends = [b if k + 1 == len(ends) or starts[k + 1] >= b else starts[k + 1] for k, b in enumerate(ends)]
            found.append([(i, b - a) for i, a, b in zip(e.ids, [0, *ends], ends, strict=False)])
        return found

    def tree(self, piece: str) -> Tokens:
        """Encode one pre-token: its leaves together, then join by join up the tree."""
        size = -(-len(piece) // (1 << (-(-len(piece) // LEAF) - 1).bit_length()))
        texts = [piece[i : i + size] for i in range(0, len(piece), size)]
        parts = self._encode_all(texts)
        while len(parts) > 1:
            pairs = range(0, len(parts) - 1, 2)
            parts = [self._join(texts[i], parts[i], texts[i + 1], parts[i + 1]) for i in pairs] + parts[len(pairs) * 2 :]
            texts = [texts[i] + texts[i + 1] for i in pairs] + texts[len(pairs) * 2 :]
        return parts[0]

    def _join(self, left: str, a: Tokens, right: str, b: Tokens) -> Tokens:
        reach = REACH
        while reach < max(len(left), len(right)):
            first = max(0, len(left) - reach)
            [window] = self._encode_all([left[first:] + right[:reach]])
            # Tokens by where they stand; the last of each sequence carries the mark of a word's end.
            inner = {(at, t): k for k, (at, t) in enumerate(_placed(window[:-1], first))}
            before = [(k, inner[x]) for k, x in enumerate(_placed(a[:-1], 0)) if x in inner and x[0] < len(left)]
            whole = reach >= len(right)
            edge = {x: k for k, x in enumerate(_placed(window if whole else window[:-1], first))}
            after = [(edge[x], k) for k, x in enumerate(_placed(b, len(left))) if x in edge]
            if before and after and before[0][1] < after[-1][0]:
                return a[: before[0][0]] + window[before[0][1] : after[-1][0]] + b[after[-1][1] :]
            reach *= 2
        return self._encode_all([left + right])[0]


def _placed(tokens: Tokens, first: int) -> list[tuple[int, tuple[int, int]]]:
    return list(zip(accumulate((n for _, n in tokens), initial=first), tokens, strict=False))


def _encoded(docs: DataFrame, tokenizer_file: str, decode: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def start():
        codec = Codec(shared.value)

        def encode(keys, texts):
            ids = [codec.encode(raw.decode()) for raw in texts]
            found = {"doc_id": keys, "n_tokens": list(map(len, ids)), "ids": ids}
            return found | {"decoded": list(map(codec.decode, ids))} if decode else found

        return encode

    return scan_texts(docs, start, f"{ENCODED}, decoded string" if decode else ENCODED)


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of each text, and their number.

    Null and empty texts have no tokens; repeated rows are each encoded.
    """
    return _encoded(docs, tokenizer_file, decode=False)


def encode_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """As ``encode``, with the text that the ids decode to."""
    return _encoded(docs, tokenizer_file, decode=True)


def digests(encoded: DataFrame) -> DataFrame:
    """SHA-256 of the token ids, in decimal with a space between, and of the decoded text."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Encode and decode every document with the 49k word vocabulary in TOKENIZER_DIR, as digests."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return digests(encode_decode(read_table(spark, base, "documents"), vocabulary))
