"""Group the spelling variants of words, such as misspellings, under their commonest form.

Two words are near when one inserted, deleted or replaced character tells them
apart. Near words share their first or their last half, so words are dealt out
by either half and compared within a deal only. There every pair of position
and letter has a bitset of the words that hold the letter there. A word is
compared with all others at once by going through its letters: one set keeps
the words without an error so far, and three keep those with one error, whose
letters since then stand at the same position, one further or one before.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqwatch.llm.scan import scan_texts
from seqwatch.storage import materialize

#: Runs of letters, up to ÿ.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Shortest word, in characters, and fewest occurrences.
SHORTEST, FEWEST = 6, 5
#: A form is at least so many times as common as its variant.
COMMONER = 5
#: About so many words are compared in one group.
DEAL = 1 << 14
#: Words whose sets are updated together.
BLOCK = 512


def count_words(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """Words of the texts (``word``), with A-Z in lower case, and how often they occur (``n``).

    Null and empty texts have no words; repeated rows each count. A run of
    letters is one word however long it is.
    """

    def start():
        def count(_, texts):
            # Lower-casing bytes changes A-Z only.
            found = Counter()
            for text in texts:
                found.update(LETTERS.findall(text.lower().decode()))
            words = [w for w in found if len(w) >= shortest]
            return {"word": words, "n": [found[w] for w in words]}

        return count

    counts = scan_texts(docs.withColumn("key", F.lit(0)), start, "word string, n bigint", key="key")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _bits(letters: np.ndarray, alphabet: int) -> np.ndarray:
    """For each position and letter the words that hold it, as bits: positions x letters x words / 64."""
    n, width = letters.shape
    sets = np.zeros((width, alphabet, -(-n // 64) * 8), np.uint8)
    for at in range(width):
        held = np.zeros((alphabet, n), bool)
        held[letters[:, at], np.arange(n)] = True
        sets[at, :, : -(-n // 8)] = np.packbits(held, axis=1, bitorder="little")
    return sets.view(np.uint64)


def one_error(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of words, by index and in both directions, that one error tells apart; ``words`` are distinct."""
    width = max(map(len, words)) + 1
    # Shorter words end in blanks: an inserted last letter then replaces a blank.
    letters = np.array(words, f"<U{width + 1}").view(np.uint32).reshape(len(words), width + 1)
    alphabet, letters = np.unique(np.append(letters, 0), return_inverse=True)
    letters = letters[:-1].reshape(len(words), width + 1)
    sets = _bits(letters, len(alphabet))
    found = []
    for first in range(0, len(words), BLOCK):
        block = letters[first : first + BLOCK]
        exact = np.full((len(block), sets.shape[2]), ~np.uint64(0))
        replaced, ahead, behind = np.zeros_like(exact), exact.copy(), np.zeros_like(exact)
        for at in range(width):
            here = sets[at][block[:, at]]
            replaced = replaced & here | exact & ~here
            behind = (behind & sets[at - 1][block[:, at]] if at else behind) | exact
            exact = exact & here
            ahead = ahead & sets[at + 1][block[:, at]] | exact
        near = ((replaced | ahead | behind) & ~exact).view(np.uint8)
        row, byte = np.nonzero(near)
        bit = np.unpackbits(near[row, byte][:, None], axis=1, bitorder="little")
        which, at = np.nonzero(bit)
        other = byte[which] * 8 + at
        real = other < len(words)
        found.append((row[which][real] + first, other[real]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _near_in_deal(rows: pd.DataFrame) -> pd.DataFrame:
    """Near pairs of one deal, each given out by one deal only."""
    found = [pd.DataFrame({"word": [], "near": [], "near_n": []}).astype({"word": str, "near": str, "near_n": "int64"})]
    for (length, end), same in rows.groupby(["length", "end"], sort=False):
        if len(same) < 2:
            continue
        words = same["word"].to_numpy()
        distinct, index = np.unique(words.astype(str), return_inverse=True)
        if len(distinct) < len(words):  # a word can't be in a deal twice
            raise ValueError("repeated words")
        order = np.argsort(index)
        a, b = one_error(distinct.tolist())
        a, b = order[a], order[b]
        half, sizes, part = length // 2, same["size"].to_numpy(), same["part"].to_numpy()
        keep = np.minimum(sizes[a], sizes[b]) == length
        if same["low"].iloc[0] != same["high"].iloc[0]:
            keep &= part[a] != part[b]
        a, b = a[keep], b[keep]
        heads = np.array([w[:half] for w in words], object)
        tails = np.array([w[-half:] for w in words], object)
        keep = heads[a] == heads[b] if end == 0 else (heads[a] != heads[b]) & (tails[a] == tails[b])
        a, b = a[keep], b[keep]
        found.append(pd.DataFrame({"word": words[a], "near": words[b], "near_n": same["n"].to_numpy()[b]}))
    return pd.concat(found)


def near_words(words: DataFrame, deal: int = DEAL) -> DataFrame:
    """Each pair of distinct words that one error tells apart, in both directions: ``word``, ``near``, ``near_n``.

    ``words`` has each ``word`` once, with ``n``. Words need two characters.
    Halves that more than ``deal`` words share are dealt out in parts, and all
    pairs of parts are compared, so no group holds more than about that many.
    """
    # A pair's shorter word is as long as this one or one letter less; half of that length is shared.
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    halves = words.select("word", "n", F.length("word").alias("size"), lengths).where("length > 1")
    halves = halves.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("end"))
    half = F.floor(F.col("length") / 2).cast("int")
    text = F.when(F.col("end") == 0, F.substring("word", F.lit(1), half)).otherwise(F.substring("word", -half, half))
    keyed = materialize(halves.withColumn("key", F.xxhash64("length", "end", text)))
    groups = 1 + keyed.count() // deal
    large = keyed.groupBy("key").agg(F.count("*").alias("held")).where(F.col("held") > deal)
    parts = F.coalesce(F.ceil(F.col("held") * 2 / deal), F.lit(1)).cast("int")
    dealt = keyed.join(large, "key", "left").select("*", parts.alias("parts"))
    dealt = dealt.withColumn("part", F.expr("cast(pmod(xxhash64(word), parts) as int)"))
    dealt = dealt.withColumn("group", F.when(F.col("parts") > 1, F.col("key")).otherwise(F.pmod("key", F.lit(groups))))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    dealt = dealt.select("*", other).select(
        "*", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), (F.col("parts") > 1).alias("split")
    )
    columns = ("word", "n", "size", "length", "end", "part", "low", "high")
    return dealt.groupBy("split", "group", "low", "high").applyInPandas(
        lambda rows: _near_in_deal(rows[list(columns)]), "word string, near string, near_n bigint"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to. Each round doubles the steps taken; a step makes words commoner."""
    links = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(links.join(onward, "root", "left"))
        links = joined.select("word", F.coalesce("next", "root").alias("root"))
        if not joined.where("next is not null").take(1):
            return links


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST, commoner: int = COMMONER) -> DataFrame:
    """Every word of the texts, its form and the root that forms lead to.

    A word's ``form`` is its commonest near word (of equals the first in
    code-point order), if that is at least ``commoner`` times as common, else
    null. ``n_near`` counts near words. A word without a form is its own
    ``root``. Texts without such words, and empty tables, give no rows.
    """
    words = materialize(count_words(docs, shortest, fewest))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.less") >= commoner * F.col("n")
    known = materialize(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"),
        )
    )
    return known.join(_roots(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
