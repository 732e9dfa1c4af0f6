"""Find licence notices by the places of their rarest words.

A text is looked up by the rarest words that it shares with a notice. Each of
their places in the text, less their places in the notice, says where the
notice would begin. It is laid over the text there, and the words that agree
by relative place are weighed by their rarity. A notice counts when most of
its weight is there and its key phrase stands word for word, so a few changed,
missing or added words don't hide it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqwatch.llm.license_texts import NOTICES
from seqwatch.sources.tables import read_table

SIGNS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that give a label wherever they stand.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
#: Share of a notice's weight that must be found.
ENOUGH = 0.7
#: Words of a notice by which a text is looked up: the rarest that it has.
LOOKUPS = 6
#: A word may be displaced by one place for every so many words of the notice.
DRIFT = 12


def _words(docs: DataFrame) -> DataFrame:
    text = F.lower(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", F.array_remove(F.split(text, SIGNS), "").alias("words"))


def notice_words(notice: str) -> list[str]:
    """Words of a notice, by the rule for texts."""
    return [w for w in re.split(SIGNS, notice.lower()) if w]


def rarity(texts: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Inverse document frequency of the notices' words, over all texts; smoothed, so that it holds for few texts too."""
    present = F.array_intersect(F.col("words"), _array(vocabulary))
    rows = texts.select(F.explode(F.concat(F.array(F.lit("")), present)).alias("word")).groupBy("word").count()
    counts = dict(map(tuple, rows.collect()))  # at most a row for each word of the notices
    return {w: math.log1p((counts.get("", 0) + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}


def _array(values: Sequence[object]) -> Column:
    return F.array(*map(F.lit, values))


def _at(word: str) -> Column:
    """Places of a word in ``words``."""
    places = F.filter(F.transform("words", lambda w, i: F.when(w == word, i)), lambda i: i.isNotNull())
    return F.when(F.array_contains("words", word), places).otherwise(F.array().cast("array<int>"))


def _literal(phrase: str) -> Column:
    return F.array(*map(F.lit, phrase.split()))


def _starts(phrase: str) -> Column:
    """Places where a phrase that ends with "license" begins, from the places of that word in ``ends``."""
    n = len(phrase.split())
    there = lambda i: F.slice("words", F.greatest(i, F.lit(0)) + 1, n) == _literal(phrase)
    return F.filter(F.transform("ends", lambda i: i - (n - 1)), lambda i: (i >= 0) & there(i))


def _agreement(wording: list[str], key: list[str], weight: dict[str, float]) -> Column:
    """The largest share of a notice's weight found at one place of the text, 0 without the key phrase.

    ``shared`` holds the text's licence words, rarest first.
    """
    total, drift = sum(map(weight.get, wording)), len(wording) // DRIFT
    offset = next(i for i in range(len(wording)) if wording[i : i + len(key)] == key)
    rare = F.slice(F.array_intersect("shared", _array(wording)), 1, LOOKUPS)
    places = {w: [i for i, x in enumerate(wording) if x == w] for w in wording}
    postings = F.create_map(*(x for w, at in places.items() for x in (F.lit(w), _array(at))))

    def begins(word: Column, i: Column) -> Column:
        return F.transform(F.element_at(postings, word), lambda place: i - place)

    def near(place: Column, size: int = 1) -> Column:
        """The text's words around a place, as many on each side as words may be displaced."""
        first = place - drift
        missing = F.least(F.greatest(-first, F.lit(0)), F.lit(2 * drift + size))
        return F.slice("words", F.greatest(first, F.lit(0)) + 1, 2 * drift + size - missing)

    def share(begin: Column) -> Column:
        found = F.transform(
            F.arrays_zip(_array(wording).alias("word"), _array([weight[w] / total for w in wording]).alias("weight")),
            lambda x, i: F.when(F.array_contains(near(begin + i), x["word"]), x["weight"]).otherwise(0.0),
        )
        around = F.concat(F.lit(" "), F.array_join(near(begin + offset, len(key)), " "), F.lit(" "))
        there = F.contains(around, F.lit(f" {' '.join(key)} "))
        return F.when(there, F.aggregate(found, F.lit(0.0), lambda a, x: a + x)).otherwise(0.0)

    looked_up = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda x: F.array_contains(rare, x["w"]))
    starts = F.array_distinct(F.flatten(F.transform(looked_up, lambda x: begins(x["w"], x["i"]))))
    possible = F.size(F.array_except(_array(key), F.col("shared"))) == 0
    return F.when(possible, F.coalesce(F.array_max(F.transform(starts, share)), F.lit(0.0))).otherwise(0.0)


def _labels(pairs: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*(F.when(found, F.lit(label)) for label, found in pairs)))


def license_notices(docs: DataFrame, notices: Sequence[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """Licence labels of each text, with the places of plain licence phrases.

    ``notices`` are labels, key phrases and wordings, each phrase being a part
    of its wording. ``score`` is the best agreement with a notice, 1 where a
    plain phrase stands. Null and empty texts have no words and no labels;
    repeated rows are each searched; texts of any length are searched whole;
    notices that agree equally well all give their labels.
    """
    texts = _words(docs)
    wordings = [(label, notice_words(text), notice_words(key)) for label, key, text in notices]
    weight = rarity(texts, sorted({w for _, wording, _ in wordings for w in wording}))
    rarest = sorted(weight, key=lambda w: (-weight[w], w))
    texts = texts.withColumns({"ends": _at("license"), "shared": F.array_intersect(_array(rarest), "words")})
    texts = texts.withColumns(
        {f"at_{label}": _starts(phrase) for label, phrase in PHRASES.items()}
        | {f"like_{k}": _agreement(wording, key, weight) for k, (_, wording, key) in enumerate(wordings)}
    )
    base = [(label, F.size(f"at_{label}") > 0) for label in PHRASES]
    like = [(label, F.col(f"like_{k}") >= ENOUGH) for k, (label, _, _) in enumerate(wordings)]
    every = F.concat(*(F.col(f"at_{label}") for label in PHRASES))
    best = F.round(F.greatest(*(F.col(f"like_{k}") for k in range(len(wordings)))), 6)
    return texts.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.size(every).cast("long").alias("n_base"),
        F.array_min(every).cast("long").alias("first_word"),
        F.array_max(every).cast("long").alias("last_word"),
        F.array_join(F.sort_array(_labels(base)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_distinct(_labels(base + like))), ",").alias("labels"),
        F.when(F.size(every) > 0, 1.0).otherwise(F.least(best, F.lit(1.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence labels of every document."""
    return license_notices(read_table(spark, base, "documents"))
