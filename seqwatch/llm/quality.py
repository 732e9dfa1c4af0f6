"""Quality rules whose cutoffs come with a guarantee.

Fixed rules refuse texts that are very short or mostly repetition. Further
measures get a cutoff for each language from labelled documents: a cutoff may
be used only if an exact binomial test shows that it refuses few good
documents. Cutoffs of one measure are tested from the loosest down, so they
need no correction among each other; languages and measures share the error
probability equally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqwatch.llm.rows import row_key, without_rows
from seqwatch.sources.tables import read_table
from seqwatch.storage import materialize

SPACE = r"[ \t-\r]+"
WINDOW = 8
#: Share of good documents that all measures together may refuse in a language, and the probability that they refuse more.
RISK, ERROR = 0.01, 0.05
#: A cutoff must catch so many bad documents for each good one.
WORTH = 20
MEASURES = ("symbols", "duplicate_lines", "repeated_words", "capitals")


def _repeated_words(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in windows of ``words`` that occur twice or more in the text."""
    last = F.size("words") - WINDOW
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    texts = texts.withColumn("starts", starts).withColumn(
        "windows", F.transform("starts", lambda i: F.xxhash64(F.slice("words", i + 1, WINDOW)))
    )
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    texts = texts.withColumn(
        "placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)
    )
    # Equal windows are neighbours now.
    twice = F.zip_with(
        "placed",
        F.slice("placed", 2, F.greatest(F.size("placed"), F.lit(1))),
        lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)).otherwise(F.array().cast("array<int>")),
    )
    covered = F.aggregate(
        F.sort_array(F.array_distinct(F.flatten(twice))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a.n + WINDOW - F.greatest(a.end - i, F.lit(0))).alias("n"), (i + WINDOW).alias("end")),
        lambda a: a.n,
    )
    return texts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts", "windows", "placed")


def measure(docs: DataFrame) -> DataFrame:
    """Counts over each text, and the measures in whole percent."""
    text = F.coalesce("text", F.lit(""))
    stratum = (F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")).alias("stratum")
    texts = docs.select("doc_id", row_key(docs).alias("row_key"), stratum, text.alias("text"))
    texts = texts.withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    texts = texts.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")))
    texts = _repeated_words(texts).select(
        "doc_id",
        "row_key",
        "stratum",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("lines").alias("n_lines"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"),
    )
    shares = {"symbols": ("n_symbols", "word_chars"), "duplicate_lines": ("n_dup_lines", "n_lines")}
    shares |= {"repeated_words": ("n_repeat_words", "n_words"), "capitals": ("n_capitals", "word_chars")}
    return texts.withColumns(
        {
            "base_failed": (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30),
            **{k: F.floor(F.try_divide(F.col(a) * 100, F.col(b))) for k, (a, b) in shares.items()},
        }
    )


def _at_most(k: Column, n: Column, p: Column) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials of probability ``p``; null if ``k`` isn't below the mean."""
    odds = F.log(p) - F.log1p(-p)
    step = lambda a, i: F.struct(
        (a.sum + F.exp(a.log)).alias("sum"), (a.log + F.log((n - i) / (i + 1.0)) + odds).alias("log")
    )
    start = F.struct(F.lit(0.0).alias("sum"), (n * F.log1p(-p)).alias("log"))
    return F.when(k < n * p, F.aggregate(F.sequence(F.lit(0).cast("long"), k), start, step, lambda a: a.sum))


def cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """For each stratum, the percentages from which on each measure refuses a document.

    Labelled documents that the fixed rules refuse don't count. A measure
    without a proven cutoff, as in small strata, refuses nothing.
    """
    labelled = measured.where("not base_failed").join(
        labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id"
    )
    pairs = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES)))
    counts = (
        labelled.select("stratum", "quality", pairs.alias("x"))
        .where("x.value is not null")
        .groupBy("stratum", "x.measure", "x.value")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    )
    whole = Window.partitionBy("stratum", "measure")
    above = whole.orderBy(F.desc("value"))
    tests = counts.select("stratum").distinct().agg((F.count("*") * len(MEASURES)).alias("tests"))
    tested = (
        counts.select(
            "stratum", "measure", "value", F.sum("good").over(whole).alias("n"),
            F.sum("good").over(above).alias("k"), F.sum("bad").over(above).alias("caught"),
        )
        .where("value > 0")
        .join(F.broadcast(tests))
        .where(_at_most(F.col("k"), F.col("n"), F.lit(risk / len(MEASURES))) <= F.lit(error) / F.col("tests"))
        .withColumn("gain", F.col("caught") - F.col("k") * WORTH)
        .where("gain > 0")
    )
    best = tested.groupBy("stratum", "measure").agg(F.max_by("value", F.struct("gain", "value")).alias("cutoff"))
    return best.groupBy("stratum").agg(
        *(F.max(F.when(F.col("measure") == m, F.col("cutoff"))).alias(f"{m}_from") for m in MEASURES)
    )


def _verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Everything measured about each document, and ``kept``."""
    measured = materialize(measure(docs))
    refused = [F.coalesce(F.col(m) >= F.col(f"{m}_from"), F.lit(False)) for m in MEASURES]
    kept = ~F.col("base_failed")
    for r in refused:
        kept = kept & ~r
    return measured.join(cutoffs(measured, labels), "stratum", "left").withColumn("kept", kept)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures of each document and whether it is kept.

    A word is a run without ASCII white space. Documents with fewer than 20
    words, or with over 30 % of their words in repeated windows, always fail;
    so do null and empty texts. Repeated rows are judged alike. Strata are
    the values of ``lang``, null being one of them; a table without it is one.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return _verdicts(docs, labels).select("doc_id", *counts, "base_failed", "kept")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are kept, with all their columns; rows are judged each by its own text."""
    return without_rows(docs, _verdicts(docs, labels).where("not kept").select("row_key"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality verdict for every document."""
    return judge(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
