"""What each filter of a chain removes, in every order in which the chain can run.

A text is removed by the first filter that it fails. Sorted as words, the
orders that begin alike lie side by side, so the orders in which a text falls
at a given step form a few intervals. Texts that fail the same filters are
counted once for each interval, at its two ends; running sums over the orders
then give all totals.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqwatch.llm.scan import scan_texts
from seqwatch.sources.tables import read_table
from seqwatch.storage import materialize

FILTERS = "ABCDE"
#: Limits of the filters: fewest words, least share of distinct ones in %, most capitals in %.
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 100, 80, 10
CAPITALS, SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
COUNTS = ("n", "good", "toxic")


def failed_filters(docs: DataFrame) -> DataFrame:
    """Which filters each text fails, as bits of ``failed`` from A on, with its ``doc_id`` and language (``part``).

    A: few words. B: few distinct words. C: many capitals. D: special signs.
    E: a copy of a text with a smaller doc_id. Null counts as empty, in texts
    and languages; an empty text fails A only, and E if an earlier one is empty
    too. Rows without a doc_id come last. Of rows that share doc_id and text,
    all count as the first if their language agrees too.
    """

    def start():
        def judge(keys, texts):
            failed = []
            for text in texts:
                words = text.split()
                tests = (
                    len(words) < LEAST_WORDS,
                    100 * len(set(words)) < LEAST_DISTINCT * len(words),
                    100 * (len(text) - len(text.translate(None, CAPITALS))) > MOST_CAPITALS * len(text.decode()),
                    len(text.translate(None, SIGNS)) < len(text),
                )
                failed.append(sum(bit << i for i, bit in enumerate(tests)))
            return {"doc_id": [k["doc_id"] for k in keys], "part": [k["part"] for k in keys],
                    "digest": [k["digest"] for k in keys], "failed": failed}

        return judge

    key = F.struct("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                   F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    return scan_texts(docs.select(key.alias("key"), "text"), start, "doc_id bigint, part string, digest binary, failed int", key="key")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many texts of a part fail the same filters (``n``), and how many of them are labelled good and toxic.

    A document counts as good or toxic if any of its labels says so.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    judged = failed_filters(docs).join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    alike = ("part", "failed", "good", "toxic")
    # Rows of one document are counted first; then each text's first document is a minimum, however many copies it has.
    judged = materialize(judged.groupBy("digest", "doc_id", *alike).agg(F.count("*").alias("rows")))
    first = judged.groupBy("digest").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", *alike, "rows")).alias("first"))
    copy = 1 << FILTERS.index("E")
    originals = first.select("first.*").select(*alike, "rows")
    moved = originals.select(F.col("part"), (F.col("failed") + copy).alias("failed"), "good", "toxic", (-F.col("rows")).alias("rows"))
    copies = judged.select("part", (F.col("failed") + copy).alias("failed"), "good", "toxic", "rows")
    rows = originals.union(copies).union(moved)
    return rows.groupBy("part", "failed").agg(
        F.sum("rows").alias("n"), F.sum(F.col("rows") * F.col("good")).alias("good"), F.sum(F.col("rows") * F.col("toxic")).alias("toxic")
    )


def removal_intervals(n_filters: int) -> list[tuple[int, int, int, int]]:
    """Failed filters (as bits), step, and the first and next-to-last rank of the orders in which that step removes.

    The rank of an order among all, sorted, adds up from its digits: how many
    of the filters still to come are smaller than the one at hand.
    """
    found = []

    def extend(passed: tuple[int, ...], first: int) -> None:
        left = [f for f in range(n_filters) if f not in passed]
        span = factorial(len(left) - 1)
        for digit, chosen in enumerate(left):
            start = first + digit * span
            others = [1 << f for f in left if f != chosen]
            for pick in range(1 << len(others)):
                failed = (1 << chosen) + sum(bit for i, bit in enumerate(others) if pick >> i & 1)
                found.append((failed, len(passed) + 1, start, start + span))
            if len(left) > 1:
                extend((*passed, chosen), start)

    extend((), 0)
    return found


def filter_interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """For each part, order of the filters and step: what the step removes and what that costs.

    ``counts`` has ``part``, ``failed`` (bits, the first filter lowest), ``n``,
    ``good`` and ``toxic``. ``filters`` are letters in ascending order. A part
    has all orders and steps, with zeros where nothing happens; a table without
    rows has no parts.
    """
    spark = counts.sparkSession
    counts = materialize(counts)
    orders = ["".join(p) for p in permutations(filters)]
    intervals = spark.createDataFrame(removal_intervals(len(filters)), "failed int, step int, first int, next int")
    ends = counts.join(F.broadcast(intervals), "failed").selectExpr(
        "part", "step", "inline(array(struct(first as rank, 1 as sign), struct(next as rank, -1 as sign)))", *COUNTS
    )
    ends = ends.where(F.col("rank") < len(orders)).select("part", "step", "rank", *((F.col(c) * F.col("sign")).alias(c) for c in COUNTS))
    parts = counts.groupBy("part").agg(F.sum("n").alias("total"))
    grid = parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    grid = grid.select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"),
                       *(F.lit(0).cast("bigint").alias(c) for c in COUNTS))
    changes = ends.union(grid).groupBy("part", "step", "rank").agg(*(F.sum(c).alias(c) for c in COUNTS))
    up_to = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    order = F.get(F.array(*map(F.lit, orders)), F.col("rank"))
    removed = changes.select("part", "step", order.alias("filter_order"), *(F.sum(c).over(up_to).alias(c) for c in COUNTS))
    removed = removed.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))

    def failing(i: int):
        fails, only = F.col("failed").bitwiseAND(1 << i) != 0, F.col("failed") == 1 << i
        return F.struct(F.lit(filters[i]).alias("filter"), F.when(fails, F.col("n")).otherwise(0).alias("fails"),
                        F.when(only, F.col("n")).otherwise(0).alias("only"))

    by_filter = counts.select("part", F.inline(F.array(*map(failing, range(len(filters))))))
    by_filter = by_filter.groupBy("part", "filter").agg(F.sum("fails").alias("fails"), F.sum("only").alias("unique_fails"))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return removed.join(parts, "part").join(by_filter, ["part", "filter"]).select(
        "part", "filter_order", "step",
        (F.col("total") - F.sum("n").over(so_far)).alias("kept"),
        F.col("n").alias("removed"),
        (F.col("fails") - F.col("n")).alias("redundant"),
        "unique_fails",
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """All orders of the five filters over all documents, for each language."""
    return filter_interactions(failure_counts(read_table(spark, base, "documents"), read_table(spark, base, "labels")))
