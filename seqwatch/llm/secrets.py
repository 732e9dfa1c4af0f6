"""Find secrets by fixed patterns and by how random a string looks.

Two first-order Markov models give the likelihood of each next character, one
in random strings and one in ordinary identifiers. They are trained on the
corpus itself, where the fixed patterns label the samples: what they find is
random, other long strings are ordinary. A long string that the first model
makes much likelier than the second is a secret as well.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqwatch.sources.tables import read_table
from seqwatch.storage import materialize

#: Kinds in the order in which spans with the same start are listed: pattern, and the least length of what its last group holds.
PATTERNS = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
#: Strings that the models judge.
LONG = r"([A-Za-z0-9+/_=-]{20,})"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=.-"
#: Least mean log-likelihood ratio of a character in a secret, in nats.
RATIO = 0.7
#: How often the models are trained.
ROUNDS = 3
#: Counts added for each character, and for each pair of characters on average.
PRIOR = 0.5
#: What stands in for a secret that was taken out.
MASK = "[secret]"

SPANS = "array<struct<start:int,end:int,rank:int,kind:string,value:string>>"


def _found(kind: str, pattern: str, least: int, rank: int) -> Column:
    """Spans of a pattern in ``text``, without overlaps from the left.

    Every match is set between control characters, followed by what its group
    holds; the pieces' lengths then give the places. The text has none of
    these characters itself.
    """
    pieces = F.split(F.regexp_replace("text", pattern, "\x01$0\x02$1\x01"), "\x01")
    empty = F.array().cast(SPANS)

    def step(state: Column, piece: Column) -> Column:
        match, value = F.split_part(piece, F.lit("\x02"), F.lit(1)), F.split_part(piece, F.lit("\x02"), F.lit(2))
        end = state.at + F.length(match)
        span = F.struct(
            state.at.alias("start"), end.alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), value.alias("value")
        )
        spans = F.when(state.inside & (F.length(value) >= least), F.concat(state.spans, F.array(span))).otherwise(state.spans)
        return F.struct(end.alias("at"), (~state.inside).alias("inside"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), empty.alias("spans"))
    return F.when(F.size(pieces) > 1, F.aggregate(pieces, start, step, lambda state: state.spans)).otherwise(empty)


def _with_spans(docs: DataFrame) -> DataFrame:
    """Add ``base``, the spans of the fixed patterns, and ``long``, other long strings, to documents."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), "[\x01\x02]", "\x03")
    kinds = {k: _found(k, pattern, least, i) for i, (k, (pattern, least)) in enumerate(PATTERNS.items())}
    found = docs.withColumn("text", text).withColumns(kinds | {"long": _found("random", LONG, 0, len(PATTERNS))})
    found = found.withColumn("base", F.concat(*PATTERNS))
    apart = lambda x: ~F.exists("base", lambda b: (b.start < x.end) & (x.start < b.end))
    return found.withColumn("long", F.filter("long", apart))


def _pairs(value: Column) -> Column:
    """Each pair of neighbouring characters as one number."""
    code = lambda i: F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1))) - 1
    places = F.when(F.length(value) > 1, F.sequence(F.lit(1), F.length(value) - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: code(i) * len(ALPHABET) + code(i + 1))


def _ratio(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's characters."""
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in ratios)), ",").cast("array<double>")
    total = F.aggregate(_pairs(value), F.lit(0.0), lambda a, i: a + F.get(table, i))
    return total / F.greatest(F.length(value) - 1, F.lit(1))


def _transitions(counts: list[int]) -> list[float]:
    """Probability of each character after each other one; rare pairs lean on how common the second one is."""
    n = len(ALPHABET)
    single = [sum(counts[i::n]) + PRIOR for i in range(n)]
    total = sum(single)
    rows = [counts[i : i + n] for i in range(0, n * n, n)]
    return [(c + PRIOR * n * s / total) / (sum(row) + PRIOR * n) for row in rows for c, s in zip(row, single, strict=True)]


def train(found: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters: random strings against ordinary identifiers.

    Other long strings hold some secrets that no pattern knows. So training is
    repeated without those that were nearer to the random ones the time before.
    """
    n = len(ALPHABET)
    samples = materialize(
        found.select(F.explode(F.concat("base", "long")).alias("s")).select("s.value", (F.col("s.kind") != "random").alias("random"))
    )
    ratios, middle = [0.0] * n * n, 0.0
    for _ in range(ROUNDS):
        counts = {True: [0] * n * n, False: [0] * n * n}
        pairs = samples.where(F.col("random") | (_ratio(F.col("value"), ratios) <= middle)).select(
            "random", F.explode(_pairs(F.col("value"))).alias("pair")
        )
        for random, pair, count in pairs.groupBy("random", "pair").count().collect():
            counts[random][pair] += count
        random, ordinary = _transitions(counts[True]), _transitions(counts[False])
        ratios = [math.log(a / b) for a, b in zip(random, ordinary, strict=True)]
        means = samples.groupBy("random").agg(F.avg(_ratio(F.col("value"), ratios)).alias("mean")).collect()
        middle = sum(row.mean for row in means) / max(1, len(means))
    return ratios


def _judged(found: DataFrame) -> DataFrame:
    """Add ``spans``: those of the patterns and the long strings that look random, by place."""
    ratios = train(found)
    secret = lambda x: _ratio(x.value, ratios) >= RATIO
    return found.withColumn("spans", F.array_sort(F.concat("base", F.filter("long", secret))))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each text as ``kind:start:end``, in characters, the end exclusive.

    Null and empty texts have none; repeated rows are each searched. A span
    is the whole match, with the name that a value is assigned to.
    """
    found = _judged(_with_spans(docs.select("doc_id", "text"))).withColumn("base", F.array_sort("base"))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(_listed("base"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by a mark; other texts and columns stay as they are."""
    columns = docs.columns
    packed = docs.select(F.struct(*columns).alias("row"), "text")
    found = _judged(_with_spans(packed))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(F.col("row.text"), state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        mark = F.when(span.start >= state.at, F.lit(MASK)).otherwise("")
        return F.struct(F.greatest(state.at, span.end).alias("at"), F.concat(state.text, between, mark).alias("text"))

    rest = lambda state: F.concat(state.text, F.substring(F.col("row.text"), state.at + 1, F.length("row.text")))
    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, rest)
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("row.text"))
    return found.select(*(text.alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_table(spark, base, "documents"))
