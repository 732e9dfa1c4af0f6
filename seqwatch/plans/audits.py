"""Jobs that look into the data's past and gaps: runs of exits, escalations, lost swipes, schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqwatch.functions import cdc
from seqwatch.functions.time import parse_utc_seconds, seconds_between, utc_day
from seqwatch.operators import access, decode
from seqwatch.operators.access import KEY, TIME
from seqwatch.operators.as_of import with_version
from seqwatch.operators.greedy import disjoint_matches
from seqwatch.operators.lookup import with_doors
from seqwatch.operators.ordered import SLICE_ROWS, with_next
from seqwatch.operators.sequence import TIMED_OUT
from seqwatch.plans import changelog, swipes
from seqwatch.sources import tables
from seqwatch.storage import materialize, spread

LEAST_EXITS = 3
#: Messages whose objects one task looks through for copies.
MESSAGES_PER_TASK = 100_000
ESCALATION_ALERTS, ESCALATION_SECONDS = 3, 7 * 86_400


def runs_of_exits(rows: DataFrame, least: int = LEAST_EXITS, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Runs of at least ``least`` exits of one person in a row that end with an entry.

    All exits of a run have the same next swipe that is no exit, so the runs
    are groups by that swipe.
    """
    leaves = F.coalesce(access.is_exit(), F.lit(False))
    ended = with_next(rows, [KEY], [TIME, "id"], ["door_status"], "end", ~leaves, slice_rows).where(leaves)
    entry = F.col("end")
    runs = ended.where(access.is_entry(entry["door_status"])).groupBy(KEY, entry["id"].alias("entry_id")).agg(
        F.count("*").alias("exits"),
        F.min(F.struct(TIME, "id")).alias("first"),
        F.max(F.struct(TIME, "id")).alias("last"),
        F.min(entry[TIME]).alias("entry_time"),
    )
    return runs.where(F.col("exits") >= least).select(
        KEY, F.col("first.id").alias("first_exit_id"), F.col("last.id").alias("last_exit_id"), "exits",
        F.col(f"first.{TIME}").alias("first_time"), F.col(f"last.{TIME}").alias("last_time"), "entry_id", "entry_time",
    )


def exit_runs(spark: SparkSession, base: str) -> DataFrame:
    """Badges that left three or more times in a row before they came in."""
    return runs_of_exits(access.swipes_from_history(tables.swipe_history(spark, base)))


def escalations(alerts: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Three alerts of one person within seven days, each alert in one escalation at most."""
    third = F.get("following", F.lit(ESCALATION_ALERTS - 2))
    near = F.unix_micros(third[TIME]) - F.unix_micros(TIME) < ESCALATION_SECONDS * 1_000_000
    found = disjoint_matches(alerts, [KEY], [TIME, "id"], ESCALATION_ALERTS, near, ["deadline"], slice_rows)
    return found.select(
        KEY, F.col("id").alias("first_id"), F.get("following", F.lit(0))["id"].alias("second_id"), third["id"].alias("third_id"),
        F.col(TIME).alias("first_time"), third["deadline"].alias("raised_at"),
    )


def alert_escalations(spark: SparkSession, base: str) -> DataFrame:
    """Persons whose alerts pile up, for their supervisors: counting starts afresh after each escalation."""
    return escalations(materialize(swipes.exit_timeouts(spark, base).select("id", KEY, TIME, "deadline")))


def alerts_with_past_doors(spark: SparkSession, base: str) -> DataFrame:
    """Flagship alerts over snapshot and log, with the name that the door had when the person left."""
    log = tables.change_log(spark, base)
    outcomes = access.exit_outcomes(changelog.history_and_log_swipes(spark, base), fields=[*access.SWIPE_FIELDS, "source"])
    alerts = outcomes.where(F.col("outcome") == TIMED_OUT).select("id", KEY, TIME, "deadline", "source", "door_id")
    names = changelog.changes(log, decode.DOOR_TABLE, ["INSERT", "UPDATE"], "door_id", ["kafka_ts"]).select(
        "door_id", "kafka_ts", "log_offset", "row_index", F.col("image")["door_name"].alias("door_name")
    )
    dated = with_version(materialize(alerts), materialize(names), "door_id", TIME, "kafka_ts", ["log_offset", "row_index"], "named")
    named = F.col("named").isNotNull()
    return with_doors(dated, tables.doors(spark, base), ["door_name"]).select(
        "id", KEY, TIME, "deadline", "source", "door_id",
        F.when(named, F.col("named.door_name")).otherwise(F.col("door_name")).alias("door_name"),
        F.col("named.kafka_ts").alias("named_since"),
    )


def _is_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()


def _json_type(value: Column) -> Column:
    """JSON type of a variant."""
    scalar = F.schema_of_variant(value)
    return (
        F.when(_is_object(value), "object")
        .when(F.try_variant_get(value, "$", "array<variant>").isNotNull(), "array")
        .when(scalar == "STRING", "string")
        .when(scalar == "BOOLEAN", "boolean")
        .when(scalar == "VOID", "null")
        .otherwise("number")
    )


def _once(**columns: Column) -> Column:
    """Columns that Spark computes here and doesn't repeat in each later expression."""
    return F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items()))))


def message_schema_report(spark: SparkSession, base: str) -> DataFrame:
    """Keys, JSON types and key positions in each table's messages per day.

    The text of an object gives the order of its keys, a variant their types.
    Messages in which an object repeats a key are left out.
    """
    log = tables.change_log(spark, base)
    tasks = max(spark.sparkContext.defaultParallelism, -(-log.count() // MESSAGES_PER_TASK))
    log = spread(log).withColumn("day", utc_day(F.col("kafka_ts")))
    parsed = log.select("log_offset", "day", "value", _once(env=cdc.parse_envelope(F.col("value")), message=F.try_parse_json("value")))
    parsed = parsed.where(cdc.is_object(F.col("env")) & F.col("message").isNotNull())
    whole = F.array(F.struct(F.lit("message").alias("level"), F.col("value").alias("text"), F.col("message").alias("object")))
    elements = F.coalesce(F.try_variant_get("message", "$.data", "array<variant>"), F.array())
    texts = F.coalesce(F.col("env")["data"], F.array())
    rows = F.zip_with(texts, elements, lambda text, e: F.struct(F.lit("row").alias("level"), text.alias("text"), e.alias("object")))
    objects = parsed.select("log_offset", "day", F.col("env.table").alias("table_name"), F.posexplode(F.concat(whole, rows)).alias("nth", "found"))
    objects = objects.where(_is_object(F.col("found.object"))).select(
        "log_offset", "day", "table_name", "nth", "found.level",
        _once(keys=F.json_object_keys("found.text"), fields=F.try_variant_get("found.object", "$", "map<string,variant>")),
    )
    kinds = F.transform("keys", lambda key, at: F.struct(key.alias("key"), _json_type(F.col("fields")[key]).alias("json_type"), at.alias("at")))
    # Redelivered messages are dropped once they are reduced to their keys. More messages take more tasks, not more memory in each.
    kinds = objects.select("log_offset", "nth", "day", "table_name", "level", kinds.alias("kinds"))
    kinds = kinds.repartition(tasks, "log_offset", "nth").dropDuplicates(["log_offset", "nth"])
    return kinds.select("day", "table_name", "level", F.inline("kinds")).groupBy("day", "table_name", "level", "key", "json_type").agg(
        F.count("*").alias("n"), F.min("at").alias("first_position"), F.max("at").alias("last_position")
    )


#: Ids in a block that is searched for gaps by itself.
ID_BLOCK = 1 << 20


def missing_ranges(known: DataFrame, block: int = ID_BLOCK) -> DataFrame:
    """Ranges of integers that lack between the distinct ``id`` values, with ``at`` of the ids just around them.

    Ids are looked through in blocks; the first id of the next block that has
    any closes a block.
    """
    known = known.select("id", "at", F.floor(F.col("id") / block).alias("block"))
    this = F.struct("id", "at")
    ahead = Window.orderBy("block")
    # One row for each block: with 64-bit ids still a millionth of the rows.
    heads = known.groupBy("block").agg(F.min(this).alias("head")).select("block", F.lead("head").over(ahead).alias("beyond"))
    within = F.lead(this).over(Window.partitionBy("block").orderBy("id"))
    following = known.withColumn("within", within).join(heads, "block").withColumn("next", F.coalesce("within", "beyond"))
    return following.where(F.col("next.id") > F.col("id") + 1).select(
        (F.col("id") + 1).alias("first_id"), (F.col("next.id") - 1).alias("last_id"), (F.col("next.id") - F.col("id") - 1).alias("n"),
        F.col("at").alias("time_before"), F.col("next.at").alias("time_after"),
    )


def lost_swipe_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Swipe ids that neither the snapshot nor the log knows."""
    none = F.lit(-1).cast("long").alias("log_offset"), F.lit(-1).alias("row_index")
    history = tables.swipe_history(spark, base).select("id", *none, F.col("event_date").alias("at"))
    changed = changelog.changes(tables.change_log(spark, base), decode.SWIPE_TABLE, changelog.MIRRORED_OPS, "id").select(
        F.col("id").cast("long").alias("id"), "log_offset", "row_index",
        F.when(F.col("op") != "DELETE", parse_utc_seconds(F.col("image")["event_date"])).alias("at"),
    )
    # The last change of an id tells its date, as in the table itself.
    latest = F.max(F.struct("log_offset", "row_index", "at"))
    return missing_ranges(materialize(history.union(changed).groupBy("id").agg(latest.alias("last")).select("id", "last.at")))


#: Seconds of gap in a block whose sums are taken by itself.
GAP_BLOCK = 1 << 12


def natural_cut(gaps: DataFrame) -> DataFrame:
    """One row, ``cut_seconds``: splits ``gap_seconds`` into two groups with the least squared deviations of their logarithm.

    The sums over all shorter gaps are taken in two levels. Null with fewer
    than two different gaps.
    """
    size = F.ln("gap_seconds")
    counts = gaps.groupBy("gap_seconds").agg(F.count("*").cast("double").alias("n")).select(
        "gap_seconds", F.floor(F.col("gap_seconds") / GAP_BLOCK).alias("block"), "n",
        (F.col("n") * size).alias("s"), (F.col("n") * size * size).alias("q"),
    )
    names = ("n", "s", "q")
    blocks = counts.groupBy("block").agg(*(F.sum(c).alias(c) for c in names))
    # One row for each block: as many as the longest gap has hours.
    earlier, everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    blocks = blocks.select(
        "block", *(F.coalesce(F.sum(c).over(earlier), F.lit(0.0)).alias(f"{c}_before") for c in names),
        *(F.sum(c).over(everything).alias(f"{c}_all") for c in names),
    )
    up_to = Window.partitionBy("block").orderBy("gap_seconds").rowsBetween(Window.unboundedPreceding, 0)
    sums = counts.select("gap_seconds", "block", *(F.sum(c).over(up_to).alias(c) for c in names)).join(blocks, "block")
    short = [F.col(c) + F.col(f"{c}_before") for c in names]
    long = [F.col(f"{c}_all") - x for c, x in zip(names, short, strict=True)]
    deviation = sum((q - s * s / n for n, s, q in (short, long)), F.lit(0.0))
    return sums.where(long[0] > 0.5).agg(F.min_by("gap_seconds", deviation).alias("cut_seconds"))


def gone_home_split(spark: SparkSession, base: str) -> DataFrame:
    """Overdue returns told apart: late from a break, gone for the day, or not back yet."""
    late = access.overdue_returns(access.swipes_from_history(tables.swipe_history(spark, base)))
    gap = seconds_between(F.col(TIME), F.col("follow_up")[TIME])
    late = materialize(late.select("id", KEY, TIME, gap.alias("gap_seconds")))
    cut = natural_cut(late.where("gap_seconds is not null"))
    kind = (
        F.when(F.col("gap_seconds").isNull(), "not_back")
        .when(F.col("gap_seconds") > F.col("cut_seconds"), "gone_home")
        .otherwise("late")
    )
    return late.crossJoin(F.broadcast(cut)).withColumn("kind", kind)
