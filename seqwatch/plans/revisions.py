"""How the swipe table and its alerts changed: row versions, corrections and late swipes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqwatch.functions.time import plus_seconds, utc_day
from seqwatch.operators import access, decode
from seqwatch.operators.access import KEY, REQUIRED_BOUND_SECONDS, TIME
from seqwatch.plans import changelog
from seqwatch.plans.swipes import timeout_rows
from seqwatch.sources import tables
from seqwatch.storage import materialize


def swipe_row_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each swipe row with the time it was valid.

    The snapshot's row is the first version. A change that leaves the row as
    it was starts none, so redelivered messages need no deduplication: a copy
    comes right after its original and changes nothing.
    """
    columns = changelog.SWIPE_COLUMNS[1:]
    snapshot = tables.swipe_history(spark, base).select(
        "id",
        F.struct(*columns).alias("row"),
        F.lit(None).cast("long").alias("log_offset"),
        F.lit(None).cast("int").alias("row_index"),
        F.lit(None).cast("timestamp").alias("kafka_ts"),
    )
    changed = changelog.changes(
        tables.change_log(spark, base), decode.SWIPE_TABLE, changelog.MIRRORED_OPS, "id", keep=["kafka_ts"]
    ).select(
        F.col("id").cast("long").alias("id"),
        F.when(F.col("op") != "DELETE", F.struct(*changelog.swipe_values(F.col("image")))).alias("row"),
        "log_offset",
        "row_index",
        "kafka_ts",
    )
    in_order = Window.partitionBy("id").orderBy(F.col("log_offset").asc_nulls_first(), "row_index")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    row = F.col("row")
    return (
        snapshot.unionByName(changed)
        .withColumn("_before", F.lag("row").over(in_order))
        .filter(~row.eqNullSafe(F.col("_before")))
        .select(
            "id",
            F.count("row").over(so_far).cast("int").alias("version"),
            "row",
            F.col("kafka_ts").alias("valid_from"),
            F.lead("kafka_ts").over(in_order).alias("valid_to"),
        )
        .filter(row.isNotNull())
        .select("id", "version", "row.*", "valid_from", "valid_to")
    )


def alert_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Alerts that updates and deletes in the swipe table removed, added or kept."""
    history = tables.swipe_history(spark, base)
    changed = materialize(changelog.swipe_changes(tables.change_log(spark, base)))

    def alerts(changes: DataFrame, name: str) -> DataFrame:
        current = materialize(access.swipes_from_history(changelog.apply_swipe_changes(history, changes)))
        return timeout_rows(access.exit_outcomes(current)).select("id", F.struct(KEY, TIME, "deadline").alias(name))

    inserted = alerts(changed.filter(F.col("op") == decode.INSERT), "before")
    both = inserted.join(alerts(changed, "after"), "id", "full_outer")
    change = (
        F.when(F.col("after").isNull(), F.lit("removed"))
        .when(F.col("before").isNull(), F.lit("added"))
        .otherwise(F.lit("kept"))
    )
    return both.select("id", change.alias("change"), F.coalesce("after", "before").alias("alert")).select(
        "id", "change", "alert.*"
    )


def _first_disproof(events: DataFrame, within: int) -> DataFrame:
    """Exits with ``disproved_on``: the first day on which a next swipe before the deadline had arrived.

    Time is cut into blocks as long as the bound, so what follows an exit in
    time is the rest of its own block and the start of the next one. Both are
    running minima, which keeps the work linear and spreads busy badges over
    their blocks.
    """
    block = F.floor(F.unix_micros(TIME) / (within * 1_000_000))
    blocked = events.withColumn("_block", block)
    later = (
        Window.partitionBy(KEY, "_block")
        .orderBy(*[F.col(c).desc() for c in changelog.LOG_ORDER])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    exits = (
        blocked.withColumn("_rest", F.min("arrived_on").over(later))
        .filter(access.is_exit())
        .withColumn("deadline", plus_seconds(F.col(TIME), within))
    )
    # Each exit asks at its deadline, ahead of the swipes of that moment.
    asking = exits.select(
        KEY, (F.col("_block") + 1).alias("_block"), F.col("deadline").alias("_at"), F.lit(0).alias("_turn"),
        F.struct(*[c for c in exits.columns if c != "_block"]).alias("_exit"),
    )
    swipes = blocked.select(KEY, "_block", F.col(TIME).alias("_at"), F.lit(1).alias("_turn"), "arrived_on")
    earlier = (
        Window.partitionBy(KEY, "_block").orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        swipes.unionByName(asking, allowMissingColumns=True)
        .withColumn("_start", F.min("arrived_on").over(earlier))
        .filter(F.col("_exit").isNotNull())
        .select("_exit.*", F.least("_exit._rest", "_start").alias("disproved_on"))
        .drop("_rest")
    )


def alert_revisions(spark: SparkSession, base: str) -> DataFrame:
    """When a daily run over the change log first raised each alert, and when a late swipe withdrew it.

    A run sees all messages that arrived up to its day. It raises an alert
    once the newest swipe it knows has reached the deadline, and no next swipe
    before the deadline has arrived.
    """
    log = tables.change_log(spark, base)
    events = materialize(decode.decode_events(log)).withColumn("arrived_on", utc_day(F.col("kafka_ts")))
    newest = events.groupBy("arrived_on").agg(F.max(TIME).alias("newest"))
    # One element per calendar day.
    days: Column = newest.agg(F.collect_list(F.struct("newest", "arrived_on"))).scalar()
    exits = _first_disproof(events, REQUIRED_BOUND_SECONDS)
    reached = F.filter(F.col("_days"), lambda day: day["newest"] >= F.col("deadline"))
    raised = F.greatest("arrived_on", F.array_min(F.transform(reached, lambda day: day["arrived_on"])))
    return (
        exits.withColumn("_days", days)
        .filter(F.size(reached) > 0)
        .withColumn("raised_on", raised)
        .filter(F.col("disproved_on").isNull() | (F.col("disproved_on") > F.col("raised_on")))
        .select(
            "log_offset", "row_index", "id", KEY, TIME, "deadline", "raised_on",
            F.col("disproved_on").alias("withdrawn_on"),
        )
    )
