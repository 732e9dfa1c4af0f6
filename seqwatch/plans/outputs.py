"""Jobs that land their results in tables: routed folders, outbox, event tables.

Tables live under the session's shared folder (see ``seqwatch.storage``).
Writes are merges by key: a rerun on the same input finds every row already
present and appends nothing, so a retried or repeated run never duplicates
a notification or an event.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqwatch import storage
from seqwatch.functions import render
from seqwatch.intake import Intake
from seqwatch.operators import decode
from seqwatch.operators.access import KEY
from seqwatch.plans import swipes
from seqwatch.sources import tables


def merge_by_key(spark: SparkSession, rows: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Append the rows of ``rows`` whose key is not yet in the table at ``path``.

    Returns the table's contents after the merge.
    """
    key = list(key)
    new = rows
    # An interrupted first write leaves a folder without rows; the given schema makes it readable.
    if storage.path_exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path).select(*(F.col(k).alias(f"stored_{k}") for k in key))
        # A null in the key, as in a refused message's row number, is a value like others.
        same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"stored_{k}")) for k in key))
        new = rows.join(stored, same, "left_anti")
    new.select(*rows.columns).write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def routed_outputs(spark: SparkSession, base: str) -> DataFrame:
    """One matching pass written to two folders: route=alert and route=match."""
    path = storage.job_dir(spark, "routed_outputs", base)
    rows = swipes.routed_rows(swipes.strict(spark, base))
    # One write, split by route into the two output folders.
    rows.write.mode("overwrite").partitionBy("route").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def alert_id(kind: str, *parts) -> F.Column:
    """Stable identifier of one alert: a hash of its kind and source keys."""
    return F.sha2(F.concat_ws("|", F.lit(kind), *[F.col(p).cast("string") for p in parts]), 256)


def alert_outbox(spark: SparkSession, base: str) -> DataFrame:
    """Notification outbox: one message per flagship alert, never sent twice."""
    alerts = swipes.alerts_with_doors(spark, base)
    rows = alerts.select(
        alert_id("exit_timeout", KEY, "id").alias("alert_id"),
        F.col("id").alias("exit_id"),
        KEY,
        "deadline",
        "door_name",
        render.timeout_message(F.col(KEY)).alias("message"),
    )
    path = storage.job_dir(spark, "alert_outbox", base)
    return merge_by_key(spark, rows, path, ["alert_id"])


def decoded_events_table(spark: SparkSession, base: str) -> DataFrame:
    """Decoded events landed in a table, refused input in a quarantine table."""
    log = tables.change_log(spark, base)
    root = storage.job_dir(spark, "decoded_events", base)
    # Both tables come from one parse of the log.
    found = decode.decoded(log).persist()
    merge_by_key(spark, decode.refused(found), f"{root}/quarantine", ["log_offset", "row_index"])
    out = merge_by_key(spark, decode.accepted(found), f"{root}/events", ["log_offset", "row_index"])
    found.unpersist()
    return out


def quarantine_replay(spark: SparkSession, base: str) -> DataFrame:
    """Events table after refused swipes were read again by key name, and those accepted moved over."""
    intake = Intake(spark, storage.job_dir(spark, "quarantine_replay", base))
    intake.take_in(tables.change_log(spark, base))
    intake.replay()
    return intake.events()
