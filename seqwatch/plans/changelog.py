"""Jobs over the change log: header checks, decoding, rejects and CDC alerts.

All jobs read ``change_log`` (and ``swipe_history`` or ``doors`` where noted)
from ``base``. Redelivered messages (same ``log_offset``) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqwatch.functions import cdc, render
from seqwatch.functions.time import fractional_seconds_between, parse_utc_seconds
from seqwatch.keyed_table import KeyedTable
from seqwatch.operators import access, decode, sequence
from seqwatch.operators.access import KEY, TIME
from seqwatch.plans.swipes import quantile_rows
from seqwatch.sources import tables
from seqwatch.storage import job_dir, materialize

#: Per-employee order of decoded swipes: swipe time, then id, then log position.
LOG_ORDER = [TIME, "id", "log_offset", "row_index"]
#: Order on the arrival clock, where many swipes share one arrival time.
ARRIVAL_ORDER = [TIME, "log_offset", "row_index"]
LOG_FIELDS = ["id", "door_id", "door_status", "event_type", KEY, "datetime", "kafka_ts"]


def _log(spark: SparkSession, base: str) -> DataFrame:
    return tables.change_log(spark, base)


def cdc_headers(spark: SparkSession, base: str) -> DataFrame:
    """One parsed header per message, for routing and monitoring."""
    env = F.col("env")
    return (
        decode.messages(_log(spark, base))
        .select(
            "log_offset",
            "kafka_ts",
            "parsed",
            env["database"].alias("database"),
            env["table"].alias("table_name"),
            env["type"].alias("op"),
            env["isDdl"].alias("is_ddl"),
            "n_images",
        )
        .dropDuplicates(["log_offset"])
    )


def cdc_filter(spark: SparkSession, base: str) -> DataFrame:
    """Messages that are inserts into the swipe table, by their header."""
    return (
        decode.messages(_log(spark, base))
        .filter(F.col("state").isin("kept", "no_rows"))
        .select("log_offset", "kafka_ts", "n_images")
        .dropDuplicates(["log_offset"])
    )


def cdc_row_images(spark: SparkSession, base: str) -> DataFrame:
    """Every non-null row image of kept inserts as its ordered keys and values."""
    return (
        decode.images(decode.messages(_log(spark, base)))
        .select("log_offset", "row_index", "keys", "values")
        .dropDuplicates(["log_offset", "row_index"])
    )


def cdc_events(spark: SparkSession, base: str) -> DataFrame:
    """Typed swipe events bound by position, one per accepted image."""
    return decode.decode_events(_log(spark, base))


def cdc_events_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Typed swipe events bound by key name."""
    return decode.decode_events(_log(spark, base), by_name=True)


def cdc_first_row(spark: SparkSession, base: str) -> DataFrame:
    """Only the first non-null image of each insert yields an event."""
    return decode.decode_events(_log(spark, base), first_only=True)


def arrival_events(spark: SparkSession, base: str) -> DataFrame:
    """Events on the arrival clock: event_time is when the message arrived."""
    return decode.decode_events(_log(spark, base), clock="arrival")


def cdc_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every refused message or image with one reason."""
    return decode.rejects(_log(spark, base))


def cdc_reject_counts(spark: SparkSession, base: str) -> DataFrame:
    """Messages and images per decode state, plus the redelivered row count."""
    log = _log(spark, base)
    states = (
        decode.decode_outcomes(log)
        .dropDuplicates(["log_offset", "row_index"])
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dupes = log.agg(
        F.lit("duplicates").alias("state"),
        (F.count(F.lit(1)) - F.count_distinct("log_offset")).alias("n"),
    )
    return states.unionByName(dupes)


def change_log_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Each log position once, with how many times it was delivered."""
    return (
        _log(spark, base)
        .groupBy("log_offset", "kafka_partition", "kafka_ts", "value")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )


def cdc_flatten_split(spark: SparkSession, base: str) -> DataFrame:
    """Text decoding by position: join all values with commas, split, pick fields.

    A comma inside a value shifts the later fields, as text decoding does.
    """
    msgs = decode.messages(_log(spark, base)).filter(F.col("state").isin("kept", "no_rows"))
    objects = F.filter(F.col("images"), lambda x: x["image"].isNotNull())
    values = F.flatten(F.transform(objects, lambda x: F.map_values(x["image"])))
    flat = F.coalesce(cdc.render_values(values), F.lit(""))
    fields = F.split(F.col("flat"), ",", -1)
    return (
        msgs.select("log_offset", flat.alias("flat"))
        .select(
            "log_offset",
            "flat",
            *[F.get(fields, i).alias(f"f{i}") for i in (0, 1, 2, 3, 4, 9)],
        )
        .dropDuplicates(["log_offset"])
    )


def log_outcomes(
    events: DataFrame, within=access.REQUIRED_BOUND_SECONDS, order=None, copies: bool = False
) -> DataFrame:
    """Strict exit outcomes over decoded events (one row per exit event).

    With ``copies`` the events may still hold redelivered copies; they are
    dropped inside the matching window rather than by a separate shuffle.
    """
    return access.exit_outcomes(
        events,
        within,
        order=order or LOG_ORDER,
        fields=LOG_FIELDS,
        distinct_on=["log_offset", "row_index"] if copies else None,
    )


def cdc_to_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Decode the change log, match strictly at 90 minutes, return the alerts."""
    events = materialize(decode.decode_events(_log(spark, base), dedupe=False))
    out = log_outcomes(events, copies=True)
    return out.filter(F.col("outcome") == sequence.TIMED_OUT).select(
        "log_offset", "row_index", "id", "door_id", KEY, "datetime", TIME, "deadline"
    )


def arrival_clock_timeouts(spark: SparkSession, base: str) -> DataFrame:
    """Arrival-clock replay: the arrival time as the clock and a 10-second bound."""
    events = materialize(decode.decode_events(_log(spark, base), clock="arrival", dedupe=False))
    out = log_outcomes(events, access.SHORT_BOUND_SECONDS, ARRIVAL_ORDER, copies=True)
    return out.filter(F.col("outcome") == sequence.TIMED_OUT).select(
        "log_offset", "row_index", "id", KEY, "datetime", TIME, "deadline"
    )


def null_key_pooled_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Arrival-clock 10-second outcomes with null persons pooled under 'null'."""
    typed = decode.typed(decode.images(decode.messages(_log(spark, base))), clock="arrival")
    pooled = materialize(
        typed.filter(F.col("reason").isNull() | (F.col("reason") == "null_key"))
        .withColumn(KEY, F.coalesce(F.col(KEY), F.lit("null")))
        .drop("reason")
        .dropDuplicates(["log_offset", "row_index"])
    )
    out = log_outcomes(pooled, access.SHORT_BOUND_SECONDS, ARRIVAL_ORDER)
    return out.select("log_offset", "row_index", "id", KEY, TIME, "deadline", "outcome")


def clock_divergence(spark: SparkSession, base: str) -> DataFrame:
    """Exits whose strict outcome differs between the swipe and arrival clocks."""
    events = materialize(decode.decode_events(_log(spark, base))).withColumn("swipe_time", F.col(TIME))
    key = ["log_offset", "row_index"]
    on_swipe = log_outcomes(events).select(*key, F.col("outcome").alias("swipe_outcome"))
    arrival = events.withColumn(TIME, F.col("kafka_ts"))
    on_arrival = log_outcomes(arrival).select(
        *key, "id", KEY, F.col("swipe_time").alias(TIME), "kafka_ts",
        F.col("outcome").alias("arrival_outcome"),
    )
    both = on_arrival.join(on_swipe, key)
    return both.filter(F.col("swipe_outcome") != F.col("arrival_outcome")).select(
        *key, "id", KEY, TIME, "kafka_ts", "swipe_outcome", "arrival_outcome"
    )


def event_rendering(spark: SparkSession, base: str) -> DataFrame:
    """Each decoded event as its one-line record text."""
    ev = decode.decode_events(_log(spark, base))
    return ev.select(
        "log_offset",
        "row_index",
        render.event_line(
            F.col("id"), F.col("door_id"), F.col("door_status"), F.col("event_type"),
            F.col(KEY), F.col("datetime"),
        ).alias("line"),
    )


def rendered_lines(spark: SparkSession, base: str) -> DataFrame:
    """The console lines printed for alerts (three each) and matches (two each)."""
    events = materialize(decode.decode_events(_log(spark, base), dedupe=False))
    out = log_outcomes(events, copies=True).filter(
        F.col("outcome").isin(sequence.TIMED_OUT, sequence.MATCHED)
    )
    n = F.col("next")
    exit_line = render.event_line(
        F.col("id"), F.col("door_id"), F.col("door_status"), F.col("event_type"),
        F.col(KEY), F.col("datetime"),
    )
    entry_line = render.event_line(
        n["id"], n["door_id"], n["door_status"], n["event_type"], n[KEY], n["datetime"]
    )
    timeout_lines = F.array(
        render.timeout_message(F.col(KEY)), exit_line, F.lit(render.TIMEOUT_END)
    )
    match_lines = F.array(
        F.concat(F.lit(render.MATCH_PREFIX), entry_line, F.lit(render.MATCH_SUFFIX)), entry_line
    )
    lines = F.when(F.col("outcome") == sequence.TIMED_OUT, timeout_lines).otherwise(match_lines)
    return out.select("log_offset", "row_index", F.posexplode(lines).alias("seq", "line")).select(
        "log_offset", "row_index", F.col("seq").cast("int"), "line"
    )


def arrival_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of how late decoded swipes arrive."""
    ev = decode.decode_events(_log(spark, base))
    delays = ev.select(fractional_seconds_between(F.col(TIME), F.col("kafka_ts")).alias("d"))
    return quantile_rows(delays, "d", [0.5, 0.9, 0.99, 0.999], "delay_seconds", 100_000)


def history_and_log_swipes(spark: SparkSession, base: str) -> DataFrame:
    """The snapshot's swipes plus log inserts of ids the snapshot lacks.

    An id decoded more than once counts once, from its first log position.
    """
    hist = access.swipes_from_history(tables.swipe_history(spark, base)).withColumn(
        "source", F.lit("history")
    )
    ev = decode.decode_events(_log(spark, base), dedupe=False)
    first = ev.groupBy(F.col("id").cast("long").alias("id")).agg(
        F.min(F.struct("log_offset", "row_index", "door_id", "door_status", "event_type", KEY, TIME)).alias("e")
    )
    snapshot_ids = tables.swipe_history(spark, base).select("id")
    log_rows = materialize(first.join(snapshot_ids, "id", "left_anti")).select(
        "id",
        F.col("e.door_id").alias("door_id"),
        F.col("e.door_status").alias("door_status"),
        F.col("e.event_type").alias("event_type"),
        F.col(f"e.{KEY}").alias(KEY),
        F.col(f"e.{TIME}").alias(TIME),
        F.lit("log").alias("source"),
    )
    return hist.unionByName(log_rows)


def history_and_log_timeouts(spark: SparkSession, base: str) -> DataFrame:
    """Flagship alerts over the snapshot together with the decoded inserts."""
    swipes = history_and_log_swipes(spark, base)
    out = access.exit_outcomes(swipes, fields=access.SWIPE_FIELDS + ["source"])
    return out.filter(F.col("outcome") == sequence.TIMED_OUT).select(
        "id", KEY, TIME, "deadline", "source"
    )


SWIPE_COLUMNS = [
    "id", "door_id", "door_status", "event_type", "employee_sys_no",
    "card_no", "reader_sn", "verify_mode", "remark", "event_date",
]


def changes(change_log: DataFrame, table: str, ops, key: str, keep=()) -> DataFrame:
    """Row changes of ``table`` bound by name: key (int), position, op, image and the columns in ``keep``.

    Images whose key is not integer text are skipped.
    """
    imgs = decode.images(decode.messages(change_log, table, ops))
    return imgs.select(
        cdc.parse_int(F.col("image")[key]).alias(key), "log_offset", "row_index", "op", "image", *keep
    ).filter(F.col(key).isNotNull())


def last_changes(changed: DataFrame, key: str) -> DataFrame:
    """The last change per key by log position (a map-side combined aggregation)."""
    return changed.groupBy(key).agg(
        F.max_by(F.struct("op", "image"), F.struct("log_offset", "row_index")).alias("last")
    ).select(key, F.col("last.op").alias("op"), F.col("last.image").alias("image"))


MIRRORED_OPS = ["INSERT", "UPDATE", "DELETE"]


def swipe_changes(change_log: DataFrame) -> DataFrame:
    """Inserts, updates and deletes of swipe rows, deduplicated by log position."""
    return changes(change_log, decode.SWIPE_TABLE, MIRRORED_OPS, "id").dropDuplicates(
        ["log_offset", "row_index"]
    )


def swipe_values(image: Column) -> list[Column]:
    """The columns of a swipe row after its id, typed, from a row image."""
    typed = {
        "door_id": cdc.parse_int(image["door_id"]),
        "event_type": cdc.parse_int(image["event_type"]),
        "event_date": parse_utc_seconds(image["event_date"]),
    }
    return [typed.get(c, image[c]).alias(c) for c in SWIPE_COLUMNS[1:]]


def apply_swipe_changes(history: DataFrame, changed: DataFrame) -> DataFrame:
    """The snapshot with every change applied; the last change per id wins."""
    last = last_changes(changed, "id").withColumn("id", F.col("id").cast("long"))
    upserts = last.filter(F.col("op") != "DELETE").select("id", *swipe_values(F.col("image")))
    return history.select(*SWIPE_COLUMNS).join(last.select("id"), "id", "left_anti").unionByName(upserts)


SWIPE_ROW = (
    "id bigint, door_id int, door_status string, event_type int, employee_sys_no string, "
    "card_no string, reader_sn string, verify_mode string, remark string, event_date timestamp"
)
DOOR_ROW = "door_id int, door_name string, site_code string, is_perimeter boolean, created_at timestamp"
POSITION = "struct(log_offset, row_index) as position"


def swipe_merges(change_log: DataFrame) -> DataFrame:
    """The log's inserts, updates and deletes of swipe rows, as a keyed table takes them."""
    changed = changes(change_log, decode.SWIPE_TABLE, MIRRORED_OPS, "id")
    deleted = (F.col("op") == "DELETE").alias("deleted")
    return changed.select(F.col("id").cast("long").alias("id"), F.expr(POSITION), deleted, *swipe_values(F.col("image")))


def door_merges(change_log: DataFrame) -> DataFrame:
    """The log's door names, as a keyed table takes them."""
    changed = changes(change_log, decode.DOOR_TABLE, ["INSERT", "UPDATE"], "door_id")
    return changed.select("door_id", F.expr(POSITION), F.lit(False).alias("deleted"), F.col("image")["door_name"].alias("door_name"))


def _mirror(spark: SparkSession, base: str, job: str, row: str, key: str, snapshot: DataFrame, merges) -> DataFrame:
    """Merge what the log holds beyond the last run into the table of ``job``, which starts as ``snapshot``."""
    table = KeyedTable(spark, job_dir(spark, job, base), key, row)
    if not table.state()["version"]:
        table.load(snapshot.select(*table.schema.names))
    log, read = _log(spark, base), table.state()["notes"].get("read", -1)
    newest = log.agg(F.max("log_offset")).first()[0]
    if newest is not None and newest > read:
        table.merge(merges(log.where(F.col("log_offset") > read)), {"read": newest})
    return table.rows()


def swipe_table_mirror(spark: SparkSession, base: str) -> DataFrame:
    """The swipe table, kept from run to run, after the log's inserts, updates and deletes."""
    history = tables.swipe_history(spark, base)
    return _mirror(spark, base, "swipe_table_mirror", SWIPE_ROW, "id", history, swipe_merges)


def door_table_mirror(spark: SparkSession, base: str) -> DataFrame:
    """The door table, kept from run to run, with the names that the log gives doors."""
    return _mirror(spark, base, "door_table_mirror", DOOR_ROW, "door_id", tables.doors(spark, base), door_merges)
