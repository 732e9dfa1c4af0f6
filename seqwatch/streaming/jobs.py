"""Continuous jobs over the swipe table and the change log, plus scheduled runs.

Each job reads its table as a stream (``readStream``; on a cluster the
change log would come from Kafka, see ``seqwatch.sources.stream``), runs
every available micro-batch through ``foreachBatch`` into an incremental
step, and returns the rows its sinks hold afterwards. Checkpoints, state
and outputs live under the session's shared folder, keyed by job and input,
so a rerun resumes instead of starting over and never emits a row twice.
"""

from __future__ import annotations

import datetime as dt
import sys
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqwatch import storage
from seqwatch.keyed_table import KeyedTable
from seqwatch.functions import render
from seqwatch.functions.time import utc_day, utc_hour
from seqwatch.operators import access, decode
from seqwatch.operators.access import KEY, TIME
from seqwatch.operators.lookup import with_doors
from seqwatch.plans import changelog as cl
from seqwatch.plans.outputs import alert_id
from seqwatch.sources import tables
from seqwatch.sources.stream import table_stream
from seqwatch.streaming.ledger import Ledger
from seqwatch.streaming.live import SHOWN_LINES, TRANSIT_SECONDS, LiveAlerts
from seqwatch.streaming.matcher import OUTCOME_SCHEMA, IncrementalMatcher, MatchSpec, run_stream

#: Lateness allowance of the continuous alert jobs (48 hours) and of the late-row report.
STREAM_DELAY_SECONDS = 48 * 3600
LATE_REPORT_DELAY_SECONDS = 600
_DAY_US = 86_400_000_000
#: What names a message of the change log.
LOG_KEY = ("kafka_partition", "log_offset")

_TS = T.TimestampType()
_SWIPE_ALERT = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField(KEY, T.StringType()),
     T.StructField(TIME, _TS), T.StructField("deadline", _TS)]
)
_LOG_ALERT_COLS = ["log_offset", "row_index", "id", KEY, TIME, "deadline", "door_id"]
_LOG_ALERT = T.StructType(
    [T.StructField("log_offset", T.LongType()), T.StructField("row_index", T.IntegerType()),
     T.StructField("id", T.IntegerType()), T.StructField(KEY, T.StringType()),
     T.StructField(TIME, _TS), T.StructField("deadline", _TS),
     T.StructField("door_id", T.IntegerType())]
)
_MATCH = T.StructType(
    [T.StructField(KEY, T.StringType()), T.StructField("exit_id", T.LongType()),
     T.StructField("exit_door_id", T.IntegerType()), T.StructField("exit_time", _TS),
     T.StructField("entry_id", T.LongType()), T.StructField("entry_door_id", T.IntegerType()),
     T.StructField("entry_time", _TS), T.StructField("gap_seconds", T.LongType()),
     T.StructField("deadline", _TS)]
)


def _root(spark: SparkSession, job: str, base: str) -> str:
    return storage.job_dir(spark, job, base)


def _log_shape(spark: SparkSession, base: str) -> DataFrame:
    """An empty change log with the stream's columns (to derive output schemas)."""
    return spark.read.parquet(f"{base.rstrip('/')}/change_log*.parquet").limit(0)


# --------------------------------------------------------------------------
# The swipe table read as a stream (in id order)
# --------------------------------------------------------------------------
def _swipe_matcher(spark, base, job, outputs, delay=STREAM_DELAY_SECONDS, max_files=None) -> IncrementalMatcher:
    spec = MatchSpec(
        order=[TIME, "id"],
        position=["id"],
        fields=["door_id", "door_status", KEY],
        delay=delay,
        outputs=outputs,
    )
    root = _root(spark, job, base)
    matcher = IncrementalMatcher(spark, f"{root}/ledger", spec)

    def process(batch: DataFrame, batch_id: int) -> None:
        unread = matcher.ledger.unread(batch, batch_id, ["id"])
        matcher.step(access.swipes_from_history(unread), batch_id)

    run_stream(table_stream(spark, base, "swipe_history", max_files), process, f"{root}/checkpoint")
    return matcher


def stream_exit_timeouts(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Strict 90-minute alerts computed continuously over the swipe table."""
    m = _swipe_matcher(spark, base, "stream_exit_timeouts", ("alerts",), max_files=max_files)
    return m.output("alerts", _SWIPE_ALERT)


def stream_overdue_returns(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """The relaxed 90-minute rule computed continuously over the swipe table."""
    m = _swipe_matcher(spark, base, "stream_overdue_returns", ("overdue",), max_files=max_files)
    return m.output("overdue", _SWIPE_ALERT)


def stream_return_matches(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Completed exit-entry matches emitted as they become final."""
    m = _swipe_matcher(spark, base, "stream_return_matches", ("matches",), max_files=max_files)
    return m.output("matches", _MATCH).drop("deadline")


def stream_exit_outcomes(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Every exit's strict outcome as the continuous matcher decides it.

    Final outcomes are emitted by the step that settles them; exits still
    open in the latest state are listed as ``pending``. One row per exit
    read, so the stream can be audited exit by exit against the batch
    outcomes (rows dropped as late aside).
    """
    m = _swipe_matcher(spark, base, "stream_exit_outcomes", ("outcomes",), max_files=max_files)
    return m.output("outcomes", OUTCOME_SCHEMA).unionByName(m.open_outcomes())


def stream_routed_outputs(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """One streaming matcher feeding two sinks: alerts and matches."""
    m = _swipe_matcher(spark, base, "stream_routed_outputs", ("alerts", "matches"), max_files=max_files)
    alerts = m.output("alerts", _SWIPE_ALERT).withColumn("route", F.lit("alert"))
    matches = m.output("matches", _MATCH).select(
        F.col("exit_id").alias("id"), KEY, F.col("exit_time").alias(TIME), "deadline",
        F.lit("match").alias("route"),
    )
    return alerts.unionByName(matches)


def stream_late_rows(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Swipes a matcher with a 10-minute lateness allowance must drop."""
    m = _swipe_matcher(
        spark, base, "stream_late_rows", ("late",), LATE_REPORT_DELAY_SECONDS, max_files
    )
    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField(KEY, T.StringType()),
         T.StructField("door_status", T.StringType()), T.StructField(TIME, _TS),
         T.StructField("lag_seconds", T.LongType())]
    )
    return m.output("late", schema)


# --------------------------------------------------------------------------
# The change log read as a stream (in log_offset order)
# --------------------------------------------------------------------------
def _log_spec(outputs=("alerts",), delay=STREAM_DELAY_SECONDS, within=access.REQUIRED_BOUND_SECONDS,
              order=None) -> MatchSpec:
    return MatchSpec(
        order=order or [TIME, "id", "log_offset", "row_index"],
        position=["log_offset", "row_index"],
        fields=["id", "door_id", "door_status", "event_type", KEY, "datetime", "kafka_ts"],
        within=within,
        delay=delay,
        outputs=outputs,
        alert_cols=_LOG_ALERT_COLS,
    )


def alert_stream(spark: SparkSession, source: DataFrame, root: str, doors: DataFrame | None = None) -> IncrementalMatcher:
    """The flagship as a continuous job over a change-log stream.

    Decodes each micro-batch (refused input goes to ``quarantine``), drops
    late swipes, matches strictly at 90 minutes and emits alerts; with
    ``doors`` it also emits the outbox and the door-enriched alerts.
    """
    matcher = IncrementalMatcher(spark, f"{root}/ledger", _log_spec())

    def process(batch: DataFrame, batch_id: int) -> None:
        # Decode the batch once; events and quarantine both read the decoded rows.
        found = decode.decoded(matcher.ledger.unread(batch, batch_id, LOG_KEY)).persist()
        events = decode.accepted(found, dedupe=False)
        matcher.ledger.emit("quarantine", batch_id, decode.refused(found))

        def extra(decided: DataFrame) -> dict[str, DataFrame]:
            outs: dict[str, DataFrame] = {}
            if doors is not None:
                alerts = decided.filter(F.col("outcome") == "timed_out").select(*_LOG_ALERT_COLS)
                enriched = with_doors(alerts, doors, ["door_name", "site_code", "is_perimeter"])
                outs["alerts_with_doors"] = enriched
                outs["outbox"] = enriched.select(
                    alert_id("exit_timeout", "log_offset", "row_index").alias("alert_id"),
                    "log_offset", "row_index", KEY, "deadline", "door_name",
                    render.timeout_message(F.col(KEY)).alias("message"),
                )
            return outs

        matcher.step(events, batch_id, extra=extra)
        found.unpersist()

    run_stream(source, process, f"{root}/checkpoint")
    return matcher


def alert_rows(m: IncrementalMatcher) -> DataFrame:
    return m.output("alerts", _LOG_ALERT).select(
        "log_offset", "row_index", "id", KEY, TIME, "deadline", F.lit("timed_out").alias("outcome")
    )


def exit_alert_stream(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Flagship stream: decode the change log, alert on exits not returned in 90 minutes."""
    source = table_stream(spark, base, "change_log", max_files)
    m = alert_stream(spark, source, _root(spark, "exit_alert_stream", base))
    return alert_rows(m)


_ANSWER = (
    f"log_offset bigint, row_index int, id int, {KEY} string, {TIME} timestamp, deadline timestamp, "
    "n_follow_ups bigint, follow_up struct<id:int,event_time:timestamp>"
)
_WATCH_REPORT = "swipes bigint, late bigint, exits bigint"


def watch_returns(spark: SparkSession, source: DataFrame, root: str) -> IncrementalMatcher:
    """The relaxed rule over a change-log stream: every exit with the entries that answered it.

    An exit is written once, when its 90 minutes and the allowance for late
    swipes are over. The output ``report`` has a row for each micro-batch: the
    swipes read, those dropped as late, and the exits written.
    """
    matcher = IncrementalMatcher(spark, f"{root}/ledger", _log_spec(outputs=("answers", "late")))

    def process(batch: DataFrame, batch_id: int) -> None:
        def report(counts: dict[str, int]) -> DataFrame:
            row = (counts["swipes"], counts.get("late", 0), counts.get("answers", 0))
            print(f"batch {batch_id}: {row[0]} swipes, {row[1]} late and dropped, {row[2]} exits settled", file=sys.stderr)
            return spark.createDataFrame([row], _WATCH_REPORT)

        events = decode.decode_events(matcher.ledger.unread(batch, batch_id, LOG_KEY), dedupe=False)
        matcher.step(events, batch_id, report=report)

    run_stream(source, process, f"{root}/checkpoint")
    return matcher


def return_watch_stream(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Every exit whose time is up, with the entries that answered it or as overdue."""
    source = table_stream(spark, base, "change_log", max_files)
    m = watch_returns(spark, source, _root(spark, "return_watch_stream", base))
    return m.output("answers", T.StructType.fromDDL(_ANSWER)).select(
        "log_offset", "row_index", "id", KEY, TIME, "deadline", F.col("n_follow_ups").alias("entries"),
        F.col("follow_up.id").alias("entry_id"), F.col(f"follow_up.{TIME}").alias("entry_time"),
        (F.col("n_follow_ups") == 0).alias("overdue"),
    )


def stream_alerts_with_doors(spark: SparkSession, base: str) -> DataFrame:
    """Flagship stream alerts with the door the person left by (doors read as a table)."""
    root = _root(spark, "stream_alerts_with_doors", base)
    m = alert_stream(spark, table_stream(spark, base, "change_log"), root, tables.doors(spark, base))
    schema = T.StructType(
        _LOG_ALERT.fields
        + [T.StructField("door_name", T.StringType()), T.StructField("site_code", T.StringType()),
           T.StructField("is_perimeter", T.BooleanType())]
    )
    return m.output("alerts_with_doors", schema).select(
        "log_offset", "row_index", "id", KEY, TIME, "deadline", "door_id",
        "door_name", "site_code", "is_perimeter",
    )


def stream_alert_outbox(spark: SparkSession, base: str) -> DataFrame:
    """Continuous outbox: one message per flagship alert, even across restarts."""
    root = _root(spark, "stream_alert_outbox", base)
    m = alert_stream(spark, table_stream(spark, base, "change_log"), root, tables.doors(spark, base))
    schema = T.StructType(
        [T.StructField("alert_id", T.StringType()), T.StructField("log_offset", T.LongType()),
         T.StructField("row_index", T.IntegerType()), T.StructField(KEY, T.StringType()),
         T.StructField("deadline", _TS), T.StructField("door_name", T.StringType()),
         T.StructField("message", T.StringType())]
    )
    return m.output("outbox", schema)


def stream_decoded_events(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Continuously decode the change log into an events table and a quarantine table."""
    root = _root(spark, "stream_decoded_events", base)
    ledger = Ledger(spark, f"{root}/ledger")

    def process(batch: DataFrame, batch_id: int) -> None:
        found = decode.decoded(ledger.unread(batch, batch_id, LOG_KEY)).persist()
        ledger.emit("events", batch_id, decode.accepted(found))
        ledger.emit("quarantine", batch_id, decode.refused(found))
        found.unpersist()
        ledger.commit(batch_id, {})

    run_stream(table_stream(spark, base, "change_log", max_files), process, f"{root}/checkpoint")
    schema = decode.decode_events(_log_shape(spark, base)).schema
    return ledger.output("events", schema)


def stream_reject_counts(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Messages and images per decode state for each hour of arrival, kept up to date.

    Every micro-batch adds its own counts; a message counts in the batch that
    first reads it, however late it comes. The result is the sum over batches.
    """
    root = _root(spark, "stream_reject_counts", base)
    ledger = Ledger(spark, f"{root}/ledger")

    def process(batch: DataFrame, batch_id: int) -> None:
        msgs = decode.messages(ledger.unread(batch, batch_id, LOG_KEY))
        once = decode.outcomes_of(msgs).dropDuplicates(["log_offset", "row_index", "state"])
        hour = utc_hour(F.col("kafka_ts")).alias("hour")
        ledger.emit("counts", batch_id, once.groupBy(hour, "state").agg(F.count("*").alias("n")))
        ledger.commit(batch_id, {})

    run_stream(table_stream(spark, base, "change_log", max_files), process, f"{root}/checkpoint")
    schema = T.StructType(
        [T.StructField("hour", _TS), T.StructField("state", T.StringType()), T.StructField("n", T.LongType())]
    )
    return ledger.output("counts", schema).groupBy("hour", "state").agg(F.sum("n").alias("n"))


def stream_swipe_table_mirror(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Keep the swipe table current: each micro-batch of the change log is merged into it."""
    root = _root(spark, "stream_swipe_table_mirror", base)
    table = KeyedTable(spark, f"{root}/table", "id", cl.SWIPE_ROW)
    if not table.state()["version"]:
        table.load(tables.swipe_history(spark, base).select(*table.schema.names))

    def process(batch: DataFrame, batch_id: int) -> None:
        # A batch that was merged before the stream stopped comes again with its number.
        if table.state()["notes"].get("batch", -1) < batch_id:
            table.merge(cl.swipe_merges(batch), {"batch": batch_id})

    run_stream(table_stream(spark, base, "change_log", max_files), process, f"{root}/checkpoint")
    return table.rows()


def stream_history_and_log_timeouts(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Continuous flagship alerts seeded from the snapshot, then fed by the log stream."""
    root = _root(spark, "stream_history_and_log_timeouts", base)
    spec = MatchSpec(
        order=[TIME, "id"],
        position=["log_offset", "row_index"],
        fields=["door_id", "door_status", KEY, "source"],
        outputs=("alerts",),
        alert_cols=["id", KEY, TIME, "deadline", "source"],
    )
    matcher = IncrementalMatcher(spark, f"{root}/ledger", spec)
    history = access.swipes_from_history(tables.swipe_history(spark, base))
    if matcher.ledger.latest() is None:
        seed = history.select(
            "id", "door_id", "door_status", KEY, TIME, F.lit("history").alias("source"),
            (-1 - F.col("id")).cast("long").alias("log_offset"), F.lit(-1).alias("row_index"),
        )
        matcher.step(seed, 0, check_late=False)
    known_ids = tables.swipe_history(spark, base).select("id")

    def process(batch: DataFrame, batch_id: int) -> None:
        step_id = batch_id + 1
        events = decode.decode_events(matcher.ledger.unread(batch, step_id, LOG_KEY), dedupe=False)
        first = events.groupBy(F.col("id").cast("long").alias("id")).agg(
            F.min(F.struct("log_offset", "row_index", "door_id", "door_status", KEY, TIME)).alias("e")
        ).persist()
        # Ids rise with insertion: only files that hold ids of the batch's range are read.
        low, high = first.agg(F.min("id"), F.max("id")).first()
        near = F.col("id").between(F.lit(low), F.lit(high))
        seen = matcher.ledger.output("log_ids", T.StructType([T.StructField("id", T.LongType())]), before=step_id)
        new = first.join(known_ids.where(near), "id", "left_anti").join(seen.where(near), "id", "left_anti")
        rows = new.select(
            "id", "e.door_id", "e.door_status", F.col(f"e.{KEY}").alias(KEY), F.col(f"e.{TIME}").alias(TIME),
            F.lit("log").alias("source"), "e.log_offset", "e.row_index",
        ).persist()
        matcher.ledger.emit("log_ids", step_id, rows.select("id").sortWithinPartitions("id"))
        matcher.step(rows, step_id)
        rows.unpersist()
        first.unpersist()

    run_stream(table_stream(spark, base, "change_log", max_files), process, f"{root}/checkpoint")
    schema = T.StructType(_SWIPE_ALERT.fields + [T.StructField("source", T.StringType())])
    return matcher.output("alerts", schema)


#: Steps between two micro-batches that are left for ticks of the clock.
TICKS = 1 << 20


class ArrivalAlerts:
    """Strict alerts on the arrival clock, printed as they come.

    The clock is the latest arrival time of all messages read, refused ones
    too. While no messages arrive it is the wall clock, so that exits still
    time out. Nothing that was emitted is ever taken back: micro-batches and
    ticks have steps of their own.
    """

    def __init__(self, spark: SparkSession, root: str, within: float, first_only: bool = False):
        spec = _log_spec(outputs=(), delay=None, within=within, order=[TIME, "log_offset", "row_index", "kafka_partition"])
        # Every partition of a topic counts its messages by itself.
        spec.position = [*spec.position, "kafka_partition"]
        spec.fields = [*spec.fields, "step"]
        self.spark, self.root, self.first_only = spark, root, first_only
        self.matcher = IncrementalMatcher(spark, f"{root}/ledger", spec)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch; one without messages is a tick of the clock."""
        self._step(batch.where("log_offset is not null"), (batch_id + 1) * TICKS)

    def tick(self, empty: DataFrame) -> None:
        """Move the clock while the log is quiet."""
        self._step(empty, (self.matcher.ledger.latest() or 0) + 1)

    def _step(self, batch: DataFrame, step: int) -> None:
        unread = self.matcher.ledger.unread(batch, step, LOG_KEY)
        newest = batch.agg(F.max(F.unix_micros("kafka_ts"))).first()[0]
        if newest is None:
            newest = int((time.time() - TRANSIT_SECONDS) * 1_000_000)
        events = decode.events_of(
            decode.messages(unread), clock="arrival", first_only=self.first_only, dedupe=False, keep=("kafka_partition",)
        )

        def extra(decided: DataFrame) -> dict[str, DataFrame]:
            # A match is new in the step that reads the later one of its two swipes.
            new_match = (F.col("outcome") == "matched") & (F.greatest("step", "next.step") == step)
            emitted = decided.filter((F.col("outcome") == "timed_out") | new_match)
            lines = F.posexplode(_console_lines()).alias("seq", "line")
            return {
                "emitted": emitted.select(*_ARRIVAL_OUTCOME.fieldNames()),
                "printed": emitted.select(*LOG_KEY, "row_index", lines),
            }

        self.matcher.step(events.withColumn("step", F.lit(step).cast("long")), step, extra=extra, now_us=newest)
        printed = self.spark.read.schema("line string").parquet(f"{self.root}/ledger/out/printed/batch={step}")
        lines = printed.take(SHOWN_LINES + 1)
        for row in lines[:SHOWN_LINES]:
            print(row.line, file=sys.stderr)
        if len(lines) > SHOWN_LINES:
            print(f"... {printed.count()} lines in all", file=sys.stderr)

    def outcomes(self) -> DataFrame:
        """Every exit that timed out or was matched, once."""
        return self.matcher.output("emitted", _ARRIVAL_OUTCOME)


_ARRIVAL_OUTCOME = T.StructType(
    [T.StructField("kafka_partition", T.IntegerType()), *_LOG_ALERT.fields[:-1], T.StructField("outcome", T.StringType())]
)


def _console_lines() -> F.Column:
    """What the console shows of a timed-out or matched exit."""
    names = ("id", "door_id", "door_status", "event_type", KEY, "datetime")
    exit_line = render.event_line(*(F.col(c) for c in names))
    entry_line = render.event_line(*(F.col("next")[c] for c in names))
    return F.when(
        F.col("outcome") == "timed_out",
        F.array(render.timeout_message(F.col(KEY)), exit_line, F.lit(render.TIMEOUT_END)),
    ).otherwise(F.array(F.concat(F.lit(render.MATCH_PREFIX), entry_line, F.lit(render.MATCH_SUFFIX)), entry_line))


def arrival_console_job(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Console alert job: change-log stream, arrival clock, 10-second strict pattern.

    Only the first row image of a message is decoded. Alerts and matches are
    printed to standard error and returned.
    """
    root = _root(spark, "arrival_console_job", base)
    job = ArrivalAlerts(spark, root, access.SHORT_BOUND_SECONDS, first_only=True)
    run_stream(table_stream(spark, base, "change_log", max_files), job.process, f"{root}/checkpoint")
    return job.outcomes().drop("kafka_partition")


def idle_stream_timeouts(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Arrival-clock alerts after 10 seconds that keep firing while the log is quiet.

    After the available messages the clock moves on to the current time, so
    every exit whose 10 seconds have passed alerts without a later message.
    """
    root = _root(spark, "idle_stream_timeouts", base)
    job = ArrivalAlerts(spark, root, access.SHORT_BOUND_SECONDS)
    run_stream(table_stream(spark, base, "change_log", max_files), job.process, f"{root}/checkpoint")
    job.tick(_log_shape(spark, base))
    return job.outcomes().where("outcome = 'timed_out'").drop("kafka_partition")


def live_alert_job(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """The alert service run over a stored log and the quiet time after it.

    Every exit ends as timed out or matched within 90 minutes of arrival time,
    or is dropped when another swipe comes between.
    """
    job = LiveAlerts(spark, table_stream(spark, base, "change_log", max_files), _root(spark, "live_alert_job", base))
    job.run_available()
    return job.outcomes()


# --------------------------------------------------------------------------
# Scheduled batch runs
# --------------------------------------------------------------------------
_MERGED_COLS = ["log_offset", "row_index", "id", "door_id", KEY, "datetime", TIME, "deadline"]
_MERGED = T.StructType(
    [T.StructField("log_offset", T.LongType()), T.StructField("row_index", T.IntegerType()),
     T.StructField("id", T.IntegerType()), T.StructField("door_id", T.IntegerType()),
     T.StructField(KEY, T.StringType()), T.StructField("datetime", T.StringType()),
     T.StructField(TIME, _TS), T.StructField("deadline", _TS)]
)

def incremental_alert_run(spark: SparkSession, base: str, root: str, upto_offset: int | None = None) -> DataFrame:
    """One scheduled run: decode the change log added since the last run, merge alerts.

    Open exits carry over in the ledger; a swipe at or before the horizon
    an earlier run reached is late. ``upto_offset`` caps what this run reads.
    Returns the alert table after the run.
    """
    spec = _log_spec(outputs=("alerts",), delay=0)
    spec.late_by = "run"
    spec.alert_cols = _MERGED_COLS
    matcher = IncrementalMatcher(spark, root, spec)
    last = matcher.ledger.latest()
    run_id = 0 if last is None else last + 1
    log = tables.change_log(spark, base)
    if upto_offset is not None:
        log = log.filter(F.col("log_offset") <= F.lit(upto_offset))
    pos = matcher.previous_meta(run_id).get("pos")
    unread = log if pos is None else log.filter(F.col("log_offset") > F.lit(pos))
    if pos is None or unread.limit(1).count() > 0:
        matcher.step(decode.decode_events(unread, dedupe=False), run_id)
    return matcher.output("alerts", _MERGED)


def incremental_alert_merge(spark: SparkSession, base: str) -> DataFrame:
    """Scheduled runs merging new flagship alerts into one table (this call is one run)."""
    root = _root(spark, "incremental_alert_merge", base)
    return incremental_alert_run(spark, base, root)


#: A day's swipes may come in so much later than its newest one.
REPORT_DELAY_SECONDS = 24 * 3600
_REPORT = "day date, messages bigint, refused bigint, swipes bigint, late bigint, alerts bigint, matches bigint"


def _day_start(day: int) -> F.Column:
    """The first instant of a UTC day, given as its number since 1970."""
    return F.timestamp_micros(F.lit(day * _DAY_US))


def alert_service_report(spark: SparkSession, base: str) -> DataFrame:
    """What each day's messages brought: refusals, late swipes, alerts and matches.

    Every call handles the days that the log has beyond the last one handled.
    A day is a batch, which counts its rows while it writes them.
    """
    spec = _log_spec(outputs=("alerts", "matches", "late"), delay=REPORT_DELAY_SECONDS)
    spec.late_by = "run"
    matcher = IncrementalMatcher(spark, _root(spark, "alert_service_report", base), spec)
    log, last = tables.change_log(spark, base), matcher.ledger.latest()
    if last is not None:
        log = log.where(F.col("kafka_ts") >= _day_start(last + 1))
    number = F.unix_date(utc_day(F.col("kafka_ts")))
    days = [r.day for r in log.select(number.alias("day")).distinct().collect()]
    for day in sorted(days):
        # Compared as it is stored, the time lets the reader skip the parts of the log that hold other days.
        within = (F.col("kafka_ts") >= _day_start(day)) & (F.col("kafka_ts") < _day_start(day + 1))
        brought = log.where(within)
        messages = brought.select("log_offset").distinct().count()
        found = decode.decoded(brought).persist()
        refused = matcher.ledger.emit("quarantine", day, decode.refused(found))

        def report(counts: dict[str, int], day=day, messages=messages, refused=refused) -> DataFrame:
            date = dt.date(1970, 1, 1) + dt.timedelta(days=day)
            matched = [counts.get(c, 0) for c in ("swipes", "late", "alerts", "matches")]
            return spark.createDataFrame([(date, messages, refused, *matched)], _REPORT)

        matcher.step(decode.accepted(found, dedupe=False), day, report=report)
        found.unpersist()
    return matcher.output("report", T.StructType.fromDDL(_REPORT))


def topic_tail_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Tail the change log: start at its newest messages, later resume where the last call ended.

    Each partition has a position of its own. Each call is one read; the
    result is every message ingested so far, each one once.
    """
    root = _root(spark, "topic_tail_ingest", base)
    ledger = Ledger(spark, f"{root}/ledger")
    last = ledger.latest()
    run_id = 0 if last is None else last + 1
    log = tables.change_log(spark, base)
    if last is None:
        read = log.groupBy("kafka_partition").agg((F.max("log_offset") - 1).alias("read"))
    else:
        ingested = ledger.output("ingested", log.schema)
        read = ingested.groupBy("kafka_partition").agg(F.max("log_offset").alias("read"))
    # One row for each partition of the topic.
    fresh = log.join(F.broadcast(read), "kafka_partition", "left").where("log_offset > coalesce(read, -1)")
    ledger.emit("ingested", run_id, fresh.dropDuplicates(list(LOG_KEY)).select(*log.columns))
    ledger.commit(run_id, {})
    return ledger.output("ingested", log.schema)
