"""Live alerts with state and timers per person.

Spark keeps each person's open exit in its state store and a timer at the
exit's deadline. The next swipe settles the exit, or the timer does. A
micro-batch thus costs what its own persons cost, however many are known.

Time is the arrival time of messages. While none arrive, ticks written to a
folder beside the topic move it on. They are only written when everything has
been read, so a backlog never makes the clock run ahead of the messages.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from seqwatch import storage
from seqwatch.functions import render
from seqwatch.operators import access, decode, sequence
from seqwatch.operators.access import KEY, TIME
from seqwatch.streaming.matcher import start_stream

#: Lines of a micro-batch that the console shows; all outcomes are stored.
SHOWN_LINES = 1000
#: Seconds that a message may be under way before the quiet clock passes it.
TRANSIT_SECONDS = 10
#: Messages that arrive in one instant can lie in two micro-batches; the watermark leaves them this long.
SAME_INSTANT = "1 second"

_SWIPE = "kafka_partition int, log_offset bigint, row_index int, id int, door_id int, door_status string, event_type int, datetime string, at bigint"
_FIELDS = [f.split()[0] for f in _SWIPE.split(", ")]
_OUTCOME = (
    f"kafka_partition int, log_offset bigint, row_index int, id int, {KEY} string, at bigint, deadline bigint, outcome string, "
    "exit struct<id: int, door_id: int, door_status: string, event_type: int, datetime: string>, "
    "next struct<id: int, door_id: int, door_status: string, event_type: int, datetime: string>"
)
_SHOWN = ("id", "door_id", "door_status", "event_type", "datetime")
_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class OpenExits(StatefulProcessor):
    """Settles each exit of a person by the next swipe or by time; times are microseconds."""

    def __init__(self, within: float):
        self.within = int(within * 1_000_000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", _SWIPE)
        self.read = handle.getMapState("read", "kafka_partition int", "log_offset bigint")

    def _outcome(self, person: str, left: tuple, outcome: str, next_swipe: tuple | None = None) -> Row:
        exit_, following = (dict(zip(_FIELDS, s, strict=True)) if s else None for s in (left, next_swipe))
        shown = lambda swipe: {c: swipe[c] for c in _SHOWN} if swipe else None
        key = {c: exit_[c] for c in ("kafka_partition", "log_offset", "row_index", "id")}
        return Row(**key, **{KEY: person}, at=exit_["at"], deadline=exit_["at"] + self.within, outcome=outcome,
                   exit=shown(exit_), next=shown(following))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        swipes = {s[:3]: s for s in (tuple(row[c] for c in _FIELDS) for row in rows)}
        # Offsets of a partition only rise, so what is not beyond the last one was delivered before.
        known = {p: (self.read.getValue((p,)) or (-1,))[0] for p in {s[0] for s in swipes}}
        swipes = [s for s in swipes.values() if s[1] > known[s[0]]]
        if not swipes:
            return
        at, offset, row_index = _FIELDS.index("at"), 1, 2
        swipes.sort(key=lambda s: (s[at], s[offset], s[row_index], s[0]))
        for partition in {s[0] for s in swipes}:
            self.read.updateValue((partition,), (max(s[offset] for s in swipes if s[0] == partition),))
        left = before = self.open.get()
        for swipe in swipes:
            if left and swipe[at] >= left[at] + self.within:
                yield self._outcome(key[0], left, sequence.TIMED_OUT)
            elif left and swipe[5] == access.ENTRY_STATUS:
                yield self._outcome(key[0], left, sequence.MATCHED, swipe)
            left = swipe if swipe[5] == access.EXIT_STATUS else None
        if before and before != left:
            self.handle.deleteTimer(self._due(before))
        if left is None:
            self.open.clear()
        elif left != before:
            self.open.update(left)
            self.handle.registerTimer(self._due(left))

    def _due(self, left: tuple) -> int:
        """Milliseconds at which an exit's deadline has passed."""
        return -(-(left[_FIELDS.index("at")] + self.within) // 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        left = self.open.get()
        if left:
            self.open.clear()
            yield self._outcome(key[0], left, sequence.TIMED_OUT)

    def close(self) -> None:
        pass


class LiveAlerts:
    """The alert service on ``topic`` (the columns of ``kafka_change_log``), with all it keeps below ``root``.

    A restart resumes every partition where it stopped. Refused messages are
    skipped. An outcome is given out once and never withdrawn.
    """

    def __init__(self, spark: SparkSession, topic: DataFrame, root: str, within: float = access.REQUIRED_BOUND_SECONDS):
        self.spark, self.topic, self.root, self.within = spark, topic, root.rstrip("/"), within

    def tick(self) -> None:
        """Tell the service that all messages up to now have been read."""
        now = time.time()
        at = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime(now - TRANSIT_SECONDS))
        storage.write_text(self.spark, f"{self.root}/clock/{int(now * 1000)}.json", f'{{"kafka_ts": "{at}"}}\n')

    def _found(self) -> DataFrame:
        storage.make_folder(self.spark, f"{self.root}/clock")
        clock = self.spark.readStream.schema("kafka_ts timestamp").option("cleanSource", "delete").json(f"{self.root}/clock")
        clock = clock.select(*(F.col(f.name) if f.name == "kafka_ts" else F.lit(None).cast(f.dataType).alias(f.name) for f in self.topic.schema))
        messages = decode.messages(self.topic.unionByName(clock).withWatermark("kafka_ts", SAME_INSTANT))
        swipes = decode.events_of(messages, clock="arrival", dedupe=False, keep=("kafka_partition",))
        swipes = swipes.select(KEY, *_FIELDS[:-1], F.unix_micros(TIME).alias("at"), "kafka_ts")
        return swipes.groupBy(KEY).transformWithState(OpenExits(self.within), _OUTCOME, "Append", "EventTime")

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"{self.root}/outcomes/batch={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        stored = self.spark.read.schema(batch.schema).parquet(folder)
        lines = stored.select(F.explode(_lines()).alias("line")).take(SHOWN_LINES)
        for row in lines:
            print(row.line, file=sys.stderr)
        if len(lines) == SHOWN_LINES:
            print(f"... {stored.count()} alerts and matches in all", file=sys.stderr)

    def start(self, **trigger) -> StreamingQuery:
        before = self.spark.conf.get(_STORE)
        self.spark.conf.set(_STORE, _ROCKSDB)  # the store that keeps timers; a query takes it over when it starts
        try:
            return start_stream(self._found(), self._deliver, f"{self.root}/checkpoint", **trigger)
        finally:
            self.spark.conf.set(_STORE, before)

    def run_available(self) -> None:
        """Read what the topic holds, then let the clock run on to now."""
        self.start(availableNow=True).awaitTermination()
        self.tick()
        self.start(availableNow=True).awaitTermination()

    def outcomes(self) -> DataFrame:
        """Every exit that timed out or was matched, once."""
        schema = T.StructType.fromDDL(_OUTCOME)
        if not storage.path_exists(self.spark, f"{self.root}/outcomes"):
            return self.spark.createDataFrame([], schema).select(*_result())
        return self.spark.read.schema(schema).parquet(f"{self.root}/outcomes").select(*_result())


def _result() -> list:
    return ["kafka_partition", "log_offset", "row_index", "id", KEY, F.timestamp_micros("at").alias(TIME),
            F.timestamp_micros("deadline").alias("deadline"), "outcome"]


def _lines() -> F.Column:
    """What the console shows of a timed-out or matched exit."""
    line = lambda swipe: render.event_line(*(F.col(KEY) if c == KEY else F.col(swipe)[c] for c in (*_SHOWN[:4], KEY, "datetime")))
    return F.when(
        F.col("outcome") == sequence.TIMED_OUT,
        F.array(render.timeout_message(F.col(KEY)), line("exit"), F.lit(render.TIMEOUT_END)),
    ).otherwise(F.array(F.concat(F.lit(render.MATCH_PREFIX), line("next"), F.lit(render.MATCH_SUFFIX)), line("next")))


class QuietClock(StreamingQueryListener):
    """Ticks for a running service whenever its query has nothing to read."""

    def __init__(self, job: LiveAlerts):
        self.job, self.query_id = job, None

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        if str(event.id) == self.query_id:
            self.job.tick()

    def onQueryTerminated(self, event) -> None:
        pass


def start_live_alerts(spark: SparkSession, topic: DataFrame, root: str, every: str = "10 seconds") -> tuple[LiveAlerts, StreamingQuery]:
    """Start the alert service on a live topic; it runs until the query is stopped."""
    job = LiveAlerts(spark, topic, root)
    clock = QuietClock(job)
    spark.streams.addListener(clock)
    query = job.start(processingTime=every)
    clock.query_id = query.id
    return job, query
