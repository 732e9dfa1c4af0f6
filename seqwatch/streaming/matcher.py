"""Incremental strict matching: one step per micro-batch or scheduled run.

State between steps is small and bounded by time, not by history:

* ``m``   the greatest swipe time read so far, ``pos`` the greatest position,
  ``h``   the horizon (``m`` minus the lateness allowance);
* ``buffer`` the swipes with ``event_time > h - within``: every candidate
  still undecided, and every swipe that can still be its next one.

A step drops late rows, matches ``buffer`` plus the new rows with the
library's batch matcher at the new horizon, and emits only what became final
in this step:

* alerts: timed-out exits (their deadline passed the horizon in this step);
* matches: matched exits whose entry is at or before the new horizon and
  after the old one;
* overdue: relaxed-rule alerts, which become final the same way;
* answers: every exit with the entries before its deadline, once that has passed the horizon;
* outcomes: every exit's strict outcome once it is final (timed out, or
  matched or interrupted by a next swipe at or before the new horizon).

Rows that arrive later can never change an emitted row: a non-late row lies
after the old horizon, so it cannot fall before an emitted deadline or entry.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seqwatch.functions.time import seconds_between
from seqwatch.operators import access, sequence
from seqwatch.operators.access import KEY, TIME
from seqwatch.operators.ordered import prior_max
from seqwatch.streaming.ledger import Ledger


OUTCOME_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField(KEY, T.StringType()),
     T.StructField(TIME, T.TimestampType()), T.StructField("deadline", T.TimestampType()),
     T.StructField("outcome", T.StringType()), T.StructField("next_id", T.LongType())]
)


@dataclass
class MatchSpec:
    """What one incremental matcher does.

    ``order`` orders one person's swipes (time first); ``position`` is the
    read order used for lateness; ``delay`` is the lateness allowance in
    seconds (None: nothing is late and the horizon is the greatest time).
    ``late_by="row"`` compares each row with the rows read before it;
    ``late_by="run"`` compares it with the horizon reached by earlier steps.
    """

    order: Sequence[str]
    position: Sequence[str]
    fields: Sequence[str]
    within: float = access.REQUIRED_BOUND_SECONDS
    delay: float | None = 48 * 3600
    late_by: str = "row"
    outputs: Sequence[str] = ("alerts",)
    alert_cols: Sequence[str] = field(default_factory=list)


def _ts(us) -> F.Column:
    return F.timestamp_micros(F.lit(us).cast("long"))


def _settled() -> F.Column:
    return F.col("outcome").isin(sequence.MATCHED, sequence.INTERRUPTED)


def _outcome_cols() -> list[F.Column]:
    """One exit's outcome row: the exit, its deadline, the outcome and the next swipe's id."""
    next_id = F.when(_settled(), F.col("next")["id"]).cast("long")
    return [F.col("id").cast("long").alias("id"), F.col(KEY), F.col(TIME), F.col("deadline"),
            F.col("outcome"), next_id.alias("next_id")]


class IncrementalMatcher:
    def __init__(self, spark: SparkSession, root: str, spec: MatchSpec):
        self.spark = spark
        self.spec = spec
        self.ledger = Ledger(spark, root)
        self._held: list[DataFrame] = []

    def previous_meta(self, batch_id: int) -> dict:
        return self.ledger.meta(self.ledger.previous(batch_id))

    def step(
        self,
        rows: DataFrame,
        batch_id: int,
        check_late: bool = True,
        extra: Callable[[DataFrame], dict[str, DataFrame]] | None = None,
        now_us: int | None = None,
        report: Callable[[dict[str, int]], DataFrame] | None = None,
    ) -> None:
        """Process new ``rows``, each position once, as step ``batch_id``.

        ``extra`` receives the matched candidates and returns more outputs to
        emit. ``now_us`` is a time that the clock has reached whatever ``rows``
        hold: that of a refused message, or the wall clock while none arrive.
        ``report`` makes a row of the step's counts: those of its outputs and
        of the ``swipes`` read.
        """
        spec = self.spec
        prev = self.ledger.previous(batch_id)
        meta = self.ledger.meta(prev)
        m_prev, h_prev, pos_prev = meta.get("m"), meta.get("h"), meta.get("pos")
        cols = list(dict.fromkeys(list(spec.order) + list(spec.position) + list(spec.fields)))
        read = rows = rows.select(*cols).dropDuplicates(list(spec.position)).persist()
        if check_late and spec.delay is not None and spec.late_by == "row":
            # All that follows reads the rows with the time reached before each, so that is found only once.
            rows = prior_max(read, spec.position, TIME, "_m_before").persist()
        try:
            agg = rows.agg(
                F.max(F.unix_micros(F.col(TIME))).alias("m"),
                F.max(F.col(spec.position[0])).alias("pos"),
                F.count("*").alias("swipes"),
            ).first()
            if rows is not read:
                read.unpersist()
            m_new = max([v for v in (m_prev, agg["m"], now_us) if v is not None], default=None)
            pos_new = max([v for v in (pos_prev, agg["pos"]) if v is not None], default=None)
            delay_us = int((spec.delay or 0) * 1_000_000)
            h_new = None if m_new is None else m_new - delay_us

            fresh, late = self._split_late(rows, m_prev, h_prev, check_late)
            buffer = self.ledger.state(prev, "buffer")
            combined = fresh if buffer is None else buffer.select(*cols).unionByName(fresh)
            outs: dict[str, DataFrame] = {}
            if h_new is not None:
                outs = self._decide(combined, h_new, h_prev, extra)
                keep_after = h_new - int(spec.within * 1_000_000)
                new_buffer = combined.filter(F.col(TIME) > _ts(keep_after))
            else:
                new_buffer = combined
            if "late" in spec.outputs and late is not None:
                outs["late"] = late
            counts = {"swipes": agg["swipes"]} | {name: self.ledger.emit(name, batch_id, df) for name, df in outs.items()}
            if report:
                self.ledger.emit("report", batch_id, report(counts))
            for held in self._held:
                held.unpersist()
            self._held.clear()
            self.ledger.write_state(batch_id, "buffer", new_buffer)
            self.ledger.commit(batch_id, {"m": m_new, "h": h_new, "pos": pos_new})
        finally:
            rows.unpersist()

    def _split_late(self, rows, m_prev, h_prev, check_late):
        spec = self.spec
        if not check_late or spec.delay is None:
            return rows, None
        delay_us = int(spec.delay * 1_000_000)
        t_us = F.unix_micros(F.col(TIME))
        if spec.late_by == "run":
            if h_prev is None:
                return rows, None
            is_late = t_us <= F.lit(h_prev)
            return rows.filter(~is_late), rows.filter(is_late)
        m_before = F.greatest(F.col("_m_before"), F.lit(m_prev).cast("long"))
        flagged = rows.withColumn("_m_before", m_before)
        is_late = F.coalesce(t_us <= F.col("_m_before") - delay_us, F.lit(False))
        fresh = flagged.filter(~is_late).drop("_m_before")
        late = flagged.filter(is_late).select(
            *fresh.columns,
            ((F.col("_m_before") - t_us) / 1_000_000).cast("long").alias("lag_seconds"),
        )
        return fresh, late

    def _decide(self, combined, h_new, h_prev, extra) -> dict[str, DataFrame]:
        spec = self.spec
        horizon = _ts(h_new)
        outs: dict[str, DataFrame] = {}
        need_strict = any(o in spec.outputs for o in ("alerts", "matches", "outcomes")) or extra
        if need_strict:
            # Several outputs read the same decisions: compute them once.
            decided = access.exit_outcomes(
                combined, spec.within, horizon, order=list(spec.order), fields=list(spec.fields)
            ).persist()
            self._held.append(decided)
            if "alerts" in spec.outputs:
                outs["alerts"] = decided.filter(F.col("outcome") == sequence.TIMED_OUT).select(
                    *(spec.alert_cols or ["id", KEY, TIME, "deadline"])
                )
            if "matches" in spec.outputs:
                n = F.col("next")
                final = (n[TIME] <= horizon) & (
                    F.lit(True) if h_prev is None else n[TIME] > _ts(h_prev)
                )
                outs["matches"] = decided.filter(
                    (F.col("outcome") == sequence.MATCHED) & final
                ).select(
                    KEY,
                    F.col("id").alias("exit_id"),
                    F.col("door_id").alias("exit_door_id"),
                    F.col(TIME).alias("exit_time"),
                    n["id"].alias("entry_id"),
                    n["door_id"].alias("entry_door_id"),
                    n[TIME].alias("entry_time"),
                    seconds_between(F.col(TIME), n[TIME]).alias("gap_seconds"),
                    "deadline",
                    *[c for c in spec.fields if c not in ("id", "door_id", KEY, TIME, "deadline")],
                )
            if "outcomes" in spec.outputs:
                outs["outcomes"] = decided.filter(self._final(horizon, h_prev)).select(*_outcome_cols())
            if extra:
                outs.update(extra(decided))
        if "overdue" in spec.outputs:
            outs["overdue"] = access.overdue_returns(
                combined, spec.within, horizon, order=list(spec.order)
            ).select("id", KEY, TIME, "deadline")
        if "answers" in spec.outputs:
            found = access.answered_exits(combined, spec.within, list(spec.order), list(spec.fields))
            outs["answers"] = found.filter(F.col("deadline") <= horizon)
        return outs

    @staticmethod
    def _final(horizon: F.Column, h_prev: int | None) -> F.Column:
        """Outcomes that became final in this step.

        A timed-out exit is final once its deadline is at or before the
        horizon (earlier ones already left the buffer). A matched or
        interrupted exit is final once its next swipe is at or before the
        horizon, since rows read later lie after it; it is emitted in the
        step whose horizon first passes that swipe.
        """
        n_time = F.col("next")[TIME]
        new = F.lit(True) if h_prev is None else n_time > _ts(h_prev)
        timed_out = F.col("outcome") == sequence.TIMED_OUT
        return timed_out | (_settled() & (n_time <= horizon) & new)

    def open_outcomes(self) -> DataFrame:
        """Exits the latest state still holds undecided, as ``pending`` rows.

        Together with the emitted ``outcomes`` this gives every exit read
        (late rows aside) exactly one row.
        """
        version = self.ledger.latest()
        buffer = self.ledger.state(version, "buffer")
        if buffer is None:
            return self.spark.createDataFrame([], OUTCOME_SCHEMA)
        spec = self.spec
        h = self.ledger.meta(version).get("h")
        decided = access.exit_outcomes(
            buffer,
            spec.within,
            _ts(h) if h is not None else F.lit(None).cast("timestamp"),
            order=list(spec.order),
            fields=list(spec.fields),
        )
        if h is not None:
            decided = decided.filter(~self._final(_ts(h), None))
        return decided.select(*_outcome_cols()).select(
            "id", KEY, TIME, "deadline",
            F.lit(sequence.PENDING).alias("outcome"),
            F.lit(None).cast("long").alias("next_id"),
        )

    def output(self, name: str, schema: T.StructType) -> DataFrame:
        return self.ledger.output(name, schema)


def run_stream(source: DataFrame, process, checkpoint: str) -> None:
    """Run ``process`` over every micro-batch available now, then stop.

    The checkpoint holds the source offsets; a restart resumes after the
    last committed batch and replays an unfinished one with the same id.
    """
    start_stream(source, process, checkpoint, availableNow=True).awaitTermination()


def start_stream(source: DataFrame, process, checkpoint: str, **trigger) -> StreamingQuery:
    """Start ``process`` on every micro-batch; it goes on in the background."""
    stream = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return stream.trigger(**trigger).start()

