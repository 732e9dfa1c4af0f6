"""Batch sequence matching per key: strict next-step patterns and relaxed rules.

Semantics of the strict two-step pattern (first step, then the very next
event must be the second step, within ``within`` seconds of the first):

* order each key's events by ``order`` (time first, then tie breakers);
* every event meeting the first-step condition opens a candidate with
  ``deadline = time + within``;
* let ``n`` be the key's next event. ``matched`` when ``n`` comes before the
  deadline and meets the second-step condition; ``interrupted`` when it comes
  before the deadline and does not; otherwise ``timed_out`` when the deadline
  is at or before the horizon ``H`` and ``pending`` when it is after it;
* an event exactly at the deadline is too late; a null condition is false.

The relaxed rule looks for the first later event meeting the second-step
condition, whatever comes in between, so one return can close several
candidates and nothing is interrupted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqwatch.functions.time import plus_seconds
from seqwatch.operators.ordered import MAX_SLICES, SLICE_ROWS, with_following, with_next

MATCHED = "matched"
INTERRUPTED = "interrupted"
TIMED_OUT = "timed_out"
PENDING = "pending"
OUTCOMES = (MATCHED, INTERRUPTED, TIMED_OUT, PENDING)


def horizon_of(events: DataFrame, time_col: str) -> Column:
    """The greatest event time, as a scalar subquery usable in any expression."""
    return events.agg(F.max(time_col)).scalar()


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def strict_outcomes(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first: Column,
    then: Column,
    within: int | float | Column,
    horizon: Column | None = None,
    fields: Sequence[str] = (),
    slice_rows: int = SLICE_ROWS,
    max_slices: int = MAX_SLICES,
    distinct_on: Sequence[str] = (),
) -> DataFrame:
    """One row per first-step event with ``deadline``, ``outcome`` and ``next``.

    ``next`` is a struct of the key's next event (``order`` + ``fields`` +
    ``_then``, the second-step flag), kept for every outcome so callers can
    report the swipe that completed or cancelled a candidate. ``within`` may
    be a column, e.g. when one pass evaluates several bounds.
    """
    t = order[0]
    h = horizon if horizon is not None else horizon_of(events, t)
    cands = strict_candidates(
        events, keys, order, first, then, fields, slice_rows, max_slices, distinct_on
    )
    return classify(cands, t, within, h)


def strict_candidates(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first: Column,
    then: Column,
    fields: Sequence[str] = (),
    slice_rows: int = SLICE_ROWS,
    max_slices: int = MAX_SLICES,
    distinct_on: Sequence[str] = (),
) -> DataFrame:
    """First-step events with ``next`` (the key's next event), not yet classified.

    The next event does not depend on the bound, so one pass can be
    classified under several bounds.
    """
    flagged = events.withColumn("_first", _flag(first)).withColumn("_then", _flag(then))
    nxt = with_next(
        flagged, keys, order, list(fields) + ["_then"], "next", None, slice_rows, max_slices,
        distinct_on,
    )
    return nxt.filter(F.col("_first")).drop("_first", "_then")


def classify(candidates: DataFrame, time_col: str, within, horizon: Column) -> DataFrame:
    """Add ``deadline`` and ``outcome`` to rows that carry a ``next`` struct."""
    deadline = plus_seconds(F.col(time_col), within)
    n = F.col("next")
    in_time = n.isNotNull() & (n[time_col] < F.col("deadline"))
    return candidates.withColumn("deadline", deadline).withColumn(
        "outcome",
        F.when(in_time & n["_then"], F.lit(MATCHED))
        .when(in_time, F.lit(INTERRUPTED))
        .when(F.col("deadline") <= horizon, F.lit(TIMED_OUT))
        .otherwise(F.lit(PENDING)),
    )


def handle_outcomes(
    outcomes: DataFrame,
    on_match: Callable[[Column, Column], Column],
    on_timeout: Callable[[Column], Column],
) -> DataFrame:
    """The rows that the caller's handlers make of matches and timed-out candidates.

    ``on_match`` gets the candidate and the event that completed it,
    ``on_timeout`` the candidate alone, all as structs. Each returns an array
    of structs with the same fields, one for each output row; an empty or null
    array gives none. Interrupted and pending candidates give no rows.
    """
    first = F.struct(*[c for c in outcomes.columns if c != "next"])
    rows = F.when(F.col("outcome") == MATCHED, on_match(first, F.col("next"))).when(
        F.col("outcome") == TIMED_OUT, on_timeout(first)
    )
    return outcomes.select(F.inline(rows))


def first_follow_ups(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first: Column,
    then: Column,
    fields: Sequence[str] = (),
    slice_rows: int = SLICE_ROWS,
    max_slices: int = MAX_SLICES,
) -> DataFrame:
    """First-step events with ``follow_up``: the first later second-step event.

    Events in between do not matter. ``follow_up`` holds ``order`` + ``fields``
    and is null when the key has no later second-step event.
    """
    flagged = events.withColumn("_first", _flag(first)).withColumn("_then", _flag(then))
    nxt = with_next(
        flagged, keys, order, list(fields), "follow_up", F.col("_then"), slice_rows, max_slices
    )
    return nxt.filter(F.col("_first")).drop("_first", "_then")


def overdue(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first: Column,
    then: Column,
    within: int | float,
    horizon: Column | None = None,
    slice_rows: int = SLICE_ROWS,
    max_slices: int = MAX_SLICES,
) -> DataFrame:
    """Relaxed rule: first-step events with no second-step event before the deadline.

    Only candidates whose deadline is at or before the horizon are returned.
    """
    t = order[0]
    h = horizon if horizon is not None else horizon_of(events, t)
    fu = first_follow_ups(events, keys, order, first, then, (), slice_rows, max_slices)
    fu = fu.withColumn("deadline", plus_seconds(F.col(t), within))
    closed = F.col("follow_up").isNotNull() & (F.col("follow_up")[t] < F.col("deadline"))
    return fu.filter(~closed & (F.col("deadline") <= h))


def answered(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first: Column,
    then: Column,
    within: int | float,
    fields: Sequence[str] = (),
    slice_rows: int = SLICE_ROWS,
    max_slices: int = MAX_SLICES,
) -> DataFrame:
    """First-step events with the second-step events that follow before their ``deadline``.

    Adds ``n_follow_ups`` and the first of them as ``follow_up`` (``order`` +
    ``fields``), null when there is none. ``order`` must tell a key's events
    apart. No pairs are formed: every candidate sets a mark at its deadline,
    and the follow-ups after the candidate less those after its mark lie between.
    """
    keys, order = list(keys), list(order)
    flagged = events.withColumns(
        {"_first": _flag(first), "_then": _flag(then), "deadline": plus_seconds(F.col(order[0]), within)}
    )
    # A mark stands before the events of its moment, as an event at the deadline comes too late.
    marks = F.when(F.col("_first"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    placed = flagged.withColumn("_event", F.explode(marks))
    placed = placed.withColumn("_at", F.when(F.col("_event"), F.col(order[0])).otherwise(F.col("deadline")))
    counted = with_next(
        placed, keys, ["_at", "_event", *order], list(fields), "follow_up", F.col("_event") & F.col("_then"),
        slice_rows, max_slices, count="_after",
    ).filter(F.col("_first"))
    rest = [c for c in events.columns if c not in (*keys, *order)] + ["deadline"]
    n = F.max("_after") - F.min("_after")
    found = counted.groupBy(*dict.fromkeys([*keys, *order])).agg(
        *(F.first(c).alias(c) for c in rest), n.alias("n_follow_ups"), F.min("follow_up").alias("follow_up")
    )
    return found.withColumn("follow_up", F.when(F.col("n_follow_ups") > 0, F.col("follow_up").dropFields("_at", "_event")))


def strict_chain(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    steps: Sequence[Column],
    within: int | float,
    fields: Sequence[str] = (),
    slice_rows: int = SLICE_ROWS,
    max_slices: int = MAX_SLICES,
) -> DataFrame:
    """Matches of a strict chain of steps: each step is the very next event.

    Every event meeting ``steps[0]`` opens a candidate; step ``k + 1`` must be
    the key's event right after step ``k`` and meet ``steps[k + 1]``; the last
    step must come before ``first time + within``. Matches may overlap.

    One row per match: the key columns and struct columns ``step0`` ...
    ``stepN`` (``order`` + ``fields``). One window pass supplies each event's
    following events, so no join is needed.
    """
    keys, order = list(keys), list(order)
    t = order[0]
    flags = [f"_s{k}" for k in range(len(steps))]
    flagged = events
    for name, cond in zip(flags, steps):
        flagged = flagged.withColumn(name, _flag(cond))
    carried = list(dict.fromkeys(list(fields) + flags[1:]))
    depth = len(steps) - 1
    linked = with_following(
        flagged, keys, order, carried, depth, "_following", slice_rows, max_slices
    )
    payload = list(dict.fromkeys(order + list(fields)))
    nxt = F.col("_following")
    ok = F.lit(True) if depth == 0 else F.size(nxt) >= depth
    for k in range(1, len(steps)):
        ok = ok & nxt[k - 1][flags[k]]
    last_time = F.col(t) if depth == 0 else nxt[depth - 1][t]
    matched = linked.filter(F.col(flags[0]) & ok & (last_time < plus_seconds(F.col(t), within)))
    step0 = F.struct(*[F.col(c) for c in payload]).alias("step0")
    later = [
        F.struct(*[nxt[k - 1][c].alias(c) for c in payload]).alias(f"step{k}")
        for k in range(1, len(steps))
    ]
    return matched.select(*keys, step0, *later)
