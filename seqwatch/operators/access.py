"""The door-access rules: swipes, exits, entries and the absence alerts.

A swipe is a badge read at a door. ``door_status`` is ``'0'`` when the door
closed, ``'1'`` for an entry and ``'2'`` for an exit; only exact text counts.
The flagship rule raises an alert when someone badges out and the very next
swipe is not an entry within the bound (the strict pattern); the required
rule raises one when no entry at all comes within the bound (relaxed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqwatch.operators import sequence
from seqwatch.operators.ordered import MAX_SLICES, SLICE_ROWS

#: door_status text of an entry and of an exit.
ENTRY_STATUS = "1"
EXIT_STATUS = "2"
#: The required time bound (90 minutes) and a short 10-second bound used by the
#: arrival-clock console jobs and for comparisons.
REQUIRED_BOUND_SECONDS = 5400
SHORT_BOUND_SECONDS = 10

KEY = "employee_sys_no"
TIME = "event_time"
SWIPE_FIELDS = ["id", "door_id", "door_status", "event_type", "employee_sys_no"]


def is_exit(status: Column | None = None) -> Column:
    s = F.col("door_status") if status is None else status
    return s == F.lit(EXIT_STATUS)


def is_entry(status: Column | None = None) -> Column:
    s = F.col("door_status") if status is None else status
    return s == F.lit(ENTRY_STATUS)


def swipes_from_history(history: DataFrame) -> DataFrame:
    """Swipes usable for matching: rows with a person and a swipe time.

    ``event_time`` is the swipe's own ``event_date``.
    """
    return history.filter(
        F.col("employee_sys_no").isNotNull() & F.col("event_date").isNotNull()
    ).select(*SWIPE_FIELDS, F.col("event_date").alias(TIME))


def exit_outcomes(
    swipes: DataFrame,
    within: int | float | Column = REQUIRED_BOUND_SECONDS,
    horizon: Column | None = None,
    order: list[str] | None = None,
    fields: list[str] | None = None,
    first: Column | None = None,
    then: Column | None = None,
    slice_rows: int = SLICE_ROWS,
    max_slices: int = MAX_SLICES,
    distinct_on: list[str] | None = None,
) -> DataFrame:
    """Strict exit-then-entry outcomes, one row per exit.

    Rows keep the swipe's columns and gain ``deadline``, ``outcome`` and
    ``next`` (the employee's next swipe: ``order`` + ``fields`` + ``_then``).
    """
    order = order or [TIME, "id"]
    fields = fields if fields is not None else SWIPE_FIELDS
    return sequence.strict_outcomes(
        swipes,
        [KEY],
        order,
        is_exit() if first is None else first,
        is_entry() if then is None else then,
        within,
        horizon,
        fields,
        slice_rows,
        max_slices,
        distinct_on or (),
    )


def overdue_returns(
    swipes: DataFrame,
    within: int | float = REQUIRED_BOUND_SECONDS,
    horizon: Column | None = None,
    order: list[str] | None = None,
    slice_rows: int = SLICE_ROWS,
    max_slices: int = MAX_SLICES,
) -> DataFrame:
    """Exits with no entry by the same person before the deadline (relaxed rule)."""
    return sequence.overdue(
        swipes,
        [KEY],
        order or [TIME, "id"],
        is_exit(),
        is_entry(),
        within,
        horizon,
        slice_rows,
        max_slices,
    )


def next_entries(
    swipes: DataFrame,
    order: list[str] | None = None,
    fields: list[str] | None = None,
    slice_rows: int = SLICE_ROWS,
    max_slices: int = MAX_SLICES,
) -> DataFrame:
    """Exits with ``follow_up``: the person's first later entry (or null)."""
    return sequence.first_follow_ups(
        swipes,
        [KEY],
        order or [TIME, "id"],
        is_exit(),
        is_entry(),
        fields if fields is not None else SWIPE_FIELDS,
        slice_rows,
        max_slices,
    )


def answered_exits(
    swipes: DataFrame,
    within: int | float = REQUIRED_BOUND_SECONDS,
    order: list[str] | None = None,
    fields: list[str] | None = None,
    slice_rows: int = SLICE_ROWS,
    max_slices: int = MAX_SLICES,
) -> DataFrame:
    """Exits with ``n_follow_ups``, the person's entries before the deadline, and the first as ``follow_up``."""
    return sequence.answered(
        swipes,
        [KEY],
        order or [TIME, "id"],
        is_exit(),
        is_entry(),
        within,
        fields if fields is not None else SWIPE_FIELDS,
        slice_rows,
        max_slices,
    )
