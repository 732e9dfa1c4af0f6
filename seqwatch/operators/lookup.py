"""Joins against small dimension tables (doors) with a checked broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension table (rows) that is shipped to every task.
BROADCAST_MAX_ROWS = 1_000_000


def join_small(
    df: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``df`` with ``small``, broadcasting ``small`` only when it is small.

    The row count of ``small`` is measured first (a cheap job over a
    dimension table); above ``max_rows`` an ordinary shuffle join is used.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if small.count() <= max_rows:
        return df.join(F.broadcast(small), keys, how)
    return df.join(small, keys, how)


def with_doors(swipes: DataFrame, doors: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left-join door attributes ``cols`` by ``door_id``; never drops or repeats rows.

    Door ids are unique in the door table; a null or unknown door_id gets
    nulls.
    """
    return join_small(swipes, doors.select("door_id", *cols), "door_id", "left")
