"""Matches that don't overlap: after a match the search goes on behind it.

Whether a row starts a match depends on all rows of its key before it, but
only through one small number: how many rows the last match still covers. A
stretch of rows turns each such number into another. So the slices of a hot
key are first gone through for every number they could start with; the real
ones follow from slice to slice, and then each slice is decided by itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqwatch.operators.ordered import MAX_SLICES, SLICE_ROWS, slice_hot_keys, with_following


def _next_covered(covered: int, fits: bool, size: int) -> int:
    """Rows that a match still covers after this one."""
    return covered - 1 if covered else size - 1 if fits else 0


def disjoint_matches(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size: int,
    fits: Column,
    fields: Sequence[str] = (),
    slice_rows: int = SLICE_ROWS,
    max_slices: int = MAX_SLICES,
) -> DataFrame:
    """Rows that start a match of ``size`` consecutive rows of their key, with the others in ``following``.

    ``fits`` tells of a row and its ``following`` rows (``order`` and
    ``fields``) whether they are a match. Each row belongs to one match at
    most; of two that overlap the earlier one counts. ``order`` is total and
    starts with a timestamp.
    """
    keys, order = list(keys), list(order)
    rows = with_following(events, keys, order, fields, size - 1, "following", slice_rows, max_slices)
    rows = rows.withColumn("_fits", F.coalesce(fits & (F.size("following") == size - 1), F.lit(False)))
    rows = slice_hot_keys(rows, keys, order[0], slice_rows, max_slices)
    part = [*keys, "_slice"]

    def in_order(df: DataFrame) -> DataFrame:
        return df.repartition(*part).sortWithinPartitions(*part, *order)

    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What each number of covered rows becomes over a slice; one row for each slice."""
        at, ends = None, []
        for batch in batches:
            done = []
            for *place, fitting in batch.itertuples(index=False, name=None):
                if place != at:
                    if at is not None:
                        done.append((*at, ends))
                    at, ends = place, list(range(size))
                ends = [_next_covered(c, fitting, size) for c in ends]
            yield pd.DataFrame(done, columns=[*part, "ends"])
        if at is not None:
            yield pd.DataFrame([(*at, ends)], columns=[*part, "ends"])

    def follow(slices: pd.DataFrame) -> pd.DataFrame:
        slices, covered, starts = slices.sort_values("_slice"), 0, []
        for ends in slices["ends"]:
            starts.append(covered)
            covered = ends[covered]
        return slices[part].assign(_covered=starts)

    hot = rows.where("_slice_width is not null").select(*part, *(c for c in order if c not in part), "_fits")
    part_schema = [f for f in hot.schema if f.name in part]
    ends = in_order(hot).select(*part, "_fits").mapInPandas(
        turn, T.StructType([*part_schema, T.StructField("ends", T.ArrayType(T.IntegerType()))])
    )
    starts = ends.groupBy(*keys).applyInPandas(follow, T.StructType([*part_schema, T.StructField("_covered", T.IntegerType())]))

    # One row for each slice of a hot key: as many as max_slices and the hot keys allow.
    placed = rows.join(F.broadcast(starts), part, "left").na.fill(0, ["_covered"])

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, covered = None, 0
        for batch in batches:
            chosen = []
            for *place, first, fitting in batch[[*part, "_covered", "_fits"]].itertuples(index=False, name=None):
                if place != at:
                    at, covered = place, first
                chosen.append(not covered and fitting)
                covered = _next_covered(covered, fitting, size)
            yield batch.loc[chosen, kept]

    kept = [*events.columns, "following"]
    schema = placed.select(*kept).schema
    return in_order(placed).mapInPandas(choose, schema)
