"""Per-key "next row" lookups that stay balanced when one key is huge.

Sequence matching needs, for every row, the key's next row in a total order
(or the next row that satisfies a condition). A plain window
``partitionBy(key).orderBy(...)`` sends every row of a key to one task, and a
shared badge or a bot account can hold a third of all rows.

Here a key is split into time slices when it is hot:

1. Count rows per key (a map-side combined aggregation, one row per key).
   A key is hot when it holds more than ``threshold`` rows, where
   ``threshold = max(slice_rows, total / max_slices)``; at most
   ``max_slices`` keys can be hot, so the hot-key table has a proven bound and
   is broadcast.
2. A hot key's rows are cut into time slices of about ``threshold`` rows each
   (uniform width over the key's time span, at least one microsecond); a
   normal key is one slice. Slices are monotone in time, so ordering by
   (slice, order) equals ordering by order.
3. The window runs over (key, slice): lead or a running minimum inside the
   slice, all JVM-side.
4. Rows whose answer lies in a later slice take it from a table holding, per
   hot slice, the first qualifying row of all later slices. That table has at
   most about ``max_slices`` rows (one per hot slice), so it is broadcast too.

The result is exact; slicing changes only how the work is spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows a hot key's slice should hold (one sort task's worth of work).
SLICE_ROWS = 2_000_000
#: Upper bound on the number of hot slices over the whole input.
MAX_SLICES = 100_000

_SLICE = "_slice"
_WIDTH = "_slice_width"


def hot_threshold(total: Column, slice_rows: int = SLICE_ROWS, max_slices: int = MAX_SLICES) -> Column:
    """Rows above which a key is hot: ``max(slice_rows, total / max_slices)``.

    ``total`` is the row count as a scalar subquery, so it stays on the cluster.
    """
    return F.greatest(F.lit(slice_rows).cast("double"), total / F.lit(float(max_slices)))


def slice_width(n: Column, t0_us: Column, t1_us: Column, threshold: Column) -> Column:
    """Slice width in microseconds that gives a hot key's slices about ``threshold`` rows."""
    return F.greatest(
        F.lit(1).cast("long"), F.floor((t1_us - t0_us + 1) * threshold / n).cast("long")
    )


def slice_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    slice_rows: int = SLICE_ROWS,
    max_slices: int = MAX_SLICES,
) -> DataFrame:
    """Add ``_slice`` (0 for normal keys) and ``_slice_width`` (null for normal keys)."""
    t_us = F.unix_micros(F.col(time_col))
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(t_us).alias("_t0"), F.max(t_us).alias("_t1")
    )
    total = df.agg(F.count(F.lit(1))).scalar()
    threshold = hot_threshold(total, slice_rows, max_slices)
    hot = stats.filter(F.col("_n") > threshold).select(
        *keys, slice_width(F.col("_n"), F.col("_t0"), F.col("_t1"), threshold).alias(_WIDTH)
    )
    # At most max_slices keys pass the filter, so the broadcast side is bounded.
    joined = df.join(F.broadcast(hot), list(keys), "left")
    return joined.withColumn(
        _SLICE,
        F.when(F.col(_WIDTH).isNull(), F.lit(0).cast("long")).otherwise(
            F.floor(t_us / F.col(_WIDTH)).cast("long")
        ),
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    name: str = "next",
    where: Column | None = None,
    slice_rows: int = SLICE_ROWS,
    max_slices: int = MAX_SLICES,
    distinct_on: Sequence[str] = (),
    count: str | None = None,
) -> DataFrame:
    """Add struct column ``name``: the key's next row after this one.

    ``order`` lists the ordering columns, the first of which must be a
    timestamp (used for slicing). The struct holds ``order`` then ``fields``.
    With ``where`` given, the struct is the first later row for which
    ``where`` is true ("next entry after this exit"); otherwise it is the
    immediately following row. Null when there is none.

    ``count`` names one more column, for ``where`` only: how many later rows
    of the key meet it.

    ``distinct_on`` names columns that identify a row when the input holds
    exact copies (redelivered messages). Copies sort next to each other, so
    they are dropped right after the window's own shuffle and sort, instead
    of with a separate shuffle; ``order`` must end with these columns.
    """
    keys, order = list(keys), list(order)
    extra = [c for c in fields if c not in order]
    payload = F.struct(*[F.col(c) for c in order + extra])
    sliced = slice_hot_keys(df, keys, order[0], slice_rows, max_slices)
    # Copies do not change a minimum, so the hot-slice summary reads the rows
    # as they come (a partial aggregation over hot keys only).
    summary_rows = sliced
    part = keys + [_SLICE]
    if distinct_on:
        ident = F.struct(*[F.col(c) for c in distinct_on])
        w0 = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order])
        repeat = F.coalesce(F.lag(ident).over(w0) == ident, F.lit(False))
        sliced = sliced.withColumn("_repeat", repeat).filter(~F.col("_repeat")).drop("_repeat")
    if where is None:
        w = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order])
        in_slice = F.lead(payload).over(w)
        head = F.min(payload)
    else:
        # Descending order with a frame that ends one row before the current one:
        # linear per partition, unlike a frame ending at unboundedFollowing.
        w = (
            Window.partitionBy(*part)
            .orderBy(*[F.col(c).desc() for c in order])
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        in_slice = F.min(F.when(where, payload)).over(w)
        head = F.min(F.when(where, payload))
    windowed = sliced.withColumn("_in_slice", in_slice)
    if count:
        windowed = windowed.withColumn("_n_in_slice", F.count(F.when(where, 1)).over(w))

    # Every hot slice gets a row, also those without a qualifying row, so
    # each can look past itself to the later slices.
    heads = summary_rows.filter(F.col(_WIDTH).isNotNull()).groupBy(*part).agg(
        head.alias("_head"), *([F.count(F.when(where, 1)).alias("_n_head")] if count else [])
    )
    later_w = (
        Window.partitionBy(*keys)
        .orderBy(F.col(_SLICE).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = [F.sum("_n_head").over(later_w).alias("_n_later")] if count else []
    later = heads.select(*part, F.min("_head").over(later_w).alias("_later"), *sums)
    # One row per hot slice: bounded by max_slices plus the hot-key count.
    out = windowed.join(F.broadcast(later), part, "left")
    if count:
        total = F.col("_n_in_slice") + F.coalesce(F.col("_n_later"), F.lit(0))
        out = out.withColumn(count, total).drop("_n_in_slice", "_n_later")
    return out.withColumn(name, F.coalesce(F.col("_in_slice"), F.col("_later"))).drop(
        "_in_slice", "_later", _SLICE, _WIDTH
    )


#: Read positions per block in a block, and blocks in a block of the next level.
POSITION_BLOCK = 1 << 16


def _earlier_max(rows: DataFrame, order: list[str], value: str, block: int, levels: int) -> DataFrame:
    """Add ``_before``: the greatest ``value`` of all rows earlier in ``order``."""
    rows = rows.withColumn("_block", F.floor(F.col(order[0]) / block).cast("long") if levels else F.lit(0))
    earlier = Window.partitionBy("_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("_before", F.max(value).over(earlier))
    if not levels:
        return inside.drop("_block")
    blocks = rows.groupBy(F.col("_block").alias("_number")).agg(F.max(value).alias("_greatest"))
    blocks = _earlier_max(blocks, ["_number"], "_greatest", block, levels - 1)
    blocks = blocks.select(F.col("_number").alias("_block"), F.col("_before").alias("_above"))
    joined = inside.join(blocks, "_block", "left")
    return joined.withColumn("_before", F.greatest("_before", "_above")).drop("_block", "_above")


def prior_max(
    df: DataFrame, position: Sequence[str], value: str, name: str, block: int = POSITION_BLOCK
) -> DataFrame:
    """Add ``name``: the greatest ``value`` (as UTC microseconds) over earlier rows.

    "Earlier" is the read order ``position`` (e.g. log_offset, row_index).
    There is no global window: each block of ``block`` consecutive positions
    has a running maximum of its own, and the blocks before it are summed up
    the same way, over two levels. So one task sees ``block`` positions or
    blocks, for positions up to ``block ** 3``.
    """
    valued = df.withColumn("_value", F.unix_micros(F.col(value)))
    found = _earlier_max(valued, list(position), "_value", block, 2)
    return found.withColumnRenamed("_before", name).drop("_value")


def with_following(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    depth: int,
    name: str = "following",
    slice_rows: int = SLICE_ROWS,
    max_slices: int = MAX_SLICES,
) -> DataFrame:
    """Add array column ``name``: the key's next ``depth`` rows, nearest first.

    Same slicing as :func:`with_next`. Inside a slice the rows come from
    ``lead(1..depth)``; a row near the end of its slice continues with the
    first rows of the following slices, taken from a table with one row per
    hot slice that holds that slice's first ``depth`` rows. Every slice holds
    at least one row, so the next ``depth`` slices always suffice.
    """
    keys, order = list(keys), list(order)
    extra = [c for c in fields if c not in order]
    payload = F.struct(*[F.col(c) for c in order + extra])
    sliced = slice_hot_keys(df, keys, order[0], slice_rows, max_slices)
    part = keys + [_SLICE]
    w = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order])
    leads = F.array_compact(F.array(*[F.lead(payload, k).over(w) for k in range(1, depth + 1)]))
    windowed = sliced.withColumn("_in_slice", leads).withColumn(
        "_rank", F.row_number().over(w)
    )
    firsts = (
        windowed.filter(F.col(_WIDTH).isNotNull() & (F.col("_rank") <= depth))
        .groupBy(*part)
        .agg(F.array_sort(F.collect_list(payload)).alias("_firsts"))
    )
    ahead = Window.partitionBy(*keys).orderBy(F.col(_SLICE)).rowsBetween(1, depth)
    later = firsts.select(
        *part, F.flatten(F.collect_list("_firsts").over(ahead)).alias("_later")
    )
    # One row per hot slice (at most max_slices plus the hot keys): broadcast.
    out = windowed.join(F.broadcast(later), part, "left")
    combined = F.when(F.col("_later").isNull(), F.col("_in_slice")).otherwise(
        F.slice(F.concat(F.col("_in_slice"), F.col("_later")), 1, depth)
    )
    return out.withColumn(name, combined).drop("_in_slice", "_later", "_rank", _SLICE, _WIDTH)
