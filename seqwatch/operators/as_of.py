"""Join rows with what held at their time: the last version at or before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqwatch.operators.ordered import MAX_SLICES, SLICE_ROWS, with_next


def with_version(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    since: str,
    order: Sequence[str] = (),
    name: str = "version",
    slice_rows: int = SLICE_ROWS,
    max_slices: int = MAX_SLICES,
) -> DataFrame:
    """Add struct ``name``: the key's last row of ``versions`` with ``since`` at or before ``time``, else null.

    ``order`` lists number columns that order versions of one moment. Looking
    back in time is looking ahead on a clock that runs backwards, so hot keys
    are sliced as everywhere else and no row meets more than one version.
    Rows without a key or a time get null; copies of a version change nothing.
    """
    backwards = lambda c: F.timestamp_micros(-F.unix_micros(c)).alias("_back")
    ties = [f"_tie{i}" for i in range(len(order))]
    given, found = F.struct(*rows.columns), F.struct(*versions.columns)
    usable = F.col(key).isNotNull() & F.col(time).isNotNull()
    asked = rows.select(
        F.when(usable, F.col(key)).alias("_key"), backwards(F.coalesce(time, F.timestamp_micros(F.lit(0)))), F.lit(0).alias("_kind"),
        *(F.lit(0).cast("long").alias(t) for t in ties),
        given.alias("_row"), F.lit(None).cast(versions.select(found.alias("v")).schema["v"].dataType).alias("_version"),
    )
    held = versions.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), backwards(F.col(since)), F.lit(1).alias("_kind"),
        *((-F.col(c).cast("long")).alias(t) for t, c in zip(ties, order, strict=True)),
        F.lit(None).cast(rows.select(given.alias("r")).schema["r"].dataType).alias("_row"), found.alias("_version"),
    )
    # At one moment the rows that ask come first, so a version of that moment is ahead of them.
    both = with_next(
        asked.unionByName(held), ["_key"], ["_back", "_kind", *ties], ["_version"], "_next", F.col("_kind") == 1, slice_rows, max_slices
    )
    return both.where("_kind = 0").select("_row.*", F.when(F.col("_key").isNotNull(), F.col("_next._version")).alias(name))
