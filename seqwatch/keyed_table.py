"""A table with one row for each key, into which changes are merged.

Rows lie in ranges of keys, each a folder of its own. A merge writes the
ranges that it touches anew, beside the old ones, and then a small file that
lists the valid folder of every range. That file appears in one step, so
readers see all of a merge or nothing, and a merge that broke off leaves the
table as it was.

Every row keeps the position of its last change, and so do deleted keys. The
change with the greatest position wins, in whatever order and however often
changes arrive.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqwatch import storage

#: Keys in a range. A range is written by one task.
RANGE_KEYS = 1 << 20

_STATE = T.StructType(
    [
        T.StructField("position", T.StructType([T.StructField("log_offset", T.LongType()), T.StructField("row_index", T.IntegerType())])),
        T.StructField("deleted", T.BooleanType()),
    ]
)


class KeyedTable:
    """The table below ``root``; its columns ``row``, as DDL, have the integer ``key``. One job at a time may merge into it."""

    def __init__(self, spark: SparkSession, root: str, key: str, row: str, range_keys: int = RANGE_KEYS):
        self.spark, self.root, self.key, self.range_keys = spark, root.rstrip("/"), key, range_keys
        self.schema = T.StructType.fromDDL(row)
        self._written: set[int] = set()  # versions that this run wrote

    def state(self) -> dict:
        """Version, valid folder of each range, and the notes of the last merge."""
        names = storage.names_in(self.spark, f"{self.root}/versions")
        versions = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith(".")]
        if not versions:
            return {"version": 0, "ranges": {}, "notes": {}}
        return json.loads(storage.read_text(self.spark, f"{self.root}/versions/{max(versions)}.json"))

    def _stored(self, ranges: dict[str, int]) -> DataFrame:
        schema = T.StructType([*self.schema, *_STATE])
        if not ranges:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/data/{v}/range={r}" for r, v in ranges.items()))

    def rows(self) -> DataFrame:
        """The table's rows as the last merge left them."""
        return self._stored(self.state()["ranges"]).where("not deleted").select(*self.schema.names)

    def load(self, rows: DataFrame) -> None:
        """Fill an empty table with rows that any change replaces. Keys are distinct; rows without a key are left out."""
        position = F.struct(F.lit(-1).cast("bigint").alias("log_offset"), F.lit(-1).alias("row_index"))
        self._write(rows.select("*", position.alias("position"), F.lit(False).alias("deleted")), self.state(), {})

    def merge(self, changes: DataFrame, notes: dict | None = None) -> list[int]:
        """Apply ``changes``: key, ``position``, ``deleted`` and the columns that a change sets; returns the ranges rewritten.

        Other columns keep their values and are null in new rows. ``notes`` are
        kept with the new version.
        """
        state = self.state()
        values = [c for c in changes.columns if c not in (self.key, "position")]
        last = changes.where(F.col(self.key).isNotNull()).groupBy(self.key).agg(
            F.max_by(F.struct("position", *values), "position").alias("new")
        )
        last = last.persist()
        touched = [r.range for r in last.select(self._range().alias("range")).distinct().collect()]  # a few for each batch
        stored = self._stored({r: v for r, v in state["ranges"].items() if int(r) in set(touched)})
        old = stored.select(self.key, F.struct(*(c for c in stored.columns if c != self.key)).alias("old"))
        newer = F.coalesce(F.col("new.position") > F.col("old.position"), F.col("new").isNotNull())
        columns = [c for c in stored.columns if c != self.key]
        merged = old.join(last, self.key, "full_outer").select(
            self.key,
            *(
                F.when(newer, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
                if c in ("position", *values) else F.col(f"old.{c}").alias(c)
                for c in columns
            ),
        )
        self._write(merged, state, notes or {}, touched)
        last.unpersist()
        return sorted(touched)

    def _range(self) -> F.Column:
        return F.floor(F.col(self.key) / self.range_keys)

    def _write(self, rows: DataFrame, state: dict, notes: dict, touched: list[int] | None = None) -> None:
        version = state["version"] + 1
        folder = f"{self.root}/data/{version}"
        if touched is None or touched:
            stored = rows.where(F.col(self.key).isNotNull()).select(*self.schema.names, *_STATE.names, self._range().alias("range"))
            # A merge that broke off may have left a folder of this version that nothing refers to.
            stored.repartition("range").sortWithinPartitions("range", self.key).write.mode("overwrite").partitionBy("range").parquet(folder)
        if touched is None:
            found = storage.names_in(self.spark, folder)
            touched = [int(n.removeprefix("range=")) for n in found if n.startswith("range=")]
        ranges = state["ranges"] | {str(r): version for r in touched}
        body = {"version": version, "ranges": ranges, "notes": state["notes"] | notes}
        storage.write_text(self.spark, f"{self.root}/versions/{version}.json", json.dumps(body))
        self._written.add(version)
        self._drop_replaced(state, ranges)

    def _drop_replaced(self, before: dict, ranges: dict[str, int]) -> None:
        """Remove folders that this run wrote and that neither this version nor the one before uses."""
        used = {*ranges.values(), *before["ranges"].values()}
        for version in [v for v in self._written if v not in used and v < before["version"]]:
            storage.remove(self.spark, f"{self.root}/data/{version}")
            storage.remove(self.spark, f"{self.root}/versions/{version}.json")
            self._written.discard(version)
