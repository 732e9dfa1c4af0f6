"""Durable per-batch state and outputs for incremental jobs.

Each micro-batch (or scheduled run) ``n`` reads the state written by the
latest earlier batch and writes:

* ``state/v=<n>/<name>`` state tables (open candidates and the swipes they need);
* ``out/<name>/batch=<n>`` the rows it emits;
* ``state/v=<n>/_COMMITTED`` last, a small JSON file with the batch's scalars
  (clock maximum, horizon, read position); its presence marks the batch done.

Everything a batch writes is keyed by its batch number and overwritten when
the batch runs again, so a batch retried after a lost executor or a restart
replaces its own earlier attempt: outputs stay exactly-once. Folders live
under the session's shared checkpoint folder.

Every ``FAN`` output folders are merged into one pack, and so are every ``FAN``
packs of a size. A reader thus opens few folders however many batches ran. A
pack counts once it is complete; until then, and if the merge breaks off, the
folders it was to replace do.

``out/read`` holds the keys of all rows read so far. Redelivered rows are
recognised by it, in whatever order files and partitions arrive.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seqwatch import storage


#: Folders that are merged into one.
FAN = 32


class Ledger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._committed: list[int] | None = None
        self._meta: dict[int, dict] = {}
        self._written: dict[str, int] = {}
        self._emitted: dict[str, set[str]] = {}  # output folders that this run wrote, by output
        self._replaced: dict[str, list[str]] = {}  # those of them that a pack stands for

    # -- file system -------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath, jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        jpath, fs = self._fs(path)
        return fs.exists(jpath)

    def _versions(self) -> list[int]:
        """Committed batch numbers, listed once and then kept up to date in memory."""
        if self._committed is None:
            jvm = self.spark.sparkContext._jvm
            jpath, fs = self._fs(f"{self.root}/state")
            found = []
            if fs.exists(jpath):
                for st in fs.listStatus(jpath):
                    name = st.getPath().getName()
                    done = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_COMMITTED")
                    if name.startswith("v=") and fs.exists(done):
                        found.append(int(name[2:]))
            self._committed = sorted(found)
        return self._committed

    # -- state -------------------------------------------------------------
    def previous(self, batch_id: int) -> int | None:
        """The latest committed state version before ``batch_id``."""
        earlier = [v for v in self._versions() if v < batch_id]
        return earlier[-1] if earlier else None

    def latest(self) -> int | None:
        vs = self._versions()
        return vs[-1] if vs else None

    def meta(self, version: int | None) -> dict:
        if version is None:
            return {}
        if version not in self._meta:
            jvm = self.spark.sparkContext._jvm
            jpath, fs = self._fs(f"{self.root}/state/v={version}/_COMMITTED")
            stream = fs.open(jpath)
            try:
                body = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            self._meta[version] = json.loads(body)
        return self._meta[version]

    def state(self, version: int | None, name: str) -> DataFrame | None:
        if version is None:
            return None
        path = f"{self.root}/state/v={version}/{name}"
        return self.spark.read.parquet(path) if self.exists(path) else None

    def write_state(self, batch_id: int, name: str, df: DataFrame) -> None:
        path = f"{self.root}/state/v={batch_id}/{name}"
        df.write.mode("overwrite").parquet(path)
        self._written[path] = batch_id

    def commit(self, batch_id: int, meta: dict) -> None:
        """Mark the batch complete by writing its scalars (write, then rename)."""
        body = json.dumps({k: meta.get(k) for k in ("m", "h", "pos")}).encode()
        tmp, fs = self._fs(f"{self.root}/state/v={batch_id}/_COMMITTED.tmp")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(body))
        finally:
            out.close()
        final, _ = self._fs(f"{self.root}/state/v={batch_id}/_COMMITTED")
        if fs.exists(final):
            fs.delete(final, False)
        fs.rename(tmp, final)
        self._meta[batch_id] = json.loads(body)
        if self._committed is not None and batch_id not in self._committed:
            self._committed = sorted(self._committed + [batch_id])
        self._drop_superseded(batch_id)
        for name in self._emitted:
            self._pack(name, batch_id)

    def _drop_superseded(self, batch_id: int) -> None:
        """Remove state tables that this run wrote and no later batch or retry reads."""
        previous = self.previous(batch_id)
        for path, version in list(self._written.items()):
            if previous is not None and version < previous:
                jpath, fs = self._fs(path)
                fs.delete(jpath, True)
                del self._written[path]

    # -- input -------------------------------------------------------------
    def unread(self, rows: DataFrame, batch_id: int, key: Sequence[str]) -> DataFrame:
        """The rows whose ``key`` no earlier batch has read; later batches will know them.

        The last column of ``key`` is a number that mostly rises, the others
        have few values (a topic's partitions). Only keys within the number
        range of ``rows`` are looked up, so the work follows the batch and not
        the history. Copies within the batch stay.
        """
        *groups, number = key
        keys = rows.select(*key)
        if self.previous(batch_id) is not None:
            spans = keys.groupBy(*groups).agg(F.min(number).alias("low"), F.max(number).alias("high")).collect()
            within = [
                reduce(lambda a, g: a & F.col(g).eqNullSafe(F.lit(s[g])), groups, F.col(number).between(s["low"], s["high"]))
                for s in spans
                if s["low"] is not None
            ]
            if within:
                known = self.output("read", keys.schema, before=batch_id).where(reduce(or_, within))
                rows = rows.join(known, list(key), "left_anti").select(*rows.columns)
                keys = rows.select(*key)
        self.emit("read", batch_id, keys.distinct().sortWithinPartitions(*key))
        return rows

    # -- outputs -----------------------------------------------------------
    def emit(self, name: str, batch_id: int, df: DataFrame) -> int:
        """Write a batch's rows and return how many there are."""
        counted = Observation()
        folder = f"batch={batch_id}"
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{self.root}/out/{name}/{folder}")
        self._emitted.setdefault(name, set()).add(folder)
        return counted.get["rows"]

    def _folders(self, name: str, last: int) -> list[tuple[int, int, int, str]]:
        """Folders that together hold the rows of all batches up to ``last``: first and last batch, level, name."""
        found = []
        for folder in storage.names_in(self.spark, f"{self.root}/out/{name}"):
            kind, _, numbers = folder.partition("=")
            if kind == "batch":
                found.append((int(numbers), int(numbers), 0, folder))
            elif kind == "pack" and self.exists(f"{self.root}/out/{name}/{folder}/_SUCCESS"):
                level, first, until = map(int, numbers.split("_"))
                found.append((first, until, level, folder))
        valid, covered = [], -1
        for first, until, level, folder in sorted(found, key=lambda f: (f[0], -f[1], -f[2])):
            if covered < first and until <= last:
                valid.append((first, until, level, folder))
                covered = until
        return valid

    def _pack(self, name: str, batch_id: int) -> None:
        """Merge the oldest folders of a level if there are enough; the batch at hand may still run again."""
        last = self.previous(batch_id)
        if last is None:
            return
        valid = self._folders(name, last)
        for level in sorted({f[2] for f in valid}):
            alike = [f for f in valid if f[2] == level][:FAN]
            if len(alike) < FAN:
                continue
            root = f"{self.root}/out/{name}"
            pack = f"pack={level + 1}_{alike[0][0]}_{alike[-1][1]}"
            rows = self.spark.read.parquet(*(f"{root}/{f[3]}" for f in alike))
            rows.hint("rebalance").write.mode("overwrite").parquet(f"{root}/{pack}")
            # What the pack before replaced goes now, so that readers had time to finish.
            for folder in self._replaced.pop(name, ()):
                storage.remove(self.spark, f"{root}/{folder}")
            self._replaced[name] = [f[3] for f in alike if f[3] in self._emitted[name]]
            self._emitted[name] = self._emitted[name].difference(self._replaced[name]) | {pack}
            break

    def output(self, name: str, schema, before: int | None = None) -> DataFrame:
        """All rows emitted under ``name`` by committed batches, or by those before a given one.

        Batches are committed in order, so only rows after the latest commit are left out.
        """
        last = self.latest() if before is None else self.previous(before)
        folders = [] if last is None else self._folders(name, last)
        if not folders:
            # The limit tells Spark that there are no rows, so that it drops joins with them.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/out/{name}/{f[3]}" for f in folders))
