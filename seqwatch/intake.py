"""Events and quarantine as two tables that change together.

Every run writes one folder, split into accepted and refused rows, and then a
small file that lists the valid folders of both tables. That file appears in
one step, so a row is never in both tables and never in neither, and a run
that broke off changes nothing.

A refused row image is kept whole. When the decoder has learned to read it,
``replay`` moves its event to the events table without reading the log again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqwatch import storage
from seqwatch.operators import decode

#: Rows of both tables: an event, or a refusal with its reason and row image.
_ROW = (
    "log_offset bigint, row_index int, id int, door_id int, door_status string, event_type int, "
    "employee_sys_no string, datetime string, event_time timestamp, kafka_ts timestamp, "
    "replayed boolean, reason string, image map<string,string>"
)
#: Folder of each table within a run's folder.
EVENTS, QUARANTINE = "refused=false", "refused=true"


class Intake:
    """The tables below ``root``. One job at a time may change them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _state(self) -> dict:
        """Version, and the valid folders of each table."""
        names = storage.names_in(self.spark, f"{self.root}/versions")
        versions = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith(".")]
        if not versions:
            return {"version": 0, EVENTS: [], QUARANTINE: []}
        return json.loads(storage.read_text(self.spark, f"{self.root}/versions/{max(versions)}.json"))

    def _rows(self, *tables: str) -> DataFrame:
        state = self._state()
        paths = [f"{self.root}/data/{v}/{table}" for table in tables for v in state[table]]
        return self.spark.read.schema(_ROW).parquet(*paths) if paths else self.spark.createDataFrame([], _ROW)

    def events(self) -> DataFrame:
        """Accepted swipes; ``replayed`` tells those that came out of the quarantine."""
        return self._rows(EVENTS).select(*decode.EVENT_COLUMNS, "replayed")

    def quarantine(self) -> DataFrame:
        """Refused messages (``row_index`` null) and row images, with the reason of their first refusal."""
        return self._rows(QUARANTINE).select("log_offset", "row_index", "reason", "kafka_ts", "image")

    def take_in(self, change_log: DataFrame) -> None:
        """Decode the messages; rows that either table holds already stay as they are."""
        found = decode.judged(decode.messages(change_log)).withColumn("replayed", F.lit(False))
        found = found.dropDuplicates(["log_offset", "row_index"])
        if self._state()["version"]:
            held = self._rows(EVENTS, QUARANTINE).select(F.col("log_offset").alias("o"), F.col("row_index").alias("r"))
            # A refused message has no row number.
            same = (F.col("log_offset") == F.col("o")) & F.col("row_index").eqNullSafe(F.col("r"))
            found = found.join(held, same, "left_anti")
        self._write(found, replaced=())

    def replay(self, by_name: bool = True) -> None:
        """Decode the quarantined row images again, and move those accepted now to the events."""
        refused = self._rows(QUARANTINE).withColumn("values", F.map_values("image"))
        again = decode.typed(refused, by_name, keep=("image", F.col("reason").alias("before")))
        again = again.withColumn("recovered", F.col("image").isNotNull() & F.col("reason").isNull())
        if again.where("recovered").isEmpty():
            return
        kept = {"reason": F.when(~F.col("recovered"), F.col("before")), "image": F.when(~F.col("recovered"), F.col("image"))}
        self._write(again.withColumns(kept).withColumn("replayed", F.col("recovered")), replaced=(QUARANTINE,))

    def _write(self, rows: DataFrame, replaced: tuple[str, ...]) -> None:
        """Add rows to the tables; those in ``replaced`` hold nothing else afterwards."""
        state = self._state()
        version = state["version"] + 1
        folder = f"{self.root}/data/{version}"
        split = rows.select(*decode.EVENT_COLUMNS, "replayed", "reason", "image", F.col("reason").isNotNull().alias("refused"))
        # A run that broke off may have left a folder of this version that nothing refers to.
        split.write.mode("overwrite").partitionBy("refused").parquet(folder)
        names = storage.names_in(self.spark, folder)
        if not replaced and not {EVENTS, QUARANTINE} & set(names):
            return
        tables = {t: [v for v in state[t] if t not in replaced] + [version] * (t in names) for t in (EVENTS, QUARANTINE)}
        storage.write_text(self.spark, f"{self.root}/versions/{version}.json", json.dumps({"version": version} | tables))
