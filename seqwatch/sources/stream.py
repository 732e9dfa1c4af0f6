"""Streaming readers: the change-log topic, or tables in a folder read as a stream.

On a cluster the change log comes from Kafka; ``kafka_change_log`` maps the
topic to the same columns the parquet copy has, so every job runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Partitions that a topic can have at most.
MAX_PARTITIONS = 4096


def table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the parquet files of table ``name`` in ``base``, oldest file first.

    The table is ``<name>.parquet``, a file or a folder of part files.
    Deliveries that land later, as part files or beside it as
    ``<name>*.parquet``, are picked up by the same stream.
    """
    path = f"{base.rstrip('/')}/{name}*.parquet"
    return folder_stream(spark, path, spark.read.parquet(path).schema, max_files)


def folder_stream(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream every parquet file that lands in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Source options for the live topic.

    ``starting="latest"`` begins at the newest message when the job has no
    checkpoint; once it has one, Spark resumes from the offsets saved there
    (the saved read position), whatever ``starting`` says.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting,
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_change_log(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The change-log topic as log_offset, kafka_partition, kafka_ts, value.

    Kafka counts offsets in each partition by itself. ``log_offset`` therefore
    holds ``offset * MAX_PARTITIONS + partition``, which names a message
    within the whole topic. Needs the Spark Kafka connector on the classpath.
    """
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(
        (F.col("offset") * MAX_PARTITIONS + F.col("partition")).alias("log_offset"),
        F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )
