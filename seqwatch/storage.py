"""Where jobs keep their output tables, state and stream checkpoints.

Everything durable goes under the cluster's shared checkpoint folder, read
from the session (``spark.checkpoint.dir``, or the folder set with
``SparkContext.setCheckpointDir``). Paths are derived from the job name and
the input location, so a rerun on the same input finds its own earlier
output and state (which is what makes reruns idempotent).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # SparkContext adds a per-application folder; keep the shared parent.
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


#: Layout version of job folders. A stream checkpoint only resumes the plan
#: that wrote it, so a release that changes a job's plan bumps this and its
#: jobs start new folders instead of failing on the old checkpoints.
LAYOUT_VERSION = 5


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for ``job`` run on input ``source``."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/seqwatch/v{LAYOUT_VERSION}/{job}/{tag}"


def file_system(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and its file system (local, HDFS or object store)."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jpath, fs = file_system(spark, path)
    return fs.exists(jpath)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    jpath, fs = file_system(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    jpath, fs = file_system(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears complete or not at all."""
    folder, name = path.rsplit("/", 1)
    draft, fs = file_system(spark, f"{folder}/.{name}.draft")
    stream = fs.create(draft, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    final, _ = file_system(spark, path)
    if not fs.rename(draft, final):
        raise RuntimeError(f"{path} exists already: another job writes here")


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder, unless it exists."""
    jpath, fs = file_system(spark, path)
    fs.mkdirs(jpath)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller made itself."""
    jpath, fs = file_system(spark, path)
    fs.delete(jpath, True)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where one expensive input (decoded JSON) feeds several branches of
    a plan: each branch then scans the stored rows instead of decoding
    again, and the lineage is cut, so a lost executor does not send Spark
    back to the raw log.
    """
    return df.checkpoint(eager=True)


def spread(df):
    """Split a static input with fewer splits than the cluster has cores.

    A source with few large row groups arrives in a handful of partitions,
    which would leave CPU-heavy parsing on a few cores. Inputs that already
    have enough splits (the normal case on a large table) are left alone,
    so no shuffle is added at scale.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
