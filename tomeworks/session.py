"""Session helpers: the shared work folder and tables stored in it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored state.

    Taken from ``spark.checkpoint.dir``; a session without that setting uses a
    folder under its warehouse, which every executor can reach as well."""
    context = spark.sparkContext
    found = context.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        found = found or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        context.setCheckpointDir(found)
        found = context.getCheckpointDir() or found
    return found.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system that Spark uses for ``path``, and the full path
    on it, so that a path without a scheme means the same as in a Spark read."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return system, system.makeQualified(found)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it is missing."""
    system, found = hadoop_path(spark, path)
    if not system.exists(found):
        return []
    return sorted(s.getPath().getName() for s in system.listStatus(found) if s.isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` has finished: its success marker is
    there. A folder left by a stopped write has none."""
    system, found = hadoop_path(spark, f"{path}/_SUCCESS")
    return system.exists(found)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a
    DataFrame reading it back, so later stages neither recompute it nor carry
    its lineage. Survives executor loss, unlike a local checkpoint."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared folder and read
    it back: smaller on disk than a checkpoint, and columns that a later step
    does not need are not read. The folder goes when the application ends."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    system, found = hadoop_path(spark, path)
    system.deleteOnExit(found)
    return spark.read.schema(df.schema).parquet(path)


def arrow_filesystem(path: str):
    """An Arrow filesystem and in-filesystem path for a Hadoop-style path
    (``file:/x``, ``s3a://b/x``, ``hdfs://h/x`` or a local ``/x``)."""
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return pafs.LocalFileSystem(), path
