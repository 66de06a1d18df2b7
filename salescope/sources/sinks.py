"""Writing tables: work folders on shared storage, plain tables and batches of streams."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables: ``spark.checkpoint.dir``.

    If the session has none, a local-mode session gets a fresh temporary
    folder (set as its checkpoint folder); any other session is an error,
    because a machine-local folder is not visible to other executors.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        folder = tempfile.mkdtemp(prefix="salescope-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the shared folder."""
    return f"{shared_folder(spark)}/salescope/{name}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Publish a micro-batch as ``path/batch_id=<n>``, once and as a whole.

    The rows are written to a hidden folder first and appear by one rename, so
    readers never see half a batch. A replayed batch is computed again, since
    its stateful operators must commit their state, but what was published
    under its ID stays as it is: its files keep their names, and streams that
    read them never count them twice. Each path needs a single writer, which a
    streaming query is.
    """
    spark = df.sparkSession
    attempt = f"{path}/_attempts/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(attempt)
    hadoop = spark._jvm.org.apache.hadoop.fs
    source, target = hadoop.Path(attempt), hadoop.Path(f"{path}/batch_id={batch_id}")
    store = source.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(target):
        store.delete(source, True)
    elif not store.rename(source, target):
        raise OSError(f"cannot publish {target}")
