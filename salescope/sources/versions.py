"""Published tables that are replaced as a whole.

A published table is a folder with two parts. ``versions`` holds every version
in a folder of its own, ``current`` one empty file for each version that is
complete, named by its number; the highest one counts. Readers see the old
version until that file is there, and creating a file happens at once on every
store, object stores included. Older versions stay, since someone may still
read them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _store(spark: SparkSession, path: str):
    """The file system of ``path``, and ``path`` as it takes it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def marks(spark: SparkSession, path: str) -> list[str]:
    """Names of the empty files in the folder ``path``, in order; none if there is no such folder."""
    store, folder = _store(spark, path)
    if not store.exists(folder):
        return []
    return sorted(s.getPath().getName() for s in store.listStatus(folder))


def set_mark(spark: SparkSession, path: str, name: str) -> None:
    """Create the empty file ``name`` in the folder ``path``; an existing one is an error."""
    store, mark = _store(spark, f"{path}/{name}")
    store.create(mark, False).close()


def _latest(spark: SparkSession, path: str) -> str | None:
    """Name of the last complete version: its number and the name of its folder, joined by a hyphen."""
    return max(marks(spark, f"{path}/current"), default=None)


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the version of the published table ``path`` that counts now."""
    name = _latest(spark, path)
    if name is None:
        raise FileNotFoundError(f"no table is published in {path}")
    return f"{path}/versions/{name.partition('-')[2]}"


def publish_version(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> int:
    """Replace the published table ``path`` with ``df``, partitioned by ``partition_by``; return rows written.

    Rows are rebalanced on the partition columns first so each output
    partition gets few, evenly sized files. The count is read back from the
    written files, which Parquet answers from file footers. If two runs publish at
    the same time, one of them counts, and whole.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    folder = f"{path}/versions/{version}"
    df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(folder)
    written = spark.read.schema(df.schema).parquet(folder).count()
    number = int((_latest(spark, path) or "0").partition("-")[0]) + 1
    set_mark(spark, f"{path}/current", f"{number:012d}-{version}")
    return written
