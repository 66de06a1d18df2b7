"""Published tables stay whole while they are replaced."""

import pytest
from pyspark.sql import functions as F

from salescope.sources.versions import current_version, publish_version


def test_a_failed_run_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    with pytest.raises(FileNotFoundError):
        current_version(spark, path)
    rows = spark.range(100).withColumn("part", F.col("id") % 3)
    assert publish_version(rows, path, ("part",)) == 100
    reader = spark.read.parquet(current_version(spark, path))
    # The last rows end the job when other tasks have written theirs.
    broken = rows.repartition(8).withColumn("id", F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")))
    with pytest.raises(Exception, match="stopped"):
        publish_version(broken, path, ("part",))
    assert spark.read.parquet(current_version(spark, path)).count() == 100
    for n in range(2, 12):
        assert publish_version(rows.limit(n), path, ("part",)) == n
    assert spark.read.parquet(current_version(spark, path)).count() == 11
    assert reader.count() == 100


def test_an_empty_table_replaces_a_full_one(spark, scratch):
    path, rows = f"{scratch}/table", spark.range(5).withColumn("part", F.lit("x"))
    publish_version(rows, path, ("part",))
    assert publish_version(rows.limit(0), path, ("part",)) == 0
    assert spark.read.schema(rows.schema).parquet(current_version(spark, path)).count() == 0
