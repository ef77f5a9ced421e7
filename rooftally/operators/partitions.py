"""Partitioning helpers that improve parallelism on small inputs."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from rooftally.session import temporary_settings

# A scan with more splits per core than this is considered large and is not checked for empty splits.
_SMALL_SCAN_SPLITS_PER_CORE = 2
_FINE_SPLITS_PER_CORE = 6


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def small_scan_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily split scans into several tasks per core, for files whose processing cost per byte varies widely."""
    n_splits = _FINE_SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    return temporary_settings(spark, {"spark.sql.files.minPartitionNum": str(n_splits)})


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan before expensive per-row work if at least half of the cores would otherwise be idle.

    A large scan, or one that already has enough splits, is never shuffled.
    """
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.select().rdd.getNumPartitions()
    if n_cores / 2 < n_splits <= _SMALL_SCAN_SPLITS_PER_CORE * n_cores:
        # Parquet row groups are not splittable, so a file with few of them leaves most of its splits empty.
        n_splits = df.selectExpr("spark_partition_id()").distinct().count()
    return df.repartition(n_cores) if n_splits <= n_cores / 2 else df
