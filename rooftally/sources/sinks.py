"""Writers for output tables, overwritten on rerun. Each table is a subfolder of the output folder, named by its job."""

import logging
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from rooftally.session import temporary_settings
from rooftally.sources.files import Folder

log = logging.getLogger(__name__)

# RFC 4180 quoting, no whitespace trimming and microsecond timestamps, so that values round-trip.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Each open writer buffers one row group in memory. Small row groups also let readers split a file across tasks.
_UNSORTED_WRITES = {
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "parquet.block.size": str(8 << 20),
}


def unsorted_writes(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers, so tasks writing ``df`` to a few partitions skip the sort."""
    return temporary_settings(df.sparkSession, _UNSORTED_WRITES)


def overwrite_folder(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` as Parquet, overwriting all existing data at ``path`` across all partitions."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    log.info("Wrote %s", path)


def write_table(df: DataFrame, folder: str, name: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    path = f"{folder}/{name}"
    overwrite_folder(df, path, *partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def write_side_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a small subset of a large input, such as quarantined rows, rebalancing to avoid small files."""
    return write_table(df.hint("rebalance"), folder, name)


def write_report(spark: SparkSession, folder: str, metrics: dict | list) -> None:
    """Log a job's summary metrics and write them to ``report.json``."""
    log.info("Report for %s: %s", folder, metrics)
    Folder(spark, folder).write_json("report.json", metrics)


def write_csv(df: DataFrame, folder: str, name: str) -> None:
    """Write a folder of CSV files, each with a header."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{folder}/{name}")


def read_csv(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Read files written by ``write_csv``, validating headers against the schema. Empty strings are read as null."""
    return (
        spark.read.schema(schema)
        .options(enforceSchema=False, **CSV_OPTIONS)
        .csv(f"{folder}/{name}")
    )
