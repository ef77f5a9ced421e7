"""Intermediate results, kept where they outlive any executor: under ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rooftally.session import temporary_settings
from rooftally.sources.files import Folder

# Small row groups, with size checks starting at the first row, limit reader memory when individual rows are large.
_STAGE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staging_area: ContextVar[str | None] = ContextVar("staging_area", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting it if needed. Only local mode may fall back to a temporary folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach"
                )
            folder = Folder(spark, f"file://{tempfile.gettempdir()}").make_temporary(
                "rooftally"
            )
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table, kept until the active ``staging_area`` (or else the application) exits.

    Unlike a checkpoint, it is compressed, has size statistics, and supports column and partition pruning.
    """
    spark = df.sparkSession
    area = _staging_area.get() or Folder(
        spark, get_checkpoint_folder(spark)
    ).make_temporary("stage")
    path = f"{area}/{uuid4().hex}"
    # Clean up this write's shuffle files: they are never reused and would remain until the next garbage collection.
    with temporary_settings(spark, {CLEAN_SHUFFLES: "true"}):
        df.write.options(**_STAGE_OPTIONS).partitionBy(*partition_by).parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    return staged.select(*df.columns) if partition_by else staged


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged within this context on exit. All reads of them must finish before then."""
    with scratch_folder(spark) as area, staging_in(area):
        yield


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that creates a shared temporary folder and deletes it on exit."""
    return Folder(spark, get_checkpoint_folder(spark)).temporary("stage")


@contextmanager
def staging_in(area: str) -> Iterator[None]:
    """Use the given ``scratch_folder`` for tables staged within this context."""
    token = _staging_area.set(area)
    try:
        yield
    finally:
        _staging_area.reset(token)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` or, for a trial run without one, a temporary folder deleted on application exit."""
    return output_dir or Folder(spark, get_checkpoint_folder(spark)).make_temporary(
        "output"
    )
