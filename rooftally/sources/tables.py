"""Batch and streaming readers for the input tables, with explicit schemas.

An input folder holds each table as ``NAME.parquet``, a file or a folder of files. The two manually maintained sheets
may be ``NAME.csv`` instead, and a capture store written by ``captures_ingest`` may replace the two
page tables.

The store grows by numbered *loads*, each in ``captures/load=N`` and partitioned there by portal and page kind. A load
is committed once it has an entry in the ledger. Streams tail the ledger and read the new loads' folders directly, so
they never list the store, and a capture is processed regardless of its file's age. Jobs on specific runs also avoid
listing the store: an index maps each run to its loads.
"""

import posixpath
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rooftally.functions.dates import is_date_in
from rooftally.functions.sql import with_columns
from rooftally.schema import CAPTURE_TYPES, LISTING_TYPES, PORTALS, ddl
from rooftally.session import configure
from rooftally.sources.files import Folder

CAPTURE_STORE = "captures"
LOAD_LEDGER = "capture_ledger"
RUN_INDEX = "capture_runs"
PAGE_KINDS = ("search", "detail")

SCHEMAS = {
    "search_pages": "capture_id BIGINT, run_date DATE, portal STRING, search_type STRING, area STRING, "
    "page_no INT, url STRING, body STRING, fetch_error STRING, fetched_at TIMESTAMP",
    "detail_pages": "capture_id BIGINT, run_date DATE, url STRING, body STRING, fetch_error STRING, "
    "fetched_at TIMESTAMP",
    "listing_archive": f"row_id BIGINT, run_date DATE, {ddl(LISTING_TYPES).lower()}",
    "crawl_log": "line_id BIGINT, log_file STRING, log_line STRING",
    "match_labels": "review_id BIGINT, left_row_id BIGINT, right_row_id BIGINT, same_home BOOLEAN",
    "saved_searches": "search_id BIGINT, deal STRING, min_bedrooms INT, min_amount DOUBLE, max_amount DOUBLE, "
    "latitude DOUBLE, longitude DOUBLE, radius_m INT",
}
SHEET_COLUMNS = {
    "search_areas": ("outcode", "pincode"),
    "area_exclusions": ("pincode",),
}

# SQL literals for the capture columns that each page table omits.
_IMPLIED_COLUMNS = {
    "search": {"page_kind": "'search'"},
    "detail": {
        "page_kind": "'detail'",
        "portal": "'c'",
        "search_type": "string(NULL)",
        "area": "string(NULL)",
        "page_no": "int(NULL)",
    },
}


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the listing rows exported by earlier runs."""
    return read_table(spark, folder, "listing_archive")


def read_sheet(
    spark: SparkSession, folder: str, name: str = "search_areas"
) -> DataFrame:
    """Read a manually maintained sheet as string columns. A missing column raises instead of reading as nulls."""
    if Folder(spark, folder).has(f"{name}.csv"):
        path = f"{folder}/{name}.csv"
        reader = spark.read.format("csv").options(header=True, escape='"')
    else:
        path = f"{folder}/{name}.parquet"
        reader = spark.read.format("parquet")
    actual_columns = reader.load(path).columns
    missing = [column for column in SHEET_COLUMNS[name] if column not in actual_columns]
    if missing:
        raise ValueError(
            f"{path} lacks the column(s) {', '.join(missing)}; it has {', '.join(actual_columns)}"
        )
    schema = ddl({f"`{column}`": "STRING" for column in actual_columns})
    return reader.schema(schema).load(path).select(*SHEET_COLUMNS[name])


def as_captures(pages: dict[str, DataFrame]) -> DataFrame:
    """Union page tables, keyed by page kind, into one DataFrame with the capture schema."""
    dfs = (
        with_columns(df, **_IMPLIED_COLUMNS[kind]).selectExpr(*CAPTURE_TYPES)
        for kind, df in pages.items()
    )
    return reduce(DataFrame.union, dfs)


def read_captures(
    spark: SparkSession,
    folder: str,
    kind: str | None = None,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Read captures, optionally filtered by page kind and run date. Redelivered captures may appear as duplicates."""
    root = Folder(spark, folder)
    if not root.has(CAPTURE_STORE):
        kinds = (kind,) if kind else PAGE_KINDS
        captures = as_captures(
            {kind: read_table(spark, folder, f"{kind}_pages") for kind in kinds}
        )
    elif run_dates is None:
        captures = _filter_by_kind(
            read_complete_loads(spark, folder, CAPTURE_STORE, ddl(CAPTURE_TYPES)).drop(
                "load"
            ),
            kind,
        )
    else:
        indexed_loads = {
            load
            for run_date in run_dates
            for load in _list_loads(root, f"{RUN_INDEX}/{run_date}")
        }
        last_load = _last_completed_load(root)
        captures = read_loads(
            spark,
            folder,
            sorted(load for load in indexed_loads if load <= last_load),
            kind,
        )
    return (
        captures
        if run_dates is None
        else captures.filter(is_date_in("run_date", run_dates))
    )


def read_complete_loads(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame:
    """Read a store table with its ``load`` column, excluding any in-progress or aborted load."""
    last_load = _last_completed_load(Folder(spark, folder))
    schema = f"{schema}, load BIGINT"
    if last_load < 0:
        return empty_table(configure(spark), schema)
    return (
        configure(spark)
        .read.schema(schema)
        .parquet(f"{folder}/{name}")
        .filter(f"load <= {last_load}")
    )


def read_loads(
    spark: SparkSession, folder: str, loads: Sequence[int], kind: str | None = None
) -> DataFrame:
    """Read the captures of the given loads without listing any other load's files."""
    if not loads:
        return empty_table(configure(spark), ddl(CAPTURE_TYPES))
    store_path = f"{folder}/{CAPTURE_STORE}"
    reader = (
        configure(spark)
        .read.schema(f"{ddl(CAPTURE_TYPES)}, load BIGINT")
        .option("basePath", store_path)
    )
    return _filter_by_kind(
        reader.parquet(*(f"{store_path}/load={load}" for load in loads)).drop("load"),
        kind,
    )


def _last_completed_load(root: Folder) -> int:
    """Return the last load, or -1. Loads commit in order, so older entries can be purged once read by all streams."""
    return max(_list_loads(root, LOAD_LEDGER), default=-1)


def _list_loads(root: Folder, subfolder: str) -> list[int]:
    return [int(name.removesuffix(".json")) for name in root.names(subfolder)]


def _filter_by_kind(captures: DataFrame, kind: str | None) -> DataFrame:
    return captures.filter(f"page_kind = '{kind}'") if kind else captures


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes every file once, oldest first."""
    # By default Spark ignores a file whose timestamp is more than a week older than the newest file's.
    reader = configure(spark).readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` as a file stream. The table must exist, but may be an empty folder."""
    if not Folder(spark, folder).has(f"{name}.parquet"):
        raise FileNotFoundError(f"{folder} has no {name}.parquet")
    # A glob pattern lets the path be either a single file or a folder that files arrive in.
    return (
        file_stream(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(f"{folder}/{{{name}.parquet}}")
    )


def stream_pages(
    spark: SparkSession,
    folder: str,
    kind: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream captures from both page tables, or from the table of one page kind."""
    kinds = (kind,) if kind else PAGE_KINDS
    return as_captures(
        {
            kind: stream_table(spark, folder, f"{kind}_pages", files_per_batch)
            for kind in kinds
        }
    )


def stream_ledger_entries(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a ledger: a folder of small JSON files that each record a completed operation, such as a load.

    Entries are written chronologically, so Spark only needs to track the last week's files to process each once.
    """
    reader = configure(spark).readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A glob pattern lets the stream start before the ledger exists.
    parent, name = posixpath.split(path)
    return reader.json(posixpath.join(parent, f"{{{name}}}"), mode="FAILFAST")
