"""Ingest the fetcher's JSON Lines files into the capture store.

Each line is one capture with the capture columns as keys. The output folder serves as the input folder for
downstream jobs. Its layout is::

    captures/load=N/portal=P/page_kind=K    accepted captures for each load
    capture_quarantine/load=N               rejected captures and unparsable lines for each load
    capture_keys                            ingested keys by run, used to deduplicate without scanning the store
    capture_runs/DATE/N.json                index of the loads that contain each run's captures
    capture_ledger/N.json                   one entry per completed load

New files are discovered by listing the landing folder, and Spark tracks every file name, since a file may arrive with
any timestamp. Both costs grow over time. A fetcher can avoid them by writing a *manifest* for each completed delivery,
``{"paths": [...]}``, to a sibling folder (``landing_notices`` for ``landing``). If that folder exists, the job
streams the manifests instead and reads only the files and folders they list.
"""

import hashlib
from collections.abc import Callable
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import (
    case_when,
    literal,
    literals,
    aliased_columns,
    with_columns,
)
from rooftally.plans.paging import PAGE_SIZE
from rooftally.schema import CAPTURE_TYPES, PORTALS, ddl
from rooftally.sources.files import Folder
from rooftally.sources.scratch import resolve_output_folder, stage
from rooftally.sources.sinks import overwrite_folder, unsorted_writes
from rooftally.sources.snapshots import SnapshotTable
from rooftally.sources.tables import (
    CAPTURE_STORE,
    LOAD_LEDGER,
    PAGE_KINDS,
    RUN_INDEX,
    file_stream,
    read_complete_loads,
    stream_ledger_entries,
)
from rooftally.streaming.runner import StreamOptions, run_stream

QUARANTINE_TABLE = "capture_quarantine"
_QUARANTINE_TYPES = CAPTURE_TYPES | {"line": "STRING", "reject_reason": "STRING"}

_IS_COMPLETE_CAPTURE = (
    f"_corrupt_record IS NULL AND page_kind IN ({literals(PAGE_KINDS)}) AND portal IN ({literals(PORTALS)}) "
    "AND capture_id IS NOT NULL AND run_date IS NOT NULL AND url IS NOT NULL AND fetched_at IS NOT NULL "
    "AND (page_kind = 'detail' OR (search_type IN ('sale', 'rent') AND area IS NOT NULL AND page_no IS NOT NULL))"
)
_IS_INVALID_PAGE = f"page_no < 0 OR (portal = 'b' AND page_no = 0) OR (portal = 'a' AND page_no % {PAGE_SIZE} != 0)"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``value`` into a capture and add a ``reject_reason``, which is null for valid rows.

    'unparsable': the line is not a complete capture; it is preserved in ``line`` with null capture columns.
    'page_no': the page number is invalid for the portal. 'outcome': body and fetch_error are both set or both null.
    """
    schema = literal(f"{ddl(CAPTURE_TYPES)}, _corrupt_record STRING")
    options = "map('columnNameOfCorruptRecord', '_corrupt_record', 'timeZone', 'UTC')"
    parse_expr = f"inline(array(from_json(value, {schema}, {options})))"
    parsed = lines.filter("trim(value) != ''").selectExpr("value", parse_expr)
    parsed = with_columns(parsed, portal="IF(page_kind = 'detail', 'c', portal)")
    captures = with_columns(
        parsed, _is_capture=f"({_IS_COMPLETE_CAPTURE}) IS TRUE"
    ).selectExpr(
        *(f"IF(_is_capture, {column}, NULL) AS {column}" for column in CAPTURE_TYPES),
        "IF(_is_capture, NULL, value) AS line",
    )
    reason_expr = case_when(
        [
            ("line IS NOT NULL", "'unparsable'"),
            (f"page_kind = 'search' AND ({_IS_INVALID_PAGE})", "'page_no'"),
            ("isnull(body) = isnull(fetch_error)", "'outcome'"),
        ]
    )
    return with_columns(captures, reject_reason=reason_expr)


def read_ingested(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read all ingested rows, both accepted and quarantined, with their ``load`` number."""
    schema = ddl(_QUARANTINE_TYPES)
    accepted, rejected = (
        read_complete_loads(spark, store_dir, name, schema)
        for name in (CAPTURE_STORE, QUARANTINE_TABLE)
    )
    return rejected.unionByName(accepted)


class CaptureStore:
    """Writer for a capture store. Only one job may write to a store at a time."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self._spark = spark
        self._root = Folder(spark, store_dir)
        self._keys = self._open_keys()

    def add(self, lines: DataFrame) -> None:
        """Write any lines that have not been ingested yet as the next load.

        This is idempotent: replayed lines are skipped, and a load that was interrupted before its keys were
        committed is rewritten under the same load number.
        """
        if self._root.has(self._entry(self._keys.version + 1)):
            # Another job has committed a load since the key table was opened.
            self._keys = self._open_keys()
        self._enter_last_load()
        new_rows = self._new_lines(lines)
        if new_rows is None:
            return
        load_no = self._keys.version + 1
        accepted = new_rows.filter("reject_reason IS NULL").selectExpr(*CAPTURE_TYPES)
        with unsorted_writes(accepted):
            overwrite_folder(
                accepted,
                f"{self._root.path}/{CAPTURE_STORE}/load={load_no}",
                "portal",
                "page_kind",
            )
        rejected = new_rows.filter("reject_reason IS NOT NULL").selectExpr(
            *_QUARANTINE_TYPES
        )
        overwrite_folder(
            rejected.hint("rebalance"),
            f"{self._root.path}/{QUARANTINE_TABLE}/load={load_no}",
        )
        for (run_date,) in accepted.select("run_date").distinct().collect():
            self._root.write_json(
                f"{RUN_INDEX}/{run_date}/{load_no}.json", {"load": load_no}
            )
        self._keys.append(load_no, new_rows.select("identity", "run_date"))
        self._enter_last_load()

    def _new_lines(self, lines: DataFrame) -> DataFrame | None:
        """Validate the lines and return the first occurrence of each new one, or None if none are new."""
        identity_expr = (
            "coalesce(concat(capture_id, page_kind), sha2(line, 256)) AS identity"
        )
        parsed = stage(
            validate_lines(lines).selectExpr(
                "*", identity_expr, "monotonically_increasing_id() AS _line_no"
            )
        )
        # Deduplicate on the keys alone to avoid shuffling page bodies.
        first_occurrences = parsed.groupBy("identity").agg(
            *aliased_columns(_line_no="min(_line_no)")
        )
        existing_keys = self._keys.known(parsed, ["identity"])
        new_line_nos = stage(
            first_occurrences.join(existing_keys, "identity", "left_anti").select(
                "_line_no"
            )
        )
        n_new = new_line_nos.count()
        if not n_new:
            return None
        # A load is usually mostly new or mostly duplicates. Join on the smaller set, which Spark broadcasts if it fits.
        if 2 * n_new <= parsed.count():
            return parsed.join(new_line_nos, "_line_no", "left_semi")
        duplicate_line_nos = stage(
            parsed.select("_line_no").join(new_line_nos, "_line_no", "left_anti")
        )
        return parsed.join(duplicate_line_nos, "_line_no", "left_anti")

    def _enter_last_load(self) -> None:
        """Add the latest load to the ledger if missing. A job may have stopped right after committing its keys."""
        load_no = self._keys.version
        if load_no >= 0 and not self._root.has(self._entry(load_no)):
            self._root.commit_json(
                self._entry(load_no), {"load": load_no, "loaded_at": datetime.now(UTC)}
            )

    def _open_keys(self) -> SnapshotTable:
        # Unparsable lines have no run_date, so they go to a sentinel partition.
        schema = "identity STRING, run_date DATE"
        partition_expr = "coalesce(run_date, DATE '1970-01-01')"
        return SnapshotTable(
            self._spark,
            f"{self._root.path}/capture_keys",
            schema,
            partition_expr,
            order=["identity"],
        )

    @staticmethod
    def _entry(load_no: int) -> str:
        return f"{LOAD_LEDGER}/{load_no}.json"


def load_landing(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    pace: StreamOptions = StreamOptions(),
    after_load: Callable[[], None] | None = None,
) -> None:
    """Incrementally ingest new files from a landing folder. Files must be immutable once they land."""
    store = CaptureStore(spark, store_dir)

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        store.add(lines)
        if after_load:
            after_load()

    def load_manifest_batch(manifests: DataFrame, batch_id: int) -> None:
        paths = sorted(
            {
                f"{landing_dir}/{path}"
                for manifest in manifests.collect()
                for path in _validate_paths(manifest.paths)
            }
        )
        load_batch(spark.read.text(paths, recursiveFileLookup=True), batch_id)

    def get_checkpoint_dir(source_dir: str) -> str:
        # A store may have several source folders, each with its own checkpoint.
        return (
            f"{store_dir}/loads/{hashlib.sha256(source_dir.encode()).hexdigest()[:16]}"
        )

    if (manifest_folder := _notices(spark, landing_dir)).has(""):
        manifest_stream = stream_ledger_entries(
            spark, manifest_folder.path, "paths ARRAY<STRING>", pace.files_per_batch
        )
        run_stream(
            manifest_stream,
            get_checkpoint_dir(manifest_folder.path),
            load_manifest_batch,
            pace,
        )
    else:
        lines = file_stream(spark, pace.files_per_batch).text(
            landing_dir, recursiveFileLookup=True
        )
        run_stream(lines, get_checkpoint_dir(landing_dir), load_batch, pace)


def write_manifest(spark: SparkSession, landing_dir: str, *paths: str) -> None:
    """Write a manifest marking files or folders as complete. Paths are relative to the landing folder."""
    _notices(spark, landing_dir).commit_json(
        f"{uuid4().hex}.json", {"paths": _validate_paths(list(paths))}
    )


def _notices(spark: SparkSession, landing_dir: str) -> Folder:
    return Folder(spark, f"{landing_dir.rstrip('/')}_notices")


def _validate_paths(paths: list[str] | None) -> list[str]:
    if not paths or not all(paths) or any(".." in path for path in paths):
        raise ValueError(
            f"A notice must list paths within the landing folder, but has {paths}"
        )
    return paths


def captures_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Load a landing folder into ``captures`` and ``capture_quarantine``, and list every capture in them."""
    store_dir = resolve_output_folder(spark, output_dir)
    load_landing(spark, input_dir, store_dir, pace)
    captures = read_ingested(spark, store_dir).filter("capture_id IS NOT NULL")
    return captures.selectExpr(
        "page_kind",
        "capture_id",
        "run_date",
        "portal",
        "url",
        "fetched_at",
        "bigint(length(body)) AS body_length",
        "reject_reason",
    )


def capture_loads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count a store's captures by run, portal and load, to show how late a run's data keeps arriving.

    ``loads_late`` is the number of loads since the first one for that run and portal, and ``share_so_far`` is
    the cumulative fraction of their accepted captures as of this load. Unparsable lines have no run or portal.
    """
    count_aggs = aliased_columns(
        n_accepted="count_if(reject_reason IS NULL)", n_rejected="count(reject_reason)"
    )
    load_counts = (
        read_ingested(spark, input_dir)
        .groupBy("run_date", "portal", "load")
        .agg(*count_aggs)
    )
    run_window = "PARTITION BY run_date, portal"
    return with_columns(
        load_counts,
        loads_late=f"load - min(load) OVER ({run_window})",
        share_so_far=f"try_divide(sum(n_accepted) OVER ({run_window} ORDER BY load), sum(n_accepted) OVER ({run_window}))",
    )
