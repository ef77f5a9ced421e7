"""Versioned Parquet tables with atomic commits.

Rows are partitioned by period, a day or a month. A commit writes only the affected partitions, to
``version=N/period=P``, and becomes visible when its manifest, the list of the table's active folders, is committed.
A job that fails mid-write therefore leaves the previous snapshot readable, and replaying a committed version is a
no-op. Each table supports a single writer at a time.
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators.joins import semi_join_with_pushdown
from rooftally.sources.files import Folder
from rooftally.sources.scratch import stage
from rooftally.sources.sinks import overwrite_folder
from rooftally.sources.tables import empty_table

# A partition is compacted once appends have fragmented it into this many folders.
MAX_FOLDERS_PER_PERIOD = 50

_MANIFESTS = "_manifests"

CombineFn = Callable[[DataFrame], DataFrame]


class SnapshotTable:
    """The writer's handle to a versioned Parquet table.

    Attributes:
        version: the latest committed version; -1 for a table that was never written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        period_expr: str,
        as_of: int | None = None,
        order: Sequence[str] = (),
    ):
        """Open the table, optionally ``as_of`` a version. ``period_expr`` must yield a non-null date for every row.

        Each file is sorted by the columns in ``order``, so that selective lookups on them benefit from data skipping.
        """
        self._spark = spark
        self._schema = schema
        self._period = period_expr
        self._order = order
        self._root = Folder(spark, path)
        self.version = max(
            (n for n in _list_versions(self._root) if as_of is None or n <= as_of),
            default=-1,
        )
        self._folders = (
            _read_manifest(self._root, self.version)["folders"]
            if self.version >= 0
            else []
        )

    def periods(self) -> set[str]:
        """Return the non-empty partitions, as ISO dates."""
        return set(map(_parse_period, self._folders))

    def periods_of(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that the rows of ``df`` map to."""
        if not self._folders:
            return set()
        return self.periods() & {
            str(period)
            for (period,) in df.selectExpr(self._period).distinct().collect()
        }

    def periods_holding(self, df: DataFrame, keys: Sequence[str]) -> set[str]:
        """Return the partitions containing any key in ``df``. Only the table's key and period columns are read."""
        return self.periods_of(self.read().join(df, list(keys), "left_semi"))

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given partitions."""
        folders = [
            folder
            for folder in self._folders
            if periods is None or _parse_period(folder) in periods
        ]
        return _read_folders(self._spark, self._root, self._schema, folders)

    def read_last_written(self) -> DataFrame:
        """Read the rows written by the latest version."""
        folders = [
            folder
            for folder in self._folders
            if folder.startswith(f"version={self.version}/")
        ]
        return _read_folders(self._spark, self._root, self._schema, folders)

    def read_written_after(self, version: int) -> DataFrame:
        """Read the rows written by each version after ``version``. Fails if any of their folders has been deleted."""
        folders = [
            f"{self._root.path}/{folder}"
            for commit_version in _list_versions(self._root)
            if version < commit_version <= self.version
            for folder in _read_manifest(self._root, commit_version)["folders"]
            if folder.startswith(f"version={commit_version}/")
        ]
        schema = f"{self._schema}, version BIGINT"
        if not folders:
            return empty_table(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._root.path)
            .parquet(*folders)
            .drop("period")
        )

    def absent(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not yet in the table. Rows sharing a key must map to the same partition."""
        if not self._folders:
            return df
        df = stage(df)
        return df.join(self.known(df, keys), list(keys), "left_anti")

    def known(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored keys that match ``df`` within its partitions. A small ``df`` avoids shuffling them."""
        periods = self.periods_of(df)
        stored_keys = self.read(periods).select(*keys)
        return (
            semi_join_with_pushdown(stored_keys, df, keys, (*self._order, *keys)[0])
            if periods
            else stored_keys
        )

    def append(
        self, version: int, df: DataFrame, combine: CombineFn | None = None
    ) -> None:
        """Append rows and compact fragmented partitions in one commit. Compaction applies ``combine`` if given."""
        folder_counts = Counter(map(_parse_period, self._folders))
        fragmented = [
            period
            for period, count in folder_counts.items()
            if count >= MAX_FOLDERS_PER_PERIOD
        ]
        self.merge(
            version,
            df,
            fragmented,
            combine if combine and fragmented else lambda merged_df: merged_df,
        )

    def merge(
        self, version: int, df: DataFrame, periods: Collection[str], combine: CombineFn
    ) -> None:
        """Overwrite ``periods`` with ``combine`` applied to the union of their existing rows and ``df``."""
        self.replace(
            version,
            combine(self.read(periods).unionByName(df, allowMissingColumns=True)),
            periods,
        )

    def replace(self, version: int, df: DataFrame, periods: Collection[str]) -> None:
        """Write ``df`` and drop the previous contents of ``periods``."""
        if version <= self.version:
            return
        partitioned_df = df.selectExpr("*", f"{self._period} AS period").hint(
            "rebalance", "period"
        )
        sorted_df = partitioned_df.sortWithinPartitions("period", *self._order)
        overwrite_folder(sorted_df, f"{self._root.path}/version={version}", "period")

        retained_folders = [
            folder for folder in self._folders if _parse_period(folder) not in periods
        ]
        folders = retained_folders + _list_version_folders(self._root, version)
        self._root.commit_json(
            f"{_MANIFESTS}/{version}.json", {"schema": self._schema, "folders": folders}
        )
        self.version, self._folders = version, folders


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed snapshot of the table at ``path``. Safe during a concurrent write."""
    root = Folder(spark, path)
    versions = _list_versions(root)
    if not versions:
        raise FileNotFoundError(f"{path} has no committed version")
    return _read_folders(spark, root, **_read_manifest(root, versions[-1]))


def find_unreferenced_folders(
    spark: SparkSession, path: str, retain_last: int = 2
) -> list[str]:
    """List the folders unreferenced by the last ``retain_last`` versions, for external retention tooling to delete."""
    root = Folder(spark, path)
    versions = _list_versions(root)
    referenced = {
        folder
        for version in versions[-retain_last:]
        for folder in _read_manifest(root, version)["folders"]
    }
    written = (
        folder
        for version in versions
        for folder in _list_version_folders(root, version)
    )
    return [f"{root.path}/{folder}" for folder in written if folder not in referenced]


def _list_versions(root: Folder) -> list[int]:
    return sorted(int(name.removesuffix(".json")) for name in root.names(_MANIFESTS))


def _read_manifest(root: Folder, version: int) -> dict:
    return root.read_json(f"{_MANIFESTS}/{version}.json")


def _list_version_folders(root: Folder, version: int) -> list[str]:
    return [f"version={version}/{name}" for name in root.names(f"version={version}")]


def _parse_period(folder: str) -> str:
    return folder.rpartition("period=")[2]


def _read_folders(
    spark: SparkSession, root: Folder, schema: str, folders: Sequence[str]
) -> DataFrame:
    if not folders:
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(
        *(f"{root.path}/{folder}" for folder in folders)
    )
