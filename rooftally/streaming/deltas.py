"""Merge-on-read tables that support current snapshots, time travel and a change feed.

A batch appends the rows of newly active pages, and one tombstone (a row marked ``withdrawn``) per retracted page.
It rewrites nothing else, regardless of table size.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import aliased_columns, with_columns
from rooftally.operators.joins import null_safe_join
from rooftally.schema import ddl
from rooftally.sources.scratch import stage
from rooftally.sources.snapshots import SnapshotTable


class DeltaTable(NamedTuple):
    """A table with page-level inserts and deletes. A tombstone has only ``run_date`` and the ``page_key``."""

    name: str
    types: Mapping[str, str]
    page_key: Sequence[str]

    def read(
        self, spark: SparkSession, folder: str, as_of_batch: int | None = None
    ) -> DataFrame:
        """Read the table from the pipeline's folder, optionally as of a batch. Safe while the pipeline is running."""
        return self.standing(self._started(spark, folder, as_of_batch).read()).select(
            *self.types
        )

    def changes(
        self, spark: SparkSession, folder: str, after_batch: int = -1
    ) -> DataFrame:
        """Return the full rows that each later ``batch_id`` inserted (``weight`` 1) or deleted (``weight`` -1).

        To sync a replica taken at ``after_batch``, apply these in batch order, with each batch's deletes first.
        Reads only what those batches wrote, plus earlier rows in the capture id range of the deleted pages.
        """
        written = self._started(spark, folder).read_written_after(after_batch)
        # A batch that compacts a fragmented run also rewrites that run's earlier rows.
        new_deltas = written.filter("batch_id = version").drop("version")
        inserts = new_deltas.filter("NOT withdrawn")
        tombstones = new_deltas.filter("withdrawn")

        base_table = self.open(spark, folder, after_batch)
        base = base_table.read(base_table.periods_of(tombstones))
        min_id, max_id = tombstones.selectExpr(
            "min(capture_id)", "max(capture_id)"
        ).first()
        base = self.standing(
            base.filter(
                base.capture_id.between(min_id, max_id) | base.capture_id.isNull()
            )
        )

        pages = stage(
            tombstones.groupBy(*self.page_key).agg(
                *aliased_columns(_withdrawn_in="collect_set(batch_id)")
            )
        )
        next_delete_batch = (
            "array_min(filter(_withdrawn_in, later -> later > batch_id))"
        )
        deletes = null_safe_join(base.unionByName(inserts), pages, self.page_key)
        deletes = deletes.selectExpr(
            f"{next_delete_batch} AS batch_id", "-1 AS weight", *self.types
        )
        return inserts.selectExpr("batch_id", "1 AS weight", *self.types).union(
            deletes.filter("batch_id IS NOT NULL")
        )

    def standing(self, deltas: DataFrame) -> DataFrame:
        """Return the rows not deleted by a later batch. Tombstones are few, so the rows rarely need a shuffle."""
        tombstones = (
            deltas.filter("withdrawn")
            .groupBy(*self.page_key)
            .agg(*aliased_columns(_withdrawn_in="max(batch_id)"))
        )
        # Stage the tombstones, or Spark only learns they are small enough to broadcast after shuffling the rows.
        joined = null_safe_join(
            deltas.filter("NOT withdrawn"), stage(tombstones), self.page_key, "left"
        )
        return joined.filter("(batch_id < _withdrawn_in) IS NOT TRUE").drop(
            "_withdrawn_in"
        )

    def open(
        self, spark: SparkSession, folder: str, as_of_batch: int | None = None
    ) -> SnapshotTable:
        """Open the underlying table of deltas."""
        schema = f"{ddl(self.types)}, withdrawn BOOLEAN, batch_id BIGINT"
        return SnapshotTable(
            spark, f"{folder}/{self.name}", schema, "run_date", as_of_batch
        )

    def append(
        self,
        table: SnapshotTable,
        batch_id: int,
        inserts: DataFrame,
        retracted_pages: DataFrame,
    ) -> None:
        """Commit a batch's inserts and tombstones atomically."""
        tombstones = retracted_pages.selectExpr(
            *dict.fromkeys(["run_date", *self.page_key]), "true AS withdrawn"
        )
        deltas = with_columns(inserts, withdrawn="false").unionByName(
            tombstones, allowMissingColumns=True
        )

        def compact(df: DataFrame) -> DataFrame:
            # Keep this batch's tombstones, since they may apply to runs that are not being compacted.
            return self.standing(df).union(
                df.filter(f"withdrawn AND batch_id = {batch_id}")
            )

        table.append(batch_id, with_columns(deltas, batch_id=f"{batch_id}L"), compact)

    def _started(
        self, spark: SparkSession, folder: str, as_of_batch: int | None = None
    ) -> SnapshotTable:
        table = self.open(spark, folder, as_of_batch)
        if table.version < 0:
            raise FileNotFoundError(f"{folder}/{self.name} has no committed version")
        return table
