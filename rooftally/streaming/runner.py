"""Helpers for running streaming queries in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import StreamingQueryProgress

from rooftally.schema import CAPTURE_KEY
from rooftally.session import temporary_settings
from rooftally.sources.files import Folder
from rooftally.sources.scratch import stage, staging_area
from rooftally.sources.snapshots import SnapshotTable
from rooftally.sources.tables import (
    CAPTURE_STORE,
    LOAD_LEDGER,
    read_loads,
    stream_ledger_entries,
    stream_pages,
)

BatchHandler = Callable[[DataFrame, int], None]
CaptureReader = Callable[[DataFrame], DataFrame]

# Keep state on executor disks rather than on the heap, and checkpoint only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Batch size and trigger options for a stream.

    Attributes:
        files_per_batch: the maximum number of files per input, or capture store loads, in one batch. Defaults to
            all available.
        interval: the trigger interval, such as '1 minute', for a stream that runs indefinitely. By default the job
            processes the available data and stops, and can be restarted later.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def run_stream(
    stream_df: DataFrame,
    folder: str,
    handler: BatchHandler,
    options: StreamOptions,
    output_mode: str = "append",
) -> list[StreamingQueryProgress]:
    """Call ``handler`` on each micro-batch of ``stream_df``, resuming from the checkpoint in ``folder``.

    Staged data is deleted after each batch, so a long-running stream does not accumulate temporary files.
    Returns Spark's progress metrics for the most recent batches.
    """

    def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with staging_area(stream_df.sparkSession):
            handler(batch_df, batch_id)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(handle_with_cleanup).option(
        "checkpointLocation", f"{folder}/progress"
    )
    with temporary_settings(stream_df.sparkSession, _ROCKSDB_STATE_SETTINGS):
        query = writer.outputMode(output_mode).trigger(**trigger).start()
    query.awaitTermination()
    return query.recentProgress


@dataclass(frozen=True)
class CaptureFeed:
    """A stream of captures from an input folder's page tables or capture store, optionally filtered by ``kind``."""

    spark: SparkSession
    input_dir: str
    pace: StreamOptions = StreamOptions()
    kind: str | None = None

    def follow(
        self,
        folder: str,
        handler: BatchHandler,
        transform: CaptureReader = lambda captures: captures,
    ) -> None:
        """Call ``run_stream`` on the captures, applying the optional ``transform`` at scan time."""

        def handle_loads(ledger_entries: DataFrame, batch_id: int) -> None:
            load_ids = sorted(entry.load for entry in ledger_entries.collect())
            handler(
                transform(read_loads(self.spark, self.input_dir, load_ids, self.kind)),
                batch_id,
            )

        max_files = self.pace.files_per_batch
        if Folder(self.spark, self.input_dir).has(CAPTURE_STORE):
            ledger = stream_ledger_entries(
                self.spark, f"{self.input_dir}/{LOAD_LEDGER}", "load BIGINT", max_files
            )
            run_stream(ledger, folder, handle_loads, self.pace)
        else:
            run_stream(
                transform(
                    stream_pages(self.spark, self.input_dir, self.kind, max_files)
                ),
                folder,
                handler,
                self.pace,
            )

    def follow_distinct(
        self, folder: str, transform: CaptureReader, handler: BatchHandler
    ) -> None:
        """Apply ``transform`` to the captures, deduplicate them across batches and pass them to ``handler``."""
        schema = "capture_id BIGINT, page_kind STRING, run_date DATE"
        seen = SnapshotTable(
            self.spark,
            f"{folder}/seen_captures",
            schema,
            "run_date",
            order=["capture_id"],
        )

        def handle_new_captures(batch_df: DataFrame, batch_id: int) -> None:
            new_captures = stage(
                seen.absent(
                    transform(batch_df).dropDuplicates(list(CAPTURE_KEY)), CAPTURE_KEY
                )
            )
            handler(new_captures, batch_id)
            # Mark the captures as seen last, so that a replayed batch treats the same captures as new.
            seen.append(batch_id, new_captures.select(*CAPTURE_KEY, "run_date"))

        self.follow(folder, handle_new_captures)
