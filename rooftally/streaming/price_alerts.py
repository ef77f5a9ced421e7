"""Price alerts from a stream of exported rows that may arrive out of order.

Each listing's price history is one value in Spark's state store. It never expires, since a row may be any number of
weeks late. A batch reads and writes state only for its own listings, so its cost does not grow with the total number of
listings. A history has one entry per run date and task that saw the listing, however many rows that task had for it.
Histories are built by a streaming aggregation and compared with window functions, avoiding a Python call per listing.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import (
    case_when,
    comma_separated,
    aliased_columns,
    named_struct,
    with_columns,
)
from rooftally.functions.vocabulary import is_positive
from rooftally.operators.pick import last_per_key
from rooftally.schema import LISTING_KEY
from rooftally.sources.scratch import resolve_output_folder, stage
from rooftally.sources.sinks import write_report
from rooftally.sources.snapshots import SnapshotTable, read_snapshot
from rooftally.sources.tables import stream_table
from rooftally.streaming.runner import StreamOptions, run_stream

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A price raises an alert if it is at least 1/ALERT_PARTS (5%) below the previous low.
ALERT_PARTS = 20

_ROWS_PER_REDUCTION = 500_000
_ALERT_KEY = [*LISTING_KEY, "run_date"]
# The row ID, the price (infinity if invalid) and its ``terms`` (currency and rent frequency).
_OBSERVATION_COLUMNS = ["row_id", "price", "terms"]
_LISTING_DAY_SCHEMA = "listing_source STRING, property_id STRING, run_date DATE"
_PRICES_SCHEMA = f"{_LISTING_DAY_SCHEMA}, row_id BIGINT, price DOUBLE"
_ALERTS_SCHEMA = f"{_LISTING_DAY_SCHEMA}, price DOUBLE, previous_low DOUBLE, change STRING, batch_id BIGINT"


def update_price_histories(archive_stream: DataFrame) -> DataFrame:
    """Aggregate a stream of archive rows into each listing's price observations (``sightings``).

    Run in update mode to emit the full history of each listing in a batch. Observations from the current batch have
    ``arrival`` equal to ``batch_time``. A replayed batch keeps its original timestamp.
    """
    observations = archive_stream.filter("property_id IS NOT NULL").selectExpr(
        *_ALERT_KEY,
        "row_id",
        f"IF({is_positive('price')}, price, double('Infinity')) AS price",
        "to_json(array(price_currency, rent_freq)) AS terms",
    )
    timestamped = with_columns(
        observations.mapInArrow(_last_per_day, observations.schema),
        arrival="current_timestamp()",
    )
    history_agg = aliased_columns(
        sightings=f"collect_list(struct(run_date, {comma_separated(_OBSERVATION_COLUMNS)}, arrival))"
    )
    return with_columns(
        timestamped.groupBy(*LISTING_KEY).agg(*history_agg),
        batch_time="current_timestamp()",
    )


def _last_per_day(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's rows to the latest per listing and day, to avoid hot keys in the shuffle."""

    def deduplicate(record_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_day = (
            pa.Table.from_batches(record_batches)
            .sort_by("row_id")
            .group_by(_ALERT_KEY, use_threads=False)
        )
        latest = by_day.aggregate([(name, "last") for name in _OBSERVATION_COLUMNS])
        return latest.rename_columns([*_ALERT_KEY, *_OBSERVATION_COLUMNS]).to_batches(
            10_000
        )

    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += batch.num_rows
        if n_buffered_rows >= _ROWS_PER_REDUCTION:
            yield from deduplicate(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield from deduplicate(buffer)


def compute_alert_changes(histories: DataFrame) -> DataFrame:
    """Return the alerts 'raised', 'corrected' or 'withdrawn' by one batch of ``update_price_histories``.

    Late rows are fully accounted for: a listing's alerts are computed from its history with and without the batch.
    """
    # An alert needs at least two observations. One shuffle serves both the daily deduplication and the two windows.
    observations = _sightings(
        histories.filter("size(sightings) > 1").repartition(*LISTING_KEY)
    )
    latest = f"max(struct({comma_separated(_OBSERVATION_COLUMNS)}))"
    daily_prices = observations.groupBy(*_ALERT_KEY).agg(
        *aliased_columns(
            old=f"{latest} FILTER (WHERE arrival != batch_time)", new=latest
        )
    )
    with_lows = with_columns(
        daily_prices, old_low=_previous_low("old"), new_low=_previous_low("new")
    )
    price_drops = with_lows.select(
        *_ALERT_KEY,
        *aliased_columns(
            old=_price_drop("old.price", "old_low"),
            new=_price_drop("new.price", "new_low"),
        ),
    )
    change_type = case_when(
        [("old IS NULL", "'raised'"), ("new IS NULL", "'withdrawn'")],
        otherwise="'corrected'",
    )
    changes = with_columns(
        price_drops.filter("NOT old <=> new"),
        alert="coalesce(new, old)",
        change=change_type,
    )
    return changes.select(*_ALERT_KEY, "alert.*", "change")


def _sightings(histories: DataFrame) -> DataFrame:
    return histories.selectExpr(*LISTING_KEY, "batch_time", "inline(sightings)")


def _previous_low(observation_col: str) -> str:
    """Build SQL for the listing's lowest price on earlier days with the same currency and rent frequency."""
    partition_clause = (
        f"PARTITION BY {comma_separated(LISTING_KEY)}, {observation_col}.terms"
    )
    ordered_frame = "ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"min({observation_col}.price) OVER ({partition_clause} {ordered_frame})"


def _price_drop(price: str, low: str) -> str:
    """Build SQL for a struct of the price and previous low, or NULL if the drop is below the alert threshold."""
    meets_threshold = f"{price} < {low} AND {is_positive(low)} AND {ALERT_PARTS} * {price} <= {ALERT_PARTS - 1} * {low}"
    return f"IF({meets_threshold}, {named_struct(price=price, previous_low=low)}, NULL)"


def get_active_alerts(alerts: DataFrame) -> DataFrame:
    """Return the latest version of each alert in the ``alerts`` table, excluding withdrawn alerts."""
    return (
        last_per_key(alerts, _ALERT_KEY, ["batch_id"])
        .filter("change != 'withdrawn'")
        .drop("change", "batch_id")
    )


def read_price_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily prices stored by the stream in ``folder``, to explain an alert. Invalid prices are null."""
    daily_prices = last_per_key(
        read_snapshot(spark, f"{folder}/prices"), _ALERT_KEY, ["row_id"]
    )
    return with_columns(daily_prices, price="nullif(price, double('Infinity'))")


def raise_price_alerts(
    archive_stream: DataFrame, folder: str, pace: StreamOptions = StreamOptions()
) -> DataFrame:
    """Append each alert change to ``alerts`` exactly once, and write recent batch metrics to ``report.json``."""
    alerts = SnapshotTable(
        archive_stream.sparkSession,
        f"{folder}/alerts",
        _ALERTS_SCHEMA,
        "trunc(run_date, 'month')",
    )
    # Only the stream itself can read the lists in its state store, so the observations are also written to this table.
    prices = SnapshotTable(
        archive_stream.sparkSession,
        f"{folder}/prices",
        _PRICES_SCHEMA,
        "trunc(run_date, 'month')",
    )

    def write_batch(histories: DataFrame, batch_id: int) -> None:
        # Materializing the histories commits the state, so do it even for a replayed batch already in the tables.
        histories = stage(histories)
        new_observations = _sightings(histories).filter("arrival = batch_time")
        prices.append(batch_id, new_observations.select(*_ALERT_KEY, "row_id", "price"))
        alerts.append(
            batch_id,
            with_columns(compute_alert_changes(histories), batch_id=f"{batch_id}L"),
        )

    batch_metrics = [
        {
            "batch_id": progress.batchId,
            "n_rows": progress.numInputRows,
            "n_listings_updated": progress.stateOperators[0].numRowsUpdated,
            "n_listings_known": progress.stateOperators[0].numRowsTotal,
            "n_state_lookups": progress.stateOperators[0].customMetrics[
                "rocksdbGetCount"
            ],
        }
        for progress in run_stream(
            update_price_histories(archive_stream), folder, write_batch, pace, "update"
        )
        if progress.numInputRows
    ]
    if batch_metrics:
        write_report(archive_stream.sparkSession, folder, batch_metrics)
    return get_active_alerts(alerts.read())


def price_alerts_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Alert when a listing's price falls 5% or more below its lowest previous asking price."""
    archive_stream = stream_table(
        spark, input_dir, "listing_archive", pace.files_per_batch
    )
    return raise_price_alerts(
        archive_stream,
        f"{resolve_output_folder(spark, output_dir)}/price_alerts_stream",
        pace,
    )


def price_alert_log(
    spark: SparkSession, input_dir: str, after_batch: int = -1
) -> DataFrame:
    """List the raised, corrected and withdrawn alerts in the alert stream's folder, for downstream delivery."""
    return read_snapshot(spark, f"{input_dir}/alerts").filter(
        f"batch_id > {after_batch}"
    )
