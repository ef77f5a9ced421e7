"""Convert captured runs into archive rows, the input to the history, home and market jobs."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import aliased_columns
from rooftally.jobs.extract import Crawl
from rooftally.schema import LISTING_COLUMNS
from rooftally.sources.scratch import resolve_output_folder, stage
from rooftally.sources.sinks import write_table
from rooftally.sources.tables import read_archive


def find_unarchived_rows(crawl: Crawl, archive: DataFrame) -> DataFrame:
    """Return the listings missing from the archive, in its schema and with row ids above its current maximum.

    The archive has no capture lineage, so this is a multiset difference on run and content: a row that appears
    three times in a run and twice in the archive is added once. A late-arriving capture therefore adds its rows
    exactly once. Ids increase, with gaps, by run and fetch time, so a listing's latest row gets the highest id.
    """
    (max_row_id,) = archive.selectExpr("greatest(max(row_id), 0)").first()
    if max_row_id >= 2**62:
        raise ValueError(
            f"The archive's row_id {max_row_id} leaves no room for higher ones"
        )

    content_columns = [
        "run_date",
        *(f"{column} AS {column.lower()}" for column in LISTING_COLUMNS),
    ]
    fetch_order_expr = (
        "struct(fetched_at, listing_source, capture_id, entry_no) AS sighting"
    )
    incoming = crawl.listings(LISTING_COLUMNS, "fetched_at").selectExpr(
        *content_columns, "1 AS n", fetch_order_expr
    )
    # There is one run per day, so the run dates are always small enough to broadcast.
    archived = archive.join(
        crawl.captures.select("run_date").distinct().hint("broadcast"),
        "run_date",
        "left_semi",
    )
    combined = incoming.unionByName(
        archived.selectExpr(*content_columns, "-1 AS n"), allowMissingColumns=True
    )
    net_counts = combined.groupBy(archive.drop("row_id").columns).agg(
        *aliased_columns(n="sum(n)", sighting="max(sighting)")
    )
    missing_rows = stage(
        net_counts.filter("n > 0").selectExpr(
            "* EXCEPT (n)", "explode(sequence(1, n)) AS copy_no"
        )
    )
    # A total ordering keeps the generated ids deterministic across task retries.
    sorted_rows = missing_rows.orderBy("run_date", "sighting", "copy_no").drop(
        "sighting", "copy_no"
    )
    return sorted_rows.selectExpr(
        f"monotonically_increasing_id() + 1 + {max_row_id} AS row_id", "*"
    )


def archive_additions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write unarchived rows to ``archive_additions``, as files ready to be appended to the archive."""
    unarchived_rows = find_unarchived_rows(
        Crawl.read(spark, input_dir), read_archive(spark, input_dir)
    )
    return write_table(
        unarchived_rows, resolve_output_folder(spark, output_dir), "archive_additions"
    )
