"""Quality gate that withholds exports when a crawl fails silently. An *export* is one portal's rows for one run."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import case_when, literals, aliased_columns, with_columns
from rooftally.functions.vocabulary import is_positive
from rooftally.schema import PORTALS
from rooftally.sources.scratch import resolve_output_folder, stage
from rooftally.sources.sinks import write_side_table, write_table
from rooftally.sources.tables import read_archive

# Lookback in weeks for the same-weekday baseline, and the fraction of that baseline an export must reach.
WEEKS_COMPARED = 4
MIN_USABLE_FRACTION = 0.5

_EXPORT_KEY = ["listing_source", "run_date"]


def validate_exports(archive: DataFrame) -> DataFrame:
    """Return row counts and a ``verdict`` for every portal and day in the archive's date range.

    A usable row has an id and a finite, positive price. Days without rows are 'missing' and excluded from the baseline.
    """
    usable_count = f"count_if(property_id IS NOT NULL AND {is_positive('price')})"
    counts = archive.groupBy(_EXPORT_KEY).agg(
        *aliased_columns(n_rows="count(*)", n_usable=usable_count)
    )
    date_spine = archive.selectExpr(
        "explode(sequence(min(run_date), max(run_date))) AS run_date"
    )
    exports = date_spine.selectExpr(
        f"explode(array({literals(PORTALS)})) AS listing_source", "run_date"
    )
    baseline_window = f"""PARTITION BY listing_source, weekday(run_date) ORDER BY run_date
        ROWS BETWEEN {WEEKS_COMPARED} PRECEDING AND 1 PRECEDING"""
    export_counts = exports.join(counts, _EXPORT_KEY, "left")
    with_baseline = with_columns(
        export_counts, expected_usable=f"avg(n_usable) OVER ({baseline_window})"
    )
    below_threshold = (
        f"n_usable = 0 OR n_usable < {MIN_USABLE_FRACTION} * expected_usable"
    )
    verdict = case_when(
        [("n_rows IS NULL", "'missing'"), (below_threshold, "'held'")],
        otherwise="'published'",
    )
    return with_columns(with_baseline, verdict=verdict).fillna(
        0, ["n_rows", "n_usable"]
    )


def run_quality_gate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily exports with at least half their baseline count of usable rows, and withhold the rest.

    Writes the rows, unchanged, to ``published`` or ``held``, and one row per portal and day to ``verdicts``.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/run_quality_gate"
    archive = read_archive(spark, input_dir)
    verdicts = stage(validate_exports(archive))

    def filter_by_verdict(verdict: str) -> DataFrame:
        return archive.join(
            verdicts.filter(verdicts.verdict == verdict), _EXPORT_KEY, "left_semi"
        ).select(archive.columns)

    published = write_table(filter_by_verdict("published"), folder, "published")
    write_side_table(filter_by_verdict("held"), folder, "held")
    published_counts = published.groupBy(_EXPORT_KEY).agg(
        *aliased_columns(n_published="count(*)")
    )
    return write_table(
        verdicts.join(published_counts, _EXPORT_KEY, "left").fillna(0, ["n_published"]),
        folder,
        "verdicts",
    )
