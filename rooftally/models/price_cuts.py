"""Predict from a listing's first-day data whether its price will soon be cut."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions import vocabulary
from rooftally.functions.sql import aliased_columns
from rooftally.history.prices import find_price_cuts
from rooftally.models.evaluation import (
    HELD_OUT_DAYS,
    ranking_report,
    with_holdout_split,
)
from rooftally.models.tokens import (
    LARGE_FEATURE_SIZE,
    TokenModel,
    log_band,
    categorical_tokens,
    with_features,
)
from rooftally.operators.pick import first_per_key
from rooftally.schema import LISTING_KEY
from rooftally.sources.scratch import checkpoint, resolve_output_folder
from rooftally.sources.sinks import write_report, write_table
from rooftally.sources.tables import read_archive

HORIZON_DAYS = 28


def build_first_day_features(archive: DataFrame) -> DataFrame:
    """Return each listing's ``first_seen`` and ``features``, using only that day's row to prevent data leakage."""
    feature_tokens = categorical_tokens(
        deal=vocabulary.deal(),
        amount=f"concat({vocabulary.deal()}, {log_band(vocabulary.amount(), 1)})",
        bedrooms="bedrooms",
        subtype=vocabulary.extract_subtype(),
        agent=vocabulary.agent_name(),
        needs_work=vocabulary.needs_work(),
        refurbished=vocabulary.amenity_flags()["refurbished"],
    )
    tokenised_rows = archive.filter("property_id IS NOT NULL").select(
        *LISTING_KEY,
        "row_id",
        *aliased_columns(first_seen="run_date", tags=feature_tokens),
    )
    first_day_rows = first_per_key(
        tokenised_rows, LISTING_KEY, ("first_seen", "~row_id")
    )
    return with_features(first_day_rows, "tags", size=LARGE_FEATURE_SIZE).select(
        *LISTING_KEY, "first_seen", "features"
    )


def price_cut_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each listing's probability of a price cut within four weeks of its first day.

    Labels take four weeks to become available, so the holdout set covers the last six weeks.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/price_cut_model"
    archive = read_archive(spark, input_dir)
    first_cuts = (
        find_price_cuts(archive)
        .groupBy(*LISTING_KEY)
        .agg(*aliased_columns(first_cut="min(cut_date)"))
    )
    listings = build_first_day_features(archive).join(
        first_cuts, list(LISTING_KEY), "left"
    )
    label_expr = f"IF(age < {HORIZON_DAYS}, NULL, (datediff(first_cut, first_seen) <= {HORIZON_DAYS}) IS TRUE) AS was_cut"
    listings = with_holdout_split(
        listings, archive, held_out_days=HORIZON_DAYS + HELD_OUT_DAYS
    )
    listings = checkpoint(
        listings.selectExpr(*LISTING_KEY, label_expr, "held_out", "features")
    )

    training_data = listings.filter("NOT held_out").selectExpr(
        "features", "was_cut AS target"
    )
    model = TokenModel.fit_chances(training_data, caution=20)
    model.save(spark, f"{folder}/model")
    predictions = write_table(
        model.chance(listings, "probability").drop("features"), folder, "predictions"
    )
    write_report(
        spark,
        folder,
        ranking_report(predictions, "was_cut") | {"converged": model.converged},
    )
    return predictions
