"""Entity matching: learn from manually labelled pairs whether two archive rows refer to the same property."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions import geo, vocabulary
from rooftally.functions.sql import aliased_columns, named_struct
from rooftally.functions.text import extract_words
from rooftally.history.current import HARMONISED_FIELDS
from rooftally.models.evaluation import ranking_report, with_holdout_split
from rooftally.models.tokens import (
    TokenModel,
    log_band,
    categorical_tokens,
    with_features,
)
from rooftally.sources.scratch import checkpoint, resolve_output_folder
from rooftally.sources.sinks import write_report, write_side_table, write_table
from rooftally.sources.tables import read_archive, read_table

_COMPARISON_FIELDS = {
    **{
        name: HARMONISED_FIELDS[name]
        for name in ("deal", "amount", "bedrooms", "agent_name")
    },
    **geo.to_cartesian(HARMONISED_FIELDS["latitude"], HARMONISED_FIELDS["longitude"]),
    **{
        name: name
        for name in (
            "run_date",
            "listing_source",
            "bathrooms",
            "displayaddress",
            "description",
        )
    },
    "subtype": vocabulary.extract_subtype(),
    "sq_ft": vocabulary.parse_square_feet(),
}


def _similarity_tokens() -> str:
    """Build the SQL expression for a pair's similarity tokens, which are symmetric in the two rows.

    Differences are binned between a floor, below which they are negligible, and a ceiling set by ``tanh``.
    """

    def log_difference_band(name: str) -> str:
        return log_band(f"0.01 + tanh(abs(ln({name}) - ln(other_{name})))", 1)

    def jaccard_band(name: str) -> str:
        left = extract_words(name)
        right = extract_words(f"other_{name}")
        return f"floor(8 * try_divide(size(array_intersect({left}, {right})), size(array_union({left}, {right}))))"

    exact_match_fields = (
        "listing_source",
        "deal",
        "bedrooms",
        "bathrooms",
        "subtype",
        "agent_name",
    )
    return categorical_tokens(
        distance=log_band(f"5 + 1000 * tanh({geo.distance_m()} / 1000)", 1),
        **{name: f"{name} = other_{name}" for name in exact_match_fields},
        **{name: log_difference_band(name) for name in ("amount", "sq_ft")},
        **{name: jaccard_band(name) for name in ("displayaddress", "description")},
    )


def build_pair_features(pairs: DataFrame, archive: DataFrame) -> DataFrame:
    """Add ``features`` and the later row's ``run_date`` to pairs of ``left_row_id`` and ``right_row_id``.

    Pairs are keyed by ``review_id``. Both new columns are null if either row is not in the archive.
    """
    exploded_pairs = pairs.selectExpr(
        "review_id", "posexplode(array(left_row_id, right_row_id)) AS (side, row_id)"
    )
    paired_rows = (
        exploded_pairs.join(archive, "row_id")
        .selectExpr(
            "review_id", "side", f"{named_struct(**_COMPARISON_FIELDS)} AS found"
        )
        .groupBy("review_id")
        .agg(
            *aliased_columns(
                one="first(found) FILTER (WHERE side = 0)",
                other="first(found) FILTER (WHERE side = 1)",
            )
        )
        .filter("one IS NOT NULL AND other IS NOT NULL")
        .selectExpr(
            "review_id",
            "one.*",
            *(f"other.{name} AS other_{name}" for name in _COMPARISON_FIELDS),
        )
    )
    latest_date_expr = "greatest(run_date, other_run_date) AS run_date"
    pair_features = with_features(paired_rows, _similarity_tokens()).selectExpr(
        "review_id", latest_date_expr, "features"
    )
    return pairs.join(pair_features, "review_id", "left")


def same_home_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each labelled pair's match probability. Pairs with unknown row ids are written to ``unknown_rows``."""
    folder = f"{resolve_output_folder(spark, output_dir)}/same_home_model"
    archive = read_archive(spark, input_dir)
    labels = read_table(spark, input_dir, "match_labels")
    pairs = checkpoint(
        with_holdout_split(build_pair_features(labels, archive), archive, "run_date")
    )
    write_side_table(
        pairs.filter("run_date IS NULL").select(labels.columns), folder, "unknown_rows"
    )

    valid_pairs = pairs.filter("run_date IS NOT NULL")
    training_data = valid_pairs.filter(
        "NOT held_out AND same_home IS NOT NULL"
    ).selectExpr("features", "same_home AS target")
    model = TokenModel.fit_chances(training_data, caution=1)
    model.save(spark, f"{folder}/model")

    scored_pairs = model.chance(valid_pairs, "probability").select(
        "review_id", "same_home", "held_out", "probability"
    )
    predictions = write_table(scored_pairs, folder, "predictions")
    write_report(
        spark,
        folder,
        ranking_report(predictions, "same_home") | {"converged": model.converged},
    )
    return predictions
