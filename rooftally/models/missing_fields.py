"""Impute fields that are missing from portal listings."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions import vocabulary
from rooftally.functions.sql import with_columns
from rooftally.functions.text import extract, extract_unigrams_and_bigrams
from rooftally.history.current import get_harmonised_listings
from rooftally.models.evaluation import accuracy_report, with_holdout_split
from rooftally.models.tokens import log_band, categorical_tokens
from rooftally.models.votes import TokenVotes
from rooftally.sources.scratch import resolve_output_folder, stage
from rooftally.sources.sinks import write_report, write_table
from rooftally.sources.tables import read_archive

# Captures the word before 'bed', 'bedroom', etc. The model learns to map each captured word to a bedroom count.
_BEDROOM_COUNT_PATTERN = (
    r"(?<![a-z0-9])([a-z0-9]++)[ -](?:double )?bed(?:s|rooms?|roomed)?(?![a-z])"
)


def _train_field_imputer(
    listings: DataFrame,
    label_col: str,
    label_filter: str,
    default_expr: str,
    folder: str,
) -> DataFrame:
    """Train on labelled rows outside the holdout set, and write the model, all predictions and a report."""
    spark = listings.sparkSession
    listings = stage(listings.select("row_id", label_col, "held_out", "tokens"))
    training_data = with_columns(
        listings.filter(f"NOT held_out AND {label_filter}"), target=label_col
    )
    model = TokenVotes.fit(training_data)
    model.save(f"{folder}/model")

    prediction_col = f"predicted_{label_col}"
    scored_listings = model.classify(listings, "guess")
    predictions = scored_listings.selectExpr(
        "row_id",
        label_col,
        "held_out",
        f"coalesce(guess, {default_expr}) AS {prediction_col}",
    )
    predictions = write_table(predictions, folder, "predictions")
    write_report(
        spark,
        folder,
        accuracy_report(predictions, label_col, prediction_col, model.commonest),
    )
    return predictions


def subtype_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on descriptions and room counts, and predict a canonical property type for every listing."""
    archive = read_archive(spark, input_dir)
    listings = get_harmonised_listings(
        archive,
        "bedrooms",
        bathrooms="bathrooms",
        subtype=vocabulary.extract_subtype(),
        text="description",
    )
    room_tokens = categorical_tokens(bedrooms="bedrooms", bathrooms="bathrooms")
    tokenised_listings = with_columns(
        listings,
        tokens=f"concat({room_tokens}, {extract_unigrams_and_bigrams('text')})",
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/subtype_model"
    return _train_field_imputer(
        with_holdout_split(tokenised_listings, archive),
        "subtype",
        "subtype IS NOT NULL",
        "string(NULL)",
        folder,
    )


def bedrooms_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on description, type, size and amount, and predict a bedroom count for every listing."""
    archive = read_archive(spark, input_dir)
    feature_tokens = categorical_tokens(
        stated=extract("lower(description)", _BEDROOM_COUNT_PATTERN),
        subtype=vocabulary.extract_subtype(),
        size=log_band(vocabulary.parse_square_feet(), 6),
        amount=f"concat({vocabulary.deal()}, {log_band(vocabulary.amount(), 4)})",
    )
    tokenised_listings = get_harmonised_listings(
        archive, "bedrooms", tokens=feature_tokens
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/bedrooms_model"
    return _train_field_imputer(
        with_holdout_split(tokenised_listings, archive),
        "bedrooms",
        "bedrooms >= 0",
        "0",
        folder,
    )
