"""Estimate fair asking prices and rents.

ln(amount) is modelled as the sum of the deal's log median, the property's feature effects and a location effect.
Location cardinality is too high for model weights, so these effects are joined from a lookup table. Each is a
median, which makes it robust to typos without capping the effect of a truly expensive location.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions import vocabulary
from rooftally.functions.sql import aliased_columns, with_columns
from rooftally.history.current import get_harmonised_listings
from rooftally.models.evaluation import with_holdout_split
from rooftally.models.tokens import (
    TokenModel,
    log_band,
    categorical_tokens,
    with_features,
)
from rooftally.operators.joins import null_safe_join
from rooftally.operators.partitions import repartition_small_scan
from rooftally.operators.quantiles import group_quantiles, median
from rooftally.sources.files import Folder
from rooftally.sources.scratch import resolve_output_folder, stage
from rooftally.sources.sinks import write_report, write_table
from rooftally.sources.tables import read_archive

# A listing that differs from its location's median by this factor gets a sample weight of 0.5 in the feature model.
HALF_WEIGHT_FACTOR = 3
# Shrinkage prior: a location's effect is shrunk as if it also had this many average listings.
PLACE_PRIOR_LISTINGS = 0.5
# Listings without a known district fall back to a grid cell about a kilometre across.
CELLS_PER_DEGREE = 96


def build_listing_features(archive: DataFrame) -> DataFrame:
    """Return ``amount``, non-price ``features``, ``district`` and ``cell`` for listings with a non-null deal."""
    feature_tokens = categorical_tokens(
        deal=vocabulary.deal(),
        bedrooms="bedrooms",
        deal_bedrooms=f"concat({vocabulary.deal()}, bedrooms)",
        bathrooms="bathrooms",
        subtype=vocabulary.extract_subtype(),
        size=log_band(vocabulary.parse_square_feet(), 4),
        commercial="commercial",
        development="development",
        needs_work=vocabulary.needs_work(),
        **vocabulary.amenity_flags(),
    )
    cell = f"concat(floor(latitude * {CELLS_PER_DEGREE}), ':', floor(longitude * {CELLS_PER_DEGREE}))"
    listings = get_harmonised_listings(
        archive,
        "deal",
        "amount",
        "district",
        "latitude",
        "longitude",
        tags=feature_tokens,
    )
    listing_features = with_features(listings.filter("deal IS NOT NULL"), "tags")
    return listing_features.selectExpr(
        "row_id",
        "deal",
        "amount",
        "first_seen",
        "features",
        "district",
        f"{cell} AS cell",
    )


@dataclass(frozen=True)
class Valuer:
    """A trained valuation model: the median amount per deal, the feature model and the location effects."""

    medians: dict[str, float]
    features: TokenModel
    places: DataFrame

    @classmethod
    def train(cls, listings: DataFrame) -> "Valuer":
        """Fit the model on the featurised listings that have a non-null amount."""
        priced_listings = listings.filter("amount IS NOT NULL")
        medians = dict(
            group_quantiles(
                priced_listings, ["deal"], {"median": median("amount")}
            ).collect()
        )
        log_ratio = f"ln(amount / {_median_by_deal(medians)})"
        training_data = stage(
            with_columns(
                priced_listings, level=log_ratio, place="coalesce(district, cell)"
            )
        )
        with_initial_effects = null_safe_join(
            training_data,
            _compute_location_effects(training_data, "level"),
            ["place"],
            "left",
        )
        weight = f"1 / (1 + pow(target / {math.log(HALF_WEIGHT_FACTOR)}, 4))"
        weighted_data = with_initial_effects.selectExpr(
            "features", "level - coalesce(effect, 0) AS target", f"{weight} AS weight"
        )
        feature_model = TokenModel.fit_regression(stage(weighted_data))
        location_effects = _compute_location_effects(
            feature_model.estimate(training_data, "explained"), "level - explained"
        )
        return cls(medians, feature_model, stage(location_effects))

    def value(self, listings: DataFrame) -> DataFrame:
        """Add ``predicted_amount``, always finite and positive, to featurised listings."""
        scored_listings = self.features.estimate(listings, "explained")
        for join_key in ("district", "cell"):
            scored_listings = null_safe_join(
                scored_listings,
                self.places.toDF(join_key, f"{join_key}_effect"),
                [join_key],
                "left",
            )
        amount = f"{_median_by_deal(self.medians)} * exp(explained + coalesce(district_effect, cell_effect, 0))"
        return scored_listings.selectExpr(
            *listings.columns, f"least({amount}, 1e300) AS predicted_amount"
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing one."""
        spark = self.places.sparkSession
        self.features.save(spark, path)
        write_table(self.places, path, "places")
        Folder(spark, path).write_json("medians.json", self.medians)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Valuer":
        """Load a model written by ``save``."""
        location_effects = spark.read.schema("place STRING, effect DOUBLE").parquet(
            f"{path}/places"
        )
        return cls(
            Folder(spark, path).read_json("medians.json"),
            TokenModel.load(spark, path),
            location_effects,
        )


def _compute_location_effects(
    training_data: DataFrame, residual_expr: str
) -> DataFrame:
    """Compute the ``effect`` of each district and cell as the median of ``residual_expr``, shrunk towards zero."""
    residuals = training_data.selectExpr(
        "explode(array_compact(array(district, cell))) AS place",
        f"{residual_expr} AS residual",
    )
    location_stats = group_quantiles(
        residuals, ["place"], {"typical": median("residual"), "n": "count(*)"}
    )
    return location_stats.selectExpr(
        "place", f"typical * n / (n + {PLACE_PRIOR_LISTINGS}D) AS effect"
    )


def _median_by_deal(medians: dict[str, float]) -> str:
    return (
        f"IF(deal = 'sale', {medians.get('sale', 1.0)}D, {medians.get('rent', 1.0)}D)"
    )


def asking_price_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model of asking prices and rents on location, rooms, size and description, and score every listing."""
    folder = f"{resolve_output_folder(spark, output_dir)}/asking_price_model"
    archive = read_archive(spark, input_dir)
    listings = stage(
        with_holdout_split(
            build_listing_features(repartition_small_scan(archive)), archive
        )
    )
    valuer = Valuer.train(listings.filter("NOT held_out"))
    valuer.save(f"{folder}/model")

    scored_listings = valuer.value(listings).select(
        "row_id", "deal", "amount", "held_out", "predicted_amount"
    )
    predictions = write_table(scored_listings, folder, "predictions")
    errors = with_columns(
        predictions.filter("held_out AND amount IS NOT NULL"),
        error="abs(predicted_amount / amount - 1)",
        baseline=f"abs({_median_by_deal(valuer.medians)} / amount - 1)",
    )
    metrics = {
        "n_held_out": "count(*)",
        "median_error": "percentile_approx(error, 0.5)",
        "baseline_error": "percentile_approx(baseline, 0.5)",
    }
    write_report(
        spark,
        folder,
        [
            row.asDict()
            for row in errors.groupBy("deal").agg(*aliased_columns(**metrics)).collect()
        ],
    )
    return predictions
