"""Cluster districts into market segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.sql import comma_separated, aliased_columns, with_columns
from rooftally.history.current import get_harmonised_listings
from rooftally.operators.quantiles import group_quantiles, median
from rooftally.sources.scratch import checkpoint, resolve_output_folder
from rooftally.sources.sinks import write_table
from rooftally.sources.tables import read_archive

N_SEGMENTS = 5
PROFILE_FEATURES = ("log_price", "rent_share", "mean_bedrooms")

# K-means is retried with a new seed if any cluster is empty or the unexplained variance ratio exceeds this threshold.
UNEXPLAINED_VARIANCE_RATIO = 0.55
MAX_INITIALISATIONS = 10


def build_district_profiles(listings: DataFrame) -> DataFrame:
    """Compute ``PROFILE_FEATURES`` for each district with at least one sale listing."""
    valid_listings = listings.dropna(subset=["district", "bedrooms", "amount"])
    with_sale_price = with_columns(
        valid_listings, sale="IF(deal = 'sale', amount, NULL)"
    )
    aggregations = {
        "price": median("sale"),
        "rent_share": "avg(int(deal = 'rent'))",
        "mean_bedrooms": "avg(bedrooms)",
    }
    districts = group_quantiles(with_sale_price, ["district"], aggregations).filter(
        "price IS NOT NULL"
    )
    return with_columns(districts, log_price="ln(price)").select(
        "district", *PROFILE_FEATURES
    )


def with_segment(profiles: DataFrame, n_segments: int = N_SEGMENTS) -> DataFrame:
    """Add ``segment`` using k-means on standardised features, or one segment per distinct profile if there are few."""
    profiles = checkpoint(profiles)
    distinct_profiles = sorted(
        profiles.select(*PROFILE_FEATURES).distinct().take(n_segments + 1)
    )
    if len(distinct_profiles) <= n_segments:
        profile_array = F.array(
            *(F.lit(list(profile)) for profile in distinct_profiles)
        ).cast("ARRAY<ARRAY<DOUBLE>>")
        return profiles.withColumn(
            "segment",
            (F.array_position(profile_array, F.array(*PROFILE_FEATURES)) - 1).cast(
                "int"
            ),
        )

    scaled_profiles = _standardise_features(profiles)
    candidate_models = []
    for seed in range(MAX_INITIALISATIONS):
        kmeans = KMeans(
            k=n_segments,
            seed=seed,
            initSteps=2 + seed,
            maxIter=200,
            tol=1e-3,
            predictionCol="segment",
        )
        model = kmeans.fit(scaled_profiles)
        cluster_sizes = model.summary.clusterSizes
        total_variance = sum(cluster_sizes) * len(model.clusterCenters()[0])
        fit_metrics = (
            cluster_sizes.count(0),
            model.summary.trainingCost / total_variance,
        )
        candidate_models.append((fit_metrics, seed, model))
        if fit_metrics <= (0, UNEXPLAINED_VARIANCE_RATIO):
            break
    return min(candidate_models)[-1].transform(scaled_profiles).drop("features")


def _standardise_features(profiles: DataFrame) -> DataFrame:
    """Add a ``features`` vector of the non-constant profile features, scaled to zero mean and unit variance."""
    feature_stats = aliased_columns(
        **{
            name: f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
            for name in PROFILE_FEATURES
        }
    )
    scaled_exprs = (
        f"({name} - {mean}D) / {stddev}D"
        for name, (mean, stddev, has_variance) in profiles.select(feature_stats)
        .first()
        .asDict()
        .items()
        if has_variance
    )
    return profiles.withColumn(
        "features", array_to_vector(F.expr(f"array({comma_separated(scaled_exprs)})"))
    )


def district_segments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster districts by price level, rental share and home size, and write the centroids to ``segment_centres``."""
    listings = get_harmonised_listings(
        read_archive(spark, input_dir), "district", "deal", "bedrooms", "amount"
    )
    districts = with_segment(build_district_profiles(listings))
    means = {name: f"avg({name})" for name in PROFILE_FEATURES}
    centroids = districts.groupBy("segment").agg(
        *aliased_columns(n_districts="count(*)", **means)
    )
    write_table(centroids, resolve_output_folder(spark, output_dir), "segment_centres")
    return districts
