"""Impute the district for listings whose address does not include one."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions import geo
from rooftally.functions.sql import aliased_columns
from rooftally.history.current import get_harmonised_listings
from rooftally.operators.crowds import DENSE_GROUP_SIZE
from rooftally.operators.nearest import find_nearest_neighbours
from rooftally.operators.pick import first_per_key
from rooftally.operators.proximity import as_points
from rooftally.sources.scratch import stage
from rooftally.sources.tables import read_archive

N_NEIGHBOURS = 5
NEIGHBOUR_RADIUS_M = 1000


def infer_districts(
    listings: DataFrame, dense_group_size: int = DENSE_GROUP_SIZE
) -> DataFrame:
    """Infer each missing district by plurality vote of the listing's nearest neighbours with a known district.

    Ties go to the district with the nearest neighbour. With no neighbours, the district is null and both counts are 0.
    """
    points = as_points(listings).select("row_id", "district", *geo.AXES)
    neighbours = find_nearest_neighbours(
        points,
        (),
        N_NEIGHBOURS,
        NEIGHBOUR_RADIUS_M,
        dense_group_size,
        seeks="district IS NULL",
        sought="district IS NOT NULL",
    )
    votes = neighbours.groupBy("row_id", "other_district").agg(
        *aliased_columns(n_votes="count(*)", nearest="min(neighbour_rank)")
    )
    top_districts = first_per_key(
        votes, ["row_id"], ["-n_votes", "nearest"], n_voters="sum(n_votes)"
    )
    return (
        listings.filter("district IS NULL")
        .join(top_districts, "row_id", "left")
        .selectExpr(
            "row_id", "other_district AS district", "int(n_voters)", "int(n_votes)"
        )
        .fillna(0, ["n_voters", "n_votes"])
    )


def inferred_districts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer missing districts from each listing's five nearest neighbours within 1 km."""
    listings = get_harmonised_listings(
        read_archive(spark, input_dir), "district", "latitude", "longitude"
    )
    return infer_districts(
        stage(listings.select("row_id", "district", "latitude", "longitude"))
    )
