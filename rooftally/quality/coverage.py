"""Coverage metrics: the yield of each search area and the overlap between areas."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import aliased_columns, with_columns
from rooftally.jobs.extract import Crawl
from rooftally.operators.components import with_component
from rooftally.operators.joins import null_safe_join
from rooftally.operators.overlap import count_shared_items
from rooftally.plans.areas import get_planned_areas
from rooftally.plans.links import read_link_pages, extract_links
from rooftally.sources.scratch import checkpoint


def get_portal_a_listing_ids(crawl: Crawl) -> DataFrame:
    """Return the distinct (``area``, ``property_id``) pairs of a portal a crawl, across all runs and search types."""
    listings = crawl.listings(["property_id"], "area")
    return (
        listings.filter("property_id IS NOT NULL")
        .select("area", "property_id")
        .distinct()
    )


def search_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the shared listing count and Jaccard similarity for each pair of overlapping portal a areas."""
    listing_ids = checkpoint(
        get_portal_a_listing_ids(Crawl.read(spark, input_dir, ["a"]))
    )
    area_counts = listing_ids.groupBy("area").count()
    pairs = count_shared_items(listing_ids, "area", "property_id").toDF(
        "left_area", "right_area", "n_shared"
    )
    for side in ("left", "right"):
        pairs = null_safe_join(
            pairs, area_counts.toDF(f"{side}_area", f"n_{side}"), [f"{side}_area"]
        )
    jaccard = "n_shared / (n_left + n_right - n_shared) AS jaccard"
    return pairs.selectExpr("left_area", "right_area", "n_shared", jaccard)


def area_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group portal a's areas into connected components that share no listings and can be crawled independently."""
    crawl = Crawl.read(spark, input_dir, ["a"])
    listing_ids = get_portal_a_listing_ids(crawl)
    # An edge from each of a listing's areas to its first area gives the same components as all pairwise edges.
    first_areas = listing_ids.groupBy("property_id").agg(
        *aliased_columns(first_area="min(area)", n_areas="count(*)")
    )
    edges = null_safe_join(
        listing_ids, first_areas.filter("n_areas > 1"), ["property_id"]
    ).select("area", "first_area")

    areas = get_planned_areas(crawl.sheet).filter("portal = 'a'").select("area")
    components = with_component(areas, "area", edges.distinct(), "group_area")
    return null_safe_join(
        components,
        components.groupBy("group_area").agg(*aliased_columns(n_areas="count(*)")),
        ["group_area"],
    )


def area_yield(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each area's fetch count with its total and exclusive listing counts to identify areas worth dropping."""
    crawl = Crawl.read(spark, input_dir, ["a"])
    listings = get_portal_a_listing_ids(crawl).selectExpr(
        "'a' AS portal", "area", "property_id AS find"
    )
    links = (
        extract_links(read_link_pages(crawl.sheet, crawl.captures), "area")
        .selectExpr("'c'", "area", "url")
        .distinct()
    )
    search_results = listings.union(links)
    areas_per_result = search_results.groupBy("find", "portal").agg(
        *aliased_columns(area="min(area)", n_areas="count(*)")
    )
    metric_sources = {
        "n_captures": crawl.captures.select("portal", "area", "capture_id").distinct(),
        "n_found": search_results,
        "n_exclusive": areas_per_result.filter("n_areas = 1"),
    }

    areas = get_planned_areas(crawl.sheet).filter("portal != 'b'")
    for name, df in metric_sources.items():
        counts = df.groupBy("portal", "area").count().withColumnRenamed("count", name)
        areas = null_safe_join(areas, counts, ["portal", "area"], "left")
    return with_columns(
        areas, **{name: f"coalesce({name}, 0)" for name in metric_sources}
    )
