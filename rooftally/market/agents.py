"""Market share and scorecard reports for estate agents."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import aliased_columns, with_columns
from rooftally.history.current import get_harmonised_listings
from rooftally.history.prices import find_price_cuts
from rooftally.operators.joins import null_safe_join
from rooftally.operators.quantiles import group_quantiles, median
from rooftally.schema import LISTING_KEY, PORTALS
from rooftally.sources.scratch import checkpoint
from rooftally.sources.tables import read_archive

TOP_AGENT_RANKS = 5


def get_top_agents(listings: DataFrame, ranks: int = TOP_AGENT_RANKS) -> DataFrame:
    """Return the top agents by listing count per district and deal type. Tied agents share a rank and are all included."""
    agents = (
        listings.select("district", "deal", "agent_name")
        .dropna()
        .groupBy("district", "deal", "agent_name")
    )
    agents = agents.agg(*aliased_columns(n_listings="count(*)"))
    # Rank the distinct listing counts instead of the agents: even a very large market has few distinct counts.
    join_keys = ("district", "deal", "n_listings")
    market_window = "PARTITION BY district, deal"
    ranked_counts = with_columns(
        agents.groupBy(*join_keys).agg(*aliased_columns(n_agents="count(*)")),
        share=f"n_listings / sum(n_listings * n_agents) OVER ({market_window})",
        agent_rank=f"sum(n_agents) OVER ({market_window} ORDER BY n_listings DESC) - n_agents + 1",
    )
    top_counts = ranked_counts.filter(f"agent_rank <= {ranks}").selectExpr(
        *join_keys, "share", "int(agent_rank) AS agent_rank"
    )
    return null_safe_join(agents, top_counts, join_keys)


def agent_market_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the top five agents in each district by share of listings, separately for sales and rentals."""
    return get_top_agents(
        get_harmonised_listings(
            read_archive(spark, input_dir), "district", "deal", "agent_name"
        )
    )


def agent_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each agent's sales and rentals: coverage, median amount and share of listings with a price cut."""
    archive = read_archive(spark, input_dir)
    listings = get_harmonised_listings(
        archive, "agent_name", "deal", "district", "amount"
    ).dropna(subset=["agent_name", "deal"])
    price_cut_flags = (
        find_price_cuts(archive)
        .selectExpr(*LISTING_KEY)
        .distinct()
        .selectExpr("*", "1 AS was_cut")
    )
    aggregations = {
        "n_listings": "count(*)",
        "n_districts": "count(DISTINCT district)",
        "n_sources": " + ".join(
            f"int(any(listing_source = '{portal}'))" for portal in PORTALS
        ),
        "median_amount": median("amount"),
        "cut_rate": "count(was_cut) / count(*)",
    }
    flagged = listings.join(price_cut_flags, list(LISTING_KEY), "left")
    flagged = checkpoint(
        flagged.select(
            "agent_name", "deal", "district", "listing_source", "amount", "was_cut"
        )
    )
    return group_quantiles(flagged, ("agent_name", "deal"), aggregations)
