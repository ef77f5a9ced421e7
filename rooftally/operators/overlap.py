"""Pairwise set intersection counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.sql import aliased_columns
from rooftally.operators.joins import join_in_blocks, null_safe_join
from rooftally.sources.scratch import stage

SETS_PER_BLOCK = 200


def count_shared_items(
    memberships: DataFrame,
    set_id_col: str,
    item_col: str,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return ``one``, ``other`` and ``n_shared`` for each pair of intersecting sets, with the smaller ID first.

    ``memberships`` must be unique by set and item. Disjoint sets are never paired. Items that belong to exactly
    the same sets, identified by a 128-bit fingerprint, are collapsed into one before the self-join, and the sets
    of a frequent item are split into blocks for different tasks.
    """
    memberships = memberships.selectExpr(f"{set_id_col} AS one", f"{item_col} AS item")
    fingerprint = {
        "n_sets": "count(*)",
        "low": "bit_xor(xxhash64(0, one))",
        "high": "bit_xor(xxhash64(1, one))",
    }
    representative_items = (
        memberships.groupBy("item")
        .agg(*aliased_columns(**fingerprint))
        .filter("n_sets > 1")
        .groupBy(*fingerprint)
        .agg(*aliased_columns(item="min(item)", n_items="count(*)"))
        .select("item", "n_items")
    )
    shared_items = stage(null_safe_join(memberships, representative_items, ["item"]))
    return (
        join_in_blocks(
            shared_items,
            shared_items.selectExpr("item", "one AS other"),
            "item",
            sets_per_block,
        )
        .filter("one < other")
        .groupBy("one", "other")
        .agg(F.sum("n_items").alias("n_shared"))
    )
