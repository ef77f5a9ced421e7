"""Co-locate duplicate candidates for verification without materialising a row per pair.

Every item belongs to one *family* (a group of likely duplicates), and candidates are pairs of families. Each family is
split into *tiles* small enough for one task, and all but the smallest tile pairs are compared as matrices. A tile that
appears in many pairs is replicated across several tasks, each of which handles a subset of those pairs.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from rooftally.operators.joins import null_safe_join
from rooftally.operators.partitions import get_shuffle_partitions
from rooftally.sources.scratch import stage

# A signature or bucket with more families than this is split during candidate generation.
FAMILIES_PER_BLOCK = 64

_PARTNERS_PER_COPY = 32
# Tile pairs with at most this many item pairs do not justify the overhead of a matrix comparison.
_SMALL_TILE_PAIR_THRESHOLD = 32
_PAIRS_PER_CALL = 1_024


def build_tile_pairs(
    members: DataFrame, candidates: DataFrame, item: Column, load: Column
) -> DataFrame:
    """Return one row per tile pair of each candidate family pair, with the item lists ``one`` and ``other``.

    Args:
        members: rows with a ``family`` column.
        candidates: distinct family pairs ``one`` and ``other``, the smaller first. Self-pairs are allowed.
        item: the expression to collect for each member.
        load: an aggregate expression giving a family's size in tiles.

    ``is_same`` flags a tile paired with itself, in which case both lists have the same order.
    """
    partner_counts = (
        candidates.selectExpr("explode(array(one, other)) AS family")
        .groupBy("family")
        .count()
    )
    loads = (
        members.groupBy("family").agg(load.alias("load")).join(partner_counts, "family")
    )
    n_copies_expr = f"ceil((count + load) / {_PARTNERS_PER_COPY}) AS n_copies"
    layout_expr = f"struct(load, monotonically_increasing_id() AS family_no, {n_copies_expr}) AS layout"
    layouts = stage(loads.selectExpr("family", layout_expr))

    replicated_items = null_safe_join(members, layouts, ["family"]).select(
        "layout.family_no",
        F.pmod(F.xxhash64(item), F.ceil("layout.load")).alias("tile_no"),
        F.expr("explode(sequence(0, layout.n_copies - 1)) AS copy_no"),
        item.alias("item"),
    )
    # Tiles and tile pairs can be small in bytes but expensive to process, so AQE must not coalesce their partitions.
    n_partitions = get_shuffle_partitions(members.sparkSession)
    tile_key = ["family_no", "tile_no", "copy_no"]
    tiles = (
        replicated_items.repartition(n_partitions, *tile_key)
        .groupBy(tile_key)
        .agg(F.collect_list("item"))
    )

    def join_tile_items(
        pairs: DataFrame, side: str, other_side: str, output_col: str
    ) -> DataFrame:
        salt_expr = f"pmod(xxhash64({other_side}), {side}.n_copies) AS copy_no"
        keyed_pairs = pairs.selectExpr(
            "*", f"{side}.family_no", f"{side}.tile_no", salt_expr
        )
        return keyed_pairs.join(tiles.toDF(*tile_key, output_col), tile_key).drop(
            *tile_key
        )

    # Join the smaller tile first so that the larger one is not shuffled twice.
    with_light_items = join_tile_items(
        _plan_tile_pairs(candidates, layouts, n_partitions), "light", "heavy", "one"
    )
    tile_pairs = join_tile_items(
        with_light_items, "heavy", "light", "other"
    ).withColumn("is_same", F.expr("light = heavy"))
    # Each side collects its items separately, in non-deterministic shuffle order, so self-pairs reuse one list.
    return tile_pairs.selectExpr("one", "IF(is_same, one, other) AS other", "is_same")


def verify(
    tile_pairs: DataFrame,
    compare_all_pairs: Callable[[pa.StructArray, pa.StructArray, bool], pa.RecordBatch],
    compare_elementwise: Callable[[pa.StructArray, pa.StructArray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Compare each item pair in the output of ``build_tile_pairs`` exactly once.

    Args:
        compare_all_pairs: compares two tiles; its third argument indicates whether they are the same tile.
        compare_elementwise: compares items at matching positions. It batches many small tiles, such as chance collisions.
        schema: the schema of the batches returned by both callbacks.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_small = (
                list_lengths(batch["one"]).astype(np.int64)
                * list_lengths(batch["other"])
                <= _SMALL_TILE_PAIR_THRESHOLD
            )
            results = [
                compare_elementwise(*items)
                for items in _iter_pair_batches(batch.filter(is_small))
            ]
            for row_idx in np.flatnonzero(~is_small):
                left, right, is_same = (column[row_idx] for column in batch.columns)
                results.append(
                    compare_all_pairs(left.values, right.values, is_same.as_py())
                )
            if results:
                yield pa.concat_batches(results)

    return tile_pairs.mapInArrow(compare_batches, schema)


def _plan_tile_pairs(
    candidates: DataFrame, layouts: DataFrame, n_partitions: int
) -> DataFrame:
    """List the tile pairs to compare as ``light`` and ``heavy`` structs, each a family layout plus a tile number."""

    def explode_tiles(side: str) -> Column:
        tile_numbers = F.sequence(F.lit(0), F.ceil(f"{side}.load") - 1)
        return F.explode(
            F.transform(
                tile_numbers, lambda tile_no: F.col(side).withField("tile_no", tile_no)
            )
        ).alias(side)

    family_pairs = candidates.join(layouts.toDF("one", "a"), "one").join(
        layouts.toDF("other", "b"), "other"
    )
    # Repartition between the explodes so that no single task generates all tile pairs of two very large families.
    pairs = (
        family_pairs.select(explode_tiles("a"), "b")
        .repartition(n_partitions, "a", "b")
        .select("a", explode_tiles("b"))
    )
    unique_pairs = pairs.filter("a.family_no != b.family_no OR a.tile_no <= b.tile_no")
    return unique_pairs.selectExpr("least(a, b) AS light", "greatest(a, b) AS heavy")


def _iter_pair_batches(
    tile_pairs: pa.RecordBatch,
) -> Iterator[tuple[pa.StructArray, pa.StructArray]]:
    """Yield the item pairs of ``tile_pairs`` in bounded batches, each as two arrays of equal length."""
    n_left = list_lengths(tile_pairs["one"])
    n_right = list_lengths(tile_pairs["other"])
    row_idx = lengths_to_segment_ids(n_left * n_right)
    left_pos, right_pos = np.divmod(
        np.arange(len(row_idx)) - lengths_to_offsets(n_left * n_right)[row_idx],
        n_right[row_idx],
    )
    keep_mask = (left_pos < right_pos) | ~tile_pairs["is_same"].to_numpy(
        zero_copy_only=False
    )[row_idx]
    left_idx = (lengths_to_offsets(n_left)[row_idx] + left_pos)[keep_mask]
    right_idx = (lengths_to_offsets(n_right)[row_idx] + right_pos)[keep_mask]
    left = tile_pairs["one"].flatten()
    right = tile_pairs["other"].flatten()
    for start in range(0, len(left_idx), _PAIRS_PER_CALL):
        batch_slice = slice(start, start + _PAIRS_PER_CALL)
        yield left.take(left_idx[batch_slice]), right.take(right_idx[batch_slice])
