"""Tests that candidate pairs are compared exactly once and skewed groups are spread across tasks."""

from itertools import combinations, product

import pyarrow as pa
from pyspark.sql import functions as F

from rooftally.llm.tiles import build_tile_pairs, verify
from tests.builders import make_dataframe, collect_sorted_rows
from tests.compare import max_task_row_fraction


def test_pairs_of_hot_tile_are_spread_across_tasks(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    members_df = spark.range(-9, 1001).selectExpr("id", "greatest(id, 0) AS family")
    star_edges_df = spark.range(1, 1001).selectExpr("0L AS one", "id AS other")
    tile_pairs_df = build_tile_pairs(
        members_df, star_edges_df, F.struct("id"), F.count("*") / 16
    )
    assert collect_sorted_rows(
        tile_pairs_df.selectExpr("one[0].id", "size(one)", "size(other)")
    ) == [(i, 1, 10) for i in range(1, 1001)]
    assert max_task_row_fraction(tile_pairs_df) < 0.5


def test_pairs_from_small_and_large_groups_are_compared_once(spark):
    group_ids = [
        group_id
        for group_id, size in enumerate([90, 9, 5, *[1, 2, 3] * 12])
        for _ in range(size)
    ]
    group_pairs = [
        (a, b) for a, b in product(set(group_ids), repeat=2) if a <= b and a + b != 7
    ]
    members_df = make_dataframe(spark, enumerate(group_ids), "id BIGINT, family BIGINT")
    tile_pairs_df = build_tile_pairs(
        members_df,
        make_dataframe(spark, group_pairs, "one BIGINT, other BIGINT"),
        F.struct("id"),
        F.count("*") / 16,
    )

    def pair_elementwise(left, right):
        return pa.record_batch({"a": left.field("id"), "b": right.field("id")})

    def pair_all(left, right, is_same_tile):
        left_indices, right_indices = zip(
            *(
                (a, b)
                for a, b in product(range(len(left)), range(len(right)))
                if a < b or not is_same_tile
            )
        )
        return pair_elementwise(
            left.take(list(left_indices)), right.take(list(right_indices))
        )

    compared_df = verify(
        tile_pairs_df, pair_all, pair_elementwise, "a BIGINT, b BIGINT"
    )
    expected = [
        (a, b)
        for a, b in combinations(range(len(group_ids)), 2)
        if (group_ids[a], group_ids[b]) in group_pairs
    ]
    assert (
        collect_sorted_rows(
            compared_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        )
        == expected
    )
    assert max_task_row_fraction(tile_pairs_df) < 0.5
