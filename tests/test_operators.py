"""Test the generic operators against brute-force results, using low thresholds to exercise large-data code paths."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rooftally.operators.components import connected_components
from rooftally.operators.joins import join_in_blocks
from rooftally.operators.numbering import with_row_number
from rooftally.operators.overlap import count_shared_items
from rooftally.operators.partitions import repartition_small_scan
from rooftally.operators.pick import first_per_key, last_per_key
from rooftally.operators.quantiles import Quantile, group_quantiles
from rooftally.operators.sequence import with_previous
from tests.brute_force import components
from tests.builders import make_dataframe, collect_sorted_rows
from tests.compare import max_task_row_fraction


def test_first_and_last_per_key_take_all_columns_from_same_row(spark):
    df = make_dataframe(
        spark,
        [(None, 1, "x"), (None, 2, None), ("k", 5, "y")],
        "key STRING, n INT, value STRING",
    )
    assert collect_sorted_rows(last_per_key(df, ["key"], ["n"], total="sum(n)")) == [
        (None, 2, None, 3),
        ("k", 5, "y", 5),
    ]
    assert collect_sorted_rows(first_per_key(df, ["key"], ["-n"])) == [
        (None, 2, None),
        ("k", 5, "y"),
    ]


@pytest.mark.parametrize(
    ("row_group_size", "is_shuffled"), [(100, False), (100_000, True)]
)
def test_scan_is_repartitioned_only_when_few_splits_are_nonempty(
    spark, tmp_path, set_conf, row_group_size, is_shuffled
):
    set_conf({"spark.sql.files.openCostInBytes": "1"})
    pq.write_table(
        pa.table({"n": range(100_000)}),
        tmp_path / "numbers.parquet",
        row_group_size=row_group_size,
    )
    scan_df = spark.read.parquet(str(tmp_path))
    assert (repartition_small_scan(scan_df) is not scan_df) == is_shuffled


@pytest.mark.parametrize("large_group_rows", [0, 50, 10**6])
@pytest.mark.parametrize("weight", ["1", "weight"])
def test_quantiles_are_exact_in_small_and_large_groups(spark, large_group_rows, weight):
    rng = random.Random(1)
    groups = {
        None: [rng.lognormvariate(12, 1) for _ in range(3000)],
        "ties": [float(rng.randrange(4)) for _ in range(200)],
        "narrow": [1 + rng.random() * 1e-9 for _ in range(201)],
        "signed": [rng.gauss(0, 1e3) for _ in range(100)] + [None] * 100,
        "far apart": [1.0] * 50 + [1e300] * 50,
        "single": [7.0],
        "no values": [None] * 60,
    }
    rows = [
        (key, value, rng.randint(1, 3))
        for key, values in groups.items()
        for value in values
    ]
    probabilities = (0, 0.25, 1 / 3, 0.5, 0.5001, 1)
    aggregations = {"n": "count(value)"} | {
        f"q{index}": Quantile("value", p) for index, p in enumerate(probabilities)
    }
    df = make_dataframe(spark, rows, "key STRING, value DOUBLE, weight BIGINT")
    actual = {
        key: stats
        for key, *stats in group_quantiles(
            df, ["key"], aggregations, weight, large_group_rows
        ).collect()
    }

    assert actual.keys() == groups.keys()
    for key, (n_values, *quantiles) in actual.items():
        non_null_rows = [row for row in rows if row[0] == key and row[1] is not None]
        values = [
            value
            for _, value, row_weight in non_null_rows
            for _ in range(1 if weight == "1" else row_weight)
        ]
        assert n_values == len(non_null_rows)
        assert quantiles == (
            pytest.approx(np.quantile(values, probabilities), rel=1e-12)
            if values
            else [None] * 6
        )


def test_with_previous_lags_across_range_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 50 + [f"rare{number % 40}"] * 3), number)
        for number in range(2000)
    ]
    expected, previous_by_key = [], {}
    for key, number in rows:
        expected.append((key, number, previous_by_key.get(key)))
        previous_by_key[key] = number
    rng.shuffle(rows)
    assert collect_sorted_rows(
        with_previous(
            make_dataframe(spark, rows, "key STRING, n INT"), ["key"], ["n"], "n"
        )
    ) == sorted(expected)


@pytest.mark.parametrize("edges_per_task", [200, 10**6])
def test_connected_components_of_chains_stars_and_cliques(spark, edges_per_task):
    rng = random.Random(3)
    edges = [
        *pairwise(range(1000)),
        *pairwise(rng.sample(range(1000, 2000), 1000)),
        *((3000, leaf) for leaf in range(2000, 2700)),
        *combinations(range(4000, 4030), 2),
        *((rng.randrange(5000, 6000), rng.randrange(5000, 6000)) for _ in range(500)),
        (-1, -1),
    ]
    rng.shuffle(edges)
    actual_df = connected_components(
        make_dataframe(spark, edges, "a BIGINT, b BIGINT"), edges_per_task
    )
    assert collect_sorted_rows(actual_df) == sorted(components(edges).items())


def test_string_component_ids_use_code_point_order(spark):
    edges = [("é", "z"), ("z", "Z"), ("🏠", "\uffee")]
    assert dict(
        collect_sorted_rows(
            connected_components(make_dataframe(spark, edges, "a STRING, b STRING"))
        )
    ) == components(edges)


def test_block_join_splits_key_skewed_on_both_sides_without_losing_pairs(spark):
    skewed_df = spark.range(220, numPartitions=1).selectExpr(
        "greatest(id div 2, 99) AS key", "id"
    )
    split_df, unsplit_df = (
        join_in_blocks(
            skewed_df.filter("id >= 10"), skewed_df, "key", block_size
        ).selectExpr("a.id AS host", "b.id")
        for block_size in (4, 190)
    )
    expected = [
        (a, b)
        for a in range(10, 220)
        for b in range(220)
        if max(a // 2, 99) == max(b // 2, 99)
    ]
    assert collect_sorted_rows(split_df) == collect_sorted_rows(unsplit_df) == expected
    assert max_task_row_fraction(split_df) < 0.5 < max_task_row_fraction(unsplit_df)


def test_count_shared_items_handles_frequent_items_with_identical_memberships(spark):
    rng = random.Random(4)
    memberships = {(rng.randrange(30), rng.randrange(100)) for _ in range(250)}
    memberships |= {(set_id, item) for set_id in range(25) for item in (1000, 1001)}
    set_ids_by_item = defaultdict(list)
    for set_id, item in sorted(memberships):
        set_ids_by_item[item].append(set_id)
    expected = Counter(
        pair
        for set_ids in set_ids_by_item.values()
        for pair in combinations(set_ids, 2)
    )
    actual_df = count_shared_items(
        make_dataframe(spark, memberships, "s INT, i INT"), "s", "i", sets_per_block=4
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_row_numbers_are_contiguous_across_range_partitions_with_many_ties(
    spark, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(9000).selectExpr(
        "IF(id < 8000, NULL, id % 2) AS key", "IF(id < 7000, 0, -id) AS value"
    )
    actual_df = with_row_number(df, ["key"], ["value"], "place")
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value) - 1"
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
