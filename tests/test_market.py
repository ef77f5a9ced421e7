"""Price history, the price index and approximate aggregations."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from rooftally.crosscheck import build_crosscheck_sql
from rooftally.history.prices import price_history, price_reductions, run_changes
from rooftally.history.sketches import (
    PERCENTILES,
    approx_distinct_listings,
    approx_price_quantiles,
    approx_top_agents,
)
from rooftally.market.agents import get_top_agents
from rooftally.market.price_index import adjusted_price_index
from tests.builders import (
    make_archive_row,
    archive_date,
    make_dataframe,
    create_input_folder,
    collect_sorted_rows,
)
from tests.compare import run_sql


@pytest.fixture(scope="module")
def large_tables(data_root):
    return str(data_root / "sf0.1")


def test_price_history_versions_and_reductions(spark, tmp_path):
    days = [0, 0, 1, 4, 5, 6, 7, 8, 9, 10]
    prices = [1.0, 100.0, 100.0, 90.0, 100.0, None, None, math.nan, math.nan, 80.0]
    archive = [
        make_archive_row(
            n, property_id="x", run_date=archive_date(days[n]), price=price
        )
        for n, price in enumerate(prices)
    ]
    archive.append(
        make_archive_row(
            10,
            property_id="x",
            run_date=archive_date(11),
            price=70.0,
            price_currency="O",
        )
    )
    archive.append(make_archive_row(11, property_id=None))
    folder = create_input_folder(tmp_path, listing_archive=archive)

    assert collect_sorted_rows(
        price_history(spark, folder), "version", "valid_from", "valid_to", "n_runs"
    ) == [
        (1, archive_date(0), archive_date(4), 2),
        (2, archive_date(4), archive_date(5), 1),
        (3, archive_date(5), archive_date(6), 1),
        (4, archive_date(6), archive_date(8), 2),
        (5, archive_date(8), archive_date(10), 2),
        (6, archive_date(10), archive_date(11), 1),
        (7, archive_date(11), None, 1),
    ]
    assert collect_sorted_rows(price_reductions(spark, folder)) == [
        ("a", "x", archive_date(4), 100.0, 90.0, 0.1, 4)
    ]
    assert collect_sorted_rows(run_changes(spark, folder))[:3] == [
        (archive_date(0), "a", 1, 0, 0, 1, 1),
        (archive_date(1), "a", 0, 0, 1, 0, 0),
        (archive_date(4), "a", 0, 1, 0, 0, 0),
    ]


def test_top_agents_includes_all_ties_with_equal_rank(spark):
    rows = [("AB1", "sale", agent) for agent in "aaabbccdde"]
    top_agents_df = get_top_agents(
        make_dataframe(spark, rows, "district STRING, deal STRING, agent_name STRING"),
        ranks=2,
    )
    assert collect_sorted_rows(top_agents_df, "agent_name", "agent_rank", "share") == [
        ("a", 1, 0.3),
        ("b", 2, 0.2),
        ("c", 2, 0.2),
        ("d", 2, 0.2),
    ]


def test_price_index_matches_least_squares_solution(spark, tmp_path):
    rng = random.Random(6)
    n_cells, n_weeks = 8, 5
    # Higher-priced cells appear in later weeks, so an unadjusted mean would greatly overstate price growth.
    sales = [
        (cell, min(n_weeks - 1, cell // 2 + rng.randrange(2)))
        for cell in range(n_cells)
        for _ in range(15)
    ]
    amounts = [
        float(round(1e5 * 1.3**cell * 1.02**week * rng.uniform(0.9, 1.1)))
        for cell, week in sales
    ]
    archive = [
        make_archive_row(
            n, bedrooms=cell, run_date=archive_date(7 * week + n % 7), price=amount
        )
        for n, ((cell, week), amount) in enumerate(zip(sales, amounts))
    ]
    archive += [
        make_archive_row(1000, bedrooms=0, price=1e9),
        make_archive_row(1001, bedrooms=99, run_date=archive_date(70)),
        make_archive_row(
            1002, transactiontype="rent", rent_freq="pcm", run_date=archive_date(9)
        ),
    ]
    design_matrix = np.array(
        [[*np.eye(n_cells)[cell], *np.eye(n_weeks)[week][1:]] for cell, week in sales]
    )
    expected_index = 100 * np.exp(
        [0, *np.linalg.lstsq(design_matrix, np.log(amounts))[0][n_cells:]]
    )
    weekly_counts = Counter(week for _, week in sales)

    assert collect_sorted_rows(
        adjusted_price_index(
            spark, create_input_folder(tmp_path, listing_archive=archive)
        )
    ) == [
        ("rent", archive_date(7), 1, 100.0),
        *(
            (
                "sale",
                archive_date(7 * week),
                weekly_counts[week],
                pytest.approx(expected_index[week]),
            )
            for week in range(n_weeks)
        ),
        ("sale", archive_date(70), 1, None),
    ]


def test_approx_distinct_listings_is_within_five_percent(spark, large_tables):
    groups = defaultdict(list)
    sql = "SELECT run_date, listing_source, property_id FROM listing_archive WHERE property_id IS NOT NULL"
    for run_date, source, property_id in zip(
        *run_sql(large_tables, sql).to_pydict().values()
    ):
        for week in (run_date - timedelta(days=run_date.weekday()), None):
            for portal in (source, "all"):
                groups[week, portal].append((source, property_id))

    estimates = approx_distinct_listings(spark, large_tables).collect()
    assert len(estimates) == len(groups)
    for week, portal, n_rows, estimate in estimates:
        assert n_rows == len(groups[week, portal])
        assert estimate == pytest.approx(len(set(groups[week, portal])), rel=0.05)


def test_approx_price_quantiles_are_within_rank_error_bound(spark, large_tables):
    groups = defaultdict(list)
    for row in (
        run_sql(large_tables, build_crosscheck_sql("listings_harmonised"))
        .sort_by("amount")
        .to_pylist()
    ):
        if row["amount"] is not None:
            groups[row["deal"], row["bedrooms"]].append(row["amount"])

    quantiles = approx_price_quantiles(spark, large_tables).collect()
    assert len(quantiles) == len(groups) * len(PERCENTILES)
    for deal, bedrooms, percentile, group_size, amount in quantiles:
        amounts = groups[deal, bedrooms]
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        tolerance = 0.0005 * group_size + 1
        assert group_size == len(amounts) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= group_size * percentile / 100
            <= max_rank + tolerance
        )


def test_approx_top_agents_finds_all_heavy_hitters(spark, large_tables):
    sql = "SELECT listing_source, agent FROM listing_archive WHERE agent IS NOT NULL"
    sources, agents = run_sql(large_tables, sql).to_pydict().values()
    totals = Counter(sources)
    counts = Counter(zip(sources, agents))

    heavy_hitters = approx_top_agents(spark, large_tables).collect()
    assert {key for key, count in counts.items() if count >= 0.01 * totals[key[0]]} <= {
        row[:2] for row in heavy_hitters
    }
    for source, agent, estimate, total in heavy_hitters:
        assert total == totals[source] and counts[source, agent] >= 0.005 * total
        assert abs(estimate - counts[source, agent]) <= 0.0025 * total
