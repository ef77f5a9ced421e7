"""Model tests: holdout performance, data leakage, save/load round trips, and empty training sets."""

import itertools
import json
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rooftally.crosscheck import build_crosscheck_sql
from rooftally.models.asking_price import (
    Valuer,
    asking_price_model,
    build_listing_features,
)
from rooftally.models.missing_fields import bedrooms_model, subtype_model
from rooftally.models.price_cuts import build_first_day_features, price_cut_model
from rooftally.models.same_home import same_home_model
from rooftally.models.segments import PROFILE_FEATURES, district_segments
from rooftally.models.themes import (
    find_associated_terms,
    description_themes,
    discover_themes,
    compute_theme_premiums,
    compute_theme_coherence,
)
from rooftally.models.tokens import TokenModel, categorical_tokens, with_features
from rooftally.models.votes import TokenVotes
from rooftally.sources.tables import read_archive
from tests.builders import (
    make_archive_row,
    archive_date,
    make_dataframe,
    create_input_folder,
    collect_sorted_rows,
)
from tests.compare import assert_same_rows, run_sql


def to_indexed_pandas(df, *key_cols):
    return df.toArrow().to_pandas().set_index(list(key_cols)).sort_index()


def read_report(output, job):
    return json.loads(Path(output, job.__name__, "report.json").read_text())


def read_table_with_overrides(folder, name, get_overrides):
    """Read a Parquet table and merge ``get_overrides(row)`` into each row."""
    table = pq.read_table(f"{folder}/{name}.parquet")
    return pa.Table.from_pylist(
        [row | get_overrides(row) for row in table.to_pylist()], table.schema
    )


def area_under_roc(predictions, label_col):
    positives, negatives = (
        predictions.probability[predictions[label_col] == label].to_numpy()
        for label in (True, False)
    )
    return np.mean(np.sign(positives[:, None] - negatives) / 2 + 0.5)


def test_asking_price_model_beats_baseline_reloads_and_has_no_leakage(
    spark, medium_tables, tmp_path, output
):
    predictions_df = asking_price_model(spark, medium_tables, output)
    predictions = to_indexed_pandas(predictions_df, "row_id")
    assert np.isfinite(np.log(predictions.predicted_amount)).all()
    metrics_by_deal = {
        metrics["deal"]: metrics for metrics in read_report(output, asking_price_model)
    }
    for deal, priced in predictions.dropna().groupby("deal"):
        holdout = priced[priced.held_out]
        error = (holdout.predicted_amount / holdout.amount - 1).abs().median()
        assert (
            error
            <= 0.65
            * (priced.amount[~priced.held_out].median() / holdout.amount - 1)
            .abs()
            .median()
        )
        assert metrics_by_deal[deal]["median_error"] == pytest.approx(error, rel=0.05)

    loaded_model = Valuer.load(spark, f"{output}/asking_price_model/model")
    rescored_df = loaded_model.value(
        build_listing_features(read_archive(spark, medium_tables))
    )
    assert_same_rows(
        *(
            df.select("row_id", "predicted_amount")
            for df in (rescored_df, predictions_df)
        )
    )

    price_overrides = dict.fromkeys(
        predictions.index[predictions.held_out], {"price": 5e5}
    )
    archive = read_table_with_overrides(
        medium_tables,
        "listing_archive",
        lambda row: price_overrides.get(row["row_id"], {}),
    )
    refit_predictions = to_indexed_pandas(
        asking_price_model(
            spark, create_input_folder(tmp_path, listing_archive=archive)
        ),
        "row_id",
    )
    assert np.allclose(
        refit_predictions.predicted_amount, predictions.predicted_amount, rtol=1e-7
    )


def test_asking_price_model_learns_district_prices_and_is_robust_to_outliers(
    spark, tmp_path
):
    rng = random.Random(3)
    base_prices = {f"AB{number}": 300_000 for number in range(1, 10)} | {
        "AB10": 3_000_000
    }
    prices = [
        (district, base_price * rng.uniform(0.9, 1.1))
        for district, base_price in base_prices.items()
        for _ in range(100)
    ]
    prices += [
        *(("AB11", 300_000 * rng.uniform(0.98, 1.02)) for _ in range(6)),
        ("AB11", 3_000_000),
    ]
    archive = [
        make_archive_row(n, displayaddress=district, price=price)
        for n, (district, price) in enumerate(prices)
    ]
    archive += [
        make_archive_row(-n, displayaddress=f"AB{n}", run_date=archive_date(30))
        for n in (1, 10, 11)
    ]
    holdout_df = asking_price_model(
        spark, create_input_folder(tmp_path, listing_archive=archive)
    ).filter("held_out")
    expected = {-1: 300_000, -10: 3_000_000, -11: 300_000}
    assert dict(
        collect_sorted_rows(holdout_df, "row_id", "predicted_amount")
    ) == pytest.approx(expected, rel=0.05)


def test_subtype_model_predicts_every_class_at_high_cardinality(
    spark, tmp_path, output
):
    subtypes = ["".join(letters) for letters in itertools.permutations("abcde", 3)]
    archive = [
        make_archive_row(
            n,
            propertysubtype=subtype,
            description=f"A fine {subtype} to let",
            run_date=archive_date(30 * (n >= 300)),
        )
        for n, subtype in enumerate(6 * subtypes)
    ]
    holdout_df = subtype_model(
        spark, create_input_folder(tmp_path, listing_archive=archive), output
    ).filter("held_out")
    assert collect_sorted_rows(holdout_df, "subtype", "predicted_subtype") == [
        (subtype, subtype) for subtype in subtypes
    ]

    loaded_model = TokenVotes.load(spark, f"{output}/subtype_model/model")
    tokens_df = spark.createDataFrame(
        [(1, ["fine", "edc"]), (2, ["unseen"])], "row_id BIGINT, tokens ARRAY<STRING>"
    )
    assert collect_sorted_rows(
        loaded_model.classify(tokens_df, "guess"), "row_id", "guess"
    ) == [(1, "edc"), (2, "abc")]


def test_classifier_reports_convergence(spark):
    labeled_df = spark.range(200).selectExpr("id % 7 < id % 3 AS target", "id")
    train_df = with_features(labeled_df, categorical_tokens(a="id % 7", b="id % 3"))
    assert [
        TokenModel.fit_chances(train_df, 1, max_iter).converged for max_iter in (2, 100)
    ] == [False, True]


@pytest.mark.parametrize(
    ("job", "field", "other_value"),
    [
        (subtype_model, "subtype", {"propertysubtype": "Castle"}),
        (bedrooms_model, "bedrooms", {"bedrooms": 9}),
    ],
)
def test_imputation_models_beat_baseline_and_have_no_leakage(
    spark, medium_tables, tmp_path, output, job, field, other_value
):
    predictions = to_indexed_pandas(job(spark, medium_tables, output), "row_id")
    predicted_labels = predictions[f"predicted_{field}"]
    train = predictions[~predictions.held_out].dropna()
    holdout = predictions[predictions.held_out].dropna()
    accuracy = (holdout[field] == predicted_labels[holdout.index]).mean()
    assert set(predicted_labels) <= set(train[field])
    assert accuracy >= 0.2 + (holdout[field] == train[field].mode()[0]).mean()
    assert read_report(output, job)["accuracy"] == pytest.approx(accuracy)

    listings = run_sql(
        medium_tables, build_crosscheck_sql("listings_harmonised")
    ).to_pylist()
    latest_run = max(listing["last_seen"] for listing in listings)
    holdout_ids = {
        listing["row_id"]
        for listing in listings
        if (latest_run - listing["first_seen"]).days < 14
    }
    assert (
        len(predictions) == len(listings)
        and set(predictions.index[predictions.held_out]) == holdout_ids
    )
    archive = read_table_with_overrides(
        medium_tables,
        "listing_archive",
        lambda row: other_value if row["row_id"] in holdout_ids else {},
    )
    refit_predictions = to_indexed_pandas(
        job(spark, create_input_folder(tmp_path, listing_archive=archive)), "row_id"
    )
    assert refit_predictions[f"predicted_{field}"].equals(predicted_labels)


def test_same_home_model_meets_min_auc_is_symmetric_and_has_no_leakage(
    spark, medium_tables, tmp_path, output
):
    predictions = to_indexed_pandas(
        same_home_model(spark, medium_tables, output), "review_id"
    )
    auc = area_under_roc(predictions[predictions.held_out], "same_home")
    assert auc >= 0.85
    assert read_report(output, same_home_model)["area_under_roc"] == pytest.approx(
        auc, abs=0.002
    )
    n_unknown = spark.read.parquet(f"{output}/same_home_model/unknown_rows").count()
    assert (
        n_unknown > 0
        and n_unknown + len(predictions)
        == pq.read_metadata(f"{medium_tables}/match_labels.parquet").num_rows
    )

    def swap_sides_and_overwrite_holdout_label(row):
        label = True if predictions.held_out.get(row["review_id"]) else row["same_home"]
        return {
            "left_row_id": row["right_row_id"],
            "right_row_id": row["left_row_id"],
            "same_home": label,
        }

    labels = read_table_with_overrides(
        medium_tables, "match_labels", swap_sides_and_overwrite_holdout_label
    )
    archive = pq.read_table(f"{medium_tables}/listing_archive.parquet")
    folder = create_input_folder(tmp_path, match_labels=labels, listing_archive=archive)
    refit_predictions = to_indexed_pandas(same_home_model(spark, folder), "review_id")
    assert np.allclose(
        refit_predictions.probability, predictions.probability, rtol=0, atol=1e-7
    )


def test_price_cut_model_meets_min_auc_reloads_and_has_no_leakage(
    spark, medium_tables, tmp_path, output
):
    key_cols = ["listing_source", "property_id"]
    predictions_df = price_cut_model(spark, medium_tables, output)
    predictions = to_indexed_pandas(predictions_df, *key_cols)
    assert (
        predictions.probability.between(0, 1).all()
        and area_under_roc(predictions[predictions.held_out], "was_cut") >= 0.6
    )

    listings, cuts = (
        run_sql(medium_tables, build_crosscheck_sql(name)).to_pandas(
            date_as_object=False
        )
        for name in ("current_listings", "price_reductions")
    )
    first_seen = listings.set_index(key_cols).sort_index().first_seen
    age_days = (listings.last_seen.max() - first_seen).dt.days
    cut_within_horizon = (
        cuts.groupby(key_cols).cut_date.min().reindex(first_seen.index) - first_seen
    ) <= pd.Timedelta(days=28)
    assert list(predictions.held_out) == list(age_days < 42)
    assert list(predictions.was_cut) == [
        None if days < 28 else was_cut
        for days, was_cut in zip(age_days, cut_within_horizon)
    ]

    loaded_model = TokenModel.load(spark, f"{output}/price_cut_model/model")
    rescored_df = loaded_model.chance(
        build_first_day_features(read_archive(spark, medium_tables)), "probability"
    )
    assert_same_rows(
        *(df.select(*key_cols, "probability") for df in (rescored_df, predictions_df))
    )

    holdout_first_seen = {
        listing_key: seen_at.date()
        for listing_key, seen_at in first_seen[age_days < 42].items()
    }

    def perturb_later_holdout_snapshot(row):
        first_seen_date = holdout_first_seen.get(
            (row["listing_source"], row["property_id"])
        )
        return (
            {"price": 1.0, "description": "Needs work"}
            if first_seen_date and row["run_date"] > first_seen_date
            else {}
        )

    archive = read_table_with_overrides(
        medium_tables, "listing_archive", perturb_later_holdout_snapshot
    )
    refit_predictions = to_indexed_pandas(
        price_cut_model(spark, create_input_folder(tmp_path, listing_archive=archive)),
        *key_cols,
    )
    assert np.allclose(
        refit_predictions.probability, predictions.probability, rtol=0, atol=1e-7
    )


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    archive = [
        make_archive_row(1),
        make_archive_row(2, bedrooms=None, price=None, displayaddress=None),
    ]
    folder = create_input_folder(
        tmp_path, listing_archive=archive, match_labels=[(1, 1, 2, True)]
    )
    assert (
        collect_sorted_rows(asking_price_model(spark, folder), "predicted_amount > 0")
        == [(True,)] * 2
    )
    assert (
        collect_sorted_rows(subtype_model(spark, folder), "predicted_subtype")
        == [(None,)] * 2
    )
    assert (
        collect_sorted_rows(bedrooms_model(spark, folder), "predicted_bedrooms")
        == [(0,)] * 2
    )
    assert (
        collect_sorted_rows(price_cut_model(spark, folder), "probability")
        == [(0.5,)] * 2
    )
    assert collect_sorted_rows(same_home_model(spark, folder), "probability") == [
        (0.5,)
    ]


def test_district_segments_converge_to_compact_clusters(spark, medium_tables, output):
    districts = to_indexed_pandas(
        district_segments(spark, medium_tables, output), "district"
    )
    features = districts[list(PROFILE_FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(districts.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert list(squared_distances.argmin(axis=1)) == list(districts.segment)
    assert squared_distances.min(axis=1).sum() <= 0.6 * scaled_features.size
    saved_centroids = to_indexed_pandas(
        spark.read.parquet(f"{output}/segment_centres"), "segment"
    )
    assert np.allclose(
        saved_centroids[list(PROFILE_FEATURES)],
        features.groupby(districts.segment).mean(),
    )


def test_small_input_gets_one_segment_per_distinct_profile(spark, tmp_path):
    archive = [
        make_archive_row(n, displayaddress=f"AB{n}", price=price)
        for n, price in enumerate([1e5, 2e5, 1e5])
    ]
    segments_df = district_segments(
        spark, create_input_folder(tmp_path, listing_archive=archive)
    )
    assert collect_sorted_rows(segments_df, "district", "segment") == [
        ("AB0", 0),
        ("AB1", 1),
        ("AB2", 0),
    ]


def test_discovers_synthetic_themes_including_rare_terms(spark):
    common_themes = [
        {"garden", "lawn", "patio", "shed"},
        {"garage", "parking", "driveway", "carport"},
        {"tram", "bus", "metro", "ferry"},
    ]
    rng = random.Random(8)
    noise_terms = [
        "".join(letters) for letters in itertools.product("jqvwxzk", repeat=3)
    ]

    def make_sentence(theme):
        return f"The {' and '.join(rng.sample(sorted(theme), 3))} {' '.join(rng.sample(noise_terms, 12))}."

    # Synthetic descriptions cover two themes, one sentence each. All 343 noise terms occur more often than the rare theme.
    texts = [
        " ".join(map(make_sentence, rng.sample(common_themes, 2))) for _ in range(1500)
    ]
    rare_theme = {"mooring", "jetty", "boathouse"}
    texts += [*(make_sentence(rare_theme) for _ in range(15)), None, ""]
    themes_df = discover_themes(
        make_dataframe(spark, [(text,) for text in texts], "text STRING")
    )
    actual = {
        (term, frozenset(theme.split(", ")))
        for term, theme in collect_sorted_rows(themes_df)
    }
    assert actual == {
        (term, frozenset(theme))
        for theme in (*common_themes, rare_theme)
        for term in theme
    }


def make_descriptions_df(spark, texts):
    return make_dataframe(spark, [(text,) for text in texts], "text STRING")


def test_term_cooccurrence_counts_are_exact_at_any_distance(spark):
    # Synthetic clauses with a skewed term frequency distribution.
    rng = random.Random(9)
    vocabulary = [
        "".join(letters) for letters in itertools.product("jqvwxzk", repeat=4)
    ]
    common_terms = vocabulary[:40]
    weights = [1 / (1 + rank) for rank in range(40)]
    clauses = [
        rng.choices(common_terms, weights, k=rng.choice([2, 5, 60])) for _ in range(200)
    ]
    clauses += [
        ["mooring", *rng.sample(vocabulary[40:], 50), "jetty"] for _ in range(10)
    ]
    term_counts = Counter(term for clause in clauses for term in set(clause))
    pair_counts = Counter(
        pair
        for clause in clauses
        for pair in itertools.combinations(sorted(set(clause)), 2)
    )
    expected = sorted(
        (*pair, n)
        for pair, n in pair_counts.items()
        if n >= max(10, *(term_counts[term] / 4 for term in pair))
    )
    actual_df = find_associated_terms(
        make_descriptions_df(spark, map(" ".join, clauses)), terms_per_block=4
    )
    assert (
        collect_sorted_rows(
            actual_df, "least(term, other)", "greatest(term, other)", "n_shared"
        )
        == expected
    )
    assert ("jetty", "mooring", 10) in expected and len(expected) < len(
        pair_counts
    ) / 10


def test_html_entities_do_not_become_theme_terms(spark):
    texts = [
        "Bath &amp; shower.",
        "Corner&nbsp;caf&eacute; &amp;amp; &bogus; bakery.",
        "Wine &#99999999; cellar",
    ]
    themes_df = (
        discover_themes(make_descriptions_df(spark, 10 * texts))
        .select("theme")
        .distinct()
    )
    assert collect_sorted_rows(themes_df) == [
        ("bakery, café, corner",),
        ("bath, shower",),
        ("cellar, wine",),
    ]


def test_theme_coherence_reflects_term_cooccurrence(spark):
    texts = [
        "Lawn, patio and tram.",
        "Lawn. Patio. Cellar.",
        "Tram and loft.",
        "Loft.",
        None,
    ]
    themes = [
        "lawn, patio",
        "lawn, tram",
        "lawn, loft",
        "lawn, patio, cellar",
        "jetty, mooring",
    ]
    coherence_df = compute_theme_coherence(
        make_dataframe(spark, [(theme,) for theme in themes], "theme STRING"),
        make_descriptions_df(spark, texts),
    )
    assert dict(collect_sorted_rows(coherence_df)) == pytest.approx(
        dict(zip(themes, [1, 0, -1, (1 + 0.5 + 0.5) / 3, None]))
    )


def test_sample_themes_are_coherent_on_holdout_descriptions(
    spark, medium_tables, output
):
    description_themes(spark, medium_tables, output)
    report = read_report(output, description_themes)
    assert report["n_trial_themes"] >= 20 and report["mean_coherence"] >= 0.6


def test_theme_premiums_distinguish_price_effect_from_boilerplate(spark):
    # Synthetic listings with a 10% mooring premium. Moorings are more common in the expensive district, which must not bias the estimate.
    rng, rows = random.Random(10), []
    for row_id in range(2000):
        district, base_price, mooring_probability = rng.choice(
            [("AB1", 2e5, 0.1), ("AB2", 8e5, 0.2)]
        )
        has_mooring = rng.random() < mooring_probability
        text = f"{'Mooring and jetty' if has_mooring else 'Near a jetty'}. {rng.choice(['Set back.', ''])} Call today."
        rows.append(
            (
                row_id,
                district,
                "sale",
                2,
                base_price * rng.lognormvariate(0, 0.05) * 1.1**has_mooring,
                text,
            )
        )
    rows += [
        (2000, "AB1", "sale", 2, 9e9, "Set back."),
        (2001, None, "sale", 2, 1.0, "Set back."),
    ]
    schema = "row_id BIGINT, district STRING, deal STRING, bedrooms INT, amount DOUBLE, text STRING"
    themes = ["back, set", "call, today", "jetty, mooring"]
    themes_df = make_dataframe(
        spark,
        [(term, theme) for theme in themes for term in theme.split(", ")],
        "term STRING, theme STRING",
    )

    boilerplate, universal, mooring = (
        compute_theme_premiums(make_dataframe(spark, rows, schema), themes_df)
        .sort("theme")
        .collect()
    )
    assert mooring.premium == pytest.approx(0.1, abs=0.01) and mooring.z_score > 10
    assert (
        abs(boilerplate.z_score) < 3
        and boilerplate.n_with + boilerplate.n_without == 2000
    )
    assert (universal.n_without, universal.premium, universal.z_score) == (
        0,
        None,
        None,
    )


def test_groups_without_theme_mentions_are_retained(spark, tmp_path):
    archive = [make_archive_row(n, description="Double glazing.") for n in range(10)]
    archive += [
        make_archive_row(10, displayaddress="AB2"),
        make_archive_row(11, displayaddress=None, description="Odd."),
    ]
    mentions_df = description_themes(
        spark, create_input_folder(tmp_path, listing_archive=archive)
    )
    assert collect_sorted_rows(mentions_df, "district", "theme", "n_mentions") == [
        (None, None, 0),
        ("AB1", "double, glazing", 20),
        ("AB2", None, 0),
    ]


def test_theme_shares_sum_to_one_per_group(spark, small_tables):
    totals = Counter()
    for row in description_themes(spark, small_tables).collect():
        totals[row.district, row.deal, row.price_level] += row.share
    assert {level for _, _, level in totals} == {"low", "middle", "high", "unknown"}
    assert list(totals.values()) == pytest.approx([1] * len(totals))
