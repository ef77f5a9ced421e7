"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from rooftally.crosscheck import build_crosscheck_sql
from rooftally.llm import jaccard
from rooftally.llm.jaccard import (
    drop_near_duplicates,
    compute_prefix_signatures,
    find_similar_pairs,
    cluster_near_duplicates,
)
from rooftally.llm.jobs import near_duplicate_texts
from rooftally.sources.files import Folder
from rooftally.sources.scratch import staging_in
from tests.builders import collect_sorted_rows
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    preserves_conflicting_columns,
    count_comparisons,
    make_documents_df,
    random_words,
    connected_component_labels,
    with_conflicting_columns,
)


def is_similar(left, right, min_percent):
    return bool(left) and 100 * len(left & right) >= min_percent * len(left | right)


def make_shingle_set(text, n_words):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def reference_clusters(texts, n_words, min_percent):
    sets = [make_shingle_set(text, n_words) for text in texts]
    edges = [
        pair
        for pair in combinations(range(len(sets)), 2)
        if is_similar(*(sets[n] for n in pair), min_percent)
    ]
    return list(
        zip(
            range(len(sets)),
            map(len, sets),
            connected_component_labels(len(sets), edges),
        )
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 2)] = rng.choice(
            [[], ["the"], random_words(rng, 1)]
        )
    return words


@pytest.mark.parametrize("min_percent", [30, 80, 90, 100])
def test_similar_sets_always_share_a_signature(min_percent):
    rng, n_similar = random.Random(min_percent), 0
    for _ in range(3000):
        levels_in_use = rng.sample([1, 3, 4, 5, 9, 10, 12], rng.randint(1, 3))
        n_tokens = rng.choice([1, 2, 3, 5, 9, 20, 41, 79, 160])
        levels = {
            rng.getrandbits(64) - 2**63: rng.choice(levels_in_use)
            for _ in range(n_tokens)
        }
        # Worst case: the two sets differ in their rarest tokens, by about as many as the threshold allows.
        sorted_tokens = sorted(levels, key=lambda token: (levels[token], token))
        n_differing = min(
            n_tokens - 1, n_tokens * (100 - min_percent) // 100 + rng.choice([0, 0, 1])
        )
        left_fraction = rng.choice([0, 0.5, 1])
        left_only = {
            token
            for token in sorted_tokens[:n_differing]
            if rng.random() < left_fraction
        }
        levels |= dict.fromkeys(sorted_tokens[: rng.randint(0, n_differing)], 0)
        sets = [
            set(sorted_tokens[n_differing:]) | left_only,
            set(sorted_tokens) - left_only,
        ]
        if is_similar(*sets, min_percent):
            signatures = []
            for tokens, other_tokens in (sets, sets[::-1]):
                shared_tokens, shared_levels = np.array(
                    [(token, levels[token]) for token in tokens if levels[token]]
                ).T
                size_bounds = compute_prefix_signatures(
                    shared_tokens, shared_levels, len(tokens), min_percent
                )
                signatures.append(
                    {
                        signature
                        for signature, max_size in size_bounds.items()
                        if len(other_tokens) <= max_size
                    }
                )
            assert signatures[0] & signatures[1]
            n_similar += 1
    assert n_similar > 1000


def test_common_tokens_are_indexed_only_in_combinations():
    tokens = np.arange(1, 101) * 1_000_003 + 10**12
    rare, common = (
        set(compute_prefix_signatures(tokens, np.full(100, level), 100, 90))
        for level in (1, 12)
    )
    assert rare == set(tokens[:11]) and common and not common & set(tokens)


@pytest.mark.parametrize(("n_words", "min_percent"), [(3, 90), (5, 80), (1, 50)])
def test_components_match_brute_force(spark, n_words, min_percent):
    rng = random.Random(n_words)
    passage = random_words(rng, 90)
    chain = [random_words(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    word_lists = [
        *chain,
        *(apply_random_edits(rng, passage, rng.randint(0, 5)) for _ in range(200)),
        *(
            passage[: rng.randint(1, 90)] + random_words(rng, rng.randint(0, 9))
            for _ in range(100)
        ),
        *(
            rng.choices(["a", "A", "b", "É", "é"], k=rng.randint(0, 8))
            for _ in range(150)
        ),
    ]
    texts = [
        None,
        *(
            rng.choice([" ", "\n", " \t"]).join(words) + rng.choice(["", "\r"])
            for words in word_lists
        ),
    ]
    rng.shuffle(texts)
    docs_df = make_documents_df(spark, enumerate(texts))
    clusters_df = cluster_near_duplicates(
        docs_df, n_words, min_percent, sets_per_tile=16, bytes_per_block=20_000
    )
    assert collect_sorted_rows(clusters_df) == reference_clusters(
        texts, n_words, min_percent
    )


def test_returns_each_similar_pair_of_distinct_sets_once(spark):
    rng = random.Random(18)
    passage = random_words(rng, 100)
    texts = [
        None,
        "",
        *(
            " ".join(apply_random_edits(rng, passage, rng.randint(0, 4)))
            for _ in range(120)
        ),
    ]
    sets = [make_shingle_set(text, 5) for text in texts]
    canonical_ids = [sets.index(shingles) for shingles in sets]
    pairs = [
        *combinations(sorted(set(canonical_ids)), 2),
        *(
            (canonical_id, n)
            for n, canonical_id in enumerate(canonical_ids)
            if canonical_id != n
        ),
    ]
    expected_pairs = [
        (a, b) for a, b in sorted(pairs) if is_similar(sets[a], sets[b], 80)
    ]
    pairs_df = find_similar_pairs(
        make_documents_df(spark, enumerate(texts)), sets_per_tile=16
    )
    assert collect_sorted_rows(pairs_df) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in expected_pairs
    ]


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    words = random_words(random.Random(10), 100_014)
    short, long = words[:14], words[14:]
    rows = [
        (None, "alone"),
        (None, " ".join(short)),
        (1, None),
        (2, ""),
        (2, ""),
        (3, " "),
        (4, " ".join(short[:12])),
    ]
    rows += [
        (5, " ".join(short[3:])),
        (6, " ".join(long)),
        (7, " ".join(long[15_000:])),
        (8, " ".join(long[:70_000])),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "component_id", "group"
    )
    assert collect_sorted_rows(cluster_near_duplicates(docs_df)) == [
        *[
            (None, 1, None),
            (None, 10, 4),
            (1, 0, 1),
            (2, 0, 2),
            (2, 0, 2),
            (3, 0, 3),
            (4, 8, 4),
            (5, 7, 5),
        ],
        *[(6, 99_996, 6), (7, 84_996, 6), (8, 69_996, 8)],
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and preserves_conflicting_columns(
        deduplicated_df
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
        (8,),
    ]


def test_large_groups_above_and_below_threshold_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    comparison_counts = count_comparisons(monkeypatch, jaccard)
    rng = random.Random(11)
    duplicated_words = random_words(rng, 60)
    template = random_words(rng, 60)
    word_lists = [
        *([*duplicated_words, str(n)] for n in range(5000)),
        *(template + random_words(rng, 8) for _ in range(3000)),
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(map(" ".join, word_lists)))
    )
    assert collect_sorted_rows(clusters_df.groupBy("component_id").count()) == [
        (0, 5000),
        *((n, 1) for n in range(5000, 8000)),
    ]
    assert comparison_counts.pop() < 5000


def test_drop_near_duplicates_cleans_up_intermediate_staging_data(spark, tmp_path):
    text = "one two three four five six seven"
    with staging_in(str(tmp_path)):
        deduplicated_df = drop_near_duplicates(
            make_documents_df(spark, [(1, text), (2, text), (3, "something else")])
        )
    assert len(Folder(spark, str(tmp_path)).names()) == 1
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(1,), (3,)]


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(cluster_near_duplicates(make_documents_df(spark, []))) == []
    )


def test_sample_documents_match_sql(spark, medium_tables):
    expected = run_sql(medium_tables, build_crosscheck_sql("near_duplicate_texts"))
    assert_same_rows(near_duplicate_texts(spark, medium_tables), expected)
