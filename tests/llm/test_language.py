"""Test rank-order language identification against a brute-force reference and on held-out documents."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex

from rooftally.llm import language
from rooftally.llm.jobs import document_languages
from rooftally.llm.language import identify_language, filter_languages, learn_profiles
from tests.builders import make_dataframe, collect_sorted_rows
from tests.llm.corpus import (
    preserves_conflicting_columns,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)

# Synthetic languages with different alphabets.
ALPHABETS = {"aa": "aaabbcdeé", "bb": "deeffgghh", "gr": "αββγδ𐐨"}
PROFILE_SIZE = 60


def reference_ngram_profile(texts):
    words = [
        f" {word} "
        for text in texts
        for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())
    ]
    counts = Counter(
        word[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :PROFILE_SIZE
    ]


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(3)
    return [
        (lang, ", ".join(random_words(rng, 30, ALPHABETS[lang])).title())
        for lang in 5 * list(ALPHABETS)
    ]


@pytest.fixture(scope="module")
def profiles(spark, labelled):
    invalid_rows = [(None, "abc"), ("xx", None), ("xx", "12 !"), ("und", "abc")]
    return learn_profiles(
        make_dataframe(spark, labelled + invalid_rows, "lang STRING, text STRING"),
        PROFILE_SIZE,
    )


def test_profiles_list_most_frequent_ngrams(profiles, labelled):
    assert profiles == {
        name: reference_ngram_profile(text for lang, text in labelled if lang == name)
        for name in ALPHABETS
    }


def test_scores_match_out_of_place_distance(spark, profiles):
    rng = random.Random(4)
    alphabets = 10 * [*ALPHABETS.values(), "cdef"]
    texts = [
        " ".join(random_words(rng, rng.randint(1, 40), letters))
        for letters in alphabets
    ]
    actual = collect_sorted_rows(
        identify_language(
            make_documents_df(spark, enumerate(texts)), profiles, PROFILE_SIZE
        )
    )
    for _, text, predicted, score in actual:
        doc_profile = reference_ngram_profile([text])
        distances = {
            lang: sum(
                abs(ngrams.index(ngram) - rank) if ngram in ngrams else PROFILE_SIZE
                for rank, ngram in enumerate(doc_profile)
            )
            for lang, ngrams in profiles.items()
        }
        assert predicted == min(distances, key=distances.get)
        assert score == pytest.approx(
            1 - distances[predicted] / (PROFILE_SIZE * len(doc_profile))
        )


def test_handles_edge_case_rows(spark, profiles, labelled):
    mixed_language_text = labelled[0][1] * 500 + labelled[1][1] * 8_000
    rows = [
        (None, "βγα"),
        (1, None),
        (2, ""),
        (3, "12 ́ 😀"),
        (4, "xyz"),
        (4, "xyz"),
        (5, mixed_language_text),
    ]
    predictions_df = identify_language(
        with_conflicting_columns(make_documents_df(spark, rows), "score"),
        profiles,
        PROFILE_SIZE,
    )
    assert preserves_conflicting_columns(predictions_df)
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score > 0") == [
        (None, "gr", True),
        *[(doc_id, "und", False) for doc_id in (1, 2, 3)],
        *[(4, "aa", False)] * 2,
        (5, "bb", True),
    ]


def test_filters_out_unknown_and_unselected_languages(spark, profiles, labelled):
    docs_df = make_documents_df(
        spark,
        [(0, labelled[0][1]), (1, labelled[1][1]), (2, "тексты и слова"), (3, None)],
    )
    assert collect_sorted_rows(filter_languages(docs_df, profiles), "doc_id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(filter_languages(docs_df, profiles, ["bb"])) == [
        (1, labelled[1][1])
    ]


def test_handles_empty_input_and_rejects_too_many_languages(spark, monkeypatch):
    empty_df = make_dataframe(spark, [], "lang STRING, text STRING")
    assert (
        learn_profiles(empty_df) == {}
        and collect_sorted_rows(identify_language(empty_df, {"aa": ["a"]})) == []
    )
    assert collect_sorted_rows(
        identify_language(make_documents_df(spark, [(1, "abc")]), {}),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        learn_profiles(
            make_dataframe(
                spark, [("aa", "a"), ("bb", "b")], "lang STRING, text STRING"
            )
        )


def test_accuracy_on_held_out_documents(spark, medium_tables):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{medium_tables}/documents.parquet").to_pylist()
    }
    actual = collect_sorted_rows(document_languages(spark, medium_tables))
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in sorted(true_labels)
    ]
    is_correct = [
        predicted == true_labels[doc_id]
        for doc_id, held_out, predicted, _ in actual
        if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) and all(
        0 <= row[3] <= 1 for row in actual
    )
