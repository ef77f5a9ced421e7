"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the commonest n-grams of one to three letters, in lower case and with a space for a word's edge.
A text's distance from a language is the sum, over the text's own profile, of how far each n-gram is out of its
place in the language's. One that the language lacks costs the most.
"""

import unicodedata
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.llm.arrays import lengths_to_offsets, run_length_encode, chunk_texts
from rooftally.llm.tables import with_struct_fields

UNDETERMINED = "und"
PROFILE_SIZE = 400
# Profiles go to every task. More labels than this are taken for a wrong column, and are an error.
MAX_LANGUAGES = 2_000

# An n-gram is held as one number, with this many bits for each character.
_BITS_PER_CODE_POINT = 21
_WORD_BOUNDARY = ord(" ")

Profiles = dict[str, list[str]]


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """The ``size`` commonest n-grams of each ``lang``, counted over all whole texts; commonest first.

    Rows without a language or a letter teach nothing, nor do those labelled ``und``. Repeated rows count each
    time. Of equally common n-grams the shorter, and then the alphabetically first, ranks higher.
    """
    texts = (
        labelled.select(F.col("lang").cast("string"), "text")
        .dropna()
        .filter(F.col("lang") != UNDETERMINED)
    )
    counts = texts.mapInArrow(
        _count_ngrams_by_language, "lang STRING, gram BIGINT, n BIGINT"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    commonest = totals.withColumn("rank", rank).filter(F.col("rank") <= size)
    in_order = F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    profiles = commonest.groupBy("lang").agg(in_order).take(MAX_LANGUAGES + 1)
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    return {
        lang: [_decode_ngram(gram) for gram in grams]
        for lang, grams in sorted(profiles)
    }


def identify_language(
    docs: DataFrame, profiles: Profiles, size: int = PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred``, the language nearest to the whole text, and ``score``, without a shuffle.

    The score runs from 0 (no n-gram in common) to 1 (all in their places). A text that is null or has no
    letter, and any text if there are no profiles, gets ``und`` and 0. Of equally near languages the
    alphabetically first wins. Every row is judged by its text alone, repeated or not, so an empty table stays
    empty. Other columns are carried along, nulls included, unless a result has their name.
    """
    languages = sorted(profiles)
    table = docs.sparkSession.sparkContext.broadcast(
        _build_rank_table([profiles[name][:size] for name in languages])
    )

    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in chunk_texts(texts):
            for letters in _to_letter_code_points(part):
                known = bool(languages) and len(letters) > 0
                nearness = (
                    _profile_similarity(
                        _build_profile(letters, size), table.value, len(languages), size
                    )
                    if known
                    else None
                )
                names.append(languages[nearness.argmax()] if known else UNDETERMINED)
                scores.append(nearness.max() if known else 0.0)
        return pa.record_batch({"lang_pred": names, "score": scores}).to_struct_array()

    # Declared non-deterministic only so that a filter on the result does not compute it a second time.
    return with_struct_fields(
        docs,
        F.arrow_udf(identify, "lang_pred STRING, score DOUBLE").asNondeterministic()(
            "text"
        ),
    )


def filter_languages(
    docs: DataFrame,
    profiles: Profiles,
    wanted: Collection[str] | None = None,
    min_score: float = 0.25,
) -> DataFrame:
    """The rows whose text is in a ``wanted`` language, by default any learned one, with their own columns."""
    identified = identify_language(
        docs.select("text", F.struct("*").alias("row")), profiles
    )
    is_wanted = F.col("lang_pred").isin(list(profiles if wanted is None else wanted))
    return identified.filter(is_wanted & (F.col("score") >= min_score)).select("row.*")


def _to_letter_code_points(texts: pa.Array) -> list[np.ndarray]:
    """Each text's code points between two edges, with all but letters and marks made edges; none without a letter."""
    padded = [
        f" {text} " if any(map(str.isalpha, text or "")) else ""
        for text in texts.to_pylist()
    ]
    points = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4").astype(np.int64)
    folded = np.bincount(points)
    for point in np.flatnonzero(folded):
        folded[point] = (
            ord(chr(point).lower()[0])
            if unicodedata.category(chr(point))[0] in "LM"
            else _WORD_BOUNDARY
        )
    return np.split(
        folded[points], lengths_to_offsets([len(text) for text in padded])[1:-1]
    )


def _count_ngrams(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams that lie within a word, in rising order, and how often each occurs."""
    triples, n_triples = run_length_encode(
        np.sort(
            (letters[:-2] << _BITS_PER_CODE_POINT | letters[1:-1])
            << _BITS_PER_CODE_POINT
            | letters[2:]
        )
    )
    # Every letter is the middle of one triple, so the shorter n-grams are counted from the distinct triples.
    middles = triples >> _BITS_PER_CODE_POINT & (1 << _BITS_PER_CODE_POINT) - 1
    triples, n_triples, middles = (
        values[middles != _WORD_BOUNDARY] for values in (triples, n_triples, middles)
    )
    opens_word = triples >> 2 * _BITS_PER_CODE_POINT == _WORD_BOUNDARY
    shorter = np.concatenate(
        [
            middles,
            triples & (1 << 2 * _BITS_PER_CODE_POINT) - 1,
            triples[opens_word] >> _BITS_PER_CODE_POINT,
        ]
    )
    grams, which = np.unique(shorter, return_inverse=True)
    counts = np.bincount(
        which, np.concatenate([n_triples, n_triples, n_triples[opens_word]])
    ).astype(np.int64)
    return np.concatenate([grams, triples]), np.concatenate([counts, n_triples])


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            grams, counts = zip(
                *(
                    _count_ngrams(np.concatenate(_to_letter_code_points(part)))
                    for part in chunk_texts(texts)
                )
            )
            distinct, which = np.unique(np.concatenate(grams), return_inverse=True)
            totals = np.bincount(which, np.concatenate(counts)).astype(np.int64)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(distinct)), "gram": distinct, "n": totals}
            )


def _build_profile(letters: np.ndarray, size: int) -> np.ndarray:
    grams, counts = _count_ngrams(letters)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def _build_rank_table(profiles: list[list[str]]) -> np.ndarray:
    """Three rows: n-grams in rising order, the language that lists each, and its rank there."""
    entries = [
        (_encode_ngram(gram), language, rank)
        for language, grams in enumerate(profiles)
        for rank, gram in enumerate(grams)
    ]
    return np.array(sorted(entries), np.int64).reshape(-1, 3).T.copy()


def _profile_similarity(
    profile: np.ndarray, table: np.ndarray, n_languages: int, size: int
) -> np.ndarray:
    """For each language, 1 less the out-of-place distance as a share of the largest possible."""
    grams, languages, ranks = table
    first = np.searchsorted(grams, profile)
    n_listed = np.searchsorted(grams, profile, "right") - first
    own_rank = np.repeat(np.arange(len(profile)), n_listed)
    entries = (
        np.arange(len(own_rank)) + (first - lengths_to_offsets(n_listed)[:-1])[own_rank]
    )
    saved = size - np.abs(ranks[entries] - own_rank)
    return np.bincount(languages[entries], saved, n_languages) / (size * len(profile))


def _encode_ngram(gram: str) -> int:
    return sum(
        ord(character) << _BITS_PER_CODE_POINT * place
        for place, character in enumerate(reversed(gram))
    )


def _decode_ngram(number: int) -> str:
    return (
        _decode_ngram(number >> _BITS_PER_CODE_POINT)
        + chr(number & (1 << _BITS_PER_CODE_POINT) - 1)
        if number
        else ""
    )
