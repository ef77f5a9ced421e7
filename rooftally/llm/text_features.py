"""Text features for the quality classifier: metrics for the labelling functions and hashed features for the scorer."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rooftally.llm.arrays import (
    as_bytes,
    lengths_to_segment_ids,
    run_length_encode,
    split_words,
)

N_FEATURES = 1 << 16

# A word's shape is a bitmask with one bit for each of these patterns, set if the word contains a match.
WORD_SHAPE_PATTERNS = {
    "plain": r"""^["'(“‘«¿¡]*\pL[\p{Ll}\p{Lo}\pM'’-]*["')”’»]*[.,;:!?]?["')”’»]*$""",
    "capital": r"^\p{Lu}",
    "shouted": r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",
    "symbol": r"[#*$%&|<>{}~^=]|[!?][!?]",
    "ends_sentence": r"\pL[.!?]$",
    "digit": r"\pN",
}
_SHAPE_BITS = {
    name: 1 << position
    for position, name in enumerate([*WORD_SHAPE_PATTERNS, "stutter"])
}
_N_SHAPES = 1 << len(_SHAPE_BITS)


class TokenizedTexts:
    """A batch of complete texts split into words. Regex matching and hashing run once per distinct word."""

    def __init__(self, texts: pa.Array):
        self._distinct, self._codes, self.n_words = split_words(texts)
        self._text_no = lengths_to_segment_ids(self.n_words)
        self._follows = np.diff(self._text_no, prepend=-1) == 0
        shapes = sum(
            _SHAPE_BITS[name]
            * pc.match_substring_regex(self._distinct, pattern).to_numpy(
                zero_copy_only=False
            )
            for name, pattern in WORD_SHAPE_PATTERNS.items()
        )
        repeats_previous = self._follows & (self._codes == np.roll(self._codes, 1))
        self._shapes = shapes[self._codes] + _SHAPE_BITS["stutter"] * repeats_previous
        self._previous_shapes = np.roll(self._shapes, 1) * self._follows

    def measures(self) -> dict[str, np.ndarray]:
        """Compute each text's word count and its word, bigram and character ratios, which range from 0 to 1."""
        text_ids, shape_bigrams, counts = self._count(
            self._previous_shapes * _N_SHAPES + self._shapes, _N_SHAPES**2
        )
        previous, current = (
            {name: shapes & bit > 0 for name, bit in _SHAPE_BITS.items()}
            for shapes in divmod(shape_bigrams, _N_SHAPES)
        )
        n_bigrams = np.maximum(self.n_words - 1, 1)

        def count_where(mask: np.ndarray) -> np.ndarray:
            return np.bincount(text_ids, counts * mask, len(self.n_words))

        def share_where(mask: np.ndarray) -> np.ndarray:
            return count_where(mask) / np.maximum(self.n_words, 1)

        is_prose = previous["plain"] & current["plain"] & ~current["stutter"]
        return {
            "n_words": self.n_words,
            "symbol_word_share": share_where(current["symbol"]),
            "shouted_word_share": share_where(current["shouted"]),
            "plain_word_share": share_where(current["plain"]),
            "stutter_share": share_where(current["stutter"]),
            "prose_pair_share": count_where(is_prose) / n_bigrams,
            "sentence_start_share": count_where(
                is_prose & previous["ends_sentence"] & current["capital"]
            )
            / n_bigrams,
            "distinct_pair_share": self._n_distinct_pairs() / n_bigrams,
            "top_word_share": self._top_word_count() / np.maximum(self.n_words, 1),
            "letter_share": self._letter_share(),
        }

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return unit-norm sparse vectors as ascending indices, their values, and the number of entries per text.

        The hashed features are words, word-shape bigrams and the text's log-scale length bucket.
        """
        vocab_bytes = as_bytes(pc.utf8_lower(self._distinct))
        word_hashes = np.fromiter(
            map(zlib.crc32, vocab_bytes), np.int64, len(vocab_bytes)
        )[self._codes]
        shape_hashes = _multiplicative_hash(
            self._previous_shapes * _N_SHAPES + self._shapes
        )
        length_hashes = _multiplicative_hash(
            _N_SHAPES**2 + np.log2(self.n_words + 1).astype(np.int64)
        )
        text_ids = np.concatenate(
            [self._text_no, self._text_no, np.arange(len(self.n_words))]
        )
        keys, counts = run_length_encode(
            np.sort(
                text_ids * N_FEATURES
                + np.concatenate([word_hashes, shape_hashes, length_hashes])
                % N_FEATURES
            )
        )
        text_ids, indices = divmod(keys, N_FEATURES)
        values = np.sqrt(counts / (2 * self.n_words[text_ids] + 1))
        return (
            indices.astype(np.int32),
            values.astype(np.float32),
            np.bincount(text_ids),
        )

    def _count(
        self, values: np.ndarray, upper_bound: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text indices, each text's distinct values and their counts, given one value below ``upper_bound`` per word."""
        keys, counts = run_length_encode(np.sort(self._text_no * upper_bound + values))
        return *divmod(keys, max(upper_bound, 1)), counts

    def _n_distinct_pairs(self) -> np.ndarray:
        n_codes = len(self._distinct) + 1
        bigrams = np.where(
            self._follows,
            (np.roll(self._codes, 1) + 1).astype(np.int64) * n_codes + self._codes,
            0,
        )
        text_ids, distinct_bigrams, _ = self._count(bigrams, n_codes**2)
        return np.bincount(text_ids[distinct_bigrams > 0], minlength=len(self.n_words))

    def _top_word_count(self) -> np.ndarray:
        text_ids, _, counts = self._count(self._codes, len(self._distinct))
        max_counts = np.zeros(len(self.n_words), np.int64)
        np.maximum.at(max_counts, text_ids, counts)
        return max_counts

    def _letter_share(self) -> np.ndarray:
        letters = pc.replace_substring_regex(self._distinct, r"[^\pL\pM]+", "")
        n_letters, n_characters = (
            np.bincount(
                self._text_no,
                pc.utf8_length(words).to_numpy()[self._codes],
                len(self.n_words),
            )
            for words in (letters, self._distinct)
        )
        return n_letters / np.maximum(n_characters, 1)


def _multiplicative_hash(values: np.ndarray) -> np.ndarray:
    """Apply Knuth's multiplicative hash."""
    return values * 2654435761 >> 16
