"""Word shingle sets per document, with each shingle's document frequency across the corpus.

Documents are stored in *blocks*. Each block pre-aggregates its shingles and emits one count per distinct shingle for
global aggregation (see ``cell_counts``). This keeps common shingles from becoming hot keys, and shuffles arrays instead
of one row per shingle.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    BatchFinalizer,
    as_bytes,
    to_list_array,
    compress_texts,
    decompress_texts,
    rebatch_by_bytes,
    lengths_to_offsets,
    release_memory,
    run_length_encode,
    split_words,
    sums,
    chunk_texts,
)
from rooftally.llm.cell_counts import (
    COUNT_LIST_SCHEMA,
    MAX_LISTS,
    Routing,
    lookup_count_levels,
    hashes_to_cells,
    get_ordered_levels,
)
from rooftally.llm.tables import limit_arrow_batch_size
from rooftally.sources.scratch import stage

BYTES_PER_BLOCK = 8 << 20

# The two odd multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def compute_shingles(
    texts: DataFrame,
    shingle_size: int,
    finalizer: BatchFinalizer,
    bytes_per_block: int,
    max_lists: int = MAX_LISTS,
) -> DataFrame:
    """Pass each ``doc`` to ``finalizer`` with the 64-bit hashes of the distinct word shingles in its ``text``.

    Shingles are ``shingle_size`` words long. ``n_shingles`` is the set size and ``set_key`` is a digest of the set.
    ``shared`` lists the shingles that also occur in another document, since only those can be in an intersection.
    ``levels`` holds ``floor(log2(document frequency))`` for each. Shingles are counted by truncated hash, so
    collisions inflate the frequency of about one in 3,000, consistently across all documents.
    """
    doc_type = texts.schema["doc"].dataType.simpleString()

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.concat_batches, rebatch_by_bytes(batches, bytes_per_block)):
            block = {
                "docs": to_list_array(batch["doc"], [len(batch)]),
                "texts": [compress_texts(batch["text"])],
            }
            yield pa.record_batch(block | {"n_bytes": [batch["text"].nbytes]})

    limit_arrow_batch_size(texts.sparkSession)
    raw_blocks = texts.mapInArrow(
        build_blocks, f"docs ARRAY<{doc_type}>, texts BINARY, n_bytes BIGINT"
    )
    blocks = stage(raw_blocks.withColumn("block", F.monotonically_increasing_id()))
    n_buckets = math.ceil(
        (blocks.agg(F.sum("n_bytes")).first()[0] or 1) / bytes_per_block
    )
    routing = Routing.to(n_buckets, max_lists)

    def count_block_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, compressed in zip(batch["block"], batch["texts"]):
                shingles, _ = hash_shingles(
                    decompress_texts(compressed.as_py()), shingle_size
                )
                yield routing.lists(
                    block_id,
                    *run_length_encode(np.sort(hashes_to_cells(shingles, n_buckets))),
                )

    def build_document_features(block: pa.Table, count_levels: pa.Table) -> pa.Table:
        shingles, set_sizes = hash_shingles(
            decompress_texts(block["texts"][0].as_py()), shingle_size
        )
        levels = get_ordered_levels(count_levels)[
            np.unique(hashes_to_cells(shingles, n_buckets), return_inverse=True)[1]
        ]
        is_shared = levels > 0
        features = {
            "doc": block["docs"][0].values,
            "set_key": [
                xxhash.xxh3_128_hexdigest(shingle_set)
                for shingle_set in np.split(
                    shingles, lengths_to_offsets(set_sizes)[1:-1]
                )
            ],
            "n_shingles": set_sizes,
            "shared": to_list_array(
                shingles[is_shared].view(np.int64), sums(is_shared, set_sizes)
            ),
            "levels": to_list_array(levels[is_shared], sums(is_shared, set_sizes)),
        }
        release_memory()
        return pa.table(finalizer.function(pa.record_batch(features)))

    levels_df = lookup_count_levels(
        blocks.select("block", "texts").mapInArrow(
            count_block_shingles, COUNT_LIST_SCHEMA
        ),
        routing,
    )
    return (
        blocks.groupBy("block")
        .cogroup(levels_df.groupBy("sender"))
        .applyInArrow(build_document_features, finalizer.schema)
    )


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one concatenated array, and the count per text.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_size`` words
    produces one shingle, and a text with no words produces none.
    """
    shingle_sets = []
    for chunk in chunk_texts(texts):
        vocabulary, word_ids, lengths = split_words(pc.ascii_lower(chunk))
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(vocabulary)),
            np.uint64,
            len(vocabulary),
        )[word_ids]
        # Zero-pad each text so that a short text still produces one full shingle.
        padded = np.insert(
            word_hashes, np.repeat(lengths_to_offsets(lengths)[1:], shingle_size), 0
        )
        shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            shingles += padded[offset : offset + len(shingles)]
            for multiplier in _HASH_MULTIPLIERS:
                shingles ^= shingles >> np.uint64(31)
                shingles *= multiplier
        for start, length in zip(
            lengths_to_offsets(lengths + shingle_size).tolist(), lengths.tolist()
        ):
            n_windows = max(length - shingle_size + 1, min(length, 1))
            shingle_sets.append(
                run_length_encode(np.sort(shingles[start : start + n_windows]))[0]
            )
    return np.concatenate(shingle_sets), np.array(
        [len(shingle_set) for shingle_set in shingle_sets]
    )
