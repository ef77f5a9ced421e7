"""BPE encoding over deduplicated words, and decoding by joining with the vocabulary.

Merging byte pairs is the expensive part of encoding, and a corpus has far fewer distinct words than total words. So:

1. Each task splits its texts into words and groups them into dictionary-encoded *blocks*, which store their
   distinct words once, plus a *slot* (dictionary index) for every word position.
2. The dictionaries are hash-partitioned by word into *buckets*, where each distinct word is encoded once.
3. The token ids are joined back to their blocks and looked up by slot for every position.

A block emits each word once regardless of frequency, so common words cause no skew. Words are shuffled in packed
lists rather than one row per word.
"""

import json
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rooftally.llm.arrays import (
    BatchFinalizer,
    as_bytes,
    to_list_array,
    byte_lengths,
    compress_numbers,
    compress_texts,
    decompress_numbers,
    decompress_texts,
    rebatch_by_bytes,
    list_lengths,
    lengths_to_offsets,
    release_memory,
    run_length_encode,
    sums,
    chunk_texts,
)
from rooftally.llm.tables import limit_arrow_batch_size, pack_columns, unpacked
from rooftally.operators.partitions import get_shuffle_partitions
from rooftally.sources.scratch import stage

BYTES_PER_BLOCK = 16 << 20

_TOKENS_PER_ROW = 8
_PIECES_PER_BATCH = 25_000
_BUCKETS_PER_PARTITION = 4
# Stepping by this fraction spreads any number of blocks evenly across partitions (a low-discrepancy sequence).
_GOLDEN_RATIO_CONJUGATE = 0.618
# Delimits words during the shuffle. This byte never occurs in UTF-8.
_WORD_SEPARATOR = b"\xff"
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0xC2, 0x80, 0x81, 0x9A)
# A tokenizer must produce the same ids for these words whether they are encoded separately or concatenated.
_PROBE_WORDS = ("It's", " 12", "  of", "\n\nthe", " end", ".", "\nNo", ".com", " \t")

IDS_FINALIZER = BatchFinalizer(lambda batch: batch, "doc_id BIGINT, ids ARRAY<INT>")


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file with truncation and padding disabled. Its tokens must not cross word boundaries."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_ids, text_ids = (
        encode_words(tokenizer, pa.array(words)).flatten()
        for words in (_PROBE_WORDS, ["".join(_PROBE_WORDS)])
    )
    if word_ids != text_ids:
        raise ValueError(f"{path} does not encode a word the same wherever it stands")
    return tokenizer


def encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return the token ids of each word."""
    # A task has one core, but by default the library starts a thread per machine core, each with its own memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    id_chunks = [pa.array([], pa.list_(pa.int32()))]
    for start in range(0, len(words), 2_000):
        word_chunk = (
            words[start : start + 2_000].to_numpy(zero_copy_only=False).tolist()
        )
        encodings = tokenizer.encode_batch_fast(word_chunk, add_special_tokens=False)
        id_chunks.append(
            pa.array([encoding.ids for encoding in encodings], id_chunks[0].type)
        )
    return pa.concat_arrays(id_chunks)


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    finalizer: BatchFinalizer = IDS_FINALIZER,
    bytes_per_block: int = BYTES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for every row, equivalent to tokenizing the full text without adding special tokens.

    Null or empty texts produce no token ids, and long texts are never truncated. Null or duplicate document ids
    pass through unchanged, with one output row per input row. Other columns are ignored. Empty input gives empty output.
    """
    spark = limit_arrow_batch_size(docs.sparkSession)
    tokenizer = spark.sparkContext.broadcast(load_tokenizer(tokenizer_path))
    id_type = np.min_scalar_type(max(tokenizer.value.get_vocab().values()) + 1)
    n_partitions = get_shuffle_partitions(spark)
    n_buckets = _BUCKETS_PER_PARTITION * n_partitions

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, parts in enumerate(rebatch_by_bytes(batches, bytes_per_block)):
            partition_id = (
                TaskContext.get().partitionId()
                + int(index * _GOLDEN_RATIO_CONJUGATE * n_partitions)
            ) % n_partitions
            yield _build_block(parts).append_column(
                "lane", pa.array([partition_id], pa.int32())
            )
        release_memory()

    def bucket_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_id, block_id, compressed in zip(
                batch["lane"], batch["block"], batch["words"]
            ):
                words = decompress_texts(compressed.as_py())
                order, buckets, sizes = _group_by_bucket(words, n_buckets)
                word_lists = pc.binary_join(
                    to_list_array(words.take(order).cast(pa.binary()), sizes),
                    _WORD_SEPARATOR,
                )
                block_keys = {
                    "lane": pa.repeat(partition_id, len(word_lists)),
                    "block": pa.repeat(block_id, len(word_lists)),
                }
                yield pa.record_batch(
                    block_keys | {"bucket": buckets, "words": word_lists}
                )

    def encode_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_bucket_words(batches, tokenizer.value, id_type)

    def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            for block in batch.to_struct_array():
                yield from map(
                    finalizer.function, _unpack_documents(block, n_buckets, id_type)
                )

    # Sort so that a task retried after executor loss builds the same blocks.
    texts = docs.select(F.col("doc_id").cast("long"), "text").sortWithinPartitions(
        "doc_id", "text"
    )
    part_schema = "STRUCT<doc_ids: ARRAY<BIGINT>, n_words: ARRAY<INT>, slots: BINARY>"
    block_schema = f"block STRING NOT NULL, words BINARY, parts ARRAY<{part_schema}>, lane INT NOT NULL"
    # There are too few blocks for hash partitioning to balance them. Both consumers reuse this shuffle.
    blocks = texts.mapInArrow(build_blocks, block_schema).repartitionById(
        n_partitions, "lane"
    )

    bucketed = blocks.mapInArrow(
        bucket_words, "lane INT, block STRING, bucket INT, words BINARY"
    )
    encoded = bucketed.groupBy("bucket").applyInArrow(
        encode_bucket, "lane INT, block STRING, bucket INT, ids BINARY"
    )
    grouped = encoded.repartitionById(n_partitions, "lane").groupBy("lane", "block")
    ids_by_block = grouped.agg(
        F.collect_list(F.struct("bucket", "ids")).alias("encoded")
    )
    joined = blocks.join(ids_by_block.hint("merge"), ["lane", "block"], "left")
    return joined.mapInArrow(unpack_blocks, finalizer.schema)


def load_vocabulary(spark: SparkSession, tokenizer_path: str) -> DataFrame:
    """Return the ``id`` and ``piece`` (raw bytes) of every token of a byte-level tokenizer."""
    decoder = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))["decoder"]
    if not decoder or decoder["type"] != "ByteLevel":
        raise ValueError(f"{tokenizer_path} has no byte-level decoder")
    # Printable Latin-1 bytes map to themselves; the rest map to characters starting at U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }
    vocab = Tokenizer.from_file(tokenizer_path).get_vocab()
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in vocab
    ]
    return spark.createDataFrame(
        pa.table({"id": pa.array(vocab.values(), pa.int32()), "piece": pieces})
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, including special tokens, without a shuffle.

    Null or empty arrays decode to an empty string, null or unknown ids are skipped, and invalid UTF-8 becomes
    U+FFFD. Each input row produces one output row, including duplicates and rows of any length. Other columns keep
    their types and values, including nulls, but an existing ``text`` is overwritten. Empty input gives empty output.
    """
    passthrough_cols = encoded.drop("ids", "text").columns
    positions = range(_TOKENS_PER_ROW)
    # Passing a row to Python costs far more than a join, so each row takes several tokens through the joins.
    elements_sql = ", ".join(f"get(ids, at + {position})" for position in positions)
    chunks_sql = f"transform(sequence(0, greatest(size(ids) - 1, 0), {len(positions)}), at -> array({elements_sql}))"
    rows = encoded.select(
        pack_columns(encoded, passthrough_cols).alias("row"),
        F.expr(chunks_sql).alias("stretches"),
    )
    tokens = rows.selectExpr("row", "posexplode_outer(stretches) AS (stretch_no, ids)")

    # The tokenizer file bounds the vocabulary size. A broadcast join keeps a row's tokens contiguous and in order.
    vocab = F.broadcast(stage(load_vocabulary(encoded.sparkSession, tokenizer_path)))
    for position in positions:
        tokens = tokens.join(
            vocab.toDF("id", f"piece_{position}"),
            F.expr(f"id = ids[{position}]"),
            "left",
        ).drop("id")
    chunk_bytes = F.concat(
        *(F.coalesce(f"piece_{position}", F.lit(b"")) for position in positions)
    ).alias("piece")

    # Only the first chunk holds the passthrough columns. Spark is many times slower at batching them as one struct.
    passthrough_exprs = [
        f"IF(stretch_no = 0, row.{name}, NULL) AS {name}"
        for name in rows.schema["row"].dataType.names
    ]
    chunks = tokens.select(*map(F.expr, passthrough_exprs), chunk_bytes)
    decoded = chunks.mapInArrow(
        _decode_batches, chunks.drop("piece").schema.toNullable().add("text", "string")
    )
    return decoded.select(*unpacked(F.struct("*"), passthrough_cols), "text")


def _pretokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts into words at boundaries that no token can cross.

    Splits occur before a space or line feed that follows non-whitespace, and between a lowercase ASCII letter and
    a period or comma.
    """
    data = np.frombuffer(b"".join(as_bytes(texts.drop_null())), np.uint8)
    candidates = np.flatnonzero(
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord("."))
        | (data == ord(","))
    )
    prev_byte = data.take(candidates - 1, mode="clip")
    second_prev_byte = data.take(candidates - 2, mode="clip")
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    after_space = (prev_byte <= ord(" ")) | (prev_byte > 0x7F) & np.isin(
        second_prev_byte, _UNICODE_SPACE_BYTES
    )
    text_starts = lengths_to_offsets(byte_lengths(texts))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[
        candidates[np.where(data[candidates] > ord(" "), after_letter, ~after_space)]
    ] = is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)
    )
    return to_list_array(words, np.diff(np.searchsorted(starts, text_starts)))


def _build_block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Dictionary-encode documents into one row. Slots are stored in small parts that can be expanded one at a time."""
    n_words, dict_arrays = [], []
    for word_lists in (_pretokenize(part["text"]) for part in parts):
        n_words.append(list_lengths(word_lists))
        dict_arrays.append(word_lists.flatten().dictionary_encode())
    merged = pa.concat_arrays(
        [part.dictionary for part in dict_arrays]
    ).dictionary_encode()
    counts = np.bincount(
        merged.indices,
        np.concatenate([np.bincount(part.indices.to_numpy()) for part in dict_arrays]),
    )
    # Assign the lowest slots to frequent words, since small integers compress best.
    by_count = np.argsort(-counts, kind="stable")
    slots = to_list_array(
        np.argsort(by_count).astype(np.uint32)[merged.indices],
        [len(part.dictionary) for part in dict_arrays],
    )

    doc_ids = pa.concat_arrays([part["doc_id"] for part in parts])
    words = compress_texts(merged.dictionary.take(by_count))
    part_columns = {
        "doc_ids": to_list_array(doc_ids, list(map(len, parts))),
        "n_words": n_words,
        "slots": [
            compress_numbers(slot_map.values.take(part.indices).to_numpy())
            for slot_map, part in zip(slots, dict_arrays)
        ],
    }
    block_id = xxhash.xxh3_128_hexdigest(words + str(doc_ids.to_pylist()).encode())
    parts_array = to_list_array(
        pa.record_batch(part_columns).to_struct_array(), [len(parts)]
    )
    return pa.record_batch(
        {"block": [block_id], "words": [words], "parts": parts_array}
    )


def _group_by_bucket(
    words: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort words by hash bucket, the distinct buckets, and the word count of each."""
    hashes = (
        zlib.crc32(word) % n_buckets
        for chunk in chunk_texts(words)
        for word in as_bytes(chunk)
    )
    buckets = np.fromiter(hashes, np.int32, len(words))
    order = np.argsort(buckets, kind="stable")
    return order, *run_length_encode(buckets[order])


def _encode_bucket_words(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Replace one bucket's words with token ids, streaming the blocks' lists and caching only distinct words.

    Ids are serialized as ``id_type`` and incremented by 1 so that 0 can terminate each word.
    """
    cached_words = pa.array([], pa.string())
    cached_ids = pa.array([], pa.list_(pa.int32()))
    for batch in batches:
        word_lists = pc.split_pattern(batch["words"], _WORD_SEPARATOR)
        words = word_lists.flatten().cast(pa.string())
        n_words = list_lengths(word_lists)
        new_words = words.filter(pc.invert(pc.is_in(words, cached_words))).unique()
        cached_words = pa.concat_arrays([cached_words, new_words])
        cached_ids = pa.concat_arrays([cached_ids, encode_words(tokenizer, new_words)])
        ids = cached_ids.take(pc.index_in(words, cached_words))
        n_ids = list_lengths(ids)
        terminated = np.insert(
            ids.flatten().to_numpy().astype(id_type) + 1,
            lengths_to_offsets(n_ids)[1:],
            0,
        )
        offsets = (
            id_type.itemsize
            * lengths_to_offsets(n_ids + 1)[lengths_to_offsets(n_words)]
        ).astype(np.int32)
        serialized = pa.Array.from_buffers(
            pa.binary(),
            len(batch),
            [None, pa.py_buffer(offsets), pa.py_buffer(terminated)],
        )
        yield batch.drop_columns("words").append_column("ids", serialized)


def _get_ids_by_slot(
    block: pa.StructScalar, n_buckets: int, id_type: np.dtype
) -> pa.ListArray:
    if not block["encoded"].is_valid:
        return pa.array([], pa.list_(pa.int32()))
    encoded = block["encoded"].values
    # Deduplicate by bucket: duplicate rows can produce identical blocks, which each receive the lists of every copy.
    encoded = encoded.take(np.unique(encoded.field("bucket"), return_index=True)[1])
    terminated = np.frombuffer(b"".join(as_bytes(encoded.field("ids"))), id_type)
    ids = to_list_array(
        terminated[terminated > 0].astype(np.int32) - 1,
        np.diff(np.flatnonzero(terminated == 0), prepend=-1) - 1,
    )
    return ids.take(
        np.argsort(
            _group_by_bucket(decompress_texts(block["words"].as_py()), n_buckets)[0]
        )
    )


def _unpack_documents(
    block: pa.StructScalar, n_buckets: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    ids_by_slot = _get_ids_by_slot(block, n_buckets, id_type)
    release_memory()
    for part in block["parts"]:
        ids_by_position = ids_by_slot.take(decompress_numbers(part["slots"].as_py()))
        ids = to_list_array(
            ids_by_position.flatten(),
            sums(list_lengths(ids_by_position), part["n_words"].values.to_numpy()),
        )
        yield pa.record_batch({"doc_id": part["doc_ids"].values, "ids": ids})


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer and decode pieces, flushing only at source row boundaries because a row may span batches."""
    buffer, n_buffered = [], 0
    for batch in batches:
        if n_buffered >= _PIECES_PER_BATCH and batch["is_row"].null_count < len(batch):
            next_row = pc.index(batch["is_row"], True).as_py()
            yield _decode_rows([*buffer, batch[:next_row]])
            buffer = []
            n_buffered = 0
            batch = batch[next_row:]
        buffer.append(batch)
        n_buffered += len(batch)
    if buffer:
        yield _decode_rows(buffer)


def _decode_rows(complete_rows: list[pa.RecordBatch]) -> pa.RecordBatch:
    tokens = pa.concat_batches(complete_rows)
    starts = pc.indices_nonzero(tokens["is_row"]).to_numpy().astype(np.int64)
    pieces = to_list_array(
        tokens["piece"].cast(pa.binary()), np.diff(starts, append=len(tokens))
    )
    texts = [
        data.decode(errors="replace")
        for data in pc.binary_join(pieces, b"").to_pylist()
    ]
    return (
        tokens.drop_columns("piece").take(starts).append_column("text", pa.array(texts))
    )
