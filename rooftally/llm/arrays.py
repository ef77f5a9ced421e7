"""NumPy and Arrow helpers for the work inside tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


class BatchFinalizer(NamedTuple):
    """A last step for the task that makes a bulky result. It spares a trip through the JVM and a second worker.

    Attributes:
        function: turns a batch of the result into a batch with the given ``schema``.
    """

    function: Callable[[pa.RecordBatch], pa.RecordBatch]
    schema: str


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each consecutive stretch of whole numbers."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value and the length of each run of equal neighbours."""
    is_edge = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_edge[1:-1])
    edges = np.flatnonzero(is_edge)
    return values[edges[:-1]], edges[1:] - edges[:-1]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive stretches of ``values`` as lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The length of each list; 0 for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The bytes in each text; 0 for a null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices that weigh at most ``limit``. A heavier item is a slice by itself."""
    before, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(before, before[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, n_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Whole texts, about ``n_bytes`` at a time, so that working memory does not follow the batch size."""
    return (texts[portion] for portion in slice_by_weight(byte_lengths(texts), n_bytes))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Rows with about ``n_bytes`` of ``text`` at a time, in small slices, whatever the size of the batches."""
    held, n_held = [], 0
    for batch in batches:
        # A row weighs something even without a text.
        weights = byte_lengths(batch["text"]) + 32
        for portion in slice_by_weight(weights, min(n_bytes, 1 << 20)):
            held.append(batch[portion])
            n_held += weights[portion].sum()
            if n_held >= n_bytes:
                yield held
                held, n_held = [], 0
    if held:
        yield held


def release_memory() -> None:
    """Hand freed memory back to the system. A worker process outlives its task, and would keep it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split at ASCII white space: the distinct words, every word's index among them, and the words per text."""
    parts = pc.ascii_split_whitespace(texts)
    coded = parts.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    # White space at either end of a text leaves an empty part.
    is_word = codes != pc.index(coded.dictionary, "").as_py()
    return coded.dictionary, codes[is_word], sums(is_word, list_lengths(parts))


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Texts as Python ``bytes`` in UTF-8."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def compress_numbers(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers in few bytes. Bytes of equal weight are put together, which compresses best."""
    return zstandard.compress(
        numbers.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def decompress_numbers(compressed: bytes) -> np.ndarray:
    """The inverse of ``compress_numbers``."""
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(4, -1)
    return np.stack(planes, axis=1).view("<u4").ravel()


def compress_texts(texts: pa.Array) -> bytes:
    """Texts in few bytes."""
    batch = pa.record_batch({"text": texts})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def decompress_texts(compressed: bytes) -> pa.Array:
    """The inverse of ``compress_texts``."""
    return pa.ipc.open_stream(
        compressed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()["text"]


def find_component_roots(linked: np.ndarray, first_column: int) -> np.ndarray:
    """For each node, the smallest one that links lead to. The matrix's columns are the nodes from ``first_column``."""
    root = np.arange(first_column + linked.shape[1])
    # The first link of each row and of each column leaves few links of a dense matrix to look at.
    rows = np.flatnonzero(linked.any(axis=1))
    columns = np.flatnonzero(linked.any(axis=0))
    root = _union_roots(root, rows, first_column + linked.argmax(axis=1)[rows])
    root = _union_roots(root, linked.argmax(axis=0)[columns], first_column + columns)
    rows, columns = np.nonzero(
        linked & (root[: len(linked), None] != root[first_column:])
    )
    return _union_roots(root, rows, first_column + columns)


def _union_roots(root: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    while (apart := root[one] != root[other]).any():
        one, other = root[one[apart]], root[other[apart]]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root != root[root]).any():
            root = root[root]
    return root
