"""Aggregate per-block counts of hashed items and return the global totals to each block.

An item is counted in a *cell*, whose high 32 bits identify its *bucket*. A block sends one count list per bucket
and receives a response for each. The numbers of blocks and buckets both grow with the corpus, so at scale those
lists would shrink to single cells. In that case a block instead sends one list per *range* of buckets to a *relay*,
an intermediate aggregator that merges the lists of several blocks and forwards them split into narrower ranges.
Each sender emits a bounded number of lists, and each receiver holds about one block's worth of cells.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    to_list_array,
    compress_numbers,
    decompress_numbers,
    list_lengths,
    lengths_to_offsets,
    run_length_encode,
    sums,
)

# With 8 MB blocks, a list still holds a few hundred cells, and one relay layer is enough for over 100 TB.
MAX_LISTS = 4_096

# ``sizes`` is the number of cells in each of the ``buckets``. Hashes do not compress, so the cells' sorted low 32 bits
# are delta-encoded as ``gaps``, which wrap around between buckets. Most ``counts`` are 1, so they also compress well.
COUNT_LIST_SCHEMA = "sender BIGINT, range BIGINT, buckets ARRAY<INT>, sizes ARRAY<INT>, gaps BINARY, counts BINARY"
_RESPONSE_SCHEMA = "sender BIGINT, range BIGINT, levels ARRAY<TINYINT>"
# Counts saturate at this value, which maps to the highest level.
_MAX_COUNT = 2**30


class Routing(NamedTuple):
    """Aggregation tree shape: each list covers ``width`` buckets, which a relay splits into ``fan_out`` subranges."""

    width: int
    fan_out: int

    @classmethod
    def to(cls, n_buckets: int, max_lists: int) -> "Routing":
        """Return the routing with the fewest relay layers in which no sender emits more than ``max_lists`` lists."""
        n_layers = 0
        while max_lists ** (n_layers + 1) < n_buckets:
            n_layers += 1
        fan_out = min(math.ceil(n_buckets ** (1 / (n_layers + 1))), max_lists)
        return cls(fan_out**n_layers, fan_out)

    def lists(
        self, sender: pa.Scalar, cells: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Encode distinct cells, given in ascending order, and their counts as ``COUNT_LIST_SCHEMA`` rows."""
        buckets, sizes = run_length_encode(cells >> 32)
        ranges, n_buckets = run_length_encode(buckets // self.width)
        range_slices = [
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(sums(sizes, n_buckets)))
        ]
        deltas = (
            np.diff(cells[range_slice], prepend=0) for range_slice in range_slices
        )
        return pa.record_batch(
            {
                "sender": pa.repeat(sender, len(ranges)),
                "range": ranges,
                "buckets": to_list_array(buckets.astype(np.int32), n_buckets),
                "sizes": to_list_array(sizes.astype(np.int32), n_buckets),
                "gaps": pa.array(map(compress_numbers, deltas), pa.binary()),
                "counts": pa.array(
                    [
                        compress_numbers(counts[range_slice])
                        for range_slice in range_slices
                    ],
                    pa.binary(),
                ),
            }
        )


def hashes_to_cells(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each hash to a cell: its bucket in the high 32 bits, followed by the low 32 bits of the hash."""
    buckets = (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    return (buckets << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)).view(np.int64)


def lookup_count_levels(lists: DataFrame, routing: Routing) -> DataFrame:
    """Return the ``levels`` for each ``sender`` and ``range``: ``floor(log2(total count))`` for each of its cells."""
    if routing.width == 1:
        return lists.groupBy("range").applyInArrow(
            _compute_total_levels, _RESPONSE_SCHEMA
        )
    next_routing = routing._replace(width=routing.width // routing.fan_out)

    def forward_requests(requests: pa.Table) -> pa.Table:
        cells, counts, _ = merge_count_lists(requests)
        return pa.table(next_routing.lists(requests["relay"][0], cells, counts))

    def distribute_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_response(
            requests, get_ordered_levels(responses)[merge_count_lists(requests)[2]]
        )

    # A range has as many relays as buckets. Both consumers of the lists reuse this shuffle.
    routed = lists.withColumn(
        "relay", F.pmod(F.xxhash64("sender", "range"), routing.width)
    )
    requests_by_relay = routed.repartition("relay", "range").groupBy("relay", "range")
    responses = lookup_count_levels(
        requests_by_relay.applyInArrow(forward_requests, COUNT_LIST_SCHEMA),
        next_routing,
    )
    responses_by_relay = responses.withColumn(
        "wider", F.expr(f"range div {routing.fan_out}")
    ).groupBy("sender", "wider")
    return requests_by_relay.cogroup(responses_by_relay).applyInArrow(
        distribute_responses, _RESPONSE_SCHEMA
    )


def get_ordered_levels(responses: pa.Table) -> np.ndarray:
    """Combine all responses to one sender into an array of levels in ascending cell order."""
    return _flatten_column(responses.sort_by("range"), "levels")


def merge_count_lists(lists: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge one or more lists into distinct cells, their summed counts, and each input cell's index in the result."""
    deltas, counts = (
        [decompress_numbers(blob) for blob in lists[name].to_pylist()]
        for name in ("gaps", "counts")
    )
    input_cells = np.repeat(
        _flatten_column(lists, "buckets").astype(np.int64) << 32,
        _flatten_column(lists, "sizes"),
    )
    input_cells |= np.concatenate(
        [list_deltas.cumsum(dtype=np.uint32) for list_deltas in deltas]
    )
    cells, inverse = np.unique(input_cells, return_inverse=True)
    return (
        cells,
        np.minimum(np.bincount(inverse, np.concatenate(counts)), _MAX_COUNT),
        inverse,
    )


def _compute_total_levels(lists: pa.Table) -> pa.Table:
    _, counts, inverse = merge_count_lists(lists)
    return _build_response(lists, np.log2(counts).astype(np.int8)[inverse])


def _build_response(lists: pa.Table, levels: np.ndarray) -> pa.Table:
    n_cells = sums(_flatten_column(lists, "sizes"), list_lengths(lists["sizes"]))
    return lists.select(["sender", "range"]).append_column(
        "levels", to_list_array(levels, n_cells)
    )


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()
