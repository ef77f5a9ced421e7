"""Sequence packing that minimises the sequence count with a grouping genetic algorithm (Falkenauer, 1996).

Document chunks are assigned round-robin by length to *pools* of bounded size, so each pool is a stratified sample of
the corpus. A pool is packed by several *islands*, which run as separate tasks with a small population each. Crossover
injects well-filled bins from one packing into another, removes the bins that now contain duplicates, and reinserts
the displaced chunks using best fit. Between epochs, each island's best packing migrates to the next island.

A *packing* is an array that maps each chunk to its bin. Every island starts from best-fit decreasing and always
retains its best packing (elitism), so the result is never worse than that baseline.
"""

import math
import zlib
from bisect import bisect_left, insort
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    BatchFinalizer,
    to_list_array,
    compress_numbers,
    decompress_numbers,
    list_lengths,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_length_encode,
)
from rooftally.operators.numbering import with_row_number
from rooftally.operators.partitions import get_shuffle_partitions
from rooftally.sources.scratch import stage

SEQUENCE_CAPACITY = 2048
_UNPLACED = -1


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings for each pool. An island stops early once it reaches the lower bound on bins."""

    pool_size: int = 16_384
    n_islands: int = 3
    population: int = 4
    n_epochs: int = 3
    children_per_epoch: int = 60
    bins_injected: int = 12
    bins_mutated: int = 12
    seed: int = 0


def make_chunking_finalizer(
    separator_id: int, capacity: int = SEQUENCE_CAPACITY, with_ids: bool = True
) -> BatchFinalizer:
    """Build an ``encode`` finalizer that appends ``separator_id`` to each document and splits any over ``capacity``.

    The output has ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (offset in the document), ``length``,
    ``ids_crc32`` (checksum of the token IDs as little-endian uint32) and, optionally, ``ids``. Every chunk of a
    document except the last is full. A null or empty text produces one chunk containing only the separator.
    """

    def split_into_chunks(encoded: pa.RecordBatch) -> pa.RecordBatch:
        n_tokens = list_lengths(encoded["ids"])
        ids = np.insert(
            encoded["ids"].flatten().to_numpy(),
            lengths_to_offsets(n_tokens)[1:],
            separator_id,
        ).astype("<i4")
        n_chunks = n_tokens // capacity + 1
        doc_idx = lengths_to_segment_ids(n_chunks)
        chunk_idx = np.arange(len(doc_idx)) - lengths_to_offsets(n_chunks)[doc_idx]
        lengths = np.minimum(n_tokens[doc_idx] + 1 - chunk_idx * capacity, capacity)
        columns = {
            "doc_id": encoded["doc_id"].take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * capacity,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(lengths_to_offsets(lengths).tolist())
            ],
        }
        return pa.record_batch(
            columns | ({"ids": to_list_array(ids, lengths)} if with_ids else {})
        )

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
    return BatchFinalizer(
        split_into_chunks, f"{schema}, ids ARRAY<INT>" if with_ids else schema
    )


def compress_ids(finalizer: BatchFinalizer) -> BatchFinalizer:
    """Wrap ``finalizer`` to compress each row's ``ids`` to bytes, which ``pack`` stages and shuffles far more cheaply."""

    def compress(encoded: pa.RecordBatch) -> pa.RecordBatch:
        batch = finalizer.function(encoded)
        ids = pa.array(
            map(compress_numbers, batch["ids"].to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        return batch.set_column(batch.schema.get_field_index("ids"), "ids", ids)

    return BatchFinalizer(
        compress, finalizer.schema.replace("ids ARRAY<INT>", "ids BINARY")
    )


def decompress_ids(df: DataFrame) -> DataFrame:
    """Decompress the ``ids`` produced by ``compress_ids`` back into arrays. Nulls and other columns are unchanged."""

    def decompress(compressed: pa.Array) -> pa.Array:
        id_arrays = [
            None if ids is None else decompress_numbers(ids).view("<i4")
            for ids in compressed.to_pylist()
        ]
        return pa.array(id_arrays, pa.list_(pa.int32()))

    return df.withColumn("ids", F.arrow_udf(decompress, "ARRAY<INT>")("ids"))


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Chunks in a sequence are contiguous from offset 0 and total at most ``capacity`` tokens. Each row is assigned
    once, even if its ID is null or duplicated. Ties on length are broken by ``doc_id`` and ``piece``, so the result
    is independent of partitioning. Rows whose length is null or outside 1 to ``capacity`` cannot be assigned and get
    nulls. Other columns pass through unless an output column has the same name. Empty input gives empty output.
    """
    input_df = chunks.drop("sequence_id", "offset")
    staged = stage(
        input_df.select(
            F.monotonically_increasing_id().alias("serial"), F.struct("*").alias("row")
        )
    )
    sizes = staged.select("serial", "row.length", "row.doc_id", "row.piece")
    valid_chunks = sizes.filter(F.col("length").between(1, capacity))
    ranked = stage(
        with_row_number(valid_chunks, [], ["length", "doc_id", "piece"], "rank").drop(
            "doc_id", "piece"
        )
    )

    partial_chunks = ranked.filter(F.col("length") < capacity)
    n_pools = max(1, math.ceil(partial_chunks.count() / evolution.pool_size))
    members = F.sort_array(F.collect_list(F.struct("rank", "length")), asc=False).alias(
        "members"
    )
    pools = partial_chunks.groupBy((F.col("rank") % n_pools).alias("pool")).agg(members)
    pool_assignments = _evolve_pools(
        pools.selectExpr("pool", "members.rank", "members.length"),
        n_pools,
        capacity,
        evolution,
    )

    # A sequence's ID is the rank of its first chunk. A full chunk forms its own sequence.
    assignments = ranked.join(pool_assignments, "rank", "left").selectExpr(
        "serial",
        "coalesce(sequence_id, rank) AS sequence_id",
        "coalesce(offset, 0) AS offset",
    )
    return staged.join(assignments, "serial", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``input_ids`` and the ``doc_ids`` and ``offsets`` of its chunks.

    Chunks that ``pack`` could not assign are dropped, and chunks with null ``ids`` add no tokens. Null and duplicate
    document IDs are preserved. No sequence exceeds its capacity, regardless of document length. Other columns are
    ignored. Empty input gives empty output.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = (
        packed.dropna(subset="sequence_id").groupBy("sequence_id").agg(sorted_chunks)
    )
    input_ids = "flatten(array_compact(pieces.ids)) AS input_ids"
    return sequences.selectExpr(
        "sequence_id", input_ids, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


class Island:
    """Genetic operators for one pool. ``lengths`` must be sorted in descending order."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, evolution: EvolutionConfig, *seed: int
    ):
        self.lengths = lengths
        self.capacity = capacity
        self.evolution = evolution
        self.random = np.random.default_rng([evolution.seed, *seed])
        self.fewest_bins = max(
            math.ceil(lengths.sum() / capacity),
            np.count_nonzero(2 * lengths > capacity),
        )

    def founders(self) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and best fit on slightly perturbed orderings."""
        noise_levels = [0.0] + [0.01] * (self.evolution.population - 1)
        return [
            self.best_fit(np.full(len(self.lengths), _UNPLACED), noise)
            for noise in noise_levels
        ]

    def evolve(self, packings: list[np.ndarray]) -> list[np.ndarray]:
        """Run one epoch and return the resulting population, best first."""
        packings_by_cost = {self.cost(packing): packing for packing in packings}
        for _ in range(self.evolution.children_per_epoch):
            costs = sorted(packings_by_cost)[: self.evolution.population]
            if costs[0][0] == self.fewest_bins:
                break
            packings_by_cost = {cost: packings_by_cost[cost] for cost in costs}
            receiver, donor = (
                packings_by_cost[costs[idx]]
                for idx in sorted(self.random.integers(len(costs), size=2))
            )
            child = self.crossover(receiver, donor)
            mutant = self.mutate(min(child, receiver, key=self.cost))
            packings_by_cost |= {self.cost(child): child, self.cost(mutant): mutant}
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[: self.evolution.population]
        ]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key favouring fewer bins, then uneven loads, since a nearly empty bin is easier to eliminate."""
        bin_loads = self._fills(packing)
        return len(bin_loads), -int(bin_loads @ bin_loads)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled bins from ``donor``, choosing those with chunks that are in emptier bins in ``receiver``."""
        donor_loads = self._fills(donor)
        is_candidate = (donor_loads[donor] >= np.median(donor_loads)) & (
            donor_loads[donor] > self._fills(receiver)[receiver]
        )
        is_injected = np.isin(
            donor, self._some(donor[is_candidate], self.evolution.bins_injected)
        )
        is_displaced = np.isin(receiver, receiver[is_injected])
        return self.best_fit(
            np.select(
                [is_injected, is_displaced], [donor + len(donor), _UNPLACED], receiver
            )
        )

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Repack the emptiest bin, a sample of underfilled bins and an equally sized sample of all bins."""
        bin_loads = self._fills(packing)
        n_bins = self.evolution.bins_mutated // 2
        underfilled_bins = self._some(np.flatnonzero(bin_loads < self.capacity), n_bins)
        bins_to_repack = np.concatenate(
            [[bin_loads.argmin()], underfilled_bins, self._some(packing, n_bins)]
        )
        return self.best_fit(
            np.where(np.isin(packing, bins_to_repack), _UNPLACED, packing), noise=0.2
        )

    def best_fit(self, packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Assign each unplaced chunk to the fullest bin it fits in, longest first. ``noise`` perturbs the order."""
        is_placed = packing != _UNPLACED
        unplaced = np.flatnonzero(~is_placed)
        unplaced = unplaced[
            np.argsort(
                -self.lengths[unplaced] * self.random.normal(1, noise, len(unplaced)),
                kind="stable",
            )
        ]
        packing = packing.copy()
        packing[is_placed] = (np.cumsum(np.bincount(packing[is_placed]) > 0) - 1)[
            packing[is_placed]
        ]
        free_capacities = self.capacity - np.bincount(
            packing[is_placed], self.lengths[is_placed]
        ).astype(np.int64)

        # Encode each open bin as free_capacity * base + bin_idx, so a binary search finds the tightest fit.
        base, n_bins = len(packing), len(free_capacities)
        usable_bins = np.flatnonzero(
            free_capacities >= self.lengths[unplaced].min(initial=self.capacity)
        )
        open_bins = np.sort(free_capacities[usable_bins] * base + usable_bins).tolist()
        assigned_bins = []
        for length in self.lengths[unplaced].tolist():
            best_idx = bisect_left(open_bins, length * base)
            if best_idx < len(open_bins):
                free_capacity, bin_idx = divmod(open_bins.pop(best_idx), base)
            else:
                free_capacity = self.capacity
                bin_idx = n_bins
                n_bins = n_bins + 1
            if free_capacity > length:
                insort(open_bins, (free_capacity - length) * base + bin_idx)
            assigned_bins.append(bin_idx)
        packing[unplaced] = assigned_bins
        return packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths).astype(np.int64)

    def _some(self, values: np.ndarray, n: int) -> np.ndarray:
        return self.random.choice(values, n) if len(values) else values


def _evolve_pools(
    pools: DataFrame, n_pools: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Pack pools of ``rank`` and ``length`` arrays, and return each chunk's ``rank``, ``sequence_id`` and ``offset``."""
    island_schema = "pool BIGINT, island INT, rank ARRAY<BIGINT>, length ARRAY<BIGINT>, packings ARRAY<ARRAY<INT>>"

    def load_island(table: pa.Table, *seed: int) -> tuple[Island, list[np.ndarray]]:
        island = Island(
            table["length"][0].values.to_numpy().astype(np.int64),
            capacity,
            evolution,
            *seed,
        )
        packings = [
            packing.values.to_numpy().astype(np.int64)
            for population in table["packings"]
            for packing in population
        ]
        # Row order is not guaranteed, so sort to keep task retries deterministic.
        return island, sorted(packings, key=np.ndarray.tobytes) or island.founders()

    def make_epoch_udf(epoch: int):
        def run_epoch(table: pa.Table) -> pa.Table:
            pool_id = table["pool"][0].as_py()
            island_id = table["island"][0].as_py()
            island, packings = load_island(table, pool_id, island_id, epoch)
            packings = [packing.astype(np.int32) for packing in island.evolve(packings)]
            next_state = {
                "pool": [pool_id, pool_id],
                "island": pa.array(
                    [island_id, (island_id + 1) % evolution.n_islands], pa.int32()
                ),
                "rank": table["rank"].take([0, 0]),
                "length": [island.lengths] * 2,
                "packings": [packings, packings[:1]],
            }
            return pa.table(next_state)

        return run_epoch

    def assign_sequences(table: pa.Table) -> pa.Table:
        island, packings = load_island(table)
        best_packing = min(packings, key=island.cost)
        order = np.argsort(best_packing, kind="stable")
        ranks = table["rank"][0].values.to_numpy()[order]
        offsets = lengths_to_offsets(island.lengths[order])[:-1]
        chunks_per_bin = run_length_encode(best_packing[order])[1]
        bin_starts = np.repeat(lengths_to_offsets(chunks_per_bin)[:-1], chunks_per_bin)
        return pa.table(
            {
                "rank": ranks,
                "sequence_id": ranks[bin_starts],
                "offset": offsets - offsets[bin_starts],
            }
        )

    # Islands are small but compute-heavy, so adaptive query execution must not coalesce their partitions.
    n_partitions = min(
        n_pools * evolution.n_islands, get_shuffle_partitions(pools.sparkSession)
    )
    islands = pools.selectExpr(
        "*",
        f"explode(sequence(0, {evolution.n_islands - 1})) AS island",
        "CAST(array() AS ARRAY<ARRAY<INT>>) AS packings",
    )
    for epoch in range(evolution.n_epochs):
        repartitioned = islands.repartition(n_partitions, "pool", "island")
        islands = repartitioned.groupBy("pool", "island").applyInArrow(
            make_epoch_udf(epoch), island_schema
        )
    return islands.groupBy("pool").applyInArrow(
        assign_sequences, "rank BIGINT, sequence_id BIGINT, offset BIGINT"
    )
