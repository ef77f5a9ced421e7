"""Exact Jaccard self-join on word shingles, using prefix filtering on token combinations (Wang et al., 2016).

The tokens (shingles) of each set are sorted from rare to frequent. If a set can miss ``slack`` tokens and still meet
the threshold, every match shares one of its first ``slack + 1`` tokens. Frequent tokens would produce many false
positives, so tokens are split into *classes*: rare ones are indexed individually, frequent ones as k-combinations.
A class of n tokens tolerates n - k missing tokens, so the prefix is extended until its classes tolerate ``slack``.

Candidate pairs are never enumerated per set. Sets with the same *anchor*, a designated signature, form a *family*,
and two families that share any signature are verified against each other in *tiles* of bounded size. Members that
match their anchor's leader are already connected and are not compared with each other, so the cost of a large
cluster of near duplicates is linear in its size.
"""

from collections import defaultdict
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    BatchFinalizer,
    list_lengths,
    lengths_to_segment_ids,
    find_component_roots,
)
from rooftally.llm.shingles import BYTES_PER_BLOCK, compute_shingles
from rooftally.llm.tables import document_key
from rooftally.llm.tiles import FAMILIES_PER_BLOCK, build_tile_pairs, verify
from rooftally.operators.components import connected_components
from rooftally.operators.joins import join_in_blocks, null_safe_join
from rooftally.sources.scratch import scratch_folder, stage, staging_in

SETS_PER_TILE = 512
TOKENS_PER_TILE = 400_000

# Tokens in 2**4 documents or more are indexed in pairs, and those in 2**10 or more in triples.
_PAIR_LEVEL, _TRIPLE_LEVEL = 4, 10
_TOKENS_PER_PRODUCT = 4_096


def cluster_near_duplicates(
    docs: DataFrame,
    n_words: int = 5,
    min_percent: int = 80,
    sets_per_tile: int = SETS_PER_TILE,
    bytes_per_block: int = BYTES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component) per row.

    Two documents match if their sets of ``n_words``-word shingles have a Jaccard similarity of at least
    ``min_percent``. Texts are never truncated. A text that is null or has no words matches nothing. Rows with
    duplicate ids are treated as separate documents. Null ids are skipped when labeling components, so
    ``component_id`` is null only if every id in the component is. Other columns are ignored. Empty input gives
    empty output. The last two arguments limit memory per task and do not affect the result.
    """
    grouped = _group_documents(
        docs, n_words, min_percent, sets_per_tile, bytes_per_block
    )
    min_ids = (
        grouped.dropna(subset="group")
        .groupBy("group")
        .agg(F.min("doc.doc_id").alias("smallest"))
    )
    return null_safe_join(grouped, min_ids, ["group"], "left").selectExpr(
        "doc.doc_id", "n_shingles", "coalesce(smallest, doc.doc_id) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    n_words: int = 5,
    min_percent: int = 80,
    sets_per_tile: int = SETS_PER_TILE,
) -> DataFrame:
    """Return the edges of ``cluster_near_duplicates`` as ``doc_id``, a later ``other_doc_id`` and ``similarity``.

    Documents with identical sets are represented by the first one, which is paired with each of the others and
    with the representative of every similar set. This preserves connectivity, but the output is quadratic in the
    size of a cluster of near duplicates.
    """
    signed, members = _build_index(docs, n_words, min_percent, BYTES_PER_BLOCK)

    def compute_all_edges(
        one: pa.StructArray, other: pa.StructArray, is_same_tile: bool
    ) -> pa.RecordBatch:
        similarity = _compute_similarities(one, other, min_percent)
        rows, columns = np.nonzero(
            np.triu(similarity, 1) if is_same_tile else similarity
        )
        keys = {
            "one": one.field("set_key").take(rows),
            "other": other.field("set_key").take(columns),
        }
        return pa.record_batch(keys | {"similarity": similarity[rows, columns]})

    tile_pairs = _find_candidate_tiles(members, sets_per_tile)
    verify_pairs = partial(_compute_pair_edges, min_percent=min_percent)
    edges = verify(
        tile_pairs,
        compute_all_edges,
        verify_pairs,
        "one STRING, other STRING, similarity DOUBLE",
    )
    first_docs = (
        signed.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc").alias("first"))
    )
    between_sets = edges.join(first_docs.toDF("one", "doc"), "one").join(
        first_docs.toDF("other", "first"), "other"
    )
    within_sets = (
        null_safe_join(signed, first_docs, ["set_key"])
        .filter("doc != first")
        .selectExpr("doc", "first", "1D")
    )
    pairs = between_sets.select("doc", "first", "similarity").union(within_sets)
    return pairs.selectExpr(
        "least(doc, first).doc_id AS doc_id",
        "greatest(doc, first).doc_id AS other_doc_id",
        "similarity",
    )


def drop_near_duplicates(
    docs: DataFrame,
    n_words: int = 5,
    min_percent: int = 80,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_near_duplicates`` cluster, preserving all columns.

    ``versions`` maps documents (``doc``, their ``document_key``) to an alternate ``text`` that is also used for
    matching, such as the text before cleaning. Null ids sort last. Rows with the same id and text are deduplicated
    even if the text is null or has no words. The rows to keep are selected by key, without shuffling the texts.
    """
    # The join's intermediate tables are about twice the size of the texts. Only its result must outlive this call.
    with scratch_folder(docs.sparkSession) as scratch_dir:
        with staging_in(scratch_dir):
            grouped = stage(
                _group_documents(
                    docs, n_words, min_percent, SETS_PER_TILE, BYTES_PER_BLOCK, versions
                )
            )
        duplicates = stage(_find_duplicate_docs(grouped))

    keyed = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    deduplicated = keyed.join(duplicates, "doc", "left_anti")
    repeated_keys = duplicates.filter("NOT goes")
    if not repeated_keys.isEmpty():
        # Spark also applies this rank limit before the shuffle, so a heavily duplicated row does not cause skew.
        row_number = F.row_number().over(
            Window.partitionBy("doc").orderBy(
                F.to_json(F.col("row").dropFields("text"))
            )
        )
        ranked = keyed.join(repeated_keys, "doc", "left_semi").withColumn(
            "copy_no", row_number
        )
        deduplicated = deduplicated.union(ranked.filter("copy_no = 1").drop("copy_no"))
    return deduplicated.select("row.*")


def compute_prefix_signatures(
    shared: np.ndarray, levels: np.ndarray, size: int, min_percent: int
) -> dict[int, int]:
    """Map each signature of a set of ``size`` tokens to its *reach*, starting with the anchor.

    The reach is the maximum size of a matching set: the later in the prefix two sets first overlap, the more tokens
    are missing and the smaller the match must be. Two similar sets always share a signature for which each is within
    the other's reach. Tokens not in ``shared`` sort first and consume slack without being indexed.
    """
    order = np.lexsort((shared, levels))
    tokens = list(zip(shared[order].tolist(), levels[order].tolist()))
    remaining_slack = _max_missing_tokens(size, min_percent) - (size - len(tokens))
    # Both sets in a pair must use the token classes of the larger set.
    n_subclasses, max_subclasses = (
        _n_subclasses(_max_missing_tokens(n, min_percent))
        for n in (size, 100 * size // min_percent)
    )
    reaches = {}
    while n_subclasses <= max_subclasses:
        for signature, n_missing in _extended_prefix_signatures(
            tokens, remaining_slack, n_subclasses
        ):
            reach = (100 + min_percent) * (
                len(tokens) - n_missing
            ) // min_percent - size
            reaches[signature] = max(reach, reaches.get(signature, 0))
        n_subclasses *= 2
    return reaches


def _max_missing_tokens(size: int, min_percent: int) -> int:
    return size * (100 - min_percent) // 100


def _n_subclasses(slack: int) -> int:
    """Return the number of hash buckets per class, so each has few prefix tokens and combinations at any length."""
    return 1 << max(0, slack.bit_length() - 2)


def _extended_prefix_signatures(
    tokens: list[tuple[int, int]], slack: int, n_subclasses: int
) -> list[tuple[int, int]]:
    """Return each signature with the number of tokens that must be missing if no earlier signature is shared."""
    classes = defaultdict(list)
    signatures = []
    anchor_index = 0
    anchor_level = 0
    n_tolerated = -1
    for token, level in tokens:
        k = 1 + (level >= _PAIR_LEVEL) + (level >= _TRIPLE_LEVEL)
        class_tokens = classes[k, token % n_subclasses]
        if len(class_tokens) >= k - 1:
            n_tolerated += 1
            if level > anchor_level:
                anchor_index = len(signatures)
                anchor_level = level
            signatures += [
                (sum(combo, token) % 2**63, n_tolerated)
                for combo in combinations(class_tokens, k - 1)
            ]
            if n_tolerated == slack:
                return [signatures[anchor_index], *signatures]
        class_tokens.append(token)
    # Too few tokens to combine. A match with enough tokens shares a combination; any other shares a single token.
    single_signatures = [
        (token % 2**63, n_missing)
        for n_missing, (token, _) in enumerate(tokens[: slack + 1])
    ]
    return [*reversed(single_signatures), *signatures]


def _find_duplicate_docs(grouped: DataFrame) -> DataFrame:
    """Return each ``doc`` to drop (``goes``) as not the first in its group, and each retained one with several rows."""
    doc_counts = grouped.groupBy("doc").agg(
        F.max("group").alias("group"), F.count("*").alias("n_rows")
    )
    first_docs = (
        grouped.dropna(subset="group").groupBy("group").agg(F.min("doc").alias("first"))
    )
    flagged = null_safe_join(doc_counts, first_docs, ["group"], "left").withColumn(
        "goes", F.expr("(doc != first) IS TRUE")
    )
    return flagged.filter("goes OR n_rows > 1").select("doc", "goes")


def _group_documents(
    docs: DataFrame,
    n_words: int,
    min_percent: int,
    sets_per_tile: int,
    bytes_per_block: int,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc``, ``n_shingles`` and connected component as ``group`` (null for an empty set)."""
    signed, members = _build_index(
        docs, n_words, min_percent, bytes_per_block, versions
    )
    verified_edges = verify(
        _find_candidate_tiles(
            members, sets_per_tile, wanted="one != other OR NOT one.settled"
        ),
        lambda one, other, _: _compute_tile_edges(one, other, min_percent),
        lambda one, other: _compute_pair_edges(one, other, min_percent).drop_columns(
            "similarity"
        ),
        "one STRING, other STRING",
    )
    leader_edges = members.filter("family.settled AND set_key != leader").select(
        "set_key", "leader"
    )
    edges = leader_edges.union(verified_edges)
    primary_docs = signed.filter("NOT is_version")
    if versions is not None:
        non_empty = signed.filter("n_shingles > 0")
        version_sets = non_empty.filter("is_version").selectExpr(
            "doc", "set_key AS version"
        )
        primary_sets = (
            non_empty.filter("NOT is_version").select("doc", "set_key").distinct()
        )
        edges = edges.union(primary_sets.join(version_sets, "doc").drop("doc"))
    components = stage(connected_components(stage(edges))).toDF("set_key", "component")
    return primary_docs.join(components, "set_key", "left").selectExpr(
        "doc",
        "n_shingles",
        "IF(n_shingles > 0, coalesce(component, set_key), NULL) AS `group`",
    )


def _build_index(
    docs: DataFrame,
    n_words: int,
    min_percent: int,
    bytes_per_block: int,
    versions: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return each text's shingle set and signatures, and the distinct candidate sets with their families."""
    if n_words < 1 or not 1 <= min_percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be from 1 to 100 percent"
        )

    def add_signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes = batch["n_shingles"].to_numpy()
        is_candidate = (sizes > 0) & (
            100 * list_lengths(batch["shared"]).astype(np.int64) >= min_percent * sizes
        )
        signatures = [None] * len(batch)
        reaches = [None] * len(batch)
        for row in np.flatnonzero(is_candidate):
            shared, levels = (
                batch[name][row].values.to_numpy() for name in ("shared", "levels")
            )
            reach_map = compute_prefix_signatures(
                shared, levels, int(sizes[row]), min_percent
            )
            signatures[row], reaches[row] = np.fromiter(
                reach_map, np.int64
            ), np.fromiter(reach_map.values(), np.int64)
        return (
            batch.select(["doc", "set_key", "n_shingles"])
            .append_column(
                "shared",
                batch["shared"].take(
                    pa.array(np.arange(len(batch)), mask=~is_candidate)
                ),
            )
            .append_column("signatures", pa.array(signatures, pa.list_(pa.int64())))
            .append_column("reaches", pa.array(reaches, pa.list_(pa.int64())))
        )

    texts = docs.select(
        document_key().withField("is_version", F.lit(False)).alias("doc"), "text"
    )
    if versions is not None:
        texts = texts.union(
            versions.select(F.col("doc").withField("is_version", F.lit(True)), "text")
        )
    doc_type = texts.schema["doc"].dataType.simpleString()
    array_fields = (
        "shared ARRAY<BIGINT>, signatures ARRAY<BIGINT>, reaches ARRAY<BIGINT>"
    )
    schema = f"doc {doc_type}, set_key STRING, n_shingles BIGINT, {array_fields}"
    signed = compute_shingles(
        texts, n_words, BatchFinalizer(add_signatures, schema), bytes_per_block
    )
    signed = stage(
        signed.select("*", "doc.is_version").withColumn(
            "doc", F.col("doc").dropFields("is_version")
        )
    )
    return signed, _assign_families(signed.dropna(subset="signatures"), min_percent)


def _is_similar(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, min_percent: int
) -> Column | np.ndarray:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return 100 * overlap >= min_percent * (size_sum - overlap)


def _assign_families(signed: DataFrame, min_percent: int) -> DataFrame:
    """Compare each distinct set with its anchor's ``leader``, the set with the fewest unshared tokens.

    Leaders are selected by key, and only the sets that need a comparison are shuffled a second time.
    """
    anchored = signed.withColumn("anchor", F.col("signatures")[0])
    leader_key = F.expr(
        "min_by(set_key, struct(n_shingles - size(shared), set_key)) AS set_key"
    )
    leaders = anchored.groupBy("anchor").agg(
        F.expr("min(set_key) != max(set_key) AS is_followed"), leader_key
    )
    # Spark also applies a rank limit before the shuffle, so a large group of duplicates does not cause skew.
    row_number = F.row_number().over(Window.partitionBy("set_key").orderBy("doc"))
    columns = ["set_key", "n_shingles", "shared", "signatures", "reaches"]
    distinct_sets = (
        anchored.withColumn("copy_no", row_number)
        .filter("copy_no = 1")
        .select(*columns, "anchor")
    )
    distinct_sets = stage(distinct_sets.join(leaders.drop("anchor"), "set_key", "left"))

    def to_members(
        sets: DataFrame, leader_col: str, matches_leader: Column
    ) -> DataFrame:
        family = F.struct("anchor", matches_leader.alias("settled")).alias("family")
        return sets.select(*columns, family, F.col(leader_col).alias("leader"))

    leader_sets = distinct_sets.filter("is_followed").select(
        "anchor", F.struct(*columns[:3]).alias("leader")
    )
    with_leader = null_safe_join(
        distinct_sets.filter("is_followed IS NULL"), leader_sets, ["anchor"]
    )
    overlap = F.size(F.array_intersect("shared", "leader.shared")).cast("long")
    matches_leader = _is_similar(
        overlap, F.col("n_shingles") + F.col("leader.n_shingles"), min_percent
    )
    followers = stage(to_members(with_leader, "leader.set_key", matches_leader))
    return followers.union(
        to_members(
            distinct_sets.filter("is_followed IS NOT NULL"), "set_key", F.lit(True)
        )
    )


def _find_candidate_tiles(
    members: DataFrame, sets_per_tile: int, wanted: str = "true"
) -> DataFrame:
    """Build tile pairs for families that share a signature and pass the size filter and the ``wanted`` predicate."""
    explode_signatures = "inline(arrays_zip(signatures, reaches)) AS (signature, reach)"
    index = members.selectExpr(explode_signatures, "set_key", "family", "n_shingles")
    size_bounds = F.min("n_shingles").alias("smallest"), F.max("reach").alias(
        "furthest"
    )
    signature_stats = (
        index.groupBy("signature")
        .agg(*size_bounds, F.count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    # Prune the many texts that share a template but have too much unique content to match each other.
    pruned_index = null_safe_join(index, signature_stats, ["signature"]).filter(
        "smallest <= reach AND n_shingles <= furthest"
    )
    pruned_index = stage(pruned_index.select(index.columns))

    postings = pruned_index.groupBy("signature", "family").agg(*size_bounds)
    pair_filter = (
        "a.family <= b.family AND b.smallest <= a.furthest AND a.smallest <= b.furthest"
    )
    pairs = join_in_blocks(postings, postings, "signature", FAMILIES_PER_BLOCK).filter(
        pair_filter
    )
    candidates = stage(
        pairs.selectExpr("a.family AS one", "b.family AS other")
        .filter(wanted)
        .distinct()
    )

    candidate_sets = members.join(pruned_index.select("set_key").distinct(), "set_key")
    tiles_needed = F.greatest(
        F.count("*") / sets_per_tile, F.sum("n_shingles") / TOKENS_PER_TILE
    )
    return build_tile_pairs(
        candidate_sets,
        candidates,
        F.struct("set_key", "n_shingles", "shared"),
        tiles_needed,
    )


def _compute_similarities(
    one: pa.StructArray, other: pa.StructArray, min_percent: int
) -> np.ndarray:
    """Return the pairwise Jaccard similarity matrix of two tiles, with 0 for pairs below the threshold."""
    size_sum = np.add.outer(
        one.field("n_shingles").to_numpy(), other.field("n_shingles").to_numpy()
    )
    overlap = _intersection_sizes(one.field("shared"), other.field("shared"))
    return _is_similar(overlap, size_sum, min_percent) * overlap / (size_sum - overlap)


def _compute_tile_edges(
    one: pa.StructArray, other: pa.StructArray, min_percent: int
) -> pa.RecordBatch:
    """Return a spanning forest of the matches between two tiles."""
    keys = pa.concat_arrays([one.field("set_key"), other.field("set_key")])
    roots = find_component_roots(
        _compute_similarities(one, other, min_percent) > 0, len(one)
    )
    non_roots = np.flatnonzero(roots != np.arange(len(keys)))
    return pa.record_batch(
        {"one": keys.take(non_roots), "other": keys.take(roots[non_roots])}
    )


def _compute_pair_edges(
    one: pa.StructArray, other: pa.StructArray, min_percent: int
) -> pa.RecordBatch:
    """Compare two arrays of sets element-wise and return the matching pairs with their similarity."""
    shared = (
        sets.field("shared").to_numpy(zero_copy_only=False) for sets in (one, other)
    )
    overlap = np.array(
        [len(np.intersect1d(*tokens, assume_unique=True)) for tokens in zip(*shared)]
    )
    size_sum = one.field("n_shingles").to_numpy() + other.field("n_shingles").to_numpy()
    pairs = {
        "one": one.field("set_key"),
        "other": other.field("set_key"),
        "similarity": overlap / (size_sum - overlap),
    }
    return pa.record_batch(pairs).filter(_is_similar(overlap, size_sum, min_percent))


def _intersection_sizes(one: pa.ListArray, other: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices, one chunk of tokens at a time."""
    tokens = [sets.flatten().to_numpy() for sets in (one, other)]
    set_ids = lengths_to_segment_ids(
        np.concatenate([list_lengths(one), list_lengths(other)])
    )
    vocabulary, token_ids = np.unique(np.concatenate(tokens), return_inverse=True)
    side_has_token = np.zeros((2, len(vocabulary)), bool)
    side_has_token[(set_ids >= len(one)).astype(np.intp), token_ids] = True
    in_both = side_has_token.all(axis=0)
    set_ids = set_ids[in_both[token_ids]]
    token_ids = (np.cumsum(in_both) - 1)[token_ids[in_both[token_ids]]]

    sizes = np.zeros((len(one), len(other)), np.int64)
    n_tokens = np.count_nonzero(in_both)
    for start in range(0, n_tokens, _TOKENS_PER_PRODUCT):
        incidence = np.zeros(
            (len(one) + len(other), min(_TOKENS_PER_PRODUCT, n_tokens - start)),
            np.float32,
        )
        in_chunk = (token_ids >= start) & (token_ids < start + _TOKENS_PER_PRODUCT)
        incidence[set_ids[in_chunk], token_ids[in_chunk] - start] = 1
        sizes += (incidence[: len(one)] @ incidence[len(one) :].T).astype(np.int64)
    return sizes
