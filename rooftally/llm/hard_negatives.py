"""Hard negative mining for contrastive training.

A useful negative scores almost as high against the anchor as a positive does. One that scores as high or higher is
more likely a mislabelled positive, so negatives are selected from a band below each positive's score. Both searches
are exact and scan the lists built by ``shared_lists``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.shared_lists import SCORE_LIMIT, SearchSizes, find_top_k_in_ranges
from rooftally.llm.vectors import QUANTISATION_SCALE, is_finite, quantise
from rooftally.sources.scratch import stage


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: int = QUANTISATION_SCALE,
    sizes: SearchSizes = SearchSizes(),
) -> DataFrame:
    """Build training triplets for each anchor from rows of ``vec_id``, ``embedding`` and ``label``.

    A row's score is its inner product with the anchor, after each component is multiplied by ``scale`` and rounded
    down. An anchor's positives are the top ``n_positives`` other rows with the same label. For each positive, the
    negatives are the top ``n_negatives`` rows with a different label that score within ``band``, an inclusive range
    in percent of the positive's score. Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``,
    ``positive_score`` and ``negative_score``. An anchor yields fewer rows, or none, if too few candidates qualify.

    Ties are broken by the smaller id. A row is excluded if its id, label or vector is null, or if a component is
    null, non-finite, or large enough to overflow a score. Vectors of different dimensions are never compared, and
    empty vectors score 0. Duplicate rows are treated separately, but a row with the anchor's id is never its positive
    or negative. Other columns are used only by ``is_anchor``. Empty input returns an empty result.
    """
    if n_positives < 1 or n_negatives < 1:
        raise ValueError("An anchor needs at least one positive and one negative")
    quantised = embeddings.filter(
        F.isnotnull("vec_id") & F.isnotnull("label") & is_finite("embedding")
    ).select(
        F.col("vec_id").cast("long"),
        "label",
        # The explode blocks pushdown of the filter below, which would quantise every vector a second time.
        F.explode(F.array(quantise("embedding", scale))).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    overflow_safe = quantised.filter(
        f"aggregate(vector, 0D, (total, x) -> total + double(x) * x) < {SCORE_LIMIT // 2}"
    )
    rows = stage(overflow_safe.withColumn("row_no", F.monotonically_increasing_id()))
    anchors = rows.filter("is_anchor")

    positive_queries = anchors.selectExpr(
        "*",
        f"array({1 - SCORE_LIMIT}) AS lowest",
        f"array({SCORE_LIMIT - 1}) AS highest",
    )
    positives = find_top_k_in_ranges(positive_queries, rows, True, n_positives, sizes)
    sorted_positives = F.sort_array(
        F.collect_list(F.struct("rank", "vec_id", "score"))
    ).alias("positives")
    anchors = stage(
        anchors.join(positives.groupBy("row_no").agg(sorted_positives), "row_no")
    )

    def compute_score_bounds(
        percent: int, rounding_fn: str, default_bound: int
    ) -> Column:
        exact_bound = f"{rounding_fn}(CAST(get(positives, n).score AS DECIMAL(20)) * {percent} / 100)"
        clamped_bound = f"IF(n < size(positives), least(greatest({exact_bound}, {-SCORE_LIMIT}), {SCORE_LIMIT}), {default_bound})"
        return F.expr(
            f"transform(sequence(0, {n_positives - 1}), n -> bigint({clamped_bound}))"
        )

    negative_queries = anchors.withColumns(
        {
            "lowest": compute_score_bounds(band[0], "ceil", 1),
            "highest": compute_score_bounds(band[1], "floor", 0),
        }
    )
    negatives = find_top_k_in_ranges(
        negative_queries.drop("positives"), rows, False, n_negatives, sizes
    )
    return negatives.join(
        anchors.selectExpr("row_no", "vec_id AS anchor_id", "positives"), "row_no"
    ).selectExpr(
        "anchor_id",
        "positives[int(range_no)].vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positives[int(range_no)].score AS positive_score",
        "score AS negative_score",
    )
