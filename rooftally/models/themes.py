"""Discover selling themes in listing descriptions from term co-occurrence.

A description covers many selling points, but a clause usually covers one. Two terms are *associated* if each often
occurs in the other's clauses, and a theme is a connected component of associated terms. Filler words and place names
co-occur too broadly to be associated with any term, so they need no custom stop list. The vocabulary is not capped,
and the number of themes is determined by the data.

The method is evaluated by *coherence*: whether the terms of themes discovered in 80% of the descriptions also
co-occur in the held-out 20%.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.html import decode_entities
from rooftally.functions.sql import (
    case_when,
    comma_separated,
    literal,
    literals,
    aliased_columns,
    with_columns,
)
from rooftally.history.current import get_harmonised_listings
from rooftally.market.prices import PEER_KEY, compare_to_peers
from rooftally.operators.components import connected_components
from rooftally.operators.joins import join_in_blocks, null_safe_join
from rooftally.operators.quantiles import Quantile, group_quantiles
from rooftally.sources.scratch import resolve_output_folder, stage
from rooftally.sources.sinks import write_report, write_table
from rooftally.sources.tables import read_archive

# Minimum co-occurrence of associated terms, as a clause count and as a fraction of each term's clauses.
MIN_SHARED_CLAUSES = 10
MIN_SHARED_FRACTION = 0.25
TERMS_PER_NAME = 5
N_FOLDS = 5
# A single term can be ambiguous, so a description must contain this many of a theme's terms to match it.
MIN_TERMS_USED = 2

_TERMS_PER_BLOCK = 200
_CLAUSE_END_PATTERN = literal(r"[.,!?;](?:\s|$)")
_TERM_PATTERN = literal(r"\p{L}{3,}")
_PLAIN_TEXT = f"lower({decode_entities('text')})"
_GROUP_KEY = ("district", "deal", "price_level")
# Log prices are summed as fixed-point integers at this scale, so that sums do not depend on row order.
_LOG_SCALE = 10_000


def discover_themes(descriptions: DataFrame) -> DataFrame:
    """Return ``term`` and ``theme`` rows for the ``text`` column. Themes are named after their most frequent terms."""
    return _discover_themes_with_counts(descriptions).select("term", "theme")


def _discover_themes_with_counts(descriptions: DataFrame) -> DataFrame:
    pairs = stage(find_associated_terms(descriptions))
    terms = pairs.selectExpr(
        "stack(2, term, n_clauses, other, n_other) AS (term, n_clauses)"
    ).distinct()
    components = connected_components(pairs.select("term", "other")).toDF(
        "term", "component"
    )
    members = stage(components.join(terms, "term"))
    ranked = with_columns(
        members,
        rank="row_number() OVER (PARTITION BY component ORDER BY n_clauses DESC, term)",
    )
    name_expr = "array_join(sort_array(collect_list(struct(rank, term))).term, ', ')"
    theme_names = (
        ranked.filter(f"rank <= {TERMS_PER_NAME}")
        .groupBy("component")
        .agg(*aliased_columns(theme=name_expr))
    )
    return null_safe_join(members, theme_names, ["component"]).select(
        "theme", "term", "n_clauses"
    )


def find_associated_terms(
    descriptions: DataFrame, terms_per_block: int = _TERMS_PER_BLOCK
) -> DataFrame:
    """Return associated pairs of ``term`` and a rarer ``other``, with their own and ``n_shared`` clause counts.

    Counts are exact regardless of the distance between terms in a clause. Candidates are pruned before the join: a
    term must meet the minimum support and is only paired with terms of similar frequency. The pairs of a very long
    clause are distributed across tasks.
    """
    # Agents reuse boilerplate, so deduplicate and count clauses before tokenising them.
    clauses = descriptions.selectExpr(
        f"explode(split({_PLAIN_TEXT}, {_CLAUSE_END_PATTERN})) AS clause"
    )
    clause_counts = with_columns(
        clauses.groupBy("clause").count(), clause_no="monotonically_increasing_id()"
    )
    occurrences = clause_counts.selectExpr(
        "clause_no", "count", f"explode({_extract_terms('clause')}) AS term"
    )
    occurrences = stage(
        occurrences.filter(
            f"term NOT IN ({literals(StopWordsRemover.loadDefaultStopWords('english'))})"
        )
    )
    frequent_terms = (
        occurrences.groupBy("term")
        .agg(*aliased_columns(n_clauses="sum(count)"))
        .filter(f"n_clauses >= {MIN_SHARED_CLAUSES}")
    )
    # The more frequent term of an associated pair is in the same frequency band or the next one up.
    band_expr = f"floor(log({1.001 / MIN_SHARED_FRACTION}, n_clauses))"
    occurrences = stage(
        with_columns(
            null_safe_join(occurrences, frequent_terms, ["term"]), band=band_expr
        )
    )

    def with_join_key(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "struct(clause_no, band) AS place", "term", "n_clauses", "count"
        )

    replicated = with_columns(occurrences, band="explode(array(band, band + 1))")
    return (
        join_in_blocks(
            with_join_key(occurrences),
            with_join_key(replicated),
            "place",
            terms_per_block,
        )
        .filter(
            f"(b.n_clauses, b.term) < (a.n_clauses, a.term) AND b.n_clauses >= {MIN_SHARED_FRACTION} * a.n_clauses"
        )
        .groupBy(
            aliased_columns(
                term="a.term",
                other="b.term",
                n_clauses="a.n_clauses",
                n_other="b.n_clauses",
            )
        )
        .agg(*aliased_columns(n_shared="sum(a.count)"))
        .filter(
            f"n_shared >= greatest({MIN_SHARED_CLAUSES}, {MIN_SHARED_FRACTION} * n_clauses)"
        )
    )


def compute_theme_coherence(themes: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Compute each theme's ``coherence``: the mean normalised pointwise mutual information (NPMI) of its name's terms.

    The score is 1 if the terms always co-occur in ``text``, 0 if they are independent, and -1 if they never co-occur.
    Pairs in which neither term occurs are excluded, so a theme that never occurs has a null score.
    """
    documents = stage(
        descriptions.filter("text IS NOT NULL").selectExpr(
            f"{_extract_terms(_PLAIN_TEXT)} AS terms"
        )
    )
    theme_names = stage(
        themes.select("theme")
        .distinct()
        .selectExpr("theme", "split(theme, ', ') AS terms")
    )
    term_positions = theme_names.selectExpr(
        "theme", "posexplode(terms) AS (place, term)"
    )
    occurrences = documents.selectExpr(
        "monotonically_increasing_id() AS text_no", "terms"
    )
    occurrences = null_safe_join(
        occurrences.selectExpr("text_no", "explode(terms) AS term"),
        term_positions,
        ["term"],
    )
    # Encode the name terms in each description as a bitmask. Masks are few, and their counts give all probabilities.
    bitmasks = occurrences.groupBy("theme", "text_no").agg(
        *aliased_columns(subset="bit_or(shiftleft(1, place))")
    )
    bitmask_counts = theme_names.join(
        bitmasks.groupBy("theme", "subset").count(), "theme", "left"
    )
    pairs = bitmask_counts.selectExpr(
        "*", "explode(sequence(1, size(terms) - 1)) AS one"
    )
    pairs = pairs.selectExpr("*", "explode(sequence(0, one - 1)) AS other")

    def probability_expr(*positions: str) -> str:
        return f"sum(count * {' * '.join(f'getbit(subset, {position})' for position in positions)}) / {max(n_documents, 1)}"

    n_documents = documents.count()
    probabilities = aliased_columns(
        p_one=probability_expr("one"),
        p_other=probability_expr("other"),
        p_both=probability_expr("one", "other"),
    )
    npmi = case_when(
        [("p_one + p_other = 0", "NULL"), ("p_both = 0", "-1"), ("p_both = 1", "1")],
        otherwise="ln(p_one * p_other) / ln(p_both) - 1",
    )
    pair_probabilities = pairs.groupBy("theme", "one", "other").agg(*probabilities)
    return pair_probabilities.groupBy("theme").agg(
        *aliased_columns(coherence=f"avg({npmi})")
    )


def compute_held_out_coherence(descriptions: DataFrame) -> DataFrame:
    """Discover themes in 80% of the texts and score their coherence on the rest. Identical texts share a split."""
    is_held_out = f"bigint(conv(left(md5(text), 8), 16, 10)) % {N_FOLDS} = 0"
    return compute_theme_coherence(
        discover_themes(descriptions.filter(f"NOT {is_held_out}")),
        descriptions.filter(is_held_out),
    )


def compute_theme_shares(listings: DataFrame, themes: DataFrame) -> DataFrame:
    """Compute each theme's ``share`` of all theme mentions in ``text``, per district, deal and price level.

    A group that mentions no theme has one row, with a null theme.
    """
    terms = listings.selectExpr(
        *_GROUP_KEY, f"explode({_extract_terms(_PLAIN_TEXT)}) AS term"
    )
    mention_counts = (
        terms.join(themes, "term")
        .groupBy(*_GROUP_KEY, "theme")
        .agg(*aliased_columns(n_mentions="count(*)"))
    )
    return null_safe_join(
        listings.select(*_GROUP_KEY).distinct(), mention_counts, _GROUP_KEY, "left"
    ).selectExpr(
        *_GROUP_KEY,
        "theme",
        "coalesce(n_mentions, 0) AS n_mentions",
        f"coalesce(n_mentions / sum(n_mentions) OVER (PARTITION BY {comma_separated(_GROUP_KEY)}), 1) AS share",
    )


def compute_theme_premiums(listings: DataFrame, themes: DataFrame) -> DataFrame:
    """Compute, per deal and theme, the price premium of listings whose ``text`` matches the theme over the rest.

    Each amount is divided by its peer group's median, and outliers are excluded. ``premium`` is the relative increase
    in the geometric mean of those ratios with the theme, and ``z_score`` is the difference in standard errors. Either
    is null when undefined because of too few listings or zero variance.
    """
    inliers = compare_to_peers(listings.select("row_id", *PEER_KEY, "amount")).filter(
        "direction IS NULL"
    )
    log_ratio_expr = f"bigint(round({_LOG_SCALE} * ln(amount / group_median))) AS gap"
    log_ratios = stage(inliers.selectExpr("row_id", "deal", log_ratio_expr))
    terms = listings.selectExpr(
        "row_id", f"explode({_extract_terms(_PLAIN_TEXT)}) AS term"
    )
    theme_matches = (
        null_safe_join(terms, themes, ["term"])
        .groupBy("row_id", "theme")
        .count()
        .filter(f"count >= {MIN_TERMS_USED}")
    )

    def moment_aggregates(cohort: str) -> list[Column]:
        return aliased_columns(
            **{
                f"n_{cohort}": "count(*)",
                f"sum_{cohort}": "sum(gap)",
                f"squares_{cohort}": "sum(gap * gap)",
            }
        )

    def mean(cohort: str) -> str:
        return f"try_divide(sum_{cohort}, n_{cohort})"

    def variance_of_mean(cohort: str) -> str:
        return f"try_divide(greatest(try_divide(squares_{cohort}, n_{cohort}) - pow({mean(cohort)}, 2), 0), n_{cohort} - 1)"

    # Derive the "without" cohort by subtracting from the deal's totals, to avoid a cross join of listings and themes.
    theme_stats = (
        theme_matches.join(log_ratios, "row_id")
        .groupBy("deal", "theme")
        .agg(*moment_aggregates("with"))
    )
    cohort_stats = null_safe_join(
        theme_stats, log_ratios.groupBy("deal").agg(*moment_aggregates("all")), ["deal"]
    )
    cohort_stats = with_columns(
        cohort_stats,
        **{
            f"{stat}_without": f"{stat}_all - {stat}_with"
            for stat in ("n", "sum", "squares")
        },
    )
    mean_diff = f"({mean('with')} - {mean('without')})"
    return cohort_stats.selectExpr(
        "deal",
        "theme",
        "n_with",
        "n_without",
        f"round(expm1({mean_diff} / {_LOG_SCALE}), 6) AS premium",
        f"round(try_divide({mean_diff}, sqrt({variance_of_mean('with')} + {variance_of_mean('without')})), 3) AS z_score",
    )


def with_price_level(listings: DataFrame) -> DataFrame:
    """Add ``price_level``: the 'low', 'middle' or 'high' tertile of the deal's amounts, or 'unknown'."""
    bounds = {"_low": Quantile("amount", 1 / 3), "_high": Quantile("amount", 2 / 3)}
    tertile_cases = [
        ("amount <= _low", "'low'"),
        ("amount <= _high", "'middle'"),
        ("amount > _high", "'high'"),
    ]
    with_bounds = null_safe_join(
        listings, F.broadcast(group_quantiles(listings, ["deal"], bounds)), ["deal"]
    )
    return with_columns(
        with_bounds, price_level=case_when(tertile_cases, otherwise="'unknown'")
    ).drop(*bounds)


def _extract_terms(text_expr: str) -> str:
    return f"array_distinct(regexp_extract_all({text_expr}, {_TERM_PATTERN}, 0))"


def _read_listing_descriptions(
    spark: SparkSession, input_dir: str, *fields: str
) -> DataFrame:
    """Read each listing's ``row_id``, the given harmonised ``fields`` and its description as ``text``."""
    listings = get_harmonised_listings(
        read_archive(spark, input_dir), *fields, text="description"
    )
    return stage(listings.select("row_id", *fields, "text"))


def theme_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every term of every theme in the descriptions, with the number of clauses that contain it."""
    return _discover_themes_with_counts(_read_listing_descriptions(spark, input_dir))


def theme_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Discover themes in 80% of the descriptions and report each theme's coherence on the held-out 20%."""
    return compute_held_out_coherence(_read_listing_descriptions(spark, input_dir))


def theme_premiums(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each theme's asking price premium relative to peers, to distinguish premium themes from boilerplate."""
    listings = _read_listing_descriptions(spark, input_dir, *PEER_KEY, "amount")
    return compute_theme_premiums(listings, stage(discover_themes(listings)))


def description_themes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Discover the selling themes in descriptions and report their shares by district, deal and price level.

    ``n_mentions`` counts occurrences of a theme's terms, each once per description, and a group's shares sum to 1.
    Shares are written to ``theme_mix`` and each theme's terms to ``themes``; both use all descriptions. Held-out
    evaluation scores are written to ``held_out_coherence`` and summarised in ``report.json``.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/description_themes"
    listings = _read_listing_descriptions(
        spark, input_dir, "district", "deal", "amount"
    )
    themes = write_table(discover_themes(listings), folder, "themes")
    coherence_scores = write_table(
        compute_held_out_coherence(listings), folder, "held_out_coherence"
    )
    metrics = aliased_columns(
        n_trial_themes="count(*)",
        mean_coherence="avg(coherence)",
        lowest_coherence="min(coherence)",
    )
    write_report(spark, folder, coherence_scores.select(metrics).first().asDict())
    return write_table(
        compute_theme_shares(with_price_level(listings), themes), folder, "theme_mix"
    )
