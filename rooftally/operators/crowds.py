"""Link nearby points when spatial skew makes pairwise comparison too expensive.

Portals geocode listings without an exact address to their district's centre, so many points can share a location.
A *dense group* (the ``crowd`` column) is a heavily populated grid cell small enough that all its members are near
each other. It is treated as one node, and its members are only compared when cheaper checks cannot determine
whether two groups are linked. Points must have a ``row_id``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructField

from rooftally.functions import geo
from rooftally.functions.sql import (
    comma_separated,
    aliased_columns,
    named_struct,
    with_columns,
)
from rooftally.operators.components import with_component
from rooftally.operators.joins import null_safe_join
from rooftally.operators.pick import first_per_key
from rooftally.operators.proximity import pairs_within
from rooftally.sources.scratch import checkpoint, stage

DENSE_GROUP_SIZE = 100

# Members sampled per dense group for the initial link search. ``_find_missed_links`` recovers any links they miss.
SAMPLES_PER_DENSE_GROUP = 8
# Two parts of dense groups are compared pairwise once that takes at most ``MAX_DIRECT_COMPARISONS`` comparisons.
# Until then, each is split into ``BOX_SLICES`` slices along every axis.
MAX_DIRECT_COMPARISONS = 10_000
BOX_SLICES = 4


@dataclass(frozen=True)
class LinkRule:
    """The criteria for linking two points.

    Attributes:
        radius_m: the maximum distance in metres.
        pairs: finds all linked pairs between two sets of points, with the output schema of ``pairs_within``.
        keys: columns that must be equal.
        compared: additional columns that the rule compares.
        may_link: a SQL predicate on two ranges of those columns, ``box`` and ``other_box``, each a struct
            of ``low`` and ``high`` values. It must be true if any two values in them are linked, and be exact
            for single-value ranges.
    """

    radius_m: int
    pairs: Callable[[DataFrame, DataFrame], DataFrame]
    keys: Sequence[str] = ()
    compared: Sequence[str] = ()
    may_link: str = "true"


def has_spatial_skew(
    points: DataFrame,
    keys: Sequence[str],
    radius_m: int,
    dense_group_size: int = DENSE_GROUP_SIZE,
) -> bool:
    """Return whether skew handling is worthwhile: one dense group is huge, or the groups add many pairs per point."""
    # Only the counts are needed, so shuffle a hash instead of the keys and the cell.
    cell_hash = f"xxhash64({comma_separated([*keys, geo.fine_grid_cell(radius_m)])})"
    cell_counts = points.groupBy(*aliased_columns(cell=cell_hash)).agg(
        *aliased_columns(n="double(count(*))")
    )
    n_dense_pairs = f"sum(n * n) FILTER (WHERE n >= {dense_group_size})"
    is_skewed = f"max(n) >= {10 * dense_group_size} OR {n_dense_pairs} >= {dense_group_size / 5} * sum(n)"
    return bool(cell_counts.selectExpr(is_skewed).first()[0])


def mark_dense_groups(
    points: DataFrame,
    keys: Sequence[str],
    radius_m: int,
    dense_group_size: int = DENSE_GROUP_SIZE,
    having: str = "true",
) -> DataFrame:
    """Add ``crowd``: the smallest ``row_id`` in each point's dense group, or null if it is not in one.

    A group needs at least ``dense_group_size`` members with equal ``keys`` and a true aggregate predicate ``having``.
    """
    with_cells = with_columns(points, _cell=geo.fine_grid_cell(radius_m))
    group_id = f"IF(count(*) >= {dense_group_size} AND {having}, min(row_id), NULL)"
    dense_groups = (
        with_cells.groupBy(*keys, "_cell")
        .agg(*aliased_columns(crowd=group_id))
        .filter("crowd IS NOT NULL")
    )
    return checkpoint(
        null_safe_join(with_cells, dense_groups, [*keys, "_cell"], "left").drop("_cell")
    )


def find_spanning_links(marked_points: DataFrame, rule: LinkRule) -> DataFrame:
    """Return a sparse set of row ID pairs with the same connected components as the full set of linked pairs.

    The members of each dense group must be connected to each other under ``rule``.
    """
    members = marked_points.filter("crowd IS NOT NULL")
    bucketed = with_columns(
        members, _team=f"pmod(xxhash64(row_id), {SAMPLES_PER_DENSE_GROUP})"
    )
    samples = first_per_key(bucketed, ("crowd", "_team"), ["row_id"]).drop("_team")
    known_links = checkpoint(
        rule.pairs(
            marked_points.filter("crowd IS NULL").unionByName(samples), marked_points
        )
        .selectExpr(
            "coalesce(crowd, row_id) AS one",
            "coalesce(other_crowd, other_row_id) AS other",
        )
        .filter("one != other")
        .distinct()
    )
    membership_links = members.filter("crowd != row_id").select("crowd", "row_id")
    return known_links.union(_find_missed_links(members, known_links, rule)).union(
        membership_links
    )


def _find_missed_links(
    members: DataFrame, known_links: DataFrame, rule: LinkRule
) -> DataFrame:
    """Find links between dense groups that ``known_links`` leaves unconnected.

    Groups whose bounding boxes allow a link are repeatedly split into smaller *parts*. A pair of parts is resolved when
    their boxes rule out a link, their sample points are linked, or they are small enough to compare pairwise.
    """
    pairs = _find_candidate_group_pairs(members, known_links, rule)
    links = pairs.select("crowd", "other_crowd").limit(0)
    points = members.selectExpr(
        "string(crowd) AS part",
        f"struct({comma_separated([*geo.AXES, *rule.compared])}) AS point",
    )
    while not pairs.isEmpty():
        unresolved_parts = pairs.selectExpr("explode(array(part, other_part)) AS part")
        points = stage(
            _split_parts(
                null_safe_join(
                    points, unresolved_parts, ["part"], "left_semi"
                ).distinct(),
                rule,
            )
        )
        aggregates = aliased_columns(
            box=_bounding_box(rule, "point."), n_points="count(*)", point="min(point)"
        )
        parts = stage(points.groupBy("whole", "part").agg(*aggregates))

        parent_pairs = pairs.selectExpr(
            "crowd", "other_crowd", "part AS whole", "other_part AS other_whole"
        )
        child_pairs = (
            parent_pairs.join(parts, "whole")
            .join(_with_other_prefix(parts), "other_whole")
            .filter(_boxes_may_link(rule))
        )
        child_pairs = stage(
            with_columns(
                child_pairs,
                is_small=f"double(n_points) * other_n_points <= {MAX_DIRECT_COMPARISONS}",
            )
        )
        small_pairs = child_pairs.filter("is_small").select(pairs.columns)
        point_pairs = small_pairs.join(points, "part").join(
            _with_other_prefix(points), "other_part"
        )
        links = stage(
            links.union(_find_linked_groups(child_pairs, rule))
            .union(_find_linked_groups(point_pairs, rule))
            .distinct()
        )
        pairs = (
            child_pairs.filter("NOT is_small")
            .select(pairs.columns)
            .join(links, ["crowd", "other_crowd"], "left_anti")
        )
    return links


def _find_candidate_group_pairs(
    members: DataFrame, known_links: DataFrame, rule: LinkRule
) -> DataFrame:
    """Find pairs of unconnected dense groups whose bounding boxes allow a link, each group as a single ``part``."""
    group_boxes = members.groupBy("crowd", *rule.keys).agg(
        *aliased_columns(box=_bounding_box(rule))
    )
    corners = with_columns(
        group_boxes, **{axis: f"box.low.{axis}" for axis in geo.AXES}
    )
    corners = checkpoint(with_component(corners, "crowd", known_links, "cluster"))
    # Each member is within one radius of its box's corner.
    nearby_pairs = pairs_within(corners, corners, 3 * rule.radius_m + 1, rule.keys)
    candidates = nearby_pairs.filter(
        f"cluster < other_cluster AND {_boxes_may_link(rule)}"
    )
    part_cols = aliased_columns(part="string(crowd)", other_part="string(other_crowd)")
    return stage(candidates.select("crowd", "other_crowd", *part_cols))


def _split_parts(points: DataFrame, rule: LinkRule) -> DataFrame:
    """Subdivide each part's bounding box. Each point gets its new ``part``, and the parent part as ``whole``."""

    def slice_index_expr(field: StructField) -> str:
        value, low, high = (
            f"{struct_col}.{field.name}"
            for struct_col in ("point", "box.low", "box.high")
        )
        if not isinstance(field.dataType, NumericType):
            return f"int({value} > {low})"
        return f"least(floor({BOX_SLICES} * try_divide({value} - {low}, {high} - {low})), {BOX_SLICES - 1})"

    with_boxes = null_safe_join(
        points,
        points.groupBy("part").agg(*aliased_columns(box=_bounding_box(rule, "point."))),
        ["part"],
    )
    slice_indices = comma_separated(
        map(slice_index_expr, points.schema["point"].dataType)
    )
    return with_boxes.selectExpr(
        "part AS whole", f"concat(part, '/', {slice_indices}) AS part", "point"
    )


def _bounding_box(rule: LinkRule, prefix: str = "") -> str:
    """Build the aggregate expression for the bounding box of a group of points."""
    columns = (*geo.AXES, *rule.compared)
    low, high = (
        named_struct(**{column: f"{agg_func}({prefix}{column})" for column in columns})
        for agg_func in ("min", "max")
    )
    return named_struct(low=low, high=high)


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{column}" for column in df.columns))


def _find_linked_groups(pairs: DataFrame, rule: LinkRule) -> DataFrame:
    """Return ``crowd`` and ``other_crowd`` for the rows where ``point`` is linked to ``other_point``."""
    boxes = {
        f"{prefix}box": named_struct(low=f"{prefix}point", high=f"{prefix}point")
        for prefix in ("", "other_")
    }
    return (
        with_columns(pairs, **boxes)
        .filter(_boxes_may_link(rule))
        .select("crowd", "other_crowd")
    )


def _boxes_may_link(rule: LinkRule) -> str:
    """Build a SQL predicate for whether a point in ``box`` could be linked to one in ``other_box``."""
    squared_distance = " + ".join(
        f"pow(greatest(0, box.low.{axis} - other_box.high.{axis}, other_box.low.{axis} - box.high.{axis}), 2)"
        for axis in geo.AXES
    )
    return f"{squared_distance} < pow({geo.chord_limit(rule.radius_m)}, 2) AND {rule.may_link}"
