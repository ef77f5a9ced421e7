"""Spatial joins by distance. Points are rows with the x, y and z columns from ``geo.to_cartesian``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rooftally.functions import geo
from rooftally.functions.sql import comma_separated, with_columns
from rooftally.operators.joins import join_in_blocks, null_safe_join


def as_points(df: DataFrame) -> DataFrame:
    """Replace latitude and longitude with Cartesian x, y and z, dropping rows without coordinates."""
    return with_columns(df.filter("latitude IS NOT NULL"), **geo.to_cartesian()).drop(
        "latitude", "longitude"
    )


def pairs_within(
    points: DataFrame,
    others: DataFrame,
    radius_m: int | str,
    keys: Sequence[str] = (),
    cell_radii: float = 4,
    per_block: int | None = None,
) -> DataFrame:
    """Join each point to every row of ``others`` that has the same ``keys`` and is at most ``radius_m`` away.

    Columns from ``others`` are prefixed with ``other_``. Join keys must not be null. ``radius_m`` is a number
    or the name of a key column.

    Implemented as an equi-join on grid cells ``cell_radii`` radii wide: each row of ``others`` maps to one
    cell, and each point is replicated to the cells its search radius overlaps. Wider cells mean less
    replication but more candidate pairs. If ``per_block`` is set, cells with more ``others`` than that are
    split into blocks and spread across tasks.
    """
    max_chord = geo.chord_limit(radius_m)
    cell_size = f"({cell_radii} * {max_chord})"
    exploded_points = _explode_nearby_cells(points, max_chord, cell_size, keys)
    indexed_others = others.selectExpr(
        *(f"{column} AS other_{column}" for column in others.columns),
        f"{_cell_id(cell_size, keys)} AS _cell",
    )
    # Force a sort-merge join: Spark estimates the exploded points' size from their files and would broadcast them.
    if per_block:
        candidates = join_in_blocks(
            indexed_others, exploded_points, "_cell", per_block, "merge"
        )
    else:
        candidates = exploded_points.join(indexed_others.hint("merge"), "_cell")
    matches = candidates.filter(f"{geo.squared_chord()} < {max_chord} * {max_chord}")
    return matches.select(*points.columns, *indexed_others.drop("_cell").columns)


def filter_to_nearby_cells(
    points: DataFrame, others: DataFrame, radius_m: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Prefilter ``points`` to those near a row of ``others`` with the same ``keys``.

    Keeps every point within ``radius_m``, plus some false positives up to a few radii away. Only grid cells
    are compared, so dense locations do not cause a join explosion.
    """
    max_chord = geo.chord_limit(radius_m)
    cell_size = f"(2 * {max_chord})"
    nearby_cells = (
        _explode_nearby_cells(
            others.select(*keys, *geo.AXES), max_chord, cell_size, keys
        )
        .select("_cell")
        .distinct()
    )
    return null_safe_join(
        with_columns(points, _cell=_cell_id(cell_size, keys)),
        nearby_cells,
        ["_cell"],
        "left_semi",
    ).drop("_cell")


def _cell_id(cell_size: str, keys: Sequence[str]) -> str:
    return f"xxhash64({comma_separated([*keys, *(f'floor({axis} / {cell_size})' for axis in geo.AXES)])})"


def _explode_nearby_cells(
    points: DataFrame, max_chord: str, cell_size: str, keys: Sequence[str]
) -> DataFrame:
    """Explode each point into one row per ``_cell`` within ``max_chord`` along each axis."""
    exploded = points
    for axis in geo.AXES:
        cell_indices = f"sequence(floor(({axis} - {max_chord}) / {cell_size}), floor(({axis} + {max_chord}) / {cell_size}))"
        exploded = exploded.selectExpr("*", f"explode({cell_indices}) AS _{axis}")
    return exploded.selectExpr(
        *points.columns,
        f"xxhash64({comma_separated([*keys, '_x', '_y', '_z'])}) AS _cell",
    )
