"""Geospatial distance expressions.

Positions are converted to Earth-centred Cartesian coordinates in metres. Chord lengths rank pairs the same way as
great-circle distances, need no per-pair trigonometry, and have no special cases at the poles or the antimeridian.
"""

from rooftally.functions.sql import comma_separated

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")

_DIAMETER_M = 2 * EARTH_RADIUS_M


def to_cartesian(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, str]:
    """Convert latitude and longitude in degrees to x, y and z column expressions."""
    xy_radius = f"{EARTH_RADIUS_M} * cos(radians({latitude}))"
    return {
        "x": f"{xy_radius} * cos(radians({longitude}))",
        "y": f"{xy_radius} * sin(radians({longitude}))",
        "z": f"{EARTH_RADIUS_M} * sin(radians({latitude}))",
    }


def squared_chord() -> str:
    """Return the squared Euclidean distance from (x, y, z) to (other_x, other_y, other_z)."""
    return " + ".join(
        f"({axis} - other_{axis}) * ({axis} - other_{axis})" for axis in AXES
    )


def chord_limit(radius_m: int | str) -> str:
    """Return the chord length below which the great-circle distance, rounded to metres, is at most ``radius_m``."""
    return f"({_DIAMETER_M} * sin(({radius_m} + 0.5D) / {_DIAMETER_M}))"


def distance_m() -> str:
    """Return the great-circle distance from (x, y, z) to (other_x, other_y, other_z), to the nearest metre."""
    return f"CAST(floor({_DIAMETER_M} * asin(sqrt({squared_chord()}) / {_DIAMETER_M}) + 0.5D) AS INT)"


def fine_grid_cell(radius_m: int | str) -> str:
    """Return the grid cell of (x, y, z), sized so that any two points in a cell are within ``radius_m``."""
    cell_size = f"({radius_m} / sqrt(3))"
    return f"struct({comma_separated(f'floor({axis} / {cell_size}) AS {axis}' for axis in AXES)})"
