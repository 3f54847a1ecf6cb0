"""Positions and distances on a spherical Earth.

Spatial searches use Cartesian coordinates to avoid special cases at the antimeridian and poles.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Column names for the Cartesian coordinates.
XYZ = ("x", "y", "z")

# Column names for the row and column indices of a latitude-longitude grid.
GRID_CELL = ["cell_y", "cell_x"]


def latitude() -> Column:
    """Return a flattened event's latitude as a double."""
    return F.col("geometry.latitude").cast("double")


def longitude() -> Column:
    """Return a flattened event's longitude as a double."""
    return F.col("geometry.longitude").cast("double")


def has_valid_coordinates(lat: Column, lon: Column) -> Column:
    """Return whether both coordinates are non-null and in range."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def has_valid_location() -> Column:
    """Return whether a flattened event has valid coordinates."""
    return has_valid_coordinates(latitude(), longitude())


def to_cartesian(
    lat: Column, lon: Column, radius: float = EARTH_RADIUS_KM
) -> list[Column]:
    """Convert a position to `x`, `y` and `z` columns: kilometres, or a unit vector for radius 1."""
    phi, lam = F.radians(lat), F.radians(lon)
    unit_vector = (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))
    return [
        (component * radius).alias(axis) for axis, component in zip(XYZ, unit_vector)
    ]


def to_lat_lon(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert a Cartesian vector to latitude and longitude in degrees."""
    return F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance between two positions using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return chord_to_arc_km(F.sqrt(haversine) * (2 * EARTH_RADIUS_KM))


def chord_to_arc_km(chord: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance."""
    sine = chord / (2 * EARTH_RADIUS_KM)
    return F.asin(F.when(sine > 1, 1.0).otherwise(sine)) * (2 * EARTH_RADIUS_KM)


def arc_to_chord_km(arc: Column | float) -> Column | float:
    """Convert a great-circle distance to a straight-line chord length."""
    sin = F.sin if isinstance(arc, Column) else math.sin
    return sin(arc / (2 * EARTH_RADIUS_KM)) * (2 * EARTH_RADIUS_KM)


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the grid indices `cell_y` and `cell_x` of an event with valid coordinates.

    The north pole is assigned to the top row, and longitude 180 wraps to -180.
    """
    row = F.least(
        F.floor(latitude() * cells_per_degree), F.lit(90 * cells_per_degree - 1)
    )
    column = wrap_grid_column(F.floor(longitude() * cells_per_degree), cells_per_degree)
    return [row.cast("int").alias("cell_y"), column.cast("int").alias("cell_x")]


def wrap_grid_column(column: Column, cells_per_degree: int) -> Column:
    """Wrap a grid column index back into range across the antimeridian."""
    half_width = 180 * cells_per_degree
    return F.pmod(column + half_width, F.lit(2 * half_width)) - half_width


def grid_neighbourhood(cells_per_degree: int) -> Column:
    """Generate `near_y` and `near_x` for the cell `cell_y`, `cell_x` and its eight neighbours.

    Grid rows beyond a pole are also generated, but never contain events.
    """
    offsets = (-1, 0, 1)
    rows = [(F.col("cell_y") + offset).alias("near_y") for offset in offsets]
    columns = [
        wrap_grid_column(F.col("cell_x") + offset, cells_per_degree).alias("near_x")
        for offset in offsets
    ]
    return F.inline(
        F.array(*[F.struct(row, column) for row in rows for column in columns])
    )
