"""The ride area, its grid cells and cell centres as native column expressions.

The area is the box -74.05 <= lon <= -73.7, 40.5 <= lat <= 41.0.  Coordinates
arrive as 32-bit floats and are widened to double before every comparison, so
float -73.7 and -74.05 (which widen to values just outside) are outside.  NaN and
null are outside.  The grid has cells of 0.0014 x 0.00125 degrees numbered
``x + 250 * y`` from the north-west corner; latitude 40.5 lies in row 400.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Area bounds and grid steps (degrees).
WEST, EAST = -74.05, -73.7
SOUTH, NORTH = 40.5, 41.0
LON_STEP, LAT_STEP = 0.0014, 0.00125
GRID_WIDTH = 250


def _d(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def in_area(lon, lat) -> Column:
    """True when the point lies in the area; false for NaN, null gives false."""
    x, y = _d(lon), _d(lat)
    inside = (x >= WEST) & (x <= EAST) & (y >= SOUTH) & (y <= NORTH) & ~F.isnan(x) & ~F.isnan(y)
    return F.coalesce(inside, F.lit(False))


def cell_id(lon, lat) -> Column:
    """Grid cell of a point: x + 250*y, x = floor((74.05-|lon|)/0.0014), y = floor((41-lat)/0.00125)."""
    x = F.floor((F.lit(-WEST) - F.abs(_d(lon))) / F.lit(LON_STEP))
    y = F.floor((F.lit(NORTH) - _d(lat)) / F.lit(LAT_STEP))
    return (x + F.lit(GRID_WIDTH) * y).cast("int")


def cell_lon(cell) -> Column:
    """Longitude of a cell's centre, computed in double, stored as float."""
    x = F.pmod(F.col(cell) if isinstance(cell, str) else cell, F.lit(GRID_WIDTH)).cast("double")
    return (-(F.lit(-WEST) - F.lit(LON_STEP) * x - F.lit(LON_STEP / 2))).cast("float")


def cell_lat(cell) -> Column:
    """Latitude of a cell's centre, computed in double, stored as float."""
    c = F.col(cell) if isinstance(cell, str) else cell
    y = F.floor(c / F.lit(GRID_WIDTH)).cast("double")
    return (F.lit(NORTH) - F.lit(LAT_STEP) * y - F.lit(LAT_STEP / 2)).cast("float")


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``is_in_area``, ``to_cell_id``, ``cell_centre_lon`` and ``cell_centre_lat``.

    They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``), so SQL over
    ride views calls them by name while Catalyst still inlines the arithmetic.
    """
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION is_in_area(lon FLOAT, lat FLOAT)
        RETURNS BOOLEAN RETURN coalesce(
            CAST(lon AS DOUBLE) BETWEEN -74.05D AND -73.7D
            AND CAST(lat AS DOUBLE) BETWEEN 40.5D AND 41.0D
            AND NOT isnan(lon) AND NOT isnan(lat), false)""")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION to_cell_id(lon FLOAT, lat FLOAT)
        RETURNS INT RETURN CAST(
            floor((74.05D - abs(CAST(lon AS DOUBLE))) / 0.0014D)
            + 250 * floor((41.0D - CAST(lat AS DOUBLE)) / 0.00125D) AS INT)""")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION cell_centre_lon(cell INT)
        RETURNS FLOAT RETURN CAST(-(74.05D - 0.0014D * CAST(pmod(cell, 250) AS DOUBLE) - 0.0007D) AS FLOAT)""")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION cell_centre_lat(cell INT)
        RETURNS FLOAT RETURN CAST(41.0D - 0.00125D * CAST(floor(cell / 250) AS DOUBLE) - 0.000625D AS FLOAT)""")
