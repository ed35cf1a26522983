"""Geohash cells as native column expressions.

A point (lat, lon) with lat in [-90, 90) and lon in [-180, 180) maps to 25-bit grid indices
``y = floor(lat / 180 * 2^25) + 2^24`` and ``x = floor(lon / 360 * 2^25) + 2^24``. Interleaving
their bits from the top, longitude first, and writing the result in groups of five bits with the
geohash base-32 alphabet gives the standard 10-character geohash; a shorter geohash is a prefix of
a longer one. Everything is integer arithmetic on columns, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import evaluate_once

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l and o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
GRID_BITS = 25

# Decimal or scientific notation: optional sign, digits with an optional point, optional exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_coordinate(text: Column) -> Column:
    """Text trimmed of white space and read as a decimal or scientific number; NULL otherwise.

    NaN, infinities, commas as decimal points and any other text give NULL.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(_NUMBER), trimmed.try_cast("double"))


def _grid(value: Column, span: float) -> Column:
    return (F.floor(value / F.lit(span) * F.lit(float(1 << GRID_BITS))) + F.lit(1 << (GRID_BITS - 1))).cast("long")


def valid_point(lat: Column, lon: Column) -> Column:
    """True for latitude in [-90, 90) and longitude in [-180, 180); NULL input is not valid."""
    return F.coalesce(lat.isNotNull() & lon.isNotNull() & (lat >= -90.0) & (lat < 90.0)
                      & (lon >= -180.0) & (lon < 180.0), F.lit(False))


def grid_y(lat: Column) -> Column:
    """25-bit latitude index."""
    return _grid(lat, 180.0)


def grid_x(lon: Column) -> Column:
    """25-bit longitude index."""
    return _grid(lon, 360.0)


def geohash(lat: Column, lon: Column, precision: int = 10) -> Column:
    """Geohash of numeric latitude and longitude; NULL for NULL or out-of-range points.

    Precision is at most 10 characters (the 25-bit grid of each axis). For columns computed by
    costly expressions, compute them once first (see :func:`tessera.functions.evaluate_once`).
    """
    if not 1 <= precision <= 10:
        raise ValueError("precision must be between 1 and 10")
    x, y = grid_x(lon), grid_y(lat)
    chars = []
    for c in range(precision):
        value = None
        for j in range(5):
            k = 5 * c + j
            source = x if k % 2 == 0 else y
            term = F.shiftleft(F.shiftright(source, GRID_BITS - 1 - k // 2).bitwiseAND(F.lit(1)), 4 - j)
            value = term if value is None else value.bitwiseOR(term)
        chars.append(F.substring(F.lit(GEOHASH_ALPHABET), value.cast("int") + 1, 1))
    return F.when(valid_point(lat, lon), F.concat(*chars))


def geohash_sql(x: str, y: str, precision: int = 10) -> str:
    """SQL text of the geohash of 25-bit grid index columns named ``x`` (longitude) and ``y``.

    Bit ``k`` of the interleaved sequence (from the top) comes from ``x`` when ``k`` is even and
    from ``y`` when odd; each group of five bits picks one alphabet character.
    """
    if not 1 <= precision <= 10:
        raise ValueError("precision must be between 1 and 10")
    chars = []
    for c in range(precision):
        terms = []
        for j in range(5):
            k = 5 * c + j
            source = x if k % 2 == 0 else y
            terms.append(f"shiftleft(shiftright({source}, {GRID_BITS - 1 - k // 2}) & 1, {4 - j})")
        chars.append(f"substr('{GEOHASH_ALPHABET}', CAST({' | '.join(terms)} AS INT) + 1, 1)")
    return f"concat({', '.join(chars)})"


def geohash_of_grid(x: str, y: str, precision: int = 10) -> Column:
    """Geohash text of 25-bit grid index columns ``x`` (longitude) and ``y`` (latitude).

    Built as one SQL expression, so constructing it costs a single parse however long it is.
    """
    return F.expr(geohash_sql(x, y, precision))


def geohash_of_text(lat_text: Column, lon_text: Column, precision: int = 10) -> Column:
    """Geohash of coordinates given as text; unparseable or out-of-range input gives NULL."""
    return geohash(parse_coordinate(lat_text), parse_coordinate(lon_text), precision)


def with_geohash(df: DataFrame, lat_text: str, lon_text: str, out: str, precision: int = 10) -> DataFrame:
    """Add ``out``, the geohash of two text coordinate columns, and ``<out>_valid``.

    The text is parsed and the grid indices computed once per row, and the character expressions
    read those values.
    """
    parsed = evaluate_once(df, __lat=parse_coordinate(F.col(lat_text)), __lon=parse_coordinate(F.col(lon_text)))
    valid = valid_point(F.col("__lat"), F.col("__lon"))
    grid = evaluate_once(parsed, __valid=valid, __x=F.when(valid, grid_x(F.col("__lon"))),
                         __y=F.when(valid, grid_y(F.col("__lat"))))
    cell = F.when(F.col("__valid"), geohash_of_grid("__x", "__y", precision))
    return grid.withColumn(out, cell).withColumn(f"{out}_valid", F.col("__valid")).drop(
        "__lat", "__lon", "__valid", "__x", "__y")
