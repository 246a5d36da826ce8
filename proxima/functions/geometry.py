"""Planar geometry on (x, y) double columns.

Distance is planar Euclidean in coordinate units, computed exactly as sqrt(dx*dx + dy*dy) in
doubles. That exact expression matters: hypot() differs in the last bits and comparing squared
distances flips boundary cases, so every query uses this one helper.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def validate_eps(eps) -> float:
    """Return eps as a float, or raise ValueError unless it is a finite positive number."""
    try:
        value = float(eps)
    except (TypeError, ValueError):
        raise ValueError(f"eps must be a finite positive number, got {eps!r}") from None
    if isinstance(eps, bool) or not math.isfinite(value) or value <= 0.0:
        raise ValueError(f"eps must be a finite positive number, got {eps!r}")
    return value


def validate_k(k) -> int:
    """Return k as an int, or raise ValueError unless it is a 32-bit integer."""
    if isinstance(k, bool) or not isinstance(k, int) or not -(2**31) <= k < 2**31:
        raise ValueError(f"k must be a 32-bit integer, got {k!r}")
    return k


def point_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Planar Euclidean distance sqrt(dx*dx + dy*dy)."""
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def within_distance(x1: Column, y1: Column, x2: Column, y2: Column, eps: float) -> Column:
    """The inclusive test distance <= eps."""
    return point_distance(x1, y1, x2, y2) <= F.lit(validate_eps(eps))


def out_of_range(x: Column, y: Column) -> Column:
    """True when x is outside [-180, 180] or y outside [-90, 90]."""
    return (F.abs(x) > F.lit(180.0)) | (F.abs(y) > F.lit(90.0))


def flag_out_of_range(points: DataFrame) -> DataFrame:
    """Add out_of_range to a point table; flagged rows are kept."""
    return points.withColumn("out_of_range", out_of_range(F.col("x"), F.col("y")))


def point_label(id_col: Column, x: Column, y: Column) -> Column:
    """Render Point(id, x, y) with six decimals, rounding half away from zero from the exact
    decimal value of each double."""
    return F.concat(
        F.lit("Point("), id_col, F.lit(", "), six_decimals(x), F.lit(", "), six_decimals(y), F.lit(")")
    )


def six_decimals(x: Column) -> Column:
    """Six-decimal text of a double, rounded half away from zero on its exact binary value.

    Java's %.6f rounds the shortest decimal repr instead, which differs when that repr ends in a
    5 at the seventh decimal. So x * 10^6 is formed exactly as p + err with Dekker's split
    (error-free in IEEE doubles), and the rounding direction comes from the sign of
    (p - floor(p) - 0.5) + err. Values beyond 2^52 / 10^6 carry no binary digits that this can
    resolve, and fall back to the formatter.
    """
    a = F.abs(x)
    scale = F.lit(1e6)
    p = a * scale
    split = a * F.lit(134217729.0)
    hi = split - (split - a)
    lo = a - hi
    err = (hi * scale - p) + lo * scale
    whole = F.floor(p).cast("double")
    up = ((p - whole - F.lit(0.5)) + err) >= F.lit(0.0)
    n = F.when(up, whole + F.lit(1.0)).otherwise(whole).cast("bigint")
    sign = F.when(F.format_string("%.1f", x).startswith("-"), F.lit("-")).otherwise(F.lit(""))
    exact = F.format_string(
        "%s%d.%06d", sign, F.floor(n / F.lit(1000000)).cast("bigint"), F.pmod(n, F.lit(1000000))
    )
    return F.when(a < F.lit(4.0e9), exact).otherwise(F.format_string("%.6f", x))


def in_box(x: Column, y: Column, min_x: Column, min_y: Column, max_x: Column, max_y: Column) -> Column:
    """Closed box test min_x <= x <= max_x and min_y <= y <= max_y."""
    return (x >= min_x) & (x <= max_x) & (y >= min_y) & (y <= max_y)
