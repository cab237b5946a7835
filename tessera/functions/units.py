"""Unit conversion and fixed-point labels for station readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tenths_c_to_f(col: Column) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit, evaluated as ``v * 0.1 * 1.8 + 32.0`` in that order."""
    return col.cast("double") * F.lit(0.1) * F.lit(1.8) + F.lit(32.0)


def fixed_label(col: Column, decimals: int = 2, suffix: str = "F") -> Column:
    """A number written with exactly ``decimals`` decimals followed by ``suffix``, e.g. ``-12.10F``."""
    return F.format_string(f"%.{decimals}f{suffix}", col)
