"""Number formatting for display labels. Uses half-even rounding to avoid upward bias."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    format_string,
    lit,
    rint,
    when,
)

# (threshold, decimal places, unit) for each compact format, largest first.
COMPACT_UNITS = ((1e9, 2, " B"), (1e6, 2, " M"), (1e3, 1, " K"))
NOT_AVAILABLE = "n/a"


def format_fixed(value: Column, decimals: int, tolerance: float = 1e-12) -> Column:
    """Format a number with fixed decimal places. Negative values keep their sign even if they round to zero.

    Doubles cannot represent most decimal midpoints exactly, so values within ``tolerance`` of one are treated as ties.
    """
    scale = 10.0**decimals
    scaled = F.abs(value) * scale
    midpoint = scaled - scaled % 1 + 0.5
    rounded = rint(
        when(F.abs(scaled - midpoint) <= tolerance * scale, midpoint).otherwise(scaled)
    )
    sign = when(value < 0, "-").when(value.isNotNull(), "")
    return concat(sign, format_string(f"%.{decimals}f", rounded / scale))


def format_percent(fraction: Column, decimals: int = 0) -> Column:
    """Format a fraction as a percentage, such as ``1.3%``."""
    return concat(format_fixed(fraction * 100, decimals), lit("%"))


def compact(value: Column, suffix: str = "") -> Column:
    """Format a number in compact notation, such as ``1.23 B``, ``4.50 M``, ``12.3 K`` or ``987``; ``n/a`` for null."""
    candidates = [
        when(
            F.abs(value) >= threshold,
            concat(format_fixed(value / threshold, decimals), lit(unit)),
        )
        for threshold, decimals, unit in COMPACT_UNITS
    ]
    text = coalesce(*candidates, format_number(value, 0))
    return coalesce(concat(text, lit(suffix)), lit(NOT_AVAILABLE))
