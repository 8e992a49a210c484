"""Safe conversions from raw text. Invalid values become null instead of raising an error."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    replace,
    unix_seconds,
    when,
)

from itinera.functions.text import strip

# Stricter than Spark's casts, which accept '7d' and 'inf' as numbers and '2024' as a date.
_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# Fast path: nearly all numbers match this pattern and need neither trimming nor an overflow check.
_PLAIN_NUMBER_PATTERN = r"^-?[0-9]{1,18}+(?:\.[0-9]*+)?\z"
_TIME_OF_DAY_PATTERN = "[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DAY = rf"(?U)^\s*+((?!0000)[0-9]{{4}}-[0-9][0-9]-[0-9][0-9])(?:{_TIME_OF_DAY_PATTERN})?\s*+\z"

_SECONDS_PER_DAY = 86_400


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) <= sys.float_info.max, number)


def to_number(text: Column) -> Column:
    """Parse a finite double from decimal or scientific notation, ignoring surrounding whitespace."""
    text = text.cast("string")
    stripped = strip(text)
    fast_path = when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast("double"))
    return fast_path.when(
        stripped.rlike(_NUMBER_PATTERN), finite(stripped.try_cast("double"))
    )


def to_amount(text: Column) -> Column:
    """Parse a monetary amount, allowing commas as thousands separators."""
    return to_number(replace(text.cast("string"), lit(",")))


def to_day(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, discarding any trailing time component."""
    return regexp_extract(text.cast("string"), _DAY, 1).try_cast("date")


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )
