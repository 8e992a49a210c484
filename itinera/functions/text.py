"""Text normalization that standardizes keys across sources.

Most values are already well formed, so each function starts with a cheap check and only rewrites values that fail it.
Most of those differ only in case or surrounding spaces, which can also be fixed without regex replacement.
All expressions here support whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    initcap,
    instr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    right,
    substr,
    substring_index,
    trim,
    upper,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WORD_PATTERN = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]*+"
_TITLE_CASE_PATTERN = rf"{_WORD_PATTERN}(?:[ '-]{_WORD_PATTERN})*+"
_LETTERS_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]++"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return text.isNull() | (strip(text) == "")


def tidy(text: Column) -> Column:
    """Strip the text and collapse consecutive whitespace into one space. Blank text becomes null."""
    return when(~is_blank(text), trim(regexp_replace(text, r"(?U)\s+", " ")))


def title_case(text: Column) -> Column:
    """Capitalize every run of letters, as in ``Saint-Malo O'Neil``.

    ``initcap`` only starts a new word after a space, so a temporary space is inserted after every non-letter.
    """
    spaced = regexp_replace(text, r"\P{L}", "$0 ")
    return regexp_replace(initcap(spaced), r"(\P{L}) ", "$1")


def country_key(raw: Column) -> Column:
    """Normalize a country name's whitespace and convert it to title case, keeping ``USA`` uppercase."""
    return (
        when(raw.rlike(rf"^(?!Usa\z){_TITLE_CASE_PATTERN}\z"), raw)
        .when(
            raw.rlike(
                rf"^ *+(?![Uu][Ss][Aa] *+\z){_LETTERS_PATTERN}(?: {_LETTERS_PATTERN})*+ *+\z"
            ),
            initcap(trim(raw)),
        )
        .when(upper(strip(raw)) == "USA", "USA")
        .otherwise(title_case(tidy(raw)))
    )


def destination_code(raw: Column) -> Column:
    """Normalize a destination code's whitespace and title-case it up to the first underscore (``City_12_old``)."""
    text, trimmed = tidy(raw), trim(raw)
    case_normalized = concat(
        initcap(substring_index(trimmed, "_", 1)), substr(trimmed, instr(trimmed, "_"))
    )
    normalized = concat(
        title_case(substring_index(text, "_", 1)), regexp_extract(text, "_.*", 0)
    )
    return (
        when(raw.rlike(rf"^{_TITLE_CASE_PATTERN}(?:_[!-~]*+)?\z"), raw)
        .when(raw.rlike(rf"^ *+{_LETTERS_PATTERN}_[!-~]*+ *+\z"), case_normalized)
        .otherwise(normalized)
    )


def normalize_category_lower(raw: Column, known_values: Iterable[str]) -> Column:
    """Normalize a category's whitespace and lowercase it. Values outside ``known_values`` are also kept."""
    return _normalize_category(raw, list(known_values), lower)


def normalize_category_upper(raw: Column, known_values: Iterable[str]) -> Column:
    """Normalize a category's whitespace and uppercase it. Values outside ``known_values`` are also kept."""
    return _normalize_category(raw, list(known_values), upper)


def audit_label(raw: Column) -> Column:
    """Return the raw label for audit reports, replacing null with the string ``nan``."""
    return coalesce(raw, lit("nan"))


def audit_country(raw: Column) -> Column:
    """Return the lenient country key for pre-cleaning audits, which is only stripped and title-cased."""
    return when(raw.rlike(rf"^{_TITLE_CASE_PATTERN}\z"), raw).otherwise(
        title_case(strip(audit_label(raw)))
    )


def normalize_country_key(raw: Column) -> Column:
    """Strip and lowercase a country name. Cheaper than ``audit_country`` when keys are only compared."""
    is_trimmed = raw.between("!", "~") & right(raw, lit(1)).between("!", "~")
    return lower(when(is_trimmed, raw).otherwise(strip(audit_label(raw))))


def audit_destination(raw: Column) -> Column:
    """Return the lenient destination key for pre-cleaning audits: stripped, with ``City_`` cased consistently."""
    normalized = regexp_replace(strip(audit_label(raw)), "(?i)city_", "City_")
    return when(raw.rlike(r"^City_[0-9]*+\z"), raw).otherwise(normalized)


def _normalize_category(
    raw: Column, known_values: list[str], convert_case: Callable[[Column], Column]
) -> Column:
    case_normalized = convert_case(trim(raw))
    return (
        when(raw.isin(known_values), raw)
        .when(case_normalized.isin(known_values), case_normalized)
        .otherwise(convert_case(tidy(raw)))
    )
