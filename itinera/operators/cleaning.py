"""Clean the five raw datasets.

Only formatting is corrected: unparseable values become null, while implausible values are kept for the quality
reports to flag. Value cleaning and key resolution are independent steps, so a job that only needs totals can
aggregate first and resolve each distinct key once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    struct,
)

from itinera.functions.convert import finite, to_amount, to_day, to_number
from itinera.functions.text import (
    country_key,
    destination_code,
    normalize_category_lower,
    normalize_category_upper,
)
from itinera.scale.joins import fits_broadcast, packed_lookup_join
from itinera.sources.tables import ROW_SEQ

# Destination codes are reused across countries, so a destination needs a composite key.
KEY_COLUMNS = ("country", "destination")
MEASURE_COLUMNS = ("attractiveness", "cost", "rating", "visitors")

# Number of source rows that an aggregated row represents.
ROW_COUNT_COLUMN = "copies"

SENTIMENTS = ("negative", "neutral", "positive")
FLIGHT_PRICES = ("low", "medium", "high")
WEATHER_LEVELS = ("good", "average", "bad")
SUCCESS, FAIL = "SUCCESS", "FAIL"

CLEAN_COLUMNS = {
    "destinations": (ROW_SEQ, *KEY_COLUMNS, *MEASURE_COLUMNS, "destination_original"),
    "market": (ROW_SEQ, "country", "month", "demand_index"),
    "reviews": (*KEY_COLUMNS, "sentiment", "score", "destination_original"),
    "external": (*KEY_COLUMNS, "flight_price", "weather", "destination_original"),
    "campaigns": (
        *KEY_COLUMNS,
        "campaign_budget",
        "conversion_rate",
        "roi",
        "status",
        "destination_original",
        "campaign_contradiction",
    ),
}

# Parsers for the string columns that need a type conversion, by dataset.
CONVERSIONS = {
    "destinations": dict.fromkeys(MEASURE_COLUMNS, to_number),
    "market": {"month": to_day, "demand_index": to_number},
    "campaigns": {"campaign_budget": to_amount},
}

_CODE_KEY_COLUMNS = ["country", "destination_original"]


def resolve_keys(
    df: DataFrame, name_mapping: DataFrame, *, grouped: bool = False
) -> DataFrame:
    """Normalize the raw keys and replace each destination code with its governed name.

    Adds ``destination_original`` (the normalized code) and a ``mapped`` flag; unmapped codes are used as the name.
    Set ``grouped`` when the input is already aggregated by raw key, to skip hot key detection.
    """
    return _join_governed_names(_normalize_keys(df), name_mapping, grouped)


def review_values(raw: DataFrame) -> DataFrame:
    """Normalize review sentiments and set non-finite scores to null. Keys are unchanged."""
    return raw.withColumns(
        {
            "sentiment": normalize_category_lower(col("sentiment"), SENTIMENTS),
            "score": finite(col("score")),
        }
    )


def external_values(raw: DataFrame) -> DataFrame:
    """Normalize the flight price and weather categories. Keys are unchanged."""
    return raw.withColumns(
        {
            "flight_price": normalize_category_lower(
                col("flight_price"), FLIGHT_PRICES
            ),
            "weather": normalize_category_lower(col("weather"), WEATHER_LEVELS),
        }
    )


def campaign_values(raw: DataFrame) -> DataFrame:
    """Parse campaign budgets and flag rows whose status contradicts their ROI. Keys are unchanged."""
    status, roi = col("status"), col("roi")
    is_contradictory = ((status == SUCCESS) & (roi <= 0)) | (
        (status == FAIL) & (roi > 0)
    )
    return (
        converted(raw, "campaigns")
        .withColumns(
            {
                "conversion_rate": finite(col("conversion_rate")),
                "status": normalize_category_upper(status, (SUCCESS, FAIL)),
            }
        )
        .withColumn("campaign_contradiction", coalesce(is_contradictory, lit(False)))
    )


# Value cleaners for the three feeds, each of which can have any number of rows per destination.
FEED_VALUE_CLEANERS = {
    "reviews": review_values,
    "external": external_values,
    "campaigns": campaign_values,
}


def converted(raw: DataFrame, dataset: str) -> DataFrame:
    """Parse a raw dataset's numeric and date columns from strings."""
    return raw.withColumns(
        {name: convert(col(name)) for name, convert in CONVERSIONS[dataset].items()}
    )


def earliest_per_destination(
    destinations: DataFrame, key: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Deduplicate by key, keeping the row with the smallest ``row_seq``. Null keys are treated as equal."""
    columns = CLEAN_COLUMNS["destinations"]
    earliest = min_by(struct(*(name for name in columns if name not in key)), ROW_SEQ)
    return (
        destinations.groupBy(*key)
        .agg(earliest.alias("row"))
        .select(*key, "row.*")
        .select(*columns)
    )


def clean_destinations(raw: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Clean the destination master data. Deduplication follows name mapping because codes may share a name."""
    normalized_df = _normalize_keys(converted(raw, "destinations"))
    if not fits_broadcast(name_mapping):
        # The join shuffles by code anyway, and deduplicating by code first removes any hot keys.
        normalized_df = earliest_per_destination(normalized_df, _CODE_KEY_COLUMNS)
    return earliest_per_destination(
        _join_governed_names(normalized_df, name_mapping, grouped=True)
    )


def clean_market(raw: DataFrame) -> DataFrame:
    """Return the market rows with a valid country, month and demand index. Duplicate months are kept."""
    market = converted(raw, "market").withColumn("country", country_key(col("country")))
    # The generator blocks predicate pushdown, which would otherwise make Spark parse every value twice.
    return market.select(inline(array(struct(*CLEAN_COLUMNS["market"])))).dropna()


def clean_feed(feed: str, raw: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Clean the ``reviews``, ``external`` or ``campaigns`` feed without dropping or merging rows."""
    return resolve_keys(FEED_VALUE_CLEANERS[feed](raw), name_mapping).select(
        *CLEAN_COLUMNS[feed]
    )


def clean_datasets(
    raw: Mapping[str, DataFrame], name_mapping: DataFrame
) -> dict[str, DataFrame]:
    """Clean all five datasets."""
    return {
        "destinations": clean_destinations(raw["destinations"], name_mapping),
        "market": clean_market(raw["market"]),
        **{
            feed: clean_feed(feed, raw[feed], name_mapping)
            for feed in FEED_VALUE_CLEANERS
        },
    }


def clean_column_groups(
    raw: Mapping[str, DataFrame], name_mapping: DataFrame
) -> list[tuple[str, DataFrame]]:
    """Return the five clean datasets as column groups, for jobs that process each column independently.

    Each feed is split into its value columns and its aggregated keys (counted in ``copies``) to avoid a row-level join.
    """
    groups = [
        ("destinations", clean_destinations(raw["destinations"], name_mapping)),
        ("market", clean_market(raw["market"])),
    ]
    for feed, clean_values in FEED_VALUE_CLEANERS.items():
        key_counts = (
            raw[feed].groupBy(*KEY_COLUMNS).agg(count("*").alias(ROW_COUNT_COLUMN))
        )
        groups.append(
            (feed, resolve_keys(key_counts, name_mapping, grouped=True).drop("mapped"))
        )
        groups.append((feed, clean_values(raw[feed]).drop(*KEY_COLUMNS)))
    return groups


def campaign_anomalies(raw: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Return cleaned campaigns with a contradictory status or no valid budget. Keys are resolved after filtering."""
    anomalies = campaign_values(raw).filter(
        col("campaign_contradiction") | col("campaign_budget").isNull()
    )
    return resolve_keys(anomalies, name_mapping).select(*CLEAN_COLUMNS["campaigns"])


def _normalize_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "country": country_key(col("country")),
            "destination_original": destination_code(col("destination")),
        }
    )


def _join_governed_names(
    df: DataFrame, name_mapping: DataFrame, grouped: bool
) -> DataFrame:
    lookup = name_mapping.select(
        "country", col("code").alias("destination_original"), col("name").alias("_name")
    )
    # Null out the raw label: it is overwritten below, and Spark cannot prune it from a packed join.
    df = df.withColumn("destination", lit(None).cast("string"))
    joined_df = (
        df.join(lookup, _CODE_KEY_COLUMNS, "left")
        if grouped
        else packed_lookup_join(df, lookup, _CODE_KEY_COLUMNS)
    )
    return joined_df.withColumns(
        {
            "destination": coalesce("_name", "destination_original"),
            "mapped": col("_name").isNotNull(),
        }
    ).drop("_name")
