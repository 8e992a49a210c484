"""Small source tables for tests. All names, figures and data quality issues in them are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from itinera.forecasting.suites import SuiteSettings
from itinera.forecasting.trees import BoostingSettings, ForestSettings
from itinera.scale.frames import literal_frame
from itinera.sources.tables import SCHEMAS, get_table_schema, table_path

# Small models for tests that check pipeline wiring rather than forecast accuracy.
SMALL_SUITE_SETTINGS = SuiteSettings(
    ForestSettings(trees=6, depth=4),
    ForestSettings(trees=4, depth=4),
    BoostingSettings(trees=3),
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

SKEWED_COUNTRY = "Ostmark"
_COUNTRIES = [
    SKEWED_COUNTRY,
    "USA",
    "Île Verte",
    "Saint-Bélo",
    "O'Rane",
    "Ωmega Żal",
    "Nova 2B",
]
_INVALID_NUMBERS = [
    None,
    "",
    " ",
    "8,4",
    "7d",
    "inf",
    "nan",
    "1e999",
    "٣",
    "1 2",
    "0x10",
    ".",
]


def source(spark: SparkSession, table: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows using the schema of a source table."""
    return literal_frame(spark, rows, get_table_schema(table))


def write_table(path: Path | str, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows as one Parquet file with the schema of a source table."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in SCHEMAS[table].items()}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_sources(source_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all source tables to a directory and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(table_path(str(source_dir), table), table, tables.get(table, []))
    return str(source_dir)


def make_landing_rows(*files: tuple[str, str, str | None]) -> list[tuple]:
    """Build landing table rows from ``(feed, file_name, body)`` tuples, numbered from 1."""
    timestamp = datetime(2026, 1, 5, 23, 30, tzinfo=timezone.utc)
    return [
        (file_id, feed, file_name, timestamp, body)
        for file_id, (feed, file_name, body) in enumerate(files, start=1)
    ]


def month(index: int) -> date:
    """Return the first day of the month ``index`` months after January 2020."""
    return date(2020 + index // 12, index % 12 + 1, 1)


def make_monthly_market_rows(**series: Sequence[float | None]) -> list[tuple]:
    """Build raw market rows from one list of monthly values per country, skipping months whose value is None."""
    rows = [
        (country, month(index).isoformat(), repr(float(value)))
        for country, values in series.items()
        for index, value in enumerate(values)
        if value is not None
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def make_dirty_skewed_tables() -> dict[str, list[tuple]]:
    """Build source tables with a wide range of data quality issues and skewed keys.

    One country and one destination account for over a third of the rows.
    """
    rng = random.Random(7)

    def vary_case_and_whitespace(text: str) -> str:
        convert_case = rng.choice([str, str, str, str.upper, str.lower, str.swapcase])
        padding = rng.choice(["", "", "", " ", "\t", "\xa0", "\u3000\n"])
        return (
            padding
            + convert_case(text).replace(" ", rng.choice([" ", " ", "\u2003 "]))
            + padding
        )

    def random_key() -> tuple[str | None, str | None]:
        if rng.random() < 0.35:
            return SKEWED_COUNTRY, "City_1"
        edge_case_destinations = [
            None,
            "",
            "\xa0",
            "_x",
            "city_3_Old",
            "Lac d'or",
            "nan",
            "pasted text " * 200,
        ]
        destination = (
            vary_case_and_whitespace(f"City_{rng.randrange(14)}")
            if rng.random() < 0.85
            else rng.choice(edge_case_destinations)
        )
        return (
            vary_case_and_whitespace(rng.choice(_COUNTRIES))
            if rng.random() < 0.9
            else rng.choice([None, " ", "nan"])
        ), destination

    def random_numeric_string(low: float, high: float) -> str | None:
        number_format = rng.choice(
            ["{:.2f}", "{:.2f}", "\xa0{:.1f} ", "{:+.3e}", "{:.0f}."]
        )
        is_typical = rng.random() < 0.9
        return (
            number_format.format(rng.uniform(low, high))
            if is_typical
            else rng.choice([*_INVALID_NUMBERS, "0", "-.5"])
        )

    def random_category(*categories: str) -> str | None:
        return (
            vary_case_and_whitespace(rng.choice(categories))
            if rng.random() < 0.85
            else rng.choice([None, "", "Très  Bien"])
        )

    def random_float(low: float, high: float) -> float | None:
        return (
            round(rng.uniform(low, high), 1)
            if rng.random() < 0.85
            else rng.choice([None, math.nan, math.inf])
        )

    def add_row_ids(rows: list[tuple]) -> list[tuple]:
        return [
            (row_id, *row)
            for row_id, row in zip(rng.sample(range(-50, 10**6), len(rows)), rows)
        ]

    destinations = [
        (
            *random_key(),
            random_numeric_string(-1, 11),
            random_numeric_string(-20, 900),
            random_numeric_string(0, 5.4),
            random_numeric_string(-1e4, 9e6),
        )
        for _ in range(330)
    ]
    destinations += [
        (SKEWED_COUNTRY, f"Twin_{index}", "9.9", "10", "5", "8e6")
        for index in range(70)
    ]
    destinations += [
        ("Stormia", "City_1", "5", "100", "3", "1000"),
        ("Voidia", "City_1", None, None, None, None),
    ]
    external_factors = [
        (
            *random_key(),
            random_category("low", "medium", "high"),
            random_category("good", "average", "bad", "bad"),
        )
        for _ in range(400)
    ]
    external_factors += [
        ("Stormia", "City_1", "low", weather) for weather in ["bad"] * 8 + ["average"]
    ]
    budgets = [
        "48,000",
        "1,2,3",
        "4.80e+04",
        " 900 ",
        "0",
        "-50",
        "unknown",
        "12 EUR",
        "",
        None,
    ]
    returns = [None, 0, -700, 15_000, 91_000, 2**62]

    def seasonal_value(index: int) -> str:
        return f"{100 + index / 2 + 15 * math.sin(index * math.pi / 6) + rng.gauss(0, 2):.1f}"

    market = [
        (SKEWED_COUNTRY, str(month(index)), seasonal_value(index))
        for index in [*range(44), *[20] * 90, *[43] * 5]
    ]
    market += [
        (
            vary_case_and_whitespace("USA"),
            f" {month(index)}T00:00:00",
            seasonal_value(index),
        )
        for index in range(44)
        if index % 11 != 5
    ]
    market += [
        (
            vary_case_and_whitespace("Île Verte"),
            str(month(index).replace(day=17)),
            seasonal_value(index),
        )
        for index in range(15, 44)
    ]
    market += [("Saint-Bélo", str(month(index)), "80") for index in range(44)]
    market += [
        ("Seesaw", str(month(index)), str(10 * (index % 2))) for index in range(25, 44)
    ]
    market += [
        ("Newcomer", str(month(index)), seasonal_value(index))
        for index in range(40, 44)
    ]
    market += [
        ("Bygone", str(month(index)), seasonal_value(index)) for index in range(5)
    ]
    market += [
        ("O'Rane", "2021-03-01", "55"),
        (None, "2021-03-01", "1"),
        ("USA", "2021-03-01", "tbd"),
    ]
    market += [
        ("USA", invalid_date, "1")
        for invalid_date in (
            None,
            "2021-02-30",
            "2021-3-1",
            "2021",
            "2021-03-01 25:00:00",
        )
    ]

    def random_selection(selection_id: int) -> tuple:
        countries = rng.choices(
            [
                *_COUNTRIES,
                SKEWED_COUNTRY,
                SKEWED_COUNTRY,
                SKEWED_COUNTRY,
                "Stormia",
                "Newcomer",
                "ostmark",
                None,
            ],
            k=selection_id % 6,
        )
        bands = rng.sample(
            ["Favorable", "Moderate", "Risky", "risky", None], selection_id % 4
        )
        category = rng.choice(["All", "Premium", "High ROI", "Weather safe", "other"])
        period = [
            rng.choice([None, month(30), month(38), month(41), month(60)])
            for _ in range(2)
        ]
        return (
            selection_id,
            countries,
            bands,
            category,
            *period,
            rng.choice([0.0, 25_000.0, 60_000.0, 350_000.0]),
        )

    return {
        "destinations": add_row_ids(destinations),
        "destination_names": [
            (country, f"City_{code}", f"val d'été {code % 8}")
            for country in _COUNTRIES[:5]
            for code in range(10)
        ],
        "market_signals": add_row_ids(market),
        "reviews": [
            (
                *random_key(),
                random_category("negative", "neutral", "positive"),
                random_float(0, 6),
            )
            for _ in range(900)
        ],
        "external_factors": external_factors,
        "campaigns": [
            (
                *random_key(),
                rng.choice(budgets),
                random_float(0, 1),
                rng.choice(returns),
                random_category("SUCCESS", "FAIL"),
            )
            for _ in range(250)
        ],
        "dashboard_selections": [
            random_selection(selection_id) for selection_id in range(90)
        ],
    }
