"""Strings that only need case conversion or trimming are normalized without the full text cleanup."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from itinera.functions import text
from itinera.scale.frames import literal_frame


@pytest.mark.parametrize(
    "clean, spellings",
    [
        (
            text.country_key,
            {
                " île DE ré ": "Île De Ré",
                "OST": "Ost",
                " usa": "USA",
                "usa west": "Usa West",
            },
        ),
        (text.destination_code, {" CITY_7_oLd ": "City_7_oLd", "city_": "City_"}),
        (lambda raw: text.normalize_category_lower(raw, ["good"]), {" GOOD ": "good"}),
        (lambda raw: text.normalize_category_upper(raw, ["FAIL"]), {"Fail ": "FAIL"}),
    ],
)
def test_case_conversion_and_trimming_skip_full_cleanup(
    spark, monkeypatch, clean, spellings
):
    monkeypatch.setattr(text, "tidy", lambda raw: lit("tidied"))
    df = literal_frame(spark, zip(spellings), "raw string")
    assert dict(df.select("raw", clean(col("raw"))).collect()) == spellings
