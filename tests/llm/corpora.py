"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from itinera.scale.frames import literal_frame

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "_id _tag _salt _source row count copies size score ids position bytes keys words places place node root "
    "fingerprint start kept toxic matches removed_lines"
).split()

SYLLABLES = (
    "an",
    "ber",
    "chi",
    "dö",
    "el",
    "fa",
    "gué",
    "hin",
    "ko",
    "lu",
    "mar",
    "ñe",
    "語",
)


def prose(rng: random.Random, num_words: int) -> str:
    """Generate random text from a vocabulary of tens of thousands of words."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"other{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return edge cases: null and empty texts; null, negative, huge and duplicate IDs; a duplicate row; unusual characters."""
    duplicate_text = "\n".join(
        f"line {number} of a row that was delivered twice" for number in range(8)
    )
    return [
        (-7, None),
        (-6, ""),
        (-5, " \t\r\n\n "),
        (
            -4,
            "\x00 \N{GRINNING FACE} e\N{COMBINING ACUTE ACCENT} 語\N{NO-BREAK SPACE}x",
        ),
        (-3, duplicate_text),
        (-3, duplicate_text),
        (-2, "one of two texts under the same id"),
        (-2, "the other text, which shares nothing with it"),
        (None, "a text that has no id"),
        (None, "another without any"),
        (None, None),
        (2**62 + 1, "a text that has no id"),
    ]


def corpus(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with the operators' internal columns."""
    return (
        literal_frame(spark, rows, schema)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})
        .coalesce(3)
    )


def write_corpus(
    output_dir: Path,
    rows: Iterable[Sequence],
    columns: Sequence[str] = ("doc_id", "text"),
) -> str:
    """Write the rows as the ``documents`` Parquet table and return the containing directory."""
    schema = pa.schema(
        {
            name: pa.int64() if name in ("doc_id", "n_chars") else pa.string()
            for name in columns
        }
    )
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    pq.write_table(table, output_dir / "documents.parquet")
    return str(output_dir)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison, converting lists to hashable tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )
