"""Corpus preprocessing pipeline: convert raw documents to token IDs in training order.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Its output is written to
Parquet and read back, so losing an executor never requires recomputing more than part of one stage.
See each stage's operator for how it handles edge cases. Extra columns are passed through, except for ``n_chars``,
``position``, ``epoch``, ``ids`` and ``round_trip``, which the stages write themselves and overwrite if present.
File read order is not guaranteed, so the training order is defined by ``position``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from itinera.llm import jaccard_join, line_dedup, mixing, sentence_pieces
from itinera.llm.documents import read_documents
from itinera.llm.queries import toxicity_model
from itinera.sources.layers import Layers
from itinera.sources.storage import prompt_shuffle_cleanup, staging_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon trained on the corpus labels."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, drop documents left empty as a result, and compute ``n_chars``.

    The first occurrence is kept. A repeated span counts as a duplicate if it has at least three lines or over 50 words.
    """
    return line_dedup.drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity threshold of 0.8 on word 5-grams)."""
    return jaccard_join.drop_similar_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the source mixing weights. Each document appears up to three times, with its position and epoch."""
    return mixing.plan_curriculum(
        docs, mixing.assign_schedules_round_robin(docs)
    ).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's text into SentencePiece IDs and check that they decode back to the original text."""
    return sentence_pieces.encode_rows(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain the ``labels`` table.

    Each stage writes to ``corpus/<stage>`` under ``output_dir``, which defaults to a new directory in shared storage.
    """
    docs = read_documents(spark, sf_dir, "source")
    layer_store = Layers(spark, output_dir)
    for stage_name, stage_fn in STAGES:
        with staging_scope(spark), prompt_shuffle_cleanup(spark):
            docs = layer_store.write(
                "corpus", stage_name, stage_fn(spark, docs, sf_dir)
            )
    return docs
