"""Queries that run each operator with default settings on a directory's full ``documents`` or ``embeddings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    crc32,
    greatest,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    when,
)

from itinera.llm import (
    exact_dedup,
    jaccard_join,
    licenses,
    line_dedup,
    mixing,
    sentence_pieces,
    simhash_dedup,
    substring_dedup,
    token_alignment,
    token_files,
    toxicity,
    whitening,
)
from itinera.llm.documents import (
    read_documents,
    read_embeddings,
    read_labels,
    text_or_empty,
)
from itinera.llm.license_templates import KEY_PHRASES, NOTICES
from itinera.sources.storage import new_staging_path

END_OF_DOCUMENT_ID = 1
# Scale (steps per unit) and origin offset of the grid used to quantize embeddings before whitening.
GRID_SCALE, GRID_OFFSET = 64, 1_000_000


def piece_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, token count, and whether the ids decode to the original text."""
    encoded_df = sentence_pieces.encode(read_documents(spark, source_dir))
    return encoded_df.select(
        "doc_id", size("ids").cast("bigint").alias("n_tokens"), "ids", "round_trip"
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the words sampled per document in a corpus-sized run, with round-robin source weights of 5, 2 and 1."""
    docs = read_documents(spark, source_dir, "source")
    summary_df = mixing.plan_curriculum(
        docs, mixing.assign_schedules_round_robin(docs)
    ).summary()
    return summary_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_position"
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document, return the number of documents with identical text and which one is retained."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, source_dir))


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's licenses. Base metrics cover key phrases only; ``score`` is the matched word fraction."""
    scanned_df = licenses.scan_licenses(
        read_documents(spark, source_dir), KEY_PHRASES + NOTICES
    )
    matches = col("matches")
    base_matches = F.filter(matches, lambda match: match["template"] < len(KEY_PHRASES))
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        licenses.format_match_labels(base_matches).alias("base_labels"),
        licenses.format_match_labels(matches).alias("labels"),
        (licenses.count_matched_words(matches) / greatest("n_words", lit(1))).alias(
            "score"
        ),
    )


def token_file_index(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    token_dir = output_dir or new_staging_path(spark, "tokens")
    token_files.write_token_files(
        read_documents(spark, source_dir), token_dir, END_OF_DOCUMENT_ID
    )
    metric_cols = [
        (length("ids") / 4).cast("bigint").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    ]
    return token_files.read_token_files(spark, token_dir).select(
        "doc_id", "start", *metric_cols
    )


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's cluster and edge count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join.cluster_similar_documents(read_documents(spark, source_dir))


def repeated_line_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove line runs that occur earlier in the corpus and have at least three lines or more than 50 words."""
    deduped_df = line_dedup.find_repeated_lines(read_documents(spark, source_dir))
    n_removed = size("removed_lines").cast("bigint").alias("n_removed")
    return deduped_df.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte substrings, and a digest of the remainder."""
    deduped_df = substring_dedup.remove_repeated_strings(
        read_documents(spark, source_dir)
    )
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and whether it was held out from training."""
    score = toxicity_model(spark, source_dir).score(text_or_empty()).alias("score")
    scored_df = read_documents(spark, source_dir).select(
        "doc_id", toxicity.is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each valid embedding's whitened coordinates on the first 16 components, with fit diagnostics."""
    points_df = whitening.quantize_embeddings(
        read_embeddings(spark, source_dir), GRID_SCALE, GRID_OFFSET
    )
    fit_points_df = whitening.prepare_fit_points(points_df)
    model = whitening.Whitening.fit(fit_points_df)
    whitened_df = model.apply(points_df).withColumn(
        "deviation", model.deviation(col("point"))
    )
    return whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        lit(list(model.explained))
        .cast("array<double>")[col("place")]
        .alias("explained"),
        lit(model.identity_error(fit_points_df)).alias("identity_error"),
    )


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's alignment counts for two tokenizers, link frequency metrics and a digest of its groups."""
    docs = read_documents(spark, source_dir)
    aligned_df = token_alignment.count_links(docs).align(docs)
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    return aligned_df.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest
    )


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 2."""
    components_df = simhash_dedup.near_duplicates(read_documents(spark, source_dir))
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_model(spark: SparkSession, source_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the directory's ``labels`` table, excluding the held-out test set."""
    train_labels_df = read_labels(spark, source_dir).filter(~toxicity.is_held_out())
    return toxicity.fit_toxicity(read_documents(spark, source_dir), train_labels_df)
