"""Exact deduplication that shuffles a few bytes per document, and the full text only for likely duplicates.

Based on Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data Problems" (2013):

1. Each partition sends its sorted, Golomb-coded text hashes to the owner of each hash range.
2. Each owner responds to every message with a bitmap of the hashes that occur more than once.
3. Each partition reads its responses and emits texts not confirmed unique as candidates for byte-wise comparison.

Tasks keep no state between stages, so each response is staged in shared storage with its original message,
partitioned by sender. A hash with no response remains a candidate, so correctness does not depend on deterministic
partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from itinera.llm import golomb
from itinera.llm.documents import join_skewed_groups, texts
from itinera.sources.storage import to_arrow_uri, stage, stage_files

_HASHES_PER_OWNER = 2_000_000
_TASKS_PER_CORE = 4
# ``code`` holds the hashes as offsets from the start of the owner's range. ``repeated`` holds one bit per hash.
_MESSAGE_SCHEMA = "sender bigint, owner bigint, code binary, repeated binary"


def find_exact_duplicates(
    docs: DataFrame, false_positive_rate: float = 0.001
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row, grouping by text.

    Among rows with byte-identical text, the one with the largest id is kept, and null ids rank lowest. If that row is
    itself duplicated, exactly one copy is kept. Null text is treated as empty. ``false_positive_rate`` is the
    approximate fraction of unique texts that are shuffled unnecessarily. Halving it costs one more bit per document.
    """
    spark = docs.sparkSession
    num_docs = max(docs.count(), 1)
    num_owners = max(
        math.ceil(num_docs / _HASHES_PER_OWNER),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    # Cap senders at the number of owners so messages stay long enough to compress well, even for billions of rows.
    texts_df = texts(docs).coalesce(num_owners)
    span = math.ceil(num_docs / false_positive_rate / num_owners)
    short_hash = pmod(xxhash64("text"), lit(span * num_owners))

    messages = texts_df.select(short_hash).mapInArrow(
        partial(_encode_hash_messages, span), _MESSAGE_SCHEMA
    )
    responses = messages.groupBy("owner").applyInArrow(
        _flag_duplicate_hashes, _MESSAGE_SCHEMA
    )
    responses_uri = to_arrow_uri(
        spark, stage_files(responses.repartition("sender"), partition_by="sender")
    )

    @arrow_udf("boolean")
    def is_known_unique(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        unique_hashes = _extract_unique_hashes(responses_uri, span)
        return (pc.is_in(hashes, unique_hashes) for hashes in batches)

    candidate_text = when(~is_known_unique(short_hash), col("text")).alias("suspect")
    flagged_df = texts_df.select(
        "doc_id", sha2("text", 256).alias("text_sha256"), candidate_text
    )
    return _verify(
        stage(
            flagged_df.withColumn(
                "row", struct("doc_id", monotonically_increasing_id())
            )
        )
    )


def _encode_hash_messages(
    span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate this partition's hashes and encode them as one message per owner."""
    partition_hashes = pa.chunked_array(
        [batch[0] for batch in batches], pa.int64()
    ).to_numpy()
    if not len(partition_hashes):
        return
    hashes, counts = np.unique(partition_hashes, return_counts=True)
    owners, starts = np.unique(hashes // span, return_index=True)
    yield pa.record_batch(
        {
            "sender": np.full(len(owners), TaskContext.get().partitionId()),
            "owner": owners,
            "code": [
                golomb.pack(chunk) for chunk in np.split(hashes % span, starts[1:])
            ],
            "repeated": [
                np.packbits(chunk).tobytes()
                for chunk in np.split(counts > 1, starts[1:])
            ],
        }
    )


def _flag_duplicate_hashes(messages: pa.Table) -> pa.Table:
    """Return one owner's messages with the ``repeated`` bit set for every hash that occurs in multiple rows."""
    hashes, repeated = _decode_messages(messages)
    _, inverse_indices, sender_counts = np.unique(
        np.concatenate(hashes), return_inverse=True, return_counts=True
    )
    is_duplicate = (sender_counts[inverse_indices] > 1) | np.concatenate(repeated)
    bitmaps = [
        np.packbits(chunk).tobytes()
        for chunk in np.split(is_duplicate, np.cumsum(list(map(len, hashes)))[:-1])
    ]
    return messages.drop_columns("repeated").append_column(
        "repeated", pa.array(bitmaps, messages["code"].type)
    )


def _extract_unique_hashes(responses_uri: str, span: int) -> pa.Array:
    """Read this partition's responses and return the hashes that are globally unique."""
    filesystem, partition_dir = fs.FileSystem.from_uri(
        f"{responses_uri}/sender={TaskContext.get().partitionId()}"
    )
    unique_hashes = []
    for file in filesystem.get_file_info(
        fs.FileSelector(partition_dir, allow_not_found=True)
    ):
        if file.extension == "parquet":
            responses = pq.ParquetFile(file.path, filesystem=filesystem).read(
                use_threads=False
            )
            for owner, hashes, repeated in zip(
                responses["owner"].to_pylist(), *_decode_messages(responses)
            ):
                unique_hashes.append(hashes[~repeated] + owner * span)
    return pa.chunked_array(unique_hashes, pa.int64()).combine_chunks()


def _decode_messages(messages: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    hashes = [golomb.unpack(code) for code in messages["code"].to_pylist()]
    bitmaps = (
        np.frombuffer(bitmap, np.uint8) for bitmap in messages["repeated"].to_pylist()
    )
    return hashes, [
        np.unpackbits(bitmap, count=len(chunk)).view(bool)
        for bitmap, chunk in zip(bitmaps, hashes)
    ]


def _verify(flagged_df: DataFrame) -> DataFrame:
    """Group duplicate candidates by their full text. Every other row forms a singleton group."""
    candidates_df = flagged_df.dropna(subset="suspect")
    group_stats = stage(
        candidates_df.groupBy("suspect").agg(
            F.max("row").alias("keeper"), count("*").alias("group_size")
        )
    )
    unique_df = flagged_df.filter(isnull("suspect")).withColumns(
        {"keeper": col("row"), "group_size": lit(1)}
    )
    return (
        join_skewed_groups(candidates_df, group_stats, ["suspect"], "group_size")
        .unionByName(unique_df)
        .withColumns(
            {"keep_id": col("keeper.doc_id"), "kept": col("row") == col("keeper")}
        )
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )
