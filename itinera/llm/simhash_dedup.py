"""Cluster near duplicates by the SimHash of their word shingles, using Golay-code fuzzy hashing to find candidates.

1. Each text is fingerprinted before any shuffle, and the fingerprints are deduplicated.
2. Each distinct fingerprint is indexed by its fuzzy keys (see ``golay``). Fingerprints sharing a key form a *bucket*.
3. Oversized buckets are split into sub-buckets (the ``share`` column) by the distortion that produced the key. Two
   nearby fingerprints have a distortion in common and so still share a sub-bucket, while each distortion belongs to
   at most 65 fingerprints. The work therefore scales linearly with the size of a near-duplicate cluster.
4. Candidates within a sub-bucket are verified by Hamming distance. Each task emits a spanning forest, not all pairs.
5. The forests are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    size,
    struct,
)

from itinera.llm.arrays import (
    count_distinct_pairs,
    expand_segment_indices,
    hash_to_buckets,
)
from itinera.llm.components import find_component_roots, find_local_roots
from itinera.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_id_from_key,
    join_skewed_groups,
    pack_keyed_rows,
    select_keyed_texts,
    add_group_aggregates,
)
from itinera.llm.golay import MAX_HAMMING_DISTANCE, compute_fuzzy_keys
from itinera.sources.storage import prompt_shuffle_cleanup, stage

# Typical number of a fingerprint's distortions that map to the same key.
_DISTORTIONS_PER_KEY = 4
_VOTE_BATCH_SIZE = 1 << 16
_COMPARISON_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Texts match if their fingerprints over ``shingle``-word shingles are within ``radius`` bits.

    ``share_size`` is the approximate number of fingerprints compared per sub-bucket. It does not affect the result.
    """

    shingle: int = 3
    seed: int = 42
    radius: int = MAX_HAMMING_DISTANCE
    share_size: int = 256

    def __post_init__(self):
        if (
            self.shingle < 1
            or self.share_size < 1
            or not 0 <= self.radius <= MAX_HAMMING_DISTANCE
        ):
            raise ValueError(
                f"Shingles and shares cannot be empty, and the radius is at most {MAX_HAMMING_DISTANCE} bits"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash as a signed integer: the bitwise strict majority of the shingles' XXH64 hashes."""
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, start, None)
                for start in range(min(self.shingle, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(self.seed)),
            ">u8",
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
        )


def near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the smallest id in its component.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle is counted, and
    a tie gives a 0 bit. A text shorter than the shingle size is treated as one shingle. Null, empty and blank texts
    have fingerprint 0. These and duplicate rows are matched like any other row. Matches are transitive.
    """
    return _assign_components(docs, config).select(
        "doc_id", "fingerprint", doc_id_from_key(col("first")).alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row per ``near_duplicates`` component, the one with the smallest id, with all its columns."""
    canonical_keys_df = (
        _assign_components(docs, config)
        .filter(struct(*DOC_KEY_COLUMNS) == col("first"))
        .select(*DOC_KEY_COLUMNS)
    )
    return (
        pack_keyed_rows(docs)
        .join(canonical_keys_df, DOC_KEY_COLUMNS, "left_semi")
        .dropDuplicates(DOC_KEY_COLUMNS)
        .select("row.*")
    )


def find_fingerprint_roots(
    distinct: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the minimum in its component. The input must be distinct."""
    bucketed_df = stage(
        distinct.select("fingerprint").mapInArrow(
            _bucket_fingerprints, "key bigint, fingerprint bigint"
        )
    )
    with_counts_df = add_group_aggregates(
        bucketed_df, ["key"], ["fingerprint"], col("count") > config.share_size, "left"
    )
    n_sub_buckets = coalesce(
        ceil(col("count") * _DISTORTIONS_PER_KEY / config.share_size), lit(1)
    )
    candidates_df = (
        with_counts_df.select("key", "fingerprint", n_sub_buckets.alias("shares"))
        .mapInArrow(_dealt, "key bigint, fingerprint bigint, share bigint")
        .groupBy("key", "share")
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .select("members")
    )
    edges_df = candidates_df.mapInArrow(
        partial(_verified, config.radius), "node bigint, root bigint"
    )
    return find_component_roots(edges_df).withColumnRenamed("node", "fingerprint")


def _assign_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``DOC_KEY_COLUMNS``, ``doc_id``, ``fingerprint`` and minimum component key (``first``)."""

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (config.fingerprint(text.as_py()) for text in texts), pa.int64()
        )

    doc_key = struct(*DOC_KEY_COLUMNS)
    fingerprint_col = compute_fingerprints(col("text").cast("binary")).alias(
        "fingerprint"
    )
    with prompt_shuffle_cleanup(docs.sparkSession):
        fingerprints_df = stage(
            select_keyed_texts(docs).select(*DOC_KEY_COLUMNS, "doc_id", fingerprint_col)
        )
        distinct_df = stage(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min(doc_key).alias("least"), count("*").alias("copies")
            )
        )
        with_roots_df = distinct_df.join(
            find_fingerprint_roots(distinct_df, config), "fingerprint", "left"
        )
        with_roots_df = stage(
            with_roots_df.withColumn("root", coalesce("root", "fingerprint"))
        )
        aggregates = {"first": (F.min, "least"), "size": (F.sum, "copies")}
        duplicates_df = add_group_aggregates(
            with_roots_df, ["root"], ["fingerprint"], col("size") > 1, **aggregates
        )
        duplicates_df = stage(duplicates_df.select("fingerprint", "copies", "first"))
    return join_skewed_groups(
        fingerprints_df, duplicates_df, ["fingerprint"], "copies", "left"
    ).withColumn("first", coalesce("first", doc_key))


def _bucket_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys = np.sort(compute_fuzzy_keys(fingerprints)[1])
        row_idx, key_idx = np.nonzero(np.diff(keys, prepend=-1))
        yield pa.record_batch(
            {"key": keys[row_idx, key_idx], "fingerprint": fingerprints[row_idx]}
        )


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each row once per sub-bucket of its bucket that one of its distortions hashes to."""
    for batch in batches:
        keys, fingerprints, n_sub_buckets = (
            column.to_numpy() for column in batch.columns
        )
        unsplit_rows = np.flatnonzero(n_sub_buckets == 1)
        split_rows = np.flatnonzero(n_sub_buckets > 1)
        distortions, distortion_keys = compute_fuzzy_keys(fingerprints[split_rows])
        split_idx, distortion_idx = np.nonzero(
            distortion_keys == keys[split_rows, None]
        )
        rows, sub_bucket_ids, _ = count_distinct_pairs(
            split_rows[split_idx],
            hash_to_buckets(
                distortions[split_idx, distortion_idx],
                0,
                n_sub_buckets[split_rows[split_idx]],
            ),
            2**32,
        )
        rows = np.append(unsplit_rows, rows)
        sub_bucket_ids = np.append(np.zeros_like(unsplit_rows), sub_bucket_ids)
        yield pa.record_batch(
            {
                "key": keys[rows],
                "fingerprint": fingerprints[rows],
                "share": sub_bucket_ids,
            }
        )


def _verified(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = batch["members"].offsets.to_numpy()[:-1] // _COMPARISON_BATCH_SIZE
        for chunk_id in np.unique(chunk_ids):
            yield _build_spanning_forest(
                batch["members"].filter(chunk_ids == chunk_id), radius
            )


def _build_spanning_forest(sub_buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Return (node, root) edges that span the matches within the sub-buckets.

    Comparisons are vectorized across all sub-buckets, one index offset at a time.
    """
    members = sub_buckets.flatten().to_numpy()
    sizes = sub_buckets.value_lengths().to_numpy()
    nodes, node_ids = np.unique(members, return_inverse=True)
    sub_bucket_ids, positions = expand_segment_indices(sizes)
    n_following = sizes[sub_bucket_ids] - positions - 1
    active_idx = np.arange(len(members))
    edges = []
    for offset in range(1, sizes.max()):
        active_idx = active_idx[n_following[active_idx] >= offset]
        match_idx = active_idx[
            np.bitwise_count(
                (members[active_idx] ^ members[active_idx + offset]).view(np.uint64)
            )
            <= radius
        ]
        edges.append(node_ids[np.stack([match_idx, match_idx + offset])])
    roots = nodes[find_local_roots(len(nodes), *np.hstack(edges))]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
