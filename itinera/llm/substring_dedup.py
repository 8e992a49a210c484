"""Exact substring deduplication: use suffix arrays to remove every long byte string that occurs more than once.

The goal follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). A suffix array of the
whole corpus would not fit in one task, so the corpus is sharded in a way that co-locates equal strings:

1. The *anchor* (minimizer) of a window of ``length`` bytes is the minimum hash of its shorter substrings. Equal
   windows have equal anchors, as do most adjacent windows. A *segment* is a run of windows with the same anchor.
2. Segments whose anchor occurs more than once are extracted from their texts and partitioned into shards by anchor.
3. A suffix array is built for each shard. Adjacent suffixes with a common prefix of ``length`` bytes are duplicates.

A skewed anchor with too many segments for one shard (``is_crowded``) is salted across several. The duplicates found
in each of those shards are final, and each shard forwards one occurrence of every distinct window to another round of
the same three steps. The number of copies therefore shrinks by a factor of the shard size per round, and each round
uses longer anchors, which separate more of the distinct segments. Every step is linear in the size of the text, even
within a cluster of near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from itinera.llm.arrays import (
    sizes_to_offsets,
    expand_segment_indices,
    flatten_binary_array,
    rebatch_by_bytes,
    reduce_sliding_windows,
    hash_windows,
)
from itinera.llm.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    let,
    add_group_aggregates,
)
from itinera.llm.suffix_array import lcp_array, suffix_array
from itinera.scale.frames import union_by_name
from itinera.sources.storage import prompt_shuffle_cleanup, stage

MIN_LENGTH = 200

# Long texts are split into blocks of this many windows to spread them across tasks.
_WINDOWS_PER_BLOCK = 1 << 14
_BLOCK_KEY = [*DOC_KEY_COLUMNS, "offset"]
# Each round divides the number of anchor candidates per window by this factor, which makes the candidates longer.
_WIDTH_REDUCTION_FACTOR = 4
# A range of windows is stored as the start of the first window and the number of windows.
_SEGMENT_SCHEMA = "_id bigint, _tag bigint, offset int, start int, windows int, anchor bigint, sightings bigint"
_SHARD_RESULT_SCHEMA = "_id bigint, _tag bigint, start int, windows int, bytes binary"


def remove_repeated_strings(
    docs: DataFrame, length: int = MIN_LENGTH, shard_size: int = 500
) -> DataFrame:
    """Return each row's ``doc_id``, its UTF-8 size ``n_bytes``, the removed ``spans``, and the bytes ``kept``.

    A byte is removed if it lies in a substring of ``length`` bytes that also occurs at any other position, in any
    document, including overlapping occurrences. All occurrences are removed, even between duplicate rows. ``spans``
    holds the ``start`` and ``end`` of each maximal removed run. A span boundary may fall inside a character, so
    ``kept`` is binary. Nothing is removed from null, empty or short texts. Each suffix array covers about
    ``shard_size`` segments.
    """
    if length < 1 or shard_size < 2:
        raise ValueError(
            "A repeat has at least one byte, and a shard at least two stretches"
        )
    texts = select_keyed_texts(docs).select(
        *DOC_KEY_COLUMNS, "doc_id", col("text").cast("binary").alias("bytes")
    )
    with prompt_shuffle_cleanup(docs.sparkSession):
        spans = stage(
            _merge_into_spans(
                _find_repeated_windows(
                    _split_into_blocks(texts, length), length, shard_size
                ),
                length,
            )
        )
    kept_bytes = let(col("bytes"), _remove_spans).alias("kept")
    return (
        texts.join(spans, DOC_KEY_COLUMNS, "left")
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc_id",
            F.length("bytes").cast("bigint").alias("n_bytes"),
            "spans",
            kept_bytes,
        )
    )


def _split_into_blocks(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into blocks of ``offset`` and ``bytes``. Blocks overlap so that every window is in exactly one."""

    def build_blocks(data: Column) -> Column:
        def build_block(offset: Column) -> Column:
            block_bytes = substring(data, offset + 1, _WINDOWS_PER_BLOCK + length - 1)
            return struct(offset.alias("offset"), block_bytes.alias("bytes"))

        return transform(
            sequence(lit(0), F.length(data) - length, lit(_WINDOWS_PER_BLOCK)),
            build_block,
        )

    return texts.filter(F.length("bytes") >= length).select(
        *DOC_KEY_COLUMNS, inline(let(col("bytes"), build_blocks))
    )


def _find_repeated_windows(
    blocks: DataFrame, length: int, shard_size: int
) -> DataFrame:
    """Return the ranges of all windows that occur more than once."""
    range_dfs = []
    width = length - math.ceil(length / 3) + 1
    while not range_dfs or not blocks.isEmpty():
        round_df = stage(
            _search(
                _find_candidate_segments(blocks, length, width, seed=len(range_dfs)),
                length,
                shard_size,
            )
        )
        range_dfs.append(round_df.filter(isnull("bytes")).drop("bytes"))
        blocks = round_df.filter(isnotnull("bytes")).select(
            *DOC_KEY_COLUMNS, col("start").alias("offset"), "bytes"
        )
        width = math.ceil(width / _WIDTH_REDUCTION_FACTOR)
    return union_by_name(range_dfs)


def _find_candidate_segments(
    blocks: DataFrame, length: int, width: int, seed: int
) -> DataFrame:
    """Return the ``bytes`` of each segment whose anchor recurs, with the ``count`` of segments sharing that anchor."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_segments(batch, length, width, seed)
            for batch in rebatch_by_bytes(batches, "bytes", 1 << 16)
        )

    def extract_segment(data: Column, segment: Column) -> Column:
        segment_bytes = substring(
            data, segment["start"] + 1, segment["windows"] + length - 1
        )
        return segment.withField("bytes", segment_bytes).withField(
            "start", col("offset") + segment["start"]
        )

    segments = stage(blocks.mapInArrow(split_batches, _SEGMENT_SCHEMA))
    occurrence_agg = (F.sum, "sightings")
    candidates = add_group_aggregates(
        segments, ["anchor"], _BLOCK_KEY, col("seen") > 1, seen=occurrence_agg
    )
    candidates_by_block = candidates.groupBy(*_BLOCK_KEY).agg(
        collect_set(struct("start", "windows", "anchor", "count")).alias("all")
    )
    extracted = let(
        col("bytes"),
        lambda data: transform("all", lambda segment: extract_segment(data, segment)),
    )
    return stage(
        blocks.join(candidates_by_block, _BLOCK_KEY).select(
            *DOC_KEY_COLUMNS, inline(extracted)
        )
    )


def _split_into_segments(
    batch: pa.RecordBatch, length: int, width: int, seed: int
) -> pa.RecordBatch:
    """Split blocks into segments of at most ``length`` windows. Each window has ``width`` anchor candidates."""
    data, offsets = flatten_binary_array(batch["bytes"])
    # Reseed the hash every round so that distinct strings cannot share an anchor indefinitely.
    hashes = hash_windows(data + np.uint64(seed), length - width + 1)
    anchors = reduce_sliding_windows(np.minimum, hashes, width)
    ends = offsets[1:] - length + 1
    is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    is_boundary[offsets[:-1]] = is_boundary[ends] = True
    boundaries = np.flatnonzero(is_boundary)
    run_idx, split_idx = expand_segment_indices((np.diff(boundaries) - 1) // length + 1)
    starts = boundaries[run_idx] + split_idx * length
    is_boundary[starts] = True
    # In periodic text the anchor itself leaves or enters the window, and a segment may contain its own duplicates.
    anchor_recurs = (
        (hashes[: len(anchors) - 1] == anchors[1:]) | (hashes[width:] == anchors[1:])
    ) & ~is_boundary[1:-1]
    occurrences = 1 + np.bincount(
        np.searchsorted(starts, np.flatnonzero(anchor_recurs), "right") - 1,
        minlength=len(starts),
    )
    block_idx = np.searchsorted(offsets, starts, "right") - 1
    columns = {name: batch[name].to_numpy()[block_idx] for name in _BLOCK_KEY} | {
        "start": (starts - offsets[block_idx]).astype(np.int32),
        "windows": np.diff(starts, append=len(anchors)).astype(np.int32),
        "anchor": anchors[starts].view(np.int64),
        "sightings": occurrences,
    }
    within_block = starts < ends[block_idx]
    return pa.record_batch(
        {name: values[within_block] for name, values in columns.items()}
    )


def _search(pieces: DataFrame, length: int, shard_size: int) -> DataFrame:
    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, length)

    salt_buckets = ceil(col("count") / shard_size)
    shard_id = pmod(
        xxhash64("anchor", pmod(F.hash(*DOC_KEY_COLUMNS, "start"), salt_buckets)),
        pieces.count() // shard_size + 1,
    )
    sharded_df = pieces.select(
        shard_id.alias("shard"),
        *DOC_KEY_COLUMNS,
        "start",
        (salt_buckets > 1).alias("is_crowded"),
        "bytes",
    )
    return sharded_df.groupBy("shard").applyInArrow(search, _SHARD_RESULT_SCHEMA)


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    """Return a shard's repeated window ranges, plus the ranges forwarded to the next round with their ``bytes``.

    Identical segments are added to the suffix array once and weighted by their count.
    """
    encoded = shard["bytes"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    segments = encoded.dictionary.to_pylist()
    _, first_row, counts = np.unique(codes, return_index=True, return_counts=True)
    # No window includes the separator between two segments. It only keeps runs of a single byte value short.
    data = np.frombuffer(b"\xff".join([*segments, b""]), np.uint8)
    sizes = np.array([len(segment) + 1 for segment in segments])
    segment_idx, position = expand_segment_indices(sizes)

    order = suffix_array(data, length)
    order = order[(position + length < sizes[segment_idx])[order]]
    is_group_start = lcp_array(data, order, length) < length
    group_id = np.cumsum(is_group_start)
    is_repeated, is_forwarded = np.zeros((2, len(data)), bool)
    is_repeated[order] = np.bincount(group_id, counts[segment_idx[order]])[group_id] > 1
    first_occurrences = np.minimum.reduceat(order, np.flatnonzero(is_group_start))
    is_forwarded[first_occurrences] = shard["is_crowded"].to_numpy()[
        first_row[segment_idx[first_occurrences]]
    ]

    def build_ranges(
        rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: pa.Array
    ) -> pa.Table:
        range_columns = {
            "start": shard["start"].to_numpy()[rows] + position[starts],
            "windows": ends - starts,
        }
        columns = {
            name: values.astype(np.int32) for name, values in range_columns.items()
        } | {"bytes": texts}
        return pa.table(
            {name: shard[name].to_numpy()[rows] for name in DOC_KEY_COLUMNS} | columns
        )

    starts, ends = _find_run_bounds(is_repeated)
    ranges_per_segment = np.bincount(segment_idx[starts], minlength=len(segments))
    rows, local_idx = expand_segment_indices(ranges_per_segment[codes])
    range_idx = sizes_to_offsets(ranges_per_segment)[codes[rows]] + local_idx
    repeated = build_ranges(
        rows, starts[range_idx], ends[range_idx], pa.nulls(len(rows), pa.binary())
    )

    starts, ends = _find_run_bounds(is_forwarded)
    texts = pa.array(
        [data[start : end + length - 1].tobytes() for start, end in zip(starts, ends)],
        pa.binary(),
    )
    return pa.concat_tables(
        [repeated, build_ranges(first_row[segment_idx[starts]], starts, ends, texts)]
    )


def _find_run_bounds(mask: np.ndarray) -> np.ndarray:
    """Return the starts and ends of the runs of True in ``mask``. The last element must be False."""
    return np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T


def _merge_into_spans(ranges: DataFrame, length: int) -> DataFrame:
    """Merge each text's overlapping or adjacent window ranges into maximal byte spans."""
    start = col("start")
    end = col("start") + col("windows") + length - 1
    window_spec = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(start)
    is_new_span = start > F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = ranges.withColumn("apart", is_new_span).withColumn(
        "run", count_if("apart").over(window_spec)
    )
    spans = numbered.groupBy(*DOC_KEY_COLUMNS, "run").agg(
        F.min(start).alias("start"), F.max(end).alias("end")
    )
    return spans.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(data: Column) -> Column:
    """Concatenate the bytes outside the spans. Joining them as strings does not alter any byte."""
    starts = array_prepend("spans.end", 0)
    ends = array_append("spans.start", F.length(data))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")
