"""Align the output of two tokenizers and count the aligned token id pairs over a corpus.

Both tokenizers encode the text with a leading space. No special tokens are added, and special token strings are
treated as plain text. The byte offsets at which both tokenizers end a token split the text into *groups*, and any two
tokens in a group, one from each tokenizer, form a *link*. An id pair is counted once per document that links it.
These counts can be used to transfer embeddings or predictions from one vocabulary to the other.

1. A first pass aligns all documents, and each task emits partial counts for the pairs it has seen.
2. A minimal perfect hash of the distinct pairs is built on the executors, shard by shard.
3. Each task accumulates its partial counts into dense vectors indexed by that hash, which are then tree-aggregated.
4. A second pass aligns the documents again and looks up every link. Neither texts nor links are ever shuffled.

The count table is broadcast in size-limited *parts*. Each part after the first costs one more pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    col,
    expr,
    inline,
    lit,
    split,
    struct,
    substring_index,
    transform,
)

from itinera.llm.arrays import (
    WorkerLocal,
    sizes_to_offsets,
    build_binary_array,
    count_distinct_pairs,
    flatten_binary_array,
    rebatch_by_bytes,
)
from itinera.llm.documents import texts
from itinera.llm.fragments import read_tokenizer_model
from itinera.llm.perfect_hash import PerfectHash, build_shard
from itinera.llm.token_groups import AlignmentCache, Alignment, TokenizerPair
from itinera.scale.frames import union_by_name
from itinera.sources.storage import stage

BYTE_LEVEL_MODEL = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

_CHUNK_BYTES = 1 << 20
_MAX_BUFFERED_PAIRS = 1 << 20
# A document's metrics are the sums of its fragments' metrics. The first two depend on the count table.
_METRIC_COLUMNS = ("n_best", "count_sum", "n_a", "n_b", "n_groups", "n_links")
_TOTALS = _METRIC_COLUMNS[:2]
_HEADER = 8 * len(_METRIC_COLUMNS)


@dataclass(frozen=True)
class TableLayout:
    """Partitioning settings for the pair count table. They do not affect results.

    A task hashes about ``shard_pairs`` pairs and sums ``fan_in`` vectors at a time. A part is a range of shards
    holding at most ``part_pairs`` pairs, which take 12 to 20 bytes each.
    """

    shard_pairs: int = 1 << 18
    part_pairs: int = 1 << 23
    fan_in: int = 8


@dataclass(frozen=True)
class LinkCounts:
    """Document frequency of each linked token id pair.

    ``table`` has one row per ``shard`` with its ``size``, the ``pilots`` of its hash, and ``pairs`` and ``counts``
    indexed by slot. A pair is encoded as the single integer ``a_id * b_size + b_id``.
    """

    models: tuple[bytes, bytes]
    b_size: int
    table: DataFrame
    parts: list[range]

    def pairs(self) -> DataFrame:
        """Return each linked ``a_id`` and ``b_id`` with the number of ``documents`` that link them."""
        slots = self.table.select(inline(arrays_zip("pairs", "counts")))
        id_exprs = (
            f"int(pairs div {self.b_size}) AS a_id",
            f"int(pairs % {self.b_size}) AS b_id",
        )
        return slots.selectExpr(*id_exprs, "counts AS documents")

    def align(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, link metrics, and ``groups``, serialized like ``a1,a2|b1;a3|b2,b3``.

        ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links. ``count_sum`` is the sum of the
        counts of all links, and ``n_best`` is the number of links whose count is the maximum for their A id, ties
        included. Pairs missing from the table contribute to neither. A text that is null or empty, or that either
        tokenizer cannot encode losslessly, has no groups and all metrics 0. Long texts are not truncated, and
        duplicate rows and null ids are preserved.
        """
        a_ids, counts = (
            column.to_numpy()
            for column in self.pairs().groupBy("a_id").max("documents").toArrow()
        )
        max_counts = np.bincount(a_ids, counts).astype(np.int64)

        def score_with_part(
            df: DataFrame, part: range, metric_cols: Sequence[str], string_col: str
        ) -> DataFrame:
            perfect_hash, (counts,) = _collect_part(
                self.table, part, self.parts[-1].stop, "counts"
            )
            cache = WorkerLocal(
                docs.sparkSession,
                _build_score_cache,
                (self.models, perfect_hash, counts, max_counts),
            )
            schema = ", ".join(
                [
                    *(f"{name} bigint" for name in ("doc_id", *metric_cols)),
                    f"{string_col} string",
                ]
            )
            return df.mapInArrow(
                partial(_score_documents, cache, ["doc_id", *metric_cols, string_col]),
                schema,
            )

        df = texts(docs).withColumns(dict.fromkeys(_TOTALS, lit(0).cast("bigint")))
        for part in self.parts[:-1]:
            df = stage(score_with_part(df, part, _TOTALS, "text"))
        return score_with_part(df, self.parts[-1], _METRIC_COLUMNS, "groups")


def parse_groups(groups: Column) -> Column:
    """Parse serialized groups into an array of structs with the token id arrays ``a`` and ``b``."""

    def parse_ids(group: Column, side: int) -> Column:
        return split(substring_index(group, "|", side), ",").cast("array<int>")

    group_strings = array_remove(split(groups, ";"), "")
    return transform(
        group_strings,
        lambda group: struct(
            parse_ids(group, 1).alias("a"), parse_ids(group, -1).alias("b")
        ),
    )


def count_links(
    docs: DataFrame,
    model_a: str = BYTE_LEVEL_MODEL,
    model_b: str = PIECE_MODEL,
    layout: TableLayout = TableLayout(),
) -> LinkCounts:
    """Count the linked pairs of a byte-level BPE model and a SentencePiece model. Each row counts as one document."""
    models = read_tokenizer_model(model_a), read_tokenizer_model(model_b)
    _, b_size = TokenizerPair(models).sizes
    cache = WorkerLocal(docs.sparkSession, _build_pair_cache, models)
    partial_counts = stage(
        texts(docs)
        .select("text")
        .mapInArrow(partial(_emit_pair_counts, cache), "pair bigint, count bigint")
    )

    distinct_pairs = stage(partial_counts.select("pair").distinct())
    n_shards = distinct_pairs.count() // layout.shard_pairs + 1
    by_shard = distinct_pairs.withColumn("shard", col("pair") % n_shards).groupBy(
        "shard"
    )
    hashes = stage(
        by_shard.applyInArrow(
            _hash_shard, "shard long, size long, pilots array<int>, pairs array<long>"
        )
    )
    parts = _split_shard_ranges(
        dict(hashes.select("shard", "size").collect()), n_shards, layout.part_pairs
    )
    counts = union_by_name(
        _tree_sum_counts(
            partial_counts, _collect_part(hashes, part, n_shards)[0], layout.fan_in
        )
        for part in parts
    )
    return LinkCounts(
        models, b_size, stage(hashes.join(counts.hint("merge"), "shard")), parts
    )


def _build_pair_cache(models: tuple[bytes, bytes]) -> AlignmentCache:
    """Build a cache that maps each fragment to its linked pairs."""
    tokenizers = TokenizerPair(models)

    def serialize_pairs(alignment: Alignment) -> pa.Array:
        chunks = [
            (fragment_idx, a_ids * tokenizers.sizes[1] + b_ids)
            for fragment_idx, a_ids, b_ids, _ in alignment.links()
        ]
        fragment_indices, pairs = map(np.concatenate, zip(*chunks))
        return build_binary_array(
            pairs,
            pairs.itemsize
            * np.searchsorted(
                fragment_indices, np.arange(len(alignment.fragment_bounds))
            ),
        )

    return AlignmentCache(tokenizers, serialize_pairs)


def _emit_pair_counts(
    words: WorkerLocal[AlignmentCache], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial document counts for the pairs in a partition, flushing the buffer whenever it is full."""
    buffered_pairs = []
    for batch in rebatch_by_bytes(batches, "text", _CHUNK_BYTES):
        entries, entry_idx, doc_offsets = words.get()(batch["text"])
        data, offsets = flatten_binary_array(entries.take(entry_idx))
        pairs = data.view(np.int64)
        row_idx = np.repeat(
            np.arange(len(batch)), np.diff(offsets[doc_offsets]) // pairs.itemsize
        )
        buffered_pairs.append(
            count_distinct_pairs(row_idx, pairs, pairs.max(initial=0) + 1)[1]
        )
        if sum(map(len, buffered_pairs)) > _MAX_BUFFERED_PAIRS:
            yield _to_count_batch(buffered_pairs)
            buffered_pairs = []
    if buffered_pairs:
        yield _to_count_batch(buffered_pairs)


def _to_count_batch(buffered_pairs: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.unique(np.concatenate(buffered_pairs), return_counts=True)),
        ["pair", "count"],
    )


def _hash_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
    pilots, pairs = map(_to_list_array, build_shard(shard["pair"].to_numpy()))
    return pa.table(
        {"shard": [key[0]], "size": [len(shard)], "pilots": pilots, "pairs": pairs}
    )


def _split_shard_ranges(
    shard_sizes: dict[int, int], n_shards: int, max_pairs: int
) -> list[range]:
    starts, part_size = [0], 0
    for shard in sorted(shard_sizes):
        if part_size and part_size + shard_sizes[shard] > max_pairs:
            starts.append(shard)
            part_size = 0
        part_size += shard_sizes[shard]
    return list(map(range, starts, [*starts[1:], n_shards]))


def _collect_part(
    table: DataFrame, part: range, n_shards: int, *extra_cols: str
) -> tuple[PerfectHash, list[np.ndarray]]:
    """Collect one part's perfect hash and any slot-indexed ``extra_cols``, downcasting to uint32 where values fit."""
    part_df = table.filter(col("shard").between(part.start, part.stop - 1))
    rows = (
        part_df.select("shard", "size", "pilots", "pairs", *extra_cols)
        .toArrow()
        .sort_by("shard")
    )
    pilots, *slot_arrays = (
        rows[name].combine_chunks().flatten().to_numpy()
        for name in ("pilots", "pairs", *extra_cols)
    )
    pairs, *extra_arrays = (
        values.astype(np.uint32) if values.max(initial=0) < 2**32 else values
        for values in slot_arrays
    )
    shard_sizes = np.bincount(
        rows["shard"].to_numpy(), rows["size"].to_numpy(), n_shards
    ).astype(np.int64)
    return PerfectHash(shard_sizes, pilots, pairs), extra_arrays


def _tree_sum_counts(
    partial_counts: DataFrame, perfect_hash: PerfectHash, fan_in: int
) -> DataFrame:
    """Tree-aggregate the ``counts`` of each ``shard`` of the hash, summing ``fan_in`` vectors per task at each level."""
    sc = partial_counts.sparkSession.sparkContext
    hash_bc = sc.broadcast(perfect_hash)
    n_branches = sc.defaultParallelism
    schema = "shard bigint, branch bigint, counts array<bigint>"
    vectors = partial_counts.coalesce(n_branches).mapInArrow(
        partial(_dense_counts, hash_bc), schema
    )
    while n_branches > 1:
        n_branches = -(-n_branches // fan_in)
        parents = vectors.withColumn("branch", expr(f"branch div {fan_in}"))
        vectors = parents.groupBy("shard", "branch").applyInArrow(_sum_vectors, schema)
    counts = stage(vectors.drop("branch"))
    hash_bc.destroy()
    return counts


def _dense_counts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    perfect_hash = shared.value
    branch = TaskContext.get().partitionId()
    counts = np.zeros(len(perfect_hash.keys), np.int64)
    for batch in batches:
        found, slots = perfect_hash.find(batch["pair"].to_numpy())
        np.add.at(counts, slots, batch["count"].to_numpy()[found])
    for shard, shard_counts in enumerate(
        np.split(counts, np.cumsum(perfect_hash.shard_sizes)[:-1])
    ):
        if len(shard_counts):
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "branch": [branch],
                    "counts": _to_list_array(shard_counts),
                }
            )


def _sum_vectors(vectors: pa.Table) -> pa.Table:
    counts = (
        vectors["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
        .sum(axis=0)
    )
    return (
        vectors.select(["shard", "branch"])
        .slice(0, 1)
        .append_column("counts", _to_list_array(counts))
    )


def _to_list_array(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _build_score_cache(
    known: tuple[tuple[bytes, bytes], PerfectHash, np.ndarray, np.ndarray],
) -> AlignmentCache:
    """Build a cache that maps each fragment to its metrics for one table part, followed by its serialized groups."""
    models, perfect_hash, counts, max_counts = known
    tokenizers = TokenizerPair(models)

    def score_fragments(alignment: Alignment) -> pa.Array:
        sizes = [
            np.diff(sequence.fragment_bounds)
            for sequence in (alignment.a, alignment.b, alignment)
        ]
        n_best, count_sum, n_links = np.zeros_like(sizes)
        for fragment_idx, a_ids, b_ids, occurrences in alignment.links():
            found, slots = perfect_hash.find(a_ids * tokenizers.sizes[1] + b_ids)
            np.add.at(n_links, fragment_idx, occurrences)
            np.add.at(
                count_sum, fragment_idx[found], occurrences[found] * counts[slots]
            )
            np.add.at(
                n_best,
                fragment_idx[found],
                occurrences[found] * (counts[slots] == max_counts[a_ids[found]]),
            )
        headers = build_binary_array(
            np.column_stack([n_best, count_sum, *sizes, n_links]),
            np.arange(len(n_best) + 1) * _HEADER,
        )
        return pc.binary_join_element_wise(
            headers, tokenizers.written(alignment), pa.scalar(b"", headers.type)
        )

    return AlignmentCache(tokenizers, score_fragments, _HEADER)


def _score_documents(
    words: WorkerLocal[AlignmentCache],
    wanted: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum each document's fragment metrics, add its totals from previous parts, and concatenate its groups."""
    for batch in rebatch_by_bytes(batches, "text", _CHUNK_BYTES):
        entries, entry_idx, doc_offsets = words.get()(batch["text"])
        metrics = (
            flatten_binary_array(pc.binary_slice(entries, 0, _HEADER))[0]
            .view(np.int64)
            .reshape(-1, len(_METRIC_COLUMNS))
        )
        columns = {
            name: np.diff(sizes_to_offsets(values[entry_idx])[doc_offsets])
            for name, values in zip(_METRIC_COLUMNS, metrics.T)
        }
        columns |= {name: columns[name] + batch[name].to_numpy() for name in _TOTALS}
        data, offsets = flatten_binary_array(
            pc.binary_replace_slice(entries, 0, _HEADER, "").take(entry_idx)
        )
        groups = pc.binary_slice(
            build_binary_array(data, offsets[doc_offsets]), 0, -1
        ).cast(pa.string())
        columns |= {"doc_id": batch["doc_id"], "text": batch["text"], "groups": groups}
        yield pa.record_batch(columns).select(wanted)
