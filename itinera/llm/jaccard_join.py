"""Similarity self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Exact duplicates are collapsed, and each distinct text is shuffled on each band hash of its MinHash signature.
2. Among texts that share a bucket, *equivalent texts* are collapsed too. They differ only in n-grams that no other
   text has, like pages generated from one template, so they all have the same similarity to any other text.
3. Each bucket is identified by its *leader*, the member with the smallest text hash. Buckets with the same leader are
   grouped into a *cell*, which limits the replication of texts that collide in many bands.
4. Large cells are split into blocks. A cell's *centroid* is the set of n-grams found in most of a small sample of its
   texts. Texts close enough to the centroid that any two of them must be similar form a *clique*, whose link counts
   are derived from its size.
5. Each pair of blocks forms a *tile* of bounded size, unless both belong to the cell's largest clique.
6. Each task compares the full n-gram sets in a tile. A pair is counted only in the cell of its first matching band,
   so exactly once. The task returns per-text link counts and a spanning forest, never the pairs themselves.
7. The spanning forests are merged into connected components.

The cost is therefore linear in the size of a group of close copies of one text. Each text outside the clique is
compared with its whole cell, and tiling distributes that work evenly.

Near-duplicate removal needs the clusters but not the link counts. It compares each block only with itself and with
its cell's sample. Only texts left outside the cell's largest cluster are then compared with all of its blocks. No
link between two clusters is missed, and the cost is linear in the size of a group of near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from itinera.llm.arrays import (
    sizes_to_offsets,
    expand_segment_indices,
    rebatch_by_bytes,
    hash_windows,
)
from itinera.llm.components import find_component_roots, find_local_roots
from itinera.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_id_from_key,
    indices,
    join_skewed_groups,
    pack_keyed_rows,
    select_keyed_texts,
    let,
)
from itinera.sources.storage import prompt_shuffle_cleanup, stage

_BATCH_BYTES = 1 << 19
_BLOCK_BYTES = 1 << 22
_MATRIX_CELLS = 1 << 22
_SAMPLES_PER_CELL = 16
_SIGNATURE_SCHEMA = "_id bigint, _tag bigint, doc_id bigint, bands array<bigint>"
_NGRAM_HASH_SCHEMA = "_id bigint, _tag bigint, copies bigint, grams array<bigint>"
_FOREST_SCHEMA = (
    "node struct<_id: bigint, _tag: bigint>, root struct<_id: bigint, _tag: bigint>"
)
_LINK_COUNT_SCHEMA = f"{_FOREST_SCHEMA}, links bigint"
_CLIQUE_SCHEMA = "_id bigint, _tag bigint, rows bigint, clique bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH search parameters.

    A pair exactly at the ``threshold`` is found with probability ``recall``, and more similar pairs with higher
    probability. A signature has at most ``max_hashes`` values, and a block at most roughly ``block_size`` texts.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 256
    block_size: int = 1024

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows per band)``, using as many rows as the recall allows to minimize false positives."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            collision_prob = self.threshold**rows_per_band
            if (
                1 - (1 - collision_prob) ** (self.max_hashes // rows_per_band)
                >= self.recall
            ):
                return (
                    1
                    if collision_prob == 1
                    else math.ceil(
                        math.log1p(-self.recall) / math.log1p(-collision_prob)
                    )
                ), rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot give a recall of {self.recall} at {self.threshold}"
        )


def cluster_similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and ``n_links`` (the number of other rows similar to it).

    A cluster is a connected component of the similarity graph, and ``class_id`` is its smallest ``doc_id``. Texts are
    lowercased and split on whitespace. A text shorter than one n-gram is treated as a single n-gram, so null, empty
    and blank texts are similar only to each other. Duplicate rows are linked like any other exact duplicates.
    """
    return _assign_clusters(docs, similarity, _cluster_with_link_counts).select(
        "doc_id", doc_id_from_key(col("root")).alias("class_id"), "n_links"
    )


def drop_similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_similar_documents`` cluster, with all its columns."""
    root_keys = (
        _assign_clusters(docs, similarity, _cluster_without_link_counts)
        .filter(struct(*DOC_KEY_COLUMNS) == col("root"))
        .select(*DOC_KEY_COLUMNS)
    )
    return (
        pack_keyed_rows(docs)
        .join(root_keys, DOC_KEY_COLUMNS, "left_semi")
        .dropDuplicates(DOC_KEY_COLUMNS)
        .select("row.*")
    )


def ngram_hashes(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit word n-gram hashes of all texts, and the n-gram count of each text."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[encoded.indices.to_numpy()]
    word_counts = words.value_lengths().to_numpy()
    # Zero-pad each text so that n-grams never cross into the next one and a short text still yields one n-gram.
    padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), ngram - 1), 0)
    ngram_counts = np.maximum(word_counts - ngram + 1, 1)
    text_ids, positions = expand_segment_indices(ngram_counts)
    return (
        hash_windows(padded, ngram)[
            sizes_to_offsets(word_counts + ngram - 1)[text_ids] + positions
        ],
        ngram_counts,
    )


def _assign_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig,
    cluster_fn: Callable[[DataFrame, SimilarityConfig], DataFrame],
) -> DataFrame:
    """Return each row's ``DOC_KEY_COLUMNS``, ``doc_id``, ``n_links`` and ``root`` (its cluster's smallest key)."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _compute_band_hashes(batch, similarity)
            for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES)
        )

    # Include the first band hash in the join key to guard against text hash collisions.
    keyed_texts = select_keyed_texts(docs)
    collision_guard = col("bands")[0].alias("guard")
    with prompt_shuffle_cleanup(docs.sparkSession):
        signatures = stage(
            keyed_texts.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA)
        )
        distinct_signatures = stage(
            signatures.groupBy("_tag", "bands").agg(
                F.min("_id").alias("_id"), count("*").alias("copies")
            )
        )
        candidates = (
            stage(_find_candidates(distinct_signatures, similarity))
            .join(keyed_texts.drop("doc_id"), DOC_KEY_COLUMNS)
            .dropDuplicates(DOC_KEY_COLUMNS)
        )
        clustered = cluster_fn(
            stage(candidates.withColumn("bytes", octet_length("text"))), similarity
        )
        assignments = distinct_signatures.select(
            "_tag", collision_guard, "copies", struct(*DOC_KEY_COLUMNS).alias("node")
        ).join(clustered, "node", "left")
        assignments = stage(
            assignments.filter(
                (coalesce("similar_rows", "copies") > 1) | (col("root") != col("node"))
            )
        )
    return join_skewed_groups(
        signatures.select(*DOC_KEY_COLUMNS, "doc_id", collision_guard),
        assignments,
        ["_tag", "guard"],
        "copies",
        "left",
    ).select(
        *DOC_KEY_COLUMNS,
        "doc_id",
        coalesce("root", "node", struct(*DOC_KEY_COLUMNS)).alias("root"),
        (coalesce("similar_rows", "copies", lit(1)) - 1).alias("n_links"),
    )


def _cluster_with_link_counts(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each candidate's ``node``, cluster ``root`` and ``similar_rows`` count, which includes its own rows."""

    def verify_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _count_links_in_tile(
            tile.sort_by([(name, "ascending") for name in DOC_KEY_COLUMNS]),
            *key,
            similarity,
        )

    ngram_set_keys = stage(_add_ngram_set_keys(candidates, similarity))
    agg_exprs = [
        F.min("node").alias("node"),
        F.sum("copies").alias("rows"),
        count("*").alias("texts"),
    ]
    equivalence_groups = stage(ngram_set_keys.groupBy("shape").agg(*agg_exprs))
    texts = candidates.join(
        equivalence_groups.select("node.*", "rows"), DOC_KEY_COLUMNS
    )
    cliques = stage(_find_cliques(texts, similarity))
    tiles = _replicate_to_tiles(
        texts.join(cliques.drop("rows"), DOC_KEY_COLUMNS, "left"), similarity
    )
    tile_link_counts = tiles.groupBy("cell", "low_block", "high_block").applyInArrow(
        verify_tile, _LINK_COUNT_SCHEMA
    )
    link_counts = stage(tile_link_counts.unionByName(_count_clique_links(cliques)))
    clustered = stage(
        equivalence_groups.join(
            link_counts.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(find_component_roots(link_counts.select("node", "root")), "node", "left")
        .withColumn("similar_rows", coalesce("links", lit(0)) + col("rows"))
        .select(
            "shape", "texts", coalesce("root", "node").alias("root"), "similar_rows"
        )
    )
    return join_skewed_groups(ngram_set_keys, clustered, ["shape"], "texts").select(
        "node", "root", "similar_rows"
    )


def _cluster_without_link_counts(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Like ``_cluster_with_link_counts``, but return only non-root candidates, with null ``similar_rows``."""

    def build_forests(tiles: DataFrame) -> DataFrame:
        def verify_tile(tile: pa.Table) -> pa.Table:
            return _build_tile_forest(
                tile.sort_by([(name, "ascending") for name in DOC_KEY_COLUMNS]),
                similarity,
            )

        projected = tiles.select(
            "cell", "block", "lot", "is_left", "is_right", *DOC_KEY_COLUMNS, "text"
        )
        return projected.groupBy("cell", "block", "lot").applyInArrow(
            verify_tile, _FOREST_SCHEMA
        )

    def assign_tile(
        df: DataFrame,
        block: Column,
        outlier_block: Column,
        is_left: bool,
        is_right: bool,
    ) -> DataFrame:
        return df.withColumns(
            {
                "block": block,
                "lot": outlier_block,
                "is_left": lit(is_left),
                "is_right": lit(is_right),
            }
        )

    block_assignments = _assign_blocks(candidates.drop("leaders"), similarity)
    all_blocks = indices(col("blocks"))
    roots = find_component_roots(
        build_forests(
            assign_tile(block_assignments, _explode_target_blocks(), lit(0), True, True)
        )
    )

    members = (
        block_assignments.filter(col("blocks") > 1)
        .withColumn("node", struct(*DOC_KEY_COLUMNS))
        .join(roots, "node", "left")
    )
    members = members.withColumn("root", coalesce("root", "node"))
    cluster_sizes = members.groupBy("cell", "root").agg(
        count("*").alias("texts"), F.sum("bytes").alias("bytes")
    )
    largest_cluster = F.max(struct("texts", "bytes", "root"))
    num_outlier_blocks = _compute_block_count(
        F.sum("texts") - largest_cluster["texts"],
        F.sum("bytes") - largest_cluster["bytes"],
        similarity,
    )
    agg_exprs = [
        largest_cluster["root"].alias("main"),
        num_outlier_blocks.alias("lots"),
        F.sum("texts").alias("seated"),
    ]
    multi_cluster_cells = stage(
        cluster_sizes.groupBy("cell").agg(*agg_exprs).filter(col("lots") > 0)
    )
    if not multi_cluster_cells.isEmpty():
        members = join_skewed_groups(members, multi_cluster_cells, ["cell"], "seated")
        outliers = members.filter(col("root") != col("main"))
        outlier_block = pmod(xxhash64("_tag"), "lots")
        tiles = assign_tile(
            outliers, explode(all_blocks), outlier_block, True, False
        ).unionByName(
            assign_tile(
                members, col("block"), explode(indices(col("lots"))), False, True
            )
        )
        roots = find_component_roots(roots.unionByName(build_forests(tiles)))
    return roots.withColumn("similar_rows", lit(None).cast("bigint"))


def _compute_band_hashes(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Replace each text with its MinHash band hashes. Each odd multiplier is a permutation of the 32-bit values."""
    num_bands, rows_per_band = similarity.banding()
    multipliers = np.array(
        [
            xxhash.xxh3_64_intdigest(b"%d" % seed) | 1
            for seed in range(num_bands * rows_per_band)
        ],
        np.uint64,
    )
    hashes, counts = ngram_hashes(batch["text"], similarity.ngram)
    hashes32 = (hashes >> np.uint64(32)).astype(np.uint32)
    offsets = sizes_to_offsets(counts)[:-1]
    minhashes = np.column_stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, offsets)
            for multiplier in multipliers.astype(np.uint32)
        ]
    )
    band_hashes = (
        (minhashes * multipliers).reshape(-1, rows_per_band).sum(axis=1).view(np.int64)
    )
    band_lists = pa.ListArray.from_arrays(
        np.arange(len(batch) + 1, dtype=np.int32) * num_bands, band_hashes
    )
    return batch.drop_columns("text").append_column("bands", band_lists)


def _find_candidates(
    distinct_signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the texts that share an LSH bucket, with their ``cells`` and their bucket ``leaders`` for every band."""
    band_entries = distinct_signatures.select(
        *DOC_KEY_COLUMNS, "copies", posexplode("bands").alias("band", "bucket")
    )
    buckets = band_entries.groupBy("bucket").agg(
        F.min("_tag").alias("leader"), count("*").alias("count")
    )
    members = join_skewed_groups(
        band_entries, stage(buckets.filter(col("count") > 1)), ["bucket"], "count"
    )
    leader_by_band = map_from_entries(collect_set(struct("band", "leader")))
    num_bands = lit(similarity.banding()[0])
    # A text in a singleton bucket is its own leader.
    leaders = let(
        leader_by_band,
        lambda lookup: transform(
            indices(num_bands), lambda band: coalesce(lookup[band], "_tag")
        ),
    )
    agg_exprs = [leaders.alias("leaders"), collect_set("leader").alias("cells")]
    return members.groupBy(*DOC_KEY_COLUMNS, "copies").agg(*agg_exprs)


def _add_ngram_set_keys(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each candidate's ``node``, ``copies`` and ``shape``, a grouping key shared only by equivalent texts.

    The key is the text's n-gram count plus a hash of the n-grams it shares with other texts. Texts with too many
    unique n-grams to be similar to each other must not be grouped, so their hash covers all n-grams.
    """

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            hashes, counts = ngram_hashes(batch["text"], similarity.ngram)
            hash_lists = pa.ListArray.from_arrays(
                sizes_to_offsets(counts).astype(np.int32), hashes.view(np.int64)
            )
            yield batch.drop_columns("text").append_column("grams", hash_lists)

    hashed = candidates.select(*DOC_KEY_COLUMNS, "copies", "text").mapInArrow(
        hash_ngrams, _NGRAM_HASH_SCHEMA
    )
    ngrams = hashed.select(
        *DOC_KEY_COLUMNS, "copies", explode(array_distinct("grams")).alias("gram")
    )
    ngram_stats = ngrams.groupBy(*DOC_KEY_COLUMNS, "copies").agg(
        count("*").alias("size"), bit_xor("gram").alias("all_hash")
    )
    doc_frequencies = ngrams.groupBy("gram").agg(
        count("*").alias("count"),
        *(F.min(name).alias(name) for name in DOC_KEY_COLUMNS),
    )
    unique_ngram_stats = (
        doc_frequencies.filter("count = 1")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(count("*").alias("own"), bit_xor("gram").alias("own_hash"))
    )
    is_collapsible = (col("size") - col("own")) / (
        col("size") + col("own")
    ) >= similarity.threshold
    shared_hash = col("all_hash").bitwiseXOR(
        when(is_collapsible, col("own_hash")).otherwise(0)
    )
    ngram_set_key = struct("size", shared_hash.alias("hash"))
    return ngram_stats.join(unique_ngram_stats, DOC_KEY_COLUMNS, "left").select(
        struct(*DOC_KEY_COLUMNS).alias("node"), "copies", ngram_set_key.alias("shape")
    )


def _compute_block_count(
    num_texts: Column, num_bytes: Column, similarity: SimilarityConfig
) -> Column:
    return least(
        ceil(greatest(num_texts / similarity.block_size, num_bytes / _BLOCK_BYTES)),
        num_texts,
    )


def _assign_blocks(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each text a ``block`` in each of its cells. Cells with multiple ``blocks`` also get a text ``count``."""
    cell_members = texts.withColumn("cell", explode("cells"))
    num_blocks = _compute_block_count(count("*"), F.sum("bytes"), similarity)
    cell_stats = cell_members.groupBy("cell").agg(
        count("*").alias("count"), num_blocks.alias("blocks")
    )
    members_with_stats = join_skewed_groups(
        cell_members.drop("cells"),
        stage(cell_stats.filter(col("blocks") > 1)),
        ["cell"],
        "count",
        "left",
    )
    return members_with_stats.fillna({"blocks": 1}).withColumn(
        "block", pmod("_tag", "blocks")
    )


def _is_cell_sample() -> Column:
    return pmod(xxhash64("cell", "_tag"), "count") < _SAMPLES_PER_CELL


def _explode_target_blocks() -> Column:
    """Emit one row per target block: every block in the cell for a sampled text, otherwise only its assigned block."""
    return explode(
        when(_is_cell_sample(), indices(col("blocks"))).otherwise(array("block"))
    )


def _find_cliques(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the texts that belong to a ``clique``, with their ``rows``. Each is tested only in its largest cell."""

    def find_members(block: pa.Table) -> pa.Table:
        return _find_clique_in_block(block, similarity)

    block_assignments = _assign_blocks(
        texts.select(*DOC_KEY_COLUMNS, "cells", "bytes"), similarity
    ).filter(col("blocks") > 1)
    largest_cells = stage(
        block_assignments.groupBy(*DOC_KEY_COLUMNS).agg(
            F.max(struct("count", "cell", "blocks", "block")).alias("home")
        )
    )
    replicated = texts.join(
        largest_cells.select(*DOC_KEY_COLUMNS, "home.*"), DOC_KEY_COLUMNS
    ).withColumn("visited", _explode_target_blocks())
    flag_columns = [
        _is_cell_sample().alias("is_delegate"),
        (col("visited") == col("block")).alias("is_own"),
    ]
    blocks = replicated.select(
        col("cell").alias("clique"),
        "visited",
        *flag_columns,
        *DOC_KEY_COLUMNS,
        "rows",
        "text",
    )
    return blocks.groupBy("clique", "visited").applyInArrow(
        find_members, _CLIQUE_SCHEMA
    )


def _count_clique_links(cliques: DataFrame) -> DataFrame:
    """Return each member's ``node``, its ``links`` count within the clique, and the smallest member key as ``root``."""
    agg_exprs = [
        count("*").alias("count"),
        F.sum("rows").alias("all_rows"),
        F.min(struct(*DOC_KEY_COLUMNS)).alias("root"),
    ]
    members = join_skewed_groups(
        cliques, stage(cliques.groupBy("clique").agg(*agg_exprs)), ["clique"], "count"
    )
    return members.select(
        struct(*DOC_KEY_COLUMNS).alias("node"),
        "root",
        (col("all_rows") - col("rows")).alias("links"),
    )


def _replicate_to_tiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replicate each text to every tile that includes its block.

    A cell's ``inner`` blocks hold its largest clique. They are numbered after the ``outer`` blocks and are paired
    only with those.
    """
    cell_members = texts.withColumn("cell", explode("cells")).drop("cells")
    clique_sizes = cell_members.groupBy("cell", "clique").agg(
        count("*").alias("texts"), F.sum("bytes").alias("bytes")
    )
    largest_clique = F.max(
        when(isnotnull("clique"), struct("texts", "bytes", "clique"))
    )
    inner_texts, inner_bytes = (
        coalesce(largest_clique[name], lit(0)) for name in ("texts", "bytes")
    )
    cell_stats = clique_sizes.groupBy("cell").agg(
        F.sum("texts").alias("count"),
        largest_clique["clique"].alias("main"),
        _compute_block_count(inner_texts, inner_bytes, similarity).alias("inner"),
        _compute_block_count(
            F.sum("texts") - inner_texts, F.sum("bytes") - inner_bytes, similarity
        ).alias("outer"),
    )
    num_inner = col("inner")
    num_outer = col("outer")
    is_inner = col("clique") == col("main")
    return (
        join_skewed_groups(
            cell_members,
            stage(cell_stats.filter((num_inner > 0) | (num_outer > 1))),
            ["cell"],
            "count",
            "left",
        )
        .fillna({"inner": 0, "outer": 1})
        .withColumn(
            "block",
            when(is_inner, num_outer + pmod("_tag", num_inner)).otherwise(
                pmod("_tag", num_outer)
            ),
        )
        .withColumn(
            "partner",
            explode(
                indices(when(is_inner, num_outer).otherwise(num_outer + num_inner))
            ),
        )
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .select(
            "cell",
            "low_block",
            "high_block",
            "block",
            *DOC_KEY_COLUMNS,
            "rows",
            "clique",
            "leaders",
            "text",
        )
    )


def _find_clique_in_block(block: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the block's own texts that are in the clique. All blocks of a cell share one sample, hence one centroid.

    Two texts containing a and b of the centroid's c n-grams share at least a + b - c n-grams. A text is included if
    this lower bound makes it similar to a text with the same counts. The bound for any two included texts then lies
    between their individual bounds.
    """
    ngram_ids, text_ids = _build_ngram_postings(
        block["text"].combine_chunks(), similarity.ngram
    )
    is_sample = block["is_delegate"].to_numpy()
    in_centroid = 2 * np.bincount(ngram_ids, is_sample[text_ids]) > is_sample.sum()
    min_intersection = (
        2 * np.bincount(text_ids, in_centroid[ngram_ids]) - in_centroid.sum()
    )
    in_clique = (
        min_intersection / (2 * np.bincount(text_ids) - min_intersection)
        >= similarity.threshold
    )
    return block.select([*DOC_KEY_COLUMNS, "rows", "clique"]).filter(
        in_clique & block["is_own"].to_numpy()
    )


def _count_links_in_tile(
    tile: pa.Table,
    cell: pa.Scalar,
    low_block: pa.Scalar,
    high_block: pa.Scalar,
    similarity: SimilarityConfig,
) -> pa.Table:
    """Return the link count and local component root of each text in the tile that has links outside its clique."""
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block.as_py())
        for block in (low_block, high_block)
    )
    is_similar = (
        _compute_jaccard_matrix(
            tile["text"].combine_chunks(), left, right, similarity.ngram
        )
        >= similarity.threshold
    )
    src, dst = np.nonzero(
        np.triu(is_similar, 1) if low_block == high_block else is_similar
    )
    src, dst = left[src], right[dst]
    not_same_clique = (
        pc.not_equal(tile["clique"].take(src), tile["clique"].take(dst))
        .fill_null(True)
        .to_numpy()
    )
    leaders = (
        tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    src, dst = _filter_pairs_owned_by_cell(
        cell.as_py(), leaders, src[not_same_clique], dst[not_same_clique]
    )

    row_counts = tile["rows"].to_numpy()
    link_counts = np.bincount(src, row_counts[dst], len(tile)) + np.bincount(
        dst, row_counts[src], len(tile)
    )
    keys = tile.select(DOC_KEY_COLUMNS).to_struct_array()
    roots = keys.take(find_local_roots(len(tile), src, dst))
    return pa.table(
        {"node": keys, "root": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _build_tile_forest(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return each non-root text with its component root, using the links between the tile's left and right sides."""
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    is_similar = (
        _compute_jaccard_matrix(
            tile["text"].combine_chunks(), left, right, similarity.ngram
        )
        >= similarity.threshold
    )
    src, dst = np.nonzero(is_similar)
    keys = tile.select(DOC_KEY_COLUMNS).to_struct_array()
    roots = find_local_roots(len(tile), left[src], right[dst])
    return pa.table({"node": keys, "root": keys.take(roots)}).filter(
        roots < np.arange(len(tile))
    )


def _build_ngram_postings(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (n-gram index, text index) pairs as two parallel arrays, sorted by n-gram."""
    hashes, counts = ngram_hashes(texts, ngram)
    postings = np.sort(
        np.unique(hashes, return_inverse=True)[1] * len(texts)
        + expand_segment_indices(counts)[0]
    )
    return np.divmod(postings[np.diff(postings, prepend=-1) > 0], len(texts))


def _compute_jaccard_matrix(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, ngram: int
) -> np.ndarray:
    """Compute the Jaccard similarity of all ``left``/``right`` pairs from an incidence matrix of shared n-grams."""
    ngram_ids, text_ids = _build_ngram_postings(texts, ngram)
    set_sizes = np.bincount(text_ids)
    is_shared = np.bincount(ngram_ids)[ngram_ids] > 1
    column_ids = np.cumsum(np.diff(ngram_ids[is_shared], prepend=-1) > 0) - 1
    text_ids = text_ids[is_shared]

    intersection = np.zeros((len(left), len(right)))
    chunk_size = max(_MATRIX_CELLS // len(texts), 1)
    num_columns = column_ids.max(initial=-1) + 1
    for start in range(0, num_columns, chunk_size):
        chunk = slice(*np.searchsorted(column_ids, [start, start + chunk_size]))
        matrix = np.zeros(
            (len(texts), min(chunk_size, num_columns - start)), np.float32
        )
        matrix[text_ids[chunk], column_ids[chunk] - start] = 1
        intersection += matrix[left] @ matrix[right].T
    return intersection / (set_sizes[left, None] + set_sizes[right] - intersection)


def _filter_pairs_owned_by_cell(
    cell: int, leaders: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Keep the pairs whose first shared bucket belongs to this cell."""
    is_owned = np.zeros(len(src), bool)
    pending = np.arange(len(src))
    for band_leaders in leaders.T:
        if not len(pending):
            break
        src_leaders = band_leaders[src[pending]]
        same_bucket = src_leaders == band_leaders[dst[pending]]
        is_owned[pending[same_bucket & (src_leaders == cell)]] = True
        pending = pending[~same_bucket]
    return src[is_owned], dst[is_owned]
