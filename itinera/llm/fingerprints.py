"""SimHash fingerprints and Hamming radius search, implemented entirely with built-in Spark functions.

Fingerprinting follows Charikar (2002). The search uses the permuted block tables from Manku, Jain and Das Sarma,
"Detecting Near-Duplicates for Web Crawling" (2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    inline_outer,
    least,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from itinera.llm.documents import indices, join_skewed_groups, let, text_or_empty
from itinera.sources.storage import stage

FINGERPRINT_BITS = 64
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Longer words are rarer and more informative, up to about this many characters.
MAX_WORD_WEIGHT = 12

# Maximum fingerprints from one bucket to collect into a row. Approximate, because chunks are assigned by hash.
_CHUNK_SIZE = 128


def compute_simhashes(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keys`` and 64-bit SimHash ``fingerprint`` of each document. Similar texts differ in few bits.

    Each bit is a weighted majority vote over the hashes of the distinct lowercased words. A word's weight is its
    capped length times floor(1 + log2(term frequency)), so a fingerprint does not depend on the rest of the corpus.
    Ties produce a 0 bit, and text that is null, empty or has no words gets fingerprint 0. Null keys are preserved.
    Rows with identical keys and text are collapsed into one.
    """
    words = sort_array(regexp_extract_all(lower(text_or_empty()), lit(WORD_PATTERN), 0))
    tokenized_df = docs.select(
        struct(*keys).alias("keys"),
        xxhash64(text_or_empty()).alias("tag"),
        words.alias("words"),
    )
    terms_df = tokenized_df.select(
        "keys", "tag", inline_outer(let(col("words"), _compute_term_weights))
    )
    # Each sum packs the totals for two bits, one per 32-bit half. A text's total weight never exceeds its length.
    packed_sums = [
        expr(f"sum((shiftright(hash, {bit}) & {1 << 32 | 1}) * weight) AS lane{bit}")
        for bit in range(32)
    ]
    weights_df = terms_df.groupBy("keys", "tag").agg(
        F.sum("weight").alias("cast_votes"), *packed_sums
    )
    bit_weights = [
        f"(shiftright(lane{bit % 32}, {bit // 32 * 32}) & {2**32 - 1})"
        for bit in range(FINGERPRINT_BITS)
    ]
    binary_digits = ", ".join(
        f"if(2 * {bit_weight} > cast_votes, '1', '0')"
        for bit_weight in reversed(bit_weights)
    )
    return weights_df.selectExpr(
        "keys.*", f"bigint(conv(concat({binary_digits}), 2, -10)) AS fingerprint"
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def add_near_duplicate_counts(
    fingerprints_df: DataFrame,
    radius: int = 3,
    key_blocks: int = 3,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """For each ``doc_id`` and ``fingerprint``, count the near-duplicates within Hamming distance ``radius``.

    ``n_near`` excludes the row itself, and ``first_near_id`` is the smallest id among the row and its near-duplicates.
    Both are null for a null fingerprint. ``fingerprints_df`` is read twice, so it should be materialized. Any
    ``extra_columns`` are passed through.
    """
    fingerprints_df = fingerprints_df.select("doc_id", "fingerprint", *extra_columns)
    neighbour_list = coalesce("neighbours", array())
    neighbour_stats = neighbours(fingerprints_df, radius, key_blocks).select(
        "fingerprint",
        "copies",
        aggregate(
            neighbour_list,
            col("copies") - 1,
            lambda acc, neighbour: acc + neighbour["copies"],
        ).alias("n_near"),
        least("first_id", array_min(neighbour_list["first_id"])).alias("first_near_id"),
    )
    joined_df = join_skewed_groups(
        fingerprints_df, stage(neighbour_stats), ["fingerprint"], "copies", "left"
    )
    return joined_df.select(
        "doc_id", "fingerprint", "n_near", "first_near_id", *extra_columns
    )


def neighbours(
    fingerprints_df: DataFrame, radius: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``copies``, ``first_id`` and ``neighbours``.

    ``neighbours`` lists all other fingerprints within ``radius`` bits in ascending order, each with its own ``copies``
    and ``first_id``, or is null if there are none. Its length is bounded only by the radius. The bits are split into
    ``radius + key_blocks`` blocks, so any two neighbours match on at least ``key_blocks`` blocks and share a bucket in
    the table keyed on those blocks. Increasing ``key_blocks`` produces more tables with sparser buckets.
    """
    masks = build_table_masks(radius, key_blocks)
    grouped = fingerprints_df.dropna(subset="fingerprint").groupBy("fingerprint")
    distinct_df = stage(
        grouped.agg(count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    )
    query_fingerprint = col("member.fingerprint")

    def is_first_match(candidate: Column) -> Column:
        diff_bits = query_fingerprint.bitwiseXOR(candidate["fingerprint"])
        first_table = array_position(array(*map(diff_bits.bitwiseAND, masks)), 0) - 1
        return when(
            bit_count(diff_bits) <= radius,
            (diff_bits != 0) & (first_table == col("table")),
        )

    candidates_df = _build_chunk_pairs(distinct_df, masks).select(
        "table", "others", explode("members").alias("member")
    )
    matches_df = candidates_df.select(
        query_fingerprint.alias("fingerprint"),
        F.filter("others", is_first_match).alias("near"),
    )
    neighbours_df = matches_df.groupBy("fingerprint").agg(
        sort_array(flatten(collect_list("near"))).alias("neighbours")
    )
    return distinct_df.join(
        neighbours_df.filter(size("neighbours") > 0), "fingerprint", "left"
    )


def build_table_masks(radius: int, key_blocks: int) -> list[Column]:
    """Return one bitmask per table, selecting the leading blocks of that table's permutation."""
    num_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or num_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"Cannot cut {FINGERPRINT_BITS} bits into a radius of {radius} and {key_blocks} key blocks"
        )
    block_masks = [
        (1 << FINGERPRINT_BITS * (block + 1) // num_blocks)
        - (1 << FINGERPRINT_BITS * block // num_blocks)
        for block in range(num_blocks)
    ]
    masks = (sum(combination) for combination in combinations(block_masks, key_blocks))
    return [
        lit(mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)).cast("bigint")
        for mask in masks
    ]


def _compute_term_weights(words: Column) -> Column:
    """Return the ``hash`` and ``weight`` of each distinct word in a sorted array."""
    run_ends = F.filter(
        indices(size(words)), lambda i: ~words[i].eqNullSafe(get(words, i + 1))
    )

    def build_term(run_end: Column, prev_run_end: Column) -> Column:
        term_frequency = run_end - coalesce(prev_run_end, lit(-1))
        weight = least(length(words[run_end]), lit(MAX_WORD_WEIGHT)) * length(
            F.bin(term_frequency)
        )
        return struct(xxhash64(words[run_end]).alias("hash"), weight.alias("weight"))

    return let(
        run_ends,
        lambda ends: transform(ends, lambda end, i: build_term(end, get(ends, i - 1))),
    )


def _build_chunk_pairs(distinct_df: DataFrame, masks: list[Column]) -> DataFrame:
    """Split buckets with multiple fingerprints into chunks and self-join them into (``members``, ``others``) pairs."""
    bucket_keys = ["table", "prefix"]
    prefixes = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    entries_df = distinct_df.select(
        struct("*").alias("member"), posexplode(prefixes).alias(*bucket_keys)
    )
    candidate_buckets = stage(
        entries_df.groupBy(*bucket_keys).count().filter(col("count") > 1)
    )
    chunks_df = (
        join_skewed_groups(entries_df, candidate_buckets, bucket_keys, "count")
        .withColumn("chunks", ceil(col("count") / _CHUNK_SIZE).cast("int"))
        .groupBy(
            *bucket_keys,
            "chunks",
            pmod(F.hash("member.fingerprint"), "chunks").alias("chunk"),
        )
        .agg(collect_list("member").alias("members"))
        .select(
            *bucket_keys,
            "chunk",
            explode(indices(col("chunks"))).alias("partner"),
            "members",
        )
    )
    return chunks_df.join(
        chunks_df.toDF(*bucket_keys, "partner", "chunk", "others"),
        [*bucket_keys, "chunk", "partner"],
    )
