"""Tests that SimHash fingerprints and block-table near-duplicate search match brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import xxhash64

from itinera.llm.fingerprints import (
    MAX_WORD_WEIGHT,
    WORD_PATTERN,
    neighbours,
    compute_simhashes,
    build_table_masks,
    add_near_duplicate_counts,
)
from itinera.scale.frames import literal_frame
from tests.comparing import physical_plan
from tests.llm.corpora import (
    to_multiset,
    corpus,
    edge_case_documents,
    prose,
    replace_random_words,
)

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def apart(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(1)
    rows = [
        *edge_case_documents(),
        (1, "tie two"),
        (2, "Very long. " * 100_000 + prose(rng, 3000)),
        (3, prose(rng, 200)),
    ]
    word_counts = {
        text: Counter(regex.findall(WORD_PATTERN, (text or "").lower()))
        for _, text in rows
    }
    words_df = literal_frame(
        spark, [[word] for word in set().union(*word_counts.values())], "word string"
    )
    hashes = dict(words_df.select("word", xxhash64("word")).collect())

    def reference_simhash(text: str | None) -> int:
        weights = {
            word: min(len(word), MAX_WORD_WEIGHT) * count.bit_length()
            for word, count in word_counts[text].items()
        }
        bit_sums = (
            sum(w if hashes[word] >> bit & 1 else -w for word, w in weights.items())
            for bit in range(64)
        )
        return signed(
            sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
        )

    fingerprints_df = compute_simhashes(corpus(spark, rows))
    assert to_multiset(fingerprints_df) == to_multiset(
        (doc_id, reference_simhash(text)) for doc_id, text in set(rows)
    )
    assert not regex.search("Python|Arrow|Pandas", physical_plan(fingerprints_df))


def test_edited_text_has_smaller_hamming_distance_than_unrelated_text(spark):
    rng = random.Random(2)
    text = prose(rng, 400)
    fingerprints = dict(
        compute_simhashes(
            corpus(
                spark,
                enumerate([text, replace_random_words(rng, text, 4), prose(rng, 400)]),
            )
        ).collect()
    )
    assert (
        apart(fingerprints[0], fingerprints[1])
        < 10
        < 18
        < apart(fingerprints[0], fingerprints[2])
    )


def test_near_duplicate_counts_match_brute_force_with_skewed_bucket_and_duplicates(
    strained,
):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(20)]
    dense_cluster = [centres[0] ^ rng.getrandbits(10) for _ in range(700)]
    sparse_clusters = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for centre in centres * 15
    ]
    rows = list(
        enumerate(map(signed, dense_cluster + sparse_clusters + [centres[1]] * 400))
    )

    def compute_expected_row(doc_id: int, fingerprint: int) -> tuple:
        matching_ids = [
            other_id
            for other_id, other_fingerprint in rows
            if apart(fingerprint, other_fingerprint) <= 3
        ]
        return doc_id, fingerprint, len(matching_ids) - 1, min(matching_ids)

    result_df = add_near_duplicate_counts(
        literal_frame(strained, [*rows, (None, None)], FINGERPRINT_SCHEMA)
    )
    assert to_multiset(result_df) == to_multiset(
        [*(compute_expected_row(*row) for row in rows), (None,) * 4]
    )


def test_neighbours_within_radius_are_listed_once(spark):
    fingerprints_df = literal_frame(
        spark,
        [(1, 0), (2, 0), (3, 0b11111), (4, -(2**63)), (5, 0b111111)],
        FINGERPRINT_SCHEMA,
    )
    rows_by_fingerprint = {
        row.fingerprint: row
        for row in neighbours(fingerprints_df, radius=5, key_blocks=1).collect()
    }
    assert to_multiset(rows_by_fingerprint[0].neighbours) == to_multiset(
        [(-(2**63), 1, 4), (0b11111, 1, 3)]
    )
    assert to_multiset(rows_by_fingerprint[0b11111].neighbours) == to_multiset(
        [(0, 2, 1), (0b111111, 1, 5)]
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert add_near_duplicate_counts(compute_simhashes(corpus(spark, []))).isEmpty()


def test_rejects_invalid_radius(spark):
    with pytest.raises(ValueError, match="radius of 64"):
        build_table_masks(64, 1)
