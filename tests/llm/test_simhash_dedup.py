"""Tests that SimHash deduplication with fuzzy keys finds the same components as an all-pairs comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from itinera.llm import golay, queries, simhash_dedup
from itinera.llm.documents import read_documents
from itinera.llm.simhash_dedup import (
    SimHashConfig,
    drop_near_duplicates,
    find_fingerprint_roots,
    near_duplicates,
)
from itinera.scale.frames import literal_frame
from tests.llm.corpora import (
    to_multiset,
    corpus,
    edge_case_documents,
    prose,
    replace_random_words,
    write_corpus,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_connected_components(
    labelled_fingerprints: list[tuple], radius: int = 2
) -> dict[int, object]:
    """Map each fingerprint to the first label in the list that belongs to its connected component."""
    labels, unvisited = {}, {value for _, value in labelled_fingerprints}
    for label, start in labelled_fingerprints:
        stack = [start] if start in unvisited else []
        while stack:
            current = stack.pop()
            neighbours = {
                other
                for other in unvisited
                if ((current ^ other) % 2**64).bit_count() <= radius
            }
            labels |= dict.fromkeys(neighbours, label)
            unvisited -= neighbours
            stack += neighbours
    return labels


def reference_simhash_dedup(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    component_ids = label_connected_components(
        sorted(fingerprints, key=lambda row: (row[0] is None, row[0] or 0))
    )
    return [
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in fingerprints
    ]


def flip_random_bits(
    rng: random.Random, value: int, bits: list[int], count: int
) -> int:
    return (
        value % 2**64 ^ sum(1 << bit for bit in rng.sample(bits, count)) ^ 2**63
    ) - 2**63


def test_golay_decodes_every_word_to_codeword_within_three_bits():
    words = np.arange(1 << 23)
    assert np.bitwise_count(golay.CODEWORDS[golay.decode(words)] ^ words).max() == 3
    assert np.bitwise_count(golay.CODEWORDS[1:]).min() == 7


def test_fingerprints_within_two_bits_share_fuzzy_key_and_distortion():
    error_masks = [
        sum(1 << bit for bit in bits)
        for count in range(3)
        for bits in combinations(range(64), count)
    ]
    for value in (
        0,
        2**64 - 1,
        *(random.Random(seed).getrandbits(64) for seed in range(4)),
    ):
        distortions, keys = golay.compute_fuzzy_keys(
            (np.array(error_masks, np.uint64) ^ np.uint64(value)).view(np.int64)
        )
        original_pairs = set(zip(distortions[0].tolist(), keys[0].tolist()))
        assert all(
            original_pairs.intersection(zip(*other))
            for other in zip(distortions.tolist(), keys.tolist())
        )
        assert max(len(set(row)) for row in keys.tolist()) <= 33


@pytest.mark.parametrize("radius, share_size", [(2, 8), (1, 256)])
def test_roots_match_reference_with_dense_cluster_chain_and_near_misses(
    strained, radius, share_size
):
    rng, bits = random.Random(radius), list(range(64))
    centres = [rng.getrandbits(64) - 2**63 for _ in range(150)]
    values = {
        *centres,
        *(flip_random_bits(rng, centre, bits, rng.randint(1, 3)) for centre in centres),
    }
    values |= {
        flip_random_bits(rng, centres[0], bits[::3], rng.randint(1, 6))
        for _ in range(1200)
    }
    for _ in range(30):
        centres.append(flip_random_bits(rng, centres[-1], bits, 2))
    values = sorted(values.union(centres))
    fingerprints_df = literal_frame(strained, zip(values), "fingerprint bigint")
    expected = [
        pair
        for pair in label_connected_components(
            list(zip(values, values)), radius
        ).items()
        if pair[0] != pair[1]
    ]
    assert to_multiset(
        find_fingerprint_roots(
            fingerprints_df, SimHashConfig(radius=radius, share_size=share_size)
        )
    ) == to_multiset(expected)


def test_dense_cluster_is_verified_in_bounded_groups(spark, monkeypatch):
    original_verify = simhash_dedup._verified

    def verify_with_size_check(radius, batches):
        for batch in batches:
            assert max(batch["members"].value_lengths().to_pylist()) < 20 * 16
            yield from original_verify(radius, [batch])

    monkeypatch.setattr(simhash_dedup, "_verified", verify_with_size_check)
    cluster = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(0, 42, 2), count)
    ]
    roots_df = find_fingerprint_roots(
        literal_frame(spark, zip(cluster), "fingerprint bigint"),
        SimHashConfig(share_size=16),
    )
    assert len(cluster) > 1500 and to_multiset(roots_df) == to_multiset(
        (value, 0) for value in cluster[1:]
    )


def test_components_match_reference_with_duplicates_ties_and_edge_cases(
    strained, tmp_path
):
    rng = random.Random(1)
    base_text = prose(rng, 400)
    long_text = prose(rng, 70_000)
    short_texts = [
        "a",
        "A\vb",
        "a b",
        "a b c",
        "a b c d",
        "É b c",
        "é b c",
        "a\x1cb",
        "x " * 50,
    ]
    texts = (
        [base_text] * 300
        + [replace_random_words(rng, base_text, 1) for _ in range(60)]
        + short_texts
        + [long_text, f"{long_text} more"]
    )
    rows = [*edge_case_documents(), *enumerate(rng.sample(texts, len(texts)))]
    assert to_multiset(
        queries.simhash_components(strained, write_corpus(tmp_path, rows))
    ) == to_multiset(reference_simhash_dedup(rows))


def test_components_match_reference_on_stored_corpus(spark, small_dir):
    rows = read_documents(spark, small_dir).select("doc_id", "text").collect()
    assert to_multiset(queries.simhash_components(spark, small_dir)) == to_multiset(
        reference_simhash_dedup(rows)
    )


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_columns(spark):
    docs_df = corpus(spark, edge_case_documents())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [doc_id] for doc_id in (-7, -4, -3, -2, -2, None, 2**62 + 1)
    )


def test_empty_input_has_no_components(spark):
    assert near_duplicates(corpus(spark, [])).isEmpty()


def test_config_rejects_radius_above_two_bits():
    with pytest.raises(ValueError, match="at most 2 bits"):
        SimHashConfig(radius=3)
