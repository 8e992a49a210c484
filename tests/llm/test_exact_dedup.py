"""Tests for exact deduplication using Golomb-coded hashes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from itinera.llm import exact_dedup, golomb
from tests.llm.corpora import to_multiset, corpus, edge_case_documents


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@settings(database=None, deadline=None)
@given(st.sets(st.integers(0, 2**62) | st.integers(0, 40), min_size=1))
def test_golomb_coding_is_lossless(numbers):
    assert golomb.unpack(golomb.pack(np.array(sorted(numbers)))).tolist() == sorted(
        numbers
    )


def test_golomb_coding_overhead_is_under_two_bits_per_value():
    numbers = np.unique(np.random.default_rng(1).integers(0, 10_000 << 12, 10_000))
    assert len(golomb.pack(numbers)) * 8 / len(numbers) < 14


@pytest.mark.parametrize("false_alarms", [0.001, 20])
def test_duplicate_groups_are_exact_despite_hash_collisions(strained, false_alarms):
    rng = random.Random(1)
    texts = (
        ["hot"] * 600
        + [f"text {rng.randrange(700)}" for _ in range(900)]
        + ["Hot", "hot ", *["long" * 10**5] * 2]
    )
    rows = [*edge_case_documents(), *enumerate(rng.sample(texts, len(texts)))]
    assert to_multiset(
        exact_dedup.find_exact_duplicates(corpus(strained, rows), false_alarms)
    ) == to_multiset(reference_exact_dedup(rows))


def test_prefilter_has_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_verify", lambda screened_df: screened_df.dropna(subset="suspect")
    )
    rows = [(doc_id, f"text {doc_id % 2990}") for doc_id in range(3000)]
    assert 20 <= exact_dedup.find_exact_duplicates(corpus(spark, rows)).count() < 40


def test_empty_input_returns_no_groups(spark):
    assert exact_dedup.find_exact_duplicates(corpus(spark, [])).isEmpty()
