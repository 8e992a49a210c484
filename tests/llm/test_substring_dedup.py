"""Tests that sharded suffix array deduplication removes the same bytes as a brute-force sliding-window count."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from itinera.llm import queries, substring_dedup
from itinera.llm.documents import read_documents
from itinera.llm.substring_dedup import remove_repeated_strings
from itinera.llm.suffix_array import lcp_array, suffix_array
from tests.llm.corpora import (
    to_multiset,
    corpus,
    edge_case_documents,
    prose,
    replace_random_words,
)


def reference_substring_dedup(rows, length: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[start : start + length]
        for _, data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                remaining_bytes,
            )
        )
    return results


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2, 200, 255]), min_size=1, max_size=80).map(bytes),
    st.integers(1, 90),
)
def test_two_stage_sort_orders_all_suffixes(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert lcp_array(data, order, depth).tolist() == [0, *lcp_lengths]


@pytest.mark.parametrize("length", [12, 200])
def test_removals_match_reference_with_skewed_anchors_and_periodic_texts(
    strained, length
):
    rng = random.Random(length)
    passage = prose(rng, 60)
    line = prose(rng, 16)
    long_text = prose(rng, 20_000)
    boundary_text = "".join(rng.choices("ABCDEFGH", k=2 * length - 1))
    texts = [
        *(
            f"{prose(rng, 30)} {passage} {prose(rng, 30)} {line} {prose(rng, 20)}"
            for _ in range(60)
        ),
        *(replace_random_words(rng, passage, 1) for _ in range(30)),
        *[prose(rng, 40)] * 300,
        *(
            f"{delimiter}{boundary_text[:length]}{delimiter} {delimiter}{boundary_text[length:]}{delimiter}"
            for delimiter in "<>"
        ),
        *(
            "1" * length,
            "2" * (length + 1),
            "34" * (length // 2) + "3",
            "56" * (length // 2 + 1),
            "7" * 100_000,
        ),
        long_text + long_text[5000:5300],
    ]
    rows = [*edge_case_documents(), *enumerate(texts)]
    result_df = remove_repeated_strings(corpus(strained, rows), length, shard_size=20)
    assert to_multiset(result_df) == to_multiset(
        reference_substring_dedup(rows, length)
    )


def test_searched_bytes_scale_linearly_with_near_duplicate_count(spark, monkeypatch):
    rng = random.Random(3)
    original_search = substring_dedup._search
    searched_bytes = Counter()
    base_text = prose(rng, 120)

    def search_and_count_bytes(pieces, length, shard_size):
        searched_bytes[num_docs] += pieces.selectExpr(
            "coalesce(sum(length(bytes)), 0)"
        ).first()[0]
        return original_search(pieces, length, shard_size)

    monkeypatch.setattr(substring_dedup, "_search", search_and_count_bytes)
    for num_docs in (450, 900, 4500):
        rows = list(
            enumerate(replace_random_words(rng, base_text, 1) for _ in range(num_docs))
        )
        result_df = remove_repeated_strings(corpus(spark, rows))
    assert to_multiset(result_df) == to_multiset(reference_substring_dedup(rows, 200))
    assert all(
        total / num_docs < 1.5 * searched_bytes[450] / 450
        for num_docs, total in searched_bytes.items()
    )


def test_removes_thousands_of_repeats_from_multi_megabyte_text(spark):
    rng = random.Random(4)
    passages = [rng.randbytes(200).hex() for _ in range(5000)]
    rows = [(1, "<".join(passages)), (2, ">".join(passages))]
    spans = [(start, start + 400) for start in range(0, 401 * 5000, 401)]
    expected = [
        (doc_id, len(text), spans, text[400].encode() * 4999) for doc_id, text in rows
    ]
    assert to_multiset(remove_repeated_strings(corpus(spark, rows))) == to_multiset(
        expected
    )


def test_report_matches_reference_on_stored_corpus(spark, small_dir):
    rows = read_documents(spark, small_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in reference_substring_dedup(rows, 200)
    ]
    assert to_multiset(queries.repeated_strings(spark, small_dir)) == to_multiset(
        expected
    )


def test_empty_input_has_no_repeats(spark):
    assert remove_repeated_strings(corpus(spark, [])).isEmpty()
