"""Tests token alignments and link counts against a reference that encodes whole texts with both tokenizer libraries."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from itinera.llm import queries
from itinera.llm.documents import read_documents
from itinera.llm.fragments import read_tokenizer_model
from itinera.llm.perfect_hash import PerfectHash, build_shard
from itinera.llm.token_alignment import (
    BYTE_LEVEL_MODEL,
    PIECE_MODEL,
    TableLayout,
    count_links,
    parse_groups,
)
from tests.comparing import physical_plan
from tests.llm.corpora import (
    to_multiset,
    corpus,
    edge_case_documents,
    prose,
    write_corpus,
)

METRIC_COLUMNS = ("doc_id", "n_a", "n_b", "n_links", "n_best", "count_sum")


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_level = Tokenizer.from_buffer(read_tokenizer_model(BYTE_LEVEL_MODEL))
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(
        model_proto=read_tokenizer_model(PIECE_MODEL)
    )


def get_alignment_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    byte_level, sp_processor = libraries()
    a_encoding = byte_level.encode(f" {text}", add_special_tokens=False)
    b_ids = sp_processor.encode(text or "")
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if sp_processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(sp_processor.id_to_piece, b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return []
    # Byte-level tokens have one character per byte, so their string length is their byte length.
    end_offsets = [
        list(accumulate(map(len, tokens))) for tokens in (a_encoding.tokens, b_bytes)
    ]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups_by_side = ([[]], [[]])
    for groups, ids, offsets in zip(
        groups_by_side, (a_encoding.ids, b_ids), end_offsets
    ):
        for token_id, end in zip(ids, offsets):
            groups[-1].append(token_id)
            if end in shared_boundaries:
                groups.append([])
    return list(zip(*groups_by_side))[:-1]


def links_of(groups) -> Counter:
    links = Counter()
    for a_counts, b_counts in (map(Counter, group) for group in groups):
        links.update(
            {
                (a_id, b_id): a_counts[a_id] * b_counts[b_id]
                for a_id in a_counts
                for b_id in b_counts
            }
        )
    return links


def reference_token_alignment(rows, training_rows=None) -> tuple[list[tuple], Counter]:
    counts = Counter(
        pair
        for _, text in training_rows or rows
        for pair in links_of(get_alignment_groups(text))
    )
    max_counts = {a_id: count for (a_id, _), count in reversed(counts.most_common())}
    results = []
    for doc_id, text in rows:
        links = links_of(groups := get_alignment_groups(text))
        n_a, n_b = (sum(len(group[side]) for group in groups) for side in (0, 1))
        n_best = sum(
            occurrences
            for pair, occurrences in links.items()
            if counts[pair] == max_counts.get(pair[0])
        )
        count_sum = sum(
            occurrences * counts[pair] for pair, occurrences in links.items()
        )
        results.append((doc_id, n_a, n_b, links.total(), n_best, count_sum, groups))
    return results, counts


def report(rows) -> list[tuple]:
    def hash_groups(groups) -> str:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        return hashlib.sha256(serialized.encode()).hexdigest() if groups else ""

    return [
        (*row[:3], len(row[6]), *row[3:6], hash_groups(row[6]))
        for row in reference_token_alignment(rows)[0]
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 50, 100_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(count):
    keys = np.random.default_rng(count).permutation(count) * 2
    perfect_hash = PerfectHash(np.array([count]), *build_shard(keys))
    matched_indices, slots = perfect_hash.find(np.arange(2 * count + 9))
    assert matched_indices.tolist() == sorted(keys) and sorted(slots) == list(
        range(count)
    )


def test_alignment_matches_reference_on_edge_case_texts(spark, tmp_path):
    rng = random.Random(1)
    alphabet = [
        *"   aeinst''.,-=\n\r\t01é語\0\x01\x1c\x7f\x85\xa0\u180e\u2028\u3000",
        "'ll",
        "ü",
        "\N{GRINNING FACE}",
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(3000)
    ]
    special_texts = [
        "<|endoftext|> <s></s> <unk> <0x41>",
        "a▁b",
        "▁",
        " ",
        "x" + " " * 70,
    ]
    long_texts = [
        "a" * 50_000,
        "=" * 30_001,
        prose(rng, 3000).replace(" ", ""),
        prose(rng, 80_000),
    ]
    rows = [
        *edge_case_documents(),
        *enumerate(random_texts + special_texts + long_texts),
    ]
    assert to_multiset(
        queries.aligned_tokens(spark, write_corpus(tmp_path, rows))
    ) == to_multiset(report(rows))


def test_report_matches_reference_on_stored_corpus_without_shuffle(spark, small_dir):
    result_df = queries.aligned_tokens(spark, small_dir)
    assert "Exchange" not in physical_plan(result_df)
    assert to_multiset(result_df) == to_multiset(
        report(read_documents(spark, small_dir).select("doc_id", "text").collect())
    )


def test_multipart_table_matches_reference_counts_and_excludes_unseen_pairs(strained):
    rng = random.Random(2)
    training_rows = [
        *edge_case_documents(),
        *enumerate(prose(rng, 30) for _ in range(40)),
    ]
    query_rows = [*training_rows, (99, f"Wholly unheard-of vocabulary {prose(rng, 5)}")]
    expected, counts = reference_token_alignment(query_rows, training_rows)
    layout = TableLayout(
        shard_pairs=len(counts) // 8, part_pairs=len(counts) // 2, fan_in=2
    )
    table = count_links(corpus(strained, training_rows), layout=layout)

    assert len(table.parts) > 1
    assert to_multiset(table.pairs()) == to_multiset(
        (*pair, count) for pair, count in counts.items()
    )
    assert to_multiset(
        table.align(corpus(strained, query_rows)).select(
            *METRIC_COLUMNS, parse_groups(col("groups"))
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(3, "▁")]])
def test_corpus_without_tokens_returns_zero_counts(spark, tmp_path, rows):
    expected = [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows]
    assert to_multiset(
        queries.aligned_tokens(spark, write_corpus(tmp_path, rows))
    ) == to_multiset(expected)


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_links(corpus(spark, []), model_a="word_bpe_49k.json")
