"""Tests that token files contain the same ids as whole-text tokenization and can be memory-mapped."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from itinera.llm import queries
from itinera.llm.documents import read_documents
from itinera.llm.fragments import read_tokenizer_model
from itinera.llm.token_files import (
    DEFAULT_TOKENIZER,
    memory_map_token_file,
    read_token_files,
    word_encoder,
    write_token_files,
)
from tests.llm.corpora import to_multiset, corpus, edge_case_documents, prose

EOS_TOKEN_ID = 1


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_buffer(read_tokenizer_model(DEFAULT_TOKENIZER))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_fragment_encoding_matches_whole_text_encoding(name):
    rng = random.Random(1)
    model = read_tokenizer_model(name)
    alphabet = [
        *"   ..,,aAst'1!\n\tΣİ語",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{NO-BREAK SPACE}",
        "'re",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(3000)]
    ids, offsets = word_encoder(model)(pa.array(texts))
    expected = Tokenizer.from_buffer(model).encode_batch(
        texts, add_special_tokens=False
    )
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_index_matches_reference_on_stored_corpus(strained, small_dir, ids_of):
    ids_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in read_documents(strained, small_dir).orderBy("doc_id").collect()
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = (
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    )
    assert to_multiset(queries.token_file_index(strained, small_dir)) == to_multiset(
        expected
    )


def test_edge_case_rows_round_trip_in_order_with_embedded_eos_token(
    spark, tmp_path, ids_of
):
    sentence = prose(random.Random(2), 50) + " "
    rows = [
        *edge_case_documents(),
        (1, 'a "% b'),
        (2, sentence * 6000),
        (3, "after the long one"),
    ]
    expected = [
        (
            doc_id,
            (
                ids_of(sentence)[:-1] * 6000 + [EOS_TOKEN_ID]
                if doc_id == 2
                else ids_of(text)
            ),
        )
        for doc_id, text in rows
    ]
    assert EOS_TOKEN_ID in ids_of('a "% b')[:-1]
    output_dir = str(tmp_path / "a folder")
    write_token_files(corpus(spark, rows), output_dir, EOS_TOKEN_ID, sequence_length=7)

    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert to_multiset((row.doc_id, row.ids) for row in actual) == to_multiset(
        (doc_id, pack_token_ids(ids)) for doc_id, ids in expected
    )
    assert [row.start for row in actual] == [
        *accumulate((len(row.ids) // 4 for row in actual), initial=0)
    ][:-1]
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
        None,
    ]


def test_memory_mapped_file_supports_zero_copy_random_access(spark, tmp_path, ids_of):
    text = prose(random.Random(3), 2000)
    (manifest_entry,) = write_token_files(
        corpus(spark, [(5, text)]), str(tmp_path), EOS_TOKEN_ID, sequence_length=64
    ).collect()
    allocated_before = pa.total_allocated_bytes()
    sequences = memory_map_token_file(str(tmp_path / manifest_entry.file))

    assert pa.total_allocated_bytes() <= allocated_before
    assert (
        sequences["input_ids"].type == pa.list_(pa.uint16(), 64)
        and len(sequences) == manifest_entry.n_sequences
    )
    assert sequences["input_ids"][9].as_py() == ids_of(text)[9 * 64 : 10 * 64]
    last_sequence = sequences.to_pylist()[-1]
    unpadded_length = (manifest_entry.n_tokens - 1) % 64 + 1
    assert last_sequence["attention_mask"] == [
        position < unpadded_length for position in range(64)
    ]
    assert last_sequence["end_mask"] == [
        position == unpadded_length - 1 for position in range(64)
    ] and last_sequence["doc_ids"] == [5]


def test_reads_only_files_in_latest_manifest(spark, tmp_path):
    write_token_files(corpus(spark, [(1, "earlier")]), str(tmp_path), EOS_TOKEN_ID)
    write_token_files(corpus(spark, []), str(tmp_path), EOS_TOKEN_ID)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
