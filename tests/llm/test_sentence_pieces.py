"""Tests that the Viterbi encoder matches SentencePiece token IDs, supports streaming input, and is lossless."""

from __future__ import annotations

import random
import struct
from itertools import chain, cycle, islice

import pytest
from sentencepiece import SentencePieceProcessor

from itinera.llm import queries
from itinera.llm.documents import read_documents
from itinera.llm.fragments import read_tokenizer_model
from itinera.llm.sentence_pieces import DEFAULT_MODEL, decode, encode
from itinera.llm.viterbi import MergeLattice, UnigramLattice
from itinera.scale.frames import literal_frame
from tests.llm.corpora import to_multiset, corpus, edge_case_documents, prose


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_tokenizer_model(DEFAULT_MODEL))


def test_token_ids_match_sentencepiece_on_edge_cases(spark, library):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("  aaeinrst.-=*\n\r01é語", k=rng.randrange(80)))
        for _ in range(1500)
    ]
    stress_texts = [
        "a" * 50_000,
        prose(rng, 5000).replace(" ", ""),
        prose(rng, 50_000),
        "<s> </s> <0x41> <unk>",
    ]
    rows = [
        *edge_case_documents(),
        *enumerate(
            random_texts
            + stress_texts
            + [f"x{' ' * size}y{' ' * size}" for size in range(70)]
        ),
    ]
    expected = ((doc_id, library.encode(text or ""), True) for doc_id, text in rows)
    assert to_multiset(encode(corpus(spark, rows))) == to_multiset(expected)


def test_token_ids_match_sentencepiece_on_stored_corpus(spark, small_dir, library):
    expected_ids = {
        row.doc_id: library.encode(row.text)
        for row in read_documents(spark, small_dir).collect()
    }
    assert to_multiset(queries.piece_ids(spark, small_dir)) == to_multiset(
        (doc_id, len(ids), ids, True) for doc_id, ids in expected_ids.items()
    )


def test_round_trip_preserves_text_including_whitespace_marker(spark):
    rows = [
        *edge_case_documents(),
        (1, "a\N{LOWER ONE EIGHTH BLOCK}b"),
        (2, "  padded  "),
    ]
    assert to_multiset(decode(encode(corpus(spark, rows)))) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decode_handles_invalid_token_ids(spark, library):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    rows = [
        (1, None),
        (2, [1, word_id, None, -4, 10**6, word_id, 2]),
        (3, [invalid_byte_id]),
    ]
    decoded_df = decode(literal_frame(spark, rows, "doc_id bigint, ids array<int>"))
    assert dict(decoded_df.collect()) == {
        1: "",
        2: "the the",
        3: "\N{REPLACEMENT CHARACTER}",
    }


def test_empty_input_returns_no_rows(spark):
    assert decode(encode(corpus(spark, []))).isEmpty()


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a lossless unigram model with the given synthetic pieces and scores as a SentencePiece protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [
        encode_piece(text.replace(" ", "▁"), score, 1) for text, score in scores.items()
    ]
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    keep_all_spaces = b"\x20\x00"
    return b"".join(
        [
            *pieces,
            encode_field(2, unigram_with_byte_fallback),
            encode_field(3, keep_all_spaces),
        ]
    )


@pytest.mark.parametrize("exact_sums", [True, False])
def test_unigram_token_ids_match_sentencepiece_up_to_rounding(
    spark, tmp_path, exact_sums
):
    rng = random.Random(3)
    texts = [
        prose(rng, rng.randrange(60)) + rng.choice(["", " ☃", " aaaaaaa"])
        for _ in range(300)
    ]
    sample = prose(rng, 300)
    pieces = sorted(
        {
            "aa",
            *(
                sample[start : start + rng.randint(1, 6)]
                for start in range(len(sample))
            ),
        }
    )
    scores = {
        piece: -rng.randint(9, 80) / 8 if exact_sums else -rng.uniform(1, 10)
        for piece in pieces
    }
    (tmp_path / "unigram.model").write_bytes(build_unigram_model(scores))
    model = SentencePieceProcessor(model_proto=build_unigram_model(scores))
    for doc_id, ids, round_trip in encode(
        corpus(spark, enumerate(texts)), f"{tmp_path}/unigram.model"
    ).collect():
        expected = model.encode(texts[doc_id])
        assert round_trip and (ids == expected or not exact_sums)
        assert sum(map(model.get_score, ids)) == pytest.approx(
            sum(map(model.get_score, expected))
        )


def test_unigram_segmentation_maximizes_score():
    rng = random.Random(2)
    for _ in range(200):
        pieces = {
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(8)),
        }
        scores = {piece: -rng.uniform(1, 6) for piece in sorted(pieces)}
        text = "".join(rng.choices("ab", k=rng.randrange(120)))
        best_scores = [0.0]
        for end in range(1, len(text) + 1):
            best_scores.append(
                max(
                    best_scores[end - len(piece)] + scores[piece]
                    for piece in scores
                    if text[:end].endswith(piece)
                )
            )
        path = list(UnigramLattice(scores).segment(text))
        assert "".join(path) == text and sum(map(scores.get, path)) == pytest.approx(
            best_scores[-1]
        )


@pytest.mark.parametrize("lattice", [UnigramLattice, MergeLattice])
def test_emits_pieces_incrementally_on_unbounded_input(lattice):
    pieces = lattice({"a": -5.0, "b": -5.0, "ab": -1.0}).segment(
        chain("?", cycle("ab"))
    )
    assert list(islice(pieces, 1000)) == ["?", *["ab"] * 999]
