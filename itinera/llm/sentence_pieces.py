"""Encode documents with a SentencePiece model using streaming Viterbi search, and decode token ids back to text.

Unigram and BPE models are supported. The model must be lossless, as language model tokenizers are: it must preserve
the text, apart from a leading space, and use byte fallback. Token ids match SentencePiece's, with three exceptions.
A literal U+2581 is encoded as bytes rather than as a space, so that it round-trips. User-defined symbols are treated
as ordinary pieces. When two unigram paths tie up to rounding error, such as the same pieces in a different order,
SentencePiece uses its cumulative score over the whole text and may choose the other path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from itinera.llm.arrays import (
    WorkerLocal,
    sizes_to_offsets,
    build_binary_array,
    flatten_binary_array,
    rebatch_by_bytes,
)
from itinera.llm.documents import texts, text_or_empty
from itinera.llm.fragments import BATCH_BYTES, FragmentEncoder, read_tokenizer_model
from itinera.llm.viterbi import MergeLattice, UnigramLattice

DEFAULT_MODEL = "piece_bpe_32k.model"

# Represents a space in a SentencePiece vocabulary.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


def encode(docs: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` and a ``round_trip`` flag for whether they decode to its text.

    Runs without a shuffle and preserves row order, duplicate rows and null document ids. A null or empty text yields
    no tokens. Long texts are streamed through the search. No BOS or EOS token is added.
    """
    return encode_rows(texts(docs), model)


def encode_rows(docs: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Like ``encode``, but keep all columns except ``text``. Overwrites existing ``ids`` and ``round_trip`` columns."""
    worker_codec = _broadcast_codec(docs.sparkSession, model)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            ids = worker_codec.get().encode(batch["text"])
            round_trip = pc.equal(
                worker_codec.get().decode(ids), batch["text"].cast(pa.large_binary())
            )
            yield batch.drop_columns("text").append_column("ids", ids).append_column(
                "round_trip", round_trip
            )

    input_df = docs.drop("ids", "round_trip").withColumn("text", text_or_empty())
    output_cols = {
        "ids": lit(None).cast("array<int>"),
        "round_trip": lit(None).cast("boolean"),
    }
    return input_df.mapInArrow(
        encode_batches, input_df.drop("text").withColumns(output_cols).schema
    )


def decode(encoded: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Decode each row's token ``ids`` and return its ``doc_id`` and ``text``.

    Null lists, null ids, control ids and out-of-vocabulary ids produce no text. Invalid UTF-8 bytes become the
    Unicode replacement character.
    """
    worker_codec = _broadcast_codec(encoded.sparkSession, model)

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return worker_codec.get().decode(ids).cast(pa.binary())

    return encoded.select(
        "doc_id", make_valid_utf8(decode_ids("ids").cast("string")).alias("text")
    )


class PieceCodec:
    """Encodes Arrow text arrays as lists of token ids and decodes them back."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self._prefix = get_text_prefix(processor)
        scores = {}
        piece_bytes = get_piece_bytes(processor)
        self._piece_ids = {}
        self._byte_ids = {}
        for token_id, token_bytes in enumerate(piece_bytes):
            if processor.is_byte(token_id):
                self._byte_ids[token_bytes[0]] = np.int32(token_id).tobytes()
            elif piece := token_bytes.decode():
                scores[piece], self._piece_ids[piece] = (
                    processor.get_score(token_id),
                    np.int32(token_id).tobytes(),
                )
        self._spellings = pa.array([*piece_bytes, b""], pa.large_binary())
        # BPE models score pieces by integer rank, unigram models by log probability.
        is_bpe = all(score.is_integer() for score in scores.values())
        self._lattice = MergeLattice(scores) if is_bpe else UnigramLattice(scores)
        self._by_fragments = FragmentEncoder(
            find_splittable_byte_pairs(piece_bytes),
            lambda fragments: map(self._search, fragments),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        texts = texts.cast(pa.large_binary())
        prefixed = pc.binary_replace_slice(texts, 0, 0, self._prefix)
        ids, offsets = self._by_fragments(
            pc.if_else(pc.greater(pc.binary_length(texts), 0), prefixed, texts)
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        empty_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        data, offsets = flatten_binary_array(
            self._spellings.take(np.where((ids >= 0) & (ids < empty_id), ids, empty_id))
        )
        decoded = build_binary_array(
            data,
            offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
        )
        unprefixed = pc.binary_replace_slice(decoded, 0, len(self._prefix), "")
        return pc.if_else(pc.starts_with(decoded, self._prefix), unprefixed, decoded)

    def _search(self, fragment: str) -> bytes:
        return b"".join(
            [
                self._piece_ids.get(piece) or self._spell(piece)
                for piece in self._lattice.segment(fragment)
            ]
        )

    def _spell(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())


def _broadcast_codec(spark: SparkSession, model_path: str) -> WorkerLocal[PieceCodec]:
    model = read_tokenizer_model(model_path)
    get_text_prefix(SentencePieceProcessor(model_proto=model))
    return WorkerLocal(spark, PieceCodec, model)


def get_piece_bytes(processor: SentencePieceProcessor) -> list[bytes]:
    """Return the bytes for each token id. Control, unknown and unused ids map to empty bytes."""

    def id_to_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        is_special = (
            processor.is_control(token_id)
            or processor.is_unknown(token_id)
            or processor.is_unused(token_id)
        )
        return b"" if is_special else piece.replace(_SPACE_MARKER, " ").encode()

    return list(map(id_to_bytes, range(len(processor))))


def get_text_prefix(processor: SentencePieceProcessor) -> str:
    """Return the prefix the model prepends to every text. Raises ``ValueError`` if the model is not lossless."""
    probe = "A  \N{LATIN SMALL LIGATURE FI}\t\N{EGYPTIAN HIEROGLYPH A001} "
    if processor.decode(processor.encode(probe)) != probe:
        raise ValueError(
            "The SentencePiece model must keep text unchanged and fall back on bytes"
        )
    return processor.normalize(probe).replace(_SPACE_MARKER, " ").removesuffix(probe)


def find_splittable_byte_pairs(piece_bytes: list[bytes]) -> np.ndarray:
    """Return a mask of byte pairs that no piece or character spans. Every lattice path has a boundary between them."""
    is_splittable = np.ones((256, 256), bool)
    is_splittable[:, 0x80:0xC0] = False
    left_bytes = b"".join(piece[:-1] for piece in piece_bytes)
    right_bytes = b"".join(piece[1:] for piece in piece_bytes)
    is_splittable[list(left_bytes), list(right_bytes)] = False
    return is_splittable
