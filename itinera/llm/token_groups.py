"""Encode texts with two tokenizers and align the token sequences into groups that cover the same bytes.

Neither tokenizer emits a token that crosses a word boundary, so groups never cross one either. Texts are therefore
split into *fragments* at those boundaries, and each fragment's alignment result is computed once and cached.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from itinera.llm.arrays import (
    sizes_to_offsets,
    build_binary_array,
    count_distinct_pairs,
    expand_segment_indices,
    flatten_binary_array,
)
from itinera.llm.fragments import FragmentEncoder
from itinera.llm.sentence_pieces import (
    get_piece_bytes,
    get_text_prefix,
    find_splittable_byte_pairs,
)

_LINK_BATCH_SIZE = 1 << 20
# Bytes that a byte-level vocabulary maps to themselves. The rest map, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class TokenizedFragments:
    """One tokenizer's token ``ids`` for a batch of fragments, with fragment and group offsets into those ids."""

    ids: np.ndarray
    fragment_bounds: np.ndarray
    group_bounds: np.ndarray

    def per_token(self, group_values: np.ndarray) -> np.ndarray:
        """Repeat each group's value for every token in the group."""
        return np.repeat(group_values, np.diff(self.group_bounds))

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, token id and count of each distinct (group, token id) pair."""
        return count_distinct_pairs(
            self.per_token(np.arange(len(self.group_bounds) - 1)), self.ids, 2**31
        )


@dataclass(frozen=True)
class Alignment:
    """Both tokenizations of a batch of fragments. Groups with the same index cover the same bytes."""

    a: TokenizedFragments
    b: TokenizedFragments

    @property
    def fragment_bounds(self) -> np.ndarray:
        """Fragment offsets, expressed as group indices."""
        return np.searchsorted(self.a.group_bounds, self.a.fragment_bounds)

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of (fragment index, A id, B id, link count) for each pair of ids in a group.

        In periodic text the tokenizers may never share a boundary. Such a group has many links but few distinct ids.
        """
        (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = (
            self.a.distinct(),
            self.b.distinct(),
        )
        fragment_idx = expand_segment_indices(np.diff(self.fragment_bounds))[0][
            a_groups
        ]
        b_sizes = np.bincount(b_groups)
        pair_counts = b_sizes[a_groups]
        b_starts = sizes_to_offsets(b_sizes)[a_groups]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(pair_counts) // _LINK_BATCH_SIZE)) + 1
        )
        for batch in np.split(np.arange(len(a_groups)), split_points):
            a_idx, b_offsets = expand_segment_indices(pair_counts[batch])
            a_idx = batch[a_idx]
            b_idx = b_starts[a_idx] + b_offsets
            yield fragment_idx[a_idx], a_ids[a_idx], b_ids[b_idx], a_counts[
                a_idx
            ] * b_counts[b_idx]


class TokenizerPair:
    """A byte-level BPE model from the ``tokenizers`` library (A) paired with a lossless SentencePiece model (B).

    ``sizes`` holds both vocabulary sizes. Any other model type raises ``ValueError``.
    """

    def __init__(self, models: tuple[bytes, bytes]):
        self._a = _build_byte_level_tokenizer(models[0])
        self._b = SentencePieceProcessor(model_proto=models[1])
        if get_text_prefix(self._b) != " ":
            raise ValueError(
                "The SentencePiece model must put a space before each text"
            )
        token_bytes = _get_token_bytes(self._a), get_piece_bytes(self._b)
        self._spellings = [pa.array(vocab, pa.large_binary()) for vocab in token_bytes]
        self.sizes = tuple(map(len, token_bytes))
        id_strings = (
            f"{token_id}{delimiter}"
            for delimiter in ",;|"
            for token_id in range(max(self.sizes))
        )
        self._numerals = pa.array(id_strings, pa.large_string())
        b_splittable = find_splittable_byte_pairs(token_bytes[1])
        # No piece extends past this sentinel character, so it takes B's prefix space without affecting the fragment.
        self._lead = next(
            chr(byte) for byte in range(1, 0x20) if b_splittable[byte, :0x80].all()
        )
        self._lead_ids = len(self._b.encode(self._lead))
        self.may_cut = _build_word_boundary_mask() & b_splittable

    def align(self, fragments: list[str]) -> Alignment:
        """Encode fragments verbatim and align them. Those that fail to round-trip in B get no tokens; A is lossless."""
        fragment_bytes = pa.array(fragments, pa.large_binary())
        pieces = self._b.encode(
            [self._lead + fragment for fragment in fragments], num_threads=1
        )
        pieces = pc.list_slice(pa.array(pieces, pa.list_(pa.int32())), self._lead_ids)
        data, offsets = flatten_binary_array(self._spellings[1].take(pieces.flatten()))
        is_lossless = pc.equal(
            build_binary_array(data, offsets[pieces.offsets]), fragment_bytes
        ).to_numpy(zero_copy_only=False)

        words = list(compress(fragments, is_lossless))
        (encoded,) = self._a.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        token_ids = (
            np.array(encoded.ids, np.int32),
            pieces.filter(is_lossless).flatten().to_numpy(),
        )
        token_offsets = [
            flatten_binary_array(vocab.take(ids))[1]
            for vocab, ids in zip(self._spellings, token_ids)
        ]
        boundaries = sizes_to_offsets(
            pc.binary_length(fragment_bytes).to_numpy() * is_lossless
        ), np.intersect1d(*token_offsets, assume_unique=True)
        return Alignment(
            *(
                TokenizedFragments(ids, *map(offsets.searchsorted, boundaries))
                for ids, offsets in zip(token_ids, token_offsets)
            )
        )

    def written(self, alignment: Alignment) -> pa.Array:
        """Serialize each fragment's groups in the format ``a1,a2|b1;a3|b2,b3;``."""
        a = alignment.a
        b = alignment.b
        vocab_size = max(self.sizes)
        string_indices = np.empty(len(a.ids) + len(b.ids), np.int32)
        string_indices[np.arange(len(a.ids)) + a.per_token(b.group_bounds[:-1])] = a.ids
        string_indices[np.arange(len(b.ids)) + b.per_token(a.group_bounds[1:])] = b.ids
        string_indices[a.group_bounds[1:] + b.group_bounds[1:] - 1] += vocab_size
        string_indices[a.group_bounds[1:] + b.group_bounds[:-1] - 1] += 2 * vocab_size
        data, offsets = flatten_binary_array(self._numerals.take(string_indices))
        return build_binary_array(data, offsets[a.fragment_bounds + b.fragment_bounds])


class AlignmentCache:
    """Caches the binary payload that ``serialize`` produces from each fragment's alignment.

    Every payload starts with ``header`` bytes, and is header-only exactly when the fragment has no tokens.
    """

    def __init__(
        self,
        tokenizers: TokenizerPair,
        serialize: Callable[[Alignment], pa.Array],
        header: int = 0,
    ):
        def encode(fragments: list[str]) -> list[bytes]:
            return (
                fragments
                and serialize(tokenizers.align(fragments))
                .to_numpy(zero_copy_only=False)
                .tolist()
            )

        self._encoder = FragmentEncoder(tokenizers.may_cut, encode)
        self._header = header

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the payloads, the payload index of each fragment, and each text's offsets into those indices.

        Texts are prefixed with a space. A text that is empty or fails to round-trip has no fragments.
        """
        texts = texts.cast(pa.large_binary())
        prefixed = pc.if_else(
            pc.greater(pc.binary_length(texts), 0),
            pc.binary_replace_slice(texts, 0, 0, " "),
            texts,
        )
        payloads, indices, offsets = self._encoder.by_fragment(prefixed)
        is_header_only = pc.binary_length(payloads).to_numpy() == self._header
        if not is_header_only.any():
            return payloads, indices, offsets
        is_lossless = np.diff(sizes_to_offsets(is_header_only[indices])[offsets]) == 0
        sizes = np.diff(offsets)
        return (
            payloads,
            indices[np.repeat(is_lossless, sizes)],
            sizes_to_offsets(sizes * is_lossless),
        )


def _build_byte_level_tokenizer(model: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(model)
    splits_words = (
        isinstance(tokenizer.pre_tokenizer, ByteLevel)
        and tokenizer.pre_tokenizer.use_regex
    )
    has_all_bytes = None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
    has_non_special_added_tokens = not all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        tokenizer.normalizer
        or has_non_special_added_tokens
        or not splits_words
        or not has_all_bytes
    ):
        raise ValueError("The first tokenizer must be a plain byte-level model")
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _get_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    unicode_to_byte = dict(
        enumerate(sorted(set(range(0x100)).difference(_PRINTABLE_BYTES)), start=0x100)
    )
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [
        token.translate(unicode_to_byte).encode("latin-1", errors="ignore")
        for token in tokens
    ]


def _build_word_boundary_mask() -> np.ndarray:
    """Build a mask of the byte pairs that a byte-level model treats as a word boundary in any context."""
    is_boundary = np.zeros((256, 256), bool)
    for char_class in (string.ascii_letters.encode(), string.digits.encode()):
        is_boundary[
            np.ix_(
                list(char_class),
                [byte for byte in range(0x80) if byte not in char_class],
            )
        ] = True
    is_boundary[0x21:0xC0, list(b" \t\r\n")] = True
    # These bytes can end a non-ASCII whitespace character, which must stay with any whitespace that follows it.
    is_boundary[
        [chr(code).encode()[-1] for code in range(0x80, 0x3001) if chr(code).isspace()]
    ] = False
    return is_boundary
