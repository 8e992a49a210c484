"""Cached tokenization that encodes each distinct word once.

Most words in a corpus are repeats, so texts are split into fragments at boundaries that no token can span. Only
fragments missing from the worker's cache are passed to the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyarrow import fs

from itinera.llm.arrays import build_binary_array, flatten_binary_array

# Bytes of text to encode per batch.
BATCH_BYTES = 1 << 21

# These two limits keep each worker's fragment cache at about 100 MB.
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_FRAGMENT_LENGTH = 32
_MISSES_PER_CACHE_REFILL = 5 * _MAX_CACHE_ENTRIES


class FragmentEncoder:
    """Encodes texts by splitting them into fragments and caching each fragment's token ids.

    ``can_split[a, b]`` is true if splitting a text between bytes ``a`` and ``b`` leaves its token ids unchanged.
    ``encode`` returns each fragment's token ids as packed 32-bit integers.
    """

    def __init__(
        self, can_split: np.ndarray, encode: Callable[[list[str]], Iterable[bytes]]
    ):
        self._may_cut = can_split.ravel()
        self._encode = encode
        self._known: dict[str, bytes] = {}
        self._misses = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        encoded, fragment_indices, text_offsets = self.by_fragment(texts)
        token_ids, byte_offsets = flatten_binary_array(encoded.take(fragment_indices))
        return token_ids.view(np.int32), byte_offsets[text_offsets] // 4

    def by_fragment(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the encoded distinct fragments, each fragment's index into them, and each text's fragment offsets."""
        data, text_offsets = flatten_binary_array(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        fragments = build_binary_array(data, fragment_offsets).dictionary_encode()
        distinct_fragments = (
            fragments.dictionary.cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoded = pa.array(self._ids_of(distinct_fragments), pa.large_binary())
        return (
            encoded,
            fragments.indices.to_numpy(),
            np.searchsorted(fragment_offsets, text_offsets),
        )

    def _ids_of(self, fragments: list[str]) -> list[bytes]:
        encoded = list(map(self._known.get, fragments))
        miss_indices = [i for i, token_ids in enumerate(encoded) if token_ids is None]
        for i, token_ids in zip(
            miss_indices,
            self._encode([fragments[i] for i in miss_indices]),
            strict=True,
        ):
            encoded[i] = token_ids
        self._remember(fragments, encoded, miss_indices)
        return encoded

    def _remember(
        self, fragments: list[str], encoded: list[bytes], miss_indices: list[int]
    ) -> None:
        """Cache newly encoded fragments, resetting the cache after too many misses.

        Frequent words tend to appear early, so a full cache rejects new entries instead of evicting old ones.
        """
        self._misses += len(miss_indices)
        if self._misses > _MISSES_PER_CACHE_REFILL:
            self._known, self._misses = {}, 0
        admitted_indices = miss_indices[: _MAX_CACHE_ENTRIES - len(self._known)]
        self._known.update(
            (fragments[i], encoded[i])
            for i in admitted_indices
            if len(fragments[i]) <= _MAX_CACHED_FRAGMENT_LENGTH
        )


def read_tokenizer_model(location: str) -> bytes:
    """Read a tokenizer file from a local path or URI. A bare filename is resolved against ``TOKENIZER_DIR``."""
    if "://" not in location:
        base_dir = (
            "" if os.path.dirname(location) else os.environ.get("TOKENIZER_DIR", "")
        )
        location = os.path.abspath(os.path.join(base_dir, location))
    filesystem, path = fs.FileSystem.from_uri(location)
    with filesystem.open_input_file(path) as file:
        return file.read()
