"""Golomb-Rice coding for sorted integer sets, using about log2(mean gap) + 1.5 bits per value.

A message consists of a header (value count and remainder bit width), the remainders of all gaps, and then their
unary-coded quotients. Storing remainders and quotients separately allows vectorized encoding and decoding.
"""

from __future__ import annotations

import math
import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def pack(values: np.ndarray) -> bytes:
    """Encode a non-empty, strictly increasing array of non-negative integers."""
    gaps = np.diff(values, prepend=-1) - 1
    bit_width = max(int(gaps.mean() * math.log(2)).bit_length() - 1, 0)
    remainders = np.unpackbits(
        gaps.astype("<i8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=bit_width,
        bitorder="little",
    )
    stop_bit_positions = np.cumsum((gaps >> bit_width) + 1) - 1
    quotients = np.zeros(stop_bit_positions[-1] + 1, np.uint8)
    quotients[stop_bit_positions] = 1
    return (
        struct.pack(_HEADER_FORMAT, len(values), bit_width)
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def unpack(message: bytes) -> np.ndarray:
    """Decode a message produced by ``pack`` into the original integers."""
    count, bit_width = struct.unpack_from(_HEADER_FORMAT, message)
    bits = np.unpackbits(
        np.frombuffer(message, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum((quotients << bit_width | remainders) + 1) - 1
