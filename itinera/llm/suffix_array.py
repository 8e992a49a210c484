"""Per-shard suffix arrays, using the two-stage sort of Itoh and Tanaka (1999) as refined by Ko and Aluru (2003).

Suffixes are sorted by their first ``depth`` bytes only, which is enough to find duplicates of that length. Shorter
suffixes are treated as zero-padded.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARISON_BATCH_SIZE = 2048


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all non-empty suffixes of ``data``, in ascending suffix order.

    Only S-type suffixes (those smaller than their successor) are sorted directly. They go at the end of the bucket
    for their first byte. A single scan over the buckets then induces each L-type suffix's position from its successor.
    """
    diffs = np.diff(data.astype(np.int16), append=-1)
    run_ends = np.flatnonzero(diffs)
    is_s_type = np.repeat(diffs[run_ends] > 0, np.diff(run_ends, prepend=-1))
    s_suffixes = np.flatnonzero(is_s_type)
    s_suffixes = s_suffixes[
        np.argsort(_suffix_prefixes(data, depth)[s_suffixes].view(f"S{depth}").ravel())
    ]

    bucket_sizes = np.bincount(data, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    order = np.empty(len(data), np.int64)
    _append_to_buckets(
        order,
        bucket_ends - np.bincount(data[s_suffixes], minlength=256),
        s_suffixes,
        data,
    )

    bucket_heads = bucket_ends - bucket_sizes
    follows_l_type = np.append(False, ~is_s_type)

    def induce(successors: np.ndarray) -> None:
        _append_to_buckets(
            order, bucket_heads, successors[follows_l_type[successors]] - 1, data
        )

    induce(np.array([len(data)]))
    for byte in np.flatnonzero(bucket_sizes):
        # Within a run of identical bytes, a suffix induces its predecessor into the bucket currently being scanned.
        cursor = bucket_ends[byte] - bucket_sizes[byte]
        while cursor < bucket_heads[byte]:
            induced = order[cursor : bucket_heads[byte]]
            cursor += len(induced)
            induce(induced)
        induce(order[cursor : bucket_ends[byte]])
    return order


def lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous one in ``order``, up to ``depth``; 0 for the first."""
    prefixes = _suffix_prefixes(data, depth + 1)
    lengths = np.zeros(len(order), np.int64)
    for start in range(1, len(order), _COMPARISON_BATCH_SIZE):
        batch = prefixes[order[start - 1 : start + _COMPARISON_BATCH_SIZE]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lengths[start : start + _COMPARISON_BATCH_SIZE] = mismatches.argmax(axis=1)
    return lengths


def _suffix_prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.pad(data, (0, depth)), depth)


def _append_to_buckets(
    order: np.ndarray, bucket_heads: np.ndarray, suffixes: np.ndarray, data: np.ndarray
) -> None:
    """Write the suffixes at the heads of their first-byte buckets, preserving their order, and advance the heads."""
    first_bytes = data[suffixes]
    counts = np.bincount(first_bytes, minlength=256)
    slots = np.repeat(bucket_heads - (np.cumsum(counts) - counts), counts) + np.arange(
        len(suffixes)
    )
    order[slots] = suffixes[np.argsort(first_bytes, kind="stable")]
    bucket_heads += counts
