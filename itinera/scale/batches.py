"""Helpers for processing Arrow record batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

from itinera.session import register_pickle_by_value

register_pickle_by_value(__name__)

_TARGET_TABLE_BYTES = 48 << 20


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into tables large enough to sort efficiently, but bounded in size regardless of partition size."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _TARGET_TABLE_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
