"""Exact histograms of many numeric columns in one scan.

Unpivoting would send every cell through a join and a hash aggregate. Instead, each task sorts the columns of a batch and
derives counts by binary-searching the bin edges, so Spark merges only one row per bin and batch. The sorted columns
are cached as distinct values with their counts, so later histograms do not rescan or re-sort the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from itinera.scale.batches import coalesce_batches
from itinera.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BIN_COUNTS_SCHEMA = "column_name string, label bigint, start double, low double, high double, size bigint"
# Sorted distinct values and cumulative counts: the number of batch values below each one, plus a final end offset.
_SORTED_RUNS_SCHEMA = "column_name string, distinct binary, below binary"
_PIECE_VALUES = 1 << 18


class BinRange(NamedTuple):
    """An inclusive value range from ``low`` to ``high`` and how to bin it.

    With ``bins=1``, the whole range is one bin. With more bins, each endpoint gets its own bin and the interior is
    split into equal-width bins. With ``bins=None``, each distinct value gets its own bin.
    """

    label: int
    low: float
    high: float
    bins: int | None = 1


class SortedColumns(AbstractContextManager):
    """Context manager that caches sorted column values on the first ``histograms`` call and unpersists them on exit."""

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._rows = rows
        self._columns = list(dict.fromkeys(columns))

    def __exit__(self, *_) -> None:
        if "_pieces" in vars(self):
            self._pieces.unpersist()

    def histograms(self, spans: Mapping[str, Sequence[BinRange]]) -> DataFrame:
        """Return the min (``low``), max (``high``) and count (``size``) of each non-empty bin, by column and range label."""
        sorted_runs_df = self._pieces.filter(col("column_name").isin(list(spans)))
        grouped_bins = sorted_runs_df.mapInArrow(
            partial(_count, spans), _BIN_COUNTS_SCHEMA
        ).groupBy("column_name", "label", "start")
        agg_exprs = (
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("size").alias("size"),
        )
        return grouped_bins.agg(*agg_exprs).drop("start")

    @cached_property
    def _pieces(self) -> DataFrame:
        numeric_df = self._rows.selectExpr(
            *(f"double(`{name}`) AS `{name}`" for name in self._columns)
        )
        return numeric_df.mapInArrow(_build_sorted_runs, _SORTED_RUNS_SCHEMA).persist()


def _build_sorted_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in coalesce_batches(batches):
        for name in table.column_names:
            # to_numpy() converts nulls to NaN.
            values = table[name].to_numpy()
            distinct, counts = np.unique(
                values[~np.isnan(values)] + 0.0, return_counts=True
            )
            cum_counts = np.append(0, counts.cumsum()).astype(np.int32)
            for start in range(0, len(distinct), _PIECE_VALUES):
                stop = start + _PIECE_VALUES
                chunk = {
                    "distinct": [distinct[start:stop].tobytes()],
                    "below": [cum_counts[start : stop + 1].tobytes()],
                }
                yield pa.record_batch({"column_name": [name], **chunk})


def _count(
    spans: Mapping[str, Sequence[BinRange]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, value_bytes, count_bytes in zip(*batch.to_pydict().values()):
            values, cum_counts = np.frombuffer(value_bytes), np.frombuffer(
                count_bytes, np.int32
            ).astype(np.int64)
            labels, lower_edges, starts, stops = map(
                np.concatenate,
                zip(
                    *(
                        _find_nonempty_bins(values, bin_range)
                        for bin_range in spans[name]
                    )
                ),
            )
            bin_stats = {
                "low": values[starts],
                "high": values[stops - 1],
                "size": cum_counts[stops] - cum_counts[starts],
            }
            if len(labels):
                names = pa.repeat(name, len(labels))
                yield pa.record_batch(
                    {
                        "column_name": names,
                        "label": labels,
                        "start": lower_edges,
                        **bin_stats,
                    }
                )


def _find_nonempty_bins(
    values: np.ndarray, bin_range: BinRange
) -> tuple[np.ndarray, ...]:
    """Return the labels, lower edges, and start and stop indices into sorted ``values`` of the non-empty bins."""
    end = values.searchsorted(bin_range.high, "right")
    lower_edges = (
        _bin_edges(bin_range)
        if bin_range.bins
        else values[values.searchsorted(bin_range.low) : end]
    )
    offsets = np.append(values.searchsorted(lower_edges), end)
    nonempty = np.flatnonzero(offsets[1:] > offsets[:-1])
    return (
        np.full(len(nonempty), bin_range.label),
        lower_edges[nonempty],
        offsets[nonempty],
        offsets[nonempty + 1],
    )


def _bin_edges(bin_range: BinRange) -> np.ndarray:
    if bin_range.bins == 1:
        return np.array([bin_range.low])
    low, high = np.nan_to_num([bin_range.low, bin_range.high])
    # Interpolate with a weighted mean of the endpoints, because high - low can overflow.
    weights = np.arange(1, bin_range.bins) / bin_range.bins
    inner_edges = low * (1 - weights) + high * weights
    return np.sort(
        np.append(
            inner_edges,
            [
                bin_range.low,
                np.nextafter(bin_range.low, bin_range.high),
                bin_range.high,
            ],
        ).clip(bin_range.low, bin_range.high)
    )
