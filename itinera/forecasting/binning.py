"""Exact quantile binning of features for tree models.

Spark ML picks split candidates from a per-partition sample, so they depend on how the data is partitioned.
If a feature has low cardinality and no rare values, every sample contains all of its values and the candidates are stable.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.feature import Bucketizer, SQLTransformer
from pyspark.sql import DataFrame

from itinera.scale.histograms import SortedColumns, BinRange
from itinera.scale.quantiles import exact_quantiles

# Minimum bin size, as a fraction of the equal-frequency bin size. Spark ML samples at least 10,000 rows, so with
# 64 bins the probability of missing a bin this small is about 1 in 10**17.
_MIN_BIN_SHARE = 1 / 4


def binned(name: str) -> str:
    """Return the name of a feature's bin column."""
    return f"_bin_{name}"


@dataclass(frozen=True)
class FeatureBins:
    """Cut points for each feature: the lower bound of every bin except the first."""

    cuts: Mapping[str, Sequence[float]]

    @classmethod
    def fit_all(
        cls, df: DataFrame, features: Sequence[str], bin_counts: Sequence[int]
    ) -> dict[int, FeatureBins]:
        """Fit up to each given number of bins per feature, sharing passes over the data. Features must be non-null."""
        probabilities = sorted(
            {i / num_bins for num_bins in bin_counts for i in range(1, num_bins)}
        )
        with SortedColumns(df, features) as sorted_columns:
            quantile_values = exact_quantiles(
                df, features, probabilities, ordered=sorted_columns
            )
            candidate_bins = cls(
                {name: sorted(set(values)) for name, values in quantile_values.items()}
            )
            bin_sizes = candidate_bins._sizes(df, sorted_columns)
        quantiles = {
            name: dict(zip(probabilities, values))
            for name, values in quantile_values.items()
        }

        def select_cuts(name: str, num_bins: int) -> list[float]:
            """Select a feature's cut points, merging any bin left undersized by ties into an adjacent bin."""
            target_cuts = {quantiles[name][i / num_bins] for i in range(1, num_bins)}
            candidate_cuts = candidate_bins.cuts[name]
            row_counts = [
                bin_sizes.get((name, bin_index), 0)
                for bin_index in range(len(candidate_cuts) + 1)
            ]
            selected_cuts, start = [], 0
            for stop, cut in enumerate(candidate_cuts, start=1):
                if (
                    cut in target_cuts
                    and min(sum(row_counts[start:stop]), sum(row_counts[stop:]))
                    >= _MIN_BIN_SHARE * sum(row_counts) / num_bins
                ):
                    selected_cuts.append(cut)
                    start = stop
            return selected_cuts

        return {
            num_bins: cls({name: select_cuts(name, num_bins) for name in features})
            for num_bins in bin_counts
        }

    def stages(self) -> list[Transformer]:
        """Return the pipeline stages that add a 1-based bin index for each feature.

        Adding 1 makes Spark ML treat the column as continuous rather than categorical. It also avoids zeros, whose
        count Spark ML infers instead of taking it from the sample.
        """
        bin_exprs = ", ".join(
            f"`_{binned(name)}` + 1 AS `{binned(name)}`" for name in self.cuts
        )
        return [
            self._bucketizer(),
            SQLTransformer(statement=f"SELECT *, {bin_exprs} FROM __THIS__"),
        ]

    def _sizes(
        self, df: DataFrame, sorted_columns: SortedColumns | None = None
    ) -> dict[tuple[str, int], int]:
        """Count rows per feature and 0-based bin index. A value equal to a cut point falls in the upper bin."""
        bin_ranges = {}
        for name, cuts in self.cuts.items():
            bounds = zip(
                [-math.inf, *cuts],
                [*(math.nextafter(cut, -math.inf) for cut in cuts), math.inf],
            )
            bin_ranges[name] = [
                BinRange(bin_index, low, high)
                for bin_index, (low, high) in enumerate(bounds)
            ]
        with (
            nullcontext(sorted_columns)
            if sorted_columns
            else SortedColumns(df, list(bin_ranges))
        ) as columns:
            return {
                (row.column_name, row.label): row.size
                for row in columns.histograms(bin_ranges).collect()
            }

    def _bucketizer(self) -> Bucketizer:
        """Build the Bucketizer. It requires at least two bins, so features without cuts get an unreachable dummy cut."""
        bin_edges = [
            [-math.inf, *(cuts or [math.nextafter(math.inf, 0)]), math.inf]
            for cuts in self.cuts.values()
        ]
        output_cols = [f"_{binned(name)}" for name in self.cuts]
        return Bucketizer(
            splitsArray=bin_edges, inputCols=list(self.cuts), outputCols=output_cols
        )
