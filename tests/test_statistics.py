"""Approximate statistics stay within their error bounds, and chart data handles degenerate columns."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from itinera.operators import keys, statistics
from itinera.operators.cleaning import MEASURE_COLUMNS
from itinera.plans import exploration, quality
from itinera.scale.frames import literal_frame
from tests.comparing import assert_tables_equal, run_reference_sql, to_records


def assert_density_is_close(curve: list[dict], values: np.ndarray) -> None:
    curve = sorted(curve, key=lambda point: point["grid_index"])
    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    exact = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    assert [point["x"] for point in curve] == pytest.approx(grid)
    assert [point["bandwidth"] for point in curve] == pytest.approx([bandwidth] * 200)
    assert [point["density"] for point in curve] == pytest.approx(
        exact, abs=0.002 * exact.max()
    )


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def source_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_estimated_quartiles(spark, source_dir):
    estimates = quality.approx_quartiles(spark, source_dir).collect()
    clean_tables = {
        dataset: run_reference_sql(f"clean_{dataset}", source_dir)
        for dataset in {row.dataset for row in estimates}
    }
    assert len(estimates) == 9
    for row in estimates:
        values = clean_tables[row.dataset][row.column_name].drop_null().to_numpy()
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, probability in statistics.QUARTILES.items():
            assert (values < row[name]).sum() <= (probability + 0.005) * len(values) + 1
            assert (values <= row[name]).sum() >= (probability - 0.005) * len(
                values
            ) - 1


def test_estimated_key_coverage(spark, source_dir):
    exact = {
        row["dataset"]: row
        for row in to_records(run_reference_sql("key_coverage", source_dir))
    }
    estimates = to_records(quality.approx_key_coverage(spark, source_dir))
    assert len(estimates) == 3
    for row in estimates:
        expected = exact[row["dataset"]]
        for name in ("source_keys", "matched_destination_keys"):
            assert row[name] == pytest.approx(
                expected[name], abs=0.05 * expected["source_keys"]
            )


def test_key_coverage_when_cardinality_exceeds_sample_size(spark):
    def make_keys_df(start: int, end: int):
        return spark.range(start, end).select(
            lit("Ost").alias("country"), F.hex("id").alias("destination")
        )

    feeds = {
        "large": make_keys_df(100_000, 400_000),
        "tiny": make_keys_df(199_970, 200_010),
    }
    large, tiny = (
        keys.estimated_key_coverage(make_keys_df(0, 200_000), feeds)
        .orderBy("dataset")
        .collect()
    )
    assert (large.source_keys, large.matched_destination_keys) == pytest.approx(
        (300_000, 100_000), abs=15_000
    )
    assert (tiny.source_keys, tiny.matched_destination_keys) == (40, 30)


def test_destination_density_matches_exact_kde(spark, source_dir):
    measures = run_reference_sql("destination_figures", source_dir)
    curves = to_records(exploration.destination_density(spark, source_dir))
    for name in MEASURE_COLUMNS:
        curve = [point for point in curves if point["column_name"] == name]
        assert_density_is_close(curve, measures[name].drop_null().to_numpy())


def test_density_when_outliers_make_the_grid_coarser_than_the_bandwidth(spark):
    values = np.append(np.random.default_rng(6).normal(size=50_000), [-3000, 7000])
    df = literal_frame(spark, values[:, None].tolist(), "x double")
    assert_density_is_close(to_records(statistics.kernel_densities(df, ["x"])), values)


def test_constant_and_all_null_columns(spark):
    df = literal_frame(
        spark,
        [(0.1, None, float(n)) for n in range(7)],
        "flat double, void double, rising double",
    )
    degenerate_columns = ["flat", "void"]
    assert sorted(
        map(tuple, statistics.describe(df.limit(1), degenerate_columns).collect())
    ) == [
        ("flat", 1, 0.1, None, 0.1, 0.1, 0.1, 0.1, 0.1),
        ("void", 0, *[None] * 7),
    ]
    assert [
        tuple(row) for row in statistics.histograms(df, degenerate_columns).collect()
    ] == [("flat", 0, 0.1, 0.1, 7)]
    assert statistics.kernel_densities(df, degenerate_columns).isEmpty()
    assert tuple(statistics.box_stats(df, ["void"]).first()) == (
        "void",
        *[None] * 5,
        0,
        0,
    )
    non_null_correlations = statistics.correlations(df, df.columns).dropna().collect()
    assert [tuple(row) for row in non_null_correlations] == [("rising", "rising", 7, 1)]
    bins = statistics.fixed_bin_histogram(df, "flat").orderBy("bin").collect()
    assert [row.value_count for row in bins] == [0] * 19 + [7]


def test_correlation_is_null_on_overflow(spark):
    df = literal_frame(
        spark, [(1e300, 1.0), (-1e300, 2.0), (0.0, 0.0)], "huge double, small double"
    )
    non_null_correlations = statistics.correlations(df, df.columns).dropna().collect()
    assert [row[:2] for row in non_null_correlations] == [("small", "small")]


def test_fixed_bin_histogram_counts_match_bin_edges(spark):
    values = [tenth / 10 for tenth in range(-7, 54)]
    bins = statistics.fixed_bin_histogram(
        literal_frame(spark, [[value] for value in values], "x double"), "x"
    ).collect()
    for row in bins:
        assert row.value_count == sum(
            row.lower_edge <= x and (x < row.upper_edge or row.bin == 19)
            for x in values
        )


def test_scatter_sample_is_representative_of_gold_table(spark, medium_dir):
    sample = exploration.score_scatter_sample(spark, medium_dir).toPandas()
    eligible = (
        run_reference_sql("gold_table", medium_dir)
        .to_pandas()
        .dropna(subset=list(exploration.SCATTER_MEASURES))
    )
    matched = sample.drop_duplicates().merge(
        eligible, on=["country", "destination"], suffixes=("", "_gold")
    )
    assert len(matched) == 1000
    for name in exploration.SCATTER_MEASURES:
        assert matched[name].tolist() == pytest.approx(matched[f"{name}_gold"].tolist())
        assert (sample[name] <= eligible[name].median()).mean() == pytest.approx(
            0.5, abs=0.08
        )


def test_pair_sample_returns_all_complete_rows_for_small_input(spark, awkward_dir):
    complete_rows = (
        run_reference_sql("destination_figures", awkward_dir)
        .select(["row_seq", *MEASURE_COLUMNS])
        .drop_null()
    )
    assert_tables_equal(
        exploration.destination_pair_sample(spark, awkward_dir), complete_rows
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500)
    sample = statistics.deterministic_sample(df, ["id"], size=20).collect()
    assert (
        sample
        == statistics.deterministic_sample(df.repartition(7), ["id"], size=20).collect()
    )
    assert (
        sample != statistics.deterministic_sample(df, ["id"], size=20, seed=1).collect()
    )
