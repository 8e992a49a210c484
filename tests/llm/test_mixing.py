"""Tests that a curriculum meets each source's target and follows the weight schedules over time."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from itinera.llm import queries
from itinera.llm.mixing import plan_curriculum, assign_schedules_round_robin
from itinera.scale.frames import literal_frame
from tests.llm.corpora import to_multiset, corpus, edge_case_documents, write_corpus

SCHEMA = "doc_id bigint, text string, source string"


def make_schedules_df(spark, **schedules_by_source):
    return literal_frame(
        spark, schedules_by_source.items(), "source string, schedule array<double>"
    )


def test_caps_targets_and_redistributes_excess(strained, tmp_path):
    # Weights are 5, 2, 1 and 5. "B" hits its cap immediately; "a" only after receiving part of the excess.
    sources = ["B"] * 2 + ["a"] * 60 + ["é"] * 638 + [None] * 300
    rows = [
        (doc_id, "one two\tthree\nfo\N{NO-BREAK SPACE}ur five", source)
        for doc_id, source in enumerate(sources)
    ]
    corpus_dir = write_corpus(tmp_path, rows, ["doc_id", "text", "source"])
    mix = queries.source_mix(strained, corpus_dir).collect()

    targets = {"B": 30, "a": 900, "é": 4070 / 6, None: 4070 * 5 / 6}
    assert len(mix) == 1000 and {
        row.source: row.target for row in mix
    } == pytest.approx(targets)
    assert all(
        row.size == 5 and row.source_size == 5 * sources.count(row.source)
        for row in mix
    )
    for source, target in targets.items():
        sampled_sizes = [row.taken for row in mix if row.source == source]
        assert (
            abs(sum(sampled_sizes) - target) <= 2.5
            and max(sampled_sizes) <= 15
            and max(sampled_sizes) - min(sampled_sizes) <= 5
        )


def test_short_documents_fill_remaining_budget(spark):
    rows = [
        (doc_id, "word " * (1000 if doc_id < 40 else 10), "only")
        for doc_id in range(400)
    ]
    summary = (
        plan_curriculum(
            corpus(spark, rows, SCHEMA),
            make_schedules_df(spark, only=[1.0]),
            budget=0.3,
        )
        .summary()
        .collect()
    )
    assert sum(row.taken for row in summary) == summary[0].target == 13_080
    assert {row.taken for row in summary} == {0, 10, 1000}


def test_order_follows_rising_falling_and_paused_schedules(spark):
    sources = ("rising", "falling", "paused")
    docs_df = corpus(
        spark,
        [(doc_id, "word " * 10, sources[doc_id % 3]) for doc_id in range(1200)],
        SCHEMA,
    )
    schedules_df = make_schedules_df(
        spark, rising=[0.0, 6.0], falling=[6.0, 3.0, 0.0], paused=[9.0, 0.0, 0.0, 9.0]
    )
    plan = plan_curriculum(docs_df, schedules_df)
    samples = plan.readings.orderBy("position").collect()

    assert [row.position for row in samples] == list(range(1200))
    assert [row.moment for row in samples] == sorted(row.moment for row in samples)
    assert Counter(row.source for row in samples if row.moment < 0.5) == {
        "rising": 100,
        "falling": 300,
        "paused": 200,
    }
    assert not [
        row for row in samples if row.source == "paused" and 1 / 3 < row.moment < 2 / 3
    ]
    ordered_df = plan.apply(docs_df)
    assert ordered_df.columns == [*docs_df.columns, "epoch"]
    assert [(row.doc_id, row.position) for row in ordered_df.collect()] == [
        (row.doc_id, row.position) for row in samples
    ]


def test_sample_times_match_numerical_integration_of_schedules(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, "word " * rng.randint(1, 40), rng.choice("aaaabbbbbbc"))
        for doc_id in range(400)
    ]
    schedules = {
        source: [rng.uniform(0.1, 9) for _ in range(num_knots)]
        for source, num_knots in zip("abc", (2, 3, 6))
    }
    plan = plan_curriculum(
        corpus(spark, rows, SCHEMA), make_schedules_df(spark, **schedules), budget=3.0
    )
    samples = plan.readings.orderBy("position").collect()
    time_grid = np.linspace(0, 1, 200_001)

    assert to_multiset((row.doc_id, row.epoch) for row in samples) == to_multiset(
        product(range(400), range(3))
    )
    for source, schedule in schedules.items():
        cumulative_weights = np.cumsum(
            np.interp(time_grid, np.linspace(0, 1, len(schedule)), schedule)
        )
        source_samples = [row for row in samples if row.source == source]
        sizes = np.array([len(rows[row.doc_id][1].split()) for row in source_samples])
        expected_times = time_grid[
            np.searchsorted(
                cumulative_weights / cumulative_weights[-1],
                (np.cumsum(sizes) - sizes / 2) / sizes.sum(),
            )
        ]
        assert [row.moment for row in source_samples] == pytest.approx(
            expected_times, abs=1e-4
        )


def test_edge_case_plan_is_independent_of_row_order_and_partitioning(spark, strained):
    rows = [(*row, "kept") for row in edge_case_documents()] + [
        (1, "long " * 200_000, "unscheduled")
    ]
    schedules = {"kept": [1.0], "absent": [4.0]}
    docs_df = corpus(spark, rows, SCHEMA)
    plan = plan_curriculum(docs_df, make_schedules_df(spark, **schedules))
    shuffled_df = corpus(strained, random.Random(1).sample(rows, len(rows)), SCHEMA)

    assert to_multiset(plan.summary()) == to_multiset(
        plan_curriculum(shuffled_df, make_schedules_df(strained, **schedules)).summary()
    )
    non_blank_rows = [row for row in rows[:-1] if (row[1] or "").strip()]
    assert to_multiset(
        plan.apply(docs_df).select("doc_id", "text", "source")
    ) == to_multiset(non_blank_rows * 3)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_input_or_null_text_yields_no_samples(spark, rows):
    docs_df = corpus(spark, rows, SCHEMA)
    summary_df = plan_curriculum(
        docs_df, assign_schedules_round_robin(docs_df)
    ).summary()
    assert to_multiset(summary_df.select("size", "target", "taken")) == to_multiset(
        [(0, 0.0, 0)] * len(rows)
    )
