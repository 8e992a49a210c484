"""Mix data sources into a single training order using time-varying sampling weights.

A source's *schedule* lists its weights at evenly spaced points from the start to the end of training, with linear
interpolation in between. The integral of the schedule is the source's cumulative demand for words. Each document is
scheduled at the time when that demand reaches the document's midpoint in its source's shuffled order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    greatest,
    least,
    lit,
    raise_error,
    regexp_count,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from itinera.functions.numeric import total
from itinera.llm.documents import (
    DOC_KEY_COLUMNS,
    indices,
    join_skewed_groups,
    pack_keyed_rows,
    select_keyed_texts,
)
from itinera.scale.ordering import with_position, with_running_total
from itinera.sources.storage import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The weights start equal and diverge. Averaged over the training run, they are 5, 2 and 1.
DRIFTING_SCHEDULES = ((1.0, 9.0), (1.0, 3.0), (1.0, 1.0))

# The source is wrapped in a struct to make joins on it null-safe.
_DOC_SOURCE_KEY = [*DOC_KEY_COLUMNS, "_source"]


@dataclass(frozen=True)
class Curriculum:
    """Sampling plan for a training run. It does not contain the document text.

    ``documents`` has each document's ``doc_id``, ``source``, ``size`` in words and input row count (``copies``),
    plus its source's ``source_size`` and ``target``. ``readings`` has one row for each time a document is sampled,
    with its ``epoch``, its training time between 0 and 1 (``moment``), and its ``position`` in the training order.
    """

    documents: DataFrame
    readings: DataFrame

    def summary(self) -> DataFrame:
        """Return ``documents`` with the number of words sampled (``taken``) and the first position, if any."""
        sample_stats_df = self.readings.groupBy(*_DOC_SOURCE_KEY).agg(
            count("*").alias("times"), F.min("position").alias("first")
        )
        return self.documents.join(sample_stats_df, _DOC_SOURCE_KEY, "left").select(
            *(name for name in self.documents.columns if name not in _DOC_SOURCE_KEY),
            (coalesce("times", lit(0)) * col("size")).alias("taken"),
            col("first").alias("first_position"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows the plan was built from in training order, once per sample and with all their columns.

        Row order is not preserved in storage, so ``position`` and ``epoch`` are added to each row, overwriting any
        existing columns with those names. Duplicate rows share a position.
        """
        keyed_df = pack_keyed_rows(docs).withColumn(
            "_source", _source_key(col("row.source"))
        )
        ordered_df = keyed_df.join(
            self.readings.select(*_DOC_SOURCE_KEY, "position", "epoch"), _DOC_SOURCE_KEY
        ).orderBy("position")
        output_row = (
            col("row")
            .withField("position", col("position"))
            .withField("epoch", col("epoch"))
        )
        return ordered_df.select(output_row.alias("row")).select("row.*")


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Curriculum:
    """Plan a run of ``budget`` times the corpus word count. ``schedules`` has one ``schedule`` per ``source``.

    The budget is split across sources in proportion to the integrals of their schedules. Each source is capped at
    ``max_epochs`` epochs, and any shortfall is redistributed to the others. Documents are never split, so a source can
    miss its target by up to half the length of one of its short documents. The plan is deterministic for a given input
    and seed; ties in scheduled time are broken by id.

    A null source is treated as a separate source. Sources without a schedule and documents without words are skipped.
    Rows with the same id, text and source count as one document with several ``copies``, which are sampled together.
    """
    keyed_df = select_keyed_texts(docs, _source_key(col("source")).alias("_source"))
    word_count = regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("size")
    doc_sizes_df = keyed_df.groupBy(*_DOC_SOURCE_KEY, "doc_id", word_count).agg(
        count("*").alias("copies")
    )
    doc_sizes_df = doc_sizes_df.withColumn("words", col("size") * col("copies"))
    # A single running total across all sources is range-partitioned evenly, so a large source does not cause skew.
    shuffled_df = stage(
        with_running_total(
            doc_sizes_df,
            ["_source", xxhash64(lit(seed), *DOC_KEY_COLUMNS), *DOC_KEY_COLUMNS],
            "words",
            "end",
        )
    )
    sources_df = _allocate_source_budgets(
        _sources(shuffled_df, schedules), budget, max_epochs
    )
    documents_df = join_skewed_groups(
        shuffled_df, sources_df, ["_source"], "count"
    ).withColumn("source", col("_source.source"))

    scheduled_time = _time_at_demand_share(_document_midpoint() / col("target")).alias(
        "moment"
    )
    samples_df = _expand_document_epochs(documents_df, max_epochs).select(
        *_DOC_SOURCE_KEY, "doc_id", "source", "epoch", scheduled_time
    )
    return Curriculum(
        documents_df.select(
            *_DOC_SOURCE_KEY,
            "doc_id",
            "source",
            "size",
            "copies",
            "source_size",
            "target",
        ),
        with_position(samples_df, ["moment", *_DOC_SOURCE_KEY, "epoch"], "position"),
    )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = DRIFTING_SCHEDULES
) -> DataFrame:
    """Assign the schedules to sources round-robin, ordered by source name with nulls last."""
    sources_df = with_position(
        docs.select("source").distinct(), [asc_nulls_last("source")], "turn"
    )
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return sources_df.select(
        "source",
        schedule_array[(col("turn") % len(schedules)).cast("int")].alias("schedule"),
    )


def _source_key(source: Column) -> Column:
    return struct(source.cast("string").alias("source"))


def _sources(shuffled_df: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each source's size, start offset, schedule ``weights`` and cumulative ``demand`` at each weight."""
    sources_df = shuffled_df.groupBy("_source").agg(
        count("*").alias("count"),
        F.sum("words").alias("source_size"),
        F.min(col("end") - col("words")).alias("source_start"),
    )
    raw_weights = col("schedule").cast("array<double>")
    weights = col("weights")
    validated_weights = (
        when(
            array_min(raw_weights) < 0, raise_error("A schedule has a negative weight")
        )
        .when(size(raw_weights) == 1, concat(raw_weights, raw_weights))
        .when(size(raw_weights) > 1, raw_weights)
    )
    weights_df = schedules.select(
        _source_key(col("source")).alias("_source"), validated_weights.alias("weights")
    )
    demand = aggregate(
        indices(size(weights) - 1),
        array(lit(0.0)),
        lambda acc, phase: array_append(
            acc, acc[phase] + (weights[phase] + weights[phase + 1]) / 2
        ),
    )
    return stage(
        sources_df.join(weights_df, "_source", "left").withColumn("demand", demand)
    )


def _allocate_source_budgets(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Set each ``target`` by water-filling: raise the words per unit weight until uncapped sources fill the budget."""
    mean_weight = coalesce(element_at("demand", -1) / (size("weights") - 1), lit(0.0))
    max_words = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= mean_weight * words_per_weight
        remaining_budget, uncapped_weight = sources_df.agg(
            total("source_size") * budget - total(when(is_capped, max_words)),
            total(when(~is_capped, mean_weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return sources_df.withColumn(
                "target",
                least(max_words.cast("double"), mean_weight * words_per_weight),
            )
        words_per_weight = remaining_budget / uncapped_weight


def _expand_document_epochs(documents_df: DataFrame, max_epochs: int) -> DataFrame:
    """Return one row per sampled document and ``epoch``, with its source's running word total as ``supplied``.

    Each source's shuffled order is repeated while its documents fit within the target. The next document may far
    exceed the remaining budget, so the gap is filled with the shortest documents not yet sampled in that epoch.
    """
    cumulative_words = col("supplied")
    target = col("target")
    epoch_start = col("epoch") * col("source_size")
    candidates_df = (
        documents_df.withColumn("epoch", explode(indices(lit(max_epochs))))
        .filter((col("size") > 0) & (epoch_start < target))
        .withColumn("supplied", epoch_start + col("end") - col("source_start"))
        .drop("end")
    )
    overflow_df = stage(
        with_running_total(
            candidates_df.filter(cumulative_words > target),
            ["_source", "words", *DOC_KEY_COLUMNS],
            "words",
            "end",
        )
    )
    offset = F.min(cumulative_words - col("words")) - F.min(col("end") - col("words"))
    offsets_df = stage(
        overflow_df.groupBy("_source").agg(
            offset.alias("shift"), count("*").alias("spares")
        )
    )
    reordered_df = join_skewed_groups(
        overflow_df, offsets_df, ["_source"], "spares"
    ).withColumn("supplied", col("end") + col("shift"))
    return candidates_df.filter(cumulative_words <= target).unionByName(
        reordered_df.filter(_document_midpoint() < target).select(
            *candidates_df.columns
        )
    )


def _document_midpoint() -> Column:
    return col("supplied") - col("words") / 2


def _time_at_demand_share(share: Column) -> Column:
    """Return the time at which a source reaches ``share`` of its total demand, which is quadratic within a phase."""
    demand = col("demand")
    weights = col("weights")
    target_demand = share * element_at(demand, -1)
    phase = size(F.filter(demand, lambda value: value < target_demand)) - 1
    remainder = target_demand - demand[phase]
    start_weight = weights[phase]
    slope = weights[phase + 1] - weights[phase]
    phase_fraction = (
        2
        * remainder
        / (
            start_weight
            + sqrt(
                greatest(start_weight * start_weight + 2 * slope * remainder, lit(0.0))
            )
        )
    )
    return (phase + phase_fraction) / (size(weights) - 1)
