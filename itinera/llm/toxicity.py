"""Score toxicity with a weighted lexicon, and train the lexicon from labelled documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    crc32,
    explode,
    length,
    lit,
    split,
    when,
    xxhash64,
)

from itinera.functions.numeric import total
from itinera.llm.arrays import sizes_to_offsets, rebatch_by_bytes
from itinera.llm.documents import texts, text_or_empty
from itinera.llm.jaccard_join import SimilarityConfig, ngram_hashes
from itinera.llm.lexicon import ALLOWLISTED_PHRASES, Lexicon, fold, normalize_by_length
from itinera.sources.storage import stage

# Lengths of the word prefixes used as candidate terms, in addition to whole words.
STEM_LENGTHS = (5, 6)
# Priors: the odds that a term is toxic, and how many times more likely such a term is to appear in toxic text.
PRIOR_ODDS, LIFT = 0.001, 100
# Posterior odds that a term must exceed to be included in the lexicon.
MIN_ODDS = 0.05

_EXAMPLE_SCHEMA = "family bigint, toxic boolean, folded string"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the density threshold (weight per word) at which a text is classified as toxic."""

    lexicon: Lexicon
    threshold: float = 0.005

    def score(self, text: Column) -> Column:
        """Return a score from 0 to 1: 0 for null or empty text or no lexicon matches, and 0.5 at the threshold."""

        @arrow_udf("double")
        def toxicity(batch: pa.Array) -> pa.Array:
            squared_densities = (
                np.array(
                    [self.lexicon.density(fold(text.as_py() or "")) for text in batch]
                )
                ** 2
            )
            return pa.array(squared_densities / (squared_densities + self.threshold**2))

        return toxicity(text)

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Keep rows scoring below 0.5, with all columns. Each row is scored on its own text, without a shuffle."""
        return docs.filter(self.score(text_or_empty()) < 0.5)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES,
) -> ToxicityModel:
    """Fit a model on a deterministic sample of at most ``max_examples`` labels, which also bounds the model size.

    A word or prefix becomes a term if it appears in multiple ``toxic`` examples and is associated with that class.
    Rare words can qualify by chance, so terms are weighted by the strength of the evidence. The threshold minimizes
    the leave-one-out classification error.

    Labels with nulls or no matching document are ignored, and near-duplicates count once. Unless both classes are
    present, the lexicon is empty and nothing is classified as toxic.
    """
    examples = _sample_examples(docs, labels, max_examples)
    term_counts = _count_terms(examples)
    if not term_counts.counts:
        return ToxicityModel(Lexicon({}, exceptions))
    lexicon = Lexicon(
        {
            term: term_counts.weight(*counts)
            for term, counts in term_counts.counts.items()
        },
        exceptions,
    )
    return ToxicityModel(
        lexicon,
        _find_best_threshold(*_leave_one_out_densities(examples, lexicon, term_counts)),
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% test split, or null if it has no id."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


@dataclass(frozen=True)
class _TermCounts:
    """Per-term occurrence counts in toxic and clean examples, and the toxic-to-clean odds across all terms."""

    counts: Mapping[str, tuple[int, int]]
    base_odds: float

    def log_odds(
        self, toxic_count: int | Column, clean_count: int | Column
    ) -> float | Column:
        """Return the posterior log-odds that a term with these counts is toxic."""
        per_occurrence = math.log((1 + self.base_odds) / (1 + LIFT * self.base_odds))
        return (
            math.log(PRIOR_ODDS)
            + toxic_count * math.log(LIFT)
            + (toxic_count + clean_count) * per_occurrence
        )

    def weight(self, toxic_count: int, clean_count: int) -> float:
        """Return the probability that the term is toxic, times the smoothed toxic fraction of its occurrences."""
        return (
            (1 + math.tanh(self.log_odds(toxic_count, clean_count) / 2))
            / 2
            * toxic_count
            / (toxic_count + clean_count + 1)
        )


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample labelled ``folded`` texts and drop near-duplicates within each ``family`` (MinHash of word 5-grams)."""

    def normalize_and_hash(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", 1 << 20):
            normalized = pa.array(map(fold, batch["text"].to_pylist()), pa.string())
            hashes, counts = ngram_hashes(normalized, SimilarityConfig.ngram)
            min_hashes = np.minimum.reduceat(
                hashes, sizes_to_offsets(counts)[:-1]
            ).view(np.int64)
            yield pa.record_batch(
                {"family": min_hashes, "toxic": batch["toxic"], "folded": normalized}
            )

    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    sample = valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(limit)
    labelled_docs = texts(docs).join(broadcast(sample), "doc_id")
    bucketed = labelled_docs.mapInArrow(
        normalize_and_hash, _EXAMPLE_SCHEMA
    ).repartition("family")
    return stage(
        bucketed.sortWithinPartitions("family", "toxic", "folded").mapInArrow(
            _drop_near_duplicates, _EXAMPLE_SCHEMA
        )
    )


def _drop_near_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop examples that are Jaccard-similar to the first or last retained example with the same family and label."""
    current_key, retained = None, []
    for batch in rebatch_by_bytes(batches, "folded", 1 << 20):
        hashes, counts = ngram_hashes(batch["folded"], SimilarityConfig.ngram)
        keys = zip(batch["family"].to_pylist(), batch["toxic"].to_pylist())
        keep_mask = []
        for key, ngrams in zip(keys, np.split(hashes, np.cumsum(counts))):
            current_key, retained = key, retained if key == current_key else []
            similarities = (
                len(np.intersect1d(ngrams, other)) / len(np.union1d(ngrams, other))
                for other in retained
            )
            keep_mask.append(
                all(
                    similarity < SimilarityConfig.threshold
                    for similarity in similarities
                )
            )
            if keep_mask[-1]:
                retained = [*retained[:1], ngrams]
        yield batch.filter(keep_mask)


def _count_terms(examples: DataFrame) -> _TermCounts:
    """Count the likely toxic terms. Each distinct word in an example counts once for itself and for each stem."""
    word, toxic = col("word"), col("toxic")
    stems = (
        when(length(word) >= size, concat(word.substr(1, size), lit("*")))
        for size in STEM_LENGTHS
    )
    with_ids = examples.withColumn("example", xxhash64("folded"))
    words = with_ids.select(
        "example", "toxic", explode(array_distinct(split("folded", " "))).alias("word")
    )
    occurrences = words.withColumn("term", explode(array(word, *stems))).filter(
        col("term") != ""
    )
    in_multiple_toxic = F.min(when(toxic, col("example"))) < F.max(
        when(toxic, col("example"))
    )
    agg_exprs = [
        count_if(toxic).alias("in_toxic"),
        count_if(~toxic).alias("in_clean"),
        in_multiple_toxic.alias("recurs"),
    ]
    terms = stage(occurrences.groupBy("term").agg(*agg_exprs))

    toxic_total, clean_total = terms.agg(total("in_toxic"), total("in_clean")).first()
    if not toxic_total or not clean_total:
        return _TermCounts({}, 1.0)
    log_odds = _TermCounts({}, toxic_total / clean_total).log_odds(
        col("in_toxic"), col("in_clean")
    )
    selected_terms = terms.filter(col("recurs") & (log_odds > math.log(MIN_ODDS)))
    return _TermCounts(
        {
            row.term: (row.in_toxic, row.in_clean)
            for row in sorted(selected_terms.collect())
        },
        toxic_total / clean_total,
    )


def _leave_one_out_densities(
    examples: DataFrame, lexicon: Lexicon, term_counts: _TermCounts
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's density, using weights that exclude its own counts, and its label."""

    def leave_one_out_density(text: str, is_toxic: bool) -> float:
        words, weight = set(text.split()), 0.0
        for term, hits in Counter(lexicon.hits(text)).items():
            own_count = (
                sum(word.startswith(term[:-1]) for word in words)
                if term.endswith("*")
                else term in words
            )
            toxic_count, clean_count = term_counts.counts[term]
            weight += hits * (
                term_counts.weight(toxic_count - own_count, clean_count)
                if is_toxic
                else term_counts.weight(toxic_count, clean_count - own_count)
            )
        return normalize_by_length(weight, text)

    @arrow_udf("double")
    def density(normalized_texts: pa.Array, is_toxic: pa.Array) -> pa.Array:
        return pa.array(
            map(
                leave_one_out_density,
                normalized_texts.to_pylist(),
                is_toxic.to_pylist(),
            ),
            pa.float64(),
        )

    densities, labels = (
        examples.select(density("folded", "toxic"), "toxic").toArrow().columns
    )
    return densities.to_numpy(), labels.to_numpy()


def _find_best_threshold(densities: np.ndarray, is_toxic: np.ndarray) -> float:
    """Return the midpoint between adjacent densities that minimizes misclassifications, taking the highest on ties."""
    values, inverse = np.unique(densities, return_inverse=True)
    if len(values) < 2:
        return ToxicityModel.threshold
    error_deltas = np.cumsum(np.bincount(inverse, np.where(is_toxic, 1, -1)))[:-1]
    best_idx = np.flatnonzero(error_deltas == error_deltas.min())[-1]
    return float(values[best_idx : best_idx + 2].mean())
