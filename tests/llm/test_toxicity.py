"""Tests that the lexicon matches obfuscated terms and that a fitted lexicon generalizes to held-out documents.

The insults here are made up for the tests and are aimed at nobody.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from itinera.llm import queries, toxicity
from itinera.llm.documents import read_labels
from itinera.llm.lexicon import LENGTH_PRIOR, AMBIGUOUS_CHARS, Lexicon, fold
from itinera.llm.toxicity import ToxicityModel, fit_toxicity, is_held_out
from itinera.scale.frames import literal_frame
from tests.llm.corpora import (
    to_multiset,
    corpus,
    edge_case_documents,
    prose,
    write_corpus,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    "disguise",
    [
        "DOLTS",
        "d0l7$",
        "dοlтѕ",
        "ｄｏｌｔｓ",
        "do\N{ZERO WIDTH SPACE}lts",
        "d̶0̶l̶t̶s̶",
    ],
)
def test_fold_normalizes_obfuscated_words_and_preserves_numbers(disguise):
    assert fold(f"You,\n{disguise}!  455 Élan") == "you dolts 455 élan"


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("ΜΟRΟΝ", ["moron"]),
        ("ΖΑΝΥ", ["zany"]),
        ("d01ts", ["dolt*"]),
        ("s111y SİLLY", ["silly", "silly"]),
        ("1ll", ["ill"]),
        ("ΝΥΜΦΗ", ["νυμφη"]),
        ("doit slily morov zahu 111", []),
        ("s1lly g00se 1ane", []),
    ],
)
def test_ambiguous_chars_match_both_candidates_and_plain_letters_match_exactly(
    text, terms
):
    lexicon = Lexicon(
        dict.fromkeys(["moron", "zany", "dolt*", "silly", "ill", "νυμφη"], 1.0),
        ["silly goose lane"],
    )
    assert lexicon.hits(fold(text)) == terms and fold(fold(text)) == fold(text)


def test_every_ambiguous_char_matches_all_its_candidates():
    for char, candidates in AMBIGUOUS_CHARS.items():
        assert all(
            Lexicon({candidate: 1.0}).hits(char) == [candidate]
            for candidate in candidates
        )


def test_matches_words_stems_and_phrases_outside_allowlisted_phrases():
    lexicon = Lexicon(
        {"oaf": 1.0, "dolt*": 0.5, "dolts": 0.7, "Go away": 2.0}, ["oaf of office"]
    )
    normalized = fold(
        "A loaf, oafs; the oaf of office oaf oaf. Doltish dolts, go  away"
    )
    assert lexicon.hits(normalized) == ["oaf", "oaf", "dolt*", "dolts", "Go away"]
    assert lexicon.density(normalized) == pytest.approx(5.2 / (13 + LENGTH_PRIOR))


def test_automaton_matches_brute_force_search():
    rng = random.Random(2)
    vocabulary = ["a", "b", "ab", "ba", "aab", "abb"]

    def random_phrase() -> str:
        return " ".join(rng.choices(vocabulary, k=rng.randint(1, 3))) + rng.choice(
            ["", "*"]
        )

    def matches_at(entry: str, words: list[str], position: int) -> bool:
        return (" ".join(words[position:]) + " ").startswith(
            entry[:-1] if entry.endswith("*") else f"{entry} "
        )

    for _ in range(1000):
        *terms, exception = dict.fromkeys(random_phrase() for _ in range(8))
        weights, words = {term: rng.random() for term in terms}, rng.choices(
            vocabulary, k=rng.randrange(25)
        )
        exception_starts = [
            position
            for position in range(len(words))
            if matches_at(exception, words, position)
        ]
        eligible_positions = set(range(len(words))).difference(
            *(
                range(start, start + len(exception.split()))
                for start in exception_starts
            )
        )
        matches_per_position = (
            [term for term in terms if matches_at(term, words, position)]
            for position in sorted(eligible_positions)
        )
        expected = [
            max(matches, key=weights.get) for matches in matches_per_position if matches
        ]
        assert sorted(Lexicon(weights, [exception]).hits(" ".join(words))) == sorted(
            expected
        )


def test_sampling_drops_duplicates_but_keeps_examples_sharing_a_passage(spark):
    rng = random.Random(3)
    passage = prose(rng, 100)
    duplicate_text = prose(rng, 100)
    docs_df = corpus(
        spark,
        enumerate(
            [
                *(f"{passage} {prose(rng, 30)}" for _ in range(40)),
                *[duplicate_text] * 20,
            ]
        ),
    )
    labels_df = literal_frame(
        spark, [(doc_id, 1) for doc_id in range(60)], LABEL_SCHEMA
    )
    assert toxicity._sample_examples(docs_df, labels_df, 1000).count() == 41


def test_drop_toxic_scores_full_text_and_normalizes_by_length(spark):
    clean_rows = [*edge_case_documents(), (1, "oaf " + "fine " * 1000)]
    docs_df = corpus(
        spark, [*clean_rows, (2, "what an 0af"), (3, "fine " * 200_000 + "oaf " * 2000)]
    )
    filtered_df = ToxicityModel(Lexicon({"oaf": 1.0})).drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns and to_multiset(
        filtered_df.select("doc_id", "text")
    ) == to_multiset(clean_rows)


def test_predicts_held_out_labels(spark, medium_dir):
    scored_rows = (
        queries.toxicity_scores(spark, medium_dir)
        .join(read_labels(spark, medium_dir), "doc_id", "left")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    confusion_matrix = to_multiset(
        (row.toxic, row.predicted) for row in scored_rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 20 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 0
    )


def test_fit_learns_no_terms_from_held_out_labels_or_duplicate_texts(spark, tmp_path):
    rng = random.Random(1)
    held_out_by_id = dict(
        spark.range(400).toDF("doc_id").select("doc_id", is_held_out()).collect()
    )
    duplicate_text = f"{prose(rng, 60)} bystander"
    texts = [
        *[f"{duplicate_text} zork"] * 20,
        *(
            f"{prose(rng, 60)} {'quux' if held_out_by_id[doc_id] else 'zork'}"
            for doc_id in range(20, 80)
        ),
        *(prose(rng, 60) for _ in range(320)),
    ]
    corpus_dir = write_corpus(tmp_path, enumerate(texts))
    literal_frame(
        spark, [(doc_id, int(doc_id < 80)) for doc_id in held_out_by_id], LABEL_SCHEMA
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    lexicon = queries.toxicity_model(spark, corpus_dir).lexicon
    assert lexicon.hits("zork") and not lexicon.hits("quux bystander")


@pytest.mark.parametrize(
    "labels", [[], [(-3, 1), (-7, 1), (None, 0), (-4, None), (99, 0)]]
)
def test_scores_are_zero_unless_both_classes_are_labelled(spark, labels):
    docs_df = corpus(spark, edge_case_documents())
    model = fit_toxicity(
        docs_df, literal_frame(spark, labels, LABEL_SCHEMA), exceptions=[]
    )
    assert to_multiset(docs_df.select(model.score(col("text")))) == to_multiset(
        [[0.0]] * len(edge_case_documents())
    )
    assert model.drop_toxic(corpus(spark, [])).isEmpty()
