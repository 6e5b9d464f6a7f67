"""Test toxicity, quality and language classifier accuracy on held-out synthetic text."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from formwright.llm import quality
from formwright.llm.language_id import identify_language, train_profiles
from formwright.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted,
    add_toxic_words,
    make_documents,
    generate_prose,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_varied_prose(seed):
    return generate_prose(seed, 20 + seed * 37 % 300, list(SYLLABLES)[seed % 3])


def test_toxicity_model_detects_sparse_toxic_words(table):
    def make_text(seed):
        return (
            add_toxic_words(generate_varied_prose(seed), seed)
            if seed % 5 == 0
            else generate_varied_prose(seed)
        )

    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 1),
        (3, 7),
        (5, 1),
        (300, 1),
        (999, 1),
    ]
    train_df = make_documents(table, [*map(make_text, range(300)), None])
    model = train_toxicity(train_df, table(LABELS_SCHEMA, labels + edge_case_labels))

    long_toxic_text = f"{generate_prose('long', 20_000)} zorble vlyx quux ziggywump zorble, vlyx! Quux. Zorble."
    test_texts = [
        *map(make_text, range(1_000, 1_200)),
        *EDGE_CASE_TEXTS,
        generate_prose("long", 20_000),
        long_toxic_text,
    ]
    scores = [
        row.toxicity
        for row in collect_sorted(
            score_toxicity(make_documents(table, test_texts), model)
        )
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        np.mean(
            [(score >= 0.5) == (n % 5 == 0) for n, score in enumerate(scores[:200])]
        )
        >= 0.98
    )
    assert max(scores[200:-1]) < 0.5 <= scores[-1]


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)]], ids=["no label", "no toxic label"]
)
def test_predicts_non_toxic_without_positive_labels(table, labels):
    docs = make_documents(
        table,
        [
            generate_prose(1, 50),
            generate_prose(2, 50),
            add_toxic_words(generate_prose(3, 50), 1),
            None,
        ],
    )
    model = train_toxicity(docs, table(LABELS_SCHEMA, labels))
    scores = {row.toxicity for row in score_toxicity(docs, model).collect()}
    assert len(scores) == 1
    assert scores.pop() < 0.5


@pytest.mark.parametrize(
    "bound", [{"max_rows": 80}, {"max_bytes": 16_000}], ids=["rows", "bytes"]
)
def test_bounded_sample_preserves_toxic_class_prior(table, bound):
    # No word is predictive of the label, so the expected score is the toxic class prior.
    docs = make_documents(table, [generate_prose(seed, 30) for seed in range(1_000)])
    labels_df = table(
        LABELS_SCHEMA, [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(1_000)]
    )
    scored_df = score_toxicity(docs, train_toxicity(docs, labels_df, **bound))
    assert np.mean([row.toxicity for row in scored_df.collect()]) == pytest.approx(
        0.1, abs=0.01
    )


def generate_corrupted_prose(seed):
    """Generate low-quality text by corrupting prose in one of five ways."""
    words = generate_varied_prose(seed).split()
    return [
        " | ".join(word for word in words if len(word) > 4),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word + random.Random(word).choice("#$%&*") * 3 for word in words),
        " ".join(words[i // 15] for i in range(len(words))),
        " ".join(f"{len(word) * i}={word}_{i};" for i, word in enumerate(words)),
    ][seed // 6 % 5]


def test_quality_model_learns_without_labels(table):
    def make_texts(seeds):
        return [
            (
                generate_corrupted_prose(seed)
                if seed % 6 == 0
                else generate_varied_prose(seed)
            )
            for seed in seeds
        ]

    model = quality.train_quality(
        make_documents(table, [*make_texts(range(400)), *EDGE_CASE_TEXTS]), max_rows=300
    )
    test_df = make_documents(
        table, [*make_texts(range(600, 800)), generate_prose("long", 20_000), None, " "]
    )
    rows = collect_sorted(quality.score_quality(test_df, model))
    assert (
        np.mean([(row.quality >= 0.5) == (row.doc_id % 6 > 0) for row in rows[:200]])
        >= 0.98
    )
    assert rows[200].quality > 0.5
    assert [(row.quality, row.weak_label) for row in rows[201:]] == [(0, 0), (0, 0)]


def test_label_model_recovers_accuracies_from_vote_agreement():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random((40_000, 1)) < 0.7
    votes = np.where(
        (rng.random((40_000, 5)) < accuracies) == is_good, quality.GOOD, quality.BAD
    )
    votes[rng.random(votes.shape) < 0.3] = quality.SILENT
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = quality.fit_label_model(quality.LABELING_FUNCTIONS[:5], patterns, counts)
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)


def test_identifies_languages(table):
    rows = [
        (generate_prose(seed, 80, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    rows += [(generate_prose(0, 500), None), (None, "north"), ("12 34", "digits")]
    model = train_profiles(table("text string, lang string", rows))
    assert list(model.profiles) == sorted(SYLLABLES)

    cases = [
        (lang, n_words) for lang in SYLLABLES for n_words in (4, 5, 10, 30, 100, 20_000)
    ]
    texts = [
        generate_prose(f"new{n_words}", n_words, lang) for lang, n_words in cases
    ] + EDGE_CASE_TEXTS
    rows = collect_sorted(identify_language(make_documents(table, texts), model))
    assert [row.lang_pred for row in rows[: len(cases)]] == [lang for lang, _ in cases]
    for row in rows:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.lang_score <= 1


def test_language_score_uses_out_of_place_distance(table):
    train_df = table(
        "text string, lang string", [("aaaa bbb cc é", "x"), ("AAAA BBB CC É", "y")]
    )
    model = train_profiles(train_df, size=3, longest=1)
    # Rank distances are 2 for "c" and 1 for "a"; "é" is not in the profile (maximum penalty, 3).
    [row] = identify_language(
        make_documents(table, ["cccc aaa éé b"]), model, top=3
    ).collect()
    assert (row.lang_pred, row.lang_score) == ("x", pytest.approx(1 - (2 + 1 + 3) / 9))


def test_language_profile_contains_ngrams_of_padded_words(table):
    text = "Ab, ab1c -- ÜB a"
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
    ngrams = Counter(
        w[i : i + n]
        for w in padded_words
        for n in (1, 2, 3, 4)
        for i in range(len(w) - n + 1)
    )
    model = train_profiles(table("text string, lang string", [(text, "x")]), longest=4)
    assert len(model.profiles["x"]) == len(ngrams.keys() - {" "})


def test_models_can_be_trained_on_empty_tables(table):
    empty_df = table(f"{DOCS_SCHEMA}, lang string", [])
    docs = make_documents(table, ["some words"])
    assert identify_language(docs, train_profiles(empty_df)).first()[2:] == ("und", 0)
    assert (
        quality.score_quality(docs, quality.train_quality(empty_df)).first().quality
        == 0.5
    )
