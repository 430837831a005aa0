"""Reference and edge-case tests for language ID with word-to-n-gram backoff. All languages are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgermill.llm.language_id import train_language_model
from tests.llm.support import EDGE_CASE_TEXTS, documents, frame
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ra"],
    "bb": ["sch", "ü", "ein", "ra"],
    "cc": ["é", "eau", "mi", "on"],
}


def generate_sentence(rng, lang, num_words, max_syllables=3):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, max_syllables)))
        for _ in range(num_words)
    )


TRAINING = [
    (generate_sentence(random.Random(5), lang, 400 - 100 * n), lang)
    for n, lang in enumerate(SYLLABLES)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        frame(
            spark,
            [*TRAINING, ("zzz zzz", None), (None, "aa"), ("42", "dd")],
            LABELLED_SCHEMA,
        )
    )


def predict(spark, model, texts):
    return [
        tuple(row[1])
        for row in sorted(
            documents(spark, texts).select("doc_id", model.predict("text")).collect()
        )
    ]


def features(word, ngram_size):
    padded = f" {word} "
    return (
        [word]
        if ngram_size == 0
        else [
            ngram
            for ngram in re.findall(f"(?=(.{{{ngram_size}}}))", padded)
            if ngram != " "
        ]
    )


def plain_prediction(text):
    counts = defaultdict(Counter)
    for example, lang in TRAINING:
        for size in range(6):
            counts[size, lang].update(
                feature for word in example.split() for feature in features(word, size)
            )
    scores = np.zeros(len(SYLLABLES))
    for word in text.lower().split():
        for size in (0, 5, 4, 3, 2, 1):
            tables = [counts[size, lang] for lang in SYLLABLES]
            if known_features := [
                feature
                for feature in features(word, size)
                if any(feature in table for table in tables)
            ]:
                unseen_prob = (
                    min(min(table.values()) / table.total() for table in tables) / 10
                )
                scores += [
                    np.mean(
                        [
                            math.log(table[f] / table.total() or unseen_prob)
                            for f in known_features
                        ]
                    )
                    for table in tables
                ]
                break
    return list(SYLLABLES)[scores.argmax()], pytest.approx(
        1 / np.exp(scores - scores.max()).sum(), abs=1e-5
    )


def test_predictions_match_reference_implementation(spark, model):
    rng = random.Random(6)
    texts = [
        generate_sentence(rng, lang, rng.randint(1, 3), 7)
        for lang in SYLLABLES
        for _ in range(10)
    ] + ["ra", "SCHÜ", "üa"]
    assert predict(spark, model, texts) == list(map(plain_prediction, texts))


def test_small_model_identifies_unseen_words_by_ngrams(spark):
    small_model = train_language_model(
        frame(spark, TRAINING, LABELLED_SCHEMA), max_features=150
    )
    assert 0 < len(small_model.features.value[0]) <= 150
    predictions = predict(
        spark, small_model, ["katokatokato", "schüeinschüein", "éeauonéeauon"]
    )
    assert [lang for lang, _ in predictions] == ["aa", "bb", "cc"]


def test_identifies_rare_word_excluded_from_broadcast(spark):
    # The loan word is spelt like "aa" but occurs only in "bb".
    small_model = train_language_model(
        frame(spark, [*TRAINING, ("katokatokato", "bb")], LABELLED_SCHEMA),
        max_features=150,
    )
    docs_df = documents(
        spark, ["katokatokato", "katokatokato", "kato", "schü", "漢字", "", None]
    )
    filtered_df = small_model.keep_identified(docs_df, ["bb"])
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "text") == [
        ("katokatokato",),
        ("katokatokato",),
        ("schü",),
    ]


@pytest.mark.parametrize("max_features", [0, 150])
def test_broadcast_size_does_not_affect_predictions(
    spark, cluster_like, model, max_features
):
    rng = random.Random(7)
    texts = [
        generate_sentence(rng, lang, rng.randint(1, 3), 5)
        for lang in SYLLABLES
        for _ in range(10)
    ]
    texts += ["ra", "mi", "rara rara", "mimi ra", "üa", "üa üa mi"]
    edge_cases = [*EDGE_CASE_TEXTS, "漢字", "漢字 katomi katomi"]
    expected = [
        *map(plain_prediction, texts),
        *((lang, pytest.approx(p)) for lang, p in predict(spark, model, edge_cases)),
    ]
    small_model = train_language_model(
        frame(cluster_like, TRAINING, LABELLED_SCHEMA), max_features=max_features
    )
    assert len(small_model.features.value[0]) <= max_features
    assert predict(cluster_like, small_model, texts + edge_cases) == expected
    predictions_df = small_model.identify(
        documents(cluster_like, texts + edge_cases), "doc_id"
    )
    assert [tuple(row.found) for row in sorted(predictions_df.collect())] == expected


def test_texts_without_letters_are_undetermined_and_unknown_script_scores_zero(
    spark, model
):
    assert model.languages == ("aa", "bb", "cc")
    assert predict(spark, model, [None, "", "12 — 😀 ²", "\u0301", "漢字"]) == [
        ("und", 0)
    ] * 4 + [("aa", 0)]


def test_long_text_is_not_truncated(spark, model):
    assert predict(spark, model, ["kato " * 200_000 + "schü " * 400_000]) == [("bb", 1)]


def test_filter_keeps_identified_rows_and_preserves_duplicates_and_columns(
    spark, model
):
    docs_df = frame(
        spark,
        [
            ("kato kato", "x"),
            ("kato kato", "x"),
            ("schü", None),
            ("漢字", "aa"),
            (None, "aa"),
        ],
        LABELLED_SCHEMA,
    )
    assert model.keep_identified(docs_df).columns == docs_df.columns
    assert collect_sorted_rows(model.keep_identified(docs_df), "text") == [
        ("kato kato",),
        ("kato kato",),
        ("schü",),
    ]
    assert collect_sorted_rows(model.keep_identified(docs_df, ["bb"]), "text") == [
        ("schü",)
    ]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(frame(spark, [], LABELLED_SCHEMA))
    assert predict(spark, empty_model, ["kato"]) == [("und", 0)]
    assert predict(spark, empty_model, []) == []
