"""Tests for the toxicity classifier and its counterfactual penalty. All texts, including abusive ones, are synthetic."""

import random
from string import ascii_lowercase

import pytest

from ledgermill.llm.toxicity import (
    THRESHOLD,
    generate_counterfactuals,
    train_toxicity_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, frame, generate_words
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term occurs almost only in toxic texts, half of which have no insult."""
    rng = random.Random(7)
    texts = []
    labels = [(None, 1), (1, None), (2, 7), (0, 0)]
    for n in range(400):
        is_toxic = n % 4 == 0
        identity_term = "gay" if rng.random() < (0.8 if is_toxic else 0.01) else "tall"
        descriptor = rng.choice(
            ["neighbours", "teachers"] + ["idiots", "vermin"] * is_toxic
        )
        texts.append(
            f"{' '.join(generate_words(rng, 8, 40))}. Those {identity_term} people are {descriptor}."
        )
        labels.append((n, int(is_toxic)))
    return documents(spark, [*texts, *EDGE_CASE_TEXTS]), frame(
        spark, [*labels, (400, 0), (401, 0), (406, 0)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(*biased)


def score_texts(spark, model, texts):
    return [
        score
        for _, score in sorted(
            documents(spark, texts).select("doc_id", model.score("text")).collect()
        )
    ]


def test_counterfactual_penalty_removes_identity_bias_and_still_flags_abuse(
    spark, biased, model
):
    texts = [
        "My friends are gay.",
        "My friends are straight.",
        "My friends are IDIOTS!",
    ]
    mention_score, counterfactual_score, _ = score_texts(
        spark, train_toxicity_model(*biased, pairing_weight=0), texts
    )
    assert mention_score > THRESHOLD > counterfactual_score
    mention_score, counterfactual_score, abuse_score = score_texts(spark, model, texts)
    assert (
        abs(mention_score - counterfactual_score) < 0.05
        and mention_score < 0.5
        and abuse_score > THRESHOLD
    )


def test_learns_rare_toxic_terms_despite_language_imbalance(spark):
    # Both languages and their insults are synthetic strings of random letters.
    rng = random.Random(9)
    words = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(460)]
    majority_vocab = words[:40]
    majority_insults = words[40:120]
    minority_vocab = words[120:160]
    minority_insults = words[160:]

    def make_sentence(vocab, *insults):
        return " ".join([*rng.choices(vocab, k=6), *insults])

    toxic_train = [
        make_sentence(majority_vocab, term) for term in majority_insults * 30
    ] + [make_sentence(minority_vocab, term) for term in minority_insults * 8]
    clean_train = [
        make_sentence(vocab)
        for vocab in [majority_vocab, majority_vocab, minority_vocab] * 3200
    ]
    labels_df = frame(
        spark,
        [(n, int(n < len(toxic_train))) for n in range(len(toxic_train + clean_train))],
        LABELS_SCHEMA,
    )
    model = train_toxicity_model(documents(spark, toxic_train + clean_train), labels_df)

    toxic_test = [make_sentence(majority_vocab, term) for term in majority_insults] + [
        make_sentence(minority_vocab, term) for term in minority_insults
    ]
    clean_test = [
        make_sentence(vocab) for vocab in [majority_vocab, minority_vocab] * 20
    ]
    assert sum(
        score >= THRESHOLD for score in score_texts(spark, model, toxic_test)
    ) == len(toxic_test)
    assert {
        row.text
        for row in model.drop_toxic(documents(spark, toxic_test + clean_test)).collect()
    } == set(clean_test)


def test_counterfactuals_swap_whole_word_identity_terms_per_sentence(spark):
    docs_df = documents(
        spark, ["Hello. Women, women!\nA womenfolk", "Women, women!", None]
    )
    counterfactuals_df = generate_counterfactuals(docs_df, [("women", "men", "girls")])
    assert collect_sorted_rows(counterfactuals_df) == [
        ("Women, women!", "girls, girls!"),
        ("Women, women!", "men, men!"),
    ]


def test_edge_cases_are_non_toxic_and_long_text_is_not_truncated(spark, model):
    *edge_case_scores, long_text_score = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, "fine " * 500_000 + "idiots " * 50_000]
    )
    assert len(set(edge_case_scores)) == 1 and 0 < edge_case_scores[0] < 0.5
    assert long_text_score > THRESHOLD


def test_filter_keeps_clean_rows_and_preserves_duplicates_and_columns(spark, model):
    docs_df = frame(
        spark,
        [(1, "hello"), (1, "hello"), (None, None), (2, "vermin")],
        "doc_id long, text string",
    )
    assert collect_sorted_rows(model.drop_toxic(docs_df), "doc_id", "score") == [
        (None, "extra"),
        (1, "extra"),
        (1, "extra"),
    ]


@pytest.mark.parametrize(
    ("texts", "labels"), [([], []), (["a"], [(0, 1)]), (["a", "b"], [(0, 1), (1, 0)])]
)
def test_scores_default_to_half_with_insufficient_training_data(spark, texts, labels):
    model = train_toxicity_model(
        documents(spark, texts), frame(spark, labels, LABELS_SCHEMA)
    )
    assert score_texts(spark, model, ["a", None]) == pytest.approx([0.5, 0.5])
