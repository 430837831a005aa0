"""Tests for the deleted-interpolation n-gram model, using in-memory counts as the reference."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgermill.llm.ngram_model import count_corpus_ngrams
from tests.llm.support import EDGE_CASE_TEXTS, documents, frame, tokenize
from tests.support import get_query_plan

START, END = " start", " end"


def generate_markov_texts(num_texts):
    """Generate texts in which each word usually depends on the previous word."""
    rng, texts = random.Random(2), []
    for _ in range(num_texts):
        word_ids = [rng.randrange(40)]
        for _ in range(rng.randrange(40)):
            word_ids.append(
                (word_ids[-1] * 7 + rng.randrange(2)) % 40
                if rng.random() < 0.8
                else rng.randrange(900)
            )
        texts.append(" ".join(f"W{word_id}" for word_id in word_ids))
    return texts


def extract_ngrams(text):
    tokens = [START, START, *tokenize(text), END]
    return [
        [(tuple(tokens[n - size : n]), tokens[n]) for size in range(3)]
        for n in range(2, len(tokens))
    ]


def count_ngrams(texts):
    ngrams = [
        ngram for text in texts for event in extract_ngrams(text) for ngram in event
    ]
    return Counter(ngrams), Counter(context for context, _ in ngrams)


def estimates(event, ngram_counts, context_counts, vocab_size):
    nonzero_counts = [
        context_counts[context] for context, _ in event if context_counts[context]
    ]
    bucket = 64 * len(nonzero_counts) + nonzero_counts[-1].bit_length()
    return bucket, [
        1 / (vocab_size + 1),
        *(ngram_counts[ngram] / max(context_counts[ngram[0]], 1) for ngram in event),
    ]


TEXTS = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *generate_markov_texts(120)]
TRAINING = [text for n, text in enumerate(TEXTS) if n % 5]
GRAMS, CONTEXTS = count_ngrams(TRAINING)
VOCABULARY_SIZE = sum(not context for context, _ in GRAMS)


@pytest.fixture(
    scope="module",
    params=[{}, {"block_bytes": 1500, "fan_in": 3}],
    ids=["direct", "through_relays"],
)
def fitted(request, spark):
    corpus_counts = count_corpus_ngrams(
        documents(spark, TEXTS), F.expr("doc_id % 5 != 0"), **request.param
    )
    weights = corpus_counts.learn_weights()
    return corpus_counts.totals, weights, sorted(corpus_counts.score(weights).collect())


def test_scores_match_reference_implementation(fitted):
    totals, weights, rows = fitted
    assert (totals.documents, totals.tokens, totals.distinct) == (
        len(TRAINING),
        CONTEXTS[()],
        VOCABULARY_SIZE,
    )
    for row, text in zip(rows, TEXTS, strict=True):
        counts = [GRAMS[event[0]] for event in extract_ngrams(text)]
        interpolated_probs = [
            weights[bucket] @ p
            for bucket, p in (
                estimates(e, GRAMS, CONTEXTS, VOCABULARY_SIZE)
                for e in extract_ngrams(text)
            )
        ]
        unigram_probs = [
            (count + 0.1) / (totals.tokens + 0.1 * (VOCABULARY_SIZE + 1))
            for count in counts
        ]
        assert (row.held_out, row.n_tokens, row.n_known) == (
            row.doc_id % 5 == 0,
            len(counts),
            sum(map(bool, counts)),
        )
        assert (row.score, row.base_score) == pytest.approx(
            (np.log10(interpolated_probs).sum(), np.log10(unigram_probs).sum())
        )


def test_weights_match_log_likelihood_of_leave_one_document_out_em(fitted):
    held_out_probs = defaultdict(list)
    for text in TRAINING:
        doc_ngram_counts, doc_context_counts = count_ngrams([text])
        ngram_counts = GRAMS - doc_ngram_counts
        context_counts = CONTEXTS - doc_context_counts
        for event in extract_ngrams(text):
            bucket, probabilities = estimates(
                event, ngram_counts, context_counts, VOCABULARY_SIZE
            )
            held_out_probs[bucket].append(probabilities)
    actual = expected = 0
    for bucket, rows in held_out_probs.items():
        matrix = np.array(rows)
        reference_weights = np.full(4, 0.25)
        for _ in range(500):
            reference_weights *= (matrix / (matrix @ reference_weights)[:, None]).mean(
                axis=0
            )
        actual = actual + np.log(matrix @ fitted[1][bucket]).sum()
        expected = expected + np.log(matrix @ reference_weights).sum()
    assert np.allclose(fitted[1].sum(axis=1), 1)
    assert actual == pytest.approx(expected, rel=0.01)


def test_model_beats_unigram_baseline_on_held_out_texts(fitted):
    held_out_rows = [row for row in fitted[2] if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.75 * sum(
        row.base_score for row in held_out_rows
    )


def test_scores_duplicate_rows_and_null_ids_without_training_data(spark):
    corpus_counts = count_corpus_ngrams(
        frame(spark, [(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string"),
        F.lit(None),
    )
    rows = corpus_counts.score(corpus_counts.learn_weights()).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == {
        (1, 3): 2,
        (None, 2): 1,
    }
    assert all(row.held_out and math.isclose(row.score, 0) for row in rows)


def test_scoring_uses_single_shuffle(spark):
    corpus_counts = count_corpus_ngrams(
        documents(spark, ["a b", "b"]), F.lit(True), order=1
    )
    assert (
        get_query_plan(corpus_counts.score(corpus_counts.learn_weights())).count(
            ") Exchange"
        )
        == 1
    )


def test_empty_input_returns_no_scores(spark):
    corpus_counts = count_corpus_ngrams(documents(spark, []), F.lit(True))
    assert corpus_counts.score(corpus_counts.learn_weights()).count() == 0
