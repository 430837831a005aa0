"""A toxicity classifier regularized by counterfactual logit pairing (Garg et al., 2019).

Abusive text often names the group it targets, so a naive classifier learns to flag any mention of that group. To
counter this, each labelled sentence containing an identity term is paired with copies that substitute the other terms
in its category, and score differences within a pair are penalized.

The model is a logistic regression on word and character n-gram densities. For a linear model, the logit difference is
the logit of the pair's difference vector. When that vector is included once with each label, its log loss is
2 log cosh(difference / 2) plus a constant, a smooth absolute value, so Spark's built-in optimizer applies the penalty.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgermill.functions.logic import ColumnOrName, make_map, map_value
from ledgermill.llm.arrays import (
    sizes_to_offsets,
    count_pairs,
    build_list_array,
    find_matching_indices,
    members,
)
from ledgermill.llm.sampling import sample_labelled_texts
from ledgermill.llm.tasks import SLICE_BYTES, apply_text_udf, split_batches
from ledgermill.llm.words import (
    ALPHANUMERIC,
    WordCharacters,
    split_unicode_words,
    hash_words,
)
from ledgermill.operators.keyed import union_by_name
from ledgermill.session import materialize

THRESHOLD = 0.7
MAX_LABELLED = 30_000
PAIRING_WEIGHT = 1.0

# Identity terms by category. Terms in the same tuple can be substituted for each other.
IDENTITY_TERMS = (
    ("she", "he"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "african", "european", "latino", "arab", "indigenous"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("old", "young", "elderly", "blind", "deaf", "disabled"),
)

_GRAM_SIZES = range(4, 9)
# Feature selection thresholds: minimum lift in toxic over clean texts, and the G-test critical value for p = 0.001.
_MIN_LIFT, _MIN_G = 3, 10.83
# Densities are per 100 words. This smoothing term is added to each word count to stabilize them for short texts.
_EXTRA_WORDS = 25
_RIDGE = 3.0
_TOLERANCE = 1e-5
# The intercept is an explicit feature so that it cancels out in difference vectors. Its large value makes the ridge
# penalty on it negligible.
_INTERCEPT = 10.0
_SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?])\s+|\n"
_VECTOR_SCHEMA = StructType().add("label", "integer").add("features", VectorUDT())


def _extract_word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word ids and feature hashes for each word and its character n-grams."""
    characters = WordCharacters(vocabulary)
    parts = [
        (np.arange(len(vocabulary)), hash_words(vocabulary)),
        *(characters.grams(size) for size in _GRAM_SIZES),
    ]
    return tuple(np.concatenate(column) for column in zip(*parts))


def _count_features_by_text(
    text_ids: np.ndarray,
    token_ids: np.ndarray,
    word_ids: np.ndarray,
    features: np.ndarray,
) -> tuple:
    """Return (text, feature, count) arrays by joining each text's ``token_ids`` to the ``features`` of each word."""
    offsets = sizes_to_offsets(
        np.bincount(word_ids, minlength=token_ids.max(initial=0) + 1)
    )
    token_indices, positions = members(offsets, token_ids)
    return count_pairs(
        text_ids[token_indices],
        features[np.argsort(word_ids, kind="stable")][positions],
    )


@dataclass(frozen=True)
class Features:
    """The sorted hashes (``keys``) of the selected words and n-grams, and their scale factors (``scales``)."""

    keys: np.ndarray
    scales: np.ndarray

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix of ``texts`` in COO format: rows, columns and values."""
        words = split_unicode_words(texts, ALPHANUMERIC)
        word_ids, keys = _extract_word_features(words.vocabulary)
        # Prefilter on the low 16 bits of the hash, which rejects nearly all n-grams far more cheaply than a search.
        low_bits_filter = np.bincount(self.keys.astype(np.uint16), minlength=2**16) > 0
        candidates = np.flatnonzero(low_bits_filter.take(keys.astype(np.uint16)))
        matches, columns = find_matching_indices(keys[candidates], self.keys)
        rows, columns, counts = _count_features_by_text(
            words.texts(), words.ids, word_ids[candidates[matches]], columns
        )
        return (
            rows,
            columns,
            self.scales[columns]
            * np.sqrt(100 * counts / (words.counts()[rows] + _EXTRA_WORDS)),
        )

    def with_intercept(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like :meth:`of`, but append the intercept as the last column of every non-null text."""
        rows = np.flatnonzero(texts.is_valid().to_numpy(False))
        intercepts = (
            rows,
            np.full(len(rows), len(self.keys)),
            np.full(len(rows), _INTERCEPT),
        )
        return tuple(
            np.concatenate(column) for column in zip(self.of(texts), intercepts)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The selected features and their weights, serialized with each task at 24 bytes per feature."""

    features: Features
    weights: np.ndarray
    intercept: float

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the text as a whole is toxic, with balanced class weights.

        Null and empty texts get the same score as any text with none of the selected features.
        """
        return apply_text_udf(text, self._score, "double")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows whose ``text`` scores below ``threshold``, preserving all columns."""
        return docs.where(self.score("text") < threshold)

    def _score(self, texts: pa.Array) -> pa.Array:
        rows, columns, values = self.features.of(texts)
        logits = self.intercept + np.bincount(
            rows, values * self.weights[columns], len(texts)
        )
        return pa.array((1 + np.tanh(logits / 2)) / 2)


def generate_counterfactuals(
    texts: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each distinct sentence in ``text`` that has an identity term with a ``swapped`` copy per substitute."""
    substitutes = {
        term: [other for other in terms if other != term]
        for terms in identity_terms
        for term in terms
    }
    pattern = rf"(?U)\b(?:{'|'.join(map(re.escape, substitutes))})\b"
    sentences = texts.select(
        F.explode(F.split("text", _SENTENCE_BOUNDARY_PATTERN)).alias("text")
    )
    matched_terms = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(pattern), 0)
    )
    return (
        sentences.withColumn("term", F.explode(matched_terms))
        .distinct()
        .withColumn("other", F.explode(F.try_element_at(make_map(substitutes), "term")))
        .selectExpr(
            "text",
            r"regexp_replace(text, concat(r'(?iU)\b\Q', term, r'\E\b'), other) AS swapped",
        )
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, SLICE_BYTES // 4):
        words = split_unicode_words(batch["text"], ALPHANUMERIC)
        word_ids, keys = _extract_word_features(words.vocabulary)
        keys, features = np.unique(keys, return_inverse=True)
        rows, features, _ = _count_features_by_text(
            *count_pairs(words.texts(), words.ids)[:2], word_ids, features
        )
        doc_freqs = np.bincount(
            2 * features + batch["label"].to_numpy()[rows], minlength=2 * len(keys)
        )
        yield pa.record_batch(
            {
                "key": keys.view(np.int64),
                "clean": doc_freqs[::2],
                "toxic": doc_freqs[1::2],
            }
        )


def _select_features(examples: DataFrame, num_toxic: int, num_clean: int) -> Features:
    """Select the features significantly associated with toxic texts (G-test) and scale each by its log lift."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * F.ln(F.greatest(count, F.lit(1))) for count in counts)

    doc_freqs = examples.mapInArrow(
        _count_document_frequencies, "key long, clean long, toxic long"
    ).groupBy("key")
    doc_freqs = doc_freqs.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic_freq = F.col("toxic")
    clean_freq = F.col("clean")
    total = F.lit(num_toxic + num_clean)
    marginals = sum_xlogx(
        toxic_freq + clean_freq,
        total - toxic_freq - clean_freq,
        F.lit(num_toxic),
        F.lit(num_clean),
    )
    g_stat = 2 * (
        sum_xlogx(
            toxic_freq,
            clean_freq,
            num_toxic - toxic_freq,
            num_clean - clean_freq,
            total,
        )
        - marginals
    )
    lift = (
        (toxic_freq + 0.5)
        / (num_toxic + 0.5)
        / ((clean_freq + 0.5) / (num_clean + 0.5))
    )
    significant = doc_freqs.where((g_stat >= _MIN_G) & (lift >= _MIN_LIFT))
    selected = significant.select("key", F.ln(lift).alias("scale")).toArrow()
    keys = selected["key"].to_numpy().view(np.uint64)
    return Features(np.sort(keys), selected["scale"].to_numpy()[np.argsort(keys)])


def _sparse_vectors(
    flat_indices: np.ndarray, values: np.ndarray, num_rows: int, num_columns: int
) -> pa.StructArray:
    """Build one Spark sparse vector per matrix row from sorted, row-major ``flat_indices`` and their ``values``."""
    rows, columns = np.divmod(flat_indices, num_columns)
    list_arrays = [
        build_list_array(columns.astype(np.int32), rows, num_rows),
        build_list_array(values, rows, num_rows),
    ]
    fields = [
        np.zeros(num_rows, np.int8),
        np.full(num_rows, num_columns, np.int32),
        *list_arrays,
    ]
    return pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names).cast(
        to_arrow_type(VectorUDT.sqlType())
    )


def _vectorize(
    features: Features, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a feature vector per example and a difference vector per counterfactual pair, skipping zero differences."""
    num_columns = len(features.keys) + 1
    for batch in split_batches(batches, SLICE_BYTES // 4):
        rows, columns, (original, swapped) = zip(
            *(features.with_intercept(batch[name]) for name in ("text", "swapped"))
        )
        flat_indices, inverse = np.unique(
            np.concatenate(rows) * num_columns + np.concatenate(columns),
            return_inverse=True,
        )
        values = np.bincount(inverse, np.concatenate([original, -swapped]))
        flat_indices = flat_indices[values != 0]
        values = values[values != 0]
        vectors = _sparse_vectors(flat_indices, values, len(batch), num_columns)
        yield pa.record_batch({"label": batch["label"], "features": vectors}).take(
            np.unique(flat_indices // num_columns)
        )


def _fit(
    vectors: DataFrame, num_toxic: int, num_clean: int, pairing_weight: float
) -> tuple[np.ndarray, float]:
    """Fit on labelled feature vectors and unlabelled difference vectors, and return the weights and intercept."""
    num_pairs = vectors.where("label IS NULL").count()
    sample_weight = map_value(
        "label",
        {1: 0.5 / num_toxic, 0: 0.5 / num_clean},
        pairing_weight / max(num_pairs, 1),
    )
    training_data = vectors.select(
        F.expr("explode(if(label IS NULL, array(0, 1), array(label))) AS label"),
        sample_weight.alias("weight"),
        "features",
    )
    # Without pairs the intercept column is constant. Spark ignores constant columns, so it must fit its own intercept.
    params = {
        "fitIntercept": not num_pairs,
        "regParam": _RIDGE / (num_toxic + num_clean),
        "tol": _TOLERANCE,
    }
    model = LogisticRegression(weightCol="weight", standardization=False, **params).fit(
        training_data
    )
    weights = model.coefficients.toArray()
    return weights[:-1], model.intercept + _INTERCEPT * weights[-1]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    pairing_weight: float = PAIRING_WEIGHT,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_labelled: int = MAX_LABELLED,
) -> ToxicityModel:
    """Train a classifier on the full text of at most ``max_labelled`` rows of ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic) holds 0 or 1; other values, nulls and extra columns are ignored. Identical texts are
    deduplicated and treated as toxic if any copy is labelled toxic. ``pairing_weight`` is the total weight of the
    counterfactual pairs relative to that of the examples. ``identity_terms`` must be lowercase. If either class has no
    examples, the model scores every text 0.5.
    """
    sampled = sample_labelled_texts(
        docs,
        labels.where("toxic IN (0, 1)").selectExpr("doc_id", "toxic AS label"),
        max_labelled,
    )
    examples = sampled.groupBy(F.expr("make_valid_utf8(coalesce(text, '')) AS text"))
    examples, _ = materialize(
        examples.agg(F.expr("int(max(label)) AS label")), "toxicity-examples"
    )
    num_toxic, num_clean = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not num_toxic or not num_clean:
        return ToxicityModel(
            Features(np.zeros(0, np.uint64), np.zeros(0)), np.zeros(0), 0.0
        )
    features = _select_features(examples, num_toxic, num_clean)

    training_texts = examples.withColumn("swapped", F.lit(None).cast("string"))
    if pairing_weight and identity_terms:
        training_texts = union_by_name(
            [training_texts, generate_counterfactuals(examples, identity_terms)]
        )
    vectors = training_texts.mapInArrow(partial(_vectorize, features), _VECTOR_SCHEMA)
    return ToxicityModel(
        features,
        *_fit(
            materialize(vectors, "toxicity-vectors")[0],
            num_toxic,
            num_clean,
            pairing_weight,
        ),
    )
