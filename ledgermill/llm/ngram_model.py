"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of each order.
The mixture weights are bucketed by the longest context seen in training and the log2 magnitude of its count. They
are fitted by expectation-maximisation (EM) on leave-one-out counts: each training document is removed from the
counts in turn and predicted from the rest.

Counts are never pruned or broadcast. The corpus is split into token blocks, and each block fetches the totals for
its own n-grams through :mod:`ledgermill.llm.counting`. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgermill.functions.logic import is_true
from ledgermill.llm import counting
from ledgermill.llm.arrays import (
    sizes_to_offsets,
    extend_hashes,
    sizes_to_row_indices,
    compress_integers,
    decompress_integers,
)
from ledgermill.llm.tasks import group_round_robin, apply_in_arrow, split_batches
from ledgermill.llm.words import NON_SPACE, split_words, hash_words
from ledgermill.operators.keyed import union_by_name
from ledgermill.session import materialize

ORDER = 3
MAX_ORDER = 4
BLOCK_BYTES = 2**22
BASE_PSEUDO_COUNT = 0.1

_START_KEY, _END_KEY = np.uint64(1), np.uint64(2)
_COUNT_BUCKETS = 64
# Held-out tokens are binned by the ratios of their estimates, in log2 steps of 0.5; the last level represents 0.
_LEVELS = 32
_EM_STEPS = 500
_EM_TOLERANCE = 1e-6

_BLOCK_SCHEMA = "doc_ids array<long>, trains array<boolean>, lengths array<long>, vocabulary binary, tokens binary"


@dataclass(frozen=True)
class TrainingTotals:
    """Counts of ``documents``, ``tokens`` and ``distinct`` tokens in the training set."""

    documents: int
    tokens: int
    distinct: int


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, block_bytes):
        words = split_words(batch["text"], NON_SPACE)
        tokens = np.insert(words.ids, words.bounds[1:], len(words.vocabulary))
        ids_by_frequency = np.argsort(-np.bincount(tokens))
        doc_columns = {
            "doc_ids": batch["doc_id"],
            "trains": batch["trains"],
            "lengths": words.counts() + 1,
        }
        columns = {
            name: pa.ListArray.from_arrays([0, len(batch)], values)
            for name, values in doc_columns.items()
        }
        columns["vocabulary"] = [
            compress_integers(
                np.append(hash_words(words.vocabulary), _END_KEY)[ids_by_frequency]
            )
        ]
        columns["tokens"] = [compress_integers(np.argsort(ids_by_frequency)[tokens])]
        yield pa.record_batch(columns)


class _TokenBlock:
    """Concatenated tokens of a batch of documents, decoded from one row of the blocks table."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.doc_ids = row["doc_ids"][0].values
        self.trains, self.lengths = (
            row[name][0].values.to_numpy(False) for name in ("trains", "lengths")
        )
        self.starts, self.doc_of = sizes_to_offsets(self.lengths)[
            :-1
        ], sizes_to_row_indices(self.lengths)
        self._tokens = decompress_integers(row["vocabulary"][0].as_py())[
            decompress_integers(row["tokens"][0].as_py())
        ]

    def before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def grams(self) -> Iterator[np.ndarray]:
        """Yield the hash of the n-gram ending at each token, one array per order starting from 1."""
        hashes = self._tokens
        while True:
            yield hashes
            hashes = extend_hashes(self.before(hashes, _START_KEY), self._tokens)

    def counts(
        self, responses: pa.Table, order: int, leave_one_out: bool = False
    ) -> list[np.ndarray]:
        """Return the training count of each token's n-gram per order, optionally excluding its own document."""
        counts = []
        for size, hashes in enumerate(islice(self.grams(), order), start=1):
            ngram_ids = np.unique(hashes, return_inverse=True)[1]
            counts.append(
                counting.decode_totals(responses.filter(pc.field("size") == size))[
                    ngram_ids
                ]
            )
            if leave_one_out:
                _, pair_ids, in_doc_counts = np.unique(
                    self.doc_of << 32 | ngram_ids,
                    return_inverse=True,
                    return_counts=True,
                )
                counts[-1] -= in_doc_counts[pair_ids] * self.trains[self.doc_of]
        return counts

    def estimates(
        self,
        counts: list[np.ndarray],
        doc_count: int,
        token_count: np.ndarray | int,
        vocab_size: int,
    ) -> tuple:
        """Return each token's bucket and its probabilities under the uniform distribution and each order."""
        context_counts = [
            token_count,
            *(self.before(count, doc_count) for count in counts[:-1]),
        ]
        buckets = np.zeros(len(self.doc_of), np.int64)
        estimates = [np.full(len(buckets), 1 / (vocab_size + 1))]
        for size, (count, context_count) in enumerate(
            zip(counts, context_counts), start=1
        ):
            buckets = np.where(
                context_count > 0,
                size * _COUNT_BUCKETS + np.frexp(context_count)[1],
                buckets,
            )
            estimates.append(count / np.maximum(context_count, 1))
        return buckets, estimates


def _request_counts(
    size: int, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        block = _TokenBlock(row)
        keys, ngram_ids = np.unique(
            next(islice(block.grams(), size - 1, None)), return_inverse=True
        )
        counts = np.bincount(ngram_ids, block.trains[block.doc_of])
        yield from counting.build_count_requests(
            row["asker"][0].as_py(), keys, counts, bits
        ).to_batches()


def _count_held_out(order: int, totals: TrainingTotals, rows: pa.Table) -> pa.Table:
    block = _TokenBlock(rows.filter(pc.field("size") == 0))
    remaining_tokens = totals.tokens - block.lengths[block.doc_of]
    buckets, estimates = block.estimates(
        block.counts(rows, order, True),
        totals.documents - 1,
        remaining_tokens,
        totals.distinct,
    )
    max_estimate = np.maximum.reduce(estimates)
    cells = buckets
    for estimate in estimates:
        ratio = np.maximum(estimate / max_estimate, 2 ** ((1 - _LEVELS) / 2))
        cells = cells * _LEVELS + np.rint(-2 * np.log2(ratio)).astype(np.int64)
    cells, token_counts = np.unique(
        cells[block.trains[block.doc_of]], return_counts=True
    )
    return pa.table(
        {
            "bucket": cells // _LEVELS ** len(estimates),
            "cell": cells,
            "tokens": token_counts,
        }
    )


def _uniform_weights(order: int) -> np.ndarray:
    usable_mask = (
        np.arange(order + 1)
        <= np.arange((order + 1) * _COUNT_BUCKETS)[:, None] // _COUNT_BUCKETS
    )
    return usable_mask / usable_mask.sum(axis=1, keepdims=True)


def _maximise_likelihood(order: int, cells: pa.Table) -> pa.Table:
    """Fit one bucket's weights by EM. Each usable estimate gets a pseudocount of 1 to avoid zero probabilities."""
    cells = cells.sort_by("cell")
    bucket = cells["bucket"][0].as_py()
    token_counts = cells["tokens"].to_numpy()
    levels = (
        cells["cell"].to_numpy()[:, None]
        // _LEVELS ** np.arange(order, -1, -1)
        % _LEVELS
    )
    estimates = np.where(levels < _LEVELS - 1, 2 ** (-levels / 2), 0)
    weights = _uniform_weights(order)[bucket]
    for _ in range(_EM_STEPS):
        expected_counts = weights * (
            token_counts / (estimates @ weights) @ estimates
        ) + (weights > 0)
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    return pa.table({"bucket": [bucket], "weights": [weights.tolist()]})


def _score(
    order: int, totals: TrainingTotals, weights: np.ndarray, rows: pa.Table
) -> pa.Table:
    block = _TokenBlock(rows.filter(pc.field("size") == 0))
    counts = block.counts(rows, order)
    buckets, estimates = block.estimates(
        counts, totals.documents, totals.tokens, totals.distinct
    )
    baseline_probs = (counts[0] + BASE_PSEUDO_COUNT) / (
        totals.tokens + BASE_PSEUDO_COUNT * (totals.distinct + 1)
    )
    mixture_probs = sum(
        weights[buckets, size] * estimate for size, estimate in enumerate(estimates)
    )
    per_token = {
        "n_known": np.sign(counts[0]),
        "base_score": np.log10(baseline_probs),
        "score": np.log10(mixture_probs),
    }
    sums = {
        name: np.add.reduceat(values, block.starts)
        for name, values in per_token.items()
    }
    return pa.table(
        {"doc_id": block.doc_ids, "held_out": ~block.trains, "n_tokens": block.lengths}
        | sums
    )


@dataclass(frozen=True)
class CountedCorpus:
    """Token blocks of a corpus and their n-gram training counts, materialized in shared storage."""

    order: int
    totals: TrainingTotals
    blocks: GroupedData

    def learn_weights(self) -> np.ndarray:
        """Fit the mixture weights: one row per bucket, with columns for the uniform distribution and each order.

        A bucket's held-out tokens are binned into a fixed grid, so its fit runs in one task regardless of corpus
        size. A bucket with no held-out tokens keeps uniform weights.
        """
        count_fn = partial(_count_held_out, self.order, self.totals)
        cells = apply_in_arrow(
            self.blocks, count_fn, "bucket long, cell long, tokens long"
        )
        cells = cells.groupBy("bucket", "cell").agg(F.sum("tokens").alias("tokens"))
        fit_fn = partial(_maximise_likelihood, self.order)
        weights = _uniform_weights(self.order)
        weights_df = apply_in_arrow(
            cells.groupBy("bucket"), fit_fn, "bucket long, weights array<double>"
        )
        for row in materialize(weights_df, "mixture-weights")[0].collect():
            weights[row.bucket] = row.weights
        return weights

    def score(self, weights: np.ndarray) -> DataFrame:
        """Return ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training) and scores per document.

        ``score`` is the text's log10 probability, from which ``perplexity`` is derived. ``base_score`` is the log10
        probability under a baseline unigram model with add-0.1 smoothing and a single out-of-vocabulary token.
        """
        schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
        scores = apply_in_arrow(
            self.blocks, partial(_score, self.order, self.totals, weights), schema
        )
        return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def count_corpus_ngrams(
    docs: DataFrame,
    trains: Column,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = counting.FAN_IN,
) -> CountedCorpus:
    """Count n-grams in the rows of ``docs`` (doc_id, text) where ``trains`` is true, for use in scoring all rows.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. A null text is treated as
    empty and has only the end token. Each row is a separate document, even if it is a duplicate or has a null id;
    other columns are ignored. With no training rows the vocabulary is just the unknown token, so all scores are 0.

    Orders are counted sequentially so that only one order's shuffle data is on disk at a time.
    """
    if not 1 <= order <= MAX_ORDER or fan_in < 2:
        raise ValueError(
            f"The order is from 1 to {MAX_ORDER}, and the fan-in at least 2."
        )
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", is_true(trains).alias("trains")
    )
    blocks = texts.mapInArrow(partial(_encode_blocks, block_bytes), _BLOCK_SCHEMA)
    position_cols = {
        "partition": F.spark_partition_id(),
        "place": F.monotonically_increasing_id() % 2**33,
    }
    blocks, _ = materialize(blocks.withColumns(position_cols), "token-blocks")
    stats = blocks.selectExpr(
        "max(partition)",
        "max(place)",
        "count(*)",
        "sum(size(array_remove(trains, false)))",
        "sum(aggregate(zip_with(lengths, trains, (n, used) -> if(used, n, 0)), 0L, (total, n) -> total + n))",
    )
    max_partition_id, max_position, block_count, doc_count, token_count = (
        value or 0 for value in stats.first()
    )
    blocks = blocks.withColumn(
        "asker", F.col("place") * (max_partition_id + 1) + F.col("partition")
    ).drop(*position_cols)

    bits = counting.shard_bits(block_count, fan_in)
    tables = [blocks]
    for size in range(1, order + 1):
        requests = blocks.mapInArrow(
            partial(_request_counts, size, bits), counting.REQUEST_SCHEMA
        )
        tables.append(
            materialize(
                counting.resolve_count_requests(requests, block_count, bits, fan_in),
                "gram-counts",
            )[0]
        )
    vocab_size = tables[1].agg(F.sum("counted_keys")).first()[0]
    rows = union_by_name(
        table.withColumn("size", F.lit(size)) for size, table in enumerate(tables)
    )
    by_block = group_round_robin(
        rows, "asker", (max_position + 1) * (max_partition_id + 1)
    )
    return CountedCorpus(
        order, TrainingTotals(doc_count, token_count, vocab_size or 0), by_block
    )
