"""Deterministic fold assignment and sampling of labelled rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.logic import ColumnOrName, column

_HASH_RANGE = 2**53


def assign_fold(row_id: ColumnOrName, num_folds: int) -> Column:
    """Return the CRC-32 of the id's string form modulo ``num_folds``, which other tools can reproduce."""
    return F.crc32(column(row_id).cast("string").cast("binary")) % num_folds


def deterministic_uniform(*cols: ColumnOrName) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``cols``, so it is stable across retries."""
    return F.pmod(F.xxhash64(*cols), F.lit(_HASH_RANGE)) / _HASH_RANGE


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` documents sampled uniformly from ``labels`` (doc_id, label).

    Null ids and labels are ignored, and the maximum label is used when an id has several. The sampled labels,
    bounded by ``max_rows``, are broadcast to avoid shuffling the texts.
    """
    valid_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample_key = deterministic_uniform(F.lit("labelled"), "doc_id")
    # Downsample first so the final top-k doesn't collect max_rows rows from every partition.
    fraction = (2 * max_rows + 100) / max(valid_labels.count(), 1)
    sampled_labels = (
        valid_labels.filter(sample_key < fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )
