"""Skew-tolerant deduplication and joins that never send all rows of a key to a single task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.logic import ColumnOrName

_MAX_PARTITIONS = 2**20


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by ``order`` (nulls sort first), using map-side partial aggregation."""
    return _select_per_key(df, key, order, F.min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key by ``order`` (nulls sort first), using map-side partial aggregation."""
    return _select_per_key(df, key, order, F.max_by)


def _select_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName], agg_func
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in key))
    return (
        df.groupBy(*key)
        .agg(agg_func(payload, F.struct(*order)).alias("_row"))
        .select(*key, "_row.*")
    )


def last_non_null(name: str, order: Sequence[ColumnOrName]) -> Column:
    """Aggregate a column to its last non-null value, equivalent to applying partial updates in ``order``."""
    return F.max_by(name, F.when(F.isnotnull(name), F.struct(*order)))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has at most a few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise it splits a skewed key across tasks, but
    only if both join sides read directly from a shuffle, which a table just grouped by the join key would skip.
    The ``coalesce`` merges no partitions; it makes Spark discard the known partitioning and shuffle again.
    """
    return df.join(lookup_df.coalesce(_MAX_PARTITIONS), list(key), how)


def semi_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``. Null keys never match."""
    return lookup_join(df, other.select(*key).distinct(), key, "left_semi").select(
        df.columns
    )


def lacking(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other`` (left anti join). Null keys never match."""
    return lookup_join(df, other.select(*key).distinct(), key, "left_anti").select(
        df.columns
    )


def flag_matches(
    df: DataFrame, other: DataFrame, key: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row's key exists in ``other``."""
    keys = other.select(*key).distinct().withColumn(flag_column, F.lit(True))
    return lookup_join(df, keys, key).withColumn(flag_column, F.isnotnull(flag_column))


def resolve_codes(
    df: DataFrame, targets: DataFrame, code_columns: Sequence[str], target_key: str
) -> DataFrame:
    """Resolve each row's ``code_columns`` to a unique key in ``targets``.

    Adds ``candidates`` (the number of distinct keys with that code), ``outcome`` (resolved, unresolved or
    ambiguous) and ``target_key``, which is null unless resolved.
    """
    lookup_df = targets.groupBy(*code_columns).agg(
        F.count_distinct(target_key).alias("candidates"),
        F.min(target_key).alias(target_key),
    )
    candidates = F.coalesce("candidates", F.lit(0))
    outcome = (
        F.when(candidates == 0, "unresolved")
        .when(candidates == 1, "resolved")
        .otherwise("ambiguous")
    )
    return lookup_join(df, lookup_df, code_columns).withColumns(
        {
            "candidates": candidates,
            "outcome": outcome,
            target_key: F.when(candidates == 1, F.col(target_key)),
        }
    )
