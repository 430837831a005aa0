"""Helpers for running vectorized code in Spark tasks on size-bounded text batches or groups."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgermill.functions.logic import ColumnOrName
from ledgermill.llm.arrays import slice_by_weight

SLICE_BYTES = 2**21
# Per-row memory overhead, counted so that slices of empty texts are also bounded.
_ROW_BYTES = 64
# Packed rows need far more compute per byte than the session's shuffle partition count is tuned for.
_TASKS_PER_PARTITION = 4


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous slices of about ``target_bytes`` bytes without splitting any text."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, target_bytes
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the ``text`` column of each holds about ``target_bytes`` bytes."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], target_bytes)
    )


def apply_text_udf(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF. Invalid UTF-8 is first replaced with U+FFFD."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    return F.arrow_udf(apply_to_slices, return_type)(F.make_valid_utf8(text))


def apply_in_arrow(
    grouped: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with any callable; Spark itself accepts only plain functions with type hints."""

    def apply_to_group(table: pa.Table) -> pa.Table:
        return func(table)

    return grouped.applyInArrow(apply_to_group, schema)


def group_round_robin(df: DataFrame, group_col: str, num_groups: int) -> GroupedData:
    """Group by an integer column with values below ``num_groups``, assigning groups to partitions round-robin.

    Hash partitioning could put several heavy groups in one partition and cause skew.
    """
    num_partitions = min(
        num_groups,
        _TASKS_PER_PARTITION
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        df.withColumn("group", F.col(group_col).cast("int"))
        .repartitionById(num_partitions, "group")
        .groupBy("group")
    )
