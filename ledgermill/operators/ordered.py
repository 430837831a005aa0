"""Row numbers, running totals and top-N rows within groups that may be far too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.logic import ColumnOrName, make_struct
from ledgermill.session import checkpoint

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate whose partial results can be merged across adjacent row ranges."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    frame: tuple[int, int]


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def running_sum(value: ColumnOrName) -> WindowAggregate:
    """Sum ``value`` up to and including the current row."""
    return WindowAggregate(value, F.sum, _null_safe_add, _RUNNING_FRAME)


def running_count() -> WindowAggregate:
    """Number the rows within each group, starting at 1."""
    return running_sum(F.lit(1))


def running_max(value: ColumnOrName) -> WindowAggregate:
    """Take the maximum non-null ``value`` up to and including the current row."""
    return WindowAggregate(value, F.max, F.greatest, _RUNNING_FRAME)


def preceding_max(value: ColumnOrName) -> WindowAggregate:
    """Take the maximum non-null ``value`` before the current row."""
    return WindowAggregate(value, F.max, F.greatest, _PRECEDING_FRAME)


def group_sum(value: ColumnOrName) -> WindowAggregate:
    """Sum ``value`` over the whole group."""
    return WindowAggregate(value, F.sum, _null_safe_add, _UNBOUNDED_FRAME)


def group_count() -> WindowAggregate:
    """Count the rows in the whole group."""
    return group_sum(F.lit(1))


def _partition_by_range(
    rows: DataFrame, group_by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition by group and order, adding the partition id as ``_slice``. Skewed groups span partitions."""
    return rows.repartitionByRange(*group_by, *order).withColumn(
        "_slice", F.spark_partition_id()
    )


def with_window_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggs: WindowAggregate,
) -> DataFrame:
    """Add one column per window aggregate, computed over each ``group_by`` group in ``order``.

    A plain window sends a whole group to one task. Here each range partition is aggregated independently, then
    merged with its groups' carryover from other partitions. Only a partition's first and last groups can span
    partitions, so there are at most two carryover rows per partition at any data size, making them safe to broadcast.

    Range boundaries are sampled, so the partial results are checkpointed to keep both sides of the join consistent.
    """
    window = Window.partitionBy("_slice", *group_by).orderBy(*order)
    local_columns = {
        name: agg.aggregate(agg.value).over(window.rowsBetween(*agg.frame))
        for name, agg in aggs.items()
    }
    totals = (
        agg.aggregate(agg.value).over(window.rowsBetween(*_UNBOUNDED_FRAME)).alias(name)
        for name, agg in aggs.items()
    )
    local_columns["_totals"] = F.when(
        F.row_number().over(window) == 1, F.struct(*totals)
    )
    partials, metrics = checkpoint(
        _partition_by_range(rows, group_by, order).withColumns(local_columns),
        last_slice=F.max("_slice"),
    )
    if not metrics["last_slice"]:
        return partials.drop("_slice", "_totals")
    partials = partials.withColumn("_group", F.struct(*group_by))
    return (
        partials.join(
            F.broadcast(_compute_partition_carryover(partials, aggs)),
            ["_slice", "_group"],
            "left",
        )
        .withColumns({name: _merge_carryover(name, agg) for name, agg in aggs.items()})
        .drop("_slice", "_group", "_totals", "_carried")
    )


def _compute_partition_carryover(
    partials: DataFrame, aggs: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Compute each aggregate's cross-partition carryover for the first and last group of every partition."""
    group_totals = F.struct("_group", "_totals")
    window = Window.partitionBy("_group").orderBy("_slice")
    carryover = (
        agg.aggregate(f"_totals.{name}").over(
            window.rowsBetween(
                *(
                    _UNBOUNDED_FRAME
                    if agg.frame == _UNBOUNDED_FRAME
                    else _PRECEDING_FRAME
                )
            )
        )
        for name, agg in aggs.items()
    )
    return (
        partials.filter("_totals IS NOT NULL")
        .groupBy("_slice")
        .agg(
            F.array_distinct(F.array(F.min(group_totals), F.max(group_totals))).alias(
                "_edges"
            )
        )
        .select("_slice", F.inline("_edges"))
        .select(
            "_slice",
            "_group",
            make_struct(**dict(zip(aggs, carryover))).alias("_carried"),
        )
    )


def _merge_carryover(name: str, agg: WindowAggregate) -> Column:
    carryover = F.col(f"_carried.{name}")
    local_value = F.col(name)
    return (
        F.coalesce(carryover, local_value)
        if agg.frame == _UNBOUNDED_FRAME
        else agg.merge(carryover, local_value)
    )


def concat_ordered_text(
    rows: DataFrame,
    group_by: Sequence[str],
    order: Sequence[ColumnOrName],
    text: Column,
    separator: str,
) -> DataFrame:
    """Concatenate ``text`` per group in ``order``, with the row ``count`` and the ``first`` and ``last`` sort keys.

    Rows are rendered, sorted and concatenated per partition, so the final task for a skewed group only has to
    concatenate one prebuilt fragment per partition.
    """
    order_key = F.struct(*order)

    def concat_sorted(sort_key: ColumnOrName, fragment: ColumnOrName) -> Column:
        sorted_fragments = F.sort_array(
            F.collect_list(make_struct(sort_key=sort_key, piece=fragment))
        )
        return F.array_join(sorted_fragments["piece"], separator).alias("text")

    return (
        _partition_by_range(rows, group_by, order)
        .groupBy("_slice", *group_by)
        .agg(
            concat_sorted(order_key, text),
            F.count("*").alias("count"),
            F.min(order_key).alias("first"),
            F.max(order_key).alias("last"),
        )
        .groupBy(*group_by)
        .agg(
            concat_sorted("_slice", "text"),
            F.sum("count").alias("count"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )


def top_n_per_group(
    rows: DataFrame, group_by: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number as ``row_no``.

    For small limits, Spark's window group limit optimization prunes rows in each task before the shuffle. It
    doesn't apply to larger limits, so those are numbered across range partitions instead.
    """
    if limit <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = rows.withColumn(
            "row_no", F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
        )
    else:
        numbered = with_window_aggregates(rows, group_by, order, row_no=running_count())
    return numbered.filter(F.col("row_no") <= limit).withColumn(
        "row_no", F.col("row_no").cast("int")
    )


def _get_max_id(existing: DataFrame, id_column: str) -> int:
    return existing.agg(F.max(id_column)).first()[0] or 0


def assign_sequential_ids(
    rows: DataFrame, existing: DataFrame, id_column: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Assign consecutive ids to ``rows`` in ``order``, starting after the maximum id in ``existing``."""
    numbered = with_window_aggregates(rows, [], order, _place=running_count())
    return numbered.withColumn(
        id_column, F.col("_place") + _get_max_id(existing, id_column)
    ).drop("_place")


def assign_missing_ids(
    rows: DataFrame, existing: DataFrame, id_column: str
) -> DataFrame:
    """Fill missing ids in ``rows`` with unique values above the maximum in ``existing``, without a shuffle.

    Ids are interleaved and may have gaps: each of n partitions gets every n-th id. The rows are checkpointed first
    to keep their positions stable.
    """
    indexed = rows.withColumns(
        {"_place": F.monotonically_increasing_id(), "_slice": F.spark_partition_id()}
    )
    indexed, metrics = checkpoint(indexed, last_slice=F.max("_slice"))
    row_in_partition = F.expr("_place - shiftleft(bigint(_slice), 33)")
    new_id = (
        row_in_partition * ((metrics.get("last_slice") or 0) + 1)
        + F.col("_slice")
        + _get_max_id(existing, id_column)
        + 1
    )
    input_id_columns = [id_column] if id_column in rows.columns else []
    return indexed.withColumn(id_column, F.coalesce(*input_id_columns, new_id)).drop(
        "_place", "_slice"
    )
