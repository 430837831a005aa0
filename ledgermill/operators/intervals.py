"""Point-in-interval joins and aggregations that avoid a large Cartesian product per key.

Points have the columns ``key..., at``; intervals have ``key..., lo, hi`` with inclusive bounds. ``at``, ``lo`` and
``hi`` are non-null bigints: use :data:`MIN_BOUND` and :data:`MAX_BOUND` for unbounded ends.

Keys with few intervals use a plain join, whose fan-out is at most :data:`MAX_JOINED_INTERVALS`. For the other
keys, intervals are decomposed into aligned blocks of 1, 2, 4... points, as in a segment tree. Points and
intervals are then aggregated and joined per block, so the cost is O(n log n) regardless of key skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.logic import fill_null
from ledgermill.operators.keyed import semi_join, lacking, lookup_join, union_by_name
from ledgermill.operators.ordered import (
    with_window_aggregates,
    group_sum,
    preceding_max,
    running_sum,
)

MIN_BOUND = -(2**63)
MAX_BOUND = 2**63 - 1
MAX_JOINED_INTERVALS = 32

_BLOCK_KEY = ["_level", "_block"]
# At equal positions, ``_side`` sorts interval starts before points and interval ends after them.
_EXPLODE_ENDPOINTS_SQL = (
    "inline(array(struct(lo AS at, -1 AS _side), struct(hi AS at, 1 AS _side)))"
)


def sum_by_interval(
    points: DataFrame,
    intervals: DataFrame,
    key: Sequence[str],
    interval_id: str,
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` over each interval's points, as the running total at its end minus that at its start.

    Intervals with ``lo > hi`` are dropped.
    """
    intervals = intervals.filter("lo <= hi")
    point_sums = (
        semi_join(points, intervals, key)
        .groupBy(*key, "at")
        .agg(*(F.sum(name).alias(name) for name in measures), F.lit(0).alias("_side"))
    )
    events = union_by_name(
        [point_sums, intervals.selectExpr(*key, interval_id, _EXPLODE_ENDPOINTS_SQL)]
    )
    totals = with_window_aggregates(
        events,
        key,
        ["at", "_side", interval_id],
        **{name: running_sum(name) for name in measures},
    )
    return (
        totals.filter("_side != 0")
        .groupBy(interval_id)
        .agg(
            *(
                F.sum(fill_null(name, 0) * F.col("_side")).alias(name)
                for name in measures
            )
        )
    )


def range_join(
    points: DataFrame, intervals: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join each point to every interval that contains it. The cost scales with the output size."""

    def join_by_blocks(
        skewed_points: DataFrame, skewed_intervals: DataFrame
    ) -> DataFrame:
        point_blocks, interval_blocks = _blocks(skewed_points, skewed_intervals, key)
        return point_blocks.join(interval_blocks, [*key, *_BLOCK_KEY]).drop(*_BLOCK_KEY)

    return _dispatch_by_interval_count(
        points, intervals, key, lambda pairs: pairs, join_by_blocks
    )


def max_priority_per_point(
    points: DataFrame, intervals: DataFrame, key: Sequence[str], priority: str
) -> DataFrame:
    """Return the maximum ``priority`` of the intervals containing each distinct ``key..., at``.

    Points outside every interval are omitted.
    """

    def aggregate_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(*key, "at").agg(F.max(priority).alias(priority))

    def aggregate_by_blocks(
        skewed_points: DataFrame, skewed_intervals: DataFrame
    ) -> DataFrame:
        point_blocks, interval_blocks = _blocks(skewed_points, skewed_intervals, key)
        block_maxima = interval_blocks.groupBy(*key, *_BLOCK_KEY).agg(
            F.max(priority).alias(priority)
        )
        return aggregate_pairs(
            lookup_join(point_blocks, block_maxima, [*key, *_BLOCK_KEY], "inner")
        )

    return _dispatch_by_interval_count(
        points.select(*key, "at").distinct(),
        intervals,
        key,
        aggregate_pairs,
        aggregate_by_blocks,
    )


def summarize_intervals(
    points: DataFrame,
    intervals: DataFrame,
    key: Sequence[str],
    interval_id: str,
    counted: str,
    listed: str,
) -> DataFrame:
    """Summarize the points in each interval, omitting intervals with no points.

    Returns the point count (``points``), the number of distinct values in the column ``counted``
    (``distinct_count``) and the sorted distinct values of the column ``listed`` (``distinct_values``). Both
    distinct aggregates ignore nulls.
    """
    distinct_values = F.sort_array(F.collect_set(listed)).alias("distinct_values")

    def aggregate_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(interval_id).agg(
            F.count("*").alias("points"),
            F.count_distinct(counted).alias("distinct_count"),
            distinct_values,
        )

    def aggregate_by_blocks(
        skewed_points: DataFrame, skewed_intervals: DataFrame
    ) -> DataFrame:
        point_counts = skewed_points.groupBy(*key, "at", listed).agg(
            F.count("*").alias("points")
        )
        point_blocks, interval_blocks = _blocks(point_counts, skewed_intervals, key)
        block_counts = point_blocks.groupBy(*key, *_BLOCK_KEY, listed).agg(
            F.sum("points").alias("points")
        )
        return (
            lookup_join(interval_blocks, block_counts, [*key, *_BLOCK_KEY], "inner")
            .groupBy(interval_id)
            .agg(F.sum("points").alias("points"), distinct_values)
            .join(
                _count_distinct_by_interval(
                    skewed_points, skewed_intervals, key, interval_id, counted
                ),
                interval_id,
                "left",
            )
            .fillna(0, ["distinct_count"])
        )

    return _dispatch_by_interval_count(
        points, intervals, key, aggregate_pairs, aggregate_by_blocks
    )


def _dispatch_by_interval_count(
    points: DataFrame,
    intervals: DataFrame,
    key: Sequence[str],
    process_pairs: Callable[[DataFrame], DataFrame],
    process_by_blocks: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Route each key to a plain join or to block decomposition by its interval count, and union the results."""

    def process_by_join(unskewed_intervals: DataFrame) -> DataFrame:
        return process_pairs(
            lookup_join(points, unskewed_intervals, key, "inner").filter(
                "at BETWEEN lo AND hi"
            )
        )

    intervals = intervals.filter("lo <= hi").dropna(subset=list(key))
    skewed_keys = (
        intervals.groupBy(*key).count().filter(F.col("count") > MAX_JOINED_INTERVALS)
    )
    if skewed_keys.isEmpty():
        return process_by_join(intervals)
    skewed_points = semi_join(points, skewed_keys, key)
    skewed_intervals = semi_join(intervals, skewed_keys, key)
    return union_by_name(
        [
            process_by_join(lacking(intervals, skewed_keys, key)),
            process_by_blocks(skewed_points, skewed_intervals),
        ]
    )


def _blocks(
    points: DataFrame, intervals: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Explode points and intervals into segment tree blocks.

    A point shares exactly one block with each interval that contains it, and none with any other interval.
    """
    events = union_by_name(
        [
            points.selectExpr(*key, "at", "0 AS _side").distinct(),
            intervals.selectExpr(*key, _EXPLODE_ENDPOINTS_SQL).distinct(),
        ]
    )
    is_point = F.expr("int(_side = 0)")
    ranks = with_window_aggregates(
        events,
        key,
        ["at", "_side"],
        _rank=running_sum(is_point),
        _size=group_sum(is_point),
    )

    point_ranks = ranks.filter("_side = 0").drop("_side")
    point_blocks = (
        lookup_join(points, point_ranks, [*key, "at"], "inner")
        .selectExpr("*", "explode(sequence(0, length(bin(_size)) - 1)) AS _level")
        .selectExpr(
            *points.columns, "_level", "shiftright(_rank - 1, _level) AS _block"
        )
    )

    starts = ranks.filter("_side = -1").selectExpr(*key, "at AS lo", "_rank AS _start")
    stops = ranks.filter("_side = 1").selectExpr(*key, "at AS hi", "_rank AS _stop")
    # Of the blocks that an interval fully covers at a level, emit only the unpaired ones at either edge. The rest
    # are covered by the level above.
    interval_blocks = (
        lookup_join(
            lookup_join(intervals, starts, [*key, "lo"], "inner"),
            stops,
            [*key, "hi"],
            "inner",
        )
        .selectExpr(
            "*", "explode(sequence(0, length(bin(_stop - _start)) - 1)) AS _level"
        )
        .selectExpr(
            "*",
            "-shiftright(-_start, _level) AS _first",
            "shiftright(_stop, _level) - 1 AS _last",
        )
        .filter("_first <= _last")
        .selectExpr(
            *intervals.columns,
            "_level",
            "explode(array(if(_first % 2 = 1, _first, NULL), if(_last % 2 = 0, _last, NULL))) AS _block",
        )
        .filter("_block IS NOT NULL")
    )
    return point_blocks, interval_blocks


def _count_distinct_by_interval(
    points: DataFrame,
    intervals: DataFrame,
    key: Sequence[str],
    interval_id: str,
    counted: str,
) -> DataFrame:
    """Count distinct values per interval by counting only each value's first occurrence in it.

    An occurrence is the first if the interval starts after the value's previous occurrence.
    """
    occurrences = points.select(*key, counted, "at").dropna().distinct()
    gaps = with_window_aggregates(
        occurrences, [*key, counted], ["at"], _previous=preceding_max("at")
    ).select(
        *key,
        fill_null(F.col("_previous") + 1, MIN_BOUND).alias("lo"),
        F.col("at").alias("hi"),
    )
    starts = intervals.selectExpr(*key, interval_id, "lo AS at", "hi AS _end")
    start_blocks, gap_blocks = _blocks(starts, gaps, key)
    return sum_by_interval(
        gap_blocks.selectExpr(*key, *_BLOCK_KEY, "hi AS at", "1 AS distinct_count"),
        start_blocks.select(
            *key,
            *_BLOCK_KEY,
            interval_id,
            F.lit(MIN_BOUND).alias("lo"),
            F.col("_end").alias("hi"),
        ),
        [*key, *_BLOCK_KEY],
        interval_id,
        ["distinct_count"],
    )
