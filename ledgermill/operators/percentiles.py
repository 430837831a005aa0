"""Exact percentiles and cumulative histograms of large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame, group_by: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the ``count``, ``mean``, ``max`` and requested ``quantiles`` of an integer column per group.

    Rows are first aggregated to a count per distinct value, so the per-group sort depends on the column's
    cardinality rather than the row count. Percentiles are interpolated linearly.
    """
    value_counts = df.groupBy(*group_by, column).agg(F.count("*").alias("_rows"))
    window = Window.partitionBy(*group_by)
    cumulative_counts = value_counts.withColumns(
        {
            "_through": F.sum("_rows").over(window.orderBy(column)),
            "_size": F.sum("_rows").over(window),
        }
    )

    def interpolate_percentile(quantile: float) -> Column:
        rank = f"{quantile!r}D * (_size - 1)"
        lower = f"double(min(if(_through > floor({rank}), {column}, NULL)))"
        upper = f"double(min(if(_through > ceil({rank}), {column}, NULL)))"
        return F.expr(f"{lower} + max({rank} - floor({rank})) * ({upper} - {lower})")

    return cumulative_counts.groupBy(*group_by).agg(
        F.sum("_rows").alias("count"),
        F.expr(f"sum(_rows * {column}) / sum(_rows)").alias("mean"),
        *(
            interpolate_percentile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
        F.max(column).alias("max"),
    )


def cumulative_histogram(
    df: DataFrame, group_by: Sequence[str], column: str, bounds: Sequence[int]
) -> DataFrame:
    """Return the cumulative ``count`` per group and inclusive upper ``bound``, along with the group's ``sum``.

    Bounds are returned as strings, with "+Inf" last.
    """
    buckets = [f"'{bound}', count_if({column} <= {bound})" for bound in bounds] + [
        f"'+Inf', count({column})"
    ]
    return (
        df.groupBy(*group_by)
        .agg(
            F.expr(f"map({', '.join(buckets)})").alias("_buckets"),
            F.sum(column).alias("sum"),
        )
        .select(*group_by, F.explode("_buckets").alias("bound", "count"), "sum")
    )
