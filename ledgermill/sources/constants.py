"""Small literal DataFrames, built in the JVM to avoid starting Python workers."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], fields: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given struct ``fields``, such as "name: string, size: int"."""
    rows_array = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))
