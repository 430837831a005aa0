"""Small synthetic corpora and helpers for testing the training-data operators."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermill.statements import statement

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "İİ ß\xa0É 😀",
    "a a a a a a a a",
    "x" * 70_000,
    "\x00 \x0b\x1c",
]
# Extra input columns whose names collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "match",
    "block",
    "bits",
    "doc",
    "found",
    "label",
    "score",
    "hash",
    "count",
    "rate",
    "place",
]


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame from ``rows``, adding any conflicting columns not already in ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = (
        f"'extra' AS {name}"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    )
    return spark.createDataFrame(table).repartition(3).selectExpr("*", *extra_columns)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return frame(spark, list(enumerate(texts)), "doc_id long, text string")


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def find_connected_components(vertices, edges) -> dict:
    labels = {vertex: vertex for vertex in vertices}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                vertex: low if label == high else label
                for vertex, label in labels.items()
            }
    return labels


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the Parquet files in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement(query_name)).to_arrow_table()
