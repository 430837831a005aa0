"""Partitioned JDBC reads from the operational database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ledgermill.sources.schemas import SCHEMAS, id_column


def build_uuid_range_predicates(column: str, num_partitions: int) -> list[str]:
    """Build SQL predicates that split a random UUID column into ``num_partitions`` even ranges covering all rows."""
    bounds = [
        f"'{i * 2**32 // num_partitions:08x}-0000-0000-0000-000000000000'"
        for i in range(1, num_partitions)
    ]
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{column} >= {low} AND {column} < {high}"
        for low, high in zip(bounds, bounds[1:])
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {bounds[-1]}",
    ]


def decode_nested(df: DataFrame, table: str) -> DataFrame:
    """Parse array and struct columns, which the database stores as JSON strings, into their declared types."""
    source_types = dict(df.dtypes)
    return df.withColumns(
        {
            column.name: F.from_json(column.name, column.dataType, {"mode": "FAILFAST"})
            for column in StructType.fromDDL(SCHEMAS[table])
            if isinstance(column.dataType, ArrayType | StructType)
            and source_types.get(column.name) == "string"
        }
    )


@dataclass(frozen=True)
class Database:
    """A JDBC database that holds the declared tables. Its JDBC driver must be on Spark's classpath."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 20

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table in parallel, split into ``connections`` range partitions on its id column."""
        return decode_nested(self._read_in_ranges(spark, table), table)

    def _read_in_ranges(self, spark: SparkSession, table: str) -> DataFrame:
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        id_col = id_column(table)
        if id_col == "tenant_id":
            predicates = build_uuid_range_predicates(id_col, self.connections)
            return spark.read.jdbc(
                self.url, table, predicates=predicates, properties=properties
            )
        bounds_query = (
            f"(SELECT min({id_col}) AS low, max({id_col}) AS high FROM {table}) bounds"
        )
        low, high = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        return spark.read.jdbc(
            self.url,
            table,
            id_col,
            low or 0,
            high or 0,
            self.connections,
            properties=properties,
        )
