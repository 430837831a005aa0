"""Read and write data export files.

Files are stored under ``<folder>/<format>/<name>/request_block=<n>/``, sorted by request ID. Partitioning by ID range
avoids creating millions of small files, while a single-request lookup still reads only one small partition.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermill.operators.keyed import union_by_name
from ledgermill.session import run_in_parallel
from ledgermill.sources.constants import create_literal_df
from ledgermill.sources.files import FORMATS, read_text_files, write_text_files
from ledgermill.sources.manifest import Folder
from ledgermill.sources.warehouse import Transaction

# Each block spans 2^17 consecutive request IDs, a few percent of which are exports.
BLOCK_BITS = 17
EXCLUDED_COLUMNS = ("deleted_at", "deleted_by", "anonymized_at", "anonymized_by")


@dataclass(frozen=True)
class ExportFiles:
    """Export files for one record type, defined by a directory ``name`` and ``columns`` as DDL, ID column first."""

    name: str
    columns: str

    @property
    def schema(self) -> StructType:
        """The export schema: ``request_id`` followed by the record's columns, without ``EXCLUDED_COLUMNS``."""
        full_schema = StructType.fromDDL(f"request_id bigint, {self.columns}")
        return StructType(
            [field for field in full_schema if field.name not in EXCLUDED_COLUMNS]
        )

    def write(self, transaction: Transaction, records: DataFrame, folder: str) -> None:
        """Write each row in its ``export_format``. The rebalance hint co-locates each block but splits oversized ones."""
        column_names = self.schema.names
        request_block = F.shiftright("request_id", BLOCK_BITS).alias("request_block")
        partitioned = records.select(
            "export_format", *column_names, request_block
        ).hint("rebalance", "request_block")
        partitioned = transaction.cache(
            partitioned.sortWithinPartitions("request_block", *column_names[:2])
        )

        def write_format(file_format: str) -> None:
            df = partitioned.filter(F.col("export_format") == file_format).drop(
                "export_format"
            )
            write_text_files(
                df,
                f"{folder}/{file_format}/{self.name}",
                file_format,
                partition_by=["request_block"],
            )

        run_in_parallel(
            records.sparkSession,
            (partial(write_format, file_format) for file_format in FORMATS),
        )

    def read_all(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        """Read the records from all ``folders`` and add their ``export_format``."""

        def read_format(file_format: str) -> DataFrame:
            paths = [f"{folder}/{file_format}/{self.name}" for folder in folders]
            records = read_text_files(
                spark, paths, file_format, self.schema, recursiveFileLookup="true"
            )
            return records.withColumn("export_format", F.lit(file_format))

        return union_by_name(map(read_format, FORMATS))

    def read_request(self, spark: SparkSession, request: Row | None) -> DataFrame:
        """Read only the records exported for ``request``, a row from the outcomes table."""
        if request is None or request.outcome != "exported":
            raise LookupError("That request wasn't served.")
        folder = f"{request.export_folder}/{request.export_format}/{self.name}"
        partition_dir = f"request_block={request.request_id >> BLOCK_BITS}"
        if not Folder(spark, folder).has(partition_dir):
            return create_literal_df(spark, [], self.schema.toDDL())
        records = read_text_files(
            spark, f"{folder}/{partition_dir}", request.export_format, self.schema
        )
        return records.filter(F.col("request_id") == request.request_id)
