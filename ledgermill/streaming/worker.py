"""Shared streaming infrastructure: sources, triggers and exactly-once micro-batch processing.

Late events must never be dropped, so a watermark can't bound the state. State is kept in warehouse tables
instead. Each micro-batch commits its processed ids and its output in one transaction. Processing is therefore
idempotent: ids that are already logged are skipped after a redelivery, a batch replay following a crash, or even
the loss of the checkpoint directory.
"""

from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.operators.keyed import lacking, union_by_name
from ledgermill.sources.constants import create_literal_df
from ledgermill.sources.manifest import CommitConflict
from ledgermill.sources.schemas import SCHEMAS
from ledgermill.sources.warehouse import Warehouse

CONFLICT_RETRIES = 3
# Columns that must be non-null in a valid message, per source table. The id and event time must come first.
REQUIRED_COLUMNS = {
    "topic_events": ("event_id", "occurred_at", "received_at", "event_name"),
    "connector_calls": (
        "call_id",
        "called_at",
        "tenant_id",
        "connector",
        "service_name",
    ),
}


@dataclass(frozen=True)
class StreamOptions:
    """Source, trigger and checkpoint options for a worker.

    Without a trigger ``interval``, such as "1 minute", the worker processes the available data and stops.
    ``progress_dir`` is the checkpoint location and defaults to a directory in the warehouse. If ``kafka`` holds
    Kafka source options, rows are read as JSON messages from a topic instead of from the landing directory.
    """

    interval: str | None = None
    progress_dir: str | None = None
    files_per_batch: int = 10_000
    kafka: Mapping[str, str] = field(default_factory=dict)


def decode_messages(
    messages: DataFrame, source_table: str
) -> tuple[DataFrame, DataFrame]:
    """Parse Kafka messages with the ``source_table`` schema; return the valid rows and the undecodable messages."""
    decoded = messages.withColumn(
        "_row", F.from_json(F.col("value").cast("string"), SCHEMAS[source_table])
    )
    is_valid = F.expr(
        " AND ".join(
            f"_row.{name} IS NOT NULL" for name in REQUIRED_COLUMNS[source_table]
        )
    )
    return decoded.filter(is_valid).select("_row.*"), decoded.filter(~is_valid).drop(
        "_row"
    )


def _read_landing_stream(
    warehouse: Warehouse, table: str, options: StreamOptions
) -> DataFrame:
    # The file source accepts a directory or a glob, and only a glob can also match a single file.
    path_glob = warehouse.landed_path("{" + table + "}")
    # By default Spark would ignore a file that is moved in more than a week after it was written.
    reader = warehouse.spark.readStream.options(
        maxFilesPerTrigger=options.files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(SCHEMAS[table]).parquet(path_glob)


def _open_stream(
    warehouse: Warehouse, source_table: str, beside: str | None, options: StreamOptions
) -> DataFrame:
    if options.kafka:
        stream = (
            warehouse.spark.readStream.format("kafka").options(**options.kafka).load()
        )
    else:
        stream = _read_landing_stream(warehouse, source_table, options)
    if beside is None:
        return stream
    return union_by_name(
        [
            stream,
            _read_landing_stream(warehouse, beside, options).select(
                F.struct("*").alias("_beside")
            ),
        ]
    )


def run_worker(
    warehouse: Warehouse,
    name: str,
    source_table: str,
    apply_batch: Callable[..., None],
    options: StreamOptions,
    beside: str | None = None,
) -> None:
    """Stream ``source_table`` and call ``apply_batch`` with a transaction and each micro-batch.

    ``beside`` names an optional secondary table. Its new rows also trigger a batch and are passed as a third argument.

    ``name`` identifies the worker and is one of its output tables. That table is created even if there is no input.
    """

    def process_batch(batch: DataFrame) -> None:
        warehouse.refresh()
        secondary_batches = []
        if beside:
            secondary_batches.append(
                batch.filter("_beside IS NOT NULL").select("_beside.*")
            )
            batch = batch.filter("_beside IS NULL").drop("_beside")
        with warehouse.transaction() as transaction:
            if options.kafka:
                batch, undecodable = decode_messages(
                    transaction.cache(batch), source_table
                )
                transaction.append(f"{name}_undecodable", undecodable)
            apply_batch(transaction, batch, *secondary_batches)

    def process_batch_with_retry(batch: DataFrame, _batch_id: int) -> None:
        """Process the batch, retrying on the latest snapshot if a concurrent job causes a commit conflict."""
        for _ in range(CONFLICT_RETRIES):
            with suppress(CommitConflict):
                return process_batch(batch)
        return process_batch(batch)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    query = (
        _open_stream(warehouse, source_table, beside, options)
        .writeStream.foreachBatch(process_batch_with_retry)
        .option(
            "checkpointLocation",
            options.progress_dir or f"{warehouse.root}/_progress/{name}",
        )
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not warehouse.has(name):
        empty_batches = (
            create_literal_df(warehouse.spark, [], SCHEMAS[table])
            for table in (source_table, beside)
            if table
        )
        with warehouse.transaction() as transaction:
            apply_batch(transaction, *empty_batches)


def filter_unprocessed_rows(
    warehouse: Warehouse, batch: DataFrame, source_table: str, *log_tables: str
) -> DataFrame:
    """Return the rows of a deduplicated ``source_table`` batch whose id is not yet in any of ``log_tables``.

    Duplicates share the original's event time, so those tables are only read from the batch's earliest event time
    onward. The cost scales with actual event lateness rather than with how long the stream has run.
    """
    id_column, time_column = REQUIRED_COLUMNS[source_table][:2]
    existing_tables = [table for table in log_tables if warehouse.has(table)]
    min_event_time = (
        batch.agg(F.min(time_column)).first()[0] if existing_tables else None
    )
    if min_event_time is None:
        return batch
    processed_ids = union_by_name(
        warehouse.read_since(table, time_column, min_event_time).select(id_column)
        for table in existing_tables
    )
    return lacking(batch, processed_ids, [id_column])
