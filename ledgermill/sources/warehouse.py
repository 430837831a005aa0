"""Parquet tables with atomic multi-table commits.

A job writes only to new directories and then publishes a single manifest that references them. A run that fails
before the commit has no visible effect, and files are never overwritten or deleted.
"""

import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermill.functions.clock import timestamp_literal
from ledgermill.operators.keyed import semi_join, lacking, lookup_join, union_by_name
from ledgermill.operators.ordered import assign_missing_ids
from ledgermill.session import (
    run_in_parallel,
    new_checkpoint_path,
    observe,
    configure_session,
)
from ledgermill.sources.constants import create_literal_df
from ledgermill.sources.manifest import (
    CommitConflict,
    Folder,
    Manifest,
    Part,
    Table,
    load_manifest,
    save_manifest,
)
from ledgermill.sources.schemas import SCHEMAS, id_column

# Upserts are written as deltas until this many have accumulated; the next one rewrites the table.
MAX_PENDING_UPSERTS = 16


class Tables:
    """Read access to ``data_dir``: a landing directory of ``<table>.parquet`` entries, or a warehouse."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure_session(spark)
        folder = Folder(spark, data_dir)
        self.manifest = load_manifest(folder) or Manifest(landing=folder.absolute())

    def landed_path(self, name: str) -> str:
        """Return the landing path of table ``name``, either a Parquet file or a directory of Parquet files."""
        return f"{self.manifest.landing}/{name}.parquet"

    def describe(self, name: str) -> Table | None:
        """Return a table's schema and parts, or None if it is neither declared nor written yet."""
        if name in self.manifest.tables:
            return self.manifest.tables[name]
        return (
            Table(SCHEMAS[name], [Part(self.landed_path(name))])
            if name in SCHEMAS
            else None
        )

    def has(self, name: str) -> bool:
        return self.describe(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        table = self.describe(name)
        if table is None:
            raise KeyError(f"No table named {name!r} is declared or written.")
        return self.assemble(table)

    def read_optional(self, name: str) -> DataFrame:
        """Read a declared table, returning an empty DataFrame if it has neither landed nor been written."""
        if name in self.manifest.tables or Folder(
            self.spark, self.manifest.landing
        ).has(f"{name}.parquet"):
            return self.read(name)
        return create_literal_df(self.spark, [], SCHEMAS[name])

    def assemble(self, table: Table) -> DataFrame:
        """Merge a table's parts on read, dropping rows superseded by a later upsert of the same key."""
        first_upsert = next(
            (index for index, part in enumerate(table.parts) if part.is_upsert), None
        )
        if first_upsert is None:
            return self._scan(table, table.parts)
        deltas = [
            (part, self._scan(table, [part]).withColumn("_part", F.lit(index)))
            for index, part in enumerate(table.parts[first_upsert:], start=1)
        ]
        upserts = union_by_name(df for part, df in deltas if part.is_upsert)
        latest_upserts = upserts.groupBy(*table.key).agg(
            F.max("_part").alias("_newest")
        )
        base_df = self._scan(table, table.parts[:first_upsert]).withColumn(
            "_part", F.lit(0)
        )
        versions = lookup_join(
            union_by_name([base_df, *(df for _, df in deltas)]),
            latest_upserts,
            table.key,
        )
        return versions.filter("_newest IS NULL OR _part >= _newest").select(
            base_df.drop("_part").columns
        )

    def read_since(self, name: str, time_column: str, start: datetime) -> DataFrame:
        """Read the rows of an append-only table at or after ``start``, pruning parts that end earlier."""
        table = self.describe(name)
        parts = [
            part
            for part in table.parts
            if part.newest is None or part.newest >= start.isoformat()
        ]
        return self._scan(table, parts or table.parts[-1:]).filter(
            F.col(time_column) >= timestamp_literal(start)
        )

    def unseen(self, rows: DataFrame, log_table: str, *id_columns: str) -> DataFrame:
        """Return the rows whose id is not yet in ``log_table``, so that a rerun skips processed rows."""
        if not self.has(log_table):
            return rows
        processed = self.read(log_table)
        return (
            lacking(rows, processed, id_columns)
            if set(id_columns) <= set(processed.columns)
            else rows
        )

    def is_idle(self, pending: DataFrame, log_table: str) -> bool:
        """Return whether the job that writes ``log_table`` has run before and has no ``pending`` rows."""
        return self.has(log_table) and pending.isEmpty()

    def _scan(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            *(part.path for part in parts)
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a landing directory or a warehouse."""
    return Tables(spark, data_dir).read(name)


class Warehouse(Tables):
    """The tables of ``data_dir``, overlaid with the changes committed under ``root``.

    Without a ``root`` the job is a dry run: its output goes to a new path in the shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        super().__init__(spark, data_dir)
        self._folder = Folder(spark, root or new_checkpoint_path(spark, "warehouse"))
        self._start = self.manifest
        self._lock = threading.Lock()
        self.root = self._folder.absolute()
        self.refresh()

    def refresh(self) -> None:
        """Load the latest committed manifest version."""
        committed = load_manifest(self._folder) or Manifest(self._start.landing)
        self.manifest = _merge_manifest(
            self._start, committed.version, committed.tables, committed.file_sets
        )

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Stage writes and commit them atomically if the block exits without an error."""
        transaction = Transaction(self)
        try:
            yield transaction
            self._commit(transaction)
        finally:
            transaction.release()

    def _commit(self, transaction: "Transaction") -> None:
        with self._lock:
            self.refresh()
            base, current = transaction.before, self.manifest
            conflicts = [
                name
                for name in transaction.tables
                if current.tables.get(name) != base.tables.get(name)
            ]
            if conflicts:
                raise CommitConflict(
                    f"Another job changed {', '.join(conflicts)} meanwhile; run this one again."
                )
            file_sets = {
                name: [*current.file_sets.get(name, []), path]
                for name, path in transaction.file_sets.items()
            }
            manifest = _merge_manifest(
                current, current.version + 1, transaction.tables, file_sets
            )
            save_manifest(self._folder, manifest)
            self.manifest = manifest

    def unused_folders(self) -> list[str]:
        """List the unreferenced directories left by earlier versions and aborted runs.

        They still contain rows that have since been erased, so delete them once no job is running.
        """
        referenced = {
            part.path for table in self.manifest.tables.values() for part in table.parts
        }
        referenced.update(
            path for paths in self.manifest.file_sets.values() for path in paths
        )
        return sorted(set(self._folder.find("data/*/*")) - referenced)


def _merge_manifest(
    base: Manifest,
    version: int,
    tables: Mapping[str, Table],
    file_sets: Mapping[str, list[str]],
) -> Manifest:
    return Manifest(
        base.landing,
        version,
        {**base.tables, **tables},
        {**base.file_sets, **file_sets},
    )


class Transaction:
    """A set of writes committed atomically. Each runs eagerly and returns its rows read back from storage."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.before = warehouse.manifest
        self.tables: dict[str, Table] = {}
        self.file_sets: dict[str, str] = {}
        self._cached: list[DataFrame] = []

    def read(self, name: str) -> DataFrame:
        """Read the whole table, including this transaction's uncommitted writes."""
        return (
            self.warehouse.assemble(self.tables[name])
            if name in self.tables
            else self.warehouse.read(name)
        )

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``."""
        part, written = self._write(name, rows)
        self.tables[name] = Table(written.schema.toDDL(), [part])
        return written

    def compact(self, name: str, rows: DataFrame) -> DataFrame:
        """Rewrite a table with the same rows in an optimized layout, preserving its max-timestamp metadata."""
        existing = self._describe(name)
        part_timestamps = [part.newest for part in existing.parts]
        max_timestamp = None if None in part_timestamps else max(part_timestamps)
        part, written = self._write(name, rows)
        self.tables[name] = Table(
            written.schema.toDDL(),
            [Part(part.path, newest=max_timestamp)],
            [],
            existing.time_column,
        )
        return written

    def append(
        self, name: str, rows: DataFrame, time_column: str | None = None
    ) -> DataFrame:
        """Append ``rows`` to the table, merging schemas; columns missing on either side are read as null.

        Ids are generated if the table is declared and ``rows`` has no id column. Passing ``time_column`` records
        its maximum so that :meth:`Tables.read_since` can prune the new part.
        """
        if name in SCHEMAS and id_column(name) not in rows.columns:
            rows = assign_missing_ids(rows, self.read(name), id_column(name))
        part, written = self._write(name, rows, time_column)
        self._extend(name, part, written, time_column=time_column)
        return written

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        deletes: DataFrame | None = None,
    ) -> DataFrame:
        """Write ``rows``, dropping all existing rows whose ``key`` appears in ``rows`` or ``deletes``.

        Null keys never match. Parts that contain a key in ``deletes`` are rewritten without it.
        """
        existing = self._describe(name)
        if existing is None:
            return self.replace(name, rows)
        if deletes is not None:
            self._remove(name, deletes, key)
        part, written = self._write(name, rows)
        pending_upserts = sum(
            existing_part.is_upsert for existing_part in existing.parts
        )
        if pending_upserts < MAX_PENDING_UPSERTS and existing.key in ([], list(key)):
            self._extend(name, Part(part.path, is_upsert=True), written, key)
        else:
            self.replace(
                name, union_by_name([lacking(self.read(name), written, key), written])
            )
        return written

    def write_all(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        time_column: str | None = None,
    ) -> dict[str, DataFrame]:
        """Overwrite the ``replace`` tables and append to the ``append`` tables in parallel."""
        writes = {
            name: partial(self.replace, name, df)
            for name, df in (replace or {}).items()
        }
        writes |= {
            name: partial(self.append, name, df, time_column)
            for name, df in (append or {}).items()
        }
        return dict(zip(writes, run_in_parallel(self.warehouse.spark, writes.values())))

    def add_files(self, name: str) -> str:
        """Return a new directory for non-Parquet files, registered under ``name`` on commit."""
        return self.file_sets.setdefault(name, self._new_path(name))

    def cache(self, rows: DataFrame) -> DataFrame:
        """Persist and materialize ``rows`` for reuse across writes until the transaction ends."""
        self._cached.append(rows.persist())
        rows.select().write.format("noop").mode("append").save()
        return rows

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()

    def _describe(self, name: str) -> Table | None:
        return self.tables.get(name) or self.warehouse.describe(name)

    def _new_path(self, name: str) -> str:
        return f"{self.warehouse.root}/data/{name}/{uuid.uuid4().hex}"

    def _write(
        self, name: str, rows: DataFrame, time_column: str | None = None
    ) -> tuple[Part, DataFrame]:
        path = self._new_path(name)
        rows, get_metrics = observe(
            rows, {"newest": F.max(time_column)} if time_column else {}
        )
        rows.write.parquet(path)
        max_timestamp = (
            (get_metrics()["newest"] or datetime.min).isoformat()
            if time_column
            else None
        )
        return Part(path, newest=max_timestamp), self.warehouse.spark.read.schema(
            rows.schema
        ).parquet(path)

    def _remove(self, name: str, deletes: DataFrame, key: Sequence[str]) -> None:
        """Rewrite affected parts without the deleted keys. Superseded rows are dropped too, or they would reappear."""
        keys = self.cache(deletes.select(*key).distinct())
        if keys.isEmpty():
            return
        existing = self._describe(name)
        parts = list(existing.parts)
        part_dfs = [self.warehouse._scan(existing, [part]) for part in parts]
        part_keys = union_by_name(
            df.select(*key, F.lit(index).alias("_part"))
            for index, df in enumerate(part_dfs)
        )
        for (index,) in (
            semi_join(part_keys, keys, key).select("_part").distinct().collect()
        ):
            rewritten, _ = self._write(name, lacking(part_dfs[index], keys, key))
            parts[index] = replace(parts[index], path=rewritten.path)
        self.tables[name] = replace(existing, parts=parts)

    def _extend(
        self,
        name: str,
        part: Part,
        written: DataFrame,
        key: Sequence[str] = (),
        time_column: str | None = None,
    ) -> None:
        existing = self._describe(name)
        if existing is None:
            self.tables[name] = Table(written.schema.toDDL(), [part], [], time_column)
            return
        schema = StructType.fromDDL(existing.schema)
        for column in written.schema:
            if column.name not in schema.names:
                schema.add(column)
        parts = [*existing.parts, part]
        self.tables[name] = Table(
            schema.toDDL(),
            parts,
            list(key) or existing.key,
            time_column or existing.time_column,
        )
