"""Snapshot loading, table maintenance and CSV processing."""

from ledgermill.plans.loading.csv_operations import csv_operations_job, process_csv
from ledgermill.plans.loading.snapshots import (
    compact_tables,
    table_snapshot_load,
    unused_folders,
)

__all__ = [
    "compact_tables",
    "csv_operations_job",
    "process_csv",
    "table_snapshot_load",
    "unused_folders",
]
