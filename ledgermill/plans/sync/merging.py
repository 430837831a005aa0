"""Write the rows changed by a merge and report each row's merge action."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.operators.ordered import assign_missing_ids
from ledgermill.session import run_in_parallel
from ledgermill.sources.schemas import id_column
from ledgermill.sources.warehouse import Tables, Transaction


def write_changes(
    transaction: Transaction,
    table: str,
    changes: DataFrame,
    action_log: str,
    deleted: DataFrame | None = None,
    keep_earlier_actions: bool = False,
) -> None:
    """Upsert only the updated and inserted rows in ``changes``, assigning new ids to the inserts.

    ``merge_action`` is written to the job's own ``action_log``, never to the target table, which other jobs share.
    """
    key = id_column(table)
    changes_with_ids = assign_missing_ids(changes, transaction.read(table), key)
    write_log = transaction.append if keep_earlier_actions else transaction.replace
    writes = [
        partial(
            transaction.upsert,
            table,
            changes_with_ids.drop("merge_action"),
            [key],
            deleted,
        ),
        partial(write_log, action_log, changes_with_ids.select(key, "merge_action")),
    ]
    run_in_parallel(changes.sparkSession, writes)


def with_merge_actions(tables: Tables, table: str, action_log: str) -> DataFrame:
    """Return the table with each row's logged ``merge_action`` (insert, update or keep). Inserts get a null id."""
    key, df = id_column(table), tables.read(table)
    if not tables.has(action_log):
        return df.withColumn("merge_action", F.lit("keep"))
    actions = (
        tables.read(action_log)
        .groupBy(key)
        .agg(F.min("merge_action").alias("merge_action"))
    )
    with_actions = df.join(actions, key, "left").fillna("keep", ["merge_action"])
    return with_actions.withColumn(
        key, F.when(F.col("merge_action") != "insert", F.col(key))
    )
