"""Upserts and diffs between two versions of a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.logic import all_not_null, first_matching_rule
from ledgermill.operators.keyed import lacking, lookup_join, union_by_name


def with_defaults(rows: DataFrame, **defaults: Column) -> DataFrame:
    """Fill null or missing metadata columns, which may be set only on rows processed by an earlier run."""
    existing_columns = set(rows.columns)
    return rows.withColumns(
        {
            name: F.coalesce(name, value) if name in existing_columns else value
            for name, value in defaults.items()
        }
    )


def update_where(
    rows: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Set columns to ``values`` (Columns or literals) where ``condition`` is true, like SQL UPDATE."""
    return rows.withColumns(
        {
            name: F.call_function("if", condition, F.lit(value), name)
            for name, value in values.items()
        }
    )


def upsert_changes(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    *,
    insert_only: Sequence[str] = (),
    on_update: Mapping[str, Column] | None = None,
    only_if: Column | None = None,
) -> DataFrame:
    """Return the rows updated or inserted by merging ``incoming`` (one row per non-null key) into ``existing``.

    Every matched row is overwritten with the incoming values, including nulls, except in the ``insert_only``
    columns, and also gets the ``on_update`` assignments. ``only_if`` restricts the updates; it references existing
    columns by name and incoming ones as ``incoming.<name>``. Unmatched incoming rows are inserted, including all
    rows with a null key column. ``merge_action`` is update or insert.
    """
    update_columns = [
        name for name in incoming.columns if name not in key and name not in insert_only
    ]
    source = incoming.filter(all_not_null(*key)).select(
        *key, F.struct(*update_columns).alias("incoming")
    )
    assignments = {name: F.col(f"incoming.{name}") for name in update_columns} | dict(
        on_update or {}
    )

    updated = lookup_join(existing, source, key, "inner").filter(
        F.lit(True) if only_if is None else only_if
    )
    updated = updated.withColumns(assignments).select(
        *existing.columns, F.lit("update").alias("merge_action")
    )
    return union_by_name(
        [
            updated,
            lacking(incoming, existing, key).withColumn(
                "merge_action", F.lit("insert")
            ),
        ]
    )


def get_differing_columns(old: str, new: str, fields: Sequence[str]) -> Column:
    """Return the comma-separated ``fields`` that differ between two struct columns, or an empty string."""
    return F.concat_ws(
        ",",
        *(
            F.when(~F.equal_null(f"{old}.{name}", f"{new}.{name}"), name)
            for name in fields
        ),
    )


def compare_versions(
    old: DataFrame, new: DataFrame, key: Sequence[str], compare_columns: Sequence[str]
) -> DataFrame:
    """Diff two table versions, each unique by ``key``, returning one row per key found in either.

    The result has both rows as the structs ``old`` and ``new``, the ``delta`` (created, gone, changed or
    unchanged) and, for changed rows, the ``changed_columns``.
    """
    joined = old.select(*key, F.struct("*").alias("old")).join(
        new.select(*key, F.struct("*").alias("new")), list(key), "full"
    )
    changed_columns = get_differing_columns("old", "new", compare_columns)
    delta = first_matching_rule(
        {
            "created": F.isnull("old"),
            "gone": F.isnull("new"),
            "changed": changed_columns != "",
        },
        "unchanged",
    )
    return joined.withColumn("delta", delta).withColumn(
        "changed_columns", F.when(F.col("delta") == "changed", changed_columns)
    )
