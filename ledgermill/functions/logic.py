"""Null-safe conditions, ordered rule lists and small lookup tables as Column expressions."""

from collections.abc import Mapping
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Return ``value`` as a Column."""
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Return true if ``condition`` is true, and false if it is false or null."""
    return column(condition).eqNullSafe(True)


def is_not_true(condition: ColumnOrName) -> Column:
    """Return true if ``condition`` is false or null."""
    return ~is_true(condition)


def all_not_null(*values: ColumnOrName) -> Column:
    """Return true if all ``values`` are non-null."""
    return reduce(and_, map(F.isnotnull, values))


def all_null(*values: ColumnOrName) -> Column:
    """Return true if all ``values`` are null."""
    return reduce(and_, map(F.isnull, values))


def fill_null(value: ColumnOrName, default: Any) -> Column:
    """Replace nulls in ``value`` with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def first_matching_rule(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first rule whose condition is true. Null conditions are treated as false."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in rules.items()),
        F.lit(otherwise)
    )


def make_struct(**values: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return F.named_struct(
        *(item for name, value in values.items() for item in (F.lit(name), value))
    )


def make_map(mapping: Mapping[Any, Any]) -> Column:
    """Build a map column from literals or Columns."""
    return F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))


def map_value(
    key: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up ``key`` in a constant ``mapping``, falling back to ``default`` (a literal or a Column)."""
    return fill_null(F.try_element_at(make_map(mapping), key), default)


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return fill_null(F.sum(F.when(condition, column(value))), 0)
