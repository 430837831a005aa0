"""Filtering, row-level security and pagination, including declarative list requests and operation lists."""

import operator
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, time
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.clock import timestamp_literal
from ledgermill.functions.logic import ColumnOrName
from ledgermill.operators.ordered import (
    with_window_aggregates,
    group_count,
    running_count,
    top_n_per_group,
)

DEFAULT_PAGE_SIZE = 100
MAX_PAGE_SIZE = 1000

# The ERP's filter operators; "!" means not equal.
COMPARISONS: dict[str, Callable[[Column, Any], Column]] = {
    "<": operator.lt,
    ">": operator.gt,
    "<=": operator.le,
    ">=": operator.ge,
    "!": operator.ne,
    "=": operator.eq,
    "IN": lambda field, values: field.isin(*values),
    "NOT IN": lambda field, values: field.isNotNull() & ~field.isin(*values),
}
DIRECTIONS = {"ASC": F.asc_nulls_last, "DESC": F.desc_nulls_last}
AGGREGATES = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max, "mean": F.avg}


def validate_choice(
    label: str, value: Any, choices: Sequence[str] | Mapping[str, Any]
) -> Any:
    """Return ``value`` if it is in ``choices``; otherwise raise a ValueError that lists them."""
    if value not in choices:
        raise ValueError(
            f"Unknown {label} {value!r}; expected one of: {', '.join(choices)}"
        )
    return value


def validate_pagination(limit: int, offset: int = 0) -> None:
    """Raise ValueError if ``limit`` or ``offset`` is outside the range that the service accepts."""
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"The limit must be from 1 to {MAX_PAGE_SIZE}, not {limit}.")
    if offset < 0:
        raise ValueError(f"The offset can't be negative: {offset}.")


def apply_optional_filters(rows: DataFrame, **filters: Any) -> DataFrame:
    """Apply an equality filter per keyword argument. None skips the filter; 0 and False do not."""
    for name, value in filters.items():
        if value is not None:
            rows = rows.filter(F.col(name) == value)
    return rows


def apply_row_level_security(
    rows: DataFrame,
    tenant_id: str | None,
    firm_no: int | None = None,
    period_no: int | None = None,
    is_admin: bool = False,
) -> DataFrame:
    """Apply row-level security as filters that push down to the scan. Non-admins without a tenant get no rows."""
    visible_rows = (
        rows if is_admin else rows.filter(F.col("tenant_id") == F.lit(tenant_id))
    )
    return apply_optional_filters(visible_rows, firm_no=firm_no, period_no=period_no)


def filter_date_range(
    rows: DataFrame, time_column: str, start: date | None, end: date | None
) -> DataFrame:
    """Filter to dates from ``start`` to ``end`` inclusive, allowing predicate pushdown. None means unbounded."""
    if start is not None:
        rows = rows.filter(
            F.col(time_column) >= timestamp_literal(datetime.combine(start, time.min))
        )
    if end is not None:
        rows = rows.filter(
            F.col(time_column) <= timestamp_literal(datetime.combine(end, time.max))
        )
    return rows


def paginate(
    rows: DataFrame, group_by: Sequence[str], order: Sequence[str], page_size: int
) -> DataFrame:
    """Paginate each group, adding ``page_offset``, ``row_no`` within the page and the group's ``total`` row count."""
    validate_pagination(page_size)
    numbered = with_window_aggregates(
        rows, group_by, order, _place=running_count(), total=group_count()
    )
    row_index = F.col("_place") - 1
    return numbered.withColumns(
        {
            "page_offset": row_index - row_index % page_size,
            "row_no": (row_index % page_size + 1).cast("int"),
        }
    ).drop("_place")


def page_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    offset: int = 0,
) -> DataFrame:
    """Apply ``limit`` and ``offset`` to each group. ``row_no`` is the row number within the whole group."""
    validate_pagination(limit, offset)
    return top_n_per_group(rows, group_by, order, offset + limit).filter(
        F.col("row_no") > offset
    )


def apply_list_request(
    rows: DataFrame, request: Mapping[str, Any], group_by: Sequence[str], id_column: str
) -> DataFrame:
    """Apply a request's ``filters``, ``sorts``, ``columns``, ``limit`` and ``offset`` within each group.

    A filter is ``{"field", "operator", "value"}`` and never matches nulls. A sort is ``{"field", "sorttype"}``;
    ``id_column`` breaks ties, so pages never overlap. All columns are returned if ``columns`` is omitted.
    """
    fields = rows.columns
    for request_key in request:
        validate_choice(
            "request part",
            request_key,
            ("filters", "sorts", "columns", "limit", "offset"),
        )
    for filter_spec in request.get("filters") or ():
        rows = rows.filter(_build_filter_condition(filter_spec, fields))
    order = [
        DIRECTIONS[
            validate_choice(
                "sort direction", sort_spec.get("sorttype", "ASC"), DIRECTIONS
            )
        ](validate_choice("field", sort_spec.get("field"), fields))
        for sort_spec in request.get("sorts") or ()
    ]
    selected = [
        validate_choice("field", name, fields)
        for name in request.get("columns") or fields
    ]
    page = page_per_group(
        rows,
        group_by,
        [*order, id_column],
        request.get("limit", DEFAULT_PAGE_SIZE),
        request.get("offset", 0),
    )
    return page.select(*dict.fromkeys([id_column, *group_by, "row_no", *selected]))


def _build_filter_condition(
    filter_spec: Mapping[str, Any], fields: Sequence[str]
) -> Column:
    field = validate_choice("field", filter_spec.get("field"), fields)
    op = validate_choice("operator", filter_spec.get("operator"), COMPARISONS)
    value = filter_spec.get("value")
    if isinstance(value, list | tuple) != op.endswith("IN"):
        raise ValueError(f"The operator {op} can't take the value {value!r}.")
    return COMPARISONS[op](F.col(field), value)


def apply_operations(
    rows: DataFrame, operations: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Apply a list of operations in order.

    ``{"type": "filter", "condition": {"column", "value"}}`` applies an equality filter; ``column`` and ``value``
    may also be top-level keys. ``{"type": "group_by", "columns": [...], "aggregations": {column:
    function}}`` returns one row per group, naming each aggregate ``<column>_<function>``.
    """
    handlers = {"filter": _apply_filter, "group_by": _apply_group_by}
    for operation in operations:
        rows = handlers[
            validate_choice("operation type", operation.get("type"), handlers)
        ](rows, operation)
    return rows


def _get_column(rows: DataFrame, name: Any) -> Column:
    """Return a column by its exact name, quoted because CSV headers may contain dots and spaces."""
    return F.col(
        "`" + validate_choice("column", name, rows.columns).replace("`", "``") + "`"
    )


def _apply_filter(rows: DataFrame, operation: Mapping[str, Any]) -> DataFrame:
    condition = operation.get("condition", operation)
    return rows.filter(
        _get_column(rows, condition.get("column")) == condition.get("value")
    )


def _apply_group_by(rows: DataFrame, operation: Mapping[str, Any]) -> DataFrame:
    keys = [_get_column(rows, name) for name in operation.get("columns", ())]
    agg_exprs = [
        AGGREGATES[validate_choice("aggregation", function, AGGREGATES)](
            _get_column(rows, name)
        ).alias(f"{name}_{function}")
        for name, function in operation.get("aggregations", {}).items()
    ]
    return (
        rows.groupBy(*keys).agg(*agg_exprs)
        if agg_exprs
        else rows.select(*keys).distinct()
    )
