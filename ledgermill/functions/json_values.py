"""Strict JSON parsing for input that may be truncated, incorrectly typed or not JSON at all."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.logic import ColumnOrName, make_struct
from ledgermill.functions.text import is_full_match

# Spark reformats numbers parsed as strings (12345678.50 becomes 1.23456785E7). This pattern matches the affected
# field values. Each match is anchored to the end of the previous one and skips whole string literals, so it never
# matches a number inside a string.
_REFORMATTED_NUMBER_PATTERN = (
    r'(?s)\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+(?:-?\d++[.eE]|-0|-?\d{19})))*+:)'
    r"[ \t\r\n]*+(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)
# Spark's parsers stop after the first value. To detect trailing content, the input is wrapped in an array whose
# second element must be this sentinel. It is random so that input data can't forge it.
_MARKER = f"m{uuid.uuid4().hex}"
# Strings without escape sequences, and integers guaranteed to fit in a BIGINT.
_SIMPLE_VALUE_PATTERNS = {
    "STRING": r'"([^"\\\x00-\x1F]*+)"',
    "BIGINT": r"(-?(?:0|[1-9]\d{0,17}))",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unfit",
}


def keep_number_spelling(text: ColumnOrName) -> Column:
    """Quote numeric fields in ``text`` that the parser would reformat, so that they are read verbatim."""
    return F.regexp_replace(text, _REFORMATTED_NUMBER_PATTERN, '$1"$2"')


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator so that filter pushdown can't cause it to be re-evaluated."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def parse_json_variant(text: ColumnOrName) -> Column:
    """Parse ``text`` as a variant, returning null unless the entire input is a single JSON value."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_MARKER}"]')))

    def unwrap_value(items: Column) -> Column:
        has_marker = F.try_variant_get(items, "$[1]", "string") == _MARKER
        return F.when(has_marker, F.try_variant_get(items, "$[0]", "variant"))

    return _let(wrapped, unwrap_value)


def with_json_struct(
    df: DataFrame, name: str, text: ColumnOrName, fields: str
) -> DataFrame:
    """Parse the JSON object in ``text`` into struct column ``name``. Leaf types in ``fields`` must be strings.

    The struct is null unless the entire input is a single JSON object. A schema mismatch nulls only the affected
    field or array element. ``from_json`` handles records that match the schema; only the rest fall back to the
    slower variant parser, which tolerates mismatches.
    """
    wrapper_ddl = f"{_MARKER}: array<struct<{fields}, {_MARKER}: boolean>>"
    wrapped = F.concat(
        F.lit(f'{{"{_MARKER}":['),
        keep_number_spelling(text),
        F.lit(f',{{"{_MARKER}":true}}]}}'),
    )
    df = with_column_evaluated_once(
        df,
        "_read",
        F.from_json(
            wrapped, f"struct<{wrapper_ddl}, unfit: string>", _STRICT_JSON_OPTIONS
        ),
    )
    fallback_sql = f"try_cast(try_parse_json(_read.unfit) AS struct<{wrapper_ddl}>)"
    df = with_column_evaluated_once(
        df,
        "_items",
        F.expr(f"if(_read.unfit IS NULL, _read.{_MARKER}, {fallback_sql}.{_MARKER})"),
    )
    parsed = F.when(F.get("_items", 1)[_MARKER], F.get("_items", 0).dropFields(_MARKER))
    return df.withColumn(name, parsed).drop("_read", "_items")


def with_json_scalars(
    df: DataFrame, text: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Extract JSON fields from ``text`` as columns. Each is null unless it has its declared type (STRING or BIGINT).

    Objects with exactly these fields, in this order and without escape sequences, take a regex fast path that is
    several times faster than parsing. All other input falls back to the JSON parser.
    """
    pattern = (
        r"\A\{"
        + ", ?".join(
            f'"{name}": ?{_SIMPLE_VALUE_PATTERNS[dtype]}'
            for name, dtype in field_types.items()
        )
        + r"\}\z"
    )
    matched = {
        name: F.regexp_extract(text, pattern, group).cast(dtype)
        for group, (name, dtype) in enumerate(field_types.items(), 1)
    }
    parsed = _let(
        parse_json_variant(text),
        lambda value: make_struct(
            **{
                name: _extract_typed_field(value, name, dtype)
                for name, dtype in field_types.items()
            }
        ),
    )
    return df.select(
        "*",
        F.inline(
            F.array(
                F.when(F.col(text).rlike(pattern), make_struct(**matched)).otherwise(
                    parsed
                )
            )
        ),
    )


def _extract_typed_field(document: Column, name: str, dtype: str) -> Column:
    field = F.try_variant_get(document, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == dtype, field.try_cast(dtype))


def is_json_object(text: ColumnOrName) -> Column:
    """Return true if ``text`` is exactly one JSON object. Simple flat objects are matched by regex without parsing."""
    field_pattern = f"{_SIMPLE_VALUE_PATTERNS['STRING']}: ?(?:{'|'.join(_SIMPLE_VALUE_PATTERNS.values())})"
    return is_full_match(
        text, rf"\{{{field_pattern}(?:, ?{field_pattern})*+\}}"
    ) | F.isnotnull(members(text))


def members(text: ColumnOrName) -> Column:
    """Parse ``text`` into a map of variants, returning null if it isn't a JSON object."""
    return parse_json_variant(text).try_cast("map<string,variant>")


def extract_numeric_fields(text: ColumnOrName) -> Column:
    """Return the numeric fields in ``text`` as a map of doubles, or null if it isn't a JSON object."""
    numeric_fields = F.map_filter(
        members(text),
        lambda _, value: F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
    )
    return F.transform_values(numeric_fields, lambda _, value: value.cast("double"))


def scalar_to_string(value: Column) -> Column:
    """Cast a scalar variant to a string, returning null for nulls, arrays and objects."""
    return F.when(
        ~F.schema_of_variant(value).rlike("^(ARRAY|OBJECT)"), value.cast("string")
    )


def parse_string_array(text: ColumnOrName) -> Column:
    """Parse ``text`` into an array of strings, returning null if it isn't a JSON array."""
    return parse_json_variant(text).try_cast("array<string>")


def set_json_fields(text: ColumnOrName, updates: Column) -> Column:
    """Merge the variant map ``updates`` into the JSON object in ``text``, treating non-object input as empty."""
    unchanged_fields = F.map_filter(
        members(text), lambda name, _: ~F.array_contains(F.map_keys(updates), name)
    )
    return F.to_json(F.coalesce(F.map_concat(unchanged_fields, updates), updates))


def build_json_object(**values: ColumnOrName) -> Column:
    """Serialize the given fields as a JSON object, omitting nulls."""
    return F.to_json(make_struct(**values), {"ignoreNullFields": "true"})
