"""Read and write JSON, CSV and XML files so that strings round-trip losslessly.

Quotes, line breaks, surrounding whitespace, empty strings and nulls are all preserved. The rare string that a
format can't represent is written as "base64:" followed by its Base64-encoded UTF-8 bytes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
)

from ledgermill.functions.xml_values import INVALID_XML_CHAR_PATTERN
from ledgermill.operators.listing import validate_choice

# Multiline CSV and XML files aren't splittable, so cap the file size.
MAX_ROWS_PER_FILE = 500_000
_BASE64_PREFIX = "base64:"


@dataclass(frozen=True)
class TextFormat:
    """Spark reader and writer options for a file format.

    ``unwritable`` is a regex for strings the format can't represent. If set, nested columns are stored as JSON.
    """

    options: Mapping[str, str] = field(default_factory=dict)
    unwritable: str | None = None


FORMATS = {
    "json": TextFormat({"ignoreNullFields": "false"}),
    "csv": TextFormat(
        {
            "header": "true",
            "multiLine": "true",
            "lineSep": "\n",
            "escape": '"',
            "nullValue": r"\N",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        },
        unwritable=r"\A\\N\z|\x00",
    ),
    "xml": TextFormat(
        {"rootTag": "records", "rowTag": "record", "ignoreSurroundingSpaces": "false"},
        unwritable=INVALID_XML_CHAR_PATTERN,
    ),
}


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _get_conversion_exprs(
    name: str, data_type: DataType, fmt: TextFormat
) -> tuple[str, str] | None:
    """Return SQL expressions to encode a column as a string and decode it, or None if no conversion is needed."""
    if isinstance(data_type, TimestampNTZType):
        return f"replace(string({name}), ' ', 'T')", f"cast({name} AS timestamp_ntz)"
    if fmt.unwritable is None or not isinstance(
        data_type, StringType | ArrayType | MapType | StructType
    ):
        return None
    is_string = isinstance(data_type, StringType)
    string_expr = name if is_string else f"to_json({name})"
    base64_expr = (
        f"concat('{_BASE64_PREFIX}', replace(base64(binary({string_expr})), '\\r\\n'))"
    )
    encode_expr = rf"if({string_expr} RLIKE r'\A{_BASE64_PREFIX}|{fmt.unwritable}', {base64_expr}, {string_expr})"
    decode_expr = f"if(startswith({name}, '{_BASE64_PREFIX}'), string(unbase64(substr({name}, {len(_BASE64_PREFIX) + 1}))), {name})"
    return encode_expr, (
        decode_expr
        if is_string
        else f"from_json({decode_expr}, '{data_type.simpleString()}')"
    )


def write_text_files(
    df: DataFrame, path: str, format_name: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` as UTF-8 files to ``path``, which must not exist. Timestamps are written as ISO 8601 strings."""
    fmt = FORMATS[validate_choice("format", format_name, FORMATS)]
    select_exprs = []
    for column in df.schema:
        name = _quote_identifier(column.name)
        conversions = _get_conversion_exprs(name, column.dataType, fmt)
        select_exprs.append(f"{conversions[0]} AS {name}" if conversions else name)
    writer = (
        df.selectExpr(*select_exprs)
        .write.format(format_name)
        .partitionBy(*partition_by)
    )
    writer.options(**fmt.options, maxRecordsPerFile=MAX_ROWS_PER_FILE).save(path)


def get_storage_schema(schema: StructType, format_name: str) -> StructType:
    """Return the on-disk schema for ``schema``, in which encoded columns are strings."""
    fmt = FORMATS[validate_choice("format", format_name, FORMATS)]
    storage_schema = StructType()
    for column in schema:
        storage_schema.add(
            column.name,
            (
                StringType()
                if _get_conversion_exprs(column.name, column.dataType, fmt)
                else column.dataType
            ),
        )
    return storage_schema


def decode(encoded_df: DataFrame, format_name: str, schema: StructType) -> DataFrame:
    """Decode columns from their on-disk representation back to the types in ``schema``."""
    select_exprs = []
    for column in schema:
        name = _quote_identifier(column.name)
        conversions = _get_conversion_exprs(name, column.dataType, FORMATS[format_name])
        select_exprs.append(f"{conversions[1]} AS {name}" if conversions else name)
    return encoded_df.selectExpr(*select_exprs)


def read_text_files(
    spark: SparkSession,
    paths: str | list[str],
    format_name: str,
    schema: StructType,
    **options: str,
) -> DataFrame:
    """Read files written by :func:`write_text_files`, given the original DataFrame's ``schema``."""
    reader = spark.read.schema(get_storage_schema(schema, format_name)).format(
        format_name
    )
    encoded_df = (
        reader.options(**FORMATS[format_name].options, mode="FAILFAST")
        .options(**options)
        .load(paths)
    )
    return decode(encoded_df, format_name, schema)
