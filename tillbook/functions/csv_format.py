"""Serialization, validation and parsing of the CSV export format.

Files are UTF-8 without a BOM, comma-delimited, with CRLF after every record. A field is quoted only
if it contains a comma, quote, CR or LF, and embedded quotes are doubled. Nulls and empty strings
are both written as empty fields.

Spark's CSV data source is unsuitable: it rewrites line breaks inside labels, and on read it repairs
the malformed input that validation must detect.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tillbook.functions.clock import DAY_PATTERN, TIME_PATTERN, format_timestamp
from tillbook.schemas import (
    DATE,
    EXPORT_SCHEMA,
    EXPORT_COLUMNS,
    LONG,
    TIMESTAMP_NTZ,
    STRING,
)

RECORD_END = "\r\n"
HEADER = ",".join(EXPORT_COLUMNS)


def record_text(values: Sequence[Column] | None = None) -> Column:
    """Format the export columns, or ``values`` if given, as a CSV record with no trailing CRLF."""
    fields = zip(values or map(F.col, EXPORT_COLUMNS), EXPORT_SCHEMA, strict=True)
    return F.concat_ws(
        ",", *(_format_field(value, field.dataType) for value, field in fields)
    )


def _format_field(value: Column, data_type: DataType) -> Column:
    if data_type == TIMESTAMP_NTZ:
        text = format_timestamp(value)
    elif data_type == STRING:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        text = F.when(reduce(or_, map(value.contains, ',"\r\n')), quoted).otherwise(
            value
        )
    else:
        text = value.cast(STRING)
    return F.coalesce(text, F.lit(""))


# The patterns below use possessive quantifiers, so a file of any size matches in linear time
# without growing the stack.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def _int_range_pattern(limit: int) -> str:
    """Build a regex matching integers from 0 to ``limit``, allowing leading zeros."""
    digits = str(limit)
    same_length = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"(?=[0-9])0*+(?:[0-9]{{0,{len(digits) - 1}}}+|{'|'.join(same_length)}|{digits})"


def _maybe_quoted(pattern: str) -> str:
    return f'(?:{pattern}|"{pattern}")'


def _value_pattern(data_type: DataType) -> str:
    """Build a regex matching fields that can be cast to ``data_type`` without rounding."""
    if data_type == TIMESTAMP_NTZ:
        return _maybe_quoted(rf"{DAY_PATTERN} {TIME_PATTERN}(?:\.[0-9]{{6}})?")
    if data_type == LONG:
        return _maybe_quoted(
            f"(?:{_int_range_pattern(2**63 - 1)}|-{_int_range_pattern(2**63)})?"
        )
    if isinstance(data_type, DecimalType):
        integer_digits = data_type.precision - data_type.scale
        scale = data_type.scale
        return _maybe_quoted(
            rf"(?:-?(?=\.?[0-9])0*+[0-9]{{0,{integer_digits}}}+(?:\.[0-9]{{0,{scale}}}+0*+)?)?"
        )
    return _FIELD


_HEADER = ",".join(_maybe_quoted(name) for name in EXPORT_COLUMNS) + RECORD_END
_TYPED_RECORD = (
    ",".join(_value_pattern(field.dataType) for field in EXPORT_SCHEMA) + RECORD_END
)
_RECORD_TAIL_PATTERN = r'(?:[^"\r]++|"[^"]*+")*+'


def file_validation_error(text: Column) -> Column:
    """Return the file's validation error code, or null if valid. See also ``extract_sale_days``."""
    return (
        F.when(text.isNull() | (text == ""), "empty")
        .when(text.rlike(rf"\A{_HEADER}(?:{_TYPED_RECORD})*+\z"), None)
        .when(~text.rlike(rf"\A{_HEADER}"), "header")
        .when(
            ~text.rlike(rf"\A(?:{_FIELD}(?:,{_FIELD})*+{RECORD_END})++\z"), "malformed"
        )
        .when(
            ~text.rlike(
                rf"\A(?:{_FIELD}(?:,{_FIELD}){{{len(EXPORT_SCHEMA) - 1}}}+{RECORD_END})++\z"
            ),
            "field_count",
        )
        .otherwise("value")
    )


def extract_sale_days(text: Column) -> Column:
    """Extract the distinct sale dates from a well-formed file. Invalid dates become null items."""
    date_strings = F.regexp_extract_all(
        F.substr(text, F.instr(text, RECORD_END) + len(RECORD_END)),
        F.lit(rf'\G[^,]*+,"?([0-9-]++)[^,]*+{_RECORD_TAIL_PATTERN}{RECORD_END}'),
    )
    return F.transform(F.array_distinct(date_strings), lambda day: day.try_cast(DATE))


def split_records(text: Column) -> Column:
    """Split a well-formed file into records, starting with the header."""
    return F.regexp_extract_all(text, F.lit(rf"\G({_RECORD_TAIL_PATTERN}){RECORD_END}"))


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),")
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, ",")
    )


def parse_fields(fields: Column) -> list[Column]:
    """Parse a well-formed record's fields into export columns. Empty fields become null."""
    return [
        F.nullif(_unquote(fields[index]), F.lit(""))
        .try_cast(field.dataType)
        .alias(field.name)
        for index, field in enumerate(EXPORT_SCHEMA)
    ]


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
