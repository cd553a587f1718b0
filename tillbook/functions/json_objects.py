"""Strict parsing of JSON messages, and serialization in the format used by the tills."""

import json
import uuid
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import STRING

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def extract_string_fields(payload: Column, keys: Sequence[str]) -> Column:
    """Return a generator expression yielding one row with the top-level string fields ``keys``.

    A field is null if it is missing or not a string. All fields are null unless the payload is
    exactly one valid JSON object. Invalid UTF-8 becomes U+FFFD, and duplicate keys use the last
    value.

    ``from_json`` stops after the first value and ignores trailing text, so the payload is parsed
    as the first of two array elements. The second contains a random sentinel that a payload cannot
    forge, which confirms that the parser consumed the entire input.
    """
    text = F.make_valid_utf8(payload.cast(STRING))
    sentinel = uuid.uuid4().hex
    document = F.concat(
        F.lit('{"items":['), text, F.lit(f',{{"_seal":"{sentinel}"}}]}}')
    )

    def extract_fields(parsed: Column) -> Column:
        items = parsed["items"]
        # Nested duplicate keys are valid JSON but not a valid variant, so recheck corrupt records
        # by parsing again without any variant fields.
        is_valid = (
            parsed["unreadable"].isNull()
            | _parse_json(document, [])["unreadable"].isNull()
        )
        is_complete = (
            (F.size(items) == 2) & (F.get(items, 1)["_seal"] == sentinel) & is_valid
        )
        fields = (_string_or_null(F.get(items, 0)[key]).alias(key) for key in keys)
        return F.when(is_complete, F.struct(*fields))

    return F.inline(F.transform(F.array(_parse_json(document, keys)), extract_fields))


def extract_field_as_text(payload: Column, key: str) -> Column:
    """Extract a top-level field of any type, formatted with Python's ``str``.

    Returns null if the field is missing or the payload is invalid. This uses a Python UDF, so pass
    null for payloads that ``extract_string_fields`` can handle.
    """

    @F.arrow_udf(STRING)
    def stringify_field_udf(payloads: pa.Array) -> pa.Array:
        texts = (
            _stringify_field(raw, key) if raw else None for raw in payloads.to_pylist()
        )
        return pa.array(texts, pa.string())

    return stringify_field_udf(payload.cast("binary"))


def to_ascii_json(fields: Mapping[str, Column]) -> Column:
    """Serialize string fields as a printable ASCII JSON object, with a space after separators."""
    pairs = (
        F.concat(F.lit(f'"{key}": '), _to_json_string(text))
        for key, text in fields.items()
    )
    # Tokenize into runs of printable ASCII, escape sequences and other single characters.
    tokens = F.regexp_extract_all(
        F.concat_ws(", ", *pairs), F.lit(r"(?s)([ -\[\]-~]+|\\u.{4}|\\.|.)")
    )

    def escape_token(token: Column) -> Column:
        unicode_escapes = F.regexp_replace(
            F.hex(F.encode(token, "UTF-16BE")), "(.{4})", r"\\u$1"
        )
        return (
            F.when(token.startswith("\\u"), F.lower(token))
            .when(F.ascii(token).between(ord(" "), ord("~")), token)
            .otherwise(F.lower(unicode_escapes))
        )

    return F.concat(
        F.lit("{"), F.array_join(F.transform(tokens, escape_token), ""), F.lit("}")
    )


def _to_json_string(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _stringify_field(payload: bytes, key: str) -> str | None:
    try:
        # ``int`` rejects NaN and Infinity, which are not valid JSON.
        message = json.loads(payload.decode(errors="replace"), parse_constant=int)
        text = str(message[key])
    except (ValueError, RecursionError, KeyError, TypeError):
        return None
    return text.encode(errors="replace").decode()


def _parse_json(document: Column, keys: Sequence[str]) -> Column:
    fields = ", ".join([*(f"`{key}`: variant" for key in keys), "_seal: string"])
    return F.from_json(
        document,
        f"items array<struct<{fields}>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )


def _string_or_null(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast(STRING))
