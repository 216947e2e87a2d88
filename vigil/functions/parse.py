"""Decoding of text columns: text timestamps, JSON checks and lenient integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text timestamp forms, both UTC: '2026-11-30 23:59:59' and
# '2026-11-30T23:59:59[.fff]Z'. Anything else reads as NULL.
_PLAIN_TS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_ISO_TS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"


def text_timestamp(c: Column) -> Column:
    """Read a UTC text timestamp; unreadable text (and impossible dates) give NULL."""
    plain = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    iso = F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"))
    return F.when(c.rlike(_PLAIN_TS), plain).when(c.rlike(_ISO_TS), iso).cast("timestamp")


_END = "<end of text>"


def json_value(c: Column) -> Column:
    """The one JSON value of a text as a variant; NULL for anything more or less.

    The parser stops after the first value. Read as the first element of an array that must go on with an end mark,
    text after the value breaks the array or moves the mark.
    """
    v = F.try_parse_json(F.concat(F.lit("["), c, F.lit(f',"{_END}"]')))
    return F.when(F.try_variant_get(v, "$[1]", "string") == _END, F.try_variant_get(v, "$[0]", "variant"))


def json_kind(c: Column) -> Column:
    """Top-level kind of JSON text: OBJECT, ARRAY, STRING, a number type, BOOLEAN, VOID; NULL if not JSON."""
    v = json_value(c)
    return F.when(v.isNotNull(), F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0))


def is_json(c: Column) -> Column:
    """True when the text is one valid JSON value (NULL text is not JSON)."""
    return json_value(c).isNotNull()


def is_json_object(c: Column) -> Column:
    return F.coalesce(json_kind(c) == "OBJECT", F.lit(False))


def string_array(c: Column) -> Column:
    """Decode a JSON array of strings; anything else (a NULL element included) gives NULL."""
    v = json_value(c)
    ok = F.schema_of_variant(v).isin("ARRAY<STRING>", "ARRAY<VOID>")
    arr = F.from_json(c, "array<string>")
    return F.when(ok & ~F.exists(arr, lambda x: x.isNull()), arr)


def answer_map(c: Column) -> Column:
    """Decode a JSON object into ``map<string, variant>`` (NULL when not an object); of a repeated key, the last counts."""
    return F.when(is_json_object(c), F.try_variant_get(json_value(c), "$", "map<string,variant>"))


_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
_HEX_TEXT = r"^[\s\u00a0\ufeff]*([+-]?)0[xX]([0-9a-fA-F]+)"
_DEC_TEXT = r"^[\s\u00a0\ufeff]*([+-]?[0-9]+)"


def lenient_int(v: Column) -> Column:
    """Integer read of one JSON answer value, the way a lenient ``parseInt`` reads it.

    A JSON number gives its integer part. A JSON string skips leading white
    space, then reads ``0x`` + hex digits (optionally signed) or an optionally
    signed run of decimal digits, ignoring trailing junk. NULL, absent values,
    other text and other JSON types give NULL.
    """
    kind = F.schema_of_variant(v)
    number = F.try_variant_get(v, "$", "double")
    text = F.try_variant_get(v, "$", "string")
    hex_digits = F.regexp_extract(text, _HEX_TEXT, 2)
    hex_sign = F.when(F.regexp_extract(text, _HEX_TEXT, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hex_value = (F.conv(hex_digits, 16, 10)).try_cast("bigint")
    dec_value = (F.regexp_extract(text, _DEC_TEXT, 1)).try_cast("bigint")
    from_text = F.when(hex_digits != "", hex_value * hex_sign).when(text.rlike(_DEC_TEXT), dec_value)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(kind.rlike(_NUMERIC), (F.when(F.abs(number) < 9.2e18, number)).try_cast("bigint"))
        .when(kind == "STRING", from_text)
    )
