"""Reading fields out of the JSON payload text ``exts``.

A field is a top-level key read as text: a JSON string gives its value, a JSON number the
text it is written with, and the result is NULL when the payload is NULL, is not exactly one
JSON object, or lacks the key.  A key written twice gives its first value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel import schema

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# A JSON object inside another: its braces, and between them strings or anything but braces.
_INNER_OBJECT = r'(?<=[:,\[\s])\{(?:[^{}"]|"(?:[^"\\]|\\.)*+")*+\}'
_DEPTH = 4


def _one_object(exts: Column) -> Column:
    """Whether nothing follows the first value: as an array with one more element, the text has two."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), exts, F.lit(",0]"))) == 2, F.lit(False))


def _parsed(exts: Column, keys) -> Column:
    """The keys as a struct of strings; NULL unless the text is one JSON object.

    The parser ignores what follows an object, so a text with anything after a brace is also
    counted as the elements of an array.
    """
    struct = F.from_json(exts, ", ".join(f"`{k}` string" for k in keys), _STRICT)
    return F.when(~exts.rlike(r"\}\s*\S") | _one_object(exts), struct)


def _repeats_key(exts: Column) -> Column:
    keys = F.json_object_keys(exts)
    return F.coalesce(F.size(keys) > F.size(F.array_distinct(keys)), F.lit(False))


def _with_numbers(exts: Column) -> Column:
    """The text without inner objects if it may have a number for a value, else NULL."""
    outer = exts
    for _ in range(_DEPTH):
        outer = F.regexp_replace(outer, _INNER_OBJECT, "0")
    return F.when(exts.rlike(r":\s*-?[0-9]"), F.when(exts.rlike(r"(?s)\S\s*\{"), outer).otherwise(exts))


def _field(exts: Column, parsed: Column, repeated: Column, numbers: Column, key: str) -> Column:
    # The parser keeps the last of a repeated key, the path lookup the first.
    value = F.when(repeated & parsed.isNotNull(), F.get_json_object(exts, f"$.{key}")).otherwise(parsed[key])
    # The parser renders numbers anew (1.50 as 1.5); the text has them as written.
    written = F.regexp_extract(numbers, rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    # Casts are kept to fields that have one: each failing cast costs more than parsing the row.
    same = (written != "") & (written.try_cast("double") == value.try_cast("double"))
    return F.when(numbers.isNull(), value).when(same, written).otherwise(value)


def payload_field(exts: Column | str, key: str) -> Column:
    """Top-level key ``key`` of the JSON text ``exts``, as a string."""
    e = _col(exts)
    return _field(e, _parsed(e, [key]), _repeats_key(e), _with_numbers(e), key)


def with_payload(df: DataFrame, keys=schema.PROFILE_KEYS, exts: str = "exts") -> DataFrame:
    """Add one string column per payload key, from a single parse of each row.

    Most rows take their fields as parsed.  Those with numbers or repeated keys are mended in a
    lambda: as plain columns, that code would make one method too long for the JVM to compile.
    """
    e = F.col(exts)
    parsed = df.withColumns({"_parsed": _parsed(e, keys), "_repeated": _repeats_key(e), "_numbers": _with_numbers(e)})
    row = F.struct("_parsed", "_repeated", "_numbers")

    def mended(r):
        return F.struct(*[_field(e, r["_parsed"], r["_repeated"], r["_numbers"], k).alias(k) for k in keys])

    as_parsed = ~F.col("_repeated") & F.col("_numbers").isNull()
    payload = F.when(as_parsed, F.col("_parsed")).otherwise(F.transform(F.array(row), mended)[0])
    fields = parsed.withColumn("_payload", payload).drop("_parsed", "_repeated", "_numbers")
    return fields.withColumns({k: F.col("_payload")[k] for k in keys}).drop("_payload")


def json_object_state(exts: Column | str) -> Column:
    """Classify a payload text: 'missing', 'invalid', 'empty_object' or 'parsed'.

    A text is a valid object when it is exactly one complete JSON object (RFC 8259) with
    optional surrounding white space.  The check uses three built-in parsers:
    ``json_object_keys`` requires a complete top-level object, ``try_parse_json`` rejects
    lenient syntax (single quotes, NaN, leading zeros, control characters), and wrapping the
    text in an array with one more element and counting two rejects anything after the object.
    ``try_parse_json`` refuses repeated keys, which RFC 8259 allows, so such objects are
    accepted on the other two checks.
    """
    e = _col(exts)
    keys = F.json_object_keys(e)
    wrapped = F.concat(F.lit("["), e, F.lit("]"))
    strict = F.try_parse_json(wrapped).isNotNull() | (F.size(keys) > F.size(F.array_distinct(keys)))
    valid = keys.isNotNull() & strict & _one_object(e)
    return (
        F.when(e.isNull(), F.lit("missing"))
        .when(~F.coalesce(valid, F.lit(False)), F.lit("invalid"))
        .when(F.size(keys) == 0, F.lit("empty_object"))
        .otherwise(F.lit("parsed"))
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
