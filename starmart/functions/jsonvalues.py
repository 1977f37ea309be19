"""Typed reads of JSON text with JSON-type checks.

A line or file body is parsed once, into a struct of the declared top-level keys (matched
case-sensitively) or, to see every key, a ``map<string, variant>``.  Each value is a variant
that keeps its JSON type, which
``schema_of_variant`` reports (``BIGINT`` for integers that fit 64 bits, ``DECIMAL``/``DOUBLE``
for other numbers, ``STRING``, ``BOOLEAN``, ``VOID`` for JSON null, ``OBJECT``/``ARRAY``).
Each field is then read only when its JSON type is the declared one, so a wrong type gives
null for that field without touching the rest of the record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space allowed around a JSON object: space, tab, line feed, vertical tab, form feed, return.
SPACE = " \t\n\u000b\f\r"
DIGITS = r"^-?[0-9]+$"


# Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END = "\u0001end"


def parse_object(text: Column, fields: list[str] | None = None) -> Column:
    """A text that is one JSON object as a struct of variants of ``fields`` (missing keys
    null, other keys ignored), or with no ``fields`` as a ``map<string, variant>`` of all its
    keys; null for any other text.

    Spark's parser stops after the first value of a text and ignores what follows.  So the text
    is parsed as the first element of an array, with an end marker as the second: the marker
    arrives only if everything before it is exactly one valid element.
    """
    if fields is None:
        element: T.DataType = T.MapType(T.StringType(), T.VariantType())
    else:
        element = T.StructType([T.StructField(f, T.VariantType()) for f in [*fields, END]])
    core = F.btrim(text, F.lit(SPACE))
    length = F.length(core)
    closed = F.concat(F.lit("["), core, F.lit(',{"\\u0001end":'), length.cast("string"), F.lit("}]"))
    parsed = F.from_json(closed, T.ArrayType(element), STRICT)
    marker = lambda found: F.try_variant_get(F.get(found, F.lit(1))[END], "$", "bigint")
    # the lambda names the parsed value, so that it is computed once
    whole = F.transform(F.array(parsed), lambda p: F.when((F.size(p) == 2) & (marker(p) == length), F.get(p, F.lit(0))))
    return F.when(core.startswith("{") & core.endswith("}"), F.get(whole, F.lit(0)))


def json_type(value: Column) -> Column:
    """The JSON type name of a variant value (null when the key is missing)."""
    return F.schema_of_variant(value)


def digits_to_long(text: Column) -> Column:
    """Text of an optional '-' and digits to bigint; anything else (or overflow) to null."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def read_long(obj: Column, key: str, quoted_ok: bool = False) -> Column:
    """A JSON integer that fits 64 bits; with ``quoted_ok`` also a quoted digit string."""
    v = obj[key]
    t = json_type(v)
    as_long = F.when(t == "BIGINT", F.try_variant_get(v, "$", "bigint"))
    if quoted_ok:
        as_long = as_long.when(t == "STRING", digits_to_long(F.try_variant_get(v, "$", "string")))
    return as_long


def read_double(obj: Column, key: str, quoted_ok: bool = False) -> Column:
    """A JSON number as double; with ``quoted_ok`` also a string holding a number."""
    v = obj[key]
    t = json_type(v)
    is_number = (t == "BIGINT") | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL")
    as_double = F.when(is_number, F.try_variant_get(v, "$", "double"))
    if quoted_ok:
        as_double = as_double.when(
            t == "STRING", F.try_variant_get(v, "$", "string").try_cast("double")
        )
    return as_double


def read_quoted_long(obj: Column, key: str) -> Column:
    """An integer given as a JSON integer or as a string holding one."""
    v = obj[key]
    t = json_type(v)
    s = F.try_variant_get(v, "$", "string")
    return F.when(t == "BIGINT", F.try_variant_get(v, "$", "bigint")).when(
        t == "STRING", F.trim(s).try_cast("bigint")
    )


def read_string(obj: Column, key: str) -> Column:
    """A JSON string, byte for byte; any other JSON type gives null."""
    v = obj[key]
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def read_field(obj: Column, key: str, dtype: T.DataType, quoted_numbers: bool = False) -> Column:
    """Read ``key`` as ``dtype`` with the JSON-type rules above."""
    if isinstance(dtype, T.StringType):
        return read_string(obj, key)
    if isinstance(dtype, T.LongType):
        return read_quoted_long(obj, key) if quoted_numbers else read_long(obj, key)
    if isinstance(dtype, T.DoubleType):
        return read_double(obj, key, quoted_ok=quoted_numbers)
    if isinstance(dtype, T.BooleanType):
        v = obj[key]
        return F.when(json_type(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    raise TypeError(f"unsupported JSON field type {dtype}")


def json_kind(value: Column) -> Column:
    """Coarse JSON kind of a variant value: integer, number, boolean, string, null or other."""
    t = json_type(value)
    return (
        F.when(t == "BIGINT", F.lit("integer"))
        .when((t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL"), F.lit("number"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "VOID", F.lit("null"))
        .otherwise(F.lit("other"))
    )
