"""Column expressions over payload bytes and JSON text, all evaluated in the JVM.

* :func:`with_single_json_value` is the strict check of the hot path: the
  payload must be exactly one JSON value, optionally surrounded by JSON white
  space; the value is kept as a variant, readable by path.
* The cold path reads the first JSON value at the start of the text and
  ignores what follows; it uses ``from_json`` (see
  :mod:`pulsegrid.operators.readings`) with the patterns and type tests here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.metrics import counted

# A JSON number under RFC 8259: optional minus, integer part without leading
# zeros, optional fraction, optional exponent; no spaces.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# A number as the value of a key that is read as text. What follows it shows
# that the number is complete, so quoting it never makes a broken payload valid.
TEXT_KEY_NUMBER = (
    r'("(?:sensor_id|sensorId|timestamp)"[ \t\r\n]*:[ \t\r\n]*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[ \t\r\n]*[,}])"
)

# JSON white space before a value.
OBJECT_START = r"^[ \t\r\n]*\{"

# A complete JSON scalar at the start of the text: the integer part of a
# number, a literal or a whole string (anything may follow it).
SCALAR_START = (
    r'^[ \t\r\n]*(-?[0-9]|true|false|null|"([^"\\\x00-\x1f]|\\(["\\/bfnrt]|u[0-9a-fA-F]{4}))*")'
)


def decode_utf8(data: Column) -> Column:
    """Payload bytes as text, or NULL when they are not valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def has_text_key_number(payload: Column) -> Column:
    """Whether a sensor id or timestamp may be written as a number."""
    return payload.rlike(TEXT_KEY_NUMBER)


def numbers_as_text(payload: Column) -> Column:
    """The payload with quotes around sensor ids and timestamps that are numbers.

    JSON readers return a number's value, not its spelling: ``20.50`` would read
    back as ``20.5`` and merge with another sensor. Quoted, it stays as written.
    """
    return F.regexp_replace(payload, TEXT_KEY_NUMBER, '$1"$2"')


def starts_with_object(payload: Column) -> Column:
    return payload.startswith("{") | payload.rlike(OBJECT_START)


def json_type(value: Column) -> Column:
    """Type name of a variant: STRING, BIGINT, DOUBLE, DECIMAL(p,s), BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(value)


def is_number_type(type_name: Column) -> Column:
    return type_name.isin("BIGINT", "DOUBLE", "FLOAT") | type_name.startswith("DECIMAL")


def is_container_type(type_name: Column) -> Column:
    return type_name.startswith("OBJECT") | type_name.startswith("ARRAY")


def numeric_text(text: Column) -> Column:
    """``text`` as a double when it is exactly a JSON number, else NULL."""
    return F.when(text.rlike(JSON_NUMBER), text.try_cast("double"))


def truncate_to_int(value: Column) -> Column:
    """A double truncated toward zero, NULL outside the int range."""
    return F.when(
        (value > F.lit(-2147483649.0)) & (value < F.lit(2147483648.0)), value.cast("int")
    )


def with_single_json_value(df: DataFrame, payload_col: str = "payload", out_col: str = "_value") -> DataFrame:
    """Add ``out_col``, the variant of ``payload_col`` when it is exactly one JSON value.

    The variant parser ignores text after the first value, so the text is
    parsed inside an array and, when it holds a closing bracket, inside an
    object as well. Trailing text that survives the array wrapper has to start
    with ``]``, which breaks the object wrapper, so only a single value passes
    both. Each parse sits in its own projection so it runs once per row, and
    the session setting that keeps the last of repeated keys is applied (it is
    read when the plan is analysed).
    """
    from pulsegrid.session import prepare_session

    prepare_session(df.sparkSession)
    keep = [F.col(c) for c in df.columns]
    p = F.col(payload_col)
    wrapped = df.select(*keep, F.try_parse_json(F.concat(F.lit("["), p, F.lit("]"))).alias("_in_array"))
    arr = F.col("_in_array")
    first = wrapped.select(
        *keep,
        F.try_variant_get(arr, "$[0]", "variant").alias("_first"),
        F.try_variant_get(arr, "$[1]", "variant").isNull().alias("_no_second"),
    )
    single = F.col("_first").isNotNull() & F.col("_no_second")
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), p, F.lit("}")))
    closed = (F.instr(p, "]") == 0) | in_object.isNotNull()
    checked = first.select(*keep, F.when(single & closed, F.col("_first")).alias(out_col))
    return counted(checked, "json_checked", F.count(out_col).alias("valid"))
