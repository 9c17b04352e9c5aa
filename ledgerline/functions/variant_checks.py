"""Strict checks of JSON messages with Spark's VARIANT type.

``try_parse_json`` keeps every number exactly (integers, decimals up to 38 digits) and records
each value's JSON type, so one parse per message answers every question validation asks: is it
one complete object, which fields does it hold, is each field of the right kind, does a number
fit its column. Everything runs in the JVM; no Python touches a record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a whole number and of a decimal number, possibly quoted in the message.
INT_TEXT = r"^[+-]?[0-9]+$"
_PLAIN_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_EXPONENT_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+$"


def parse_before(value: Column, last: Column) -> Column:
    """The message and the number ``last`` as one VARIANT array, null when the message is not
    valid JSON (truncated, empty, duplicate keys).

    A parser stops after the first complete value, so text after it would go unseen; in an array
    that text breaks the array or adds elements. White space after the message is harmless.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), last.cast("string"), F.lit("]")))


def only_one_before(array: Column, last: Column) -> Column:
    """Whether an array of :func:`parse_before` holds one message and then ``last``, no more."""
    return ((F.try_variant_get(array, "$[1]", "bigint") == last)
            & F.try_variant_get(array, "$[2]", "variant").isNull())


def field(v: Column, name: str) -> Column:
    """A field of an object as VARIANT; null when the field is absent."""
    return F.variant_get(v, f"$.{name}", "variant")


def as_object(v: Column) -> Column:
    """The object as map<string, variant>; null when ``v`` is not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """The value as array<variant>; null when it is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def kind(x: Column) -> Column:
    """JSON kind of a scalar value: STRING, VOID (null), BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    OBJECT<...>, ARRAY<...>; null when absent."""
    return F.schema_of_variant(x)


def text(x: Column) -> Column:
    """The value as text: strings as written, numbers in their exact decimal spelling."""
    return F.try_variant_get(x, "$", "string")


def is_absent_or_null(x: Column) -> Column:
    return x.isNull() | F.is_variant_null(x)


def is_text_or_null(x: Column) -> Column:
    return is_absent_or_null(x) | (kind(x) == F.lit("STRING"))


def is_text(x: Column) -> Column:
    return x.isNotNull() & (kind(x) == F.lit("STRING"))


def _numeric_text(x: Column) -> Column:
    """Text of a number or of a quoted number; null for any other kind."""
    k = kind(x)
    is_number = (k == F.lit("STRING")) | (k == F.lit("BIGINT")) | k.startswith("DECIMAL") | (
        k == F.lit("DOUBLE"))
    return F.when(is_number, F.trim(text(x)))


def integer_value(x: Column, spark_type: str) -> Column:
    """A whole number (possibly quoted) as ``spark_type``; null when absent, null, not a whole
    number, or out of range. Use :func:`integer_ok` to tell those apart."""
    t = _numeric_text(x)
    return F.when(t.rlike(INT_TEXT), t.try_cast(spark_type))


def integer_ok(x: Column, spark_type: str) -> Column:
    """True when the field is absent, null, or a whole number that fits ``spark_type``."""
    return is_absent_or_null(x) | integer_value(x, spark_type).isNotNull()


def decimal_from_text(t: Column, precision: int = 24, scale: int = 16) -> Column:
    """Numeric text as decimal(precision, scale), exactly; null when it is not a number, has
    more than ``scale`` places or more than ``precision - scale`` integer digits."""
    dtype = f"decimal({precision},{scale})"
    wide = f"decimal(38,{min(scale + 4, 37)})"
    frac = F.regexp_extract(t, r"\.([0-9]*)$", 1)
    plain = F.when(t.rlike(_PLAIN_DECIMAL_TEXT) & (F.length(frac) <= F.lit(scale)),
                   t.try_cast(dtype))
    # Exponent spelling (1.0E-7): exact when the wide value survives the narrowing unchanged.
    narrow_value = t.try_cast(dtype)
    exponent = F.when(t.rlike(_EXPONENT_DECIMAL_TEXT)
                      & (t.try_cast(wide) == narrow_value.cast(wide)), narrow_value)
    return F.coalesce(plain, exponent)


def decimal_value(x: Column, precision: int = 24, scale: int = 16) -> Column:
    """A number (possibly quoted) as decimal(precision, scale), exactly; null when absent, null,
    not a number, with more than ``scale`` places or more than ``precision - scale`` integer
    digits."""
    return decimal_from_text(_numeric_text(x), precision, scale)


def decimal_ok(x: Column, precision: int = 24, scale: int = 16) -> Column:
    return is_absent_or_null(x) | decimal_value(x, precision, scale).isNotNull()


def boolean_ok(x: Column) -> Column:
    return is_absent_or_null(x) | (kind(x) == F.lit("BOOLEAN"))


def unknown_keys(obj_map: Column, known: list[str]) -> Column:
    """Keys of the object that are not in ``known`` (array<string>)."""
    return F.array_except(F.map_keys(obj_map), F.array(*[F.lit(k) for k in known]))


def first_reason(*checks: tuple[Column, str | Column]) -> Column:
    """The message of the first failed check, or null when every check passes.

    Each check is (ok, message); ``ok`` may be null, which counts as a failure.
    """
    expr = None
    for ok, message in reversed(checks):
        msg = F.lit(message) if isinstance(message, str) else message
        expr = F.when(~F.coalesce(ok, F.lit(False)), msg).otherwise(
            expr if expr is not None else F.lit(None).cast("string"))
    return expr
