"""Type tests and typed reads of raw JSON values held as VARIANT.

Landed records keep every field as a VARIANT until validation, so a rule can
tell a JSON integer from a decimal, a numeric string, a boolean, a JSON null
and an absent key.  Absent keys read as SQL NULL; JSON null is a VARIANT null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


#: Decimal notation with optional sign, exponent and white space around it; type suffixes and hexadecimal are not numbers.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def vtype(v: Column) -> Column:
    """The JSON type name of a value (``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``STRING``, ``BOOLEAN``, ``VOID``...)."""
    return F.schema_of_variant(v)


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``); SQL NULL when a key on the way is absent."""
    return F.try_variant_get(v, path, "variant")


def is_absent(v: Column) -> Column:
    return v.isNull()


def is_json_null(v: Column) -> Column:
    return v.isNotNull() & F.is_variant_null(v)


def is_missing(v: Column) -> Column:
    """Absent or JSON null."""
    return v.isNull() | F.is_variant_null(v)


def _t(v: Column, t: Column | None) -> Column:
    return vtype(v) if t is None else t


def is_string(v: Column, t: Column | None = None) -> Column:
    return F.coalesce(_t(v, t) == F.lit("STRING"), F.lit(False))


def is_integer(v: Column, t: Column | None = None) -> Column:
    return F.coalesce(_t(v, t).isin(*_INT_TYPES), F.lit(False))


def is_boolean(v: Column, t: Column | None = None) -> Column:
    return F.coalesce(_t(v, t) == F.lit("BOOLEAN"), F.lit(False))


def is_number(v: Column, t: Column | None = None) -> Column:
    """A JSON number: integer, decimal or floating point (booleans are not numbers)."""
    t = _t(v, t)
    return F.coalesce(t.isin(*_INT_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit(False))


def as_string(v: Column, t: Column | None = None) -> Column:
    """The value if it is a JSON string, else null."""
    return F.when(is_string(v, t), F.try_variant_get(v, "$", "string"))


def as_int(v: Column, dtype: str = "int", t: Column | None = None) -> Column:
    """The value if it is a JSON integer that fits ``dtype``, else null."""
    return F.when(is_integer(v, t), F.try_variant_get(v, "$", dtype))


def as_double(v: Column, t: Column | None = None) -> Column:
    """The value if it is a JSON number (integers included) and not NaN, else null."""
    d = F.when(is_number(v, t), F.try_variant_get(v, "$", "double"))
    return F.when(~F.isnan(d), d)


def as_boolean(v: Column, t: Column | None = None) -> Column:
    return F.when(is_boolean(v, t), F.try_variant_get(v, "$", "boolean"))


def is_empty_string(v: Column, t: Column | None = None) -> Column:
    return is_string(v, t) & (F.try_variant_get(v, "$", "string") == F.lit(""))


def present_nonempty(v: Column, t: Column | None = None) -> Column:
    """Present, not JSON null and not the empty string."""
    return ~is_missing(v) & ~is_empty_string(v, t)


def numeric_value(v: Column, t: Column | None = None) -> Column:
    """A JSON number, or a string that parses as a number; NaN and other text give null."""
    text = F.try_variant_get(v, "$", "string")
    d = F.when(is_number(v, t), F.try_variant_get(v, "$", "double")).when(
        is_string(v, t) & text.rlike(NUMBER_TEXT), text.try_cast("double")
    )
    return F.when(~F.isnan(d), d)


def repaired_count(v: Column, t: Column | None = None) -> Column:
    """A non-negative integer from a JSON integer, a decimal (truncated toward zero) or an integer string.

    Booleans, other text, '' and missing values give null, as do negatives; 0 stays.
    """
    n = (
        F.when(is_integer(v, t), F.try_variant_get(v, "$", "bigint"))
        .when(is_number(v, t), F.try_variant_get(v, "$", "double").try_cast("bigint"))
        .when(is_string(v, t), F.try_variant_get(v, "$", "string").try_cast("bigint"))
    )
    return F.when(n >= 0, n.try_cast("int"))


def numeric_key(v: Column, t: Column | None = None) -> Column:
    """The value as an exact number for equality across JSON number types; null for non-numbers.

    A number with a fraction equals no integer and has no key either.
    """
    exact = F.when(is_number(v, t), F.try_variant_get(v, "$", "decimal(38,18)"))
    return F.when(exact == F.floor(exact), exact)
