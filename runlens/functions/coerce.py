"""Typed reads of JSON fields held in a variant, with the loader's defaults.

Clients send scalars in several spellings (``12``, ``12.0``, ``"12"``,
``true``, ``"TRUE"``, ``1``). These helpers turn one variant field into the
warehouse type and also expose how the value was spelled, for data-quality
reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string that holds a number (optional sign, digits, optional fraction and
# exponent, optional surrounding white space).
_NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Epoch seconds representable as a timestamp (years 1 to 9999).
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799


def field(value: Column, path: str) -> Column:
    """The variant at ``path`` below a wrapped line value (``$.v`` prefix)."""
    return F.try_variant_get(value, "$.v" + path, "variant")


def kind(x: Column, schema: Column | None = None) -> Column:
    """JSON kind of a variant field: missing, null, boolean, integer (written
    without decimal point or exponent), decimal (written with one), string,
    array or object. ``schema`` may pass a precomputed ``schema_of_variant``."""
    s = F.schema_of_variant(x) if schema is None else schema
    return (F.when(x.isNull(), F.lit("missing"))
            .when(s == "VOID", F.lit("null"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s == "BIGINT", F.lit("integer"))
            .when(s.startswith("DECIMAL") | (s == "DOUBLE") | (s == "FLOAT"), F.lit("decimal"))
            .when(s == "STRING", F.lit("string"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("object")))


def as_text(x: Column, line: Column, key: str) -> Column:
    """String field: strings exactly, numbers and booleans as their JSON
    text, absent or null as NULL. A variant keeps a number's value but not its
    spelling (1.10, 1e3), so that is taken from the ``line`` behind ``key``."""
    text = F.try_variant_get(x, "$", "string")
    written = F.regexp_extract(line, rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    same = written.try_cast("double") == text.try_cast("double")
    # One condition inside the other: only lines with a number here are searched.
    return F.when(text.rlike(r"^-?([0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|Infinity)$"), F.when(same, written).otherwise(text)).otherwise(text)


def _number(x: Column, k: Column) -> Column:
    """Numeric value as double from a JSON number or a numeric string."""
    text = F.try_variant_get(x, "$", "string")
    from_text = F.when(text.rlike(_NUMERIC_TEXT), F.trim(text).try_cast("double"))
    return (F.when(k.isin("integer", "decimal"), F.try_variant_get(x, "$", "double"))
            .when(k == "string", from_text))


def as_flag(x: Column, k: Column | None = None) -> Column:
    """Boolean field: true for JSON true, the string true in any case, or the
    number 1; false otherwise (missing included)."""
    k = kind(x) if k is None else k
    text = F.try_variant_get(x, "$", "string")
    num = F.try_variant_get(x, "$", "double")
    truthy = (((k == "boolean") & (text == "true"))
              | ((k == "string") & (F.lower(text) == "true"))
              | (k.isin("integer", "decimal") & (num == F.lit(1.0))))
    return F.coalesce(truthy, F.lit(False))


def flag_usable(x: Column, k: Column) -> Column:
    """Whether a present boolean field carries a readable flag value."""
    text = F.lower(F.try_variant_get(x, "$", "string"))
    num = F.try_variant_get(x, "$", "double")
    return ((k == "boolean")
            | ((k == "string") & text.isin("true", "false"))
            | (k.isin("integer", "decimal") & num.isin(0.0, 1.0)))


def int_value(x: Column, k: Column | None = None) -> Column:
    """Integer field rounded half to even, or NULL when not usable."""
    k = kind(x) if k is None else k
    num = _number(x, k)
    whole = F.bround(num, 0)
    return F.when(whole.between(F.lit(-2147483648.0), F.lit(2147483647.0)), whole).try_cast("int")


def as_int(x: Column, k: Column | None = None) -> Column:
    """Integer field with default 0."""
    return F.coalesce(int_value(x, k), F.lit(0))


def as_epoch_ts(x: Column, k: Column | None = None) -> Column:
    """Timestamp from epoch seconds (number or numeric string) with
    microsecond precision, else NULL."""
    k = kind(x) if k is None else k
    text = F.try_variant_get(x, "$", "string")
    seconds = (F.when(k.isin("integer", "decimal"), F.try_variant_get(x, "$", "decimal(38,6)"))
               .when((k == "string") & text.rlike(_NUMERIC_TEXT),
                     F.trim(text).try_cast("decimal(38,6)")))
    ok = (seconds >= F.lit(_MIN_EPOCH)) & (seconds <= F.lit(_MAX_EPOCH))
    return F.when(ok, F.timestamp_seconds(seconds.cast("decimal(18,6)")))
