"""Per-cell expressions chosen by column type.

Every metric in the library is built from four questions asked of a cell:

* is it missing?                      -> :func:`missing`
* which cells hold the same value?    -> :func:`value_key` (and :func:`grouping_form`)
* what is its standard text form?     -> :func:`text_form`
* how long is that text?              -> :func:`text_length`

The answers depend on the column's Spark type, so each function dispatches on
``DataType`` once, on the driver, and returns a plain Column expression that
stays inside whole-stage code generation.  No expression here raises under ANSI
mode for any input value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How timestamps inside arrays, structs and maps are written as JSON and read back: in UTC, to the microsecond.
JSON_TIMES = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def kind(dt: T.DataType) -> str:
    """Coarse type family used for dispatch."""
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return "float"
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integral"
    if isinstance(dt, T.DecimalType):
        return "decimal"
    if isinstance(dt, (T.StringType, T.CharType, T.VarcharType)):
        return "string"
    if isinstance(dt, T.BinaryType):
        return "binary"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, T.DateType):
        return "date"
    if isinstance(dt, T.TimestampNTZType):
        return "timestamp_ntz"
    if isinstance(dt, T.TimestampType):
        return "timestamp"
    if isinstance(dt, T.ArrayType):
        return "array"
    if isinstance(dt, T.StructType):
        return "struct"
    if isinstance(dt, T.MapType):
        return "map"
    if isinstance(dt, T.NullType):
        return "null"
    if type(dt).__name__ == "VariantType":
        return "variant"
    return "other"


def is_numeric(dt: T.DataType) -> bool:
    """Integer, floating and decimal types receive numeric statistics."""
    return kind(dt) in ("float", "integral", "decimal")


def is_compat_numeric(dt: T.DataType) -> bool:
    """The narrower numeric set of the compatibility mode: int, bigint, float, double."""
    return isinstance(dt, (T.IntegerType, T.LongType, T.FloatType, T.DoubleType))


def _contains(dt: T.DataType, families: tuple[str, ...]) -> bool:
    k = kind(dt)
    if k in families:
        return True
    if k == "array":
        return _contains(dt.elementType, families)
    if k == "struct":
        return any(_contains(f.dataType, families) for f in dt.fields)
    if k == "map":
        return _contains(dt.keyType, families) or _contains(dt.valueType, families)
    return False


def has_fixed_width_buffer(dt: T.DataType) -> bool:
    """Whether ``min``/``max`` of the type keep a fixed-width buffer, so the
    aggregate can run as a code-generated hash aggregate (strings, binary,
    nested values and decimals wider than 18 digits cannot)."""
    if isinstance(dt, T.DecimalType):
        return dt.precision <= 18
    return kind(dt) in ("float", "integral", "boolean", "date", "timestamp", "timestamp_ntz", "null")


def is_orderable(dt: T.DataType) -> bool:
    """Whether min and max exist for the type (maps and variants have no order)."""
    return kind(dt) not in ("null", "other") and not _contains(dt, ("map", "variant"))


# Text that reads as NaN: optional sign, any letter case, surrounding whitespace.
NAN_TEXT_PATTERN = r"^[+-]?[Nn][Aa][Nn]$"
_WHITE = " \t\n\x0b\f\r"


def is_nan_text(c: Column) -> Column:
    """True when a non-NULL string reads as NaN once trimmed, in any letter case."""
    trimmed = F.btrim(c, F.lit(_WHITE))
    # What is left of long text is not searched: 'NaN' with a sign has four bytes.
    return (F.octet_length(trimmed) <= 4) & trimmed.rlike(NAN_TEXT_PATTERN)


def missing(c: Column, dt: T.DataType) -> Column:
    """Missing cell: NULL; NaN in a float column; a string reading as NaN.

    Never NULL itself.  Empty strings, empty arrays, structs of NULLs and
    infinities are present.
    """
    k = kind(dt)
    if k == "null":
        return F.lit(True)
    if k == "float":
        return c.isNull() | F.isnan(c)
    if k == "string":
        return c.isNull() | is_nan_text(c)
    return c.isNull()


def _zero(dt: T.DataType) -> Column:
    return F.lit(0).cast(dt)


def grouping_form(c: Column, dt: T.DataType) -> Column:
    """A groupable value equal for cells the profiler treats as equal.

    ``-0.0`` becomes ``0.0`` and every NaN the same NaN, at any nesting depth;
    maps become their entries sorted by key (maps are not groupable and their
    entry order is not part of their content); variants become JSON.
    """
    k = kind(dt)
    if k == "float":
        return F.when(F.isnan(c), F.lit(float("nan")).cast(dt)).otherwise(c + _zero(dt))
    if k == "variant":
        return F.to_json(c)
    if k == "array":
        if _contains(dt.elementType, ("float", "map", "variant")):
            return F.transform(c, lambda x: grouping_form(x, dt.elementType))
        return c
    if k == "struct":
        if _contains(dt, ("float", "map", "variant")):
            parts = [grouping_form(c.getField(f.name), f.dataType).alias(f.name) for f in dt.fields]
            return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*parts))
        return c
    if k == "map":
        entries = F.map_entries(c)
        if _contains(dt.keyType, ("float", "map", "variant")) or _contains(
            dt.valueType, ("float", "map", "variant")
        ):
            entries = F.transform(
                entries,
                lambda e: F.struct(
                    grouping_form(e.getField("key"), dt.keyType).alias("key"),
                    grouping_form(e.getField("value"), dt.valueType).alias("value"),
                ),
            )
        return F.array_sort(entries)
    return c


#: Texts and binary values of more bytes are compared by digest.
LONG_BYTES = 64


def short_form(c: Column, dt: T.DataType) -> Column:
    """:func:`grouping_form` of bounded size for texts and binary values, however long they are.

    A long one becomes a mark and its SHA-256 digest, 65 bytes, so that it equals
    no value that is short enough to stay as it is.
    """
    if kind(dt) not in ("string", "binary"):
        return grouping_form(c, dt)
    digest = F.concat(F.lit("#"), F.sha2(c.cast("binary"), 256))
    return F.when(F.octet_length(c) > LONG_BYTES, digest.cast("binary") if kind(dt) == "binary" else digest).otherwise(c)


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 digest, 32 bytes, of a record given by the :func:`value_key` of every cell; NULL differs from every text."""
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(F.lit(""), *parts).cast("binary"), 256))


def text_form(c: Column, dt: T.DataType) -> Column:
    """Standard text form of a value.

    Numbers as Spark prints them (``90.0``, floats in shortest form, decimals
    with their full scale); dates ``yyyy-MM-dd``; timestamps as the UTC wall
    clock ``yyyy-MM-dd HH:mm:ss`` plus a non-zero fraction without trailing
    zeros; binary as upper-case hex; arrays, structs and maps as compact JSON
    (NULL struct fields omitted, map entries in stored order).
    """
    k = kind(dt)
    if k == "string":
        return c
    if k == "timestamp":
        # Adding the instant's microseconds to a zone-less epoch renders the UTC
        # wall clock whatever the session time zone is.
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch).cast("string")
    if k == "binary":
        return F.hex(c)
    if k in ("array", "struct", "map", "variant"):
        return F.to_json(c, JSON_TIMES)
    if k == "null":
        return F.lit(None).cast("string")
    return c.cast("string")


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text_form_sql(ref: str, dt: T.DataType) -> str:
    """:func:`text_form` as SQL text over the column reference ``ref``.

    Used where many expressions are built at once: one parsed SQL expression
    costs one round trip to the JVM instead of one per function call.
    """
    k = kind(dt)
    if k == "string":
        return ref
    if k == "timestamp":
        return (
            f"CAST(timestampadd(MICROSECOND, unix_micros({ref}), "
            "CAST('1970-01-01 00:00:00' AS TIMESTAMP_NTZ)) AS STRING)"
        )
    if k == "binary":
        return f"hex({ref})"
    if k in ("array", "struct", "map", "variant"):
        options = ", ".join(f"{sql_string(name)}, {sql_string(value)}" for name, value in JSON_TIMES.items())
        return f"to_json({ref}, map({options}))"
    if k == "null":
        return "CAST(NULL AS STRING)"
    return f"CAST({ref} AS STRING)"


def value_key(c: Column, dt: T.DataType) -> Column:
    """Text that is equal exactly when two cells are equal; NULL stays NULL.

    It doubles as the display form of the value: floats print normalised
    (``-0.0`` as ``0.0``), maps print with entries sorted by key.
    """
    k = kind(dt)
    if k == "float":
        return text_form(grouping_form(c, dt), dt)
    if k == "map":
        return F.to_json(F.map_from_entries(grouping_form(c, dt)), JSON_TIMES)
    if k in ("array", "struct", "variant"):
        return F.to_json(grouping_form(c, dt) if k != "variant" else c, JSON_TIMES)
    return text_form(c, dt)


def text_length(c: Column, dt: T.DataType) -> Column:
    """Length of the standard text form in characters (binary: in bytes)."""
    if kind(dt) == "binary":
        return F.length(c).cast("bigint")
    return F.length(text_form(c, dt)).cast("bigint")


def order_form(c: Column, dt: T.DataType) -> Column:
    """Value compared by min and max: floats with ``-0.0`` folded into ``0.0``."""
    if kind(dt) == "float":
        return c + _zero(dt)
    return c


def as_double(c: Column, dt: T.DataType) -> Column:
    """Numeric value as a double for statistics (``-0.0`` folded into ``0.0``)."""
    return c.cast("double") + F.lit(0.0)
