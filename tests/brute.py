"""A brute-force column profile in plain Python, to check the Spark passes against.

It reads a table with pyarrow and walks every cell: no Spark, no sorting
tricks, no sketches.  Only for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import re
import statistics
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NUMERIC = (pa.types.is_integer, pa.types.is_floating, pa.types.is_decimal)


def is_numeric(t: pa.DataType) -> bool:
    return any(f(t) for f in NUMERIC)


def java_double(v: float, single: bool = False) -> str:
    """Text of a double (or, with ``single``, a float) as Spark prints it."""
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "-0.0" if math.copysign(1, v) < 0 else "0.0"
    shortest = np.format_float_positional(np.float32(v), unique=True) if single else repr(v)
    if 1e-3 <= abs(v) < 1e7:
        r = decimal.Decimal(shortest).normalize()
        text = format(r, "f")
        return text if "." in text else text + ".0"
    sign, digits, exp = decimal.Decimal(shortest).normalize().as_tuple()
    ds = "".join(map(str, digits))
    e = exp + len(ds) - 1
    mant = ds[0] + "." + (ds[1:] or "0")
    return ("-" if sign else "") + f"{mant}E{e}"


def missing(v, t: pa.DataType) -> bool:
    if v is None:
        return True
    if pa.types.is_floating(t):
        return math.isnan(v)
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return re.fullmatch(r"[ \t\n\x0b\f\r]*[+-]?nan[ \t\n\x0b\f\r]*", v, re.I) is not None
    return False


def _json(v, t: pa.DataType) -> str:
    """Compact JSON as Spark writes it: NULL struct fields omitted, numbers as Spark prints them."""
    if v is None:
        return "null"
    if pa.types.is_struct(t):
        inner = [f"{json.dumps(f.name)}:{_json(v[f.name], f.type)}" for f in t if v[f.name] is not None]
        return "{" + ",".join(inner) + "}"
    if pa.types.is_list(t):
        return "[" + ",".join(_json(e, t.value_type) for e in v) + "]"
    if pa.types.is_map(t):
        return "{" + ",".join(f"{json.dumps(k)}:{_json(x, t.item_type)}" for k, x in v) + "}"
    if pa.types.is_floating(t):
        return java_double(float(v), single=pa.types.is_float32(t))
    if pa.types.is_boolean(t):
        return "true" if v else "false"
    if pa.types.is_integer(t):
        return str(v)
    return json.dumps(str(v) if not isinstance(v, str) else v, ensure_ascii=False)


def text(v, t: pa.DataType) -> str | None:
    """Standard text form of a cell."""
    if v is None:
        return None
    if pa.types.is_floating(t):
        return java_double(float(v), single=pa.types.is_float32(t))
    if pa.types.is_boolean(t):
        return "true" if v else "false"
    if pa.types.is_timestamp(t):
        base = v.strftime("%Y-%m-%d %H:%M:%S")
        return base + ("." + f"{v.microsecond:06d}".rstrip("0") if v.microsecond else "")
    if pa.types.is_date(t):
        return v.isoformat()
    if pa.types.is_binary(t):
        return v.hex().upper()
    if pa.types.is_struct(t) or pa.types.is_list(t) or pa.types.is_map(t):
        return _json(v, t)
    return str(v)


def _norm(v, t: pa.DataType):
    """A hashable value equal exactly when the profiler calls two cells equal."""
    if v is None:
        return None
    if pa.types.is_floating(t):
        return "NaN" if math.isnan(v) else float(v) + 0.0
    if pa.types.is_list(t):
        return ("list", tuple(_norm(e, t.value_type) for e in v))
    if pa.types.is_struct(t):
        return ("struct", tuple(_norm(v[f.name], f.type) for f in t))
    if pa.types.is_map(t):
        return ("map", tuple(sorted((k, _norm(x, t.item_type)) for k, x in v)))
    return v


def _order(v, t: pa.DataType):
    """Sort key in Spark's order for the type (NULL elements first)."""
    if pa.types.is_list(t):
        return tuple((0,) if e is None else (1, _order(e, t.value_type)) for e in v)
    if pa.types.is_struct(t):
        return tuple((0,) if v[f.name] is None else (1, _order(v[f.name], f.type)) for f in t)
    if pa.types.is_floating(t):
        return float(v) + 0.0
    return v


def profile(path: str) -> dict[str, dict]:
    table = pq.read_table(path)
    n_rows = table.num_rows
    out = {}
    for i, field in enumerate(table.schema):
        t = field.type
        values = table.column(i).to_pylist()
        present = [v for v in values if not missing(v, t)]
        counts = Counter(_norm(v, t) for v in values)
        row = {
            "ordinal": i + 1,
            "present_count": len(present),
            "missing_count": n_rows - len(present),
            "fill_pct": 100.0 * len(present) / n_rows if n_rows else None,
            "distinct_count": sum(1 for k in counts if k is not None),
            "duplicate_count": sum(c for c in counts.values() if c > 1),
            "min_value": None,
            "max_value": None,
            "min_length": None,
            "max_length": None,
            "mean": None,
            "stddev": None,
            "variance": None,
            "median": None,
        }
        if present and not pa.types.is_map(t):
            row["min_value"] = text(min(present, key=lambda v: _order(v, t)), t)
            row["max_value"] = text(max(present, key=lambda v: _order(v, t)), t)
            if pa.types.is_floating(t):
                single = pa.types.is_float32(t)
                row["min_value"] = java_double(min(float(v) for v in present) + 0.0, single)
                row["max_value"] = java_double(max(float(v) for v in present) + 0.0, single)
        if present:
            lengths = [len(v) if pa.types.is_binary(t) else len(text(v, t)) for v in present]
            row["min_length"], row["max_length"] = min(lengths), max(lengths)
        if is_numeric(t) and present:
            xs = [float(v) for v in present]
            row["mean"] = statistics.fmean(xs)
            row["median"] = statistics.median(xs)
            if len(xs) > 1:
                row["variance"] = statistics.variance(xs)
                row["stddev"] = math.sqrt(row["variance"])
        out[field.name] = row
    return out


def distinct_rows(path: str, key: list[str]) -> int:
    table = pq.read_table(path)
    cols = [(table.column(i).to_pylist(), f.type) for i, f in enumerate(table.schema) if f.name not in key]
    if not cols:
        return 1 if table.num_rows else 0
    return len({tuple(_norm(vals[r], t) for vals, t in cols) for r in range(table.num_rows)})


def utc(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(dt.timezone.utc)
