"""Column profile: fourteen metrics for every column in a few passes.

* **Pass A** (:func:`scalar_metrics`): one aggregate over the input computes,
  for every column at once, the missing count, min, max, text lengths, mean,
  standard deviation and variance.  ``inline`` turns the single result row
  into one row per column.
* **Pass B** (:func:`value_counts`): every cell is encoded as an equality key,
  all columns are unpivoted into ``(ordinal, value)`` and counted in one
  shuffle.  Duplicate and distinct counts follow from a second, tiny
  aggregation by ordinal.
* **Pass C** (:mod:`tablepulse.operators.ranks`): exact medians.

The passes meet in joins of ``C``-row tables.  ``compat=True`` reproduces the
legacy reporting rules (NaN aggregated, a rank-based median rule, zeros for
not-applicable metrics) for continuity with reports made under those rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablepulse.functions import cells
from tablepulse.operators import ranks
from tablepulse.operators.columns import Field, join_null_safe, materialize, positional

PROFILE_COLUMNS = [
    "ordinal",
    "column_name",
    "data_type",
    "fill_pct",
    "present_count",
    "missing_count",
    "duplicate_count",
    "distinct_count",
    "min_value",
    "max_value",
    "min_length",
    "max_length",
    "stddev",
    "mean",
    "median",
    "variance",
]

ALL_METRICS = frozenset(PROFILE_COLUMNS[3:])

# Columns per pass-A aggregate; wider tables are measured in chunks of this many.
PASS_A_COLUMNS = 24



def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def _stat_numeric(f: Field, compat: bool) -> bool:
    return cells.is_compat_numeric(f.dtype) if compat else cells.is_numeric(f.dtype)


def _aggs_for(f: Field, compat: bool, minmax: bool = True, other: bool = True,
              wanted: frozenset[str] = ALL_METRICS) -> list[Column]:
    """Aggregates of pass A for one column, named ``<metric>_<ordinal>``.

    ``minmax`` selects the min and max, ``other`` everything else, so callers
    can keep variable-width min/max apart from the fixed-width aggregates;
    ``wanted`` leaves out aggregates no requested metric needs.
    """
    i = f.ordinal
    c, dt = f.col, f.dtype
    miss = cells.missing(c, dt)
    keep = c.isNotNull() if compat else ~miss
    out = []
    if other:
        out.append(F.count_if(miss).alias(f"m_{i}"))
    if minmax and cells.is_orderable(dt) and wanted & {"min_value", "max_value"}:
        v = c if compat else cells.order_form(c, dt)
        out.append(F.min(F.when(keep, v)).alias(f"min_{i}"))
        out.append(F.max(F.when(keep, v)).alias(f"max_{i}"))
    if other and cells.kind(dt) != "null" and wanted & {"min_length", "max_length"}:
        out += _length_aggs(f, keep)
    if other and _stat_numeric(f, compat) and wanted & {"mean", "stddev", "variance"}:
        x = F.when(keep, c.cast("double") if compat else cells.as_double(c, dt))
        out.append(F.avg(x).alias(f"mean_{i}"))
        out.append(F.stddev_samp(x).alias(f"sd_{i}"))
        out.append(F.var_samp(x).alias(f"var_{i}"))
    return out


def _length_by_extremes(f: Field) -> str | None:
    """How the text lengths of a column can come from a few extremes, if they can.

    The text of an integer or a decimal of fixed scale grows with its
    magnitude, so the longest text belongs to the minimum or the maximum and
    the shortest to the smallest non-negative or the largest negative value.
    Dates and booleans have a handful of text lengths, all met by their
    minimum and maximum.  Timestamps have 19 characters plus the fraction,
    computed from the microseconds without formatting.
    """
    k = cells.kind(f.dtype)
    if k == "integral" or (k == "decimal" and cells.has_fixed_width_buffer(f.dtype)):
        return "magnitude"
    if k in ("date", "boolean"):
        return "extremes"
    if k in ("timestamp", "timestamp_ntz"):
        return "fraction"
    return None


def _fraction_length(c: Column, dt) -> Column:
    """Length of a timestamp's text: ``yyyy-MM-dd HH:mm:ss`` plus ``.`` and the
    fraction without trailing zeros, when the fraction is not zero."""
    if cells.kind(dt) == "timestamp":
        micros = F.unix_micros(c)
    else:
        micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    frac = F.pmod(micros, F.lit(1_000_000))
    digits = (
        F.when(frac == 0, 0)
        .when(frac % 100_000 == 0, 2)
        .when(frac % 10_000 == 0, 3)
        .when(frac % 1_000 == 0, 4)
        .when(frac % 100 == 0, 5)
        .when(frac % 10 == 0, 6)
        .otherwise(7)
    )
    return (F.lit(19) + digits).cast("bigint")


def _length_aggs(f: Field, keep: Column) -> list[Column]:
    i, c = f.ordinal, f.col
    how = _length_by_extremes(f)
    if how == "magnitude":
        return [
            F.min(F.when(keep & (c >= 0), c)).alias(f"lnn_{i}"),
            F.max(F.when(keep & (c < 0), c)).alias(f"lng_{i}"),
            F.min(F.when(keep, c)).alias(f"llo_{i}"),
            F.max(F.when(keep, c)).alias(f"lhi_{i}"),
        ]
    if how == "extremes":
        return [F.min(F.when(keep, c)).alias(f"llo_{i}"), F.max(F.when(keep, c)).alias(f"lhi_{i}")]
    ln = _fraction_length(c, f.dtype) if how == "fraction" else cells.text_length(c, f.dtype)
    return [F.min(F.when(keep, ln)).alias(f"minlen_{i}"), F.max(F.when(keep, ln)).alias(f"maxlen_{i}")]


def _length_sql(f: Field, present_cols: set[str]) -> tuple[str, str]:
    """SQL of the min and max text length from the aggregates of :func:`_length_aggs`."""
    i = f.ordinal

    def ln(ref: str) -> str:
        return f"length({cells.text_form_sql(ref, f.dtype)})"

    if f"lhi_{i}" in present_cols:
        shortest = (f"least({ln(f'lnn_{i}')}, {ln(f'lng_{i}')})" if f"lnn_{i}" in present_cols
                    else f"least({ln(f'llo_{i}')}, {ln(f'lhi_{i}')})")
        return shortest, f"greatest({ln(f'llo_{i}')}, {ln(f'lhi_{i}')})"
    lo = f"minlen_{i}" if f"minlen_{i}" in present_cols else "NULL"
    hi = f"maxlen_{i}" if f"maxlen_{i}" in present_cols else "NULL"
    return lo, hi


def _row_for(f: Field, compat: bool, present_cols: set[str]) -> str:
    """One ``named_struct`` per column built from the aggregate row, as SQL text."""
    i = f.ordinal

    def get(name: str, null: str) -> str:
        return name if name in present_cols else null

    min_v = cells.text_form_sql(f"min_{i}", f.dtype) if f"min_{i}" in present_cols else "CAST(NULL AS STRING)"
    max_v = cells.text_form_sql(f"max_{i}", f.dtype) if f"max_{i}" in present_cols else "CAST(NULL AS STRING)"
    shortest, longest = _length_sql(f, present_cols)
    min_l = f"CAST({shortest} AS BIGINT)"
    max_l = f"CAST({longest} AS BIGINT)"
    mean = get(f"mean_{i}", "NULL")
    sd = get(f"sd_{i}", "NULL")
    var = get(f"var_{i}", "NULL")
    if compat:
        min_v, max_v = f"coalesce({min_v}, '0')", f"coalesce({max_v}, '0')"
        min_l, max_l = f"coalesce({min_l}, CAST(0 AS BIGINT))", f"coalesce({max_l}, CAST(0 AS BIGINT))"
        if not _stat_numeric(f, compat):
            mean = sd = var = "0.0"
    fields = [
        ("ordinal", f"CAST({i} AS INT)"),
        ("column_name", cells.sql_string(f.name)),
        ("data_type", cells.sql_string(f.type_name)),
        ("row_count", "CAST(N AS BIGINT)"),
        ("missing_count", f"CAST(m_{i} AS BIGINT)"),
        ("min_value", min_v),
        ("max_value", max_v),
        ("min_length", min_l),
        ("max_length", max_l),
        ("stddev", f"CAST({sd} AS DOUBLE)"),
        ("mean", f"CAST({mean} AS DOUBLE)"),
        ("variance", f"CAST({var} AS DOUBLE)"),
    ]
    return "named_struct(" + ", ".join(f"'{k}', {v}" for k, v in fields) + ")"


SCALAR_SCHEMA = (
    "ordinal int, column_name string, data_type string, row_count bigint, missing_count bigint, "
    "min_value string, max_value string, min_length bigint, max_length bigint, "
    "stddev double, mean double, variance double"
)


def _native_from_key(f: Field) -> Column:
    """The column's own value back from its value-count key (see :func:`cells.value_key`)."""
    v = F.col("value")
    k = cells.kind(f.dtype)
    if k == "binary":
        return F.unhex(v)
    if k == "decimal":
        return v.try_cast(f.dtype)
    if k in ("array", "struct"):
        return F.from_json(v, f.dtype, cells.JSON_TIMES)
    return v


def _extremes_from_counts(counts: DataFrame, wide: Sequence[Field], compat: bool,
                          group: Sequence[str]) -> DataFrame:
    """Min and max of variable-width columns over their distinct values.

    The value counts already hold every distinct value once, so the
    sort-based min/max runs over those instead of over every input row, and
    the input is not scanned a second time.
    """
    present = F.col("value").isNotNull()
    aggs = []
    for f in wide:
        keep = (F.col("ordinal") == f.ordinal) & present
        if cells.kind(f.dtype) == "string" and not compat:
            keep = keep & ~cells.is_nan_text(F.col("value"))
        v = F.when(keep, _native_from_key(f))
        aggs += [F.min(v).alias(f"min_{f.ordinal}"), F.max(v).alias(f"max_{f.ordinal}")]
    subset = counts.where(F.col("ordinal").isin(*[f.ordinal for f in wide]))
    return subset.groupBy(*group).agg(*aggs)


def scalar_metrics_of(pdf: DataFrame, fields: Sequence[Field], compat: bool = False,
                      group: Sequence[str] = (), wanted: frozenset[str] = ALL_METRICS,
                      counts: DataFrame | None = None) -> DataFrame:
    """Pass A over a positional frame: one row per (group, column).

    Everything with a fixed-width buffer (counts, lengths, moments, min/max
    of numbers, dates, timestamps) runs as one code-generated hash aggregate.
    Min/max of strings, binary, nested values and wide decimals need a
    sort-based aggregate; they run apart so they do not drag the rest onto
    the slower path: over the distinct values of materialised value
    ``counts`` when given (``(group..., ordinal, value, n)`` of pass B), else
    over the input rows of just those columns.  The results are joined.
    """
    if not fields:
        return pdf.sparkSession.createDataFrame([], SCALAR_SCHEMA)
    if len(fields) > PASS_A_COLUMNS:
        # One aggregate over hundreds of columns outgrows whole-stage code
        # generation; chunks of columns each stay compiled.  A chunk reads only
        # its own columns, so the bytes read stay those of one scan.
        parts = [
            scalar_metrics_of(pdf, fields[i:i + PASS_A_COLUMNS], compat, group, wanted, counts)
            for i in range(0, len(fields), PASS_A_COLUMNS)
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
    wants_extremes = bool(wanted & {"min_value", "max_value"})
    wide = [
        f for f in fields
        if wants_extremes and cells.is_orderable(f.dtype) and not cells.has_fixed_width_buffer(f.dtype)
    ]
    aggs = [F.count(F.lit(1)).alias("N")]
    for f in fields:
        aggs += _aggs_for(f, compat, minmax=f not in wide, wanted=wanted)
    agg = pdf.groupBy(*group).agg(*aggs)
    if wide:
        if counts is not None:
            extremes = _extremes_from_counts(counts, wide, compat, group)
        else:
            extremes = pdf.groupBy(*group).agg(
                *[a for f in wide for a in _aggs_for(f, compat, minmax=True, other=False, wanted=wanted)]
            )
        if group:
            agg = join_null_safe(agg, extremes, list(group), "left")
        else:
            agg = agg.crossJoin(F.broadcast(extremes))
    names = set(agg.columns)
    rows = ", ".join(_row_for(f, compat, names) for f in fields)
    return agg.select(*group, F.expr(f"inline(array({rows}))"))


def scalar_metrics(df: DataFrame, compat: bool = False) -> DataFrame:
    """Pass A: missing count, min, max, lengths, mean, stddev and variance per column."""
    pdf, fields = positional(df)
    return scalar_metrics_of(pdf, fields, compat)


def unpivot_entries(fields: Sequence[Field]) -> Column:
    """The array of ``(ordinal, value)`` structs, one per column, that unpivots a row.

    It refers to columns by positional name only, so one expression can be
    built once and applied to every batch of the same schema.
    """
    return F.array(
        *[
            F.struct(F.lit(f.ordinal).alias("ordinal"), cells.value_key(f.col, f.dtype).alias("value"))
            for f in fields
        ]
    )


def unpivot_keys(pdf: DataFrame, fields: Sequence[Field], group: Sequence[str] = (),
                 entries: Column | None = None) -> DataFrame:
    """``(group..., ordinal, value)``: one row per cell, value its equality key."""
    return pdf.select(*group, F.inline(entries if entries is not None else unpivot_entries(fields)))


def value_counts_of(pdf: DataFrame, fields: Sequence[Field], group: Sequence[str] = (),
                    entries: Column | None = None) -> DataFrame:
    """Pass B: ``(group..., ordinal, value, n)``; NULL is a value of its own."""
    if not fields:
        return pdf.sparkSession.createDataFrame([], "ordinal int, value string, n bigint")
    cellsdf = unpivot_keys(pdf, fields, group, entries)
    return cellsdf.groupBy(*group, "ordinal", "value").agg(F.count(F.lit(1)).alias("n"))


def value_counts(df: DataFrame) -> DataFrame:
    """``(ordinal, column_name, value, n)`` for every value of every column.

    ``value`` is the standard text form (floats normalised so ``-0.0`` is ``0.0``).
    """
    pdf, fields = positional(df)
    names = _names_df(df.sparkSession, fields)
    return value_counts_of(pdf, fields).join(F.broadcast(names), "ordinal").select(
        "ordinal", "column_name", "value", "n"
    )


def dup_distinct_of(vc: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``(group..., ordinal, duplicate_count, distinct_count)`` from value counts."""
    return vc.groupBy(*group, "ordinal").agg(
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("duplicate_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
    )


def duplicate_values(df: DataFrame) -> DataFrame:
    """Every value held by more than one row of its column, with its row count."""
    return value_counts(df).where(F.col("n") > 1)


def _names_df(spark, fields: Sequence[Field]) -> DataFrame:
    return spark.createDataFrame(
        [(f.ordinal, f.name) for f in fields], "ordinal int, column_name string"
    )


def numeric_counts_of(vc: DataFrame, fields: Sequence[Field], group: Sequence[str] = ()) -> DataFrame:
    """``(group..., ordinal, x, n)`` over pass B's value counts: ``x`` is the value
    as a double for numeric columns and NULL for every other column.

    The value text of a number converts back exactly (floats through their
    own type, so a float keeps its exact value as a double).  Rows are not
    filtered (see :func:`ranks.rank_select`).
    """
    nums = [f.ordinal for f in fields if cells.is_numeric(f.dtype)]
    floats = [f.ordinal for f in fields if isinstance(f.dtype, T.FloatType)]
    ordinal, value = F.col("ordinal"), F.col("value")
    x = F.when(ordinal.isin(*floats), value.try_cast("float").cast("double")) if floats else None
    rest = F.when(ordinal.isin(*nums), value.try_cast("double")) if nums else F.lit(None).cast("double")
    x = x.otherwise(rest) if x is not None else rest
    return vc.select(*group, "ordinal", x.alias("x"), "n")


def medians_of(vc: DataFrame, fields: Sequence[Field], group: Sequence[str] = (),
               bucket_rows: int = ranks.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Exact median of the present values per (group, numeric column), from value counts."""
    counts = numeric_counts_of(vc, fields, group)
    return ranks.exact_median(counts, [*group, "ordinal"], bucket_rows=bucket_rows)


def compat_medians_of(pdf: DataFrame, fields: Sequence[Field],
                      bucket_rows: int = ranks.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The legacy median: descending ranks over all rows (NaN first,
    NULL last); rank ``N div 2`` for odd ``N``, the mean of ranks ``N/2`` and
    ``N/2 + 1`` for even ``N``; NULL if a rank is 0 or lands on NULL."""
    nums = [f for f in fields if cells.is_compat_numeric(f.dtype)]
    spark = pdf.sparkSession
    if not nums:
        return spark.createDataFrame([], "ordinal int, median double")
    counts = descending_counts_of(pdf, nums)
    N = F.col("N")
    odd = (N % 2) == 1
    half = F.floor(N / 2).cast("bigint")
    ks = F.when(odd, F.array(half)).otherwise(F.array(half, half + 1))
    wanted = counts.select("ordinal", "N", "n_nan", "n_present", F.explode(ks).alias("k"))
    picked = value_at_descending_ranks(pdf, nums, wanted, bucket_rows=bucket_rows)
    # A rank 0, or any chosen cell being NULL, makes the median NULL.
    return picked.groupBy("ordinal").agg(
        F.when(
            F.bool_and((F.col("k") >= 1) & F.col("value_is_set")), F.avg("value")
        ).alias("median")
    )


def descending_counts_of(pdf: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """``(ordinal, N, n_nan, n_present)`` per column in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("N")]
    for f in fields:
        nan = F.isnan(f.col) if cells.kind(f.dtype) == "float" else F.lit(False)
        aggs.append(F.count_if(f.col.isNotNull() & nan).alias(f"nan_{f.ordinal}"))
        aggs.append(F.count_if(f.col.isNotNull() & ~nan).alias(f"pres_{f.ordinal}"))
    agg = pdf.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.ordinal).alias("ordinal"),
                F.col("N").cast("bigint").alias("N"),
                F.col(f"nan_{f.ordinal}").cast("bigint").alias("n_nan"),
                F.col(f"pres_{f.ordinal}").cast("bigint").alias("n_present"),
            )
            for f in fields
        ]
    )
    return agg.select(F.inline(rows))


def value_at_descending_ranks(pdf: DataFrame, fields: Sequence[Field], wanted: DataFrame,
                              bucket_rows: int = ranks.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Cell value at descending rank ``k`` (NaN first, NULL last, ties consecutive).

    ``wanted`` has ``(ordinal, N, n_nan, n_present, k)``.  Returns every wanted
    row with ``value`` (NaN, a number or NULL) and ``value_is_set`` (false when
    the rank lands on NULL or outside ``1..N``).
    """
    vals = []
    for f in fields:
        x = F.when(f.col.isNotNull() & ~(F.isnan(f.col) if cells.kind(f.dtype) == "float" else F.lit(False)),
                   f.col.cast("double") + F.lit(0.0))
        vals.append(F.struct(F.lit(f.ordinal).alias("ordinal"), x.alias("x")))
    values = pdf.select(F.inline(F.array(*vals))).where(F.col("x").isNotNull())
    k, n_nan, n_p = F.col("k"), F.col("n_nan"), F.col("n_present")
    asc = wanted.select(
        "ordinal", "k", (n_p - (k - n_nan) + 1).cast("bigint").alias("rank")
    ).where((k > n_nan) & (k <= n_nan + n_p))
    counts = ranks.counts_of(values, ["ordinal"])
    picked = ranks.rank_select(counts, ["ordinal"], lambda _t: asc, bucket_rows=bucket_rows)
    out = wanted.join(picked.select("ordinal", "k", "x"), ["ordinal", "k"], "left")
    is_nan = (k >= 1) & (k <= n_nan)
    return out.select(
        "ordinal",
        "k",
        F.when(is_nan, F.lit(float("nan"))).otherwise(F.col("x")).alias("value"),
        (is_nan | F.col("x").isNotNull()).alias("value_is_set"),
    )


def column_profile(
    df: DataFrame,
    *,
    compat: bool = False,
    metrics: Sequence[str] | None = None,
    bucket_rows: int = ranks.DEFAULT_BUCKET_ROWS,
    work: str | None = None,
) -> DataFrame:
    """All fourteen metrics for every column, one row per column in schema order.

    ``metrics`` may name a subset to skip passes: without ``duplicate_count``
    and ``distinct_count`` pass B (the one large shuffle) is not run, and
    without ``median`` pass C is not run; skipped metrics are NULL.  ``work`` is a
    shared folder for the value counts, to be removed after the profile has been
    read; without it they go to the session's checkpoint folder, if there is one.
    """
    wanted = ALL_METRICS if metrics is None else frozenset(metrics)
    unknown = wanted - ALL_METRICS
    if unknown:
        raise ValueError(f"unknown metrics {sorted(unknown)}")
    pdf, fields = positional(df)
    need_counts = bool(fields) and bool(wanted & {"duplicate_count", "distinct_count"} or
                                        ("median" in wanted and not compat))
    # Medians alone need only the numeric columns' value counts.
    counted = fields if wanted & {"duplicate_count", "distinct_count"} else [
        f for f in fields if cells.is_numeric(f.dtype)
    ]
    vc = materialize(value_counts_of(pdf, counted), work) if need_counts and counted else None
    # Materialised counts of every column also serve the variable-width min/max.
    reuse = vc is not None and counted is fields and (work or df.sparkSession.sparkContext.getCheckpointDir())
    a = scalar_metrics_of(pdf, fields, compat, wanted=wanted, counts=vc if reuse else None)
    out = a
    if wanted & {"duplicate_count", "distinct_count"} and fields:
        out = out.join(dup_distinct_of(vc), "ordinal", "left")
    else:
        out = out.withColumn("duplicate_count", _null("bigint")).withColumn("distinct_count", _null("bigint"))
    if "median" in wanted and fields:
        if compat:
            med = compat_medians_of(pdf, fields, bucket_rows)
            out = out.join(med, "ordinal", "left")
        elif vc is not None:
            out = out.join(medians_of(vc, fields, bucket_rows=bucket_rows), "ordinal", "left")
        else:
            out = out.withColumn("median", _null("double"))
    else:
        out = out.withColumn("median", _null("double"))
    numeric = {f.ordinal for f in fields if _stat_numeric(f, compat)}
    median = F.col("median")
    if compat:
        median = F.when(F.col("ordinal").isin(*numeric), median).otherwise(F.lit(0.0)) if numeric else F.lit(0.0)
    N = F.col("row_count")
    present = (N - F.col("missing_count")).cast("bigint")
    zero = F.lit(0).cast("bigint")
    result = out.select(
        F.col("ordinal").cast("int").alias("ordinal"),
        "column_name",
        "data_type",
        F.try_divide(present.cast("double") * F.lit(100.0), N.cast("double")).alias("fill_pct"),
        present.alias("present_count"),
        F.col("missing_count").cast("bigint").alias("missing_count"),
        F.coalesce("duplicate_count", zero).alias("duplicate_count")
        if "duplicate_count" in wanted else _null("bigint").alias("duplicate_count"),
        F.coalesce("distinct_count", zero).alias("distinct_count")
        if "distinct_count" in wanted else _null("bigint").alias("distinct_count"),
        "min_value",
        "max_value",
        "min_length",
        "max_length",
        "stddev",
        "mean",
        median.cast("double").alias("median"),
        "variance",
    )
    for m in ALL_METRICS - wanted:
        result = result.withColumn(m, F.lit(None).cast(result.schema[m].dataType))
    return result.select(*PROFILE_COLUMNS).orderBy("ordinal")
