"""Health checks of the raw market-data tables and the shared reference tables.

Each function takes a SparkSession and the folder holding one Parquet file
per table (``<root>/<table>.parquet``) and returns a lazy DataFrame.  They fix
which table, key and metric subset a check uses; the work is done by the
operators.

Keys: trade prints are identified by ``print_id``; daily bars by
``trade_date, open_price`` (the vendor files' own key); securities by
``security_id``; countries by ``code``; feed lines by ``file_name, line_no``.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepulse.functions import cells
from tablepulse.operators import approx, duplicates, grouped, health, profile, reports
from tablepulse.operators.columns import (
    column_types,
    materialize,
    missing_flags,
    non_key_projection,
    numeric_projection,
    positional,
)
from tablepulse.operators.drift import profile_drift
from tablepulse.operators.keys import key_candidates
from tablepulse.operators.ranks import nearest_rank_quantiles
from tablepulse.operators.relations import column_dependencies, foreign_key_candidates
from tablepulse.operators.shapes import outliers, text_patterns
from tablepulse.sources.readers import read_parquet

MARKET_TABLES = {
    "trade_prints": "print_id",
    "daily_bars": "trade_date,open_price",
    "securities": "security_id",
    "countries": "code",
    "feed_lines": "file_name,line_no",
}
SHARED_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)
QUANTILE_FRACTIONS = (0.01, 0.25, 0.5, 0.75, 0.99)
# Ranks reported for the daily close, besides the last one.
CLOSE_RANKS = (1, 2, 10, 100, 1000, 10000)
# Load cut-off separating the two daily-bar profiles that are compared.
COMPARE_CUTOFF = "2024-07-01 00:00:00"


SQL_FOLDER = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the check of that name returns, over views named like the tables."""
    return (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_parquet(spark, f"{root.rstrip('/')}/{table}.parquet")


def _tp(spark, root):
    return read_table(spark, root, "trade_prints")


def _db(spark, root):
    return read_table(spark, root, "daily_bars")


def _sec(spark, root):
    return read_table(spark, root, "securities")


def _profile_cols(df: DataFrame, metrics: list[str], compat: bool = False) -> DataFrame:
    return profile.column_profile(df, metrics=metrics, compat=compat).select(
        "ordinal", "column_name", *metrics
    )


# Shape, types and projections


def trade_print_shape(spark: SparkSession, root: str) -> DataFrame:
    return health.table_shape(_tp(spark, root))


def trade_print_column_types(spark: SparkSession, root: str) -> DataFrame:
    return column_types(_tp(spark, root))


def trade_print_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    return numeric_projection(_tp(spark, root))


def trade_prints_as_stored(spark: SparkSession, root: str) -> DataFrame:
    return _tp(spark, root)


def daily_bar_missing_flags(spark: SparkSession, root: str) -> DataFrame:
    return missing_flags(_db(spark, root))


def daily_bar_non_key_columns(spark: SparkSession, root: str) -> DataFrame:
    return non_key_projection(_db(spark, root), "trade_date, open_price")


# Table-level health


def trade_print_missing_counts(spark: SparkSession, root: str) -> DataFrame:
    return health.missing_counts(_tp(spark, root))


def daily_bar_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    return health.empty_columns(_db(spark, root))


def trade_print_completeness(spark: SparkSession, root: str) -> DataFrame:
    return health.completeness(_tp(spark, root))


def daily_bar_completeness_excl_empty(spark: SparkSession, root: str) -> DataFrame:
    return health.completeness_excl_empty(_db(spark, root))


def trade_print_row_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return health.row_uniqueness(_tp(spark, root), MARKET_TABLES["trade_prints"])


def security_health_score(spark: SparkSession, root: str) -> DataFrame:
    return health.health_score(_sec(spark, root), MARKET_TABLES["securities"])


def daily_bar_table_health(spark: SparkSession, root: str) -> DataFrame:
    return health.table_health(_db(spark, root), MARKET_TABLES["daily_bars"])


def security_health_without_key(spark: SparkSession, root: str) -> DataFrame:
    return health.table_health(_sec(spark, root), "")


def _health_of_tables(spark: SparkSession, root: str, keyed: dict[str, str]) -> DataFrame:
    parts = [
        health.table_health(read_table(spark, root, t), k).select(F.lit(t).alias("table_name"), "*")
        for t, k in keyed.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def market_tables_health(spark: SparkSession, root: str) -> DataFrame:
    """Table health of every raw market-data table, each with its own key."""
    return _health_of_tables(spark, root, MARKET_TABLES)


def shared_tables_health(spark: SparkSession, root: str) -> DataFrame:
    """Table health of every shared table, keyed on its first column."""
    keyed = {}
    for t in SHARED_TABLES:
        keyed[t] = read_table(spark, root, t).columns[0]
    return _health_of_tables(spark, root, keyed)


def trade_print_health_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Health per trading day: completeness over all columns, key-blind uniqueness."""
    out = health.table_health_by(_tp(spark, root), ["trade_day"], MARKET_TABLES["trade_prints"])
    return out.select("trade_day", "row_count", "completeness_pct", "uniqueness_pct", "health_score")


# Column metrics


def trade_print_fill(spark: SparkSession, root: str) -> DataFrame:
    return _profile_cols(_tp(spark, root), ["fill_pct"])


def trade_print_present_counts(spark: SparkSession, root: str) -> DataFrame:
    return _profile_cols(_tp(spark, root), ["present_count"])


def trade_print_duplicate_counts(spark: SparkSession, root: str) -> DataFrame:
    return _profile_cols(_tp(spark, root), ["duplicate_count"])


def trade_print_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return _profile_cols(_tp(spark, root), ["distinct_count"])


def daily_bar_min_values(spark: SparkSession, root: str) -> DataFrame:
    return _profile_cols(_db(spark, root), ["min_value"])


def daily_bar_max_values(spark: SparkSession, root: str) -> DataFrame:
    return _profile_cols(_db(spark, root), ["max_value"])


def daily_bar_min_lengths(spark: SparkSession, root: str) -> DataFrame:
    return _profile_cols(_db(spark, root), ["min_length"])


def security_max_lengths(spark: SparkSession, root: str) -> DataFrame:
    return _profile_cols(_sec(spark, root), ["max_length"])


def trade_print_means(spark: SparkSession, root: str) -> DataFrame:
    return _profile_cols(_tp(spark, root), ["mean"])


def trade_print_stddevs(spark: SparkSession, root: str) -> DataFrame:
    return _profile_cols(_tp(spark, root), ["stddev"])


def daily_bar_variances(spark: SparkSession, root: str) -> DataFrame:
    return _profile_cols(_db(spark, root), ["variance"])


def trade_print_medians(spark: SparkSession, root: str) -> DataFrame:
    return _profile_cols(_tp(spark, root), ["median"])


def daily_bar_medians_compat(spark: SparkSession, root: str) -> DataFrame:
    return _profile_cols(_db(spark, root), ["median"], compat=True)


def trade_print_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Nearest-rank quantiles of every numeric trade-print column."""
    df = _tp(spark, root)
    pdf, fields = positional(df)
    counts = profile.numeric_counts_of(materialize(profile.value_counts_of(pdf, fields)), fields)
    picked = nearest_rank_quantiles(counts, ["ordinal"], QUANTILE_FRACTIONS)
    nums = [f for f in fields if cells.is_numeric(f.dtype)]
    grid = spark.createDataFrame(
        [(f.ordinal, f.name, float(q)) for f in nums for q in QUANTILE_FRACTIONS],
        "ordinal int, column_name string, q double",
    )
    return (
        grid.join(picked, ["ordinal", "q"], "left")
        .orderBy("ordinal", "q")
        .select("column_name", "q", F.col("x").alias("value"))
    )


def daily_close_at_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Daily close at descending ranks 1, 2, 10, 100, 1000, 10000 and N (NaN first, NULL last)."""
    df = _db(spark, root).select("close_price")
    pdf, fields = positional(df)
    counts = profile.descending_counts_of(pdf, fields)
    ks = F.array(*[F.lit(k).cast("bigint") for k in CLOSE_RANKS], F.col("N"))
    wanted = counts.select("ordinal", "N", "n_nan", "n_present", F.explode(F.array_distinct(ks)).alias("k"))
    picked = profile.value_at_descending_ranks(pdf, fields, wanted)
    return picked.select(F.col("k").cast("bigint").alias("k"), F.col("value").cast("double")).orderBy("k")


def trade_print_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_profile(_tp(spark, root))


def daily_bar_column_profile_compat(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_profile(_db(spark, root), compat=True)


def lineitem_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_profile(read_table(spark, root, "lineitem"))


def daily_bar_profile_by_ticker(spark: SparkSession, root: str) -> DataFrame:
    out = grouped.column_profile_by(_db(spark, root), ["ticker"])
    return out.select(
        "ticker", "column_name", "present_count", "missing_count", "distinct_count",
        "min_value", "max_value", "mean", "median",
    )


def trade_print_profile_by_venue(spark: SparkSession, root: str) -> DataFrame:
    """Trade print profile per venue, its spellings taken together; the column ``venue`` is profiled as delivered."""
    prints = _tp(spark, root).withColumn("venue_group", F.upper(F.trim("venue")))
    out = grouped.column_profile_by(prints, ["venue_group"])
    return out.select(F.col("venue_group").alias("venue"), "ordinal", *profile.PROFILE_COLUMNS[1:])


def trade_print_drift_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Which trade print columns' fill or distinct count moved most against the previous trading day."""
    return profile_drift(_tp(spark, root), "trade_day")


def daily_bar_key_candidates(spark: SparkSession, root: str) -> DataFrame:
    """How well each column and pair of columns identifies a daily bar."""
    return key_candidates(_db(spark, root))


def security_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of the securities determine another, and how many rows break the rule."""
    return column_dependencies(_sec(spark, root))


def market_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the market tables that refer to another table, and how many rows point nowhere."""
    return foreign_key_candidates({table: read_table(spark, root, table) for table in MARKET_TABLES})


def market_text_patterns(spark: SparkSession, root: str) -> DataFrame:
    """The shapes that text values take in every column of the prints, bars and securities."""
    found = [text_patterns(read_table(spark, root, t)).select(F.lit(t).alias("table_name"), "*") for t in ("trade_prints", "daily_bars", "securities")]
    return found[0].union(found[1]).union(found[2])


def trade_print_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Prints whose price lies far off the ticker's other prices of the day."""
    far = outliers(_tp(spark, root).select("print_id", "ticker", "trade_day", "recv_ts", "price"), "price", ["ticker", "trade_day"])
    return far.select("print_id", "ticker", "trade_day", "recv_ts", "price", "lower_limit", "upper_limit")


def daily_bar_profile_change(spark: SparkSession, root: str) -> DataFrame:
    """Fill, duplicates and distinct values of bars loaded before the cut-off vs all bars."""
    cutoff = F.lit(COMPARE_CUTOFF).cast("timestamp_ntz")
    out = grouped.compare_profiles(_db(spark, root), F.col("loaded_at") < cutoff)
    return out.drop("ordinal")


# Value counts and repeats


def daily_bar_duplicate_values(spark: SparkSession, root: str) -> DataFrame:
    return profile.duplicate_values(_db(spark, root))


def trade_print_top_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.top_duplicate_values(_tp(spark, root), 5)


def daily_bar_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Bars sharing (ticker, trade_date): exact re-loads versus revised values."""
    return duplicates.key_conflicts(_db(spark, root), "ticker, trade_date")


def security_records_under_new_ids(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.duplicate_records_under_new_keys(_sec(spark, root), "security_id")


# Chart datasets


def daily_bar_health_index(spark: SparkSession, root: str) -> DataFrame:
    return reports.health_index(daily_bar_table_health(spark, root))


def trade_print_distinct_vs_present(spark: SparkSession, root: str) -> DataFrame:
    prof = profile.column_profile(_tp(spark, root), metrics=["distinct_count", "present_count"])
    return reports.distinct_vs_present(prof)


def trade_print_missing_vs_duplicate(spark: SparkSession, root: str) -> DataFrame:
    prof = profile.column_profile(_tp(spark, root), metrics=["missing_count", "duplicate_count"])
    return reports.missing_vs_duplicate(prof)


def daily_bar_minmax_scaled(spark: SparkSession, root: str) -> DataFrame:
    return reports.profile_minmax_scaled(profile.column_profile(_db(spark, root)))


def daily_bar_minmax_scaled_compat(spark: SparkSession, root: str) -> DataFrame:
    prof = profile.column_profile(_db(spark, root), compat=True)
    return reports.profile_minmax_scaled(prof, nan_as_null=True)


# Estimates


def trade_print_approx_distinct(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_count(_tp(spark, root))


def trade_print_approx_medians(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_median(_tp(spark, root))


def daily_bar_approx_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_quantiles(_db(spark, root), QUANTILE_FRACTIONS)


def trade_print_approx_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_row_uniqueness(_tp(spark, root), MARKET_TABLES["trade_prints"])


def trade_print_approx_profile(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_column_profile(_tp(spark, root))
