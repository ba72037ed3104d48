"""Rank selection, quantiles, grouped profiles, repeats and chart datasets."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablepulse.operators import duplicates, grouped, health, profile, ranks
from tablepulse.operators.columns import positional
from tests import brute
from tests.conftest import close, rows_by

NAN = float("nan")


def _counts(spark, rows):
    df = spark.createDataFrame(rows, "g string, x double")
    return ranks.counts_of(df, ["g"])


@pytest.mark.parametrize("bucket_rows", [1, 3, 1000])
def test_rank_select_matches_sorting(spark, bucket_rows):
    rnd = random.Random(7)
    rows = [("a", float(rnd.randint(0, 40))) for _ in range(300)] + [("b", rnd.random()) for _ in range(50)]
    rows += [("c", 5.0)] * 20 + [("d", None), ("d", NAN)]
    counts = _counts(spark, rows)
    med = {r["g"]: r["median"] for r in ranks.exact_median(counts, ["g"], bucket_rows=bucket_rows).collect()}
    for g in "abc":
        xs = [x for k, x in rows if k == g]
        assert med[g] == statistics.median(xs)
    assert "d" not in med
    qs = ranks.nearest_rank_quantiles(counts, ["g"], [0.01, 0.07, 0.5, 0.99], bucket_rows=bucket_rows).collect()
    for r in qs:
        xs = sorted(x for k, x in rows if k == r["g"])
        want = xs[max(1, math.ceil(round(r["q"] * len(xs), 9))) - 1]
        assert r["x"] == want


def test_value_at_descending_ranks(spark):
    vals = [3.0, NAN, None, 1.0, 3.0, NAN, 2.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    pdf, fields = positional(df)
    counts = profile.descending_counts_of(pdf, fields)
    wanted = counts.select("ordinal", "N", "n_nan", "n_present", F.explode(F.array(*[F.lit(k) for k in range(0, 10)])).alias("k"))
    got = {r["k"]: r["value"] for r in profile.value_at_descending_ranks(pdf, fields, wanted).collect()}
    expected = {1: NAN, 2: NAN, 3: 3.0, 4: 3.0, 5: 2.0, 6: 1.0, 7: None, 8: None, 9: None, 0: None}
    for k, want in expected.items():
        assert close(got[k], want), (k, got[k], want)


def test_profile_by_group_matches_brute_force(spark, sf001):
    path = f"{sf001}/daily_bars.parquet"
    got = {(r["ticker"], r["column_name"]): r for r in grouped.column_profile_by(spark.read.parquet(path), ["ticker"], bucket_rows=50).collect()}
    table = pq.read_table(path)
    tickers = table.column("ticker").to_pylist()
    by = defaultdict(list)
    for i, t in enumerate(tickers):
        by[t].append(i)
    for f in table.schema:
        if f.name == "ticker":
            continue
        vals = table.column(f.name).to_pylist()
        for t, idx in by.items():
            present = [vals[i] for i in idx if not brute.missing(vals[i], f.type)]
            g = got[(t, f.name)]
            assert g["present_count"] == len(present)
            assert g["distinct_count"] == len({brute._norm(vals[i], f.type) for i in idx} - {None})
            if brute.is_numeric(f.type):
                xs = [float(v) for v in present]
                assert close(g["median"], statistics.median(xs) if xs else None)
                assert close(g["mean"], statistics.fmean(xs) if xs else None, rel=1e-9)


def test_top_duplicates_and_repeated_records(spark, sf001):
    path = f"{sf001}/trade_prints.parquet"
    top = duplicates.top_duplicate_values(spark.read.parquet(path), 5).collect()
    table = pq.read_table(path)
    side = Counter(table.column("side").to_pylist())
    want = sorted(((v, n) for v, n in side.items() if n > 1), key=lambda p: (-p[1], (p[0] is not None, p[0] or "")))[:5]
    assert [(r["value"], r["n"]) for r in top if r["column_name"] == "side"] == want
    assert all(r["n"] > 1 and 1 <= r["rank"] <= 5 for r in top)
    sec = f"{sf001}/securities.parquet"
    repeats = duplicates.duplicate_records_under_new_keys(spark.read.parquet(sec), "security_id").collect()
    st = pq.read_table(sec)
    groups = defaultdict(list)
    cols = [(st.column(i).to_pylist(), f.type) for i, f in enumerate(st.schema) if f.name != "security_id"]
    ids = st.column("security_id").to_pylist()
    for r, sid in enumerate(ids):
        groups[tuple(brute._norm(v[r], t) for v, t in cols)].append(sid)
    want = sorted((min(g), sorted(g)) for g in groups.values() if len(set(g)) > 1)
    assert sorted((r["first_security_id"], list(r["security_ids"])) for r in repeats) == want


def test_compare_profiles(spark):
    df = spark.createDataFrame([(1, "x"), (1, None), (2, "y"), (2, "y")], "k int, v string")
    got = rows_by(grouped.compare_profiles(df, F.col("k") == 1), "column_name")
    assert got["v"]["fill_pct_a"] == 50.0 and got["v"]["fill_pct_b"] == 75.0 and got["v"]["fill_delta"] == 25.0
    assert got["v"]["duplicate_count_a"] == 0 and got["v"]["duplicate_count_b"] == 2
    assert got["k"]["distinct_count_a"] == 1 and got["k"]["distinct_count_b"] == 2
    none = rows_by(grouped.compare_profiles(df, F.lit(False)), "column_name")
    assert none["v"]["fill_pct_a"] is None and none["v"]["duplicate_count_a"] == 0


def test_health_by_group_null_group(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), ("a", 2)], "g string, v int")
    got = {r["g"]: r for r in health.table_health_by(df, ["g"]).collect()}
    assert got[None]["row_count"] == 2 and got[None]["uniqueness_pct"] == 50.0


def test_key_conflicts_match_brute_force(spark, sf001):
    path = f"{sf001}/daily_bars.parquet"
    got = {(r["ticker"], r["trade_date"]): r for r in
           duplicates.key_conflicts(spark.read.parquet(path), "ticker, trade_date").collect()}
    table = pq.read_table(path)
    cols = [(table.column(i).to_pylist(), f.type) for i, f in enumerate(table.schema)
            if f.name not in ("ticker", "trade_date")]
    groups = defaultdict(list)
    for r, key in enumerate(zip(table.column("ticker").to_pylist(), table.column("trade_date").to_pylist())):
        groups[key].append(tuple(brute._norm(v[r], t) for v, t in cols))
    want = {k: v for k, v in groups.items() if len(v) > 1}
    assert set(got) == set(want)
    for k, records in want.items():
        g = got[k]
        assert g["rows"] == len(records) and g["distinct_records"] == len(set(records))
        assert g["kind"] == ("conflict" if len(set(records)) > 1 else "repeat")
    assert {g["kind"] for g in got.values()} == {"conflict", "repeat"}
