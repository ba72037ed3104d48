"""Checks with a plain-SQL statement of their result agree with DuckDB running it."""

from __future__ import annotations

import duckdb
import pytest

from tablepulse.plans import market
from tests.conftest import close

TABLES = ("trade_prints", "daily_bars")

# Check function, its reference SQL, and the key its rows are matched on.
CASES = [
    (market.trade_print_shape, "trade_print_shape", None),
    (market.trade_print_missing_counts, "trade_print_missing_counts", "column_name"),
    (market.trade_print_medians, "trade_print_medians", "column_name"),
    (market.daily_bar_variances, "daily_bar_variances", "column_name"),
    (market.daily_bar_table_health, "daily_bar_table_health", None),
]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("check, sql_name, key", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, check, sql_name, key):
    got = [r.asDict() for r in check(spark, sf001).collect()]
    cur = duck.execute(market.reference_sql(sql_name))
    names = [d[0] for d in cur.description]
    want = [dict(zip(names, row)) for row in cur.fetchall()]
    assert len(got) == len(want)
    if key is not None:
        got = sorted(got, key=lambda r: r[key])
        want = sorted(want, key=lambda r: r[key])
    for g, w in zip(got, want):
        for col, value in w.items():
            assert close(g[col], float(value) if isinstance(value, float) else value, rel=1e-9), (sql_name, col, g[col], value)
