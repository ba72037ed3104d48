"""Dependencies, references, text shapes and outliers against plain Python over small made-up rows."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from tablepulse.operators.relations import column_dependencies, foreign_key_candidates
from tablepulse.operators.shapes import outliers, text_patterns
from tablepulse.plans import market


def test_dependencies_count_the_rows_that_break_a_rule(spark):
    rows = [("x", 1, {"p": 1, "q": 2}), ("x", 1, {"q": 2, "p": 1}), ("x", 2, None), (None, 3, None), (None, 3, None), (None, None, None), ("null", 3, {})]
    found = {(r.determinant, r.dependent): tuple(r)[2:5] for r in column_dependencies(spark.createDataFrame(rows, "a string, b int, c map<string,int>")).collect()}
    plain = [(a, b, None if c is None else tuple(sorted(c.items()))) for a, b, c in rows]
    expected = {}
    for i, one in enumerate("abc"):
        for j, other in enumerate("abc"):
            if i != j:
                held = defaultdict(Counter)
                for row in plain:
                    held[row[i]][row[j]] += 1
                expected[one, other] = (len(held), sum(len(c) > 1 for c in held.values()), sum(c.total() - max(c.values()) for c in held.values()))
    assert found == expected


def test_references_between_tables(spark):
    orders = spark.createDataFrame([(1, "A"), (2, "a"), (2, None), (9, "A")], "customer smallint, code string")
    customers = spark.createDataFrame([(1, "A"), (2, "B"), (3, "B")], "id bigint, code string")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in foreign_key_candidates({"orders": orders, "customers": customers}).collect()}
    assert found == {
        ("orders", "customer", "customers", "id"): (3, 2, 200 / 3, 1, True),
        ("customers", "id", "orders", "customer"): (3, 2, 200 / 3, 1, False),
        ("orders", "code", "customers", "code"): (2, 1, 50.0, 1, False),
        ("customers", "code", "orders", "code"): (2, 1, 50.0, 2, False),
    }


def test_shapes_of_texts(spark):
    texts = ["02-01-2024", " VNB", "Kalo Corp.", "Éa ǅB٣", "", None, "Zalo CORP.", "Kalo Corp."]
    found = {r.pattern: tuple(r)[2:] for r in text_patterns(spark.createDataFrame([(t, 1) for t in texts], "t string, n int")).collect()}
    assert found == {
        "99-99-9999": (1, 1, "02-01-2024"),
        " A": (1, 1, " VNB"),
        "Aa Aa.": (2, 1, "Kalo Corp."),
        "Aa A.": (1, 1, "Zalo CORP."),
        "Aa A9": (1, 1, "Éa ǅB٣"),
        "": (1, 1, ""),
    }


def test_outliers_keep_their_rows(spark):
    prices = [10.0, 10.5, 11.0, 10.2, 0.0, 0.0, 1050.0, 10.1, 10.4, 10.3, 10.6, 10.7, float("nan"), None, float("inf")]
    rows = [("p", p) for p in prices] + [(None, 5.0), (None, 5.0), ("q", 1.0)]
    found = outliers(spark.createDataFrame(rows, "g string, v double"), "v", ["g"]).collect()
    assert sorted((r.g, r.v) for r in found) == [("p", 0.0), ("p", 0.0), ("p", 1050.0)]


@pytest.fixture(scope="module")
def prints(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/trade_prints.parquet").select("ticker", "trade_day", "print_id", "price").collect()


def test_price_outliers_equal_plain_python(spark, sf0001, prints):
    groups: dict[tuple[str, dt.date], list] = defaultdict(list)
    for ticker, day, number, price in prints:
        if price is not None and math.isfinite(price):
            groups[ticker, day].append((price, number))
    expected = []
    for held in groups.values():
        ordered = sorted(p for p, _ in held)
        q1, q3 = (ordered[-(-k * len(ordered) // 4) - 1] for k in (1, 3))
        expected += [n for p, n in held if max(q1 - 3 * (q3 - q1) - p, p - q3 - 3 * (q3 - q1)) > 1e-9]
    assert sorted(r.print_id for r in market.trade_print_price_outliers(spark, sf0001).collect()) == sorted(expected)
