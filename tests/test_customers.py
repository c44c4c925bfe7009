"""Customer reports against plain Python over small tables."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import customers
from tallyspark.operators.ranks import values_at_ranks
from tallyspark.schema import WALK_IN_CUSTOMER_ID

SCHEMA = (
    "customer_id long, product_id long, transaction_date timestamp_ntz, year_month string, "
    "revenue decimal(18,2)"
)


def _sales():
    """Made-up sales with ties, repeat purchases and the walk-in account."""
    rows = []
    for n in range(120):
        customer = WALK_IN_CUSTOMER_ID if n % 10 == 0 else (n * n) % 17
        date = datetime(2023 + n % 2, 1 + n * 7 % 12, 1 + n % 28, n % 24)
        revenue = None if n % 13 == 0 else Decimal(n * 37 % 50 - 5)
        rows.append((customer, n * 5 % 7, date, f"{date:%Y-%m}", revenue))
    return rows


def test_value_scores(spark):
    rows = _sales()
    known = defaultdict(list)
    for row in rows:
        if row[0] != WALK_IN_CUSTOMER_ID:
            known[row[0]].append(row)
    latest = max(row[2].date() for found in known.values() for row in found)
    values = {
        c: (-(latest - max(r[2].date() for r in f)).days, len(f), sum(r[4] or 0 for r in f))
        for c, f in known.items()
    }
    expected = {}
    for customer, value in values.items():
        worse = [sum(other[k] < value[k] for other in values.values()) for k in range(3)]
        expected[customer] = (-value[0], *value[1:], *[1 + math.floor(5 * w / len(values)) for w in worse])
    got = customers.customer_value_scores(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected
    assert customers.customer_value_scores(spark.createDataFrame([], SCHEMA)).collect() == []


def test_cohort_retention(spark):
    rows = [r for r in _sales() if r[0] != WALK_IN_CUSTOMER_ID]
    first = {}
    for row in rows:
        first[row[0]] = min(first.get(row[0], "9"), row[3])
    sizes, active, spent = Counter(first.values()), defaultdict(set), Counter()
    for customer, _, date, month, revenue in rows:
        start = first[customer]
        since = (date.year - int(start[:4])) * 12 + date.month - int(start[5:])
        active[start, since].add(customer)
        spent[start, since] += revenue or 0
    expected = [
        (start, since, sizes[start], len(who), round(len(who) / sizes[start] * 100, 2), spent[start, since])
        for (start, since), who in sorted(active.items())
    ]
    got = customers.customer_cohort_retention(spark.createDataFrame(_sales(), SCHEMA)).collect()
    assert [tuple(r) for r in got] == expected


@pytest.mark.parametrize("tile", [2, 1000])
def test_product_affinity(spark, monkeypatch, tile):
    monkeypatch.setattr(customers, "TILE", tile)
    bought = defaultdict(set)
    for row in _sales():
        if row[0] != WALK_IN_CUSTOMER_ID:
            bought[row[1]].add(row[0])
    everyone = len(set().union(*bought.values()))
    expected = {
        (a, b): (len(bought[a]), len(bought[b]), len(both), len(both) * everyone / (len(bought[a]) * len(bought[b])))
        for a in bought
        for b in bought
        if a < b and (both := bought[a] & bought[b])
    }
    got = customers.product_affinity(spark.createDataFrame(_sales(), SCHEMA)).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == expected and len(got) == len(expected)


def test_values_at_ranks(spark):
    values = [(g, float(n * 7919 % 101 // 3)) for g in "ab" for n in range(60 if g == "a" else 7)]
    rows = spark.createDataFrame([*values, ("a", None)], "g string, v double")
    wanted = [(g, rank) for g in "ab" for rank in (1, 2, 5, 31, 60, 61)]
    found = values_at_ranks(rows, ["g"], "v", spark.createDataFrame(wanted, "g string, rank long"))
    ordered = {g: sorted(v for h, v in values if h == g) for g in "ab"}
    expected = [(g, rank, ordered[g][rank - 1]) for g, rank in wanted if rank <= len(ordered[g])]
    assert sorted(tuple(r) for r in found.select("g", "rank", F.col("v")).collect()) == expected
