"""Matching of names, persons behind customer numbers, the sales cube, and changes
between published runs, against plain versions.  All names and contacts are made up."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import cube
from tallyspark.operators.matching import SIMILAR, similar_names
from tallyspark.operators.persons import resolve_customers
from tallyspark.plans import jobs


def groups(name):
    words = re.findall(r"[^\W_]+", name.lower())
    key = f" {' '.join(words)} "
    return {key[at : at + 3] for at in range(len(key) - 2)} if words else set()


def test_similar_names_equal_a_comparison_of_all(spark):
    draw = random.Random(12)
    word = lambda: "".join(draw.choice("abéd") for _ in range(draw.randint(1, 6)))
    names = {" ".join(word() for _ in range(draw.randint(1, 3))) for _ in range(120)} | {"", "--", "x" * 5000, "A-b  C"}
    known = {" ".join(word() for _ in range(draw.randint(1, 3))) for _ in range(120)} | {"", "a B c", "x" * 4000}
    expected = {}
    for a, b in product(names, known):
        one, other = groups(a), groups(b)
        if one and other and len(one & other) / len(one | other) >= SIMILAR:
            expected[a, b] = len(one & other) / len(one | other)
    frames = [spark.createDataFrame([(n,) for n in sorted(side)], "name string") for side in (names, known)]
    rows = similar_names(*frames).collect()
    assert len(rows) == len(expected)
    assert {(r.name, r.known_name): r.similarity for r in rows} == expected


def test_persons_equal_union_by_hand(spark):
    draw = random.Random(13)
    rows = [
        (
            draw.randint(1, 150),
            draw.choice(["Ada  Lo", " ada lo", "Bo", None, " "]),
            draw.choice([None, "no address", f" A{draw.randint(1, 90)}@X.example", f"a{draw.randint(1, 90)}@x.example "]),
            draw.choice([None, "-", f"555-{draw.randint(10, 60)}", f"(555) {draw.randint(10, 60)}"]),
        )
        for _ in range(260)
    ] + [(10000000001, "Bo", "a1@x.example", "555-10"), (None, "Bo", "a1@x.example", None)]
    keys, parent = {}, {row[0]: row[0] for row in rows if row[0] and row[0] < 1000}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for number, name, email, phone in rows:
        if number not in parent:
            continue
        email = (email or "").strip().lower()
        phone, name = re.sub("[^0-9]", "", phone or ""), " ".join((name or "").lower().split())
        for key in [email if "@" in email else None, (phone, name) if phone and name else None]:
            if key:
                a, b = root(keys.setdefault(key, number)), root(number)
                parent[max(a, b)] = min(a, b)
    persons = [root(n) for n in parent]
    schema = "customer_id long, customer_name string, email string, phone string"
    got = resolve_customers(spark.createDataFrame(rows, schema)).collect()
    assert {tuple(r) for r in got} == {(n, root(n), persons.count(root(n))) for n in parent}


def test_cube_equals_counting_again(spark, data_dir):
    """Three levels, counted from the transactions themselves."""
    curated = jobs.curated_frame(spark, f"{data_dir}/sf0.01").cache()
    got = {(r.period, r.city, r.category): r for r in cube.sales_cube(cube.monthly_cells(curated)).collect()}
    everything, year = F.lit("ALL"), F.col("year").cast("string")
    for keys in [(everything, everything, everything), (year, F.col("city"), everything), ("year_month", everything, "category")]:
        totals = (F.count("*"), F.sum("revenue"), F.count_distinct("customer_id"))
        for *key, orders, revenue, customers in curated.groupBy(*keys).agg(*totals).collect():
            row = got[tuple(key)]
            assert (row.orders, row.revenue) == (orders, revenue or 0)
            assert abs(row.customers - customers) <= max(5, 0.05 * customers)
    curated.unpersist()
