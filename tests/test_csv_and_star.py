"""CSV publishing, the star schema, recovered sales and forecasts over small tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tallyspark.plans.recovery import recover_lost_transactions
from tallyspark.plans.star import publish_star_schema, star_summary
from tallyspark.schema import CATALOGUE_SCHEMA, FEED_SCHEMA

# made up for the test: texts that CSV readers like to change
TEXTS = [
    None, "", " ", "  padded\t", 'say "hi"', '"', '""', "a,b", "back\\slash", '\\"', "two\nlines", "\r", "x\r\ny",
    "é ü", "007", "1e5", "2024-01-01", "NULL", "null", "NaN", "#", "\\N", "'", "\n",
]


def _catalogue(spark):
    rows = [(1, "blue mug", "Home", 5.0), (2, "Lamp", "Home", 9.0), (3, " lamp", "Home", 9.0)]
    return spark.createDataFrame(rows, CATALOGUE_SCHEMA).withColumn("catalogue_order", F.col("product_id"))


def test_recovered_sales(spark):
    def sale(number, transaction, product, name, date="03/01/2024", quantity=2.0):
        values = dict.fromkeys(FEED_SCHEMA.names) | {
            "record_no": number, "transaction_id": transaction, "customer_id": 7, "product_id": product,
            "product_name": name, "transaction_date": date, "quantity": quantity, "price": 3.0,
        }
        return tuple(values[name] for name in FEED_SCHEMA.names)

    rows = [
        sale(1, 10, 1, "x"),  # curated as it is
        sale(2, 10, None, "Blue Mug"),
        sale(3, 11, None, " BLUE mug "),  # named
        sale(4, 12, None, "lamp"),  # two products have that name
        sale(5, 12, 2, None),  # a later version
        sale(6, 13, 1, "x", date="31/02/2024"),  # never usable
        sale(7, 14, None, None),
        sale(8, None, 1, "x"),
    ]
    stacked = spark.createDataFrame(rows, FEED_SCHEMA).withColumn("source", F.lit("retail_data1"))
    got = {tuple(r) for r in recover_lost_transactions(stacked, _catalogue(spark)).collect()}
    assert got == {
        (11, "retail_data1", 3, 1, "product_name", Decimal("6.00")),
        (12, "retail_data1", 5, 2, "later_version", Decimal("6.00")),
    }


SALES = (
    "transaction_id long, customer_id long, product_id long, product_name string, category string, "
    "city string, transaction_date timestamp_ntz, year int, month int, revenue decimal(18,2)"
)


def _sales(spark, months):
    """Made-up sales: one row per (category, year, month)."""
    return spark.createDataFrame(
        [
            (n, n % 2, n % 5, "P", category, [None, "Pune", "Goa"][n % 3], dt.datetime(y, m, 5, 13), y, m, Decimal(2))
            for n, (category, y, m) in enumerate(months)
        ],
        SALES,
    )


def test_star_schema(spark, scratch_dir):
    regions = spark.createDataFrame([("pune", "West", "MH"), ("Delhi", "North", "DL")], "city string, region string, state string")
    sales = _sales(spark, [("A", 2023, 3)] * 5 + [("B", 2024, 2)])
    run = publish_star_schema(spark, sales, _catalogue(spark), regions, scratch_dir)
    got = {r.table_name: tuple(r)[1:] for r in star_summary(spark, scratch_dir, run).collect()}
    assert got == {
        "fact_sales": (6, 6, Decimal(12)),
        "dim_product": (5, 6, Decimal(12)),
        "dim_customer": (2, 6, Decimal(12)),
        "dim_city": (3, 4, Decimal(8)),
        "dim_date": (365 + 366, 6, Decimal(12)),
    }
    empty = publish_star_schema(spark, sales.limit(0), _catalogue(spark), regions, scratch_dir)
    rows = {r.table_name: r.rows for r in star_summary(spark, scratch_dir, empty).collect()}
    assert rows == {"fact_sales": 0, "dim_product": 3, "dim_customer": 0, "dim_city": 2, "dim_date": 0}
