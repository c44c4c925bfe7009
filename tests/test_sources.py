"""Declared-schema reads: header normalisation, collisions, required and
optional columns, tokens and NaN, CSV input."""

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.clean import fill_defaults
from tallyspark.sources.tables import SchemaError, load_catalogue, load_sources, normalize_header


def write(spark, rows, schema, path, fmt="parquet"):
    df = spark.createDataFrame(rows, schema)
    if fmt == "csv":
        df.write.option("header", True).csv(path)
    else:
        df.write.parquet(path)
    return path


FULL = (
    "record_no bigint, `Transaction ID` bigint, customer_id bigint, customer_name string, "
    "product_id bigint, price double, product_name string, category string, "
    "` Purchase Location ` string, city string, transaction_date string, quantity double, "
    "payment_method string, discount double, payment_status string, email string, phone string"
)
ROW = (1, 10, 20, "N/A", 30, float("nan"), "lamp", "NULL", "online", " N/A", "03/04/2024", 1.0, "upi", 0.1, "paid", "x", "y")


def test_headers_are_normalised_and_tokens_nulled(spark, scratch_dir):
    p = write(spark, [ROW], FULL, f"{scratch_dir}/f1")
    row = load_sources(spark, [p], ["retail_data1"]).first()
    assert normalize_header(" Purchase Location ") == "purchase_location"
    assert row.transaction_id == 10 and row.purchase_location == "online"
    assert row.customer_name is None and row.category is None and row.price is None
    assert row.city == " N/A"


def test_colliding_headers_are_rejected(spark, scratch_dir):
    schema = FULL.replace("payment_method string", "payment_method string, ` Payment Method` string")
    p = write(spark, [ROW[:13] + ("cash",) + ROW[13:]], schema, f"{scratch_dir}/f2")
    with pytest.raises(SchemaError):
        load_sources(spark, [p], ["retail_data1"])


def test_missing_required_column_fails_before_running(spark, scratch_dir):
    schema = FULL.replace("quantity double, ", "")
    p = write(spark, [ROW[:11] + ROW[12:]], schema, f"{scratch_dir}/f3")
    with pytest.raises(SchemaError):
        load_sources(spark, [p], ["retail_data1"])


def test_optional_column_absent_becomes_null_then_default(spark, scratch_dir):
    schema = FULL.replace("discount double, ", "")
    p1 = write(spark, [ROW[:13] + ROW[14:]], schema, f"{scratch_dir}/f4")
    p2 = write(spark, [(2,) + ROW[1:]], FULL, f"{scratch_dir}/f5")
    st = load_sources(spark, [p1, p2], ["retail_data1", "retail_data2"])
    got = {r.source: r.discount for r in fill_defaults(st).collect()}
    assert got == {"retail_data1": 0.0, "retail_data2": 0.1}


def test_csv_feed_and_catalogue(spark, scratch_dir):
    p = write(spark, [ROW], FULL, f"{scratch_dir}/c1", fmt="csv")
    row = load_sources(spark, [p], ["retail_data1"], fmt="csv").first()
    assert (row.record_no, row.transaction_id, row.quantity) == (1, 10, 1.0)
    cat = write(
        spark,
        [(1, "A", "X", 1.0), (1, "B", "Y", 2.0)],
        "product_id bigint, product_name string, category string, price double",
        f"{scratch_dir}/c2",
        fmt="csv",
    )
    df = load_catalogue(spark, cat, fmt="csv")
    assert df.count() == 2 and df.where(F.col("product_id") == 1).count() == 2
