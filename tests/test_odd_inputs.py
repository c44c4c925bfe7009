"""Inputs that are rare, missing or replaced."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyspark.functions.dates import parse_day_first
from tallyspark.operators import dashboard, quality, reports
from tallyspark.operators.derive import add_revenue
from tallyspark.plans import jobs
from tallyspark.session import read_if_present


def test_second_60_is_no_time(spark):
    df = spark.createDataFrame([("31/01/2024 23:59:60",), ("31/01/2024 23:59:59",)], "t string")
    got = [r[0] for r in df.select(parse_day_first(F.col("t"))).collect()]
    assert got[0] is None
    assert str(got[1]) == "2024-01-31 23:59:59"


def test_revenue_out_of_range_is_null(spark):
    rows = [(1e17, 1e9, 0.0), (float("inf"), 1.0, 0.0), (2.0, 3.0, 0.5)]
    df = add_revenue(spark.createDataFrame(rows, "price double, quantity double, discount double"))
    assert [r.revenue is None for r in df.collect()] == [True, True, False]


def test_matrix_takes_any_category(spark):
    rows = [("Pune", c, 1.0) for c in ("City", "a`b", "x.y")]
    df = spark.createDataFrame(rows, "city string, category string, revenue double")
    matrix = reports.city_category_matrix(df)
    assert matrix.columns == ["city", "City (category)", "a`b", "x.y"]
    assert [float(x) for x in matrix.first()[1:]] == [1.0, 1.0, 1.0]


def test_empty_feeds_keep_their_rows(spark, data_dir):
    empty = jobs.stacked_feeds(spark, f"{data_dir}/sf0.001").limit(0)
    keys = quality.duplicate_keys_by_source(empty).collect()
    assert sorted((r.table_name, r.rows, r.duplicate_keys) for r in keys) == [
        ("retail_data1", 0, 0),
        ("retail_data2", 0, 0),
        ("stacked", 0, 0),
    ]
    nobody = spark.createDataFrame([], "city string, customer_id long")
    assert [tuple(r) for r in dashboard.approx_distinct_customers(nobody).collect()] == [("ALL", 0, 0)]


def test_only_a_missing_path_counts_as_empty(spark, scratch_dir):
    assert read_if_present(lambda: spark.read.json(f"{scratch_dir}/none")) is None
    with pytest.raises(AnalysisException):
        read_if_present(lambda: spark.range(1).select("missing"))


def test_streams_read_part_files_and_notice_replaced_inputs(spark, data_dir, scratch_dir):
    source, folder = f"{data_dir}/sf0.001", f"{scratch_dir}/tables"
    # the catalogue stays in one part: its later rows replace earlier ones
    for name, parts in (("retail_feed1", 3), ("retail_feed2", 3), ("product_details", 1)):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        table.repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    expected = [tuple(r) for r in jobs.monthly_revenue(spark, source).collect()]
    got = jobs.stream_monthly_revenue(spark, folder).collect()
    assert [tuple(r) for r in got] == expected
    half = spark.read.parquet(f"{source}/retail_feed1.parquet").where("record_no % 2 = 0")
    half.coalesce(1).write.mode("overwrite").parquet(f"{folder}/retail_feed1.parquet")
    expected = [tuple(r) for r in jobs.monthly_revenue(spark, folder).collect()]
    assert [tuple(r) for r in jobs.stream_monthly_revenue(spark, folder).collect()] == expected
