"""Curation, KPIs and reports of the hand-worked fixture, both modes."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import kpis, quality, reports
from tallyspark.options import CurateOptions
from tallyspark.plans.curate import curate
from tests import golden


@pytest.fixture()
def curated(spark):
    return curate(golden.stacked(spark), golden.catalogue(spark))


@pytest.fixture()
def curated_literal(spark):
    return curate(golden.stacked(spark), golden.catalogue(spark), CurateOptions.as_written())


def by_id(df):
    return {r.transaction_id: r for r in df.collect()}


def test_curated_rows(curated):
    rows = by_id(curated)
    assert sorted(rows) == [1, 2, 6, 7, 8, 9]
    assert (rows[1].product_name, rows[1].category, rows[1].city) == ("Desk Lamp", "Home", "Pune")
    assert (rows[1].purchase_location, rows[1].payment_method) == ("online", "Upi")
    assert rows[2].price == 10.0 and rows[2].quantity == 1.0 and rows[2].discount == 0.0
    assert (rows[6].product_name, rows[6].category) == ("Usb Cable", "Electronics")
    assert rows[6].revenue == Decimal("0.12")
    assert rows[7].price is None and rows[7].revenue is None and rows[7].city is None
    assert rows[8].purchase_location is None and rows[8].revenue == Decimal("45.00")
    assert rows[9].revenue == Decimal("17.00")
    assert {r.email_masked for r in rows.values()} == {"****@****.***"}
    assert {r.phone_masked for r in rows.values()} == {"**********"}
    assert [r.revenue for r in curated.orderBy("transaction_id").collect()] == [
        Decimal("72.00"), Decimal("10.00"), Decimal("0.12"), None, Decimal("45.00"), Decimal("17.00")
    ]


def test_curated_rows_as_written(curated_literal):
    rows = by_id(curated_literal)
    assert sorted(rows) == [1, 2, 6, 7, 8]
    assert (rows[6].product_name, rows[6].category) == ("Nan", "Nan")
    assert rows[7].city == "Nan"
    assert rows[8].purchase_location == "nan"


def kpi_values(df):
    return {r.kpi: (r.value_num if r.value_text is None else r.value_text) for r in kpis.kpi_summary(df).collect()}


def test_kpis(curated):
    k = kpi_values(curated)
    assert k["Total Revenue"] == 144.12
    assert k["Total Orders"] == 6
    assert k["Average Order Value"] == 28.82
    assert k["Total Units Sold"] == 13
    assert k["Average Discount Rate"] == 0.1417
    assert k["Total Discount Value"] == 23.12
    assert k["Online Revenue"] == 72.12
    assert k["Offline Revenue"] == 27.0
    assert k["Online Revenue %"] == 50.04
    assert k["Offline Revenue %"] == 18.73
    assert k["Top Selling Product"] == "Desk Lamp"
    assert k["Top Product Revenue"] == 72.0


def test_kpis_as_written(curated_literal):
    k = kpi_values(curated_literal)
    assert (k["Total Revenue"], k["Total Orders"], k["Average Order Value"]) == (127.12, 5, 31.78)
    assert (k["Total Units Sold"], k["Average Discount Rate"]) == (12, 0.17)
    assert (k["Online Revenue %"], k["Offline Revenue %"]) == (56.73, 7.87)
    assert k["Top Selling Product"] == "Desk Lamp"


def test_kpi_positions_and_labels(curated):
    rows = kpis.kpi_summary(curated).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 13))
    assert [r.kpi for r in rows] == list(kpis.KPI_LABELS)


def test_reports(curated):
    cat = {r.category: (float(r.revenue), r.orders) for r in reports.revenue_by_category(curated).collect()}
    assert cat == {"Apparel": (72.0, 3), "Home": (72.0, 1), "Electronics": (0.12, 1), "Misc": (0.0, 1)}
    city = {r.city: (float(r.revenue), r.orders) for r in reports.revenue_by_city(curated).collect()}
    assert city == {"Pune": (89.12, 3), "New Delhi": (55.0, 2), None: (0.0, 1)}
    chan = {r.purchase_location: (float(r.revenue), r.orders) for r in reports.revenue_by_channel(curated).collect()}
    assert chan == {"offline": (27.0, 3), "online": (72.12, 2), None: (45.0, 1)}
    pay = {r.payment_method: (float(r.revenue), r.orders) for r in reports.revenue_by_payment(curated).collect()}
    assert pay == {"Upi": (72.12, 2), "Credit Card": (45.0, 2), "Cash": (27.0, 2)}
    month = [(r.year_month, float(r.revenue), r.orders) for r in reports.monthly_revenue(curated).collect()]
    assert month == [("2024-01", 10.0, 1), ("2024-04", 117.0, 3), ("2024-07", 17.0, 1), ("2024-12", 0.12, 1)]


def test_category_ties_sorted_by_name(curated):
    order = [r.category for r in reports.revenue_by_category(curated).collect()]
    assert order == ["Apparel", "Home", "Electronics", "Misc"]


def test_matrix_fills_zero(curated):
    m = {r.city: r.asDict() for r in reports.city_category_matrix(curated).collect()}
    assert m["Pune"]["Apparel"] == Decimal("17.00") and m["Pune"]["Misc"] == Decimal("0.00")
    assert list(reports.city_category_matrix(curated).columns) == [
        "city", "Apparel", "Electronics", "Home", "Misc"
    ]


def test_cleaning_audit_counts(spark):
    audit = {r.step: r for r in quality.cleaning_audit(golden.stacked(spark)).collect()}
    assert audit["drop_exact_duplicates"].rows_in == 13
    assert audit["drop_exact_duplicates"].rows_out == 12
    assert audit["keep_first_by_transaction"].rows_out == 10
    assert audit["drop_missing_keys"].rows_out == 8
    assert (audit["fill_price"].affected, audit["fill_discount"].affected, audit["fill_quantity"].affected) == (2, 1, 1)
    assert audit["drop_invalid_dates"].rows_out == 7
    assert audit["filter_positive_quantity"].rows_out == 6


def test_quarantine_labels(spark):
    q = {(r.source, r.record_no): r.rejected_by for r in quality.quarantine_rejected_rows(golden.stacked(spark)).collect()}
    assert q == {
        ("retail_data1", 2): "drop_exact_duplicates",
        ("retail_data1", 4): "filter_positive_quantity",
        ("retail_data1", 5): "drop_missing_keys",
        ("retail_data1", 6): "drop_invalid_dates",
        ("retail_data2", 1): "keep_first_by_transaction",
        ("retail_data2", 2): "keep_first_by_transaction",
        ("retail_data2", 5): "drop_missing_keys",
    }


def test_order_of_input_does_not_matter(spark, curated):
    shuffled = golden.stacked(spark).orderBy(F.rand(7)).repartition(5)
    again = curate(shuffled, golden.catalogue(spark))
    assert sorted(curated.collect()) == sorted(again.collect())


def test_repeated_catalogue_id(spark):
    cat = spark.createDataFrame(
        [(1, "Desk Lamp", "Home", 40.0, 0), (1, "DESK LAMP", "Home", 44.0, 1)],
        "product_id bigint, product_name string, category string, price double, r int",
    ).withColumn("catalogue_order", F.struct(F.lit("f").alias("_file"), F.col("r").alias("_row"))).drop("r")
    rows = [("retail_data1", 1, 1, 1, 1, None, None, None, "online", "pune", "03/04/2024", 1.0, "upi", 0.0, "paid")]
    st = spark.createDataFrame(rows, golden.STACKED_SCHEMA).withColumns(
        {"customer_name": F.lit("x"), "email": F.lit("x"), "phone": F.lit("x")}
    )
    one = curate(st, cat).collect()
    assert len(one) == 1 and one[0].price == 44.0 and one[0].product_name == "Desk Lamp"
    fanned = curate(st, cat, CurateOptions(dedupe_dimension=False)).collect()
    assert len(fanned) == 2 and {r.price for r in fanned} == {44.0}


def test_empty_input(spark):
    empty = curate(golden.stacked(spark).limit(0), golden.catalogue(spark))
    k = {r.kpi: (r.value_num, r.value_text) for r in kpis.kpi_summary(empty).collect()}
    assert k["Total Revenue"] == (0.0, None) and k["Total Orders"] == (0.0, None)
    assert k["Total Units Sold"] == (0.0, None)
    assert k["Average Order Value"] == (None, None)
    assert k["Online Revenue %"] == (None, None)
    assert k["Top Selling Product"] == (None, None)


def test_oversized_discount_gives_negative_revenue(spark):
    rows = [("retail_data1", 1, 1, 1, 2, 10.0, "t", "c", "online", "pune", "03/04/2024", 1.0, "upi", 10.0, "paid")]
    st = spark.createDataFrame(rows, golden.STACKED_SCHEMA).withColumns(
        {"customer_name": F.lit("x"), "email": F.lit("x"), "phone": F.lit("x")}
    )
    assert curate(st, golden.catalogue(spark)).first().revenue == Decimal("-90.00")
