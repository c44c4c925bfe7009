"""Unusual months in series made up for the test."""

from tallyspark.operators.anomalies import sales_anomalies


def test_single_jumps_are_anomalies_and_recurring_peaks_are_not(spark):
    first = 2021 * 12
    rows = []
    for month in range(first, first + 36):
        rows.append(("category", "steady", month, 300 if month % 12 == 11 else 100 + month - first))
        rows.append(("category", "jump", month, 400 if month == first + 16 else 100))
        rows.append(("city", "gap", month, 5 if month == first + 3 else 100))
        rows.append(("city", "none", month, 0))
    found = sales_anomalies(spark.createDataFrame(rows, "dimension string, name string, month int, orders bigint"))
    got = [(r.name, r.year_month) for r in found.where("anomaly").collect()]
    assert sorted(got) == [("gap", "2021-04"), ("jump", "2022-05")]
    assert found.where("expected_orders >= 0 AND expected_orders < 1e9").count() == len(rows)
