"""Every query with a DuckDB statement gives the same rows as that statement."""

import duckdb
import pytest

from tallyspark.plans import jobs
from tallyspark.plans.reference_sql import available, query_sql
from tests.frames import assert_same_rows, rows_of_pandas, rows_of_spark

TABLES = ("retail_feed1", "retail_feed2", "product_details", "city_regions", "manual_sales", "export_runs", "erasure_requests")


def duck_rows(root: str, name: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return rows_of_pandas(con.execute(query_sql(name)).df())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    result = getattr(jobs, name)(spark, root)
    assert_same_rows(rows_of_spark(result), duck_rows(root, name), result.columns)
