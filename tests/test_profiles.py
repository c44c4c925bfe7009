"""Checks on the real tables for queries without a DuckDB statement."""

import io
import re
import zipfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyspark.plans import jobs
from tallyspark.schema import CURATED_COLUMNS, FEED_COLUMNS


def _data_sheet_rows(content: bytes) -> int:
    """Rows with at least one value in the data sheet, counted with plain
    regular expressions over the workbook XML (header row included)."""
    z = zipfile.ZipFile(io.BytesIO(content))
    wb = z.read("xl/workbook.xml").decode()
    rid = re.search(r'<sheet name="retail_data" sheetId="\d+" r:id="(\w+)"', wb).group(1)
    rels = z.read("xl/_rels/workbook.xml.rels").decode()
    target = re.search(rf'Id="{rid}"[^>]*Target="([^"]+)"', rels).group(1)
    sheet = z.read("xl/" + target).decode()
    return sum(1 for row in re.findall(r"<row[^>]*>(.*?)</row>", sheet, re.DOTALL) if "<v>" in row or "<t" in row)


def test_ingested_rows_per_file(spark, data_dir):
    for scale in ("sf0.01", "sf0.1", "odd"):
        root = f"{data_dir}/{scale}"
        table = pq.read_table(f"{root}/branch_workbooks.parquet").to_pandas()
        latest = table.sort_values("uploaded_at").groupby("file_name").tail(1)
        expected = {r.file_name: _data_sheet_rows(r.content) - 1 for r in latest.itertuples()}
        got = {
            r.file_name: r["count"]
            for r in jobs.ingest_workbooks(spark, root).groupBy("file_name").count().collect()
        }
        assert got == {k: v for k, v in expected.items() if v > 0}, scale


def test_headers_cover_the_feed_columns(spark, data_dir):
    h = jobs.normalize_headers(spark, f"{data_dir}/sf0.1")
    per_file = h.groupBy("file_name").agg(
        F.sort_array(F.collect_list("column_name")).alias("names"), F.max(F.col("collides").cast("int")).alias("c")
    ).collect()
    assert per_file and all(r.names == sorted(FEED_COLUMNS) and r.c == 0 for r in per_file)


def test_table_profile_counts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    prof = jobs.table_profile(spark, root)
    by_table = {}
    for r in prof.collect():
        by_table.setdefault(r.table_name, []).append(r)
    assert set(by_table) == {"retail_data1", "retail_data2", "product_dim", "stacked", "curated"}
    assert by_table["curated"][0].rows == jobs.curated_frame(spark, root).count()
    assert by_table["stacked"][0].rows == by_table["retail_data1"][0].rows + by_table["retail_data2"][0].rows
    curated = sorted(by_table["curated"], key=lambda r: r.position)
    assert [r.column_name for r in curated] == list(CURATED_COLUMNS)
    assert {r.column_name: r.data_type for r in curated}["transaction_date"] == "timestamp_ntz"
    assert {r.column_name: r.data_type for r in curated}["revenue"] == "decimal(18,2)"
    for rows in by_table.values():
        assert {r.rows for r in rows} == {rows[0].rows} and {r.columns for r in rows} == {len(rows)}
