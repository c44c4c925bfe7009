"""The whole refresh: load, profile, curate, report, publish, reload, validate.

Curation runs once: the curated table is written as part of the publish run
and every report is computed from the written table, so the feeds are
scanned and deduplicated a single time and the reports read the curated
columns they need from Parquet.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import kpis, quality, reports
from tallyspark.options import CurateOptions
from tallyspark.plans.curate import curate
from tallyspark.schema import TOTAL_TYPE
from tallyspark.sources import publish
from tallyspark.sources.publish import new_run_id, table_path, write_table

# Dashboard table name -> report built from the curated table.
REPORTS = {
    "KPI_Summary": kpis.kpi_summary,
    "Revenue_by_Category": reports.revenue_by_category,
    "Revenue_by_City": reports.revenue_by_city,
    "Revenue_by_Product": reports.revenue_by_product,
    "Revenue_by_Channel": reports.revenue_by_channel,
    "Revenue_by_Payment": reports.revenue_by_payment,
    "Monthly_Revenue": reports.monthly_revenue,
    "City_Category_Matrix": reports.city_category_matrix,
}


def pre_cleaning_profile(stacked: DataFrame, catalogue: DataFrame) -> dict[str, DataFrame]:
    """Missing values, exact repeats, repeated keys and numeric statistics."""
    dup_keys = quality.duplicate_keys_by_source(stacked).unionByName(
        quality.duplicate_key_count(catalogue, "product_id").select(
            F.lit("product_dim").alias("table_name"),
            F.lit("product_id").alias("key_column"),
            "rows",
            "duplicate_keys",
        )
    )
    return {
        "missing_audit": quality.missing_audit(stacked),
        "duplicate_row_count": quality.duplicate_row_count(stacked),
        "duplicate_key_count": dup_keys,
        "numeric_summary": quality.numeric_summary(stacked),
    }


def publish_dashboard(
    spark: SparkSession,
    stacked: DataFrame,
    catalogue: DataFrame,
    out_root: str,
    options: CurateOptions = CurateOptions(),
    profile_root: str | None = None,
    threads: int = 4,
) -> str:
    """Curate and publish the ten dashboard tables as one committed run.

    The curated table is written first; the reports are then computed from
    the written copy, which also cuts the lineage of the curation plan.
    Independent jobs (the pre-cleaning profile, the catalogue copy, the
    curated table, then the reports) are submitted from a few driver threads
    so that Spark runs them side by side."""
    run_id = new_run_id()
    curated_path = table_path(out_root, run_id, "curated_transactions")
    with ThreadPoolExecutor(max_workers=threads) as pool:
        pending = []
        if profile_root is not None:
            profile = pre_cleaning_profile(stacked, catalogue)
            pending.append(pool.submit(publish.publish_tables, spark, profile, profile_root))
        pending.append(
            pool.submit(
                write_table,
                catalogue.drop("catalogue_order"),
                table_path(out_root, run_id, "product_dim"),
            )
        )
        pool.submit(write_table, curate(stacked, catalogue, options), curated_path).result()
        stored = spark.read.parquet(curated_path)
        pending += [
            pool.submit(write_table, build(stored), table_path(out_root, run_id, name))
            for name, build in REPORTS.items()
        ]
        for job in pending:
            job.result()
    names = ["product_dim", "curated_transactions", *REPORTS]
    publish.commit_run(spark, out_root, run_id, names)
    return run_id


def report_totals(curated: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Per report: its revenue and orders sums against the curated totals."""
    expected = totals if totals is not None else kpis.kpi_totals(curated)
    sums = []
    for name, build in [
        ("revenue_by_category", reports.revenue_by_category),
        ("revenue_by_city", reports.revenue_by_city),
        ("revenue_by_product", reports.revenue_by_product),
        ("revenue_by_channel", reports.revenue_by_channel),
        ("revenue_by_payment", reports.revenue_by_payment),
        ("monthly_revenue", reports.monthly_revenue),
    ]:
        r = build(curated)
        sums.append(
            r.agg(
                F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
                F.sum("orders").cast("bigint").alias("orders"),
            ).select(F.lit(name).alias("report"), "revenue", "orders")
        )
    matrix = reports.city_category_matrix(curated)
    cells = [F.col("`" + c.replace("`", "``") + "`") for c in matrix.columns if c != "city"]
    cell_sum = sum(cells, F.lit(0).cast(TOTAL_TYPE)) if cells else F.lit(0).cast(TOTAL_TYPE)
    sums.append(
        matrix.agg(F.sum(cell_sum).cast(TOTAL_TYPE).alias("revenue")).select(
            F.lit("city_category_matrix").alias("report"),
            F.coalesce("revenue", F.lit(0).cast(TOTAL_TYPE)).alias("revenue"),
            F.lit(None).cast("bigint").alias("orders"),
        )
    )
    out = sums[0]
    for s in sums[1:]:
        out = out.unionByName(s)
    exp_rev = expected.select("total_revenue").scalar()
    exp_orders = expected.select("total_orders").scalar()
    return out.select(
        "report",
        F.coalesce("revenue", F.lit(0).cast(TOTAL_TYPE)).alias("revenue"),
        "orders",
        exp_rev.alias("expected_revenue"),
        exp_orders.alias("expected_orders"),
    ).withColumn(
        "matches",
        (F.col("revenue") == F.col("expected_revenue"))
        & (F.col("orders").isNull() | (F.col("orders") == F.col("expected_orders"))),
    )


def run_pipeline(
    spark: SparkSession,
    stacked: DataFrame,
    catalogue: DataFrame,
    out_root: str,
    options: CurateOptions = CurateOptions(),
    profile_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the dashboard tables, reload the published curated table and
    return its validation checks (raising on a failed check when strict)."""
    run_id = publish_dashboard(spark, stacked, catalogue, out_root, options, profile_root)
    stored = publish.reload_published(spark, out_root, "curated_transactions", run_id)
    checks = quality.validate_curated(stored)
    if strict:
        quality.assert_valid(checks)
    return checks
