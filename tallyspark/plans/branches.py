"""Sales of the branches, from the workbooks they upload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.dedup import keep_first_by_key
from tallyspark.operators.reports import revenue_total, share_of_total, sort_report
from tallyspark.plans.curate import annotate_winners
from tallyspark.sources.workbooks import as_feed


def branch_sales(files: DataFrame, rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Files, orders and revenue per branch, best first.

    ``files`` and ``rows`` are what ``receive_uploads`` returns.  A transaction
    sent in several files counts once, for the branch that sent it first.  Sales
    are summed per file before they meet the branches."""
    known = as_feed(rows).where(F.col("transaction_id").isNotNull())
    sold = annotate_winners(keep_first_by_key(known), catalogue).where("passed")
    by_file = sold.groupBy(F.col("record_no.file_name").alias("file_name")).agg(
        F.count("*").alias("orders"), revenue_total().alias("revenue")
    )
    loaded = by_file.withColumn("status", F.lit("loaded"))
    branches = files.join(loaded, ["file_name", "status"], "left").groupBy("branch_id").agg(
        F.count_if(F.col("status") != "superseded").alias("files"),
        F.count_if(F.col("status") == "rejected").alias("rejected_files"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        revenue_total().alias("revenue"),
    )
    return sort_report(share_of_total(branches, "revenue", "revenue_pct"), "revenue", ["branch_id"])
