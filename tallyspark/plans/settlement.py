"""What became of the revenue booked in each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import standardize
from tallyspark.operators.reports import revenue_total
from tallyspark.plans.restatement import with_export_time

STATUSES = ("Paid", "Pending", "Failed", "Refunded")


def settled_revenue(curated: DataFrame, stacked: DataFrame, export_runs: DataFrame) -> DataFrame:
    """Monthly revenue, split by each transaction's latest payment status.

    Curation keeps a transaction's first record, so the status is taken from its last
    record that has one: the last exported, records of no export after all others."""
    records = stacked.where("transaction_id IS NOT NULL").withColumn("status", standardize(F.col("payment_status")))
    known = with_export_time(records.where("status <> ''"), export_runs)
    recency = F.struct(F.isnull("exported_at").alias("open"), "exported_at", "source", "record_no")
    latest = known.groupBy("transaction_id").agg(F.max_by("status", recency).alias("status"))
    status = F.coalesce("status", F.lit(""))

    def part(name: str, of: list[str]) -> Column:
        return F.when(status.isin(of) if of else ~status.isin(*STATUSES), F.col("revenue")).alias(name)

    names = [name.lower() for name in STATUSES]
    split = curated.join(latest, "transaction_id", "left").select(
        "year_month",
        "revenue",
        *[part(name, [value]) for name, value in zip(names, STATUSES, strict=True)],
        part("other", []),
    )
    totals = [revenue_total(name).alias(name) for name in ("revenue", *names, "other")]
    return split.groupBy("year_month").agg(*totals).orderBy("year_month")
