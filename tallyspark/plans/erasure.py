"""Customers who asked to be forgotten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.customers import identified
from tallyspark.operators.persons import email_key
from tallyspark.sources import publish


def forgotten_customers(requests: DataFrame, records: DataFrame) -> DataFrame:
    """The customer numbers that requests name, or whose records have an e-mail
    address that they name.  The shared walk-in account is never among them."""
    addresses = requests.select(email_key().alias("address")).where("address IS NOT NULL").distinct()
    by_address = records.select("customer_id", email_key().alias("address")).join(addresses, "address", "left_semi")
    return identified(requests.select("customer_id").union(by_address.select("customer_id"))).distinct()


def without_customers(curated: DataFrame, forgotten: DataFrame) -> DataFrame:
    """All sales, with number and name of the forgotten customers NULL."""
    marked = curated.join(forgotten.withColumn("_forgotten", F.lit(True)), "customer_id", "left")
    return marked.select(
        *[
            F.when(F.col("_forgotten").isNull(), F.col(name)).alias(name)
            if name in ("customer_id", "customer_name")
            else F.col(name)
            for name in curated.columns
        ]
    )


def forget_customers(
    spark: SparkSession, root: str, run_id: str, requests: DataFrame, records: DataFrame
) -> str:
    """Replace a published run of the curated table, committed by this process, by one
    without the forgotten customers; returns the new run's id.  The old run is removed
    once the new one is committed, so readers always find a whole table."""
    name = "curated_transactions"
    curated = publish.reload_published(spark, root, name, run_id)
    left = without_customers(curated, forgotten_customers(requests, records))
    new = publish.publish_tables(spark, {name: left}, root)
    publish.withdraw_run(spark, root, run_id)
    return new
