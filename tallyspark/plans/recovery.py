"""Sales that curation loses, though a record of them could be used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import standardize
from tallyspark.operators.enrich import prepare_dimension
from tallyspark.plans.curate import annotate_winners


def identify_products(stacked: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Fill a NULL ``product_id`` where exactly one catalogue id has the record's
    product name, and add ``identified``.  NULL and empty names match nothing."""
    names = (
        prepare_dimension(catalogue)
        .select(standardize(F.col("product_name_ref")).alias("_name"), "product_id")
        .where("_name <> ''")
        .groupBy("_name")
        .agg(F.min("product_id").alias("_named_id"), F.count("*").alias("_ids"))
        .where("_ids = 1")
        .drop("_ids")
    )
    unknown = F.when(F.col("product_id").isNull(), standardize(F.col("product_name")))
    return (
        stacked.withColumn("_unknown", unknown)
        .join(names, F.col("_unknown") == F.col("_name"), "left")
        .withColumn("identified", F.col("_named_id").isNotNull())
        .withColumn("product_id", F.coalesce("product_id", "_named_id"))
        .drop("_unknown", "_name", "_named_id")
    )


def recover_lost_transactions(stacked: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The first usable record of every transaction id that curation drops.

    Whether a record is usable depends on that record alone, so one aggregation
    per id finds both its first record and its first usable one."""
    known = stacked.where(F.col("transaction_id").isNotNull())
    checked = annotate_winners(identify_products(known, catalogue), catalogue, keep=("identified",))
    record = F.struct("source", "record_no", "product_id", "identified", "revenue")
    curated = F.col("passed") & ~F.col("identified")
    found = checked.groupBy("transaction_id").agg(
        F.min(F.struct("source", "record_no", curated.alias("curated"))).alias("first"),
        F.min(F.when(F.col("passed"), record)).alias("usable"),
    )
    by = F.when(F.col("usable.identified"), "product_name").otherwise("later_version")
    return found.where("NOT first.curated AND usable IS NOT NULL").select(
        "transaction_id",
        "usable.source",
        "usable.record_no",
        "usable.product_id",
        by.alias("recovered_by"),
        "usable.revenue",
    )
