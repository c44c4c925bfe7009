"""Booking of sales that branches wrote down by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.derive import add_revenue, mask_pii
from tallyspark.operators.enrich import prepare_dimension
from tallyspark.operators.matching import match_misspelt_products
from tallyspark.operators.resent import comparable_sales, sales_resent_under_new_id


def book_manual_sales(manual: DataFrame, curated: DataFrame, catalogue: DataFrame) -> DataFrame:
    """All manual sales with their ``status`` and, where booked, their ``revenue``.

    A missing product is found by its name, a missing price in the catalogue, and a
    missing quantity counts as 1.  A sale that the tills sent as well is
    'already_recorded'; sales without customer or product, without a day, or of no units are
    kept with the reason.  Contact details are masked."""
    pairs = sales_resent_under_new_id(comparable_sales(curated, manual))
    recorded = (
        pairs.where("first_source = 'feeds' AND second_source = 'manual_sales'")
        .select(F.col("second_id").alias("sale_id"))
        .distinct()
        .withColumn("recorded", F.lit(True))
    )
    matched = match_misspelt_products(manual, catalogue).select("sale_id", F.col("product_id").alias("named_id"))
    prices = prepare_dimension(catalogue).select("product_id", "standard_price")
    complete = (
        manual.join(matched, "sale_id", "left")
        .join(recorded, "sale_id", "left")
        .withColumn("product_id", F.coalesce("product_id", "named_id"))
        .join(prices, "product_id", "left")
        .withColumn("price", F.coalesce("price", "standard_price"))
        .withColumn("quantity", F.coalesce("quantity", F.lit(1.0)))
        .withColumn("discount", F.lit(0.0))
    )
    status = (
        F.when(F.col("recorded"), "already_recorded")
        .when(F.col("customer_id").isNull() | F.col("product_id").isNull(), "missing_key")
        .when(F.col("sold_on").isNull(), "invalid_date")
        .when(F.col("quantity") > 0, "booked")
        .otherwise("invalid_quantity")
    )
    booked = add_revenue(mask_pii(complete.withColumn("status", status)))
    return booked.withColumn("revenue", F.when(F.col("status") == "booked", F.col("revenue"))).drop(
        "named_id", "recorded", "standard_price", "discount"
    )
