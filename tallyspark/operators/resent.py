"""Sales that were recorded twice under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.customers import identified

#: Days by which two records of one sale may differ.
DAYS_APART = 3

_SALE = ("source", "id", "customer_id", "price", "quantity", "day", "product_id")


def comparable_sales(curated: DataFrame, manual: DataFrame) -> DataFrame:
    """Curated and manual sales of known customers in one layout."""
    feeds = curated.select(
        F.lit("feeds").alias("source"),
        F.col("transaction_id").alias("id"),
        "customer_id",
        "price",
        "quantity",
        F.to_date("transaction_date").alias("day"),
        "product_id",
    )
    written = manual.select(
        F.lit("manual_sales").alias("source"),
        F.col("sale_id").alias("id"),
        "customer_id",
        "price",
        "quantity",
        F.col("sold_on").alias("day"),
        "product_id",
    )
    return identified(feeds.unionByName(written))


def sales_resent_under_new_id(sales: DataFrame) -> DataFrame:
    """Pairs of sales with equal customer, price and quantity, at most three days
    apart, whose products are equal or not both known.

    Time is cut into bins as long as the largest distance plus a day.  A sale is
    compared with those of its own bin and of the next one only."""
    day = F.unix_date("day")
    binned = sales.dropna(subset=["customer_id", "price", "quantity", "day"]).withColumn(
        "bin", F.floor(day / (DAYS_APART + 1))
    )
    later = binned.select(
        *[F.col(name).alias(f"later_{name}") for name in _SALE],
        F.explode(F.array("bin", F.col("bin") - 1)).alias("later_bin"),
    )
    same = [F.col(name) == F.col(f"later_{name}") for name in ("customer_id", "price", "quantity", "bin")]
    product = F.coalesce(F.col("product_id") == F.col("later_product_id"), F.lit(True))
    one, other = F.struct("source", "id", "day"), F.struct(
        F.col("later_source").alias("source"), F.col("later_id").alias("id"), F.col("later_day").alias("day")
    )
    in_order = F.struct("day", "source", "id") < F.struct("later_day", "later_source", "later_id")
    pairs = (
        binned.join(later, same)
        .where(product & in_order & (F.date_diff("later_day", "day") <= DAYS_APART))
        .select(F.least(one, other).alias("first"), F.greatest(one, other).alias("second"))
    )
    return pairs.select(
        F.col("first.source").alias("first_source"),
        F.col("first.id").alias("first_id"),
        F.col("second.source").alias("second_source"),
        F.col("second.id").alias("second_id"),
        F.date_diff("second.day", "first.day").alias("days_apart"),
    )
