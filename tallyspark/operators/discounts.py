"""How much more customers buy when the same product is discounted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.dedup import null_safe_join
from tallyspark.session import stored

#: Results below this size are rounding errors.
ZERO = 1e-9


def _or_zero(value: Column) -> Column:
    return F.when(F.abs(value) < ZERO, F.lit(0.0)).otherwise(value)


def discount_effect(curated: DataFrame) -> DataFrame:
    """Per category the least-squares slope of log quantity on discount, each product
    having a level of its own, and the slope's standard error.

    Discount and log quantity are measured from their means over the product.  Sums of
    these distances are all that is needed, so nothing but sums leaves a task."""
    offered = curated.where("discount >= 0 AND discount < 1").select(
        "category", "product_id", F.col("discount").alias("x"), F.log("quantity").alias("y")
    )
    product = ["category", "product_id"]
    means = offered.groupBy(*product).agg(
        F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"), (F.min("x") < F.max("x")).alias("varied")
    )
    # a product with one discount says nothing about it, not even by rounding errors
    centred = stored(
        null_safe_join(offered, means, product).select(
            "category",
            F.when(F.col("varied"), F.col("x") - F.col("mean_x")).otherwise(0.0).alias("x"),
            (F.col("y") - F.col("mean_y")).alias("y"),
        ),
        "discounts",
    )
    products = means.groupBy("category").agg(F.count("*").alias("products"), F.max("varied").alias("varied"))
    slopes = centred.groupBy("category").agg(
        F.count("*").alias("orders"), F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("x") ** 2).alias("xx")
    )
    known = null_safe_join(slopes, products, ["category"]).withColumn(
        "effect", F.when(F.col("varied"), F.try_divide("xy", "xx"))
    )
    missed = F.col("y") - F.coalesce("effect", F.lit(0.0)) * F.col("x")
    rest = (
        null_safe_join(centred, known.select("category", "effect"), ["category"])
        .groupBy("category")
        .agg(F.sum(missed**2).alias("rest"))
    )
    free = F.col("orders") - F.col("products") - 1
    error = F.when(F.col("effect").isNotNull() & (free >= 1), F.sqrt(F.col("rest") / (free * F.col("xx"))))
    return null_safe_join(known, rest, ["category"]).select(
        "category", "orders", "products", _or_zero(F.col("effect")).alias("effect"), _or_zero(error).alias("std_error")
    )
