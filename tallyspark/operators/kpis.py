"""Headline KPIs of the curated table.

All KPIs come from one two-level aggregation: partial measures per product
name (which the top-product KPI needs), then one global row.  Every measure
is a decomposable sum, so the plan is a single pass with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numeric import round_half_even
from tallyspark.operators.reports import percent_of
from tallyspark.schema import TOTAL_TYPE


def _zero() -> F.Column:
    return F.lit(0).cast(TOTAL_TYPE)

KPI_LABELS = (
    "Total Revenue",
    "Total Orders",
    "Average Order Value",
    "Total Units Sold",
    "Average Discount Rate",
    "Total Discount Value",
    "Online Revenue",
    "Offline Revenue",
    "Online Revenue %",
    "Offline Revenue %",
    "Top Selling Product",
    "Top Product Revenue",
)


def kpi_measures(curated: DataFrame) -> DataFrame:
    """One row with every KPI of the curated table."""
    revenue = F.col("revenue")
    channel = F.col("purchase_location")
    per_name = curated.groupBy("product_name").agg(
        F.sum(revenue).cast(TOTAL_TYPE).alias("rev"),
        F.count("*").alias("orders"),
        F.count(revenue).alias("rev_rows"),
        F.sum(F.col("quantity").cast("decimal(28,6)")).alias("units"),
        F.sum(F.col("discount").cast("decimal(28,10)")).alias("disc"),
        F.sum(
            F.when(
                F.col("price").isNotNull(),
                (F.col("price") * F.col("quantity") * F.col("discount")).cast("decimal(30,10)"),
            )
        ).alias("disc_value"),
        F.sum(F.when(channel == "online", revenue)).cast(TOTAL_TYPE).alias("online"),
        F.sum(F.when(channel == "offline", revenue)).cast(TOTAL_TYPE).alias("offline"),
    )
    # Top product: the largest name revenue, then the smallest name; rows
    # with a NULL name take no part.
    name_rev = F.coalesce(F.col("rev"), _zero())
    named = F.col("product_name").isNotNull()
    candidate = F.when(
        named, F.struct(F.col("product_name").alias("name"), name_rev.alias("rev"))
    )
    rank_key = F.when(
        named, F.struct((-name_rev).alias("neg"), F.col("product_name").alias("name"))
    )
    g = per_name.agg(
        F.coalesce(F.sum("rev"), _zero()).cast(TOTAL_TYPE).alias("total_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.sum("rev_rows").alias("rev_rows"),
        F.coalesce(F.sum("units").cast("bigint"), F.lit(0).cast("bigint")).alias("total_units"),
        F.sum("disc").alias("disc"),
        F.sum("disc_value").alias("disc_value"),
        F.coalesce(F.sum("online"), _zero()).cast(TOTAL_TYPE).alias("online_revenue"),
        F.coalesce(F.sum("offline"), _zero()).cast(TOTAL_TYPE).alias("offline_revenue"),
        F.min_by(candidate, rank_key).alias("top"),
    )
    total_d = F.col("total_revenue")
    return g.select(
        "total_revenue",
        "total_orders",
        "total_units",
        round_half_even(
            F.try_divide(total_d.cast("double"), F.nullif(F.col("rev_rows"), F.lit(0)).cast("double")), 2
        ).alias("average_order_value"),
        round_half_even(
            F.try_divide(F.col("disc").cast("double"), F.nullif(F.col("total_orders"), F.lit(0)).cast("double")), 4
        ).alias("average_discount_rate"),
        F.coalesce(round_half_even(F.col("disc_value").cast("double"), 2), F.lit(0.0)).alias(
            "total_discount_value"
        ),
        "online_revenue",
        "offline_revenue",
        percent_of(F.col("online_revenue"), total_d).alias("online_revenue_pct"),
        percent_of(F.col("offline_revenue"), total_d).alias("offline_revenue_pct"),
        F.col("top.name").alias("top_product"),
        F.col("top.rev").cast(TOTAL_TYPE).alias("top_product_revenue"),
    )


def kpi_totals(curated: DataFrame) -> DataFrame:
    """Total revenue, orders and units (units cut toward zero)."""
    return kpi_measures(curated).select("total_revenue", "total_orders", "total_units")


def kpi_average_order_value(curated: DataFrame) -> DataFrame:
    """Mean revenue of rows that have one, 2 places half to even."""
    return kpi_measures(curated).select("average_order_value")


def kpi_discounts(curated: DataFrame) -> DataFrame:
    """Unweighted mean discount (4 places) and total discount value (2 places)."""
    return kpi_measures(curated).select("average_discount_rate", "total_discount_value")


def kpi_channel_split(curated: DataFrame) -> DataFrame:
    """Online and offline revenue and each one's percentage of all revenue."""
    return kpi_measures(curated).select(
        "online_revenue", "offline_revenue", "online_revenue_pct", "offline_revenue_pct"
    )


def kpi_top_product(curated: DataFrame) -> DataFrame:
    """Best-selling product name by revenue; a tie goes to the smallest name."""
    return kpi_measures(curated).select("top_product", "top_product_revenue")


def kpi_summary(curated: DataFrame) -> DataFrame:
    """The twelve labelled KPIs in fixed order; the top product's name is in
    ``value_text``, every other value in ``value_num``."""
    m = kpi_measures(curated)

    def num(label_pos: int, value) -> F.Column:
        return F.struct(
            F.lit(label_pos).alias("position"),
            F.lit(KPI_LABELS[label_pos - 1]).alias("kpi"),
            value.cast("double").alias("value_num"),
            F.lit(None).cast("string").alias("value_text"),
        )

    rows = [
        num(1, F.col("total_revenue")),
        num(2, F.col("total_orders")),
        num(3, F.col("average_order_value")),
        num(4, F.col("total_units")),
        num(5, F.col("average_discount_rate")),
        num(6, F.col("total_discount_value")),
        num(7, F.col("online_revenue")),
        num(8, F.col("offline_revenue")),
        num(9, F.col("online_revenue_pct")),
        num(10, F.col("offline_revenue_pct")),
        F.struct(
            F.lit(11).alias("position"),
            F.lit(KPI_LABELS[10]).alias("kpi"),
            F.lit(None).cast("double").alias("value_num"),
            F.col("top_product").alias("value_text"),
        ),
        num(12, F.col("top_product_revenue")),
    ]
    return m.select(F.inline(F.array(*rows)))
