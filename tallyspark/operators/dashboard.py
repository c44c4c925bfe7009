"""Tables behind the dashboard pages: overview, products, categories,
channels, regions, trends, and approximate statistics for large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import standardize
from tallyspark.functions.numeric import round_half_even
from tallyspark.operators.reports import (
    grouped_measures,
    percent_of,
    revenue_total,
    share_of_total,
    sort_report,
    units_total,
)
from tallyspark.session import shared_dir
from tallyspark.schema import REVENUE_TYPE, TOTAL_TYPE, WALK_IN_CUSTOMER_ID


def executive_overview(curated: DataFrame) -> DataFrame:
    """Total revenue, orders, distinct customers and average order value, in
    one aggregation over the curated rows."""
    a = curated.agg(
        revenue_total().alias("total_revenue"),
        F.count("*").cast("bigint").alias("total_orders"),
        F.count_distinct("customer_id").cast("bigint").alias("total_customers"),
        F.count("revenue").alias("_rev_rows"),
    )
    aov = F.try_divide(
        F.col("total_revenue").cast("double"), F.nullif(F.col("_rev_rows"), F.lit(0)).cast("double")
    )
    return a.select(
        "total_revenue",
        "total_orders",
        "total_customers",
        round_half_even(aov, 2).alias("average_order_value"),
    )


def product_performance(
    curated: DataFrame, dim: DataFrame, n: int = 10
) -> DataFrame:
    """The ``n`` products with the highest revenue (ties by id), with units,
    orders and share of total revenue; the name is the catalogue's.

    The per-product aggregate is checkpointed once; the top ``n`` and the
    grand total are both read from it."""
    shared_dir(curated.sparkSession)
    g = curated.groupBy("product_id").agg(
        revenue_total().alias("revenue"),
        F.count("*").alias("orders"),
        units_total().alias("units_sold"),
    ).checkpoint(eager=True)
    total = g.agg(F.sum("revenue")).scalar()
    top = g.orderBy(F.col("revenue").desc(), "product_id").limit(n)
    names = (
        dim.select("product_id", standardize(F.col("product_name_ref")).alias("product_name"))
    )
    ranked = top.join(names, "product_id", "left").withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("revenue").desc(), "product_id")).cast("int"),
    )
    return ranked.select(
        "rank",
        "product_id",
        "product_name",
        "revenue",
        "orders",
        "units_sold",
        percent_of(F.col("revenue"), total).alias("revenue_pct"),
    ).orderBy("rank")


def _with_order_share(df: DataFrame) -> DataFrame:
    out = share_of_total(df, "revenue", "revenue_pct")
    return share_of_total(out, "orders", "orders_pct")


def category_contribution(curated: DataFrame) -> DataFrame:
    """Revenue, orders and each category's share of both."""
    g = _with_order_share(grouped_measures(curated, ["category"], units=False))
    return sort_report(g, "revenue", ["category"])


def channel_analysis(curated: DataFrame) -> DataFrame:
    """Revenue, orders and shares of both per sales channel."""
    g = _with_order_share(grouped_measures(curated, ["purchase_location"], units=False))
    return sort_report(g, None, ["purchase_location"])


def _revenue_by_city_attribute(
    curated: DataFrame, city_regions: DataFrame, attribute: str
) -> DataFrame:
    """Revenue, orders and share per value of a city-map attribute.  Revenue
    is first aggregated per city, so only the small per-city result is joined
    to the city map; unmatched and NULL cities form the NULL group."""
    per_city = curated.groupBy("city").agg(
        revenue_total().alias("revenue"), F.count("*").alias("orders")
    )
    cities = (
        city_regions.select(standardize(F.col("city")).alias("city"), attribute)
    )
    mapped = per_city.join(cities, "city", "left")
    g = mapped.groupBy(attribute).agg(
        revenue_total().alias("revenue"), F.sum("orders").cast("bigint").alias("orders")
    )
    g = share_of_total(g, "revenue", "revenue_pct")
    return sort_report(g, "revenue", [attribute])


def revenue_by_region(curated: DataFrame, city_regions: DataFrame) -> DataFrame:
    """Revenue, orders and revenue share per sales region."""
    return _revenue_by_city_attribute(curated, city_regions, "region")


def revenue_by_state(curated: DataFrame, city_regions: DataFrame) -> DataFrame:
    """Revenue, orders and revenue share per state."""
    return _revenue_by_city_attribute(curated, city_regions, "state")


def category_by_city(curated: DataFrame) -> DataFrame:
    """Revenue and orders per (city, category) with the share of the city's
    revenue, in long form."""
    g = grouped_measures(curated, ["city", "category"], units=False)
    g = share_of_total(g, "revenue", "city_share_pct", within=["city"])
    return g.orderBy(
        F.col("city").asc_nulls_last(), F.col("revenue").desc(), F.col("category").asc_nulls_last()
    )


def category_monthly_trend(curated: DataFrame) -> DataFrame:
    """Revenue and orders per (month, category) with the share of the
    month's revenue."""
    g = grouped_measures(curated, ["year_month", "category"], units=False)
    g = share_of_total(g, "revenue", "month_share_pct", within=["year_month"])
    return g.orderBy(
        F.col("year_month").asc_nulls_last(),
        F.col("revenue").desc(),
        F.col("category").asc_nulls_last(),
    )


def approx_distinct_customers(curated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per city and overall (city ``ALL``),
    with exact order counts.  One pass: a rollup over city."""
    g = curated.rollup("city").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.count("*").alias("orders"),
        F.grouping("city").cast("int").alias("_all"),
    )
    # a rollup of no rows has no total, so a total of 0 always takes part
    zero = curated.sparkSession.sql("SELECT string(NULL) AS city, 0L AS customers, 0L AS orders, 1 AS _all")
    whole = g.unionByName(zero).groupBy("city", "_all")
    return whole.agg(F.max("customers").alias("customers"), F.max("orders").alias("orders")).select(
        F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("city")).alias("city"),
        F.col("customers").cast("bigint"),
        F.col("orders").cast("bigint"),
    )


QUANTILE_POINTS = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_revenue_quantiles(curated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate revenue percentiles per category (rank error about
    1/accuracy of the group size), with the exact revenue count."""
    rows = curated.where(F.col("revenue").isNotNull())
    g = rows.groupBy("category").agg(
        F.count("*").alias("n"),
        F.percentile_approx("revenue", list(QUANTILE_POINTS), accuracy).alias("_q"),
    )
    names = ["p25", "p50", "p75", "p90", "p99"]
    return g.select(
        "category",
        F.col("n").cast("bigint"),
        *[F.col("_q")[i].cast(REVENUE_TYPE).alias(nm) for i, nm in enumerate(names)],
    )


def customer_repeat_rate(
    curated: DataFrame, walk_in_ids: tuple[int, ...] = (WALK_IN_CUSTOMER_ID,)
) -> DataFrame:
    """Per month: identified customers (the shared walk-in account left out),
    how many bought more than once that month, and the share of customers
    and of revenue that repeat customers account for.

    Two aggregations with map-side combining: per (month, customer), then per
    month."""
    known = curated.where(~F.col("customer_id").isin(list(walk_in_ids)))
    per_customer = known.groupBy("year_month", "customer_id").agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("revenue")
    )
    repeat = F.col("orders") > 1
    g = per_customer.groupBy("year_month").agg(
        F.count("*").cast("bigint").alias("customers"),
        F.count_if(repeat).cast("bigint").alias("repeat_customers"),
        revenue_total().alias("revenue"),
        F.coalesce(F.sum(F.when(repeat, F.col("revenue"))), F.lit(0)).cast(TOTAL_TYPE).alias("repeat_revenue"),
    )
    return g.select(
        "year_month",
        "customers",
        "repeat_customers",
        percent_of(F.col("repeat_customers"), F.col("customers")).alias("repeat_customer_pct"),
        "revenue",
        "repeat_revenue",
        percent_of(F.col("repeat_revenue"), F.col("revenue")).alias("repeat_revenue_pct"),
    ).orderBy("year_month")


def catalogue_price_drift(curated: DataFrame, dim: DataFrame) -> DataFrame:
    """Per product and month: orders with a positive charged price, their
    mean charged price, the catalogue list price and the gap between them as
    a percentage of the list price (NULL without a positive list price).

    Prices are averaged per (product, month) first; only that small result
    is joined to the reduced catalogue."""
    charged = curated.where(F.col("price") > 0).groupBy("product_id", "year_month").agg(
        F.count("*").cast("bigint").alias("priced_orders"),
        F.sum(F.col("price").cast("decimal(28,6)")).alias("_sum"),
    )
    mean = (F.col("_sum").cast("double") / F.col("priced_orders").cast("double"))
    side = dim.select("product_id", F.col("standard_price").alias("list_price"))
    joined = charged.join(side, "product_id", "left")
    list_price = F.when(F.col("list_price") > 0, F.col("list_price"))
    return joined.select(
        "product_id",
        "year_month",
        "priced_orders",
        round_half_even(mean, 2).alias("mean_price"),
        "list_price",
        percent_of(mean - list_price, list_price).alias("gap_pct"),
    ).orderBy("product_id", "year_month")
