"""What identified customers buy, how much and how often.

The shared walk-in account stands for many people and is left out everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.ranks import values_at_ranks
from tallyspark.operators.reports import percent_of, revenue_total
from tallyspark.schema import TOTAL_TYPE, WALK_IN_CUSTOMER_ID
from tallyspark.session import shared_dir

#: Products of one customer that are paired with as many others in one group.
TILE = 1000


def identified(curated: DataFrame, walk_in_ids: tuple[int, ...] = (WALK_IN_CUSTOMER_ID,)) -> DataFrame:
    """Curated rows of customers who are known by an id of their own."""
    return curated.where(~F.col("customer_id").isin(list(walk_in_ids)))


def customer_value_scores(curated: DataFrame, levels: int = 5) -> DataFrame:
    """Recency, orders and revenue per customer, each with a score from 1 to
    ``levels`` by the share of customers who do worse.  Equal values score alike.

    A score is one more than the number of limits that the value exceeds, and a
    limit is the value at a fixed rank.  So all customers are ranked by
    ``3 * (levels - 1)`` numbers, without sorting them in one task.
    """
    shared_dir(curated.sparkSession)
    totals = (
        identified(curated)
        .groupBy("customer_id")
        .agg(
            F.max(F.to_date("transaction_date")).alias("last_date"),
            F.count("*").alias("orders"),
            revenue_total().alias("revenue"),
        )
        .checkpoint()
    )
    latest, customers = totals.agg(F.max("last_date"), F.count("*")).first()
    days = F.date_diff(F.lit(latest), "last_date")
    measures = {"recency": -days, "frequency": F.col("orders"), "monetary": F.col("revenue")}
    long = totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("measure"), value.cast(TOTAL_TYPE).alias("value"))
                    for name, value in measures.items()
                ]
            )
        )
    )
    ranks = [-(-level * customers // levels) for level in range(1, levels)]
    wanted = curated.sparkSession.createDataFrame(
        [(name, rank) for name in measures for rank in sorted(set(ranks))], "measure string, rank long"
    )
    limits = {
        (row["measure"], row["rank"]): row["value"]
        for row in values_at_ranks(long, ["measure"], "value", wanted).collect()
    }

    def score(name: str) -> Column:
        total = F.lit(1)
        for rank in ranks:
            if (name, rank) in limits:  # no limits without customers
                total = total + (measures[name] > F.lit(limits[name, rank])).cast("int")
        return total.alias(f"{name}_score")

    return totals.select(
        "customer_id", days.alias("recency_days"), "orders", "revenue", *[score(name) for name in measures]
    )


def customer_cohort_retention(curated: DataFrame) -> DataFrame:
    """Customers by month of first purchase: how many of them buy again so many
    months later, and what they spend."""
    monthly = identified(curated).groupBy("customer_id", "year_month").agg(revenue_total().alias("revenue"))
    first = F.min("year_month").over(Window.partitionBy("customer_id"))

    def months(name: str) -> Column:
        return F.substring(name, 1, 4).cast("int") * 12 + F.substring(name, 6, 2).cast("int")

    cohorts = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", (months("year_month") - months("cohort_month")).alias("months_since"))
        .agg(F.count("*").alias("active_customers"), revenue_total().alias("revenue"))
    )
    # everyone in a cohort buys in its first month
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        cohorts.withColumn("cohort_customers", size)
        .select(
            "cohort_month",
            "months_since",
            "cohort_customers",
            "active_customers",
            percent_of(F.col("active_customers"), F.col("cohort_customers")).alias("retention_pct"),
            "revenue",
        )
        .orderBy("cohort_month", "months_since")
    )


def overdue_customers(purchase_days: DataFrame) -> DataFrame:
    """Customers who have stayed away for longer than they ever did between two
    purchases, as of the latest day on which anyone bought.  ``purchase_days`` has one
    row per ``customer_id`` and ``day``."""
    latest = purchase_days.agg(F.max("day")).scalar()
    before = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    return (
        purchase_days.withColumn("gap", F.date_diff("day", before))
        .groupBy("customer_id")
        .agg(F.max("day").alias("last_purchase"), F.max("gap").alias("longest_gap"))
        .withColumn("days_away", F.date_diff(latest, "last_purchase"))
        .where("days_away > longest_gap")
    )


def product_affinity(curated: DataFrame) -> DataFrame:
    """Pairs of products that the same customers have bought, with the lift over
    chance.  Pairs are counted before the shuffle, so what travels is bounded by
    the pairs of products and not by the customers.

    The products of a customer who bought very many, such as a reseller, are dealt
    out to tiles, and each pair of tiles is a group of its own."""
    shared_dir(curated.sparkSession)
    products = F.count("*").over(Window.partitionBy("customer_id"))
    bought = (
        identified(curated)
        .select("customer_id", "product_id")
        .distinct()
        .withColumn("tiles", F.ceil(products / TILE))
        .checkpoint()
    )
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("customers"))
    everyone = bought.agg(F.count_distinct("customer_id")).scalar()

    def side(name: str, other: str) -> DataFrame:
        return bought.select(
            "customer_id",
            F.col("product_id").alias(f"product_{name}"),
            F.pmod(F.xxhash64("product_id"), "tiles").alias(f"tile_{name}"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias(f"tile_{other}"),
        )

    def counts(name: str) -> DataFrame:
        return buyers.select(
            F.col("product_id").alias(f"product_{name}"), F.col("customers").alias(f"customers_{name}")
        )

    pairs = (
        side("a", "b")
        .join(side("b", "a"), ["customer_id", "tile_a", "tile_b"])
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("customers_both"))
    )
    chance = F.col("customers_a").cast("double") * F.col("customers_b")
    return (
        pairs.join(counts("a"), "product_a")
        .join(counts("b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "customers_a",
            "customers_b",
            "customers_both",
            (F.col("customers_both").cast("double") * everyone / chance).alias("lift"),
        )
        .orderBy(F.desc("customers_both"), "product_a", "product_b")
    )
