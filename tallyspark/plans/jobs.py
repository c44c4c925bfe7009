"""Runnable jobs: one function per published query, each taking a Spark
session and the folder that holds the raw tables (``<name>.parquet``).

Jobs that write (curation, publishing, quarantine, the refresh) take an
output root; by default it is a folder below the session's shared
checkpoint directory, keyed by the input folder so that runs over different
inputs never mix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import parse_day_first
from tallyspark.operators import cube, customers, dashboard, dependencies, discounts, forecast, kpis, matching, persons, quality, reports, resent
from tallyspark.operators.clean import (
    drop_missing_keys as _drop_missing_keys,
    fill_defaults as _fill_defaults,
    standardize_text as _standardize_text,
)
from tallyspark.operators.dedup import (
    conflicting_versions,
    drop_exact_duplicates as _drop_exact_duplicates,
    keep_first_by_key,
)
from tallyspark.operators.derive import mask_pii as _mask_pii, select_curated
from tallyspark.operators import enrich
from tallyspark.options import CurateOptions
from tallyspark.plans import branches, erasure, manual, recovery, restatement, settlement, star
from tallyspark.plans.curate import curate
from tallyspark.plans.refresh import publish_dashboard, report_totals, run_pipeline
from tallyspark.schema import (
    ERASURE_SCHEMA,
    FEED_COLUMNS,
    FEED_SOURCES,
    MANUAL_SALES_SCHEMA,
    STANDARDIZED_COLUMNS,
)
from tallyspark.session import code_fingerprint, fresh_dir, job_dir, shared_dir, stored
from tallyspark.sources import publish, workbooks
from tallyspark.streaming.feeds import curate_stream
from tallyspark.streaming.workbooks import ingest_stream
from tallyspark.sources.tables import (
    FEED_SCHEMA,
    conform,
    header_map,
    load_catalogue,
    load_city_regions,
    load_sources as _load_sources,
    read_declared,
)

FEED_TABLES = ("retail_feed1", "retail_feed2")


def feed_paths(root: str) -> list[str]:
    return [f"{root}/{t}.parquet" for t in FEED_TABLES]


def stacked_feeds(spark: SparkSession, root: str) -> DataFrame:
    return _load_sources(spark, feed_paths(root), FEED_SOURCES)


def catalogue(spark: SparkSession, root: str) -> DataFrame:
    return load_catalogue(spark, f"{root}/product_details.parquet")


def dimension(spark: SparkSession, root: str) -> DataFrame:
    return enrich.prepare_dimension(catalogue(spark, root))


def curated_frame(
    spark: SparkSession, root: str, options: CurateOptions = CurateOptions()
) -> DataFrame:
    """The curated table as a plan (not written)."""
    return curate(stacked_feeds(spark, root), catalogue(spark, root), options)


def output_root(spark: SparkSession, job: str, root: str) -> str:
    """Default output folder of a job: keyed by the input folder and by the
    library's code fingerprint, so reruns with the same code resume and
    runs of other inputs or code never mix."""
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{job_dir(spark, job)}/{key}-{code_fingerprint()}"


def state_root(spark: SparkSession, job: str, root: str, tables: Sequence[str]) -> str:
    """Default state folder of a streaming job.  It is also keyed by the names, sizes
    and times of the tables' files, so replaced inputs never meet old state."""
    files = None
    for table in tables:
        found = (
            spark.read.parquet(f"{root}/{table}.parquet")
            .select("_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time")
            .distinct()
        )
        files = found if files is None else files.union(found)
    version = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
    key = hashlib.sha1(repr(tuple(version)).encode()).hexdigest()[:12]
    return f"{output_root(spark, job, root)}/{key}"


# --- loading and deduplication -------------------------------------------


def load_sources(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds, declared schema, tagged with their source and stacked."""
    return stacked_feeds(spark, root)


def source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per source system."""
    return quality.source_counts(stacked_feeds(spark, root))


def keep_first_by_transaction(spark: SparkSession, root: str) -> DataFrame:
    """First record of every transaction id, by source then record order."""
    return keep_first_by_key(stacked_feeds(spark, root))


def drop_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Records that are not exact repeats of an earlier record of their feed."""
    return _drop_exact_duplicates(stacked_feeds(spark, root))


def _keyed(spark: SparkSession, root: str) -> DataFrame:
    return _drop_missing_keys(keep_first_by_key(stacked_feeds(spark, root)))


def drop_missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated records that have all three ids."""
    return _keyed(spark, root).select("transaction_id", "source", "record_no")


def fill_price_from_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Prices after filling the missing ones from the catalogue."""
    keyed = _keyed(spark, root)
    joined = enrich.join_dimension(keyed, dimension(spark, root))
    return joined.select(
        "transaction_id",
        "product_id",
        F.coalesce("price", "standard_price").alias("price"),
        F.col("price").isNull().alias("was_missing"),
    )


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and discount after the default fills."""
    return _fill_defaults(_keyed(spark, root)).select("transaction_id", "quantity", "discount")


def standardize_text(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed, title-cased text columns of every loaded record."""
    st = _standardize_text(stacked_feeds(spark, root))
    return st.select("source", "record_no", *STANDARDIZED_COLUMNS)


def parse_transaction_dates(spark: SparkSession, root: str) -> DataFrame:
    """Day-first parse of every loaded record's date text."""
    st = stacked_feeds(spark, root)
    return st.select(
        "source",
        "record_no",
        F.col("transaction_date").alias("transaction_date_text"),
        parse_day_first(F.col("transaction_date")).alias("transaction_date"),
    )


def _dated(spark: SparkSession, root: str) -> DataFrame:
    keyed = _keyed(spark, root)
    return keyed.withColumn("transaction_date", parse_day_first(F.col("transaction_date"))).where(
        F.col("transaction_date").isNotNull()
    )


def drop_invalid_dates(spark: SparkSession, root: str) -> DataFrame:
    """Key-complete records whose date parses."""
    return _dated(spark, root).select("transaction_id", "transaction_date")


def filter_positive_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Dated records whose quantity (after the default fill) is above zero."""
    filled = _fill_defaults(_dated(spark, root))
    return filled.where(F.col("quantity") > 0).select("transaction_id", "quantity")


def mask_pii(spark: SparkSession, root: str) -> DataFrame:
    """Masked contact columns of every loaded record."""
    return _mask_pii(stacked_feeds(spark, root)).select(
        "source", "record_no", "email_masked", "phone_masked"
    )


def conflicting_transaction_versions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids recorded with differing content, and what differs."""
    return conflicting_versions(stacked_feeds(spark, root))


def first_rows_preview(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """First ``n`` records of each feed in record order, contact data masked."""
    masked = _mask_pii(stacked_feeds(spark, root))
    head = quality.first_rows(masked, n, "source", "record_no")
    cols = [c for c in FEED_COLUMNS if c not in ("email", "phone")]
    return head.select(
        "source", "position", "record_no", *cols, "email_masked", "phone_masked"
    ).orderBy("source", "position")


# --- catalogue and enrichment --------------------------------------------


def prepare_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One reference row per product id."""
    return dimension(spark, root)


def enrich_products(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue name and category filled into cleaned transactions."""
    winners = keep_first_by_key(
        stacked_feeds(spark, root).where(F.col("transaction_id").isNotNull())
    )
    keyed = _drop_missing_keys(winners)
    std = _standardize_text(_fill_defaults(keyed))
    dated = std.withColumn("transaction_date", parse_day_first(F.col("transaction_date")))
    positive = dated.where(F.col("transaction_date").isNotNull() & (F.col("quantity") > 0))
    out = enrich.enrich_products(positive, dimension(spark, root))
    return out.select("transaction_id", "product_id", "product_name", "category", "matched")


def unmatched_products(spark: SparkSession, root: str) -> DataFrame:
    """Curated product ids the catalogue lacks."""
    return enrich.unmatched_products(curated_frame(spark, root), catalogue(spark, root))


def validate_prices(spark: SparkSession, root: str) -> DataFrame:
    """Curated transactions with a missing or non-positive price."""
    out = enrich.validate_prices(curated_frame(spark, root))
    return out.select("transaction_id", "product_id", "price", "price_issue")


def add_standard_price(spark: SparkSession, root: str) -> DataFrame:
    """List price beside the charged price."""
    out = enrich.add_standard_price(curated_frame(spark, root), dimension(spark, root))
    return out.select("transaction_id", "price", "standard_price", "price_gap")


def reconcile_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Names and categories replaced by the catalogue's where they disagree."""
    out = enrich.reconcile_attributes(curated_frame(spark, root), dimension(spark, root))
    return out.select(
        "transaction_id", "product_name", "category", "name_changed", "category_changed"
    )


# --- curated table and its columns ----------------------------------------


def curate_transactions(
    spark: SparkSession, root: str, out_root: str | None = None
) -> DataFrame:
    """Curate both feeds, publish the curated table and return it as stored."""
    target = out_root or output_root(spark, "curated", root)
    run = publish.publish_tables(
        spark, {"curated_transactions": curated_frame(spark, root)}, target
    )
    return publish.reload_published(spark, target, "curated_transactions", run)


def curate_transactions_as_written(spark: SparkSession, root: str) -> DataFrame:
    """Curation under the literal rules of ``CurateOptions.as_written``."""
    return curated_frame(spark, root, CurateOptions.as_written())


def add_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each curated transaction."""
    return curated_frame(spark, root).select("transaction_id", "revenue")


def add_calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes of each curated transaction."""
    return curated_frame(spark, root).select(
        "transaction_id", "year_month", "year", "month", "month_name", "quarter"
    )


# --- quality ----------------------------------------------------------------


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts, names and types of the inputs and outputs."""
    tables = {}
    for source, table in zip(FEED_SOURCES, FEED_TABLES):
        raw = spark.read.parquet(f"{root}/{table}.parquet")
        order = list(header_map(raw.columns))
        feed = conform(raw, FEED_SCHEMA)
        tables[source] = feed.select(*[c for c in order if c in feed.columns])
    tables["product_dim"] = catalogue(spark, root).drop("catalogue_order")
    tables["stacked"] = stacked_feeds(spark, root)
    tables["curated"] = curated_frame(spark, root)
    return quality.table_profile(spark, tables)


def missing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per feed and column."""
    return quality.missing_audit(stacked_feeds(spark, root))


def duplicate_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats per feed."""
    return quality.duplicate_row_count(stacked_feeds(spark, root))


def duplicate_key_count(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys per feed, stacked, and in the catalogue."""
    by_source = quality.duplicate_keys_by_source(stacked_feeds(spark, root))
    dim = quality.duplicate_key_count(catalogue(spark, root), "product_id").select(
        F.lit("product_dim").alias("table_name"),
        F.lit("product_id").alias("key_column"),
        "rows",
        "duplicate_keys",
    )
    return by_source.unionByName(dim)


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of price, quantity and discount per feed."""
    return quality.numeric_summary(stacked_feeds(spark, root))


def approx_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Statistics with approximate quartiles per feed."""
    return quality.approx_numeric_summary(stacked_feeds(spark, root))


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Value domains of the curated categorical columns."""
    return quality.distinct_values(curated_frame(spark, root))


def value_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Date and quantity ranges of the curated table."""
    return quality.value_ranges(curated_frame(spark, root))


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows in and out of each curation step."""
    return quality.cleaning_audit(stacked_feeds(spark, root))


def quarantine_rejected_rows(
    spark: SparkSession, root: str, out_root: str | None = None
) -> DataFrame:
    """Write every rejected input record with its reason; return it as stored."""
    target = out_root or output_root(spark, "quarantine", root)
    rejected = quality.quarantine_rejected_rows(stacked_feeds(spark, root))
    run = publish.publish_tables(spark, {"quarantine": rejected}, target)
    return publish.reload_published(spark, target, "quarantine", run)


# --- KPIs and reports -----------------------------------------------------


def kpi_totals(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_totals(curated_frame(spark, root))


def kpi_average_order_value(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_average_order_value(curated_frame(spark, root))


def kpi_discounts(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_discounts(curated_frame(spark, root))


def kpi_channel_split(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_channel_split(curated_frame(spark, root))


def kpi_top_product(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_top_product(curated_frame(spark, root))


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_summary(curated_frame(spark, root))


def revenue_stats(spark: SparkSession, root: str) -> DataFrame:
    """Total, smallest, largest and mean row revenue."""
    return reports.revenue_stats(curated_frame(spark, root))


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_category(curated_frame(spark, root))


def revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_city(curated_frame(spark, root))


def revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_product(curated_frame(spark, root))


def revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_channel(curated_frame(spark, root))


def revenue_by_payment(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_payment(curated_frame(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_revenue(curated_frame(spark, root))


def restate_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue as known at its close, against today's."""
    runs = spark.read.parquet(f"{root}/export_runs.parquet")
    return restatement.restate_monthly_revenue(stacked_feeds(spark, root), catalogue(spark, root), runs)


def settled_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue by latest payment status."""
    runs = spark.read.parquet(f"{root}/export_runs.parquet")
    return settlement.settled_revenue(curated_frame(spark, root), stacked_feeds(spark, root), runs)


def discount_effect(spark: SparkSession, root: str) -> DataFrame:
    """How much more customers buy of a discounted product, per category."""
    return discounts.discount_effect(curated_frame(spark, root))


#: Columns of the curated table among which rules are searched.
RULE_COLUMNS = (
    "customer_id",
    "customer_name",
    "product_id",
    "price",
    "product_name",
    "category",
    "purchase_location",
    "city",
    "quantity",
    "payment_method",
    "discount",
    "payment_status",
)


def column_rules(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Columns that determine others in nearly all curated sales.  The rules and the
    sales that break them are published as tables."""
    target = out_root or output_root(spark, "column_rules", root)
    rules, broken = dependencies.column_rules(curated_frame(spark, root), RULE_COLUMNS, "transaction_id")
    run = publish.publish_tables(spark, {"column_rules": rules, "rule_breaks": broken}, target)
    return publish.reload_published(spark, target, "column_rules", run)


def revenue_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_quarter(curated_frame(spark, root))


def city_category_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.city_category_matrix(curated_frame(spark, root))


def executive_overview(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.executive_overview(curated_frame(spark, root))


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.product_performance(curated_frame(spark, root), dimension(spark, root))


def category_contribution(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.category_contribution(curated_frame(spark, root))


def channel_analysis(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.channel_analysis(curated_frame(spark, root))


def revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    regions = load_city_regions(spark, f"{root}/city_regions.parquet")
    return dashboard.revenue_by_region(curated_frame(spark, root), regions)


def revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    regions = load_city_regions(spark, f"{root}/city_regions.parquet")
    return dashboard.revenue_by_state(curated_frame(spark, root), regions)


def category_by_city(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.category_by_city(curated_frame(spark, root))


def category_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.category_monthly_trend(curated_frame(spark, root))


def customer_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.customer_repeat_rate(curated_frame(spark, root))


def customer_value_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and revenue scores of every identified customer."""
    return customers.customer_value_scores(curated_frame(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first month still buy in later months."""
    return customers.customer_cohort_retention(curated_frame(spark, root))


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Products that the same customers buy."""
    return customers.product_affinity(curated_frame(spark, root))


def forecast_category_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders per category for the next three months, and a test on the last three."""
    return forecast.forecast_category_orders(curated_frame(spark, root))


def recover_lost_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Sales that curation loses though one of their records could be used."""
    return recovery.recover_lost_transactions(stacked_feeds(spark, root), catalogue(spark, root))


def catalogue_price_drift(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.catalogue_price_drift(curated_frame(spark, root), dimension(spark, root))


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.approx_distinct_customers(curated_frame(spark, root))


def approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.approx_revenue_quantiles(curated_frame(spark, root))



# --- sales written down by hand, and records that belong together -----------


def manual_sales(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, f"{root}/manual_sales.parquet", MANUAL_SALES_SCHEMA, ("sale_id",))


def match_misspelt_products(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue product that each manual sale without a product id means."""
    return matching.match_misspelt_products(manual_sales(spark, root), catalogue(spark, root))


def sales_resent_under_new_id(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of ids that stand for one sale, in the feeds and in manual sales."""
    sales = resent.comparable_sales(curated_frame(spark, root), manual_sales(spark, root))
    return resent.sales_resent_under_new_id(sales)


def add_manual_sales(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish the curated table, the booked manual sales and those left open as one run,
    so that a rerun books nothing twice; the status of every manual sale."""
    target = out_root or output_root(spark, "manual_sales", root)
    curated = stored(curated_frame(spark, root), "curated")
    sales = stored(
        manual.book_manual_sales(manual_sales(spark, root), curated, catalogue(spark, root)), "manual-sales"
    )
    tables = {
        "curated_transactions": curated,
        "booked_manual_sales": sales.where("status = 'booked'"),
        "open_manual_sales": sales.where("status <> 'booked'"),
    }
    run = publish.publish_tables(spark, tables, target)
    written = [publish.reload_published(spark, target, name, run) for name in list(tables)[1:]]
    return reduce(DataFrame.unionByName, written).select("sale_id", "status", "product_id", "price", "revenue")


def resolve_customers(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every customer number of the feeds and manual sales."""
    contacts = ("customer_id", "customer_name", "email", "phone")
    feeds, written = stacked_feeds(spark, root), manual_sales(spark, root)
    return persons.resolve_customers(feeds.select(*contacts).unionByName(written.select(*contacts)))


def forget_customers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish the curated table, then replace it by one without the customers who asked
    to be forgotten; the published table afterwards."""
    target = out_root or fresh_dir(spark, "forgotten")
    records = stacked_feeds(spark, root)
    run = publish.publish_tables(spark, {"curated_transactions": curated_frame(spark, root)}, target)
    requests = read_declared(spark, f"{root}/erasure_requests.parquet", ERASURE_SCHEMA)
    run = erasure.forget_customers(spark, target, run, requests, records)
    return publish.reload_published(spark, target, "curated_transactions", run)


def sales_cube(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish monthly figures that can be combined; every period, city and category
    from the published figures."""
    target = out_root or output_root(spark, "sales_cube", root)
    run = publish.publish_tables(spark, {"monthly_cells": cube.monthly_cells(curated_frame(spark, root))}, target)
    return cube.sales_cube(publish.reload_published(spark, target, "monthly_cells", run))


# --- publishing, validation, the whole refresh ----------------------------


def publish_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish the ten dashboard tables; rows of each, counted from storage."""
    target = out_root or output_root(spark, "dashboard", root)
    run = publish_dashboard(spark, stacked_feeds(spark, root), catalogue(spark, root), target)
    return publish.published_counts(spark, target, run)


def publish_csv_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish the ten dashboard tables as CSV; the curated table as read back.  The
    checks of that table, and the rows of all ten as read back, are published beside
    them."""
    target = out_root or output_root(spark, "dashboard_csv", root)
    parquet = output_root(spark, "dashboard", root)
    source = publish_dashboard(spark, stacked_feeds(spark, root), catalogue(spark, root), parquet)
    tables = {
        name: publish.reload_published(spark, parquet, name, source)
        for name in publish.published_tables(spark, parquet, source)
    }
    run = publish.publish_tables(spark, tables, target, fmt="csv")
    reloaded = {
        name: publish.reload_published(spark, target, name, run, "csv", df.schema)
        for name, df in tables.items()
    }
    rows = [
        df.select(F.lit(name).alias("table_name"), F.hash("*").alias("row"))
        for name, df in reloaded.items()
    ]
    counts = reduce(DataFrame.union, rows).groupBy("table_name").agg(F.count("*").alias("rows"))
    checks = quality.validate_curated(reloaded["curated_transactions"])
    publish.publish_tables(spark, {"validation": checks, "reloaded_rows": counts}, f"{target}-checks")
    return reloaded["curated_transactions"]


def publish_star_schema(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish sales, products, customers, cities and days for the dashboard's data
    model; rows of each table and the sales that it matches."""
    target = out_root or output_root(spark, "star", root)
    regions = load_city_regions(spark, f"{root}/city_regions.parquet")
    run = star.publish_star_schema(
        spark, curated_frame(spark, root), catalogue(spark, root), regions, target
    )
    return star.star_summary(spark, target, run)


def validate_curated(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish the dashboard tables, then check the curated table as read
    back from storage."""
    target = out_root or output_root(spark, "dashboard", root)
    run = publish_dashboard(spark, stacked_feeds(spark, root), catalogue(spark, root), target)
    stored = publish.reload_published(spark, target, "curated_transactions", run)
    return quality.validate_curated(stored)


def run_retail_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load, profile, curate, report, publish, reload and validate."""
    target = out_root or output_root(spark, "refresh", root)
    return run_pipeline(
        spark,
        stacked_feeds(spark, root),
        catalogue(spark, root),
        target,
        profile_root=f"{target}-profile",
    )


def report_totals_check(spark: SparkSession, root: str) -> DataFrame:
    """Every report's revenue and orders against the curated totals.

    The curated table is checkpointed once (to the shared checkpoint folder)
    so that the seven reports read it instead of re-curating the feeds."""
    shared_dir(spark)
    cur = curated_frame(spark, root).checkpoint(eager=True)
    return report_totals(cur)


def publish_curated_partitioned(
    spark: SparkSession, root: str, out_root: str | None = None
) -> DataFrame:
    """Write the curated table partitioned by year and month; rows and revenue
    per written partition, read back from storage."""
    target = out_root or output_root(spark, "curated_by_month", root)
    run = publish.publish_tables(
        spark,
        {"curated_transactions": curated_frame(spark, root)},
        target,
        partition_by={"curated_transactions": ("year", "month")},
    )
    # partition columns come last on reload; the curated order is restored
    stored = select_curated(publish.reload_published(spark, target, "curated_transactions", run))
    return stored.groupBy("year", "month").agg(
        F.count("*").cast("bigint").alias("rows"), reports.revenue_total().alias("revenue")
    ).orderBy("year", "month")


# --- branch workbooks -------------------------------------------------------


def uploads(spark: SparkSession, root: str) -> DataFrame:
    return workbooks.read_uploads(spark, f"{root}/branch_workbooks.parquet")


def ingest_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of the latest upload of each branch workbook."""
    return workbooks.ingest_workbooks(uploads(spark, root))


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header cells of each workbook's data sheet, normalised and checked."""
    return workbooks.workbook_headers(uploads(spark, root))


def curate_branch_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Curate workbook transactions with the feed rules; the first record of
    an id is the earliest by upload time, file name and row number."""
    rows = workbooks.as_feed(workbooks.decode_workbooks(uploads(spark, root)))
    return curate(rows, catalogue(spark, root))


def inbox(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/branch_inbox.parquet")


def receive_branch_uploads(
    spark: SparkSession, root: str, out_root: str | None = None
) -> DataFrame:
    """Load the branch uploads that can be read; what became of each.  Data rows and
    rejected uploads are published as tables."""
    files, rows = workbooks.receive_uploads(inbox(spark, root))
    rejected = files.where("status = 'rejected'").drop("data_rows")
    target = out_root or output_root(spark, "received", root)
    publish.publish_tables(spark, {"upload_rows": rows, "rejected_uploads": rejected}, target)
    return files


def branch_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per branch, and its files that could not be used."""
    files, rows = workbooks.receive_uploads(inbox(spark, root))
    return branches.branch_sales(files, rows, catalogue(spark, root))


# --- streaming --------------------------------------------------------------

FEED_FILES = (("retail_feed1.parquet", "retail_data1"), ("retail_feed2.parquet", "retail_data2"))


def stream_curate_transactions(
    spark: SparkSession, root: str, out_root: str | None = None
) -> DataFrame:
    """Curate both feeds as file streams; the curated table when the files
    available now are processed (a rerun resumes from the checkpoint)."""
    target = out_root or state_root(spark, "stream_curate", root, (*FEED_TABLES, "product_details"))
    store = curate_stream(spark, root, FEED_FILES, catalogue(spark, root), target)
    return store.curated(stacked_feeds(spark, root))


def stream_monthly_revenue(
    spark: SparkSession, root: str, out_root: str | None = None
) -> DataFrame:
    """Monthly revenue and orders kept current from the feed streams."""
    target = out_root or state_root(spark, "stream_monthly", root, (*FEED_TABLES, "product_details"))
    store = curate_stream(
        spark, root, FEED_FILES, catalogue(spark, root), target, track_monthly=True
    )
    return store.monthly()


def overdue_customers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Customers away for longer than ever before, from the feed streams."""
    target = out_root or state_root(spark, "stream_overdue", root, (*FEED_TABLES, "product_details"))
    store = curate_stream(spark, root, FEED_FILES, catalogue(spark, root), target, track_purchases=True)
    return customers.overdue_customers(store.purchase_days())


def stream_ingest_workbooks(
    spark: SparkSession, root: str, out_root: str | None = None
) -> DataFrame:
    """Decode workbook uploads as a stream; the loaded rows afterwards."""
    target = out_root or state_root(spark, "stream_workbooks", root, ["branch_workbooks"])
    store = ingest_stream(spark, root, "branch_workbooks.parquet", target)
    return store.loaded(uploads(spark, root))
