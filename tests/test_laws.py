"""Laws that hold over the real tables: totals add up, steps compose,
incremental and streaming curation equal a full curation."""

import uuid

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import kpis, quality, reports
from tallyspark.operators.dedup import drop_exact_duplicates, keep_first_by_key
from tallyspark.plans import jobs
from tallyspark.plans.refresh import report_totals
from tallyspark.streaming.upsert import CuratedStore
from tests.frames import assert_same_rows, rows_of_spark

SCALES = ["sf0.01", "odd"]


@pytest.fixture(params=SCALES)
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_reports_add_up(spark, root):
    cur = jobs.curated_frame(spark, root).checkpoint()
    checks = report_totals(cur).collect()
    by_name = {r.report: r for r in checks}
    for name, r in by_name.items():
        if name != "city_category_matrix":
            assert r.matches, name


def test_keep_first_after_exact_dedup_is_the_same(spark, root):
    st = jobs.stacked_feeds(spark, root)
    a = keep_first_by_key(st)
    b = keep_first_by_key(drop_exact_duplicates(st))
    assert_same_rows(rows_of_spark(a), rows_of_spark(b))
    ids = a.agg(F.count("*"), F.count_distinct(F.struct("transaction_id"))).first()
    assert ids[0] == ids[1]


def test_curated_laws(spark, root):
    cur = jobs.curated_frame(spark, root)
    a = cur.agg(
        F.count("*").alias("n"),
        F.count_distinct("transaction_id").alias("ids"),
        F.count_if(F.col("customer_id").isNull() | F.col("product_id").isNull()).alias("null_keys"),
        F.count_if(F.col("transaction_date").isNull()).alias("null_dates"),
        F.count_if(F.col("quantity") <= 0).alias("bad_qty"),
    ).first()
    assert a.n == a.ids and a.null_keys == 0 and a.null_dates == 0 and a.bad_qty == 0
    raw = jobs.stacked_feeds(spark, root)
    contacts = raw.select(F.col("email").alias("v")).unionByName(raw.select(F.col("phone").alias("v")))
    contacts = contacts.where(F.col("v").isNotNull()).distinct()
    text = cur.select(F.explode(F.array(*[F.col(c).cast("string") for c in cur.columns])).alias("v"))
    assert text.join(contacts, "v", "left_semi").count() == 0


def test_quarantine_plus_curated_is_input(spark, root):
    st = jobs.stacked_feeds(spark, root)
    rejected = quality.quarantine_rejected_rows(st)
    cur = jobs.curated_frame(spark, root)
    assert rejected.count() + cur.count() == st.count()
    audit = {r.step: r.affected for r in quality.cleaning_audit(st).collect()}
    per_step = {r.rejected_by: r["count"] for r in rejected.groupBy("rejected_by").count().collect()}
    for step in quality.REMOVAL_STEPS:
        assert per_step.get(step, 0) == audit[step], step


@pytest.mark.parametrize("compact_every", [0, 2])
def test_incremental_equals_full(spark, root, compact_every):
    st = jobs.stacked_feeds(spark, root)
    store = CuratedStore(spark, f"{spark.sparkContext.getCheckpointDir()}/inc-{uuid.uuid4().hex}",
                         jobs.catalogue(spark, root), track_monthly=True, compact_every=compact_every)
    bucket = F.pmod(F.xxhash64("source", "record_no"), F.lit(3))
    batches = [st.where(bucket == i) for i in (2, 0, 1)]
    for i, b in enumerate(batches):
        assert store.merge(b, i)
    assert not store.merge(batches[0], 0)
    assert store.next_batch_id() == 3
    if compact_every:
        assert store.snapshots.committed()
    full = jobs.curated_frame(spark, root)
    assert_same_rows(rows_of_spark(store.curated(st)), rows_of_spark(full))
    monthly = reports.monthly_revenue(full)
    assert_same_rows(rows_of_spark(store.monthly()), rows_of_spark(monthly))


def test_streaming_equals_full(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = f"{spark.sparkContext.getCheckpointDir()}/stream-{uuid.uuid4().hex}"
    streamed = jobs.stream_curate_transactions(spark, root, out)
    full = jobs.curated_frame(spark, root)
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(full))
    again = jobs.stream_curate_transactions(spark, root, out)
    assert again.count() == full.count()


def test_stream_monthly_equals_batch(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = f"{spark.sparkContext.getCheckpointDir()}/monthly-{uuid.uuid4().hex}"
    streamed = jobs.stream_monthly_revenue(spark, root, out)
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(jobs.monthly_revenue(spark, root)))


def test_stream_workbooks_equals_batch(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = f"{spark.sparkContext.getCheckpointDir()}/wb-{uuid.uuid4().hex}"
    streamed = jobs.stream_ingest_workbooks(spark, root, out)
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(jobs.ingest_workbooks(spark, root)))


def test_partitioned_publish(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.01"
    parts = jobs.publish_curated_partitioned(spark, root, scratch_dir)
    total = parts.agg(F.sum("rows"), F.sum("revenue")).first()
    k = kpis.kpi_totals(jobs.curated_frame(spark, root)).first()
    assert total[0] == k.total_orders and total[1] == k.total_revenue


def test_validation_flags_unmasked_row(spark, data_dir):
    cur = jobs.curated_frame(spark, f"{data_dir}/sf0.001")
    first_id = cur.agg(F.max("transaction_id")).first()[0]
    # A made-up raw e-mail left in one row.
    leaked = cur.withColumn(
        "email_masked",
        F.when(F.col("transaction_id") == first_id, F.lit("someone@example.com")).otherwise(F.col("email_masked")),
    )
    checks = {r.check: r for r in quality.validate_curated(leaked).collect()}
    assert checks["masks"].passed is False and checks["masks"].observed == "1"
    with pytest.raises(quality.ValidationError):
        quality.assert_valid(quality.validate_curated(leaked))


def test_approximate_statistics_are_close(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    cur = jobs.curated_frame(spark, root)
    exact = {r.city: r["n"] for r in cur.groupBy("city").agg(F.count_distinct("customer_id").alias("n")).collect()}
    exact["ALL"] = cur.select("customer_id").distinct().count()
    for r in jobs.approx_distinct_customers(spark, root).collect():
        e = exact[r.city]
        assert abs(r.customers - e) <= max(0.05 * e, 5 if e < 100 else 0)
    for r in jobs.approx_revenue_quantiles(spark, root).collect():
        vals = sorted(float(x[0]) for x in cur.where(F.col("category").eqNullSafe(r.category))
                      .where(F.col("revenue").isNotNull()).select("revenue").collect())
        n = len(vals)
        assert n == r.n
        for p, got in zip((0.25, 0.5, 0.75, 0.9, 0.99), (r.p25, r.p50, r.p75, r.p90, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == float(got)]
            assert ranks and any(abs(k - p * n) <= 0.01 * n + 1 for k in ranks)
