"""A transaction id and a group of exact copies that each hold a third of
all rows: results stay whole and exact, and the plans reduce hot groups
before the shuffle."""

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import quality
from tallyspark.operators.dedup import drop_exact_duplicates, keep_first_by_key
from tallyspark.plans import jobs
from tallyspark.plans.curate import curate


@pytest.fixture(scope="module")
def skewed(spark, data_dir):
    base = jobs.stacked_feeds(spark, f"{data_dir}/sf0.01")
    n = base.count()
    top = base.agg(F.max("record_no")).first()[0]
    hot = base.where(F.col("transaction_id").isNotNull()).orderBy("source", "record_no").first()
    # Copies of one real record: exact repeats of it in its own feed, with
    # later record numbers, half of them with a changed quantity.
    values = {c: F.lit(hot[c]).cast(base.schema[c].dataType) for c in base.columns}
    values["record_no"] = F.lit(top) + F.col("id") + 1
    values["quantity"] = F.when(F.col("id") % 2 == 0, values["quantity"]).otherwise(F.lit(7.0))
    copies = spark.range(n // 2).select(*[values[c].alias(c) for c in base.columns])
    return base.unionByName(copies), hot


def test_hot_id_keeps_its_first_record(skewed):
    df, hot = skewed
    kept = keep_first_by_key(df).where(F.col("transaction_id") == hot.transaction_id).collect()
    assert len(kept) == 1 and kept[0].record_no == hot.record_no


def test_hot_copies_collapse(skewed):
    df, hot = skewed
    distinct_sets = df.select("source", *[c for c in df.columns if c not in ("source", "record_no")]).distinct().count()
    assert drop_exact_duplicates(df).count() == distinct_sets


def test_accounting_holds_with_hot_groups(spark, skewed, data_dir):
    df, _ = skewed
    cat = jobs.catalogue(spark, f"{data_dir}/sf0.01")
    curated = curate(df, cat)
    rejected = quality.quarantine_rejected_rows(df)
    assert rejected.count() + curated.count() == df.count()
    audit = {r.step: r for r in quality.cleaning_audit(df).collect()}
    assert audit["drop_exact_duplicates"].rows_in == df.count()
    assert audit["filter_positive_quantity"].rows_out == curated.count()


def test_hot_groups_are_reduced_before_the_shuffle(skewed):
    df, _ = skewed
    keep_plan = keep_first_by_key(df)._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in keep_plan.split("Exchange")[1]
    dedup_plan = drop_exact_duplicates(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in dedup_plan
