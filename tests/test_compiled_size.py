"""Curation must stay small enough for Java to compile: it interprets larger methods."""

import re

import pytest

from tallyspark.plans.curate import curate
from tallyspark.schema import CATALOGUE_SCHEMA, FEED_COLUMNS, FEED_SCHEMA
from tallyspark.sources.tables import load_catalogue, load_feed
from tallyspark.streaming.upsert import CuratedStore

JAVA_LIMIT = 8000


def largest_method(df) -> int:
    debug = getattr(df.sparkSession._jvm.org.apache.spark.sql.execution.debug, "package$")
    code = getattr(debug, "MODULE$").codegenString(df._jdf.queryExecution().executedPlan())
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code))


@pytest.fixture()
def planned_at_once(spark):
    """Adaptive plans show their compiled parts only while they run."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_curation_is_compiled(spark, scratch_dir, planned_at_once):
    for name, schema in (("feed", FEED_SCHEMA), ("catalogue", CATALOGUE_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}")
    feed = load_feed(spark, f"{scratch_dir}/feed", "retail_data1")
    catalogue = load_catalogue(spark, f"{scratch_dir}/catalogue")
    assert set(FEED_COLUMNS) < set(feed.columns)
    assert largest_method(curate(feed, catalogue)) <= JAVA_LIMIT
    assert largest_method(CuratedStore(spark, f"{scratch_dir}/store", catalogue)._annotate(feed)) <= JAVA_LIMIT
