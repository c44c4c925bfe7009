"""What one task has to sort must not follow from the session's number of shuffle partitions."""

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import jobs
from tallyspark.schema import CATALOGUE_SCHEMA, FEED_SCHEMA
from tallyspark.streaming.upsert import CuratedStore

#: Sizes at which a few thousand rows count as a large table.
SMALL_SIZES = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.files.openCostInBytes": "1k",
}
FILES = 60


@pytest.fixture()
def large_feeds(spark, scratch_dir):
    values = {
        "record_no": F.col("id"),
        "transaction_id": F.col("id"),
        "customer_id": F.col("id"),
        "product_id": F.lit(1),
        "customer_name": F.sha2(F.col("id").cast("string"), 256),
        "transaction_date": F.lit("2024-01-31"),
    }
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA]
    for table in jobs.FEED_TABLES:
        spark.range(0, 6000, 1, FILES).select(*columns).write.parquet(f"{scratch_dir}/{table}.parquet")
    spark.createDataFrame([], CATALOGUE_SCHEMA).write.parquet(f"{scratch_dir}/product_details.parquet")
    before = {key: spark.conf.get(key, None) for key in SMALL_SIZES}
    for key, value in SMALL_SIZES.items():
        spark.conf.set(key, value)
    yield scratch_dir
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def settings(spark):
    return {key: value for key, value in spark.conf.getAll.items() if key.startswith("spark.sql.")}


def test_streamed_batch_is_curated_in_small_tasks(spark, large_feeds, monkeypatch):
    merge, scans = CuratedStore.merge, []

    def noting(store, batch, batch_id):
        scans.append(batch.rdd.getNumPartitions())
        return merge(store, batch, batch_id)

    monkeypatch.setattr(CuratedStore, "merge", noting)
    before = settings(spark)
    curated = jobs.stream_curate_transactions(spark, large_feeds, f"{large_feeds}/state")
    assert curated.count() == 6000
    assert len(scans) == 1 and scans[0] >= 2 * FILES
    assert len(curated.inputFiles()) > 10
    assert settings(spark) == before


def test_published_table_is_curated_in_small_tasks(spark, large_feeds):
    before = settings(spark)
    curated = jobs.curate_transactions(spark, large_feeds, f"{large_feeds}/out")
    assert curated.count() == 6000
    assert len(curated.inputFiles()) > 10
    assert settings(spark) == before
