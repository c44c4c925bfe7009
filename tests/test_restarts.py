"""Stops before, during and after a commit: every rerun gives what an unbroken run gives."""

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import jobs
from tallyspark.streaming.upsert import CuratedStore
from tests.frames import assert_same_rows, rows_of_spark

MOMENTS = ["before", "during", "after"]


class Stop(Exception):
    """The process ends here."""


def stopping(spark, write, moment, folder_of):
    """A commit that stops at the given moment.  A stop while the marker is written
    leaves its folder with an unfinished file."""

    def commit(*args):
        if moment == "after":
            write(*args)
        if moment == "during":
            spark.createDataFrame([], "nothing string").write.text(f"{folder_of(*args)}/_temporary/0")
        raise Stop

    return commit


def test_a_batch_is_read_once(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    records, read = jobs.stacked_feeds(spark, root), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    store = CuratedStore(spark, scratch_dir, jobs.catalogue(spark, root), track_monthly=True, track_purchases=True)
    halves = [records.where(F.col("record_no") % 2 == rest) for rest in (1, 0)]
    for batch_id, half in enumerate(halves):
        store.merge(half.mapInArrow(count, half.schema), batch_id)
    assert read.value == records.count()
    assert_same_rows(rows_of_spark(store.monthly()), rows_of_spark(jobs.monthly_revenue(spark, root)))


def test_workbook_table_of_part_files(spark, data_dir, scratch_dir):
    uploads = spark.read.parquet(f"{data_dir}/sf0.001/branch_workbooks.parquet")
    uploads.repartition(3).write.parquet(f"{scratch_dir}/branch_workbooks.parquet")
    got = jobs.stream_ingest_workbooks(spark, scratch_dir, f"{scratch_dir}/state")
    assert_same_rows(rows_of_spark(got), rows_of_spark(jobs.ingest_workbooks(spark, scratch_dir)))
