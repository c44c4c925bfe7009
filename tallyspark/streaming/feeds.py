"""Structured Streaming curation of the transaction feeds.

Each feed is a file stream (new Parquet files arriving in a folder) read
with the declared feed schema.  Every micro-batch is merged into a
``CuratedStore`` from ``foreachBatch``; the stream's checkpoint records which
files each batch holds, so after a restart Spark replays an unfinished batch
with the same files and the store's per-batch commit makes the replay a
no-op.  Late records need no watermark: a record's month comes from its own
date, and the store replaces superseded versions whenever they arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.options import CurateOptions
from tallyspark.schema import FEED_COLUMNS, FEED_SCHEMA, REQUIRED_FEED_COLUMNS
from tallyspark.session import small_tasks
from tallyspark.sources.tables import conform
from tallyspark.streaming.files import table_stream
from tallyspark.streaming.upsert import CuratedStore


def feed_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    source: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming feed in the stacked layout (``source, record_no`` and the
    sixteen feed columns).  The stored column names are taken from the files
    already present and normalised like a batch read."""
    raw = table_stream(spark, folder, file_glob, max_files_per_trigger)
    typed = conform(raw, FEED_SCHEMA, REQUIRED_FEED_COLUMNS)
    return typed.select(F.lit(source).alias("source"), "record_no", *FEED_COLUMNS)


def run_curation_stream(
    records: DataFrame,
    store: CuratedStore,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the stream that merges every micro-batch into ``store``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running and the caller owns the returned query."""
    writer = (
        records.writeStream.foreachBatch(lambda df, batch_id: store.merge(df, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    # a batch's files are divided among tasks before the store gets the batch
    with small_tasks(records.sparkSession):
        query = writer.start()
        if available_now:
            query.awaitTermination()
    return query


def stream_feeds(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[tuple[str, str]],
) -> DataFrame:
    """Union of several feed streams; ``feeds`` holds (file glob, source)."""
    streams = [feed_stream(spark, folder, glob, source) for glob, source in feeds]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def curate_stream(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[tuple[str, str]],
    catalogue: DataFrame,
    store_root: str,
    options: CurateOptions = CurateOptions(),
    track_monthly: bool = False,
    track_purchases: bool = False,
) -> CuratedStore:
    """Run the feed streams to the end of the available files into a store
    below ``store_root`` (checkpoint included) and return the store."""
    store = CuratedStore(spark, f"{store_root}/store", catalogue, options, track_monthly, track_purchases)
    run_curation_stream(stream_feeds(spark, folder, feeds), store, f"{store_root}/_checkpoint")
    return store
