"""Session helpers: shared work folders and reads of paths that may be missing."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Least number of parts that large scans and shuffles are cut into by ``small_tasks``.
PARTS = 500


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job outputs.

    This is the folder the cluster names in ``spark.checkpoint.dir``.  When
    the session names none, the checkpoint directory set on the context is
    used, and failing that, on a single machine, one below the session's
    warehouse directory; a cluster must name one.  RDD checkpoints of this application go
    to a per-application subfolder that Spark adds; the folder returned here
    is the stable base, so job state survives across applications.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(configured or f"{warehouse}/_tallyspark_checkpoints")
    if configured:
        return configured.rstrip("/")
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


@cache
def code_fingerprint() -> str:
    """A short hash of this package's code and SQL.  Default state and output
    folders include it, so checkpoints and stores written under one version
    of the curation rules are never resumed by another."""
    digest = hashlib.sha1()
    root = Path(__file__).parent
    for path in sorted(root.rglob("*")):
        if path.suffix in (".py", ".sql"):
            digest.update(str(path.relative_to(root)).encode())
            digest.update(path.read_bytes())
    return digest.hexdigest()[:10]


def job_dir(spark: SparkSession, name: str) -> str:
    """A stable folder for the named job's output below the shared folder."""
    return f"{shared_dir(spark)}/tallyspark/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the named job."""
    return f"{shared_dir(spark)}/tallyspark/{name}/run-{uuid.uuid4().hex}"


@contextmanager
def small_tasks(*sessions: SparkSession) -> Iterator[None]:
    """Cut the scans and shuffles that run inside into many parts, so that what one task
    sorts does not grow with the input.  Adaptive execution joins parts that turn out
    small.  The sessions' own settings are put back afterwards."""
    scans = "spark.sql.files.minPartitionNum"
    shuffles = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = []
    try:
        for session in sessions:
            conf = session.conf
            before.append((conf, {key: conf.get(key, None) for key in (scans, shuffles)}))
            usual = {
                scans: session.sparkContext.defaultParallelism,
                shuffles: int(conf.get("spark.sql.shuffle.partitions")),
            }
            for key, parts in usual.items():
                conf.set(key, max(PARTS, parts, int(conf.get(key, None) or 0)))
        yield
    finally:
        for conf, values in reversed(before):
            for key, value in values.items():
                conf.unset(key) if value is None else conf.set(key, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet below the shared folder and read it back.

    This cuts the lineage: work that uses the frame several times, or that
    must survive a lost executor, starts from the written files.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder, which the caller must have made itself in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The frame that ``read`` gives, or None if its path does not exist.  Any other
    error is raised: a store that can't be read just now is not an empty one."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
