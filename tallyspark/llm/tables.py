"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark import session


def stored(df: DataFrame, name: str) -> DataFrame:
    """A written copy of the frame, among the corpus tables of the shared folder."""
    return session.stored(df, f"corpus/{name}")


def text_volume(docs: DataFrame) -> int:
    """Bytes of all texts together."""
    return docs.selectExpr("coalesce(sum(octet_length(text)), 0) AS size").first()["size"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
