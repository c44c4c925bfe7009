"""The operators applied to a folder of tables: one function per job, taking a
session and the folder that holds ``documents.parquet`` and its siblings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (
    html,
    language,
    leaks,
    lines,
    minhash,
    mixing,
    neighbours,
    passages,
    pii,
    quality,
    warc,
)
from tallyspark.llm.tables import read_table, stored
from tallyspark.session import fresh_dir


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(pii.span_list(*pii.KINDS), 256).alias("base_sha256"),
        pii.span_list(*pii.KINDS, "term").alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        "source",
        "rate",
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, repeated payloads once, and list the records read back."""
    path = fresh_dir(spark, "corpus/archive")
    warc.write_archive(read_table(spark, folder, "pages"), path)
    records = warc.resolve_revisits(
        warc.read_archive(spark, path),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1(F.col("payload")).alias("payload_digest_read"),
    )
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        F.col("payload_digest_read").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = html.extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the place of the overlap."""
    return leaks.find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier passage."""
    return lines.remove_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def _held_out() -> Column:
    """A fifth of all documents, chosen by id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of them is never learned from."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _held_out())
    model = language.fit_languages(docs.where(F.coalesce(~F.col("held_out"), F.lit(True))))
    return language.identify_languages(docs.select("doc_id", "held_out", "text"), model)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the labels, chosen by id, is never learned."""
    features = stored(quality.with_features(read_table(spark, folder, "documents")), "features")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    score = quality.fit_labelled(quality.labelled_features(features, labels)).score()
    return features.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def passage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words said before."""
    left = passages.remove_repeated_passages(read_table(spark, folder, "documents"), length=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents of at least 85 % equal three-word shingles."""
    groups = minhash.group_duplicates(read_table(spark, folder, "documents"), shingle=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
