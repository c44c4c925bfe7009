"""From raw documents to a training mix, in five stages.

Each stage takes all documents that the one before has kept and returns those that
stay, with the same columns.  ``run`` writes every stage's result as Parquet before
the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.llm import leaks, lines, minhash, mixing, quality
from tallyspark.llm.tables import read_table, stored


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score below the cut which parts the labelled ones best."""
    features = stored(quality.with_features(docs), "features")
    labelled = quality.labelled_features(features, read_table(spark, folder, "labels"))
    model = quality.fit_labelled(labelled)
    return quality.keep_good(docs, model, quality.best_cut(labelled, model))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat an earlier passage; drop documents that hold no others."""
    cut = lines.remove_repeated_lines(docs)
    left = cut.where("removed_lines = 0 OR text <> ''")
    length = F.when(F.col("removed_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return minhash.remove_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return leaks.remove_leaking(docs, read_table(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target weights.  The new
    column ``copy`` numbers the copies of a document."""
    # ids may be missing or repeated, so rows are known by their content; rows that
    # agree in it share out their numbers of copies
    key = F.xxhash64("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs.select(key.alias("doc_id"), "source", "text"))
    copies = stored(
        mixed.groupBy(F.col("doc_id").alias("key"))
        .agg(F.array_sort(F.collect_list("copies")).alias("copies"))
        .where("array_max(copies) > 0"),
        "copies",
    )
    rows = docs.select(F.struct(*docs.columns).alias("document"), key.alias("key")).join(copies, "key")
    place = F.row_number().over(Window.partitionBy("key").orderBy("document"))
    single = rows.where("size(copies) = 1").withColumn("place", F.lit(1))
    taken = single.union(rows.where("size(copies) > 1").withColumn("place", place))
    return (
        taken.withColumn("copies", F.get("copies", F.col("place") - 1))
        .where("copies > 0")
        .select("document.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    )


STAGES = [
    ("quality classifier", reject_low_quality),
    ("line dedup", remove_repeated_lines),
    ("MinHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
