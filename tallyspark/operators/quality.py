"""Data-quality profiles and audits.

Each audit is one or two aggregations returned as a DataFrame, so a profile
of a large feed is a distributed job rather than a loop over driver-side
results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.numeric import round_half_even
from tallyspark.options import CurateOptions
from tallyspark.operators.clean import parse_dates
from tallyspark.operators.dedup import null_safe_join
from tallyspark.operators.ranks import values_at_ranks
from tallyspark.schema import (
    CURATED_COLUMNS,
    EMAIL_MASK,
    FEED_COLUMNS,
    FEED_SOURCES,
    PHONE_MASK,
)
from tallyspark.session import shared_dir

NUMERIC_MEASURES = ("price", "quantity", "discount")


def source_counts(stacked: DataFrame, sources: Sequence[str] = FEED_SOURCES) -> DataFrame:
    """Rows contributed by each listed source (0 for an empty feed)."""
    counts = stacked.groupBy("source").agg(F.count("*").alias("rows"))
    listed = _sources_frame(stacked.sparkSession, sources)
    return listed.join(counts, "source", "left").select(
        "source", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def _sources_frame(spark: SparkSession, sources: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(s,) for s in sources], "source string")


def missing_audit(stacked: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """NULL count and percentage (2 places) per source and column, only for
    columns that have any."""
    counts = stacked.groupBy("source").agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    long = counts.unpivot(["source", "_rows"], list(columns), "column_name", "missing_count")
    return long.where(F.col("missing_count") > 0).select(
        "source",
        "column_name",
        F.col("missing_count").cast("bigint"),
        round_half_even(F.col("missing_count") / F.col("_rows") * F.lit(100.0), 2).alias(
            "missing_pct"
        ),
    )


def duplicate_row_count(
    stacked: DataFrame,
    sources: Sequence[str] = FEED_SOURCES,
    columns: Sequence[str] = FEED_COLUMNS,
) -> DataFrame:
    """Per source: rows, and rows that repeat an earlier row in every data
    column (rows minus distinct value sets).  Every listed source appears."""
    groups = stacked.groupBy("source", *columns).agg(F.count("*").alias("_n"))
    per_source = groups.groupBy("source").agg(
        F.sum("_n").alias("rows"), F.count("*").alias("_sets")
    )
    listed = _sources_frame(stacked.sparkSession, sources)
    return listed.join(per_source, "source", "left").select(
        "source",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("rows") - F.col("_sets"), F.lit(0)).cast("bigint").alias(
            "duplicate_rows"
        ),
    )


def duplicate_key_count(df: DataFrame, key: str) -> DataFrame:
    """rows and rows minus distinct key values, NULL counted as one value."""
    return df.agg(
        F.count("*").cast("bigint").alias("rows"),
        (F.count("*") - F.count_distinct(F.struct(F.col(key)))).cast("bigint").alias(
            "duplicate_keys"
        ),
    )


def duplicate_keys_by_source(
    stacked: DataFrame, key: str = "transaction_id", sources: Sequence[str] = FEED_SOURCES
) -> DataFrame:
    """duplicate_key_count per source and for all sources stacked, in one
    rollup: ``table_name`` is the source, or ``stacked`` for the total.  Listed
    sources without rows count 0."""
    g = stacked.rollup("source").agg(
        F.count("*").alias("rows"),
        F.count_distinct(F.struct(F.col(key))).alias("_distinct"),
        F.grouping("source").alias("_all"),
    )
    counted = g.select(
        F.when(F.col("_all") == 1, F.lit("stacked")).otherwise(F.col("source")).alias(
            "table_name"
        ),
        "rows",
        (F.col("rows") - F.col("_distinct")).alias("duplicate_keys"),
    )
    empty = _sources_frame(stacked.sparkSession, [*sources, "stacked"]).select(
        F.col("source").alias("table_name"), F.lit(0).alias("rows"), F.lit(0).alias("duplicate_keys")
    )
    return counted.unionByName(empty).groupBy("table_name").agg(
        F.first(F.lit(key)).alias("key_column"),
        F.max("rows").cast("bigint").alias("rows"),
        F.max("duplicate_keys").cast("bigint").alias("duplicate_keys"),
    )


def _long_measures(stacked: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``source, column_name, value`` rows; NULL values stay, so a column
    with no values still forms its group (count 0, other statistics NULL)."""
    return stacked.unpivot("source", list(columns), "column_name", "value")


def _mean(value: str) -> Column:
    total = F.sum(F.col(value).cast("decimal(30,10)"))
    return F.try_divide(total.cast("double"), F.count(value).cast("double"))


def numeric_summary(
    stacked: DataFrame, columns: Sequence[str] = NUMERIC_MEASURES
) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per
    source and numeric column (NULLs ignored).

    Quartiles are interpolated between the values at the ranks around them,
    which are found without gathering a column's values in one task."""
    shared_dir(stacked.sparkSession)
    long = _long_measures(stacked, columns)
    groups = ["source", "column_name"]
    g = long.groupBy(*groups).agg(
        F.count("value").alias("count"),
        _mean("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ).checkpoint()
    places = [(F.col("count") - 1) * F.lit(part) for part in (0.25, 0.5, 0.75)]
    ranks = F.array_distinct(F.array(*[edge(at) + 1 for at in places for edge in (F.floor, F.ceil)]))
    wanted = g.where(F.col("count") > 0).select(*groups, F.explode(ranks).alias("rank"))
    found = values_at_ranks(long, groups, "value", wanted).groupBy(*groups).agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("_at")
    )

    def between(at: Column) -> Column:
        low, high = F.floor(at), F.ceil(at)
        below, above = F.col("_at")[low + 1], F.col("_at")[high + 1]
        return F.when(below == above, below).otherwise((high - at) * below + (at - low) * above)

    quartiles = F.array(*[between(at) for at in places])
    return _summary_columns(g.join(found, groups, "left").withColumn("_q", quartiles))


def approx_numeric_summary(
    stacked: DataFrame, columns: Sequence[str] = NUMERIC_MEASURES, accuracy: int = 10_000
) -> DataFrame:
    """``numeric_summary`` with approximate quartiles (values that occur in the
    column, rank error about 1/accuracy), for inputs too large to sort."""
    long = _long_measures(stacked, columns)
    g = long.groupBy("source", "column_name").agg(
        F.count("value").alias("count"),
        _mean("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("value").alias("max"),
    )
    return _summary_columns(g)


def _summary_columns(g: DataFrame) -> DataFrame:
    return g.select(
        "source",
        "column_name",
        F.col("count").cast("bigint"),
        "mean",
        "std",
        "min",
        F.col("_q")[0].cast("double").alias("q25"),
        F.col("_q")[1].cast("double").alias("q50"),
        F.col("_q")[2].cast("double").alias("q75"),
        "max",
    )


DOMAIN_COLUMNS = ("category", "purchase_location", "payment_method", "city")


def distinct_values(curated: DataFrame, columns: Sequence[str] = DOMAIN_COLUMNS) -> DataFrame:
    """Value domain with row counts per column, NULL included."""
    long = curated.select(*columns).unpivot([], list(columns), "column_name", "value")
    g = long.groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    return g.orderBy("column_name", F.col("value").asc_nulls_last())


def value_ranges(curated: DataFrame) -> DataFrame:
    """Earliest and latest date, smallest and largest quantity."""
    return curated.agg(
        F.min("transaction_date").alias("min_date"),
        F.max("transaction_date").alias("max_date"),
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
    )


def first_rows(df: DataFrame, n: int, partition_by: str, order_by: str) -> DataFrame:
    """The ``n`` first rows of each partition value with their position; the
    per-partition limit is applied before the shuffle as well."""
    w = Window.partitionBy(partition_by).orderBy(order_by)
    return df.withColumn("position", F.row_number().over(w).cast("int")).where(
        F.col("position") <= n
    )


def table_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each named table: its row count, column count,
    position, name and Spark SQL type."""
    schema_rows = [
        (name, len(df.columns), i + 1, f.name, f.dataType.simpleString())
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    columns = spark.createDataFrame(
        schema_rows,
        "table_name string, columns int, position int, column_name string, data_type string",
    )
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count("*").cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        counts = c if counts is None else counts.unionByName(c)
    return columns.join(F.broadcast(counts), "table_name").select(
        "table_name", "rows", "columns", "position", "column_name", "data_type"
    )


# Steps that remove rows, in curation order.
REMOVAL_STEPS = (
    "drop_exact_duplicates",
    "keep_first_by_transaction",
    "drop_missing_keys",
    "drop_invalid_dates",
    "filter_positive_quantity",
)


def _content(columns: Sequence[str], df: DataFrame) -> Column:
    """A digest of a row's data: equal rows have equal ones, NULL is a value of its own."""
    # adding 0.0 makes -0.0 and 0.0 one value
    values = [
        (F.col(f"`{c}`") + F.lit(0.0) if df.schema[c].dataType.typeName() == "double" else F.col(f"`{c}`")).alias(c)
        for c in columns
    ]
    return F.coalesce(F.unhex(F.md5(F.to_json(F.struct(*values)).cast("binary"))), F.lit(b""))


def label_first_versions(checked: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per group of identical rows (same source and ``content``): ``record_no`` of
    its first copy, ``copies``, and ``winner`` - whether that first copy is the first row
    of its transaction id (NULL ids form one id).  ``keep`` names columns that follow from
    the content.

    Both steps are aggregations that combine on the map side, so a group of
    copies or an id holding a large share of the rows never lands whole on
    one task.  Digests travel instead of whole rows."""
    groups = checked.groupBy("source", "transaction_id", "content", *keep).agg(
        F.min("record_no").alias("record_no"), F.count("*").alias("copies")
    )
    firsts = checked.groupBy("transaction_id").agg(
        F.min(F.struct("source", "record_no")).alias("_first")
    )
    joined = null_safe_join(groups, firsts, ["transaction_id"])
    winner = (F.col("_first.source") == F.col("source")) & (
        F.col("_first.record_no") == F.col("record_no")
    )
    return joined.withColumn("winner", winner).drop("_first")


#: Row-wise findings that ``_checked`` adds.
CHECKS = ("_keys_ok", "_date_ok", "_qty_ok", "_price_null", "_discount_null", "_quantity_null")


def _checked(stacked: DataFrame, options: CurateOptions) -> DataFrame:
    """Every row's place, id and ``content``, and the row-wise checks of curation."""
    parsed = parse_dates(
        stacked.withColumn("_parsed", F.col("transaction_date")), "_parsed", options
    )
    keys_ok = (
        F.col("transaction_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
    )
    checks = (
        keys_ok,
        F.col("_parsed").isNotNull(),
        F.coalesce(F.col("quantity"), F.lit(1.0)) > 0,
        *[F.col(name).isNull() for name in ("price", "discount", "quantity")],
    )
    return parsed.select(
        "source",
        "record_no",
        "transaction_id",
        _content(FEED_COLUMNS, stacked).alias("content"),
        *[check.alias(name) for name, check in zip(CHECKS, checks, strict=True)],
    )


def cleaning_audit(
    stacked: DataFrame, options: CurateOptions = CurateOptions()
) -> DataFrame:
    """Rows entering and leaving each curation step that removes rows, and
    the values each fill step finds missing, for the whole input.

    Built from ``label_first_versions``: exact repeats are the extra copies of
    each group, keep-first keeps one group per id, and the remaining checks
    are row-wise on those first versions, so one global aggregation follows.
    """
    labelled = label_first_versions(_checked(stacked, options), CHECKS)
    w = F.col("winner")
    keys = w & F.col("_keys_ok")
    dates = keys & F.col("_date_ok")
    a = labelled.agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("sets"),
        F.count_if(w).alias("winners"),
        F.count_if(keys).alias("keyed"),
        F.count_if(keys & F.col("_price_null")).alias("price_null"),
        F.count_if(keys & F.col("_discount_null")).alias("discount_null"),
        F.count_if(keys & F.col("_quantity_null")).alias("quantity_null"),
        F.count_if(keys & ~F.col("_date_ok")).alias("date_null"),
        F.count_if(dates).alias("dated"),
        F.count_if(dates & F.col("_qty_ok")).alias("kept"),
    )
    rows = F.coalesce(F.col("rows"), F.lit(0))

    def step(pos: int, name: str, rin: Column, rout: Column, affected: Column) -> Column:
        return F.struct(
            F.lit(pos).alias("position"),
            F.lit(name).alias("step"),
            rin.cast("bigint").alias("rows_in"),
            rout.cast("bigint").alias("rows_out"),
            affected.cast("bigint").alias("affected"),
        )

    c = F.col
    steps = [
        step(1, "drop_exact_duplicates", rows, c("sets"), rows - c("sets")),
        step(2, "keep_first_by_transaction", c("sets"), c("winners"), c("sets") - c("winners")),
        step(3, "drop_missing_keys", c("winners"), c("keyed"), c("winners") - c("keyed")),
        step(4, "fill_price", c("keyed"), c("keyed"), c("price_null")),
        step(5, "fill_discount", c("keyed"), c("keyed"), c("discount_null")),
        step(6, "fill_quantity", c("keyed"), c("keyed"), c("quantity_null")),
        step(7, "parse_dates", c("keyed"), c("keyed"), c("date_null")),
        step(8, "drop_invalid_dates", c("keyed"), c("dated"), c("keyed") - c("dated")),
        step(9, "filter_positive_quantity", c("dated"), c("kept"), c("dated") - c("kept")),
    ]
    return a.select(F.inline(F.array(*steps)))


def quarantine_rejected_rows(
    stacked: DataFrame, options: CurateOptions = CurateOptions()
) -> DataFrame:
    """Every input row that does not reach the curated table, with the first
    step that removed it.

    Extra copies are found by joining each row back to its group's first
    copy; the group side has one row per key, so adaptive skew-join handling
    can split a hot group on the row side."""
    checked = _checked(stacked, options)
    reason = (
        F.when(~F.col("winner"), F.lit("keep_first_by_transaction"))
        .when(~F.col("_keys_ok"), F.lit("drop_missing_keys"))
        .when(~F.col("_date_ok"), F.lit("drop_invalid_dates"))
        .when(~F.col("_qty_ok"), F.lit("filter_positive_quantity"))
    )
    firsts = label_first_versions(checked, CHECKS[:3]).withColumn("rejected_by", reason)
    # a group without copies is its only row
    single = firsts.where("copies = 1").select(
        "source", "record_no", "transaction_id", F.col("record_no").alias("_first_no"), "rejected_by"
    )
    group = ["source", "content"]
    side = firsts.where("copies > 1").select(*group, F.col("record_no").alias("_first_no"), "rejected_by")
    copies = checked.select("record_no", "transaction_id", *group).join(side, group)
    rows = single.unionByName(copies.drop("content"))
    label = F.when(F.col("record_no") != F.col("_first_no"), F.lit("drop_exact_duplicates")).otherwise(
        F.col("rejected_by")
    )
    return rows.select(
        "source", "record_no", "transaction_id", label.alias("rejected_by")
    ).where(F.col("rejected_by").isNotNull())


VALIDATION_CHECKS = (
    "rows",
    "columns",
    "null_cells",
    "duplicate_ids",
    "non_positive_quantity",
    "total_revenue",
    "first_date",
    "last_date",
    "cities",
    "categories",
    "masks",
)


def _joined_domain(df: DataFrame, col: str) -> Column:
    """Distinct non-NULL values ascending, joined by ', ' (a scalar subquery
    over the column's distinct values)."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    joined = values.agg(
        F.array_join(F.array_sort(F.collect_list(col)), ", ")
    )
    return joined.scalar()


def validate_curated(curated: DataFrame, expected_columns: int = len(CURATED_COLUMNS)) -> DataFrame:
    """Checks of a (reloaded) curated table: one observed value as text and a
    pass flag per check; ``passed`` is NULL for informational checks."""
    cols = curated.columns
    null_cells = sum((F.count_if(F.col(f"`{c}`").isNull()) for c in cols), F.lit(0))
    a = curated.agg(
        F.count("*").alias("rows"),
        null_cells.alias("null_cells"),
        (F.count("*") - F.count_distinct(F.struct("transaction_id"))).alias("duplicate_ids"),
        F.count_if(F.col("quantity") <= 0).alias("non_positive_quantity"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.count_if(
            ~F.col("email_masked").eqNullSafe(F.lit(EMAIL_MASK))
            | ~F.col("phone_masked").eqNullSafe(F.lit(PHONE_MASK))
        ).alias("masks"),
    )
    n = len(cols)

    def s(c: str) -> Column:
        return F.col(c).cast("string")

    checks = [
        (1, "rows", s("rows"), F.col("rows") > 0),
        (2, "columns", F.lit(str(n)), F.lit(n == expected_columns)),
        (3, "null_cells", s("null_cells"), F.lit(None).cast("boolean")),
        (4, "duplicate_ids", s("duplicate_ids"), F.col("duplicate_ids") == 0),
        (5, "non_positive_quantity", s("non_positive_quantity"), F.col("non_positive_quantity") == 0),
        (6, "total_revenue", s("total_revenue"), F.lit(None).cast("boolean")),
        (7, "first_date", F.date_format("first_date", "yyyy-MM-dd"), F.lit(None).cast("boolean")),
        (8, "last_date", F.date_format("last_date", "yyyy-MM-dd"), F.lit(None).cast("boolean")),
        (9, "cities", _joined_domain(curated, "city"), F.lit(None).cast("boolean")),
        (10, "categories", _joined_domain(curated, "category"), F.lit(None).cast("boolean")),
        (11, "masks", s("masks"), F.col("masks") == 0),
    ]
    rows = [
        F.struct(
            F.lit(p).alias("position"),
            F.lit(name).alias("check"),
            obs.alias("observed"),
            ok.cast("boolean").alias("passed"),
        )
        for p, name, obs, ok in checks
    ]
    return a.select(F.inline(F.array(*rows)))


class ValidationError(AssertionError):
    """A strict validation found a failing check."""


def assert_valid(checks: DataFrame) -> DataFrame:
    """Raise when any check has ``passed = false``; returns the checks."""
    failed = [r["check"] for r in checks.where(F.col("passed") == F.lit(False)).collect()]
    if failed:
        raise ValidationError(f"failed checks: {failed}")
    return checks

