"""Columns that determine others in nearly all rows, found without being told."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyspark.session import stored

#: Share of the rows that must agree, and that no single value may reach by itself.
CONFIDENCE = 0.95
#: Logarithm of the size of the sketches whose distinct counts rule pairs out, their
#: relative standard error, and how many such errors a count may be off.
SKETCH_SIZE = 14
SKETCH_ERROR = 0.01
SKETCH_MARGIN = 6


def _value(df: DataFrame, column: str) -> Column:
    """A value of any column in one type: numbers sort by value, texts by code point."""
    number = isinstance(df.schema[column].dataType, NumericType)
    # adding 0.0 makes -0.0 and 0.0 one value
    as_number = (F.col(column) + F.lit(0.0)).cast("double") if number else F.lit(None).cast("double")
    is_float = df.schema[column].dataType.typeName() in ("double", "float")
    text = as_number if is_float else F.col(column)
    return F.struct(as_number.alias("number"), text.cast("string").alias("text"))


def _distinct(hashes: Column, known: Column) -> Column:
    """About how many different hashes the known rows have."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(known, hashes), SKETCH_SIZE))


def possible_rules(df: DataFrame, columns: Sequence[str]) -> list[tuple[str, str]]:
    """Pairs of columns that may be rules, by counts of distinct values.

    Each further value beside a determinant's first one is a row that breaks the rule.
    A pair with more of them than a rule may have needs no exact count.  Pairs of columns
    with few values can't have more, and need no sketch."""
    pairs = list(combinations(sorted(columns), 2))
    known = {(a, b): F.col(a).isNotNull() & F.col(b).isNotNull() for a, b in pairs}
    found = df.agg(
        *[_distinct(F.xxhash64(c), F.col(c).isNotNull()).alias(c) for c in columns],
        *[F.count_if(both).alias("/".join(pair)) for pair, both in known.items()],
    ).first()
    most = {pair: (1 - CONFIDENCE) * found["/".join(pair)] for pair in pairs}
    off = SKETCH_MARGIN * SKETCH_ERROR
    many = [(a, b) for a, b in pairs if found[a] * found[b] * (1 + off) ** 2 > most[a, b]]
    together = {}
    if many:
        sketches = [_distinct(F.xxhash64(*pair), known[pair]).alias("/".join(pair)) for pair in many]
        together = dict(zip(many, df.agg(*sketches).first()))
    possible = []
    for a, b in permutations(columns, 2):
        pair = tuple(sorted((a, b)))
        further = together.get(pair, 0) * (1 - off) - found[a] * (1 + off)
        if most[pair] and further <= most[pair]:
            possible.append((a, b))
    return possible


def _pair_counts(df: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows for each rule and pair of values, where both columns are known.

    Each pair of columns is counted by itself, for both directions at once, so that rows
    are combined where they are read and only different pairs of values become entries."""
    counted = []
    for pair in sorted({tuple(sorted(rule)) for rule in rules}):
        rows = df.select(*pair).na.drop().groupBy(*pair).agg(F.count("*").alias("rows"))
        entries = [
            F.struct(F.lit(a).alias("determinant"), F.lit(b).alias("dependent"), _value(df, a).alias("given"), _value(df, b).alias("value"))
            for a, b in (pair, pair[::-1])
            if (a, b) in rules
        ]
        counted.append(rows.select(F.inline(F.array(*entries)), "rows"))
    return reduce(DataFrame.unionByName, counted)


def _rows_with(df: DataFrame, key: str, rule: tuple[str, str], breaks: DataFrame) -> DataFrame:
    """The rows of ``df`` that hold one of the pairs of values that break this rule."""
    a, b = rule
    # the text of a value gives back exactly that value
    pairs = breaks.where((F.col("determinant") == a) & (F.col("dependent") == b)).withColumns(
        {"_given": F.col("given").cast(df.schema[a].dataType), "_value": F.col("value").cast(df.schema[b].dataType)}
    )
    rows = df.select(F.col(key), F.col(a).alias("_given"), F.col(b).alias("_value"))
    return rows.join(pairs, ["_given", "_value"]).select("determinant", "dependent", key, "given", "value", "expected")


def column_rules(df: DataFrame, columns: Sequence[str], key: str) -> tuple[DataFrame, DataFrame]:
    """Rules 'determinant gives dependent', and the rows that break them.

    Of the rows in which both columns are known, those count whose determinant value
    occurs at least twice.  A row keeps the rule if it has the dependent value most
    frequent for its determinant value (the smallest of several).  A pair is a rule if
    ``CONFIDENCE`` of the rows keep it, unless one dependent value alone has that share.

    The second frame has the ``key`` of each row that breaks a rule, its value and the
    expected one.  Only counts of equal values are shuffled, so that a value held by
    many rows is no burden, and only pairs that ``possible_rules`` leaves are counted."""
    rule = ["determinant", "dependent"]
    df = stored(df.select(key, *columns), "rule_columns")
    schema = "determinant string, dependent string, rows_checked bigint, rows_breaking bigint, confidence double"
    breaks = f"determinant string, dependent string, {key} {df.schema[key].dataType.simpleString()}, given string, value string, expected string"
    possible = possible_rules(df, columns)
    if not possible:
        return df.sparkSession.createDataFrame([], schema), df.sparkSession.createDataFrame([], breaks)

    counts = stored(_pair_counts(df, possible), "rule_counts")
    # the smallest struct has the most rows, then the smallest value
    best = F.min(F.struct((-F.col("rows")).alias("less"), "value"))
    given = stored(
        counts.groupBy(*rule, "given")
        .agg(F.sum("rows").alias("rows"), best.alias("best"))
        .select(*rule, "given", "rows", (-F.col("best.less")).alias("kept"), F.col("best.value").alias("expected")),
        "rule_values",
    )
    # rows per dependent value, less those whose determinant value occurs once
    once = given.where("rows = 1").select(*rule, F.col("expected").alias("value"), F.lit(-1).cast("bigint").alias("rows"))
    commonest = (
        counts.select(*rule, "value", "rows")
        .unionByName(once)
        .groupBy(*rule, "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy(*rule)
        .agg(F.max("rows").alias("commonest"))
    )
    rules = stored(
        given.where("rows > 1")
        .groupBy(*rule)
        .agg(F.sum("rows").alias("rows_checked"), F.sum("kept").alias("kept"))
        .join(commonest, rule)
        .where((F.col("kept") >= CONFIDENCE * F.col("rows_checked")) & (F.col("commonest") < CONFIDENCE * F.col("rows_checked")))
        .select(*rule, "rows_checked", (F.col("rows_checked") - F.col("kept")).alias("rows_breaking"), (F.col("kept") / F.col("rows_checked")).alias("confidence")),
        "rules",
    )
    # at most one rule per pair of columns
    found = [(r.determinant, r.dependent) for r in rules.select(*rule).collect()]
    if not found:
        return rules, df.sparkSession.createDataFrame([], breaks)
    doubtful = given.where("kept < rows").select(*rule, "given", "expected")
    pairs = stored(
        counts.join(rules.select(*rule), rule)
        .join(doubtful, [*rule, "given"])
        .where("value <> expected")
        .select(*rule, F.col("given.text").alias("given"), F.col("value.text").alias("value"), F.col("expected.text").alias("expected")),
        "rule_breaks",
    )
    return rules, reduce(DataFrame.unionByName, [_rows_with(df, key, one, pairs) for one in found])
