"""Column rules on rows made up for the test."""

from tallyspark.operators.dependencies import _pair_counts, column_rules

SCHEMA = "id bigint, product bigint, category string, price double, shop string"


def test_finds_the_rule_and_the_rows_that_break_it(spark):
    rows = [(i, i % 20, f"c{i % 20 % 4}", float(i), None if i % 3 else "s") for i in range(400)]
    rows[7] = (7, 7, "odd", 7.0, None)
    rules, broken = column_rules(spark.createDataFrame(rows, SCHEMA), ["product", "category", "price", "shop"], "id")
    assert [tuple(r) for r in rules.collect()] == [("product", "category", 400, 1, 399 / 400)]
    assert [tuple(r) for r in broken.collect()] == [("product", "category", 7, "7", "odd", "c3")]


def test_ties_expect_the_smallest_number_and_empty_tables_have_no_rules(spark):
    rows = [(i, i // 2, "x", None, None) for i in range(100)]
    tied = [(i, p, c, float(p if i != 40 else 9), s) for i, p, c, _, s in rows]
    rules, broken = column_rules(spark.createDataFrame(tied, SCHEMA), ["product", "price"], "id")
    assert {(r.determinant, r.rows_breaking) for r in rules.collect()} == {("product", 1), ("price", 1)}
    got = {(r.determinant, r.id, r.value, r.expected) for r in broken.collect()}
    assert got == {("product", 41, "20.0", "9.0"), ("price", 40, "20", "9")}
    rules, broken = column_rules(spark.createDataFrame([], SCHEMA), ["product", "category"], "id")
    assert rules.count() == broken.count() == 0


def test_columns_with_few_values_are_counted_without_an_entry_for_each_row(spark):
    rows = [(i, i % 3, f"c{i % 5}", None, None) for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    plan = _pair_counts(df, [("product", "category"), ("category", "product")])
    assert {(r.determinant, r.rows) for r in plan.collect()} == {("product", 200), ("category", 200)}
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("Generate") < text.index("Aggregate")
