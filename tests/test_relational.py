"""NULL rules of NOT IN, scalar-subquery filters and top-k ties."""

from pyspark.sql import functions as F

from tidyline.operators.relational import above_mean, not_in, rows_at_max, top_k_frequent


def names(df, col="v"):
    return sorted((r[col] for r in df.collect()), key=lambda x: (x is None, x))


def test_not_in_excludes_members_and_drops_null_keys(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "v STRING")
    right = spark.createDataFrame([("a",)], "w STRING")
    assert names(not_in(left, "v", right, "w")) == ["b"]


def test_not_in_with_a_null_in_the_subquery_is_empty(spark):
    left = spark.createDataFrame([("a",), ("b",)], "v STRING")
    right = spark.createDataFrame([("a",), (None,)], "w STRING")
    assert not_in(left, "v", right, "w").count() == 0


def test_not_in_with_an_empty_subquery_keeps_every_row(spark):
    left = spark.createDataFrame([("a",), (None,)], "v STRING")
    right = spark.createDataFrame([], "w STRING")
    assert names(not_in(left, "v", right, "w")) == ["a", None]


def test_rows_at_max_keeps_ties_and_ignores_nulls(spark):
    df = spark.createDataFrame([("x", 190), ("y", 190), ("z", 170), ("n", None)], "v STRING, h INT")
    assert names(rows_at_max(df, "h")) == ["x", "y"]
    empty = spark.createDataFrame([("n", None)], "v STRING, h INT")
    assert rows_at_max(empty, "h").count() == 0


def test_above_mean_is_strict(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", None)], "v STRING, r DOUBLE")
    assert names(above_mean(df, "r")) == ["c"]


def test_top_k_frequent_breaks_ties_by_value(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c", None, None, None, "unknown"]], "v STRING")
    rows = top_k_frequent(df, "v", 3, exclude=("unknown",)).collect()
    assert [(r.v, r["count"]) for r in rows] == [("c", 2), ("a", 1), ("b", 1)]


def test_plans_use_no_python_and_no_cartesian_product(spark):
    left = spark.createDataFrame([("a",)], "v STRING")
    right = spark.createDataFrame([("b",)], "w STRING")
    plan = not_in(left, "v", right, "w").withColumn("x", F.lit(1))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_equal_values_are_not_above_their_mean(spark):
    from tidyline.operators.relational import above_mean
    assert above_mean(spark.createDataFrame([(1.1,)] * 6, "v DOUBLE"), "v").isEmpty()
