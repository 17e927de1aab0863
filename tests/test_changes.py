"""Bulk row changes: new states, NULL predicates, idempotent upserts, validated change sets."""

import pytest
from pyspark.sql import functions as F

from tidyline.operators import changes


def test_update_reads_the_old_row_and_null_stays_null(spark):
    df = spark.createDataFrame([("a", 10.0, 7), ("b", 0.0, 7), ("c", None, 7)], "id STRING, price DOUBLE, n BIGINT")
    out = changes.update_where(df, F.col("price") >= 0, {"price": F.col("price") / 2, "n": F.col("price")})
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        [("a", 5.0, 10), ("b", 0.0, 0), ("c", None, 7)], key=repr)


def test_delete_with_null_predicate_keeps_the_row(spark):
    df = spark.createDataFrame([("a", 1), ("b", None)], "id STRING, v INT")
    assert [r.id for r in changes.delete_where(df, F.col("v") == 1).collect()] == ["b"]


def test_replace_drops_unlisted_fields_and_ignores_unknown_ids(spark):
    df = spark.createDataFrame([(1, "x", "b1"), (2, "y", "b2")], "_id BIGINT, name STRING, brand STRING")
    new = spark.createDataFrame([(2, "retired"), (9, "ghost")], "_id BIGINT, name STRING")
    out = sorted(map(tuple, changes.replace_by_key(df, new, "_id").collect()))
    assert out == [(1, "x", "b1"), (2, "retired", None)]


def test_upsert_twice_changes_nothing_and_latest_change_wins(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "_id BIGINT, name STRING")
    batch = spark.createDataFrame([(2, "old", 1), (2, "new", 2), (3, "z", 1)], "_id BIGINT, name STRING, seq INT")
    once = changes.upsert_by_key(df, batch, "_id", "seq")
    twice = changes.upsert_by_key(once, batch, "_id", "seq")
    assert sorted(map(tuple, once.collect())) == [(1, "x"), (2, "new"), (3, "z")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def _app_tables(spark):
    apps = spark.createDataFrame([("a1", 4.0), ("a2", 3.0)], "id STRING, rating DOUBLE")
    reviews = spark.createDataFrame([("a1", "u"), ("a1", "u"), ("a2", "v")], "app_id STRING, author STRING")
    return apps, reviews


def test_insert_validation_accepts_children_listed_before_parents(spark):
    apps, reviews = _app_tables(spark)
    new_reviews = spark.createDataFrame([("a3", "w")], "app_id STRING, author STRING")
    new_apps = spark.createDataFrame([("a3",)], "id STRING")
    changes.validate_insert({"apps": apps, "app_reviews": reviews}, {"app_reviews": new_reviews, "apps": new_apps},
                            {"apps": "id"}, [changes.Reference("app_reviews", "app_id", "apps", "id")])
    assert changes.insert_rows(apps, new_apps).where(F.col("id") == "a3").first().rating is None


@pytest.mark.parametrize("new_app, review_app", [("a1", "a1"), ("a3", "a9"), ("a3", None)])
def test_insert_validation_rejects_duplicate_ids_and_orphans(spark, new_app, review_app):
    apps, reviews = _app_tables(spark)
    new_apps = spark.createDataFrame([(new_app,)], "id STRING")
    new_reviews = spark.createDataFrame([(review_app, "w")], "app_id STRING, author STRING")
    with pytest.raises(changes.ChangeRejected):
        changes.validate_insert({"apps": apps, "app_reviews": reviews}, {"apps": new_apps, "app_reviews": new_reviews},
                                {"apps": "id"}, [changes.Reference("app_reviews", "app_id", "apps", "id")])


def test_cascade_leaves_no_orphans(spark):
    apps, reviews = _app_tables(spark)
    keys = spark.createDataFrame([("a1",)], "id STRING")
    out = changes.delete_cascade({"apps": apps, "app_reviews": reviews}, "apps", "id", keys,
                                 [changes.Reference("app_reviews", "app_id", "apps", "id")])
    assert [r.id for r in out["apps"].collect()] == ["a2"]
    assert [r.app_id for r in out["app_reviews"].collect()] == ["a2"]
