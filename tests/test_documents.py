"""Nesting, documents in parts, keyed documents and document predicates."""

import datetime

from pyspark.sql import functions as F

from tidyline.operators.documents import (array_any, embed_records, embed_values, gather, gather_in_parts,
                                          in_mixed, keyed_documents, not_equal_null_safe)


def test_childless_parent_gets_null_not_empty_array(spark):
    parents = spark.createDataFrame([("p1",), ("p2",)], "id STRING")
    children = spark.createDataFrame([("p1", "a", 1), ("p1", "a", 1), ("zz", "b", 2)], "pid STRING, f STRING, g INT")
    out = {r.id: r.kids for r in embed_records(parents, "id", children, "pid", ["f", "g"], "kids").collect()}
    assert out["p2"] is None
    assert sorted((k.f, k.g) for k in out["p1"]) == [("a", 1), ("a", 1)]


def test_embed_then_explode_restores_children(spark):
    parents = spark.range(50).select(F.col("id").cast("string").alias("id"))
    children = spark.range(400).select((F.col("id") % 40).cast("string").alias("pid"),
                                       (F.col("id") * 3).alias("v"))
    nested = embed_values(parents, "id", children, "pid", "v", "vs")
    back = nested.select("id", F.explode("vs").alias("v"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, children.collect()))


def test_gathering_keeps_copies_and_nulls(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", None)], "k STRING, v INT")
    assert sorted(gather(df, ["k"], F.col("v"), "vs").first().vs, key=repr) == [1, 1, None]


def test_keyed_documents_collapse_ids_and_latest_wins(spark):
    # Made-up review rows for the test.
    rows = [("app", "a b", 3, datetime.date(2020, 1, 1)), ("app", "ab", 5, datetime.date(2021, 1, 1)),
            ("app", None, 1, datetime.date(2022, 1, 1))]
    df = spark.createDataFrame(rows, "app_id STRING, author STRING, rating INT, posted_at DATE")
    key = F.translate(F.concat("app_id", F.lit("_"), "author"), " ", "")
    docs = keyed_documents(df, key, "posted_at").collect()
    assert [(d.doc_id, d.author, d.rating) for d in docs] == [("app_ab", "ab", 5)]


def test_array_any_matches_each_document_once(spark):
    df = spark.createDataFrame([("t1", [("x",), ("x",)]), ("t2", None), ("t3", [("y",)])],
                               "id STRING, cast ARRAY<STRUCT<name: STRING>>")
    assert [r.id for r in df.where(array_any("cast", lambda e: e["name"] == "x")).collect()] == ["t1"]


def test_not_equal_is_null_safe_and_in_mixed(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "x"), (4, "PROMO"), (5, "LARGE")], "i INT, f STRING")
    ne_null = {r.i for r in df.where(not_equal_null_safe("f", None)).collect()}
    ne_empty = {r.i for r in df.where(not_equal_null_safe("f", "")).collect()}
    assert ne_null == {2, 3, 4, 5} and ne_empty == {1, 3, 4, 5}
    assert {r.i for r in df.where(in_mixed("f", ["LARGE"], ["^PRO"])).collect()} == {4, 5}


def test_collections_omit_unset_fields_and_read_them_back_as_null(spark):
    import glob
    import json

    from tidyline.session import fresh_path
    from tidyline.sources.documents import read_collection, write_collection

    parents = spark.createDataFrame([("p1", "x"), ("p2", None)], "id STRING, title STRING")
    children = spark.createDataFrame([("p1", "a", 1)], "pid STRING, f STRING, g INT")
    docs = embed_records(parents, "id", children, "pid", ["f", "g"], "kids")
    path = fresh_path(spark, "test", "collection")
    write_collection(docs, path)
    stored = {d["id"]: d for f in glob.glob(path.replace("file:", "") + "/*.json") for d in map(json.loads, open(f))}
    assert stored["p2"] == {"id": "p2"}
    assert stored["p1"]["kids"] == [{"f": "a", "g": 1}]
    back = read_collection(spark, path, "id STRING, title STRING, kids ARRAY<STRUCT<f: STRING, g: INT>>")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, docs.collect()), key=repr)


def test_parts_are_as_few_as_their_size_allows_and_hold_everything(spark):
    rows = [("hot", str(i)) for i in range(500)] + [("hot", "7")] * 100 + [("cold", "1"), ("cold", None)]
    df = spark.createDataFrame(rows, "k STRING, v STRING").repartition(6)
    parts = gather_in_parts(df, "k", "v", "vs", most=250).collect()
    assert sorted((p.k, p.part_no, p.n_parts, len(p.vs)) for p in parts) == [
        ("cold", 1, 1, 2), ("hot", 1, 3, 250), ("hot", 2, 3, 250), ("hot", 3, 3, 100)]
    assert sorted((p.k, v) for p in parts for v in p.vs if v) == sorted((k, v) for k, v in rows if v)


def test_documents_whose_order_is_null_keep_their_fields(spark):
    df = spark.createDataFrame([("x", 1, None)], "k STRING, v INT, o INT")
    assert keyed_documents(df, F.col("k"), "o").first().v == 1
