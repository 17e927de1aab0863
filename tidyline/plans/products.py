"""Product-document queries and changes over a product collection.

A product document has ``_id``, ``name``, ``brand``, ``kind``, ``tags``
(array of words) and ``modified_t`` (epoch seconds); any field but ``_id``
may be missing, which reads as NULL. Each function takes the collection as
a DataFrame, so it runs the same on a stored collection or a derived one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyline.operators import changes
from tidyline.operators.documents import array_has, in_mixed, not_equal_null_safe
from tidyline.operators.relational import top_k
from tidyline.sources.sinks import write_and_publish

PRODUCT_DDL = "_id BIGINT, name STRING, brand STRING, kind STRING, tags ARRAY<STRING>, modified_t BIGINT"


def find_by_brand(docs: DataFrame, brand: str) -> DataFrame:
    """``find({brand: v}, {name: 1})``: id and name of one brand's products."""
    return docs.where(F.col("brand") == brand).select("_id", "name")


def brands_with_tag(docs: DataFrame, brands: list[str], tag: str) -> DataFrame:
    """An OR of brand equalities, ANDed with an array-element equality on ``tags``."""
    either = F.lit(False)
    for b in brands:
        either = either | (F.col("brand") == b)
    return docs.where(F.coalesce(either, F.lit(False)) & array_has("tags", tag)).select("_id", "brand")


def name_matches(docs: DataFrame, pattern: str, k: int = 10) -> DataFrame:
    """Products whose name is present, non-empty and matches ``pattern`` anywhere; oldest ``k``."""
    hits = docs.where(F.col("name").isNotNull() & (F.col("name") != "") & F.col("name").rlike(pattern))
    return top_k(hits.select("_id", "name", "modified_t"), [F.col("modified_t").asc(), F.col("_id").asc()], k)


def kind_in_mixed(docs: DataFrame, literals: list[str], patterns: list[str]) -> DataFrame:
    """Products whose kind equals one of ``literals`` or matches one of ``patterns``."""
    return docs.where(in_mixed("kind", literals, patterns)).select("_id", "kind")


def named_counts(docs: DataFrame, since_epoch: int) -> DataFrame:
    """Total documents, documents with a non-null non-empty name, and those modified since ``since_epoch``."""
    named = not_equal_null_safe("name", None) & not_equal_null_safe("name", "")
    return docs.agg(F.count(F.lit(1)).alias("total"),
                    F.count_if(named).alias("named"),
                    F.count_if(F.coalesce(F.col("modified_t") >= since_epoch, F.lit(False))).alias("recent"))


def replace_document(docs: DataFrame, doc_id: int, replacement: dict) -> DataFrame:
    """Wholly replace the document with ``_id = doc_id``; unlisted fields vanish, unknown ids change nothing."""
    spark = docs.sparkSession
    row = {"_id": doc_id, **replacement}
    fields = [f for f in docs.schema.fields if f.name in row]
    change = spark.createDataFrame([tuple(row[f.name] for f in fields)],
                                   ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields))
    return changes.replace_by_key(docs, change, "_id")


def upsert_documents(docs: DataFrame, batch: DataFrame, order: str | None = None) -> DataFrame:
    """Insert or wholly replace documents by ``_id``; within the batch the greatest ``order`` wins."""
    return changes.upsert_by_key(docs, batch, "_id", order)


def remove_where(docs: DataFrame, predicate) -> DataFrame:
    """Documents left after removing those where ``predicate`` holds (a NULL test keeps them)."""
    return changes.delete_where(docs, predicate)


def remove_and_count(docs: DataFrame, predicate) -> tuple[DataFrame, int]:
    """Documents left after removing those matching ``predicate``, and how many were removed.

    The count is also published, as the one-row table ``changes.products_removed``.
    """
    report = docs.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias("removed"))
    removed = write_and_publish(report, "changes", "products_removed").first()["removed"]
    return remove_where(docs, predicate), removed


def removed_count(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: documents before minus documents after."""
    remaining = after.select(F.count(F.lit(1))).scalar()
    return before.agg((F.count(F.lit(1)) - remaining).alias("removed"))
