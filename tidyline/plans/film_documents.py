"""Film documents: people with their credited titles, titles with cast and alternate titles.

Credits are very unevenly spread: one archive-footage regular can hold a tenth
of them. Adaptive execution splits such a person's rows in joins; a whole
document is still put together in one task, which ``person_document_parts`` avoids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyline.operators.documents import array_any, embed_records, embed_values, gather_in_parts
from tidyline.session import fresh_path
from tidyline.sources.documents import read_collection, write_collection
from tidyline.tables import Tables

PERSON_DOCUMENT_DDL = "nconst STRING, primaryName STRING, titles ARRAY<STRING>"
# Largest number of title ids stored in one person document part.
MAX_TITLES_PER_PART = 1000
TITLE_DOCUMENT_DDL = ("tconst STRING, primaryTitle STRING, titleType STRING, "
                      "cast ARRAY<STRUCT<nconst: STRING, primaryName: STRING, category: STRING>>, "
                      "akas ARRAY<STRUCT<region: STRING, title: STRING>>")

# Example person name used by the name lookup over title documents.
EXAMPLE_PERSON = "Solra Jitira"

BUILD_PERSON_DOCUMENTS_SQL = """
WITH t AS (SELECT nconst, list(tconst) AS titles FROM title_principals GROUP BY nconst)
SELECT n.nconst, n.primaryName, t.titles FROM name_basics n LEFT JOIN t ON t.nconst = n.nconst
"""


def person_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per person with the ids of all crediting titles (NULL if none)."""
    t = Tables(spark, data_dir)
    people = t.name_basics.select("nconst", "primaryName")
    return embed_values(people, "nconst", t.title_principals.select("nconst", "tconst"), "nconst",
                        "tconst", "titles")


PERSON_PART_DDL = "nconst STRING, part_no BIGINT, n_parts BIGINT, primaryName STRING, titles ARRAY<STRING>"


def person_document_parts(spark: SparkSession, data_dir: str, max_titles: int = MAX_TITLES_PER_PART) -> DataFrame:
    """Write person documents in parts of at most ``max_titles`` titles, for stores that cap a document's size.

    A person without credits is one part with NULL titles.
    """
    t = Tables(spark, data_dir)
    parts = gather_in_parts(t.title_principals.where(F.col("nconst").isNotNull()), "nconst", "tconst", "titles",
                            max_titles)
    documents = t.name_basics.select("nconst", "primaryName").join(parts, "nconst", "left").select(
        "nconst", F.coalesce("part_no", F.lit(1)).alias("part_no"), F.coalesce("n_parts", F.lit(1)).alias("n_parts"),
        "primaryName", "titles")
    path = fresh_path(spark, "collections", "people_in_parts")
    write_collection(documents, path)
    return read_collection(spark, path, PERSON_PART_DDL)


def build_person_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the person collection, one whole document per nconst.

    Each stored document holds the person's whole list;
    :func:`person_document_parts` stores bounded parts instead.
    """
    path = fresh_path(spark, "collections", "people")
    write_collection(person_documents(spark, data_dir), path)
    return read_collection(spark, path, PERSON_DOCUMENT_DDL)


BUILD_TITLE_DOCUMENTS_SQL = """
WITH c AS (SELECT p.tconst, list(struct_pack(nconst := p.nconst, primaryName := n.primaryName,
                                             category := p.category)) AS "cast"
           FROM title_principals p JOIN name_basics n ON p.nconst = n.nconst GROUP BY p.tconst),
a AS (SELECT titleId, list(struct_pack(region := region, title := title)) AS akas FROM title_akas GROUP BY titleId),
b AS (SELECT DISTINCT tconst, primaryTitle, titleType FROM title_basics)
SELECT b.tconst, b.primaryTitle, b.titleType, c."cast", a.akas
FROM b LEFT JOIN c ON c.tconst = b.tconst LEFT JOIN a ON a.titleId = b.tconst
"""


def title_documents(spark: SparkSession, data_dir: str, only: DataFrame | None = None) -> DataFrame:
    """One document per title with its credited people and its alternate titles (not written).

    ``only`` (one column of title ids) restricts the build to those titles;
    titles, credits and alternate titles are all narrowed before gathering.
    """
    t = Tables(spark, data_dir)
    titles = t.title_basics.select("tconst", "primaryTitle", "titleType")
    principals = t.title_principals.select("nconst", "tconst", "category")
    akas = t.title_akas.select("titleId", "region", "title")
    if only is not None:
        ids = only.select(F.col(only.columns[0]).alias("tconst")).distinct()
        titles = titles.join(ids, "tconst", "left_semi")
        principals = principals.join(ids, "tconst", "left_semi")
        akas = akas.join(ids, akas["titleId"] == ids["tconst"], "left_semi")
    titles = titles.dropDuplicates(["tconst"])
    credits = principals.join(t.name_basics.select("nconst", "primaryName"), "nconst")
    with_cast = embed_records(titles, "tconst", credits, "tconst", ["nconst", "primaryName", "category"], "cast")
    return embed_records(with_cast, "tconst", akas, "titleId", ["region", "title"], "akas")


def build_title_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the title collection, one document per tconst."""
    path = fresh_path(spark, "collections", "titles")
    write_collection(title_documents(spark, data_dir), path)
    return read_collection(spark, path, TITLE_DOCUMENT_DDL)


TITLES_WITH_PERSON_NAMED_SQL = f"""
SELECT DISTINCT b.tconst, b.primaryTitle
FROM (SELECT DISTINCT tconst, primaryTitle FROM title_basics) b
JOIN title_principals p ON p.tconst = b.tconst JOIN name_basics n ON n.nconst = p.nconst
WHERE n.primaryName = '{EXAMPLE_PERSON}'
"""


def documents_with_cast_member(documents: DataFrame, name: str) -> DataFrame:
    """Title documents with at least one cast element named ``name``, each once."""
    return documents.where(array_any("cast", lambda e: e["primaryName"] == name)).select("tconst", "primaryTitle")


def titles_with_person_named(spark: SparkSession, data_dir: str, name: str = EXAMPLE_PERSON) -> DataFrame:
    """Titles whose document embeds a credited person named ``name``.

    Only titles with a credit for someone of that name can match, so the
    documents are built for those titles alone, then tested as documents.
    """
    t = Tables(spark, data_dir)
    named = t.name_basics.where(F.col("primaryName") == name).select("nconst")
    candidates = t.title_principals.select("nconst", "tconst").join(named, "nconst", "left_semi").select("tconst")
    return documents_with_cast_member(title_documents(spark, data_dir, only=candidates), name)
