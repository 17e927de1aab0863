"""Whole-staging audits: row counts and duplicate rows of every loaded table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyline.frames import union_all
from tidyline.tables import read_table
from tidyline.operators import quality
from tidyline.tables import LOADED_TABLES, Tables


def _loaded(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, data_dir)
    return {name: t[name] for name in LOADED_TABLES}


TABLE_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count FROM {name}" for name in LOADED_TABLES)


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every loaded table, in one result."""
    return quality.table_census(_loaded(spark, data_dir))


DUPLICATE_ROW_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))::BIGINT AS distinct_rows, "
    f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})))::BIGINT AS surplus_rows FROM {name}"
    for name in LOADED_TABLES)


def duplicate_row_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and surplus copies of every loaded table."""
    return quality.duplicate_census(_loaded(spark, data_dir))


# Child table, its key column, parent table and key, and whether the column holds a list of keys.
PARENT_LINKS = (
    ("title_principals", "tconst", "title_basics", "tconst", False),
    ("title_akas", "titleId", "title_basics", "tconst", False),
    ("title_crew", "tconst", "title_basics", "tconst", False),
    ("title_ratings", "tconst", "title_basics", "tconst", False),
    ("name_basics", "knownForTitles", "title_basics", "tconst", True),
    ("title_principals", "nconst", "name_basics", "nconst", False),
    ("title_crew", "directors", "name_basics", "nconst", True),
    ("title_crew", "writers", "name_basics", "nconst", True),
    ("app_reviews", "app_id", "apps", "id", False),
    ("app_categories", "app_id", "apps", "id", False),
    ("key_benefits", "app_id", "apps", "id", False),
    ("pricing_plans", "app_id", "apps", "id", False),
    ("app_categories", "category_id", "categories", "id", False),
)

MISSING_PARENT_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, k AS missing_key, count(*)::BIGINT AS n_rows
FROM (SELECT {f"unnest(string_split({column}, ','))" if listed else f"{column}::VARCHAR"} AS k FROM {child})
WHERE k <> '' AND k NOT IN (SELECT {key}::VARCHAR FROM {parent} WHERE {key} IS NOT NULL) GROUP BY k
""" for child, column, parent, key, listed in PARENT_LINKS)


def missing_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that child tables use and their parent tables lack, with the rows or list pieces that hold them.

    Keys are counted before they meet the parents, so each is compared once.
    """
    parts = []
    for child, column, parent, key, listed in PARENT_LINKS:
        value = F.explode(F.split(column, ",", -1)) if listed else F.col(column).cast("string")
        keys = read_table(spark, data_dir, child).select(value.alias("missing_key")).where(F.col("missing_key") != "")
        counts = keys.groupBy("missing_key").agg(F.count(F.lit(1)).alias("n_rows"))
        parents = read_table(spark, data_dir, parent).select(F.col(key).cast("string").alias("missing_key"))
        parts.append(counts.join(parents, "missing_key", "left_anti").select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), "missing_key", "n_rows"))
    return union_all(parts)
