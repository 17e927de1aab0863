"""The insights namespace: six analytic views, evaluated on read.

Views are stored as SQL text over the staged tables' locations, so reading a
view re-plans it against whatever the tables hold at that moment. The SQL is
Spark SQL; the same queries are available as DataFrame jobs in
:mod:`tidyline.plans.catalogue` and :mod:`tidyline.plans.regional`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyline.frames import union_all
from tidyline.sources.sinks import ensure_namespace
from tidyline.tables import table_path

# Titles with a rating, once for each alternate title; ratings of unknown titles too.
_RATED = """
SELECT t.tconst, t.primaryTitle, r.averageRating, r.numVotes, t.region
FROM parquet.`{title_ratings}` r
LEFT JOIN (SELECT b.tconst, b.primaryTitle, a.region FROM parquet.`{title_basics}` b
           LEFT JOIN parquet.`{title_akas}` a ON b.tconst = a.titleId) t ON r.tconst = t.tconst
"""

# View name and its Spark SQL, with {table} placeholders for staged table locations.
INSIGHT_VIEWS = {
    "higher_than_avg_rating": f"""
WITH rated AS ({_RATED})
SELECT tconst, primaryTitle, averageRating FROM rated
WHERE CAST(averageRating AS DECIMAL(28, 14)) > (SELECT avg(CAST(averageRating AS DECIMAL(28, 14))) FROM rated)""",
    "region_votes": f"""
WITH rated AS ({_RATED})
SELECT region, CAST(sum(numVotes) AS BIGINT) AS total_votes FROM rated
GROUP BY region HAVING sum(numVotes) > 1000000""",
    "regional_primary_prof": """
SELECT DISTINCT a.Name, p.primaryProfession
FROM parquet.`{bolly_actors}` a
JOIN parquet.`{name_basics}` b ON a.Name = b.primaryName
LATERAL VIEW OUTER explode(split(b.primaryProfession, ',', -1)) p AS primaryProfession
WHERE p.primaryProfession IS NOT NULL AND p.primaryProfession <> ''""",
    "catalogue_genres": """
SELECT genres, count(*) AS genre_count
FROM (SELECT explode_outer(split(lower(genres), ',', -1)) AS genres FROM parquet.`{title_basics}`)
WHERE genres IS NOT NULL GROUP BY genres ORDER BY genre_count DESC, genres LIMIT 10""",
    "regional_genres": """
SELECT Genre, count(*) AS genre_count
FROM (SELECT explode_outer(split(lower(Genre), ',', -1)) AS Genre FROM parquet.`{bolly_movies}`)
WHERE Genre IS NOT NULL AND Genre <> 'unknown' GROUP BY Genre ORDER BY genre_count DESC, Genre LIMIT 10""",
    "height_and_popularity": """
SELECT n.primaryName, count(k.knownForTitles) AS number_movies, b.Height_in_cm_
FROM parquet.`{name_basics}` n
JOIN parquet.`{bolly_actors}` b ON n.primaryName = b.Name
LATERAL VIEW OUTER explode(split(n.knownForTitles, ',', -1)) k AS knownForTitles
GROUP BY n.primaryName, b.Height_in_cm_""",
}

INSIGHT_TABLES = ("title_basics", "title_akas", "title_ratings", "name_basics", "bolly_movies", "bolly_actors")


def publish_views(spark: SparkSession, data_dir: str, namespace: str = "insights") -> list[str]:
    """Create the namespace if missing and create or replace the six views; returns their names."""
    ensure_namespace(spark, namespace)
    paths = {name: table_path(data_dir, name) for name in INSIGHT_TABLES}
    names = []
    for view, sql in INSIGHT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{view} AS {sql.format(**paths)}")
        names.append(f"{namespace}.{view}")
    return names


def publish_insight_views(spark: SparkSession, data_dir: str, namespace: str = "insights") -> DataFrame:
    """Publish the six views and report each view's current row count."""
    parts = []
    for full_name in publish_views(spark, data_dir, namespace):
        view = full_name.split(".", 1)[1]
        parts.append(spark.table(full_name).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(view).alias("view_name"), "row_count"))
    return union_all(parts)


def _view_counts_sql() -> str:
    from tidyline.plans import catalogue, regional
    queries = {
        "higher_than_avg_rating": catalogue.TITLES_ABOVE_AVERAGE_SQL,
        "region_votes": catalogue.REGION_VOTES_SQL,
        "regional_primary_prof": regional.REGIONAL_ACTOR_PROFESSIONS_SQL,
        "catalogue_genres": catalogue.TOP_GENRES_CATALOGUE_SQL,
        "regional_genres": regional.TOP_GENRES_REGIONAL_SQL,
        "height_and_popularity": regional.HEIGHT_AND_POPULARITY_SQL,
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS view_name, (SELECT count(*) FROM ({sql}))::BIGINT AS row_count"
        for name, sql in queries.items())


PUBLISH_INSIGHT_VIEWS_SQL = _view_counts_sql()
