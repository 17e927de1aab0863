"""Staging loads: raw episode lines and app-store files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyline.frames import union_all
from tidyline.operators.quality import fk_violations, key_multiplicity
from tidyline.operators.relational import exact
from tidyline.session import fresh_path
from tidyline.sources.sinks import publish, write_and_publish
from tidyline.sources.delimited import (ACCEPTED, REJECTED, Field, append_by_position, create_typed_table,
                                        load_with_budget, parse_delimited, read_csv, read_csv_inferred)
from tidyline.tables import Tables

EPISODE_HEADER = "tconst\tparentTconst\tseasonNumber\tepisodeNumber"
EPISODE_FIELDS = [Field("tconst"), Field("parentTconst"), Field("seasonNumber", "int"),
                  Field("episodeNumber", "int")]
BAD_RECORD_BUDGET = 10_000


def parse_episode_lines(lines: DataFrame) -> DataFrame:
    """Episode lines split into typed fields with a reject reason per line."""
    return parse_delimited(lines, "line", EPISODE_FIELDS, keep=["line_no"], header=EPISODE_HEADER)


def load_episode_lines(spark: SparkSession, data_dir: str, budget: int = BAD_RECORD_BUDGET) -> DataFrame:
    """Parse the raw tab-separated episode file into the typed episode staging table.

    Rejected lines go to a reject table with their reason; with more than
    ``budget`` rejects the load fails and writes nothing.
    """
    parsed = parse_episode_lines(Tables(spark, data_dir).episode_lines)
    path = fresh_path(spark, "staging", "title_episode")
    accepted, rejected = load_with_budget(parsed, path, budget, ["line_no"], EPISODE_FIELDS)
    publish(spark, "staging", "title_episode_rejects", path, rejected.columns, ("status", REJECTED))
    return publish(spark, "staging", "title_episode", path, accepted.columns, ("status", ACCEPTED))


APPS_DDL = ("id STRING, url STRING, title STRING, developer STRING, developer_link STRING, icon STRING, "
            "rating DOUBLE, reviews_count BIGINT")
REVIEWS_DDL = "app_id STRING, author STRING, rating INT, posted_at DATE"


def load_app_store_csv(spark: SparkSession, apps_csv: str, reviews_csv: str, apps_table: str,
                       reviews_table: str) -> DataFrame:
    """Load the app-store CSV files into typed tables, by position, appending.

    Both tables are created empty under their declared schemas if missing,
    then the files are appended. Returns the loaded reviews table.
    """
    create_typed_table(spark, apps_table, APPS_DDL)
    create_typed_table(spark, reviews_table, REVIEWS_DDL)
    append_by_position(read_csv(spark, apps_csv, APPS_DDL), apps_table, APPS_DDL)
    return append_by_position(read_csv(spark, reviews_csv, REVIEWS_DDL), reviews_table, REVIEWS_DDL)


LOAD_EPISODE_LINES_SQL = r"""
WITH l AS (SELECT line_no, regexp_replace(line, '\r$', '') AS line FROM episode_lines),
f AS (SELECT line_no, string_split(line, chr(9)) AS p FROM l
      WHERE line <> '' AND line <> concat_ws(chr(9), 'tconst', 'parentTconst', 'seasonNumber', 'episodeNumber')),
g AS (SELECT line_no, len(p) AS n, p[1] AS a, p[2] AS b, p[3] AS c, p[4] AS d FROM f)
SELECT line_no,
       CASE WHEN a <> '\N' THEN a END AS tconst,
       CASE WHEN b <> '\N' THEN b END AS parentTconst,
       CASE WHEN regexp_full_match(c, '-?[0-9]+') THEN TRY_CAST(c AS INTEGER) END AS seasonNumber,
       CASE WHEN regexp_full_match(d, '-?[0-9]+') THEN TRY_CAST(d AS INTEGER) END AS episodeNumber
FROM g
WHERE n <= 4
  AND (c IS NULL OR c = '\N' OR c = '' OR (regexp_full_match(c, '-?[0-9]+') AND TRY_CAST(c AS INTEGER) IS NOT NULL))
  AND (d IS NULL OR d = '\N' OR d = '' OR (regexp_full_match(d, '-?[0-9]+') AND TRY_CAST(d AS INTEGER) IS NOT NULL))
"""


EPISODES_PER_SERIES_SQL = ("SELECT parentTconst AS primary_key, count(*)::BIGINT AS n_rows "
                           f"FROM ({LOAD_EPISODE_LINES_SQL}) GROUP BY parentTconst")


def episodes_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the loaded episode table: episode rows per parent series (NULL parent included)."""
    return key_multiplicity(load_episode_lines(spark, data_dir), "parentTconst")


EPISODE_PARENT_ORPHANS_SQL = (f"SELECT e.* FROM ({LOAD_EPISODE_LINES_SQL}) e "
                              "WHERE e.parentTconst IS NOT NULL "
                              "AND NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = e.parentTconst)")


def episode_parent_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded episodes whose parent series id names no staged title (the load's foreign-key check)."""
    episodes = load_episode_lines(spark, data_dir)
    return fk_violations(episodes, "parentTconst", Tables(spark, data_dir).title_basics, "tconst")


SEASON_RATINGS_SQL = f"""
WITH e AS (SELECT DISTINCT parentTconst, seasonNumber, tconst FROM ({LOAD_EPISODE_LINES_SQL})
           WHERE tconst IS NOT NULL AND parentTconst IS NOT NULL),
s AS (SELECT e.parentTconst, e.seasonNumber, count(*)::BIGINT AS n_episodes, count(r.tconst)::BIGINT AS n_rated,
             avg(r.averageRating) AS mean_rating
      FROM e LEFT JOIN title_ratings r ON r.tconst = e.tconst GROUP BY ALL)
SELECT s.parentTconst, s.seasonNumber, b.primaryTitle AS series_title, s.n_episodes, s.n_rated, s.mean_rating
FROM s LEFT JOIN (SELECT tconst, any_value(primaryTitle) AS primaryTitle FROM title_basics GROUP BY tconst) b
ON b.tconst = s.parentTconst
"""


def season_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes, rated episodes and their mean rating for every season of every series.

    Reads the accepted episode lines, however many are rejected. An episode
    listed twice in a season counts once; episodes without a season form a
    group of their own. Seasons are added up before the series title is joined.
    """
    t = Tables(spark, data_dir)
    episodes = parse_episode_lines(t.episode_lines).where(
        F.col("reject_reason").isNull() & F.col("tconst").isNotNull() & F.col("parentTconst").isNotNull()
    ).select("parentTconst", "seasonNumber", "tconst").distinct()
    ratings = t.title_ratings.select("tconst", exact("averageRating").alias("rating"), F.lit(1).alias("rated"))
    seasons = episodes.join(ratings, "tconst", "left").groupBy("parentTconst", "seasonNumber").agg(
        F.count(F.lit(1)).alias("n_episodes"), F.count("rated").alias("n_rated"),
        F.avg("rating").cast("double").alias("mean_rating"))
    series = t.title_basics.select(F.col("tconst").alias("parentTconst"), F.col("primaryTitle").alias("series_title"))
    return seasons.join(series.dropDuplicates(["parentTconst"]), "parentTconst", "left").select(
        "parentTconst", "seasonNumber", "series_title", "n_episodes", "n_rated", "mean_rating")


def load_inferred_csv(spark: SparkSession, files: dict[str, str], layer: str = "staging") -> DataFrame:
    """Load CSV files (table name to path) under inferred types and report the columns found.

    Each table is published as ``layer.<name>``. The report has one row per
    column: its table, position from 1, name, type and number of values.
    """
    reports = []
    for table, path in files.items():
        loaded = write_and_publish(read_csv_inferred(spark, path), layer, table)
        columns = [F.struct(F.lit(i).alias("position"), F.lit(name).alias("column_name"),
                            F.lit(loaded.schema[name].dataType.simpleString().upper()).alias("data_type"),
                            F.count(name).alias("n_values")) for i, name in enumerate(loaded.columns, 1)]
        reports.append(loaded.agg(F.array(*columns).alias("columns")).select(
            F.lit(table).alias("table_name"), F.inline("columns")))
    return union_all(reports)
