"""Film-catalogue jobs: refined layers, analytic queries and key audits.

Inputs are the staged catalogue tables (titles, alternate titles, credits,
crews, ratings, people). Every function takes a session and the folder holding
the staged tables and returns a lazy DataFrame; jobs that publish a table
write it below the session workspace first and return a scan of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyline.functions.casting import parse_whole_number
from tidyline.functions.fingerprint import with_fingerprint
from tidyline.operators import quality
from tidyline.operators.graph import separation
from tidyline.operators.normalize import split_explode
from tidyline.operators.relational import above_mean, exact, not_in, top_k, top_k_frequent
from tidyline.plans import links
from tidyline.plans.sql_links import (REFINED_TITLES_SQL, SPLIT_DIRECTORS_SQL, SPLIT_GENRES_SQL,
                                      SPLIT_PROFESSIONS_SQL, SPLIT_WRITERS_SQL)
from tidyline.sources.sinks import write_and_publish
from tidyline.tables import Tables

# ---------------------------------------------------------------- refined layer

REFINED_TITLE_COLUMNS = ("tconst", "titleType", "primaryTitle", "isAdult", "startYear", "endYear",
                         "runtimeMin", "averageRating", "numVotes", "region", "language", "title")


def refined_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged titles full-joined with alternate titles and ratings (not written).

    A title repeats once per alternate title and per staged copy; alternate
    titles and ratings without a title keep NULL title columns. The ratings
    join compares with the staged title's id only, so an orphan alternate
    title never meets a rating.

    The two full outer joins are computed as three parts: titles left-joined
    to their alternate titles and then to their ratings (both joins keep the
    titles' partitioning by id, so the large intermediate result is never
    shuffled again), plus the alternate titles and the ratings that match no
    title (anti joins against the title ids alone, which shuffle a second time
    only the narrow alternate-title and rating rows). The rows are exactly
    those of the full joins.
    """
    t = Tables(spark, data_dir)
    b = t.title_basics.select("tconst", "titleType", "primaryTitle", "isAdult", "startYear",
                              "endYear", "runtimeMinutes")
    a = t.title_akas.select("titleId", "region", "language", "title")
    r = t.title_ratings.select(F.col("tconst").alias("r_tconst"), "averageRating", "numVotes")
    titled = (b.join(a, b["tconst"] == a["titleId"], "left")
              .join(r, F.col("tconst") == F.col("r_tconst"), "left"))
    orphan_akas = a.join(b, a["titleId"] == b["tconst"], "left_anti")
    orphan_ratings = r.join(b, r["r_tconst"] == b["tconst"], "left_anti")
    typed = {f.name: f.dataType for f in (*b.schema.fields, *a.schema.fields, *r.schema.fields)}

    def fill(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(typed[c]).alias(c) for c in typed])

    joined = fill(titled).unionByName(fill(orphan_akas)).unionByName(fill(orphan_ratings))
    return joined.select(
        "tconst", "titleType", "primaryTitle", "isAdult", "startYear", "endYear",
        parse_whole_number("runtimeMinutes", "bigint").alias("runtimeMin"),
        "averageRating", "numVotes", "region", "language", "title")


def refine_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the refined title table in the refined layer and return it."""
    return write_and_publish(refined_titles(spark, data_dir), "refined", "titles")


REFINE_NAMES_SQL = "SELECT nconst, primaryName, birthYear, deathYear FROM name_basics"


def refine_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the refined people table (id, name, life years as text) and return it."""
    people = Tables(spark, data_dir).name_basics.select("nconst", "primaryName", "birthYear", "deathYear")
    return write_and_publish(people, "refined", "names")


REFINE_PRINCIPALS_SQL = "SELECT tconst, nconst, category, job FROM title_principals"


def refine_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the refined credits table (title, person, category, job) and return it."""
    credits = Tables(spark, data_dir).title_principals.select("tconst", "nconst", "category", "job")
    return write_and_publish(credits, "refined", "principals")


# ------------------------------------------------------------- analytic queries

TOP_RATED_TITLES_SQL = """
SELECT b.tconst, b.primaryTitle, r.averageRating
FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
ORDER BY r.averageRating DESC, b.tconst, b.primaryTitle
LIMIT 10
"""


def top_rated_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-rated staged titles (copies can take several places)."""
    t = Tables(spark, data_dir)
    joined = t.title_basics.select("tconst", "primaryTitle").join(
        t.title_ratings.select("tconst", "averageRating"), "tconst")
    return top_k(joined, [F.col("averageRating").desc(), F.col("tconst").asc(),
                          F.col("primaryTitle").asc()], k)


TITLES_ABOVE_AVERAGE_SQL = f"""
WITH refined AS ({REFINED_TITLES_SQL})
SELECT tconst, primaryTitle, averageRating FROM refined
WHERE averageRating::DECIMAL(28,14) > (SELECT avg(averageRating::DECIMAL(28,14)) FROM refined)
"""


def titles_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined title rows rated above the catalogue-wide mean (repetitions count)."""
    refined = refined_titles(spark, data_dir).select("tconst", "primaryTitle", "averageRating")
    return above_mean(refined, "averageRating")


REGION_VOTES_SQL = f"""
WITH refined AS ({REFINED_TITLES_SQL})
SELECT region, sum(numVotes)::BIGINT AS total_votes FROM refined
GROUP BY region HAVING sum(numVotes) > 1000000
"""


def region_votes(spark: SparkSession, data_dir: str, threshold: int = 1_000_000) -> DataFrame:
    """Regions (NULL included) whose refined rows sum to more than ``threshold`` votes."""
    refined = refined_titles(spark, data_dir)
    return (refined.groupBy("region").agg(F.sum("numVotes").cast("bigint").alias("total_votes"))
            .where(F.col("total_votes") > threshold))


RATING_SUMMARY_SQL = f"""
WITH refined AS ({REFINED_TITLES_SQL})
SELECT avg(averageRating::DECIMAL(28,14)) AS avg_rating, max(averageRating) AS max_rating,
       count(averageRating)::BIGINT AS rated_rows
FROM refined
"""


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum average rating over the refined titles, and the rated row count.

    The mean is that of decimals: a floating-point sum would depend on the
    order rows are added in, and so on the partitioning of the data.
    """
    refined = refined_titles(spark, data_dir)
    return refined.agg(F.avg(exact("averageRating")).cast("double").alias("avg_rating"),
                       F.max("averageRating").alias("max_rating"),
                       F.count("averageRating").alias("rated_rows"))


TITLES_OF_YEAR_SQL = """
SELECT DISTINCT startYear, primaryTitle FROM title_basics WHERE startYear = 2018
"""


def titles_of_year(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Distinct (startYear, primaryTitle) of titles that started in ``year``."""
    return (Tables(spark, data_dir).title_basics.where(F.col("startYear") == year)
            .select("startYear", "primaryTitle").distinct())


NAMES_NOT_PURE_ACTORS_SQL = f"""
WITH p AS ({SPLIT_PROFESSIONS_SQL})
SELECT primaryName FROM name_basics
WHERE primaryName NOT IN (
  SELECT n.primaryName FROM name_basics n JOIN p ON n.nconst = p.nconst
  WHERE p.primaryProfession = 'actor')
"""


def names_not_pure_actors(spark: SparkSession, data_dir: str, profession: str = "actor") -> DataFrame:
    """Names of people not shared with anyone whose profession list holds ``profession`` exactly.

    SQL ``NOT IN`` semantics, computed with a shuffle anti join (see
    :func:`tidyline.operators.relational.not_in`).
    """
    people = Tables(spark, data_dir).name_basics
    professions = split_explode(people, ["primaryName"], "primaryProfession")
    holders = professions.where(F.col("primaryProfession") == profession).select("primaryName")
    return not_in(people.select("primaryName"), "primaryName", holders, "primaryName")


TOP_GENRES_CATALOGUE_SQL = f"""
WITH g AS ({SPLIT_GENRES_SQL})
SELECT genres, count(*)::BIGINT AS genre_count FROM g WHERE genres IS NOT NULL
GROUP BY genres ORDER BY genre_count DESC, genres LIMIT 10
"""


def top_genres_catalogue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most common catalogue genres by link rows ('' counts, NULL does not)."""
    genres = links.split_links(spark, data_dir, links.GENRE)
    return top_k_frequent(genres, "genres", k, count_name="genre_count")


TITLES_WITH_OPTIONAL_RATINGS_SQL = """
SELECT b.tconst, b.primaryTitle, r.averageRating, r.numVotes
FROM title_basics b LEFT JOIN title_ratings r ON b.tconst = r.tconst
"""


def titles_with_optional_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged title row with its rating, NULL when unrated."""
    t = Tables(spark, data_dir)
    return t.title_basics.select("tconst", "primaryTitle").join(t.title_ratings, "tconst", "left")


ANCIENT_DEATHS_SQL = """
SELECT primaryName, deathYear FROM name_basics WHERE deathYear < '0100'
"""


def ancient_deaths(spark: SparkSession, data_dir: str, before: str = "0100") -> DataFrame:
    """People whose death year sorts before ``before`` as text (no cast: '0079' yes, '50' no)."""
    return (Tables(spark, data_dir).name_basics.where(F.col("deathYear") < F.lit(before))
            .select("primaryName", "deathYear"))


CREDITS_PER_CATEGORY_SQL = """
SELECT category, count(*)::BIGINT AS n_rows, count(job)::BIGINT AS n_with_job
FROM title_principals GROUP BY category
"""


def credits_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits per category: all rows, and rows naming a job ('' counts)."""
    return (Tables(spark, data_dir).title_principals.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("job").alias("n_with_job")))


APPROX_RATING_QUANTILES_ACCURACY = 10_000


def approx_rating_quantiles(spark: SparkSession, data_dir: str,
                            accuracy: int = APPROX_RATING_QUANTILES_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of ratings per title type.

    Staged copies collapse to one title; unrated titles drop. ``percentile_approx``
    keeps a bounded sketch per group and merges sketches map-side, so a large
    group never has to be sorted in one task; each returned value is an actual
    rating whose rank is within ``1/accuracy`` of the target rank.
    """
    t = Tables(spark, data_dir)
    titles = t.title_basics.select("tconst", "titleType").distinct()
    rated = titles.join(t.title_ratings.select("tconst", "averageRating"), "tconst")
    return rated.groupBy("titleType").agg(
        F.count(F.lit(1)).alias("n_rated"),
        F.percentile_approx("averageRating", 0.5, accuracy).alias("median_rating"),
        F.percentile_approx("averageRating", 0.9, accuracy).alias("p90_rating"))


# ------------------------------------------------------------------- audits

FINGERPRINT_COLUMNS = ("tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear",
                       "endYear", "runtimeMinutes", "genres")


def fingerprint_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged title row with a 64-bit fingerprint of its values in column order."""
    titles = Tables(spark, data_dir).title_basics.select(*FINGERPRINT_COLUMNS)
    return with_fingerprint(titles)


TITLE_KEY_MULTIPLICITY_SQL = """
SELECT tconst AS primary_key, count(*)::BIGINT AS n_rows FROM title_basics GROUP BY tconst
"""


def title_key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per title id in the staged titles."""
    return quality.key_multiplicity(Tables(spark, data_dir).title_basics, "tconst")


GENRE_LINK_KEY_MULTIPLICITY_SQL = f"""
WITH g AS ({SPLIT_GENRES_SQL})
SELECT tconst AS primary_key, count(*)::BIGINT AS n_rows FROM g GROUP BY tconst
"""


def genre_link_key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows per title id in the genre link table."""
    return quality.key_multiplicity(links.split_links(spark, data_dir, links.GENRE), "tconst")


DUPLICATE_CREDIT_ROWS_SQL = """
SELECT tconst, ordering, nconst, category, job, characters, count(*)::BIGINT AS copies
FROM title_principals GROUP BY ALL HAVING count(*) > 1
"""


def duplicate_credit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit rows staged more than once, with their number of copies."""
    return quality.duplicate_rows(Tables(spark, data_dir).title_principals, "copies")


CREDITS_WITH_PEOPLE_SQL = """
SELECT p.tconst, p.ordering, p.nconst, p.category, n.primaryName
FROM title_principals p JOIN name_basics n ON p.nconst = n.nconst
"""


def credits_with_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credit with its person's name (inner join: orphan credits are absent).

    A few people hold a large share of all credits; adaptive execution splits
    their partitions.
    """
    t = Tables(spark, data_dir)
    credits = t.title_principals.select("tconst", "ordering", "nconst", "category")
    people = t.name_basics.select("nconst", "primaryName")
    return credits.join(people, "nconst").select(
        "tconst", "ordering", "nconst", "category", "primaryName")


ORPHAN_CREW_LINKS_SQL = f"""
WITH d AS ({SPLIT_DIRECTORS_SQL}), w AS ({SPLIT_WRITERS_SQL}),
l AS (SELECT tconst, 'director' AS role, directors AS person_id FROM d
      UNION ALL SELECT tconst, 'writer' AS role, writers AS person_id FROM w)
SELECT tconst, role, person_id FROM l
WHERE person_id IS NOT NULL AND person_id <> ''
  AND NOT EXISTS (SELECT 1 FROM name_basics n WHERE n.nconst = l.person_id)
"""


def orphan_crew_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director and writer links naming a person id with no person row."""
    directors = links.split_links(spark, data_dir, links.DIRECTORS).select(
        "tconst", F.lit("director").alias("role"), F.col("directors").alias("person_id"))
    writers = links.split_links(spark, data_dir, links.WRITERS).select(
        "tconst", F.lit("writer").alias("role"), F.col("writers").alias("person_id"))
    people = Tables(spark, data_dir).name_basics.select("nconst")
    return quality.fk_violations(directors.unionByName(writers), "person_id", people, "nconst",
                                 ignore_empty=True)


ORPHAN_RATINGS_SQL = """
SELECT r.* FROM title_ratings r
WHERE NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = r.tconst)
"""


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings whose title id has no staged title."""
    t = Tables(spark, data_dir)
    return quality.fk_violations(t.title_ratings, "tconst", t.title_basics, "tconst")


ALTERNATE_TITLE_KEY_VIOLATIONS_SQL = """
SELECT titleId, ordering, count(*)::BIGINT AS n_rows FROM title_akas
WHERE titleId IS NOT NULL AND ordering IS NOT NULL GROUP BY titleId, ordering HAVING count(*) > 1
"""


def alternate_title_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(titleId, ordering) keys of alternate titles held by more than one row."""
    return quality.unique_violations(Tables(spark, data_dir).title_akas, ["titleId", "ordering"])


GENRE_LINK_DUPLICATES_SQL = f"""
WITH g AS ({SPLIT_GENRES_SQL})
SELECT tconst, genres, count(*)::BIGINT AS copies FROM g GROUP BY tconst, genres HAVING count(*) > 1
"""


def genre_link_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre link rows present more than once (staged title copies, repeated genres), with counts."""
    return quality.duplicate_rows(links.split_links(spark, data_dir, links.GENRE), "copies")


DIRECTOR_LINKS_WITH_PEOPLE_SQL = f"""
WITH d AS ({SPLIT_DIRECTORS_SQL})
SELECT d.tconst, d.directors, n.primaryName FROM d JOIN name_basics n ON n.nconst = d.directors
"""


def director_links_with_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director links shown with the director's name: the parent-key check by inner join.

    Links to unknown people drop out here; :func:`orphan_crew_links` lists them.
    """
    directors = links.split_links(spark, data_dir, links.DIRECTORS)
    people = Tables(spark, data_dir).name_basics.select(F.col("nconst").alias("directors"), "primaryName")
    return directors.join(people, "directors").select("tconst", "directors", "primaryName")


TITLES_WITH_RUNTIME_BETWEEN_SQL = f"""
WITH refined AS ({REFINED_TITLES_SQL})
SELECT DISTINCT tconst, primaryTitle, runtimeMin FROM refined WHERE runtimeMin BETWEEN 90 AND 120
"""


def titles_with_runtime_between(spark: SparkSession, data_dir: str, low: int = 90, high: int = 120) -> DataFrame:
    """Distinct refined titles whose whole-number runtime lies in the closed range [low, high]."""
    refined = refined_titles(spark, data_dir).select("tconst", "primaryTitle", "runtimeMin")
    return refined.where(F.col("runtimeMin").between(low, high)).distinct()


def degrees_of_separation(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    """How many shared titles separate every credited person from ``start`` (by default the last id)."""
    credits = Tables(spark, data_dir).title_principals.select("nconst", "tconst")
    start = start or credits.select(F.max("nconst")).first()[0]
    return separation(credits, "nconst", "tconst", start)
