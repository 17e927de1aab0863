"""Regional film list jobs: height lookups, cross-catalogue links and genre views.

The regional tables (films, actors, actresses) are small and fixed in size,
while the catalogue tables grow with the data. Joins between them are written
as semi joins or with the small side filtered first, so the planner can
broadcast the regional side after measuring it and the catalogue side is only
scanned and filtered, never shuffled for a tiny match set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyline.functions.text import remove_spaces, split_pieces
from tidyline.operators.documents import embed_records
from tidyline.operators.normalize import DecomposeSpec, decompose_table, split_explode
from tidyline.operators.relational import rows_at_max, top_k, top_k_frequent
from tidyline.plans import links
from tidyline.plans.catalogue import refined_titles
from tidyline.plans.sql_links import (REFINED_TITLES_SQL, SPLIT_BOLLY_DIRECTORS_SQL, SPLIT_BOLLY_GENRES_SQL,
                                      SPLIT_GENRES_SQL, SPLIT_PROFESSIONS_SQL)
from tidyline.sources.sinks import write_and_publish
from tidyline.tables import Tables

WAR_TITLES_BOTH_CATALOGUES_SQL = f"""
WITH t AS ({SPLIT_BOLLY_GENRES_SQL}), g AS ({SPLIT_GENRES_SQL}),
n AS (SELECT g.genres FROM title_basics b JOIN g ON b.tconst = g.tconst)
SELECT DISTINCT t.Title, t.Genre, n.genres FROM t JOIN n ON n.genres = t.Genre
WHERE t.Genre = 'war' AND n.genres = 'war'
"""


def war_titles_both_catalogues(spark: SparkSession, data_dir: str, genre: str = "war") -> DataFrame:
    """Regional films with a ``genre`` piece, paired on genre alone with catalogue titles.

    Both sides are filtered to the genre and deduplicated before the join, so
    the many-to-many pairing never materialises: the catalogue side shrinks to
    at most one row. Every genre link row comes from a staged title, so
    joining the links back to the titles cannot remove any and is skipped.
    """
    regional = (links.split_links(spark, data_dir, links.TITLE_GENRE)
                .where(F.col("Genre") == genre).select("Title", "Genre").distinct())
    catalogue = (links.split_links(spark, data_dir, links.GENRE)
                 .where(F.col("genres") == genre).select("genres").distinct())
    return regional.join(catalogue, regional["Genre"] == catalogue["genres"]).select("Title", "Genre", "genres")


TITLES_IN_BOTH_CATALOGUES_SQL = """
SELECT DISTINCT m.Title, a.titleType FROM bolly_movies m
JOIN title_basics a ON m.Title = a.primaryTitle WHERE a.titleType = 'movie'
"""


def titles_in_both_catalogues(spark: SparkSession, data_dir: str, title_type: str = "movie") -> DataFrame:
    """Regional titles equal to the primary title of a catalogue title of ``title_type``."""
    t = Tables(spark, data_dir)
    # Deduplicated first: popular names repeat across many titles, and a semi join
    # cannot split a hot key on its right side; map-side dedup collapses it.
    catalogue = t.title_basics.where(F.col("titleType") == title_type).select("primaryTitle").distinct()
    films = t.bolly_movies.select("Title")
    return (films.join(catalogue, films["Title"] == catalogue["primaryTitle"], "left_semi").distinct()
            .select("Title", F.lit(title_type).alias("titleType")))


RATINGS_OF_DIRECTOR_FILMS_SQL = f"""
WITH refined AS ({REFINED_TITLES_SQL}), d AS ({SPLIT_BOLLY_DIRECTORS_SQL})
SELECT DISTINCT primaryTitle, averageRating FROM refined
WHERE primaryTitle IN (SELECT Title FROM d WHERE Director = 'Belmi Ramar')
"""


def ratings_of_director_films(spark: SparkSession, data_dir: str, director: str = "Belmi Ramar") -> DataFrame:
    """Distinct (title, rating) of refined titles named like a film of ``director``."""
    films = (links.split_links(spark, data_dir, links.TITLE_DIRECTOR)
             .where(F.col("Director") == director).select("Title"))
    refined = refined_titles(spark, data_dir).select("primaryTitle", "averageRating")
    return refined.join(films, refined["primaryTitle"] == films["Title"], "left_semi").distinct()


TALLEST_ACTORS_SQL = """
SELECT Name, Height_in_cm_ FROM bolly_actors
WHERE Height_in_cm_ = (SELECT max(Height_in_cm_) FROM bolly_actors)
"""


def tallest_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regional actor tied for the greatest height."""
    return rows_at_max(Tables(spark, data_dir).bolly_actors.select("Name", "Height_in_cm_"), "Height_in_cm_")


ACTORS_OF_HEIGHT_SQL = "SELECT Name, Height_in_cm_ FROM bolly_actors WHERE Height_in_cm_ = 180"


def actors_of_height(spark: SparkSession, data_dir: str, height: int = 180) -> DataFrame:
    """Regional actors exactly ``height`` cm tall."""
    return Tables(spark, data_dir).bolly_actors.where(F.col("Height_in_cm_") == height) \
        .select("Name", "Height_in_cm_")


ACTRESSES_BY_INITIAL_SQL = "SELECT Name, Height_in_cm_ FROM bolly_actresses WHERE Name LIKE 'D%'"


def actresses_by_initial(spark: SparkSession, data_dir: str, prefix: str = "D") -> DataFrame:
    """Regional actresses whose name starts with ``prefix`` (case-sensitive)."""
    return Tables(spark, data_dir).bolly_actresses.where(F.col("Name").startswith(prefix)) \
        .select("Name", "Height_in_cm_")


ACTRESSES_MATCHING_ACTOR_DIRECTOR_HEIGHTS_SQL = f"""
WITH d AS ({SPLIT_BOLLY_DIRECTORS_SQL})
SELECT Name, Height_in_cm_ FROM bolly_actresses
WHERE Height_in_cm_ IN (SELECT a.Height_in_cm_ FROM bolly_actors a WHERE a.Name IN (SELECT Director FROM d))
"""


def actresses_matching_actor_director_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional actresses as tall as some regional actor who also directs a regional film."""
    t = Tables(spark, data_dir)
    directors = links.split_links(spark, data_dir, links.TITLE_DIRECTOR).select("Director")
    actors = t.bolly_actors
    heights = actors.join(directors, actors["Name"] == directors["Director"], "left_semi") \
        .select(F.col("Height_in_cm_").alias("h"))
    actresses = t.bolly_actresses.select("Name", "Height_in_cm_")
    return actresses.join(heights, actresses["Height_in_cm_"] == heights["h"], "left_semi")


REGIONAL_ACTOR_PROFESSIONS_SQL = f"""
WITH p AS ({SPLIT_PROFESSIONS_SQL})
SELECT DISTINCT a.Name, p.primaryProfession FROM bolly_actors a
JOIN name_basics b ON a.Name = b.primaryName JOIN p ON p.nconst = b.nconst
WHERE p.primaryProfession IS NOT NULL AND p.primaryProfession <> ''
"""


def regional_actor_professions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct professions of catalogue people sharing a name with a regional actor.

    People are first narrowed to the regional names (a semi join against a
    small, measured table); only those rows have their profession lists split.
    """
    t = Tables(spark, data_dir)
    names = t.bolly_actors.select(F.col("Name"))
    people = t.name_basics.select("nconst", "primaryName", "primaryProfession")
    matched = people.join(names, people["primaryName"] == names["Name"])
    professions = split_explode(matched, ["Name"], "primaryProfession")
    return (professions.where(F.col("primaryProfession").isNotNull() & (F.col("primaryProfession") != ""))
            .distinct())


TALLEST_LIVING_ACTRESSES_SQL = """
SELECT n.primaryName, n.birthYear, b.Height_in_cm_
FROM name_basics n JOIN bolly_actresses b ON n.primaryName = b.Name
WHERE n.deathYear IS NULL AND n.birthYear IS NOT NULL
ORDER BY b.Height_in_cm_ DESC NULLS LAST, n.primaryName, n.birthYear
LIMIT 25
"""


def tallest_living_actresses(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` tallest living regional actresses with a known birth year, by catalogue name."""
    t = Tables(spark, data_dir)
    people = t.name_basics.where(F.col("deathYear").isNull() & F.col("birthYear").isNotNull()) \
        .select("primaryName", "birthYear")
    actresses = t.bolly_actresses.select("Name", "Height_in_cm_")
    joined = people.join(actresses, people["primaryName"] == actresses["Name"])
    return top_k(joined, [F.col("Height_in_cm_").desc_nulls_last(), F.col("primaryName").asc(),
                          F.col("birthYear").asc()], k).select("primaryName", "birthYear", "Height_in_cm_")


TOP_GENRES_REGIONAL_SQL = f"""
WITH t AS ({SPLIT_BOLLY_GENRES_SQL})
SELECT Genre, count(*)::BIGINT AS genre_count FROM t
WHERE Genre IS NOT NULL AND Genre <> 'unknown'
GROUP BY Genre ORDER BY genre_count DESC, Genre LIMIT 10
"""


def top_genres_regional(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most common regional genres by link rows, without the 'unknown' placeholder."""
    genres = links.split_links(spark, data_dir, links.TITLE_GENRE)
    return top_k_frequent(genres, "Genre", k, count_name="genre_count", exclude=("unknown",))


HEIGHT_AND_POPULARITY_SQL = """
WITH k AS (SELECT nconst, unnest(coalesce(string_split(knownForTitles, ','), [NULL::VARCHAR])) AS knownForTitles
           FROM name_basics)
SELECT n.primaryName, count(k.knownForTitles)::BIGINT AS number_movies, b.Height_in_cm_
FROM k JOIN name_basics n ON k.nconst = n.nconst JOIN bolly_actors b ON n.primaryName = b.Name
GROUP BY n.primaryName, b.Height_in_cm_
"""


def height_and_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-for title counts of catalogue people sharing a regional actor's name, with height.

    Namesakes merge into one group and an actor listed twice doubles the
    count. People are matched to the (small) actor list before their
    known-for lists are split, which gives the same link rows for them.
    """
    t = Tables(spark, data_dir)
    actors = t.bolly_actors.select("Name", "Height_in_cm_")
    people = t.name_basics.select("nconst", "primaryName", "knownForTitles")
    matched = people.join(actors, people["primaryName"] == actors["Name"])
    known = split_explode(matched, ["primaryName", "Height_in_cm_"], "knownForTitles")
    return known.groupBy("primaryName", "Height_in_cm_").agg(
        F.count("knownForTitles").alias("number_movies")).select("primaryName", "number_movies", "Height_in_cm_")


ACTOR_DIRECTOR_HEIGHTS_SQL = """
SELECT m.Director, a.Height_in_cm_ FROM bolly_movies m JOIN bolly_actors a ON m.Director = a.Name
ORDER BY a.Height_in_cm_ DESC NULLS LAST, m.Director LIMIT 10
"""


def actor_director_heights(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` tallest regional actors credited as a film's whole (unsplit) director field."""
    t = Tables(spark, data_dir)
    films = t.bolly_movies.select("Director")
    actors = t.bolly_actors.select("Name", "Height_in_cm_")
    joined = films.join(actors, films["Director"] == actors["Name"])
    return top_k(joined, [F.col("Height_in_cm_").desc_nulls_last(), F.col("Director").asc()], k) \
        .select("Director", "Height_in_cm_")


REGIONAL_TITLES_BY_GENRE_STRING_SQL = """
SELECT DISTINCT Director, Title, Genre FROM bolly_movies WHERE Genre = 'crime,thriller'
"""


def regional_titles_by_genre_string(spark: SparkSession, data_dir: str,
                                    genre_text: str = "crime,thriller") -> DataFrame:
    """Distinct regional films whose unsplit genre text equals ``genre_text`` exactly."""
    return (Tables(spark, data_dir).bolly_movies.where(F.col("Genre") == genre_text)
            .select("Director", "Title", "Genre").distinct())


REGIONAL_TITLES_OF_DIRECTOR_SQL = """
SELECT DISTINCT Director, Title FROM bolly_movies WHERE Director = 'Belmi Ramar'
"""


def regional_titles_of_director(spark: SparkSession, data_dir: str, director: str = "Belmi Ramar") -> DataFrame:
    """Distinct regional films whose unsplit director text equals ``director`` exactly.

    A film with several directors lists them in one text, so it matches only
    when the whole text equals the name; split_bolly_directors gives the
    per-director view.
    """
    return (Tables(spark, data_dir).bolly_movies.where(F.col("Director") == director)
            .select("Director", "Title").distinct())


DECOMPOSE_BOLLY_MOVIES_SQL = "SELECT Title, Release_Month, Release_Date FROM bolly_movies"

BOLLY_MOVIES_DECOMPOSITION = DecomposeSpec(
    entity_columns=("Title", "Release_Month", "Release_Date"), key="Title",
    list_columns=("Cast", "Director", "Genre"))


def decompose_bolly_movies(spark: SparkSession, data_dir: str, layer: str = "refined") -> DataFrame:
    """Cut the wide film table into a film table and (Title, list) tables for cast, director, genre.

    Writes the four tables (the side tables feed the regional split jobs) and
    returns the film table. Year is not carried, so remakes sharing a title
    become indistinguishable in the film table.
    """
    pieces = decompose_table(Tables(spark, data_dir).bolly_movies, BOLLY_MOVIES_DECOMPOSITION)
    names = {"Cast": "title_cast_lists", "Director": "title_director_lists", "Genre": "title_genre_lists"}
    for column, table in names.items():
        write_and_publish(pieces[column], layer, table)
    return write_and_publish(pieces["entity"], layer, "bolly_movies")


PEOPLE_IN_BOTH_CATALOGUES_SQL = """
SELECT DISTINCT n.primaryName, n.primaryProfession FROM name_basics n JOIN bolly_actors a ON a.Name = n.primaryName
WHERE n.primaryProfession = 'actor'
"""


def people_in_both_catalogues(spark: SparkSession, data_dir: str, profession: str = "actor") -> DataFrame:
    """Regional actors who are catalogue people with ``profession`` as their only one, each name once."""
    t = Tables(spark, data_dir)
    people = t.name_basics.where(F.col("primaryProfession") == profession).select("primaryName", "primaryProfession")
    return people.join(t.bolly_actors.select(F.col("Name").alias("primaryName")), "primaryName", "left_semi").distinct()


ENRICH_REGIONAL_FILMS_SQL = """
WITH f AS (SELECT DISTINCT Title FROM bolly_movies),
m AS (SELECT DISTINCT title AS film, titleId AS tconst FROM title_akas WHERE region = 'IN'),
k AS (SELECT DISTINCT nconst, primaryName, birthYear, deathYear, unnest(string_split(knownForTitles, ',')) AS tconst
      FROM name_basics),
p AS (SELECT tconst, list(struct_pack(nconst := nconst, primaryName := primaryName, birthYear := birthYear,
                                      deathYear := deathYear)) AS people FROM k GROUP BY tconst)
SELECT f.Title, m.tconst, r.averageRating, r.numVotes, p.people
FROM f LEFT JOIN m ON m.film = f.Title LEFT JOIN title_ratings r ON r.tconst = m.tconst
LEFT JOIN p ON p.tconst = m.tconst
"""


def enrich_regional_films(spark: SparkSession, data_dir: str, region: str = "IN") -> DataFrame:
    """Every regional film with the rating of, and the people known for, the titles called so in ``region``.

    A film that matches no title has one row of NULLs. People are narrowed to
    the matched titles before they are gathered, and films without a match are
    joined last, so that they don't share one NULL key.
    """
    t = Tables(spark, data_dir)
    films = t.bolly_movies.select("Title").distinct()
    named = t.title_akas.where(F.col("region") == region).select(
        F.col("title").alias("Title"), F.col("titleId").alias("tconst"))
    matched = named.join(films, "Title", "left_semi").distinct()
    ratings = t.title_ratings.select("tconst", "averageRating", "numVotes")
    person = ["nconst", "primaryName", "birthYear", "deathYear"]
    known = t.name_basics.select(*person, F.explode(F.array_distinct(split_pieces("knownForTitles"))).alias("tconst"))
    known = known.join(matched.select("tconst").distinct(), "tconst", "left_semi")
    enriched = embed_records(matched.join(ratings, "tconst", "left"), "tconst", known, "tconst", person, "people")
    return films.join(enriched, "Title", "left").select("Title", "tconst", "averageRating", "numVotes", "people")


def _with_deletions(name: F.Column) -> F.Column:
    """``name`` and every text made by leaving out one of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), shorter))


def match_people_by_similar_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue people whose name differs from a regional actor's or actress's by one character at most.

    Case and blanks don't count. Names one edit apart always share a text
    that each gives by leaving out one character at most, so candidates come from an
    equality join on those texts, and the edit distance then decides.
    """
    t = Tables(spark, data_dir)

    def plain(column: str) -> F.Column:
        return remove_spaces(F.lower(column))

    regional = t.bolly_actors.select("Name").union(t.bolly_actresses.select("Name")).distinct().select(
        F.col("Name").alias("regional_name"), plain("Name").alias("wanted"),
        F.explode(_with_deletions(plain("Name"))).alias("part"))
    people = t.name_basics.select("nconst", "primaryName", plain("primaryName").alias("found"),
                                  F.explode(_with_deletions(plain("primaryName"))).alias("part"))
    return (people.join(regional, "part").withColumn("distance", F.levenshtein("wanted", "found"))
            .where(F.col("distance") <= 1).select("regional_name", "nconst", "primaryName", "distance").distinct())
