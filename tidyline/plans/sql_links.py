"""Reference SQL (DuckDB dialect) for the link tables, as building blocks.

Each constant computes one split job's link rows from the staged tables;
queries over link tables use them as common table expressions. A NULL list
yields one NULL piece, hence the ``coalesce`` before ``unnest``.
"""

SPLIT_CHARACTERS_SQL = (
    "SELECT tconst, nconst, unnest(coalesce(string_split(translate(characters, '\"[]', ''), ','), "
    "[NULL::VARCHAR])) AS characters FROM title_principals")
SPLIT_DIRECTORS_SQL = (
    "SELECT tconst, unnest(coalesce(string_split(directors, ','), [NULL::VARCHAR])) AS directors FROM title_crew")
SPLIT_WRITERS_SQL = (
    "SELECT tconst, unnest(coalesce(string_split(writers, ','), [NULL::VARCHAR])) AS writers FROM title_crew")
SPLIT_GENRES_SQL = (
    "SELECT tconst, unnest(coalesce(string_split(lower(genres), ','), [NULL::VARCHAR])) AS genres FROM title_basics")
SPLIT_KNOWN_FOR_SQL = (
    "SELECT nconst, unnest(coalesce(string_split(knownForTitles, ','), [NULL::VARCHAR])) AS knownForTitles "
    "FROM name_basics")
SPLIT_PROFESSIONS_SQL = (
    "SELECT nconst, unnest(coalesce(string_split(primaryProfession, ','), [NULL::VARCHAR])) AS primaryProfession "
    "FROM name_basics")
SPLIT_BOLLY_CAST_SQL = (
    "SELECT Title, unnest(coalesce(string_split(\"Cast\", ','), [NULL::VARCHAR])) AS \"Cast\" FROM bolly_movies")
SPLIT_BOLLY_DIRECTORS_SQL = (
    "SELECT Title, unnest(coalesce(string_split(Director, ','), [NULL::VARCHAR])) AS Director FROM bolly_movies")
SPLIT_BOLLY_GENRES_SQL = (
    "SELECT Title, unnest(coalesce(string_split(lower(Genre), ','), [NULL::VARCHAR])) AS Genre FROM bolly_movies")

LINK_TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS link_table, count(*)::BIGINT AS row_count FROM ({sql})"
    for name, sql in [
        ("characters", SPLIT_CHARACTERS_SQL), ("directors", SPLIT_DIRECTORS_SQL),
        ("writers", SPLIT_WRITERS_SQL), ("genre", SPLIT_GENRES_SQL),
        ("known_for", SPLIT_KNOWN_FOR_SQL), ("primary_professions", SPLIT_PROFESSIONS_SQL),
        ("title_cast", SPLIT_BOLLY_CAST_SQL), ("title_director", SPLIT_BOLLY_DIRECTORS_SQL),
        ("title_genre", SPLIT_BOLLY_GENRES_SQL)])

REFINED_TITLES_SQL = """
SELECT b.tconst, b.titleType, b.primaryTitle, b.isAdult, b.startYear, b.endYear,
       CASE WHEN regexp_full_match(b.runtimeMinutes, '[+-]?[0-9]+')
            THEN TRY_CAST(b.runtimeMinutes AS BIGINT) END AS runtimeMin,
       r.averageRating, r.numVotes, a.region, a.language, a.title
FROM title_basics b
FULL OUTER JOIN title_akas a ON b.tconst = a.titleId
FULL OUTER JOIN title_ratings r ON r.tconst = b.tconst
"""
