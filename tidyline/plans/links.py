"""Link tables: the nine split jobs and the job that runs them all.

Each split job reads one staged table, cuts one list column into pieces and
writes a link table twice: as a typed table with a declared all-string schema
and as JSON-lines text. Splitting is a narrow map step, so a job is one stage
with no shuffle whatever the input size.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyline.frames import union_all
from tidyline.operators.normalize import SplitSpec, run_split
from tidyline.session import fresh_path
from tidyline.sources.sinks import fan_out, publish
from tidyline.tables import read_table

# The nine split jobs: link table name, source table, keys, list column, cleaning.
CHARACTERS = SplitSpec("characters", "title_principals", ("tconst", "nconst"), "characters", strip='"[]')
DIRECTORS = SplitSpec("directors", "title_crew", ("tconst",), "directors")
WRITERS = SplitSpec("writers", "title_crew", ("tconst",), "writers")
GENRE = SplitSpec("genre", "title_basics", ("tconst",), "genres", lower=True)
KNOWN_FOR = SplitSpec("known_for", "name_basics", ("nconst",), "knownForTitles")
PRIMARY_PROFESSIONS = SplitSpec("primary_professions", "name_basics", ("nconst",), "primaryProfession")
TITLE_CAST = SplitSpec("title_cast", "bolly_movies", ("Title",), "Cast", trial_limit=50)
TITLE_DIRECTOR = SplitSpec("title_director", "bolly_movies", ("Title",), "Director")
TITLE_GENRE = SplitSpec("title_genre", "bolly_movies", ("Title",), "Genre", lower=True)

SPLIT_JOBS = (CHARACTERS, DIRECTORS, WRITERS, GENRE, KNOWN_FOR, PRIMARY_PROFESSIONS,
              TITLE_CAST, TITLE_DIRECTOR, TITLE_GENRE)


def split_links(spark: SparkSession, data_dir: str, spec: SplitSpec) -> DataFrame:
    """The link rows of one split job over its full source table (not written)."""
    return run_split(read_table(spark, data_dir, spec.source), spec)


def write_links(spark: SparkSession, data_dir: str, spec: SplitSpec, layer: str = "refined") -> DataFrame:
    """Run one split job; publish its link table as ``layer.name``, its JSON lines as ``layer_text.name``.

    Every run writes new folders and then re-points the published name, so a
    rerun after an interrupted run never mixes in rows of the earlier attempt.
    """
    table = fresh_path(spark, layer, spec.name)
    text = fresh_path(spark, layer + "_text", spec.name)
    fan_out(split_links(spark, data_dir, spec), table, text, ddl=spec.ddl)
    publish(spark, layer + "_text", spec.name, text, kind="text")
    return publish(spark, layer, spec.name, table)


def _split_job(spec: SplitSpec):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return write_links(spark, data_dir, spec)
    job.__name__ = f"split_{spec.name}"
    job.__doc__ = (f"Split {spec.source}.{spec.column} into the {spec.name} link table "
                   f"keyed by {', '.join(spec.keys)}; writes the table and a JSON-lines copy.")
    return job


split_characters = _split_job(CHARACTERS)
split_directors = _split_job(DIRECTORS)
split_writers = _split_job(WRITERS)
split_genres = _split_job(GENRE)
split_known_for = _split_job(KNOWN_FOR)
split_professions = _split_job(PRIMARY_PROFESSIONS)
split_bolly_cast = _split_job(TITLE_CAST)
split_bolly_directors = _split_job(TITLE_DIRECTOR)
split_bolly_genres = _split_job(TITLE_GENRE)


def normalize_link_tables(spark: SparkSession, data_dir: str, layer: str = "refined",
                          concurrent_jobs: int = 4) -> DataFrame:
    """Run all nine split jobs over full tables and report rows written per link table.

    The jobs are independent, so up to ``concurrent_jobs`` of them are
    submitted at once and the scheduler interleaves their tasks. Counts are
    read from the stored tables (Parquet footers hold row counts), so the
    report reflects exactly what this run wrote.
    """
    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        stored = list(pool.map(lambda spec: write_links(spark, data_dir, spec, layer), SPLIT_JOBS))
    parts = [table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(spec.name).alias("link_table"),
                                                                     "row_count")
             for spec, table in zip(SPLIT_JOBS, stored)]
    return union_all(parts)


def split_trial_run(spark: SparkSession, data_dir: str, layer: str = "trial") -> DataFrame:
    """Trial run of the regional-cast and director split jobs on a small sample.

    The sample is taken before splitting (``trial_limit`` source rows: 250,
    or 50 for cast), split, and logged as JSON-lines text next to a table.
    The text copy is made from the stored table, so both hold one sample. Returns the split rows of
    every trial job with the job's name.
    """
    parts = []
    for spec in (DIRECTORS, TITLE_CAST):
        source = read_table(spark, data_dir, spec.source)
        sample = source.limit(spec.trial_limit)
        rows = run_split(sample, spec)
        stored = fan_out(rows, fresh_path(spark, layer, spec.name),
                         fresh_path(spark, layer + "_text", spec.name), ddl=spec.ddl)
        parts.append(stored.select(F.lit(spec.name).alias("link_table"),
                                   F.to_json(F.struct(*stored.columns)).alias("record")))
    return union_all(parts)
