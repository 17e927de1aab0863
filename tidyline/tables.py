"""Reading the staged tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Reads are lazy: only the columns and row groups a plan needs are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Staged film-catalogue tables, the regional film list and the app store.
CATALOGUE_TABLES = ("title_basics", "title_akas", "title_principals", "title_crew",
                    "title_ratings", "name_basics", "episode_lines")
REGIONAL_TABLES = ("bolly_movies", "bolly_actors", "bolly_actresses")
APP_STORE_TABLES = ("apps", "app_reviews")
LOADED_TABLES = CATALOGUE_TABLES + REGIONAL_TABLES + APP_STORE_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one staged table."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Attribute access to the tables of one data folder: ``t.title_basics``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
