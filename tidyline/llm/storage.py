"""Intermediate tables in the shared workspace.

Operators cut long lineages by writing a table below the workspace folder and
reading it back: unlike cached blocks, the files survive a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyline.session import fresh_path


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` into a new folder of the workspace and return the stored table."""
    spark = df.sparkSession
    path = fresh_path(spark, "llm", name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def schema_with(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` followed by further columns, given as in SQL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])


def remainder_of_id(id_column: str, divisor: int):
    """CRC-32 of an id written as text, modulo ``divisor``: a stable way to hold rows out."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % divisor


# A key counts as common if it holds more than one in this many rows, so there can't be more common keys than this.
COMMON_KEYS = 10_000


def join_by_common_key(rows: DataFrame, entries: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with the one entry of their key, however many rows share it.

    ``entries`` is a stored table whose ``copies`` says how many rows a key has.
    The few entries of common keys are sent to all tasks, so that their rows stay
    where they are; the others are joined by a shuffle. ``how`` is inner or left.
    """
    total = entries.agg(F.sum("copies")).first()[0] or 0
    is_common = F.col("copies") > total / COMMON_KEYS
    common = F.broadcast(entries.where(is_common))
    others = rows.join(common.select(key), key, "left_anti").join(entries.where(~is_common), key, how)
    return rows.join(common, key).unionByName(others)
