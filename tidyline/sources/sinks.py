"""Writing results: typed tables, JSON-lines text, fan-out, views, clustered copies.

Every writer materialises to a new path (writing to an existing one is an
error, so nothing is ever deleted) and hands back a fresh scan of what was
written. Downstream work then starts from stored files instead of
recomputing the lineage, which also makes it survive executor loss.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyline.session import catalog_location, fresh_path


def schema_from_ddl(ddl: str) -> StructType:
    """Parse a ``'a STRING, b INT'`` declaration into a StructType."""
    return StructType.fromDDL(ddl)


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Cast and order the columns of ``df`` to a declared schema, matching by name."""
    schema = schema_from_ddl(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, *, ddl: str | None = None, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table (under ``ddl`` when given) and return a scan of it."""
    out = conform(df, ddl) if ddl else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_json_lines(df: DataFrame, path: str, *, keep_nulls: bool = True, mode: str = "errorifexists") -> None:
    """One JSON object per record and line, sharded by partition."""
    options = {"ignoreNullFields": "false" if keep_nulls else "true"}
    df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), options).alias("value")) \
        .write.mode(mode).text(path)


def read_json_lines(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read JSON-lines text back under a declared schema."""
    return spark.read.schema(schema_from_ddl(ddl)).json(path)


def fan_out(df: DataFrame, table_path: str, text_path: str, *, ddl: str | None = None) -> DataFrame:
    """Send one result to both a table and a JSON-lines sink, computing it once.

    The table is written first; the text copy is produced from the stored
    table, so the source is never scanned or transformed twice and no cache
    has to hold the result.
    """
    stored = write_table(df, table_path, ddl=ddl)
    write_json_lines(stored, text_path)
    return stored


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create a catalog namespace below the workspace if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{catalog_location(spark, namespace)}'")


def publish(spark: SparkSession, namespace: str, name: str, path: str,
            columns: list[str] | None = None, partition: tuple[str, str] | None = None,
            kind: str = "parquet") -> DataFrame:
    """Point the name ``namespace.name`` at the table stored at ``path`` as ``kind`` (parquet or text).

    ``columns`` narrows the view; ``partition`` = (column, value) keeps one
    partition (pruned at read time, and valid even when it holds no rows).
    The name is a view, replaced on every run; earlier folders stay untouched
    until an operator's retention job removes them.
    """
    ensure_namespace(spark, namespace)
    selected = ", ".join(f"`{c}`" for c in columns) if columns else "*"
    where = f" WHERE `{partition[0]}` = '{partition[1]}'" if partition else ""
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS SELECT {selected} FROM {kind}.`{path}`{where}")
    return spark.table(f"`{namespace}`.`{name}`")


def write_and_publish(df: DataFrame, namespace: str, name: str, *, ddl: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder of the workspace and publish it as ``namespace.name``."""
    spark = df.sparkSession
    path = fresh_path(spark, namespace, name)
    write_table(df, path, ddl=ddl)
    return publish(spark, namespace, name, path)


def create_view(spark: SparkSession, name: str, sql: str) -> None:
    """Publish a named query, evaluated each time it is read."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def cluster_for_lookup(df: DataFrame, path: str, columns: list[str], partitions: int | None = None,
                       max_records_per_file: int = 5_000_000) -> DataFrame:
    """Store a copy laid out by ``columns`` so lookups on them skip most of the data.

    Rows are range-partitioned and sorted on the lookup columns, so each file
    and row group covers a narrow key range; Parquet min/max statistics then let
    a filter such as ``author = 'x'`` read only the row groups that can match.
    A last range key spreads the rows of one lookup value (even identical
    copies, through the partition index) over several ranges, so a very
    common value does not end up in a single task. This replaces a secondary
    index; the copy holds exactly the input rows.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns], F.spark_partition_id())
    keys = [*[F.col(c) for c in columns], F.col("__spread")]
    # Without an explicit count, adaptive execution sizes the ranges from the data.
    ranged = df.withColumn("__spread", spread)
    ranged = ranged.repartitionByRange(partitions, *keys) if partitions else ranged.repartitionByRange(*keys)
    laid_out = ranged.sortWithinPartitions(*columns).drop("__spread")
    laid_out.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file).parquet(path)
    return df.sparkSession.read.parquet(path)


def store_in_blocks(df: DataFrame, path: str, first: str, second: str, block_rows: int) -> DataFrame:
    """Store a copy in blocks (files) of at most ``block_rows``, narrow in both columns, and return their index.

    Rows are cut into strips by ``first``, and every strip into blocks by
    ``second``; there are about as many strips as blocks in each. A value of
    ``first`` then lies in the blocks of one strip and one of ``second`` in a
    block or two of each strip: in both cases about the square root of all. The
    index has ``block_id``, ``file``, ``n_rows`` and the smallest and largest
    value of both columns; it is stored next to the blocks.
    """
    strips = max(1, math.ceil((df.count() / block_rows) ** 0.5))
    # The last key spreads a very common value over several strips.
    spread = F.xxhash64(*[F.col(c) for c in df.columns], F.spark_partition_id())
    laid_out = df.withColumn("__spread", spread).repartitionByRange(strips, first, "__spread").drop("__spread")
    (laid_out.sortWithinPartitions(second, first).write.mode("errorifexists")
     .option("maxRecordsPerFile", block_rows).parquet(path + "/rows"))
    ranges = [f(c).alias(f"{name}_{c}") for c in (first, second) for name, f in (("min", F.min), ("max", F.max))]
    stored = df.sparkSession.read.schema(df.schema).parquet(path + "/rows")
    index = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("n_rows"), *ranges)
    index = index.select(F.monotonically_increasing_id().alias("block_id"), "*")
    return write_table(index, path + "/index")


def look_up_in_blocks(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    """The rows with ``column`` = ``value`` of a copy stored by ``store_in_blocks``, from the blocks that may hold them."""
    index = spark.read.parquet(path + "/index")
    files = index.where(F.lit(value).between(F.col(f"min_{column}"), F.col(f"max_{column}"))).select("file").collect()
    rows = spark.read.schema(spark.read.parquet(path + "/rows").schema)
    return (rows.parquet(*[row["file"] for row in files]) if files else rows.parquet(path + "/rows").limit(0)).where(
        F.col(column) == value)
