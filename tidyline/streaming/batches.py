"""A table that a stream's batches add to, each of them once.

Every attempt at a batch writes a folder of its own, and one small file then
commits it. Readers see committed attempts only, so a batch that is repeated
after a stop neither doubles rows nor leaves half of them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS_DDL = "batch_id BIGINT, attempt STRING"


@dataclass(frozen=True)
class BatchTable:
    """The table in folder ``path`` with the columns ``ddl``; ``periods`` names one to store apart by value."""

    path: str
    ddl: str
    periods: str | None = None

    def _commits(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(StructType.fromDDL(COMMITS_DDL)).parquet(self.path + "/commits")

    def create(self, spark: SparkSession) -> None:
        """Make an empty table; one that exists stays as it is."""
        self._write(spark.createDataFrame([], StructType.fromDDL(f"{self.ddl}, {COMMITS_DDL}")))
        spark.createDataFrame([], StructType.fromDDL(COMMITS_DDL)).write.mode("append").parquet(self.path + "/commits")

    def _write(self, rows: DataFrame) -> None:
        folders = ["batch_id", "attempt", *([self.periods] if self.periods else [])]
        rows.write.mode("append").partitionBy(*folders).parquet(self.path + "/rows")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch, unless it was added before."""
        spark = rows.sparkSession
        if not self._commits(spark).where(F.col("batch_id") == batch_id).isEmpty():
            return
        attempt = uuid.uuid4().hex
        self._write(rows.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(attempt)}))
        spark.createDataFrame([(batch_id, attempt)], COMMITS_DDL).coalesce(1).write.mode("append").parquet(
            self.path + "/commits")

    def read(self, spark: SparkSession) -> DataFrame:
        """All committed rows, with their ``batch_id``."""
        rows = spark.read.schema(StructType.fromDDL(f"{self.ddl}, {COMMITS_DDL}")).parquet(self.path + "/rows")
        commits = F.broadcast(self._commits(spark))  # a row for each batch
        return rows.join(commits, ["batch_id", "attempt"], "left_semi").drop("attempt")
