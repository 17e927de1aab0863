"""Document collections stored as JSON lines, one document per line.

Unset (NULL) fields are omitted from stored documents, as a document store
does, and read back as NULL under the collection's declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_collection(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON document per row; NULL fields are left out of the document."""
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)


def read_collection(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Scan a collection under its declared schema; omitted fields read as NULL."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.read.schema(schema).json(path)
