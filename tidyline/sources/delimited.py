"""Tolerant loading of delimited text: tab-separated lines and quoted CSV.

Tab-separated staging files use ``\\N`` for NULL, no quoting, and may hold
short, long or garbled rows. Spark's CSV reader would drop or reinterpret
those rows, so such files are read as text lines and split with column
expressions; each line becomes a typed row or a rejected line with a reason,
and the load fails, writing nothing, when rejects pass a budget.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyline.functions.casting import ANY_NUMBER, MINUS_DIGITS, parse_whole_number
from tidyline.functions.text import split_pieces

NULL_MARKER = "\\N"
# The reader marks unquoted empty CSV fields with this value so that they can
# be told apart from quoted empty strings.
CSV_NULL_SENTINEL = "\u0000"


class BadRecordBudgetExceeded(RuntimeError):
    """More lines were rejected than the load allows; nothing was written."""


@dataclass(frozen=True)
class Field:
    """One column of a delimited layout: ``kind`` is ``text`` or ``int``."""

    name: str
    kind: str = "text"


def parse_delimited(lines: DataFrame, line_column: str, fields: list[Field], *, keep: list[str] = (),
                    separator: str = "\t", header: str | None = None,
                    null_marker: str = NULL_MARKER) -> DataFrame:
    """Split raw lines into typed fields plus a ``reject_reason`` (NULL for accepted lines).

    One trailing carriage return is removed; empty lines and the header line
    are skipped. A line is rejected when it has more fields than the layout or
    an integer field that is not the NULL marker, empty, or an optional minus
    sign and ASCII digits fitting 32 bits. Short lines are padded with NULL.
    The NULL marker reads as NULL, an empty integer as NULL, an empty text ''.
    Quotes are ordinary characters.
    """
    line = F.regexp_replace(F.col(line_column), "\\r\\z", "")
    cleaned = lines.select(*keep, line.alias("__line")).where(F.col("__line") != "")
    if header is not None:
        cleaned = cleaned.where(F.col("__line") != header)
    parts = cleaned.select(*keep, "__line", split_pieces(F.col("__line"), separator).alias("__parts"))
    raw = {f.name: F.get(F.col("__parts"), i) for i, f in enumerate(fields)}
    values: dict[str, Column] = {}
    problems: list[Column] = [F.when(F.size("__parts") > len(fields), F.lit("too many fields"))]
    for f in fields:
        r = raw[f.name]
        if f.kind == "int":
            parsed = F.when(r.rlike(MINUS_DIGITS), r.try_cast("int"))
            values[f.name] = parsed
            ok = r.isNull() | (r == F.lit(null_marker)) | (r == F.lit("")) | parsed.isNotNull()
            problems.append(F.when(~ok, F.lit(f"bad integer in {f.name}")))
        else:
            values[f.name] = F.when(r != F.lit(null_marker), r)
    return parts.select(*keep, "__line", *[v.alias(k) for k, v in values.items()],
                        F.coalesce(*problems).alias("reject_reason"))


ACCEPTED, REJECTED = "accepted", "rejected"


def load_with_budget(parsed: DataFrame, path: str, budget: int, keep: list[str],
                     fields: list[Field]) -> tuple[DataFrame, DataFrame]:
    """Write accepted rows and rejected lines, or fail without writing past ``budget`` rejects.

    The reject count is one aggregate over the parsed lines; only when it is
    within the budget is the load written, in one pass, as one table
    partitioned by ``status``: accepted rows keep the typed fields, rejected
    lines their text and reason. Returns (accepted rows, rejected lines).
    """
    n_rejected = parsed.select(F.count_if(F.col("reject_reason").isNotNull())).first()[0]
    if n_rejected > budget:
        raise BadRecordBudgetExceeded(f"{n_rejected} rejected lines exceed the budget of {budget}")
    bad = F.col("reject_reason").isNotNull()
    out = parsed.select(
        *keep, *[F.when(~bad, F.col(f.name)).alias(f.name) for f in fields],
        F.when(bad, F.col("__line")).alias("line"), "reject_reason",
        F.when(bad, F.lit(REJECTED)).otherwise(F.lit(ACCEPTED)).alias("status"))
    out.write.mode("errorifexists").partitionBy("status").parquet(path)
    stored = parsed.sparkSession.read.parquet(path)
    accepted = stored.where(F.col("status") == ACCEPTED).select(*keep, *[f.name for f in fields])
    rejected = stored.where(F.col("status") == REJECTED).select(*keep, "line", "reject_reason")
    return accepted, rejected


def read_csv(spark: SparkSession, path: str, schema: StructType | str, *, header: bool = True,
             multiline: bool = True) -> DataFrame:
    """Read comma-separated files with quoted fields under a declared schema, by position.

    Quotes are ``"``, doubled inside a field; quoted fields may span lines.
    An empty unquoted field is NULL and a quoted empty field is ''. Blanks
    around values are kept.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return (spark.read.schema(schema)
            .option("header", header).option("enforceSchema", True)
            .option("quote", '"').option("escape", '"').option("multiLine", multiline)
            .option("nullValue", CSV_NULL_SENTINEL).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def legal_name(header: str) -> str:
    """A header turned into a plain identifier: every other character becomes ``_``.

    ``'Height(in cm)'`` becomes ``'Height_in_cm_'``.
    """
    return re.sub(r"[^0-9A-Za-z_]", "_", header)


def read_csv_inferred(spark: SparkSession, path: str, *, multiline: bool = True) -> DataFrame:
    """Read CSV files with a header, inferring column types and making header names identifiers.

    A column gets the first type of BIGINT, DOUBLE and STRING that fits every
    non-empty field of all files, STRING if there is none. Empty fields are NULL.
    Inference takes an extra pass over the files; prefer :func:`read_csv` with
    a declared schema for large or recurring loads.
    """
    df = (spark.read.option("header", True)
          .option("quote", '"').option("escape", '"').option("multiLine", multiline)
          .option("nullValue", CSV_NULL_SENTINEL)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    df = df.toDF(*[legal_name(c) for c in df.columns])
    fields = df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns])
    readings = {c: {"bigint": parse_whole_number(c, pattern=MINUS_DIGITS),
                    "double": F.when(F.col(c).rlike(ANY_NUMBER), F.col(c).try_cast("double"))} for c in df.columns}
    fits = fields.agg(*[(F.count(c) == F.count(value)).alias(f"{c} {kind}")
                        for c, kinds in readings.items() for kind, value in kinds.items()],
                      *[(F.count(c) == 0).alias(f"{c} empty") for c in df.columns]).first()
    typed = []
    for c, kinds in readings.items():
        kind = None if fits[f"{c} empty"] else next((kind for kind in kinds if fits[f"{c} {kind}"]), None)
        typed.append(kinds[kind].alias(c) if kind else F.col(c))
    return fields.select(*typed)


def write_csv(df: DataFrame, path: str) -> None:
    """Write comma-separated text with a header; NULL as an empty field, '' as ``""``, blanks kept."""
    (df.write.mode("errorifexists").option("header", True).option("quote", '"').option("escape", '"')
     .option("dateFormat", "yyyy-MM-dd")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def create_typed_table(spark: SparkSession, path: str, schema: StructType | str) -> None:
    """Create an empty table with a declared schema (a no-op when it exists)."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    spark.createDataFrame([], schema).write.mode("append").parquet(path)


def append_by_position(df: DataFrame, path: str, schema: StructType | str) -> DataFrame:
    """Append ``df`` to the table at ``path``, taking its columns by position under ``schema``."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns given, the table has {len(schema.fields)}")
    typed = df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name)
                        for c, f in zip(df.columns, schema.fields)])
    typed.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)
