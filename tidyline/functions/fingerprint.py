"""Deterministic row serialisation and 64-bit content fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_json(columns: list[str]) -> Column:
    """The row as JSON text in column order, NULLs written as ``null``.

    Keys name each value, so NULL and '' differ and values cannot shift
    between columns: ('a', NULL) and (NULL, 'a') serialise differently.
    """
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def fingerprint(columns: list[str]) -> Column:
    """64-bit hash of :func:`row_json`; equal rows get equal values, on any partitioning."""
    return F.xxhash64(row_json(columns))


def with_fingerprint(df: DataFrame, name: str = "fingerprint") -> DataFrame:
    """Prepend a fingerprint column computed over all existing columns."""
    return df.select(fingerprint(df.columns).alias(name), *df.columns)
