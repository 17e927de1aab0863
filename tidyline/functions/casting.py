"""Strict text-to-number parsing.

Spark's own casts trim blanks and accept forms such as ``' 3'``; staged data
must reject those, so each parser checks the exact shape first and only then
casts. Values out of range become NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
MINUS_DIGITS = r"^-?[0-9]+\z"
ANY_NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_whole_number(col: Column | str, type_name: str = "bigint",
                       pattern: str = SIGNED_DIGITS) -> Column:
    """The value as a whole number when it is an optional sign and ASCII digits, else NULL."""
    c = _col(col)
    return F.when(c.rlike(pattern), c.try_cast(type_name))
