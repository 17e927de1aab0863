"""Normalisation: multi-valued text columns into link tables.

A *split job* turns each row's delimited list into one row per piece, with the
row's keys repeated. It is a narrow ``Generate`` step: no shuffle, one stage,
and it scales with the input. Pieces are kept exactly as they are (no trim,
no deduplication) unless asked otherwise; NULL yields one NULL row and ``''``
one empty row, so joining the pieces of a row restores its (stripped) text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyline.functions.text import split_pieces, strip_characters


@dataclass(frozen=True)
class SplitSpec:
    """One split job: which table, keys and column, and how pieces are cleaned."""

    name: str
    source: str
    keys: tuple[str, ...]
    column: str
    lower: bool = False
    strip: str = ""
    trim: bool = False
    separator: str = ","
    trial_limit: int = 250
    output_column: str | None = None

    @property
    def out(self) -> str:
        return self.output_column or self.column

    @property
    def ddl(self) -> str:
        """Declared sink schema: every column a string."""
        return ", ".join(f"`{c}` STRING" for c in (*self.keys, self.out))


def split_explode(df: DataFrame, keys: tuple[str, ...] | list[str], column: str, *,
                  separator: str = ",", lower: bool = False, strip: str = "",
                  trim: bool = False, output_column: str | None = None) -> DataFrame:
    """One output row per piece of ``column``, keys repeated."""
    value = F.col(column)
    if strip:
        value = strip_characters(value, strip)
    if lower:
        value = F.lower(value)
    pieces = split_pieces(value, separator)
    if trim:
        pieces = F.transform(pieces, lambda piece: F.trim(piece))
    return df.select(*[F.col(k) for k in keys], F.explode_outer(pieces).alias(output_column or column))


def run_split(df: DataFrame, spec: SplitSpec) -> DataFrame:
    """Apply a :class:`SplitSpec` to its (already read) source table."""
    return split_explode(df, spec.keys, spec.column, separator=spec.separator, lower=spec.lower,
                         strip=spec.strip, trim=spec.trim, output_column=spec.out)


@dataclass(frozen=True)
class DecomposeSpec:
    """Cut a wide table into an entity table and (key, list) side tables."""

    entity_columns: tuple[str, ...]
    key: str
    list_columns: tuple[str, ...] = field(default_factory=tuple)


def decompose_table(df: DataFrame, spec: DecomposeSpec) -> dict[str, DataFrame]:
    """The entity projection under ``'entity'`` and one (key, column) table per list column."""
    out = {"entity": df.select(*spec.entity_columns)}
    for c in spec.list_columns:
        out[c] = df.select(spec.key, c)
    return out
