"""Column expressions on text: literal splitting, character stripping, keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_pattern(separator: str) -> str:
    """A Java regular expression matching ``separator`` literally."""
    if "\\E" in separator:
        raise ValueError("separator may not contain \\E")
    if separator in {",", ";", "\t", " ", "_"} or separator.isalnum():
        return separator
    return f"\\Q{separator}\\E"


def split_pieces(col: Column | str, separator: str = ",") -> Column:
    """Split on a literal separator, keeping empty pieces and blanks.

    ``'a,,b,'`` gives ``['a', '', 'b', '']``; ``''`` gives ``['']``; NULL stays NULL.
    """
    return F.split(F.col(col) if isinstance(col, str) else col, literal_pattern(separator), -1)


def strip_characters(col: Column | str, characters: str) -> Column:
    """Delete every occurrence of each of ``characters``, anywhere in the text."""
    return F.translate(F.col(col) if isinstance(col, str) else col, characters, "")


def remove_spaces(col: Column) -> Column:
    """Delete every U+0020 space; other blanks and case are kept."""
    return F.translate(col, " ", "")


def composite_key(first: Column | str, second: Column | str, joiner: str = "_") -> Column:
    """``first || joiner || second`` with every space removed; NULL if either is NULL."""
    a = F.col(first) if isinstance(first, str) else first
    b = F.col(second) if isinstance(second, str) else second
    return remove_spaces(F.concat(a, F.lit(joiner), b))
