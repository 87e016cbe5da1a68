"""Text cleaning and lenient number parsing as Spark column expressions.

Cleaning follows one rule everywhere: text loses leading and trailing U+0020
spaces only.  Tabs, no-break spaces and other white space stay, so a padded
identifier that ends in a tab does not silently match a clean one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string patterns for numbers written as text.
# Possessive, non-capturing forms: the same language, matched without backtracking.
INT_TEXT = r"\A[+-]?+[0-9]++\z"
DECIMAL_TEXT = r"\A[+-]?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+\z"


def col_of(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; NULL stays NULL."""
    return F.trim(col_of(c))


def lenient_int(c: Column | str, trimmed: bool = False) -> Column:
    """Optional sign and decimal digits that fit an int, else NULL."""
    s = col_of(c) if trimmed else trim_spaces(c)
    return F.when(s.rlike(INT_TEXT), s.try_cast("int"))


def lenient_bigint(c: Column | str, trimmed: bool = False) -> Column:
    """Optional sign and decimal digits that fit a bigint, else NULL."""
    s = col_of(c) if trimmed else trim_spaces(c)
    return F.when(s.rlike(INT_TEXT), s.try_cast("bigint"))


def lenient_double(c: Column | str, trimmed: bool = False) -> Column:
    """A decimal number with optional fraction and exponent, else NULL."""
    s = col_of(c) if trimmed else trim_spaces(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def normalize_name(name: str) -> str:
    """Remove outer white space and collapse inner runs to one space; case is kept."""
    return " ".join(name.split())


def normalized_names(names: list[str]) -> list[str]:
    """Normalise header names; raise when two end equal or one ends empty."""
    out = [normalize_name(n if n is not None else "") for n in names]
    seen: dict[str, int] = {}
    for i, n in enumerate(out):
        if n == "":
            raise ValueError(f"header column {i + 1} has an empty name: {names[i]!r}")
        if n in seen:
            raise ValueError(
                f"header columns {seen[n] + 1} and {i + 1} both normalise to {n!r}"
            )
        seen[n] = i
    return out


def unescape_html(c: Column | str) -> Column:
    """Undo the four entity escapes of index pages; &amp; last so '&amp;lt;' gives '&lt;'."""
    s = col_of(c)
    s = F.replace(s, F.lit("&lt;"), F.lit("<"))
    s = F.replace(s, F.lit("&gt;"), F.lit(">"))
    s = F.replace(s, F.lit("&quot;"), F.lit('"'))
    return F.replace(s, F.lit("&amp;"), F.lit("&"))


def strip_enclosing_quotes(c: Column | str) -> Column:
    """Remove one enclosing pair of double quotes, as around an entity tag."""
    s = col_of(c)
    return F.when(
        s.rlike(r'(?s)\A".*"\z') & (F.length(s) >= 2),
        F.substring(s, F.lit(2), F.length(s) - 2),
    ).otherwise(s)


def path_segment_before_last(c: Column | str) -> Column:
    """Text between the last two '/' of a URL or key ('' when there is one '/')."""
    return F.regexp_extract(col_of(c), r"([^/]*)/[^/]*$", 1)


def last_path_segment(c: Column | str) -> Column:
    """Last non-empty path segment of a directory URL such as '.../series/ba000/'."""
    return F.regexp_extract(col_of(c), r"([^/]+)/*$", 1)
