"""Generic cleaning: header names, string trimming and lenient casts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statsync.functions.text import (
    lenient_bigint,
    lenient_double,
    lenient_int,
    normalized_names,
    trim_spaces,
)

LENIENT = {"int": lenient_int, "bigint": lenient_bigint, "double": lenient_double}


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name in one projection."""
    return df.toDF(*normalized_names(df.columns))


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip U+0020 spaces around every top-level string column, in one select."""
    cols: list[Column] = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = trim_spaces(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def lenient_cast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse the named text columns as numbers; unreadable text becomes NULL."""
    return df.withColumns(
        {name: LENIENT[kind](F.col(f"`{name}`"), trimmed=True) for name, kind in types.items()}
    )
