"""Delimited text files with a header row, read as raw text columns.

Header names are normalised (outer white space removed, inner runs made one
space) before any column is used by name; names that collide after that are
an error.  Fields are returned exactly as written; an empty field is NULL.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from functools import reduce
from operator import and_

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.functions.text import normalized_names
from statsync.sources import storage


def first_data_file(uri: str) -> str:
    """The first data file under a path, descending folders in name order."""
    fs, path = storage.resolve(uri)
    info = fs.get_file_info(path)
    if info.type == pafs.FileType.File:
        return uri
    if info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(uri)
    entries = sorted(
        (e for e in fs.get_file_info(pafs.FileSelector(path)) if not e.base_name.startswith(("_", "."))),
        key=lambda e: e.base_name,
    )
    for e in entries:
        child = storage.join(uri, e.base_name)
        if e.type == pafs.FileType.File:
            return child
        if e.type == pafs.FileType.Directory:
            try:
                return first_data_file(child)
            except FileNotFoundError:
                continue
    raise FileNotFoundError(f"no data file under {uri}")


def header_line(uri: str) -> str:
    """The raw first line of the first file under a path."""
    return storage.read_first_line(first_data_file(uri))


def read_header(uri: str, sep: str = "\t") -> list[str]:
    """Raw header names from the first line of the first file under a path."""
    return next(csv.reader([header_line(uri)], delimiter=sep, quotechar='"'))


def header_names(uri: str, sep: str = "\t") -> list[str]:
    """Normalised header names; raises on colliding or empty names."""
    return normalized_names(read_header(uri, sep))


def files_by_header(spark: SparkSession, uri: str) -> dict[str, list[str]]:
    """Paths of all files under a path by their first line, which tasks read without the rest of the file."""

    def heads(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(header=[storage.read_first_line(p) for p in frame["path"]])

    paths = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(uri).select("path")
    found: dict[str, list[str]] = {}
    for path, header in sorted(paths.mapInPandas(heads, "path string, header string").collect()):
        found.setdefault(header, []).append(path)
    if not found:
        raise FileNotFoundError(f"no data file under {uri}")
    return found


def read_delimited(spark: SparkSession, uri: str, sep: str = "\t") -> DataFrame:
    """Every data line as one row of text columns named by the normalised header of its file.

    Files may differ in padding and column order, but not in their names; one
    that does is an error.  Lines are read as text and parsed with `from_csv`,
    so a line whose fields are all empty still gives its row of NULLs (the
    line-based CSV reader would drop it as blank).  Header lines, one per file,
    are the lines equal to the header.  No type is inferred: inference costs a
    full extra pass and silently turns padded numbers into NULL.  Quoted fields
    use doubled inner quotes.  Partition folders such as `load_id=7/` add their
    column after the header columns.
    """
    reader = spark.read if storage.is_file(uri) else spark.read.option("basePath", uri)
    tables: list[DataFrame] = []
    expected: list[str] = []
    for header, paths in files_by_header(spark, uri).items():
        names = normalized_names(next(csv.reader([header], delimiter=sep, quotechar='"')))
        expected = expected or names
        if set(names) != set(expected):
            raise ValueError(f"columns of {paths[0]} are {names}, those of other files {expected}")
        ddl = ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
        lines = reader.text(paths)
        extra = [c for c in lines.columns if c != "value"]
        record = F.from_csv("value", ddl, {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
        data = lines.where((F.col("value") != F.lit(header)) & (F.col("value") != F.lit("")))
        fields = [F.col("r").getField(n).alias(n) for n in expected]
        tables.append(data.select(record.alias("r"), *extra).select(*fields, *extra))
    return reduce(DataFrame.unionByName, tables)


#: A field after its tab: quoted, with inner quotes doubled, or up to the next tab.
_FIELD = r'\t("(?:[^"]|"")*+"(?=\t|$)|[^\t]*+)'


def _fields(line: Column) -> Column:
    found = F.regexp_extract_all(F.concat(F.lit("\t"), line), F.lit(_FIELD), F.lit(1))
    inner = lambda x: F.replace(F.substr(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda x: F.when(x.rlike(r'(?s)\A".*"\z') & (F.length(x) > 1), inner(x)).otherwise(x))


def parse_contents(files: DataFrame, needed: list[str], optional: list[str]) -> DataFrame:
    """Rows of tab-separated files held in the column content, each read by its own header.

    Columns: the other columns of files; complete, whether the header has each
    needed name once; then the named fields, NULL where empty or absent.  A
    file that is not complete, or has no data line, gives one row of NULLs.
    """
    keep = [c for c in files.columns if c != "content"]
    lines = F.split(F.col("content").cast("string"), "\r?\n")
    name = lambda x: F.btrim(F.regexp_replace(x, r"(?U)\s+", " "))
    read = files.select(*keep, lines.alias("_lines")).withColumn("_names", F.transform(_fields(F.col("_lines")[0]), name))
    once = [F.size(F.array_remove("_names", F.lit(n))) == F.size("_names") - 1 for n in needed]
    complete = reduce(and_, once)
    data = F.when(complete, F.filter(F.slice("_lines", F.lit(2), F.size("_lines")), lambda x: x != ""))
    rows = read.select(*keep, "_names", complete.alias("complete"), F.explode_outer(data).alias("_line"))
    rows = rows.withColumn("_fields", _fields(F.col("_line")))

    def field(n: str) -> Column:
        at = F.array_position("_names", F.lit(n))
        value = F.when(at > 0, F.get("_fields", (at - 1).cast("int")))
        return F.when(value != "", value).alias(n)

    return rows.select(*keep, "complete", F.col("_line").isNotNull().alias("has_line"), *[field(n) for n in needed + optional])
