"""Directory index pages to file listings.

Pages are parsed where they are stored: the first <pre> block is split at
<br> into entries, each entry's anchor gives the name, the token before it the
size and the leading text the date.  Pages stored twice under one page_id are
copies, so results are keyed by page_id and copies collapse in the aggregates.

To find the current page of a directory the latest page is picked with one
struct maximum per URL that carries the HTML along; Spark keeps only the best
page per URL in every task before the shuffle, so old pages never travel.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statsync.functions import html as H
from statsync.functions.text import last_path_segment
from statsync.functions.timefmt import leading_listing_date

DEFAULT_SUFFIXES = (".txt", ".Current", ".AllData")


def anchor_rows(pages: DataFrame) -> DataFrame:
    """Every anchor of every page in document order: page_id, pos (from 1), href, text."""
    exploded = pages.select("page_id", F.posexplode(H.anchors("html")).alias("p", "a"))
    rows = exploded.select(
        "page_id",
        (F.col("p") + 1).cast("int").alias("pos"),
        H.anchor_href("a").alias("href"),
        H.anchor_text("a").alias("text"),
    )
    return rows.dropDuplicates(["page_id", "pos"])


def raw_entries(pages: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Entries of each page's first <pre> block that hold an anchor, before exclusions.

    Columns: page_id, url, (extra), pos, href, name (unescaped), size, last_modified.
    """
    extra = list(extra)
    pieces = pages.select(
        "page_id", "url", *extra,
        F.posexplode(H.entry_pieces(H.first_pre_block("html"))).alias("pos", "piece"),
    )
    with_anchor = pieces.withColumn("anchor", H.first_anchor("piece")).where(F.col("anchor") != "")
    prefix = H.text_before_anchor("piece")
    return with_anchor.select(
        "page_id", "url", *extra, "pos",
        H.anchor_href("anchor").alias("href"),
        H.anchor_text("anchor").alias("name"),
        H.size_token(prefix).alias("size"),
        leading_listing_date(prefix).alias("last_modified"),
    )


def is_directory_link() -> F.Column:
    """The parent link and subdirectory links are not file entries."""
    href = F.coalesce(F.col("href"), F.lit(""))
    return href.endswith("/") | (F.col("name") == H.PARENT_LINK_TEXT)


def unsafe_names(pages: DataFrame) -> DataFrame:
    """Entries whose name would escape the mirror directory: page_id, url, name."""
    entries = raw_entries(pages).where(~is_directory_link() & H.is_unsafe_name("name"))
    return entries.groupBy("page_id", "name").agg(F.max("url").alias("url")).select(
        "page_id", "url", "name"
    )


def index_listing(pages: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """One row per (page_id, name): the page's files with size and date; a repeated name keeps its last entry."""
    extra = list(extra)
    entries = raw_entries(pages, extra).where(~is_directory_link() & ~H.is_unsafe_name("name"))
    last = F.max(F.struct("pos", "url", *extra, "size", "last_modified")).alias("e")
    return entries.groupBy("page_id", "name").agg(last).select(
        "page_id", F.col("e.url").alias("url"), *[F.col(f"e.{c}").alias(c) for c in extra],
        "name", F.col("e.size").alias("size"), F.col("e.last_modified").alias("last_modified"),
    )


def latest_pages(pages: DataFrame) -> DataFrame:
    """The current page of every URL: greatest fetched_at, a tie to the greater page_id."""
    best = F.max(F.struct("fetched_at", "page_id", "html")).alias("best")
    return pages.groupBy("url").agg(best).select(
        "url",
        F.col("best.page_id").alias("page_id"),
        F.col("best.fetched_at").alias("fetched_at"),
        F.col("best.html").alias("html"),
        last_path_segment("url").alias("directory"),
    )


def entry_counts(pages: DataFrame) -> DataFrame:
    """Per page_id: url, listed files (index_listing rows) and anchors anywhere in the page."""
    distinct_pages = pages.groupBy("page_id").agg(
        F.max("url").alias("url"), F.max(F.size(H.anchors("html"))).alias("n_anchors")
    )
    n_entries = index_listing(pages).groupBy("page_id").agg(F.count(F.lit(1)).alias("n_entries"))
    return (
        distinct_pages.join(n_entries, "page_id", "left")
        .select("page_id", "url", F.coalesce("n_entries", F.lit(0)).cast("bigint").alias("n_entries"),
                F.coalesce("n_anchors", F.lit(0)).cast("bigint").alias("n_anchors"))
    )


def suffix_filter(listing: DataFrame, suffixes: Iterable[str] | None = DEFAULT_SUFFIXES) -> DataFrame:
    """Keep names ending with an allowed suffix, case-sensitively; None keeps every name."""
    if suffixes is None:
        return listing
    cond = None
    for s in suffixes:
        c = F.col("name").endswith(s)
        cond = c if cond is None else cond | c
    return listing.where(cond) if cond is not None else listing.limit(0)


def current_listing(pages: DataFrame, suffixes: Iterable[str] | None = None) -> DataFrame:
    """Entries of each URL's latest page: url, directory, page_id, name, size, last_modified."""
    latest = latest_pages(pages)
    return suffix_filter(index_listing(latest, extra=["directory"]), suffixes)


def listing_guard(pages: DataFrame) -> DataFrame:
    """Per URL: its latest page, how many entries it lists and whether it is blocked (none)."""
    latest = latest_pages(pages)
    counts = index_listing(latest).groupBy("page_id").agg(F.count(F.lit(1)).alias("n"))
    return latest.select("url", "page_id").join(counts, "page_id", "left").select(
        "url", "page_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_entries"),
        (F.coalesce("n", F.lit(0)) == 0).alias("blocked"),
    )
