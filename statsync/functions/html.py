"""Directory index pages: anchors, the first <pre> block and its entries.

An index page lists one file per entry inside a <pre> block:
"M/d/yyyy h:mm AM|PM   size <A HREF="...">name</A>", entries separated by <br>.
All parsing is regular-expression work on the JVM, so pages are parsed where
they are stored, in parallel, without a Python HTML parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statsync.functions.text import col_of, unescape_html

# One anchor element; tag names match in any case, inner text may span lines.
ANCHOR = r"(?is)<a(?:\s[^>]*)?>.*?</a\s*>"
# The opening tag's attributes and the inner text of one anchor.
ANCHOR_OPEN_TAG = r"(?is)^<a((?:\s[^>]*)?)>"
ANCHOR_INNER = r"(?is)^<a(?:\s[^>]*)?>(.*?)</a\s*>$"
# href attribute, double-quoted, single-quoted or bare.
HREF_ATTR = r"""(?is)\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))"""
# The first <pre> block (to the end of the page when it is never closed).
FIRST_PRE = r"(?is)<pre(?:\s[^>]*)?>(.*?)(?:</pre\s*>|$)"
HAS_PRE = r"(?is)<pre(?:\s[^>]*)?>"
ENTRY_SEPARATOR = r"(?i)<br\s*/?>"
PARENT_LINK_TEXT = "[To Parent Directory]"


def anchors(html: Column | str) -> Column:
    """Every anchor element of a page, in document order, as an array of strings."""
    return F.regexp_extract_all(col_of(html), F.lit(ANCHOR), F.lit(0))


def anchor_href(anchor: Column | str) -> Column:
    """href value as written, NULL when the anchor has none."""
    tag = F.regexp_extract(col_of(anchor), ANCHOR_OPEN_TAG, 1)
    has = tag.rlike(HREF_ATTR)
    value = F.coalesce(
        F.nullif(F.regexp_extract(tag, HREF_ATTR, 1), F.lit("")),
        F.nullif(F.regexp_extract(tag, HREF_ATTR, 2), F.lit("")),
        F.nullif(F.regexp_extract(tag, HREF_ATTR, 3), F.lit("")),
        F.lit(""),
    )
    return F.when(has, value)


def anchor_text(anchor: Column | str) -> Column:
    """Inner text of an anchor with nested tags removed and entities unescaped."""
    inner = F.regexp_extract(col_of(anchor), ANCHOR_INNER, 1)
    return unescape_html(F.regexp_replace(inner, r"<[^>]*>", ""))


def first_pre_block(html: Column | str) -> Column:
    """Content of the first <pre> block, NULL when the page has none."""
    h = col_of(html)
    return F.when(h.rlike(HAS_PRE), F.regexp_extract(h, FIRST_PRE, 1))


def entry_pieces(block: Column | str) -> Column:
    """Pieces of a <pre> block between <br> separators."""
    return F.split(col_of(block), ENTRY_SEPARATOR)


def first_anchor(piece: Column | str) -> Column:
    """The first anchor of an entry piece ('' when it holds none)."""
    return F.regexp_extract(col_of(piece), ANCHOR, 0)


def text_before_anchor(piece: Column | str) -> Column:
    """Entry text before its first anchor: date, time and size."""
    return F.regexp_extract(col_of(piece), r"(?is)^(.*?)<a(?:\s[^>]*)?>", 1)


def size_token(prefix: Column | str) -> Column:
    """The token just before the anchor as a bigint, NULL when it is not all digits."""
    tok = F.regexp_extract(col_of(prefix), r"(\S+)\s*$", 1)
    return F.when(tok.rlike(r"\A[0-9]+\z"), tok.try_cast("bigint"))


def is_unsafe_name(name: Column | str) -> Column:
    """Names that would escape a mirror directory if used as a key or path."""
    n = col_of(name)
    return n.contains("/") | n.contains("..")
