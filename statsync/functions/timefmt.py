"""Time parsing and formatting for listing dates and snapshot stamps."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from statsync.functions.text import col_of

# Date of a directory index entry, e.g. "5/22/2021   2:10 AM", read as UTC.
LISTING_DATE_TEXT = r"^\s*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s+[0-9]{1,2}:[0-9]{2}\s*[AaPp][Mm])"
LISTING_DATE_PATTERN = "M/d/yyyy h:mm a"
# Stamp of a snapshot written at a given UTC time.
SNAPSHOT_STAMP_PATTERN = "%Y%m%d_%H%M%S"


def parse_listing_date(c: Column | str) -> Column:
    """'M/d/yyyy h:mm AM|PM' (any run of spaces) as a UTC timestamp, NULL if it does not parse."""
    text = F.trim(F.regexp_replace(col_of(c), r"\s+", " "))
    text = F.regexp_replace(text, r"([0-9])([AaPp][Mm])$", "$1 $2")
    return F.try_to_timestamp(
        F.concat(F.upper(text), F.lit(" UTC")), F.lit(LISTING_DATE_PATTERN + " VV")
    )


def leading_listing_date(c: Column | str) -> Column:
    """The listing date at the start of an index entry, parsed; NULL when absent."""
    raw = F.regexp_extract(col_of(c), LISTING_DATE_TEXT, 1)
    return F.when(raw != "", parse_listing_date(raw))


def format_listing_date(c: Column | str) -> Column:
    """Render a timestamp back in listing form, in UTC."""
    utc_wall_clock = F.to_utc_timestamp(col_of(c), F.current_timezone())
    return F.date_format(utc_wall_clock, LISTING_DATE_PATTERN)


def snapshot_stamp(ts: datetime) -> str:
    """yyyyMMdd_HHmmss of a UTC time; naive times are taken as UTC."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc).strftime(SNAPSHOT_STAMP_PATTERN)
