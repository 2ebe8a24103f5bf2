"""Helpers for calendar months, TIMESTAMP_NTZ values and strict date parsing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    lpad,
    make_timestamp_ntz,
    month,
    pmod,
    regexp_replace,
    timestamp_add,
    timestamp_diff,
    when,
)

from tillworks.functions.text import matches_fully

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def month_index(date_col: Column | str) -> Column:
    """Return the number of calendar months since year 0, for grouping and month arithmetic."""
    return F.year(date_col) * 12 + month(date_col) - 1


def format_month_index(index: Column | str) -> Column:
    """Format a month index as ``yyyy-MM``."""
    index = col(index) if isinstance(index, str) else index
    year = floor(index / 12)
    year_text = when(year.between(0, 999), lpad(year.cast("string"), 4, "0")).otherwise(
        year.cast("string")
    )
    return concat(
        year_text, lit("-"), lpad((pmod(index, 12) + 1).cast("string"), 2, "0")
    )


def format_year_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return format_month_index(month_index(date_col))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. ``date_trunc`` would shift times in the session time zone's DST gaps."""
    fields = F.year(timestamp), month(timestamp), dayofmonth(timestamp), hour(timestamp)
    return make_timestamp_ntz(*fields, lit(0), lit(0))


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the epoch, preserving sort order."""
    return timestamp_diff("MICROSECOND", expr(_EPOCH), timestamp)


def from_epoch_micros(micros: int) -> Column:
    """Convert microseconds since the epoch to a TIMESTAMP_NTZ. Inverse of ``to_epoch_micros``."""
    return timestamp_add("MICROSECOND", lit(micros), expr(_EPOCH))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date in the years 1000 to 9999, returning null for anything else."""
    return when(
        matches_fully(text, "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def parse_display_date(text: Column) -> Column:
    """Parse a date like ``parse_iso_date``, but also accept ``dd/MM/yyyy``."""
    return parse_iso_date(
        regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    )
