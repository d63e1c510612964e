"""Expressions for TIMESTAMP_NTZ columns, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    day,
    hour,
    instr,
    lit,
    make_timestamp_ntz,
    month,
    replace,
    rpad,
    when,
    year,
)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format as YYYY-MM-DDTHH:MM:SS, appending six fractional digits unless they are all zero."""
    text = replace(timestamp.cast("string"), lit(" "), lit("T"))
    dot_pos = instr(text, ".")
    return when(dot_pos > 0, rpad(text, dot_pos + 6, "0")).otherwise(text)


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate to the hour, avoiding `date_trunc`, which converts via the session time zone."""
    zero = lit(0)
    return make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), zero, zero)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")
