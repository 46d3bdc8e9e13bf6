"""Strict date parsing, and UTC calendar arithmetic that ignores the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_YEAR = "(?!0000)[0-9]{4}"
DATE_PATTERN = rf"\A{_YEAR}-[0-9][0-9]-[0-9][0-9]\z"
TIMESTAMP_PATTERN = (
    rf"\A{_YEAR}-[0-9][0-9]-[0-9][0-9] [0-9][0-9]:[0-9][0-9]:[0-9][0-9]\z"
)

# Date formats in the legacy export: name -> (regex, Spark datetime pattern).
LEGACY_DATE_FORMATS = {
    "YYYY-MM-DD": (rf"\A{_YEAR}-[0-9][0-9]?-[0-9][0-9]?\z", "yyyy-M-d"),
    "DD-Mon-YYYY": (rf"\A[0-9][0-9]?-[A-Za-z]{{3}}-{_YEAR}\z", "d-MMM-yyyy"),
    "Month DD, YYYY": (rf"\A[A-Za-z]{{3,9}} [0-9][0-9]?, {_YEAR}\z", "MMMM d, yyyy"),
    "MM/DD/YYYY": (rf"\A[0-9][0-9]?/[0-9][0-9]?/{_YEAR}\z", "M/d/yyyy"),
}


def parse_timestamp(column: str) -> Column:
    """Parse a strict ``YYYY-MM-DD HH:MM:SS`` string as a UTC timestamp; null if invalid."""
    # Subtract TIMESTAMP_NTZ values so that the result is independent of the session time zone.
    seconds = F.expr(
        f"bigint(try_cast({column} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01')"
    )
    return F.when(F.col(column).rlike(TIMESTAMP_PATTERN), F.timestamp_seconds(seconds))


def parse_date(column: str) -> Column:
    """Parse a strict ``YYYY-MM-DD`` string as a date; null if invalid."""
    text = F.col(column)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_legacy_date(text: Column) -> Column:
    """Parse a trimmed string in any legacy date format; null if invalid.

    The regex is checked first because a failed parse costs an exception per row.
    """
    parsed_dates = [
        F.when(text.rlike(regex), F.try_to_date(text, date_format))
        for regex, date_format in LEGACY_DATE_FORMATS.values()
    ]
    return F.coalesce(*parsed_dates)


def detect_legacy_date_format(text: Column) -> Column:
    """Return the name of the legacy date format whose regex matches a trimmed string, or null."""
    return F.coalesce(
        *[
            F.when(text.rlike(regex), name)
            for name, (regex, _) in LEGACY_DATE_FORMATS.items()
        ]
    )


def epoch_day(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date as days since 1970-01-01."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date."""
    return F.date_from_unix_date(epoch_day(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, 3600))


def is_before(timestamp: Column | str, cutoff_date: date) -> Column:
    """Return whether a timestamp is before the start of ``cutoff_date`` in UTC."""
    return utc_date(timestamp) < date_literal(cutoff_date)


def date_literal(value: date) -> Column:
    """Return a date literal that is unaffected by time zone conversion."""
    return F.lit(value.isoformat()).cast("date")


def month_label(date_col: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring(date_col.cast("string"), 1, 7)
