"""Calendar expressions used across the panel and weather operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?$"


def parse_survey_date(text: Column) -> Column:
    """Read ``YYYY-MM-DD`` (optionally followed by ``T00:00:00``) as a date.

    Any other text, an impossible calendar day, or null gives null.
    """
    return F.when(text.rlike(ISO_DAY_TEXT),
                  F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def week_start(day: Column) -> Column:
    """Monday on or before the day."""
    return F.date_trunc("week", day).cast("date")


def month_start(day: Column) -> Column:
    """First day of the day's month."""
    return F.trunc(day, "month")


def iso_week(day: Column) -> Column:
    """ISO-8601 week number (weeks start Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(day)


def day_number(day: Column) -> Column:
    """Days since 1970-01-01, for range windows over dates."""
    return F.unix_date(day)
