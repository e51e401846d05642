"""Date arithmetic in whole calendar months."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one across year boundaries."""
    return F.year(date) * 12 + F.month(date) - 1


def calendar_months_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the calendar months between two dates, ignoring the day of month: 31 January to 1 February is 1."""
    return month_index(end_date) - month_index(start_date)


def tenure_months() -> Column:
    """Count the calendar months from subscription start to the observation date. The result can be negative."""
    return calendar_months_between("issuing_date", "obs_date")


def add_months_iteratively(date: Column, n_months: Column) -> Column:
    """Add ``n_months`` to a date, one month at a time.

    End-of-month clamping carries forward: 31 January becomes 28 February and then 28 March.
    """
    return F.aggregate(
        F.array_repeat(F.lit(1), n_months),
        date,
        lambda acc, step: F.add_months(acc, step),
    )


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
