"""Date expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, trunc

SECONDS_PER_DAY = 86400


def utc_date(epoch_seconds: str) -> Column:
    """Convert a column of epoch seconds to a UTC date."""
    return expr(
        f"date_from_unix_date(try_cast(floor({epoch_seconds} / {SECONDS_PER_DAY}) AS int))"
    )


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month, a cheaper grouping key than the formatted label."""
    return trunc(date, "month")


def month_label(date: Column | str) -> Column:
    """Format a date as 'yyyy-MM'."""
    return date_format(date, "yyyy-MM")
