"""Date helpers whose results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def quarter_start(date: Column | str) -> Column:
    """Return the first day of the date's calendar quarter."""
    return F.trunc(date, "quarter")


def month_index(date: Column | str) -> Column:
    """Return a sequential month index. Subtracting two indices counts the month boundaries between their dates."""
    return F.year(date) * 12 + F.month(date)
