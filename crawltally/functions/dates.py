"""Capture date parts from a ``WARC-Date`` value.

The date is taken as written: when the value begins with ``yyyy-MM-dd`` and
that is a real calendar date, those digits are the year, month and day,
whatever time or offset follows, so no time-zone shift can move the day.
Anything else (``2024-02-30``, a bare ``2024``, ``bad``, null) gives nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def capture_date(warc_date: Column | str) -> Column:
    """The calendar date at the start of a ``WARC-Date`` value, or null."""
    v = F.col(warc_date) if isinstance(warc_date, str) else warc_date
    return F.when(
        v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        F.try_to_date(F.substring(v, 1, 10), "yyyy-MM-dd"),
    )


def date_part_columns(warc_date: Column | str) -> list[Column]:
    """``year``, ``month`` and ``day`` integer columns from a ``WARC-Date``."""
    d = capture_date(warc_date)
    return [
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
    ]


def capture_time(date: Column | str) -> Column:
    """A ``WARC-Date`` as an instant, in UTC unless it has an offset; null
    without a valid date and time of day."""
    d = F.col(date) if isinstance(date, str) else date
    full = d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?([Zz]|[+-][0-9]{2}:?[0-9]{2})?$")
    zoned = F.when(d.rlike(r"([Zz]|[+-][0-9]{2}:?[0-9]{2})$"), F.regexp_replace(F.upper(d), r"([0-9]{2})([0-9]{2})$", "$1:$2")).otherwise(F.concat(d, F.lit("Z")))
    return F.when(full, F.upper(zoned).try_cast("timestamp"))
