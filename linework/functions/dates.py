"""Calendar dates of timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(time: str) -> Column:
    """The UTC calendar day of the timestamp column ``time``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(time)) / F.lit(86_400_000_000)).cast("int"))
