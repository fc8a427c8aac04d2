"""Helpers for timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc` and `timestamp_diff` use the session time zone and are off by an hour around its
daylight saving transitions. These functions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelscope.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def start_of_hour(timestamp: ColumnOrName) -> Column:
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def start_of_minute(timestamp: ColumnOrName) -> Column:
    return start_of_hour(timestamp) + F.make_dt_interval(mins=F.minute(timestamp))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional days from `start` to `end`, at whole-second precision."""
    return (as_column(end) - as_column(start)).cast("bigint") / SECONDS_PER_DAY
