"""UTC calendar fields computed from epoch seconds.

Every field is derived arithmetically from the instant, so results do not depend
on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts: Column) -> Column:
    """Whole UTC epoch seconds of a timestamp; the fraction is dropped (floor)."""
    return F.unix_seconds(ts)


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 in UTC (floor, so pre-1970 instants work too)."""
    return F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(utc_day_number(ts))


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return (F.pmod(F.unix_seconds(ts), F.lit(86400)) / F.lit(3600)).cast("int")


def utc_day_of_week(ts: Column) -> Column:
    """1 for Sunday through 7 for Saturday, in UTC (1970-01-01 was a Thursday)."""
    return (F.pmod(utc_day_number(ts) + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The instant the UTC hour containing ``ts`` began."""
    return F.timestamp_seconds(F.unix_seconds(ts) - F.pmod(F.unix_seconds(ts), F.lit(3600)))


def utc_timestamp_of_date(d: Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86400))
