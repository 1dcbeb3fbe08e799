"""Strict text-to-value conversion for loosely typed feeds (CSV, JSON)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# yyyy-MM-dd HH:mm:ss with an optional fraction of 1 to 6 digits.
TS_SPACE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-5][0-9]):([0-5][0-9](\.[0-9]{1,6})?)$"
# The same with a space or T between date and time, and an optional trailing Z.
TS_ISO_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-5][0-9]):([0-5][0-9](\.[0-9]{1,6})?)Z?$"


def to_double_strict(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def to_int_strict(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def _utc_from_parts(text: Column, pattern: str) -> Column:
    def part(i):
        return F.regexp_extract(text, pattern, i)

    return F.when(
        text.rlike(pattern),
        F.try_make_timestamp(
            part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
            part(4).cast("int"), part(5).cast("int"), part(6).cast("decimal(16,6)"),
            F.lit("UTC"),
        ),
    )


def to_utc_timestamp_plain(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` read as UTC; any other text gives NULL."""
    return _utc_from_parts(text, TS_SPACE_PATTERN)


def to_utc_timestamp_iso(text: Column) -> Column:
    """Also accepts ``T`` as separator and a trailing ``Z``; read as UTC."""
    return _utc_from_parts(text, TS_ISO_PATTERN)
