"""Expressions over timetable text: service hours, peak periods and headway rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday peak service hours (inclusive): morning 7-9 and evening 16-19.
PEAK_HOURS = [7, 8, 9, 16, 17, 18, 19]


def leading_integer(time_text: Column) -> Column:
    """The text before the first ``:`` (all of it if none), spaces trimmed, as an int.

    Null when it is not an integer (``TBD``, empty, null).
    """
    return F.trim(F.substring_index(time_text, ":", 1)).try_cast("int")


def service_minutes(time_text: Column) -> Column:
    """Minutes after the service day's midnight for ``H:MM[:SS]`` text (hours may pass
    24, so a trip at ``25:10:00`` sorts after one at ``23:50:00``); null if unparsable."""
    minutes = F.get(F.split(time_text, ":"), F.lit(1))
    return leading_integer(time_text) * 60 + F.trim(minutes).try_cast("int")


def clock_seconds(time_text: Column) -> Column:
    """Seconds after the service day's midnight for ``H:MM:SS`` text; null if unreadable."""
    parts = F.split(F.when(F.trim(time_text).rlike(r"^\d{1,6}:[0-5]\d:[0-5]\d$"), F.trim(time_text)), ":")
    hours, minutes, seconds = (F.get(parts, F.lit(i)).cast("int") for i in range(3))
    return hours * 3600 + minutes * 60 + seconds


def service_hour(time_text: Column) -> Column:
    """Hour of a GTFS service time modulo 24: ``25:30:00`` -> 1, `` 7:05:00`` -> 7."""
    return F.pmod(leading_integer(time_text), F.lit(24))


def is_peak(hour: Column, peak_hours: list[int] | None = None) -> Column:
    """True for peak hours; false for other and null hours."""
    return F.coalesce(hour.isin(peak_hours or PEAK_HOURS), F.lit(False))


def sequence_number(seq_text: Column) -> Column:
    """A stop or shape sequence read as an integer, null when it is not one."""
    return F.trim(seq_text).try_cast("int")


def headway_minutes(hours: Column, trips: Column) -> Column:
    """``60 * hours / trips`` rounded to one decimal, exact halves to the even digit.

    Computed in integers as ``round_half_even(600 * hours / trips) / 10`` so that ties
    such as 60 / 48 = 1.25 are recognised exactly (giving 1.2). Null when ``trips`` is
    zero or null.
    """
    num = F.lit(600) * hours.cast("long")
    den = F.when(trips.cast("long") > 0, trips.cast("long"))
    rem = F.pmod(num, den)
    quo = ((num - rem) / den).cast("long")
    twice = rem * 2
    rounded = (
        F.when(twice > den, quo + 1)
        .when((twice == den) & (F.pmod(quo, F.lit(2)) == 1), quo + 1)
        .otherwise(quo)
    )
    return F.when(den > 0, rounded / F.lit(10.0))
