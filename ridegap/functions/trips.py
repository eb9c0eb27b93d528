"""Expressions over trip records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ride-hail company licence codes and the operator names they stand for.
OPERATOR_NAMES = {"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"}


def operator_name(licence: Column) -> Column:
    """Operator name for a licence code, by exact text; unknown codes pass through."""
    pairs = []
    for code, name in OPERATOR_NAMES.items():
        pairs += [F.lit(code), F.lit(name)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), licence), licence)


def wall_seconds(moment: Column) -> Column:
    """Seconds, with their fraction, from 1970 to a time by the clock on the wall, in no zone."""
    days = F.datediff(F.to_date(moment), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(moment) * 3600 + F.minute(moment) * 60 + F.extract(F.lit("SECOND"), moment)


def usable_measure(value: Column) -> Column:
    """A distance or fare that is present, a number and strictly positive.

    NaN must be excluded explicitly: Spark orders NaN above every number, so ``NaN > 0``
    is true.
    """
    return value.isNotNull() & ~F.isnan(value) & (value > 0)


def present_measure(value: Column) -> Column:
    """A distance or fare that is present and a number (any sign)."""
    return value.isNotNull() & ~F.isnan(value)
