"""Next month's rides per destination and day."""

from __future__ import annotations

import datetime
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def demand_forecast(rides: DataFrame, since: datetime.date, start: datetime.date, end: datetime.date) -> DataFrame:
    """``do_location_id, ride_date, expected_rides, actual_rides`` from ``start`` to before ``end``.

    A destination's mean rides per day from ``since`` to before ``start`` are multiplied by
    how much busier the weekday is than others over all destinations, which holds more rides
    than any one of them and so follows chance less. Every destination with a ride in that
    time has a row for each date. Later rides only give ``actual_rides``.
    """
    daily = rides.groupBy("do_location_id", F.to_date("pickup_datetime").alias("ride_date")).agg(F.count("*").alias("n"))
    past = daily.where((F.col("ride_date") >= F.lit(since)) & (F.col("ride_date") < F.lit(start)))
    days = (start - since).days
    means = past.groupBy("do_location_id").agg((F.sum("n") / days).alias("mean"))

    # At most seven rows, however many rides there are.
    on_weekday = {r.weekday: r.n for r in past.groupBy(F.weekday("ride_date").alias("weekday")).agg(F.sum("n").alias("n")).collect()}
    weekdays = Counter((since + datetime.timedelta(days=i)).weekday() for i in range(days))
    per_day = sum(on_weekday.values()) / days

    def share(date: datetime.date) -> float:
        """How busy the date's weekday is, beside the mean day."""
        n = weekdays[date.weekday()]
        return on_weekday.get(date.weekday(), 0) / n / per_day if n and per_day else 1.0

    month = [start + datetime.timedelta(days=i) for i in range((end - start).days)]
    each = F.array(*(F.struct(F.lit(d).alias("ride_date"), F.lit(share(d)).alias("share")) for d in month))
    expected = means.select("do_location_id", "mean", F.inline(each))
    actual = daily.where((F.col("ride_date") >= F.lit(start)) & (F.col("ride_date") < F.lit(end)))
    return expected.join(actual, ["do_location_id", "ride_date"], "left").select(
        "do_location_id", "ride_date", (F.col("mean") * F.col("share")).alias("expected_rides"), F.coalesce("n", F.lit(0).cast("long")).alias("actual_rides")
    )
