"""What new service could do for today's riders: shared cars, and a timetable for a new line."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEATS = 4
MAX_WAIT_SECONDS = 600
DEPARTURES = 24
DAY_MINUTES = 1440
HOUR = 3_600_000_000
EVER = 1 << 60


def day_micros(time: Column) -> Column:
    """Microseconds since midnight by wall clock."""
    whole = F.hour(time) * 3600 + F.minute(time) * 60
    return whole.cast("long") * 1_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")


def _state(cars: Column, singles: Column, first: Column, held: Column) -> Column:
    """Cars opened, closed cars of one ride, the open car's first pickup and its rides."""
    parts = {"cars": cars, "singles": singles, "first": first, "held": held}
    return F.struct(*(c.cast("long").alias(n) for n, c in parts.items()))


def _board(s: Column, x: Column) -> Column:
    """The state after all rides of one moment."""
    joined = F.when(x["at"] <= s["first"] + MAX_WAIT_SECONDS * 1_000_000, F.least(SEATS - s["held"], x["n"])).otherwise(0)
    rest, held = x["n"] - joined, s["held"] + joined
    opened = _state(
        s["cars"] + F.ceil(rest / SEATS), s["singles"] + (held == 1).cast("long"), x["at"], F.pmod(rest - 1, F.lit(SEATS)) + 1
    )
    return F.when(rest > 0, opened).otherwise(_state(s["cars"], s["singles"], s["first"], held))


def _next_hour(s: Column, h: Column) -> Column:
    """The state after an hour, from what the hour gives once the open car has taken its share."""
    waiting = F.slice(h["early"], 1, (SEATS - s["held"]).cast("int"))
    joined = F.size(F.filter(waiting, lambda at: at <= s["first"] + MAX_WAIT_SECONDS * 1_000_000))
    run, held = F.get(h["runs"], joined), s["held"] + joined
    opened = _state(s["cars"] + run["cars"], s["singles"] + run["singles"] + (held == 1).cast("long"), run["first"], run["held"])
    return F.when(joined < h["n"], opened).otherwise(_state(s["cars"], s["singles"], s["first"], held))


def shared_rides(rides: DataFrame) -> DataFrame:
    """``do_location_id, rides, cars, shared_rides, saved_share``: rides to one zone in shared cars.

    In order of pickup, a ride joins the car opened last if that has a free seat and left at
    most ``MAX_WAIT_SECONDS`` before; else it opens another. A car from the hour before takes
    none to three rides of an hour, so each hour is worked out for these four cases on its
    own, and only one small row an hour is put in sequence: no task walks through all rides
    of a busy destination. Rides without a pickup time are left out.
    """
    timed = rides.where("pickup_datetime IS NOT NULL")
    at = F.datediff(F.to_date("pickup_datetime"), F.lit("1970-01-01").cast("date")).cast("long") * 24 * HOUR + day_micros(F.col("pickup_datetime"))
    moments = timed.groupBy("do_location_id", at.alias("at")).agg(F.count("*").alias("n"))
    hours = moments.groupBy("do_location_id", F.floor(F.col("at") / HOUR).alias("hour")).agg(
        F.sort_array(F.collect_list(F.struct("at", "n"))).alias("moments"), F.sum("n").alias("n")
    )
    early = F.flatten(F.transform(F.slice("moments", 1, SEATS - 1), lambda x: F.array_repeat(x["at"], F.least(x["n"], F.lit(SEATS)).cast("int"))))
    none = F.lit(0)
    runs = F.array(*(F.aggregate("moments", _state(none, none, F.lit(EVER), F.lit(SEATS - taken)), _board) for taken in range(SEATS)))
    hours = hours.select("do_location_id", "hour", "n", F.slice(early, 1, SEATS - 1).alias("early"), runs.alias("runs"))
    zones = hours.groupBy("do_location_id").agg(
        F.sum("n").alias("rides"), F.sort_array(F.collect_list(F.struct("hour", "n", "early", "runs"))).alias("hours")
    )
    end = zones.select("do_location_id", "rides", F.aggregate("hours", _state(none, none, none, F.lit(SEATS)), _next_hour).alias("end"))
    alone = F.col("end.singles") + (F.col("end.held") == 1).cast("long")
    return end.select(
        "do_location_id", "rides", F.col("end.cars").alias("cars"), (F.col("rides") - alone).alias("shared_rides"), (1 - F.col("end.cars") / F.col("rides")).alias("saved_share")
    )


def best_departures(riders: np.ndarray, most: int = DEPARTURES) -> tuple[list[int], int]:
    """Departures that make riders wait least in all, and the minutes that they wait.

    ``riders`` counts those who come at each minute of the day, the last at its end, where
    one departure always is. Of equally good choices one with the fewest departures is taken.
    """
    minute = np.arange(len(riders))
    count, sums = np.cumsum(riders), np.cumsum(riders * minute)
    # Waiting for a departure (column) of those who come after the one before it (row).
    wait = minute * (count - count[:, None]) - (sums - sums[:, None])
    wait[np.tril_indices(len(riders))] = np.iinfo(np.int64).max // 4
    total, before = minute * count - sums, []
    while total[-1] > 0 and len(before) < most - 1:
        options = total[:, None] + wait
        before.append(options.argmin(axis=0))
        total = options.min(axis=0)
    chosen = [len(riders) - 1]
    for previous in reversed(before):
        chosen.append(int(previous[chosen[-1]]))
    return chosen[::-1], int(total[-1])


def line_timetable(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """``do_location_id, rides, departures, mean_wait_min`` of a line from the hub to each zone.

    All dates are laid over one day. Riders are counted per minute before they meet in a
    task, so a zone has at most 1,441 rows there however many ride. Rides without a pickup
    time are left out; a zone without rides has null departures.
    """
    micros = day_micros(F.col("pickup_datetime"))
    minute = F.ceil(micros / 60_000_000)
    counted = (
        rides.where("pickup_datetime IS NOT NULL")
        .groupBy("do_location_id", minute.alias("minute"))
        .agg(F.count("*").alias("n"), F.sum(minute * 60_000_000 - micros).alias("rest"))
    )

    def timetable(rows: pd.DataFrame) -> pd.DataFrame:
        riders = np.bincount(rows["minute"], rows["n"], DAY_MINUTES + 1).astype(np.int64)
        departures, waited = best_departures(riders)
        n = int(riders.sum())
        mean = (waited + rows["rest"].sum() / 60_000_000) / n
        return pd.DataFrame({"do_location_id": rows["do_location_id"].iloc[:1], "rides": n, "departures": [departures], "mean_wait_min": mean})

    wanted = counted.join(zones.select("do_location_id").distinct(), "do_location_id", "left_semi")
    lines = wanted.groupBy("do_location_id").applyInPandas(timetable, "do_location_id long, rides long, departures array<int>, mean_wait_min double")
    found = zones.select("do_location_id").join(lines, "do_location_id", "left")
    return found.withColumn("rides", F.coalesce("rides", F.lit(0).cast("long")))
