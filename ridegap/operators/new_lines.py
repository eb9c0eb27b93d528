"""Proposals for new bus lines from the hub through adjoining zones.

All tables here have at most one row per zone, pair of adjoining zones, or zone of a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.operators.demand import HUB_ZONE
from ridegap.session import materialize

FEET_PER_MILE = 5280
MAX_MILES = 15.0
MAX_LINES = 5
# Steps are measured in whole millionths of a foot, so that equally long chains tie exactly.
UNITS_PER_FOOT = 1_000_000
PROPOSAL = "line_rank int, location_ids array<bigint>, length_miles double, gained_trips bigint, gained_zones bigint"


def shortest_chains(centroids: DataFrame, adjoining: DataFrame, hub_id: int = HUB_ZONE, max_miles: float = MAX_MILES) -> DataFrame:
    """``location_id, length, ids``: the shortest chain of adjoining zones from the hub to each zone.

    A step is as long as the line between the two centroids. Of equally short chains, the one
    with the first list of ids counts. Each pass adds a step to the chains found by the last.
    """
    ends = centroids.where("cx IS NOT NULL AND cy IS NOT NULL").select("location_id", "cx", "cy")
    others = ends.select(F.col("location_id").alias("near_id"), F.col("cx").alias("_x"), F.col("cy").alias("_y"))
    feet = F.sqrt((F.col("cx") - F.col("_x")) ** 2 + (F.col("cy") - F.col("_y")) ** 2)
    steps = adjoining.join(ends, "location_id").join(others, "near_id")
    steps = materialize(steps.select("location_id", "near_id", F.round(feet * UNITS_PER_FOOT).cast("long").alias("step")))
    start = F.struct(F.lit(0).cast("long").alias("length"), F.array("location_id").alias("ids"))
    chains = newest = materialize(ends.where(F.col("location_id") == hub_id).select("location_id", start.alias("chain")))
    longer = F.struct((F.col("chain.length") + F.col("step")).alias("length"), F.concat("chain.ids", F.array("near_id")).alias("ids"))
    while not newest.isEmpty():
        further = newest.join(steps, "location_id").select(F.col("near_id").alias("location_id"), longer.alias("chain"))
        further = further.where(F.col("chain.length") <= max_miles * FEET_PER_MILE * UNITS_PER_FOOT)
        best = materialize(chains.unionByName(further).groupBy("location_id").agg(F.min("chain").alias("chain")))
        newest = best.join(chains, ["location_id", "chain"], "left_anti")
        chains = best
    return chains.select("location_id", "chain.*")


def line_proposals(chains: DataFrame, deserts: DataFrame, hub_id: int = HUB_ZONE, max_lines: int = MAX_LINES) -> DataFrame:
    """The lines that add the most trips to transit deserts, each beyond those chosen before.

    Of equal gains the shortest line is chosen, then the one with the smallest end zone. One
    row per choice passes through the driver.
    """
    candidates = chains.where(F.col("location_id") != hub_id)
    stops = candidates.select("location_id", "length", "ids", F.explode("ids").alias("do_location_id")).distinct()
    missed = materialize(stops.join(deserts.select("do_location_id", "trip_count"), "do_location_id"))
    chosen = []
    while len(chosen) < max_lines:
        gains = missed.groupBy("location_id", "length", "ids").agg(F.sum("trip_count").alias("trips"), F.count(F.lit(1)).alias("zones"))
        best = gains.where("trips > 0").orderBy(F.desc("trips"), "length", "location_id").first()
        if best is None:
            break
        chosen.append((len(chosen) + 1, best.ids, best.length / UNITS_PER_FOOT / FEET_PER_MILE, best.trips, best.zones))
        missed = missed.where(~F.col("do_location_id").isin(best.ids))
    return chains.sparkSession.createDataFrame(chosen, PROPOSAL)
