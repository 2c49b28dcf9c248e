"""Connections between stops over several lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["from_stop", "to_stop"]


def _rides_within_lines(links: DataFrame, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The fastest ride between any two stops of each line.

    Rides are joined to rides of the same line, which doubles the number of links that
    they may have, until none gets faster: as many joins as the longest route has binary digits.
    """
    rides = stage(links.where("from_stop != to_stop").groupBy("line_id", *PAIR).agg(F.min("stdtime").alias("ride_ms")), "rides_0")
    sums, step = None, 0
    while sums != (sums := rides.agg(F.count("*"), F.sum("ride_ms")).first()):
        step += 1
        on = rides.select("line_id", F.col("from_stop").alias("to_stop"), F.col("to_stop").alias("end"), F.col("ride_ms").alias("more_ms"))
        longer = rides.join(on, ["line_id", "to_stop"]).where("from_stop != end").select(
            "line_id", "from_stop", F.col("end").alias("to_stop"), (F.col("ride_ms") + F.col("more_ms")).alias("ride_ms"))
        rides = stage(rides.unionByName(longer).groupBy("line_id", *PAIR).agg(F.min("ride_ms").alias("ride_ms")), f"rides_{step}")
    return rides


def fastest_connections(links: DataFrame, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """For each two stops that lines join: the fewest changes, and the fastest ride with so many.

    links has line_id, from_stop, to_stop and stdtime. Stops of one name are one stop.
    Up to its last change, a journey with the fewest changes has itself the fewest. So the pairs with n + 1 changes
    are those with n, each joined to the rides of one more line, that were not reached
    before. stage(df, name) stores the pairs found with each number of changes.
    """
    direct = stage(_rides_within_lines(links, stage).groupBy(*PAIR).agg(F.min("ride_ms").alias("ride_ms")), "direct_rides")
    ride = direct.select(F.col("from_stop").alias("change"), F.col("to_stop").alias("end"), F.col("ride_ms").alias("more_ms"))
    reached = last = direct.select(*PAIR, F.lit(0).alias("n_changes"), "ride_ms")
    changes = 0
    while not last.isEmpty():
        changes += 1
        further = (last.join(ride, F.col("to_stop") == F.col("change")).where("from_stop != end")
                   .groupBy("from_stop", F.col("end").alias("to_stop")).agg(F.min(F.col("ride_ms") + F.col("more_ms")).alias("ride_ms")))
        last = stage(further.join(reached, PAIR, "left_anti").select(*PAIR, F.lit(changes).alias("n_changes"), "ride_ms"), f"changes_{changes}")
        reached = reached.unionByName(last)
    return reached
