"""Which airports the route network connects, and how."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["origin_airport", "destination_airport"]


def airport_connections(route: DataFrame) -> DataFrame:
    """Per pair of connected airports, the fewest flights and the shortest way with that many.

    Ways grow by one flight a step, from the pairs found in the step before
    only: the start of a way with the fewest flights has the fewest itself.
    Steps end with the longest such way; each is one join on the airport
    where the ways so far end, and is checkpointed.
    """
    shortest = F.min("distance_km").cast("bigint").alias("distance_km")
    legs = route.where("origin_airport != destination_airport").groupBy(*PAIR).agg(shortest).checkpoint()
    onward = legs.toDF("via", "destination_airport", "leg_km")
    newest = found = legs.select(*PAIR, F.lit(1).alias("flights"), "distance_km")
    while not newest.isEmpty():
        longer = (
            newest.withColumnRenamed("destination_airport", "via")
            .join(onward, "via")
            .where("origin_airport != destination_airport")
            .groupBy(*PAIR)
            .agg(
                (F.first("flights") + 1).alias("flights"),
                F.min(F.col("distance_km") + F.col("leg_km")).alias("distance_km"),
            )
        )
        newest = longer.join(found, PAIR, "left_anti").checkpoint()
        found = found.unionByName(newest)
    return found
