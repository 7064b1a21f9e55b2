"""Changing vehicles: connections that riders miss, and stops close enough to walk between."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway import DEFAULT_TIMEZONE
from headway.operators.history import latest_prediction_per_visit
from headway.operators.performance import score_predictions
from headway.schemas import VISIT_KEYS

MAX_WAIT_SECONDS = 600
MAX_WALK_METRES = 400.0
EARTH_METRES = 6_371_000.0


def missed_connections(updates: DataFrame, stop_times: DataFrame, max_wait_seconds: int = MAX_WAIT_SECONDS,
                       tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Scheduled connections per pair of routes and stop, and how many were missed.

    An arrival connects to the first departure of every other route and direction that the
    schedule has at that stop within ``max_wait_seconds``; it is missed if that vehicle left
    before the first one came. Both are taken from each visit's latest prediction. Departures
    are looked up by stop and stretch of time, so a busy stop spreads over many tasks.
    """
    scored = score_predictions(latest_prediction_per_visit(updates), stop_times, tz, by_sequence=True,
                               extra=["start_date", "arrival_time", "departure_time", "scheduled_arrival_wall",
                                      "scheduled_departure_wall"])
    visit = [*VISIT_KEYS, "route_id", "direction_id", "scheduled_arrival_wall", "scheduled_departure_wall",
             "arrival_time", "departure_time"]
    calls = scored.select(visit).distinct()
    width = max_wait_seconds + 1

    def stretch(wall):
        return F.floor(F.col(wall) / width)

    arrivals = (calls.where("scheduled_arrival_wall is not null and arrival_time <> 0")
                .select("stop_id", F.col("route_id").alias("from_route_id"), "arrival_time",
                        F.col("scheduled_arrival_wall").alias("due"), F.xxhash64(*visit).alias("visit"),
                        F.explode(F.array(stretch("scheduled_arrival_wall"), stretch("scheduled_arrival_wall") + 1))
                        .alias("stretch")))
    departures = (calls.where("scheduled_departure_wall is not null and departure_time <> 0")
                  .groupBy("stop_id", F.col("route_id").alias("to_route_id"), "direction_id",
                           F.col("scheduled_departure_wall").alias("leaves"))
                  .agg(F.max("departure_time").alias("left_at")).withColumn("stretch", stretch("leaves")))
    wait = F.col("leaves") - F.col("due")
    first = (arrivals.join(departures, ["stop_id", "stretch"])
             .where((F.col("from_route_id") != F.col("to_route_id")) & wait.between(0, max_wait_seconds))
             .groupBy("from_route_id", "to_route_id", "stop_id", "direction_id", "visit", "due", "arrival_time")
             .agg(F.min_by("left_at", "leaves").alias("left_at")))
    return first.groupBy("from_route_id", "to_route_id", "stop_id").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_if(F.col("left_at") < F.col("arrival_time")).alias("missed_connections"))


def stops_within_walking_distance(stops: DataFrame, max_metres: float = MAX_WALK_METRES) -> DataFrame:
    """Ordered pairs of different stops (``stg_stops``) at most ``max_metres`` apart, with their distance.

    Stops are points in space, in cubes as wide as the straight line that spans the longest
    walk. Partners then lie in the same or a neighbouring cube everywhere on earth, also at
    the poles and the 180th meridian. If a stop has several rows, the least distance counts.
    """
    angle = min(max_metres / EARTH_METRES, math.pi)
    width = max(2 * EARTH_METRES * math.sin(angle / 2), 1.0)
    lat, lon = F.radians("stop_lat"), F.radians("stop_lon")
    places = (stops.where("stop_id is not null and stop_lat is not null and stop_lon is not null")
              .select("stop_id", (F.cos(lat) * F.cos(lon) * EARTH_METRES).alias("x"),
                      (F.cos(lat) * F.sin(lon) * EARTH_METRES).alias("y"), (F.sin(lat) * EARTH_METRES).alias("z"))
              .distinct().withColumns({f"cube_{a}": F.floor(F.col(a) / width) for a in "xyz"}))
    cube = ["cube_x", "cube_y", "cube_z"]
    around = places.select(F.col("stop_id").alias("to_stop_id"), *[F.col(a).alias(f"to_{a}") for a in "xyz"], *cube)
    for axis in cube:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    apart = F.sqrt(sum((F.col(a) - F.col(f"to_{a}")) ** 2 for a in "xyz"))
    distance = 2 * EARTH_METRES * F.asin(F.least(apart / (2 * EARTH_METRES), F.lit(1.0)))
    return (places.withColumnRenamed("stop_id", "from_stop_id").join(around, cube)
            .where("from_stop_id <> to_stop_id").withColumn("distance_metres", distance)
            .where(F.col("distance_metres") <= max_metres)
            .groupBy("from_stop_id", "to_stop_id").agg(F.min("distance_metres").alias("distance_metres")))
