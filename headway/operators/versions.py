"""Scores predictions against the schedule version that was in force when they were made.

A refresh replaces the schedule, and matching all history with the newest one drops trips
that it no longer lists and scores others against times that riders never saw. Here each
trip's calls carry the time span in which their version is the one to use, so that one
equality join with a condition on the time picks the version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway import DEFAULT_TIMEZONE
from headway.operators.joins import size_checked
from headway.operators.marts import route_mart
from headway.operators.performance import anchor_schedule, compute_delays, predicted_walls, scheduled_offsets
from headway.sources.archives import complete_archives, read_schedule_stop_times

_MICROS = 1_000_000


def calls_in_force(stop_times: DataFrame, archives: DataFrame) -> DataFrame:
    """Scheduled calls of all versions, each with the span ``[since, until)`` of its trip's version.

    ``stop_times`` is in force from the start, an archive from its modification time on, for
    the trips that it lists; of archives with equal times the greatest path counts. Times
    are microseconds since 1970; null ``until`` has no end. A version that repeats a trip's
    calls unchanged only prolongs the one before, so daily refreshes add no rows.
    """
    complete = complete_archives(archives)
    times = complete.select("path", F.unix_micros("modification_time").alias("since"))
    calls = scheduled_offsets(stop_times).withColumns({"since": F.lit(-1 << 62), "path": F.lit("")})
    archived = read_schedule_stop_times(archives.join(complete.select("path"), "path", "left_semi"))
    offsets = scheduled_offsets(archived, keep=["path"]).join(times, "path")
    calls = calls.unionByName(offsets).where("trip_id is not null")
    call = ["stop_id", "arrival_offset", "departure_offset"]
    versions = calls.groupBy("trip_id", "since", "path").agg(
        F.struct(F.count(F.lit(1)), *[F.sum(F.xxhash64(F.lit(seed), *call, *[F.col(c).isNull() for c in call])
                                            .cast("decimal(38,0)")) for seed in (1, 2)]).alias("content"))
    order = Window.partitionBy("trip_id").orderBy("since", "path")
    changed = (versions.withColumn("before", F.lag("content").over(order))
               .where("before is null or before <> content")
               .withColumn("until", F.lead("since").over(order))
               .where("until is null or until > since"))
    return calls.join(changed.select("trip_id", "since", "path", "until"), ["trip_id", "since", "path"]).select(
        "trip_id", *call, "since", "until")


def score_by_schedule_in_force(updates: DataFrame, stop_times: DataFrame, archives: DataFrame,
                               tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """The five measures per route, each prediction scored by the schedule in force at its feed time.

    Predictions whose trip no version lists by then drop out. Archives that lack a required
    member are no versions.
    """
    calls = size_checked(calls_in_force(stop_times, archives)).alias("c")
    made = F.col("feed_timestamp") * _MICROS
    predicted = updates.select("trip_id", "route_id", "direction_id", "start_date", "stop_id", "stop_sequence",
                               "vehicle_id", "schedule_relationship", made.alias("made"),
                               *predicted_walls(F.col("arrival_time"), F.col("departure_time"), tz)).alias("p")
    matched = predicted.join(calls, (F.col("p.trip_id") == F.col("c.trip_id"))
                             & (F.col("p.stop_id") == F.col("c.stop_id"))
                             & (F.col("made") >= F.col("since"))
                             & (F.col("until").isNull() | (F.col("made") < F.col("until"))))
    matched = matched.select("p.*", "arrival_offset", "departure_offset")
    return route_mart(compute_delays(anchor_schedule(matched)))
