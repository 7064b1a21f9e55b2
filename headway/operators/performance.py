"""The core model: match predictions to scheduled calls and compute delays.

Every prediction is joined to every scheduled call of the same trip and stop
(exact text, null never matches).  The schedule side, projected to the join
keys and two clock offsets, is measured first (``joins.size_checked``): when
it fits the session's broadcast limit it is broadcast and the history is
never shuffled; beyond it the join is a sort-merge join on
``(trip_id, stop_id)`` whose skewed partitions AQE splits.

Times are carried as *wall-clock seconds*: seconds since 1970-01-01 00:00 on
the local clock.  The predicted side is ``from_utc_timestamp`` of the epoch
(cheap and independent of the session zone), the scheduled side is the
service day times 86,400 plus the clock offset, so ``25:30:00`` lands at
01:30 of the next day.  A delay is one subtraction of two longs, and the
``timestamp_ntz`` columns are only built when they are selected.  Dates and
clocks are parsed after the join, so an unmatched prediction with an empty
``start_date`` does no harm, nor does a malformed clock of a call that no prediction matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway import DEFAULT_TIMEZONE
from headway.functions.time import (
    clock_seconds, hour_of_wall, service_day, try_service_day, wall_seconds, wall_to_epoch,
    wall_to_ntz,
)
from headway.operators.joins import fits_broadcast, size_checked

PERFORMANCE_COLUMNS = [
    "trip_id", "route_id", "direction_id", "stop_id", "stop_sequence", "vehicle_id",
    "schedule_relationship",
    "scheduled_arrival_timestamp", "actual_arrival_timestamp", "arrival_delay_seconds",
    "scheduled_departure_timestamp", "actual_departure_timestamp", "departure_delay_seconds",
]

# Clock offset of a call whose time is not H:MM:SS; no clock of whole numbers gives it.
MALFORMED_CLOCK = -(1 << 31)

# Extra columns ``score_predictions`` can carry besides history columns.
WALL_COLUMNS = ["scheduled_arrival_wall", "scheduled_departure_wall", "actual_arrival_wall", "scheduled_hour"]


def match_schedule(updates: DataFrame, calls: DataFrame, by_sequence: bool = False,
                   broadcast_bytes: int | None = None, broadcast: bool | None = None) -> DataFrame:
    """Inner, many-to-many join of predictions to scheduled calls.

    ``calls`` has ``trip_id, stop_id, stop_sequence`` and clock offsets.  With
    ``by_sequence`` the prediction's ``stop_sequence`` must also equal the call's.
    ``broadcast_bytes`` overrides the session's broadcast limit for the calls;
    ``broadcast`` passes a decision already made (see ``schedule_fits_broadcast``)
    so the calls are not measured again.
    """
    if broadcast is not None:
        calls = F.broadcast(calls) if broadcast else calls.hint("merge")
    elif not calls.isStreaming:
        calls = size_checked(calls, broadcast_bytes)
    if by_sequence:
        calls = calls.withColumnRenamed("stop_sequence", "scheduled_sequence")
        cond = [updates.trip_id == calls.trip_id, updates.stop_id == calls.stop_id,
                updates.stop_sequence == calls.scheduled_sequence]
        return (updates.join(calls, cond, "inner")
                .drop(calls.trip_id).drop(calls.stop_id).drop("scheduled_sequence"))
    if "stop_sequence" in calls.columns:
        calls = calls.drop("stop_sequence")
    return updates.join(calls, ["trip_id", "stop_id"], "inner")


def scheduled_offsets(raw: DataFrame, lenient: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Schedule calls as ``trip_id, stop_id, stop_sequence``, two clock offsets in seconds and columns to ``keep``.

    A malformed clock becomes ``MALFORMED_CLOCK``, so that it fails only if a prediction
    matches its call, or null with ``lenient``.
    """
    def offset(clock):
        parts = [F.split_part(F.col(clock), F.lit(":"), F.lit(n)).try_cast("int") for n in (1, 2, 3)]
        malformed = F.when(F.col(clock).isNotNull() & F.lit(not lenient), MALFORMED_CLOCK)
        return F.coalesce(clock_seconds(*parts), malformed)

    sequence = F.col("stop_sequence")
    return raw.select(
        "trip_id", "stop_id",
        (sequence.try_cast("int") if lenient else sequence.cast("int")).alias("stop_sequence"),
        offset("arrival_time").alias("arrival_offset"), offset("departure_time").alias("departure_offset"), *keep)


def anchor_schedule(joined: DataFrame, lenient: bool = False) -> DataFrame:
    """Scheduled arrival and departure as wall-clock seconds: service day plus clock offset.

    With ``lenient`` a malformed ``start_date`` gives null instead of failing.
    """
    day = try_service_day("start_date") if lenient else service_day("start_date")
    midnight = day.cast("long") * 86400

    def clock(offset):
        malformed = F.raise_error(F.concat(F.lit("malformed scheduled time of trip "), "trip_id")).cast("int")
        return F.when(F.col(offset) == MALFORMED_CLOCK, malformed).otherwise(F.col(offset))

    return joined.withColumns({
        "scheduled_arrival_wall": midnight + clock("arrival_offset"),
        "scheduled_departure_wall": midnight + clock("departure_offset"),
    })


def compute_delays(anchored: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Arrival and departure delay in wall-clock seconds; projects the model columns.

    ``extra`` names further columns to carry along (history columns, or the
    wall-clock columns of ``WALL_COLUMNS``).
    """
    return anchored.withColumns({
        "arrival_delay_seconds": F.col("actual_arrival_wall") - F.col("scheduled_arrival_wall"),
        "departure_delay_seconds": F.col("actual_departure_wall")
        - F.col("scheduled_departure_wall"),
        "scheduled_arrival_timestamp": wall_to_ntz("scheduled_arrival_wall"),
        "actual_arrival_timestamp": wall_to_ntz("actual_arrival_wall"),
        "scheduled_departure_timestamp": wall_to_ntz("scheduled_departure_wall"),
        "actual_departure_timestamp": wall_to_ntz("actual_departure_wall"),
        "scheduled_hour": hour_of_wall("scheduled_arrival_wall"),
    }).select(*PERFORMANCE_COLUMNS, *extra)


def schedule_fits_broadcast(raw_stop_times: DataFrame, broadcast_bytes: int | None = None) -> bool:
    """Measures the schedule side of the core join once: whether it fits the broadcast limit.

    Long-running jobs call this at start and pass the answer to
    ``score_predictions(broadcast=...)`` for every batch.
    """
    calls = scheduled_offsets(raw_stop_times).drop("stop_sequence")
    return fits_broadcast(calls, broadcast_bytes)


def predicted_walls(arrival: Column, departure: Column, tz: str = DEFAULT_TIMEZONE) -> list[Column]:
    """Predicted arrival and departure, given as epoch seconds, on the local wall clock."""
    return [wall_seconds(arrival, tz).alias("actual_arrival_wall"),
            wall_seconds(departure, tz).alias("actual_departure_wall")]


def score_predictions(raw_updates: DataFrame, raw_stop_times: DataFrame,
                      tz: str = DEFAULT_TIMEZONE, extra: Sequence[str] = (),
                      by_sequence: bool = False, lenient: bool = False,
                      broadcast_bytes: int | None = None,
                      broadcast: bool | None = None) -> DataFrame:
    """Join, anchor and delay in one plan: ``int_trip_performance`` plus ``extra`` columns.

    ``extra`` may name history columns (``start_date``, ``arrival_time`` ...)
    and ``WALL_COLUMNS``.  With ``lenient``, epoch 0 counts as missing and
    unparsable dates or clocks give null delays instead of failing.
    """
    extra = list(extra)
    carry = ["trip_id", "route_id", "direction_id", "start_date", "stop_id", "stop_sequence",
             "vehicle_id", "schedule_relationship"]
    carry += [c for c in extra if c not in carry and c not in WALL_COLUMNS]
    arrival = F.col("arrival_time")
    departure = F.col("departure_time")
    if lenient:
        arrival = F.nullif(arrival, F.lit(0))
        departure = F.nullif(departure, F.lit(0))
    updates = raw_updates.select(*carry, *predicted_walls(arrival, departure, tz))
    calls = scheduled_offsets(raw_stop_times, lenient)
    if not by_sequence:
        calls = calls.drop("stop_sequence")
    joined = match_schedule(updates, calls, by_sequence=by_sequence,
                            broadcast_bytes=broadcast_bytes, broadcast=broadcast)
    return compute_delays(anchor_schedule(joined, lenient=lenient), extra)


def int_trip_performance(raw_updates: DataFrame, raw_stop_times: DataFrame,
                         tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Every prediction matched to its scheduled calls, with arrival and departure delay."""
    return score_predictions(raw_updates, raw_stop_times, tz)


def int_trip_performance_by_sequence(raw_updates: DataFrame, raw_stop_times: DataFrame,
                                     tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """As ``int_trip_performance`` but also matched on stop sequence, so loops do not cross-match."""
    return score_predictions(raw_updates, raw_stop_times, tz, by_sequence=True)


def with_elapsed_delay(scored: DataFrame, tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Adds ``elapsed_delay_seconds``: predicted epoch minus the scheduled instant.

    ``scored`` must carry ``arrival_time`` and ``scheduled_arrival_wall`` (see
    ``score_predictions(extra=...)``).  Unlike the wall-clock delay it is not
    off by an hour across a daylight-saving change.
    """
    return scored.withColumn(
        "elapsed_delay_seconds",
        F.col("arrival_time") - wall_to_epoch("scheduled_arrival_wall", tz))
