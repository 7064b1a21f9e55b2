"""Staging models: type the raw tables without dropping or merging rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from headway import DEFAULT_TIMEZONE
from headway.functions.time import clock_part, epoch_to_local, to_double, to_int


def stg_trip_updates(raw: DataFrame, tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Prediction history with the three epoch columns as local wall-clock times.

    ``arrival_time``, ``departure_time`` and ``feed_timestamp`` become
    ``arrival_timestamp``, ``departure_timestamp`` and ``feed_timestamp`` in
    ``tz``; the other ten columns pass through unchanged.
    """
    return raw.select(
        "trip_id", "route_id", "direction_id", "start_date", "start_time", "vehicle_id",
        "stop_id", "stop_sequence",
        epoch_to_local("arrival_time", tz).alias("arrival_timestamp"),
        epoch_to_local("departure_time", tz).alias("departure_timestamp"),
        epoch_to_local("feed_timestamp", tz).alias("feed_timestamp"),
        "schedule_relationship", "ingested_at",
    )


def stg_stop_times(raw: DataFrame) -> DataFrame:
    """Scheduled calls with an integer sequence and clock texts split into parts.

    Hours above 23 are kept, so ``25:30:00`` gives 25, 30, 0.
    """
    return raw.select(
        "trip_id", "stop_id",
        to_int("stop_sequence").alias("stop_sequence"),
        clock_part("arrival_time", 1).alias("arrival_hour"),
        clock_part("arrival_time", 2).alias("arrival_minute"),
        clock_part("arrival_time", 3).alias("arrival_second"),
        clock_part("departure_time", 1).alias("departure_hour"),
        clock_part("departure_time", 2).alias("departure_minute"),
        clock_part("departure_time", 3).alias("departure_second"),
    )


def stg_stops(raw: DataFrame) -> DataFrame:
    """The six stop columns the models use, coordinates as doubles."""
    return raw.select(
        "stop_id", "stop_name",
        to_double("stop_lat").alias("stop_lat"),
        to_double("stop_lon").alias("stop_lon"),
        "municipality", "wheelchair_boarding",
    )


def stg_trips(raw: DataFrame) -> DataFrame:
    """The five declared trip columns, direction as an integer."""
    return raw.select(
        "trip_id", "route_id", "service_id", "trip_headsign",
        to_int("direction_id").alias("direction_id"),
    )
