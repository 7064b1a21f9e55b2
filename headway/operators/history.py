"""Operators over the raw prediction history: duplicates, visits and freshness.

Grouping to few rows is done with aggregates that combine map-side, so a visit
that holds a large share of the history is reduced in each task before any
shuffle.  Operators that keep most rows shuffle them once, by trip and poll or
by trip run.  "Latest" rows are picked with ``max`` over a struct that lists
the tie-break order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.time import epoch_ntz, seconds_between
from headway.schemas import FEED_COLUMNS, HISTORY_COLUMNS, VISIT_KEYS

# Tie-break order for "the latest prediction of a visit": feed time, load
# time, then the remaining columns in table order (nulls compare lowest).
_LATEST_ORDER = ["feed_timestamp", "ingested_at"] + [
    c for c in HISTORY_COLUMNS if c not in VISIT_KEYS + ["feed_timestamp", "ingested_at"]
]


def _by_poll(history: DataFrame) -> DataFrame:
    """The history with each trip's rows of one poll in the same partition.

    These rows arrive together and differ little, so they stay side by side and take far
    less room in a shuffle than rows spread by all their columns. Grouping by any columns
    that include these three needs no other shuffle.
    """
    return history.select(*HISTORY_COLUMNS).repartition("trip_id", "start_date", "feed_timestamp")


def repeated_history_rows(history: DataFrame) -> DataFrame:
    """Each distinct 13-column row stored more than once, with its number of copies."""
    return (history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def deduplicated_history(history: DataFrame) -> DataFrame:
    """Every distinct 13-column row exactly once; rows differing only in load time stay."""
    return _by_poll(history).distinct()


def reloaded_predictions(history: DataFrame) -> DataFrame:
    """Feed rows stored under more than one load time."""
    per_load = _by_poll(history).groupBy(*FEED_COLUMNS, "ingested_at").agg(F.count(F.lit(1)).alias("n"))
    return (per_load.groupBy(*FEED_COLUMNS).agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum("n").alias("stored_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    ).where(F.col("loads") > 1))


def latest_prediction_per_visit(history: DataFrame) -> DataFrame:
    """One row per stop visit: its prediction with the greatest feed timestamp.

    Ties go to the later load, then to the greater remaining columns in table
    order.  Exact copies collapse to one.
    """
    latest = F.max(F.struct(*[F.col(c) for c in _LATEST_ORDER])).alias("latest")
    picked = history.groupBy(*VISIT_KEYS).agg(latest)
    return picked.select(*[
        F.col(c) if c in VISIT_KEYS else F.col("latest")[c].alias(c) for c in HISTORY_COLUMNS
    ])


def predictions_per_visit(history: DataFrame) -> DataFrame:
    """Per stop visit: predictions, distinct polls, first and last poll, arrival spread."""
    arrival = F.col("arrival_time")
    usable = F.when(arrival.isNotNull() & (arrival != 0), arrival)
    per_poll = history.groupBy(*VISIT_KEYS, "feed_timestamp").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(usable).alias("lo"),
        F.max(usable).alias("hi"),
    )
    return per_poll.groupBy(*VISIT_KEYS).agg(
        F.sum("n").alias("predictions"),
        F.count(F.lit(1)).alias("polls"),
        F.min("feed_timestamp").alias("first_feed_timestamp"),
        F.max("feed_timestamp").alias("last_feed_timestamp"),
        (F.max("hi") - F.min("lo")).alias("arrival_spread_seconds"),
    )


def prediction_error_by_lead_time(history: DataFrame, bucket_minutes: int = 5) -> DataFrame:
    """Arrival-prediction error against each visit's final prediction, by lead time.

    Only rows with a real arrival (not null, not 0) and a positive feed time
    are used, and rows equal but for the load time count once.  The final
    arrival of a visit is the one with the greatest feed time (then load time,
    then arrival).  One shuffle by trip run serves all steps, and keeps rows
    that differ little side by side.
    """
    used = (history
            .where(F.col("arrival_time").isNotNull() & (F.col("arrival_time") != 0)
                   & (F.col("feed_timestamp") > 0))
            .repartition("trip_id", "start_date")
            .groupBy(*FEED_COLUMNS).agg(F.max("ingested_at").alias("ingested_at")))
    final = F.max(F.struct("feed_timestamp", "ingested_at", "arrival_time")).over(Window.partitionBy(*VISIT_KEYS))
    joined = used.select("feed_timestamp", "arrival_time", final["arrival_time"].alias("final_arrival"))
    lead = F.col("final_arrival") - F.col("feed_timestamp")
    error = F.col("arrival_time") - F.col("final_arrival")
    width = bucket_minutes * 60
    scored = (joined.select(lead.alias("lead"), error.alias("error"))
              .where(F.col("lead") >= 0))
    return scored.groupBy(
        ((F.col("lead") - F.pmod(F.col("lead"), F.lit(width))) / 60).cast("long")
        .alias("lead_bucket_minutes")
    ).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg(F.col("error").cast("double")).alias("mean_error_seconds"),
        F.avg(F.abs(F.col("error")).cast("double")).alias("mean_abs_error_seconds"),
    )


def ingest_lag_by_load(history: DataFrame) -> DataFrame:
    """Per load time: rows added, feed-time range and how stale the newest prediction was."""
    ts = F.col("feed_timestamp")
    positive = F.when(ts > 0, ts)
    loads = history.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(positive).alias("min_feed_timestamp"),
        F.max(positive).alias("max_feed_timestamp"),
    )
    # The NTZ difference to the epoch, cast to whole seconds, drops any fraction.
    load_epoch = seconds_between(epoch_ntz(), F.col("ingested_at"))
    return loads.withColumn("lag_seconds", load_epoch - F.col("max_feed_timestamp"))


def feed_coverage_gaps(history: DataFrame, min_gap_seconds: int = 1800) -> DataFrame:
    """Stretches of more than ``min_gap_seconds`` between consecutive feed times.

    Consecutive distinct feed times are compared within each UTC day (at most
    86,400 values per window partition), and each day's first time against the
    previous day's last through a per-day summary, so no task sees all times.
    """
    ts = (history.where(F.col("feed_timestamp") > 0)
          .select(F.col("feed_timestamp").alias("ts")).distinct()
          .withColumn("day", F.floor(F.col("ts") / 86400)))
    within = (ts.withColumn("prev", F.lag("ts").over(Window.partitionBy("day").orderBy("ts")))
              .where(F.col("prev").isNotNull())
              .select(F.col("prev").alias("gap_start"), F.col("ts").alias("gap_end")))
    days = ts.groupBy("day").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    across = (days.withColumn("prev_last", F.lag("last").over(Window.orderBy("day")))
              .where(F.col("prev_last").isNotNull())
              .select(F.col("prev_last").alias("gap_start"), F.col("first").alias("gap_end")))
    gaps = within.unionByName(across).withColumn(
        "gap_seconds", F.col("gap_end") - F.col("gap_start"))
    return gaps.where(F.col("gap_seconds") > min_gap_seconds)


def schedule_relationship_counts_by_route(history: DataFrame) -> DataFrame:
    """Per route and schedule relationship: predictions and how many carry an arrival."""
    return history.groupBy("route_id", "schedule_relationship").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count("arrival_time").alias("with_arrival"),
    )


def zero_epoch_arrivals(history: DataFrame) -> DataFrame:
    """Per route, rows whose arrival, departure or feed time is the feed default 0."""
    def zeros(c):
        return F.sum(F.when(F.col(c) == 0, 1).otherwise(0)).cast("long")
    out = history.groupBy("route_id").agg(
        zeros("arrival_time").alias("zero_arrivals"),
        zeros("departure_time").alias("zero_departures"),
        zeros("feed_timestamp").alias("zero_feed_timestamps"),
    )
    return out.where((F.col("zero_arrivals") + F.col("zero_departures")
                      + F.col("zero_feed_timestamps")) > 0)


def distinct_vehicles_by_route_and_date(history: DataFrame) -> DataFrame:
    """Per route and written start date: predictions, distinct vehicles and trips."""
    # A trip's many predictions shrink to one row per vehicle before the distinct counts.
    pairs = history.groupBy("route_id", "start_date", "trip_id", "vehicle_id").agg(
        F.count(F.lit(1)).alias("predictions"))
    return pairs.groupBy("route_id", "start_date").agg(
        F.sum("predictions").alias("predictions"),
        F.countDistinct("vehicle_id").alias("vehicles"),
        F.countDistinct("trip_id").alias("trips"),
    )


def late_load_predictions(history: DataFrame, max_lag_seconds: int = 86400) -> DataFrame:
    """Loads with predictions loaded more than ``max_lag_seconds`` after their poll, with how many.

    A feed time of 0 or less is unknown and never late.
    """
    loaded = seconds_between(epoch_ntz(), F.col("ingested_at"))
    lag = F.when(F.col("feed_timestamp") > 0, loaded - F.col("feed_timestamp"))
    late = lag > max_lag_seconds
    return history.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(late).alias("late_predictions"),
        F.max(F.when(late, lag)).alias("greatest_lag_seconds"),
    ).where("late_predictions > 0")


def headway_regularity_by_route(history: DataFrame) -> DataFrame:
    """How evenly vehicles follow each other at a stop, per route.

    A trip arrives at a stop once a day, at the time of its latest prediction; a gap is
    the time between successive arrivals.
    """
    stop = ["route_id", "direction_id", "start_date", "stop_id"]
    known = history.where("trip_id <> '' and stop_id <> '' and start_date <> ''")
    arrivals = known.groupBy(*stop, "trip_id").agg(
        F.max(F.struct("feed_timestamp", "arrival_time"))["arrival_time"].alias("at")).where("at <> 0")
    before = F.lag("at").over(Window.partitionBy(*stop).orderBy("at"))
    gaps = arrivals.select("route_id", (F.col("at") - before).alias("gap")).where("gap is not null")
    return gaps.groupBy("route_id").agg(
        F.count("gap").alias("gaps"), F.avg("gap").alias("avg_gap_seconds"),
        F.stddev_pop("gap").alias("stddev_gap_seconds"),
    ).withColumn("gap_variation", F.try_divide("stddev_gap_seconds", "avg_gap_seconds"))


def unreported_trips_by_route_and_date(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Scheduled trips that never appear in the feed, per route and service date.

    A service runs on a date if one of its trips is reported then; all of its trips are due.
    """
    reported = history.where("start_date <> ''").select("trip_id", "start_date").distinct()
    listed = trips.select("route_id", "service_id", "trip_id").distinct()
    running = listed.select("service_id", "trip_id").join(reported, "trip_id").select(
        "service_id", "start_date").distinct()
    due = listed.join(running, "service_id").select("route_id", "start_date", "trip_id").distinct()
    seen = reported.withColumn("seen", F.lit(True))
    return due.join(seen, ["trip_id", "start_date"], "left").groupBy("route_id", "start_date").agg(
        F.count(F.lit(1)).alias("scheduled_trips"), F.count("seen").alias("reported_trips"),
    ).withColumn("unreported_trips", F.col("scheduled_trips") - F.col("reported_trips"))


def approx_distinct_vehicles_by_route(history: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per route: exact predictions and a HyperLogLog++ estimate of distinct vehicles."""
    return history.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.approx_count_distinct("vehicle_id", rsd).alias("approx_vehicles"),
    )
