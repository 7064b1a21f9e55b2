"""Marts: the five on-time measures over scored predictions, by many keys.

Each function takes the raw history and schedule calls, scores them with
``score_predictions`` and groups the measures.  Nothing is deduplicated:
every re-prediction, repeated load and loop match counts, as in the core
model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway import DEFAULT_TIMEZONE, EARLY_SECONDS, LATE_SECONDS
from headway.functions.rounding import round_ratio
from headway.functions.time import service_day
from headway.operators.measures import (
    delay_counts, exact_percentiles, measured, on_time_measures,
)
from headway.operators.performance import score_predictions, with_elapsed_delay


def order_worst_first(mart: DataFrame, key: str = "route_id") -> DataFrame:
    """Sorts by the rounded on-time share, ascending, ties by ``key``."""
    return mart.orderBy(F.col("pct_on_time").asc_nulls_first(), F.col(key).asc_nulls_first())


def order_by_hour(mart: DataFrame) -> DataFrame:
    """Sorts by scheduled hour, ascending."""
    return mart.orderBy("scheduled_hour")


def route_mart(perf: DataFrame, delay: str = "arrival_delay_seconds") -> DataFrame:
    """The five measures per route of a scored table, worst first."""
    return order_worst_first(on_time_measures(perf, ["route_id"], delay))


def hour_mart(perf: DataFrame) -> DataFrame:
    """The five measures per scheduled hour of a scored table (with ``scheduled_hour``), by hour."""
    return order_by_hour(on_time_measures(perf, ["scheduled_hour"]))


def on_time_performance_by_route(updates: DataFrame, stop_times: DataFrame,
                                 tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Per route: stop events, mean and median delay, on-time count and share."""
    return route_mart(score_predictions(updates, stop_times, tz))


def on_time_performance_by_hour(updates: DataFrame, stop_times: DataFrame,
                                tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Per scheduled hour of day (25:30:00 falls in hour 1): the five measures."""
    return hour_mart(score_predictions(updates, stop_times, tz, extra=["scheduled_hour"]))


def _service_date():
    return F.date_from_unix_date(service_day("start_date"))


def on_time_by_keys(updates: DataFrame, stop_times: DataFrame, keys, derived=None,
                    tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """The five measures grouped by ``keys``; ``derived`` maps new key names to columns."""
    scored = score_predictions(updates, stop_times, tz, extra=["start_date", "scheduled_hour"])
    if derived:
        scored = scored.withColumns(derived)
    return on_time_measures(scored, keys)


def on_time_by_route_and_hour(updates, stop_times, tz=DEFAULT_TIMEZONE):
    """Route-by-hour grid of the five measures."""
    return on_time_by_keys(updates, stop_times, ["route_id", "scheduled_hour"], None, tz)


def on_time_by_route_and_daypart(updates, stop_times, tz=DEFAULT_TIMEZONE):
    """The five measures per route and reported day part of the scheduled hour.

    Day parts are those of ``reports.DAYPARTS``; hours outside every part are
    left out, so rush hours can be compared across routes.
    """
    from headway.operators.reports import daypart_of
    scored = score_predictions(updates, stop_times, tz, extra=["scheduled_hour"])
    scored = scored.withColumn("period", daypart_of(F.col("scheduled_hour")))
    return on_time_measures(scored.where(F.col("period").isNotNull()), ["route_id", "period"])


def on_time_by_route_and_direction(updates, stop_times, tz=DEFAULT_TIMEZONE):
    """The five measures per route and direction of travel."""
    return on_time_by_keys(updates, stop_times, ["route_id", "direction_id"], None, tz)


def on_time_by_stop(updates, stop_times, tz=DEFAULT_TIMEZONE):
    """The five measures per stop, ids compared as exact text."""
    return on_time_by_keys(updates, stop_times, ["stop_id"], None, tz)


def on_time_by_service_date(updates, stop_times, tz=DEFAULT_TIMEZONE):
    """The five measures per service date; after-midnight calls keep their trip's date."""
    return on_time_by_keys(updates, stop_times, ["service_date"],
                           {"service_date": _service_date()}, tz)


def on_time_by_route_and_date(updates, stop_times, tz=DEFAULT_TIMEZONE):
    """The five measures per route and service date."""
    return on_time_by_keys(updates, stop_times, ["route_id", "service_date"],
                           {"service_date": _service_date()}, tz)


def on_time_by_route_and_load(updates, stop_times, tz=DEFAULT_TIMEZONE):
    """The five measures per route and load, to see a route break down at one point in time."""
    scored = score_predictions(updates, stop_times, tz, extra=["ingested_at"])
    return on_time_measures(scored, ["route_id", "ingested_at"])


def on_time_by_weekday(updates, stop_times, tz=DEFAULT_TIMEZONE):
    """The five measures per ISO weekday (1 Monday to 7 Sunday) of the service date."""
    iso = ((F.dayofweek(_service_date()) + 5) % 7 + 1).cast("int")
    return on_time_by_keys(updates, stop_times, ["iso_weekday"], {"iso_weekday": iso}, tz)


def on_time_by_vehicle(updates, stop_times, tz=DEFAULT_TIMEZONE):
    """The five measures per vehicle; null vehicles form one group."""
    return on_time_by_keys(updates, stop_times, ["vehicle_id"], None, tz)


def network_on_time_summary(updates, stop_times, tz=DEFAULT_TIMEZONE):
    """The five measures over the whole network, one row even with no input."""
    return on_time_measures(score_predictions(updates, stop_times, tz), [])


def overall_median_delay(updates, stop_times, tz=DEFAULT_TIMEZONE):
    """Network-wide exact median arrival delay, unrounded, with the row count."""
    counts = delay_counts(score_predictions(updates, stop_times, tz), [])
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("measured_events"),
        F.percentile(F.col("delay"), 0.5, F.col("n")).alias("median_delay_seconds"),
    )


def departure_performance_by_route(updates, stop_times, tz=DEFAULT_TIMEZONE):
    """The five measures per route on departure delay instead of arrival delay."""
    return route_mart(score_predictions(updates, stop_times, tz), "departure_delay_seconds")


def on_time_by_route_sequence_matched(updates, stop_times, tz=DEFAULT_TIMEZONE):
    """Route measures over predictions matched on trip, stop and stop sequence."""
    return route_mart(score_predictions(updates, stop_times, tz, by_sequence=True))


def on_time_by_route_lenient(updates, stop_times, tz=DEFAULT_TIMEZONE):
    """Route measures where epoch 0 and unparsable dates or clocks count as missing."""
    return route_mart(score_predictions(updates, stop_times, tz, lenient=True))


def on_time_by_route_min_events(updates, stop_times, min_events: int = 100,
                                tz=DEFAULT_TIMEZONE):
    """The route mart without routes of fewer than ``min_events`` stop events."""
    mart = on_time_measures(score_predictions(updates, stop_times, tz), ["route_id"])
    return order_worst_first(mart.where(F.col("total_stop_events") >= min_events))


def elapsed_delay_by_route(updates, stop_times, tz=DEFAULT_TIMEZONE):
    """Route measures on truly elapsed seconds instead of wall-clock seconds."""
    scored = with_elapsed_delay(score_predictions(
        updates, stop_times, tz, extra=["arrival_time", "scheduled_arrival_wall"]), tz)
    scored = scored.withColumn(
        "elapsed_delay_seconds",
        F.when(F.col("arrival_delay_seconds").isNotNull(), F.col("elapsed_delay_seconds")))
    return route_mart(scored, "elapsed_delay_seconds")


def trip_run_delays(updates, stop_times, tz=DEFAULT_TIMEZONE,
                    early: int = EARLY_SECONDS, late: int = LATE_SECONDS):
    """Per trip run (trip and service date): scored events, mean, least and greatest delay."""
    scored = measured(score_predictions(updates, stop_times, tz, extra=["start_date"]))
    d = F.col("arrival_delay_seconds")
    return scored.groupBy("trip_id", "start_date").agg(
        F.count(F.lit(1)).alias("total_stop_events"),
        round_ratio(F.sum(d.cast("decimal(20,0)")), F.count(F.lit(1))).alias("avg_delay_seconds"),
        F.min(d).alias("min_delay_seconds"),
        F.max(d).alias("max_delay_seconds"),
        F.sum(F.when(d.between(-early, late), 1).otherwise(0)).cast("long").alias("on_time_count"),
    )


def delay_histogram_by_route(updates, stop_times, tz=DEFAULT_TIMEZONE, bin_seconds: int = 60):
    """Arrival delays per route in bins of ``bin_seconds``, floored (so -1 is in the -60 bin)."""
    scored = measured(score_predictions(updates, stop_times, tz))
    d = F.col("arrival_delay_seconds")
    return (scored.groupBy("route_id", (d - F.pmod(d, F.lit(bin_seconds))).alias("bucket_start_seconds"))
            .agg(F.count(F.lit(1)).alias("events")))


def delay_percentiles_by_route(updates, stop_times, tz=DEFAULT_TIMEZONE):
    """Exact, interpolated 10th, 50th and 90th delay percentiles per route."""
    p = exact_percentiles(score_predictions(updates, stop_times, tz), ["route_id"],
                          [0.1, 0.5, 0.9])
    return p.select("route_id", "total_stop_events",
                    F.col("pcts")[0].alias("p10_delay_seconds"),
                    F.col("pcts")[1].alias("p50_delay_seconds"),
                    F.col("pcts")[2].alias("p90_delay_seconds"))


def approx_delay_percentiles_by_route(updates, stop_times, tz=DEFAULT_TIMEZONE,
                                      accuracy: int = 10000):
    """Approximate delay percentiles per route; each value is one of the route's delays.

    ``percentile_approx`` keeps a bounded summary per group, so memory does not
    grow with the route's rows.  Its rank error is at most n / ``accuracy``.
    """
    scored = measured(score_predictions(updates, stop_times, tz))
    d = F.col("arrival_delay_seconds")
    q = F.percentile_approx(d, [0.1, 0.5, 0.9], accuracy)
    return scored.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("total_stop_events"), q.alias("q")
    ).select("route_id", "total_stop_events",
             F.col("q")[0].cast("long").alias("p10_delay_seconds"),
             F.col("q")[1].cast("long").alias("p50_delay_seconds"),
             F.col("q")[2].cast("long").alias("p90_delay_seconds"))


def on_time_by_route_latest_prediction(updates, stop_times, tz=DEFAULT_TIMEZONE):
    """Route measures counting each stop visit once, by its latest prediction."""
    from headway.operators.history import latest_prediction_per_visit
    return route_mart(score_predictions(latest_prediction_per_visit(updates), stop_times, tz))


def visit_delays(updates: DataFrame, stop_times: DataFrame, tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """The arrival delay of each stop visit, by its latest prediction.

    Visits without a usable arrival or a scheduled call are left out. Where repeated schedule
    rows give a visit several delays, the least counts.
    """
    from headway.operators.history import latest_prediction_per_visit
    usable = latest_prediction_per_visit(updates).where("arrival_time <> 0")
    return (score_predictions(usable, stop_times, tz, extra=["start_date"], by_sequence=True)
            .where("arrival_delay_seconds is not null")
            .groupBy("route_id", "trip_id", "start_date", "stop_sequence", "stop_id")
            .agg(F.min("arrival_delay_seconds").alias("delay")))


def delay_added_by_segment(updates: DataFrame, stop_times: DataFrame, tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Mean delay gained or regained between neighbouring stops of a run, per route.

    Visits that ``visit_delays`` leaves out are passed over, so a segment may span them. The
    window holds one trip on one day.
    """
    before = Window.partitionBy("route_id", "trip_id", "start_date").orderBy("stop_sequence", "stop_id")
    return (visit_delays(updates, stop_times, tz)
            .select("route_id", F.lag("stop_id").over(before).alias("from_stop_id"),
                    F.col("stop_id").alias("to_stop_id"),
                    (F.col("delay") - F.lag("delay").over(before)).alias("added"))
            .where("from_stop_id is not null")
            .groupBy("route_id", "from_stop_id", "to_stop_id")
            .agg(F.count(F.lit(1)).alias("runs"), F.avg("added").alias("avg_added_delay_seconds")))
