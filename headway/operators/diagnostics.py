"""Diagnostics of the join: what drops out, what fans out, what the clock shifts.

The schedule side is always reduced to one row per ``(trip_id, stop_id)``
(with its call count) before it meets the history, so these joins never fan
out and the history side is read once.  That side is broadcast only when its
measured size fits the broadcast limit (``joins.size_checked``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway import DEFAULT_TIMEZONE
from headway.functions.rounding import round_ratio
from headway.operators.joins import fits_broadcast, size_checked
from headway.operators.measures import measured
from headway.operators.performance import score_predictions, with_elapsed_delay

_PAIR = ["trip_id", "stop_id"]


def call_counts(stop_times: DataFrame, name: str = "calls") -> DataFrame:
    """``trip_id, stop_id, <name>``: scheduled calls per trip and stop (null keys dropped)."""
    return (stop_times.where(F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull())
            .groupBy(*_PAIR).agg(F.count(F.lit(1)).alias(name)))


def unmatched_predictions_by_route(updates: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Per route: predictions and how many find no scheduled call of their trip and stop."""
    flagged = updates.select("route_id", *_PAIR).join(
        size_checked(call_counts(stop_times)), _PAIR, "left")
    out = flagged.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.sum(F.when(F.col("calls").isNull(), 1).otherwise(0)).cast("long").alias("unmatched"),
    )
    return out.withColumn("pct_unmatched",
                          round_ratio(F.col("unmatched") * 100, F.col("predictions")))


def loop_fanout_calls(updates: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Trip and stop pairs with several scheduled calls that predictions do reach.

    When the (few) looping pairs fit a broadcast, the history is filtered to
    them with a broadcast semi join before it is counted, so only their rows
    are aggregated; otherwise the history is counted per pair first (partial
    aggregation) and sort-merge joined.
    """
    calls = call_counts(stop_times, "scheduled_calls").where(F.col("scheduled_calls") > 1)
    pairs = updates.select(*_PAIR)
    if fits_broadcast(calls):
        calls = F.broadcast(calls)
        pairs = pairs.join(F.broadcast(calls.select(*_PAIR)), _PAIR, "left_semi")
    else:
        calls = calls.hint("merge")
    preds = pairs.groupBy(*_PAIR).agg(F.count(F.lit(1)).alias("predictions"))
    return (calls.join(preds, _PAIR)
            .withColumn("joined_rows", F.col("scheduled_calls") * F.col("predictions")))


def dst_shifted_events(updates: DataFrame, stop_times: DataFrame,
                       tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Per service date and shift: events whose wall-clock delay differs from elapsed time."""
    scored = with_elapsed_delay(
        measured(score_predictions(updates, stop_times, tz,
                                   extra=["start_date", "arrival_time", "scheduled_arrival_wall"])),
        tz)
    shift = F.col("arrival_delay_seconds") - F.col("elapsed_delay_seconds")
    return (scored.select("start_date", shift.alias("shift_seconds"))
            .where(F.col("shift_seconds") != 0)
            .groupBy("start_date", "shift_seconds").agg(F.count(F.lit(1)).alias("events")))


def schedule_change_impact(updates: DataFrame, current_stop_times: DataFrame,
                           next_stop_times: DataFrame) -> DataFrame:
    """Per route: predictions, joined rows with the current schedule and with the next one."""
    both = call_counts(current_stop_times, "cur").join(
        call_counts(next_stop_times, "nxt"), _PAIR, "full")
    joined = updates.select("route_id", *_PAIR).join(size_checked(both), _PAIR, "left")
    return joined.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.coalesce(F.sum("cur"), F.lit(0)).cast("long").alias("matched_current"),
        F.coalesce(F.sum("nxt"), F.lit(0)).cast("long").alias("matched_next"),
    )


def schedule_version_diff(current_trips: DataFrame, next_trips: DataFrame) -> DataFrame:
    """Trip ids found in exactly one of two schedule versions."""
    cur = (current_trips.where(F.col("trip_id").isNotNull()).select("trip_id").distinct()
           .withColumn("in_current", F.lit(True)))
    nxt = (next_trips.where(F.col("trip_id").isNotNull()).select("trip_id").distinct()
           .withColumn("in_next", F.lit(True)))
    both = cur.join(nxt, "trip_id", "full")
    return (both.select("trip_id",
                        F.coalesce("in_current", F.lit(False)).alias("in_current"),
                        F.coalesce("in_next", F.lit(False)).alias("in_next"))
            .where(F.col("in_current") != F.col("in_next")))
