"""Named runs over a folder of tables, one function per report or job.

Each function takes a Spark session and a folder holding the tables as
``<name>.parquet`` (``trip_updates``, ``stop_times``, ``trips``, ``stops``,
``feed_files``, ``landing_lines``, ``schedule_archives``) and returns the
result as a DataFrame.  Jobs that write (loads, refreshes, streams) write
into a fresh folder under the cluster's shared checkpoint folder and return
what they wrote, read back from storage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from headway.operators import (
    diagnostics, history, marts, quality, reports, staging, summaries, transfers, trends, versions,
)
from headway.operators.performance import int_trip_performance, int_trip_performance_by_sequence
from headway.plans import cycle, ingest, latest, models, schedule
from headway.sources import archives, feed
from headway.sources.tables import new_workspace
from headway.streaming import jobs, vehicles

# Load time stamped by the runs below, so that their output is reproducible.
RUN_LOAD_TIME = datetime(2026, 3, 16, 0, 0, 0)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _table_files(data_dir: str, name: str) -> str:
    """Table ``name`` as a pattern: streams follow a pattern to one file and to a folder of files alike."""
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def _tu(spark, d):
    return table(spark, d, "trip_updates")


def _tu_stream(spark, d):
    return jobs.history_stream(spark, _table_files(d, "trip_updates"), "*")


def _st(spark, d):
    return table(spark, d, "stop_times")


def _models(spark, d):
    return {
        "stg_stops": staging.stg_stops(table(spark, d, "stops")),
        "stg_trips": staging.stg_trips(table(spark, d, "trips")),
        "stg_trip_updates": staging.stg_trip_updates(_tu(spark, d)),
    }


# Staging and the core model.
def run_stg_trip_updates(spark, d):
    return staging.stg_trip_updates(_tu(spark, d))


def run_stg_stop_times(spark, d):
    return staging.stg_stop_times(_st(spark, d))


def run_stg_stops(spark, d):
    return staging.stg_stops(table(spark, d, "stops"))


def run_stg_trips(spark, d):
    return staging.stg_trips(table(spark, d, "trips"))


def run_int_trip_performance(spark, d):
    return int_trip_performance(_tu(spark, d), _st(spark, d))


def run_int_trip_performance_by_sequence(spark, d):
    return int_trip_performance_by_sequence(_tu(spark, d), _st(spark, d))


# Marts.
def run_on_time_performance_by_route(spark, d):
    return marts.on_time_performance_by_route(_tu(spark, d), _st(spark, d))


def run_on_time_performance_by_hour(spark, d):
    return marts.on_time_performance_by_hour(_tu(spark, d), _st(spark, d))


def run_on_time_by_route_and_hour(spark, d):
    return marts.on_time_by_route_and_hour(_tu(spark, d), _st(spark, d))


def run_on_time_by_route_and_daypart(spark, d):
    return marts.on_time_by_route_and_daypart(_tu(spark, d), _st(spark, d))


def run_on_time_by_route_and_direction(spark, d):
    return marts.on_time_by_route_and_direction(_tu(spark, d), _st(spark, d))


def run_on_time_by_stop(spark, d):
    return marts.on_time_by_stop(_tu(spark, d), _st(spark, d))


def run_on_time_by_service_date(spark, d):
    return marts.on_time_by_service_date(_tu(spark, d), _st(spark, d))


def run_on_time_by_route_and_date(spark, d):
    return marts.on_time_by_route_and_date(_tu(spark, d), _st(spark, d))


def run_on_time_by_route_and_load(spark, d):
    return marts.on_time_by_route_and_load(_tu(spark, d), _st(spark, d))


def run_delay_added_by_segment(spark, d):
    return marts.delay_added_by_segment(_tu(spark, d), _st(spark, d))


def run_late_load_predictions(spark, d):
    return history.late_load_predictions(_tu(spark, d))


def run_headway_regularity_by_route(spark, d):
    return history.headway_regularity_by_route(_tu(spark, d))


def run_unreported_trips_by_route_and_date(spark, d):
    return history.unreported_trips_by_route_and_date(table(spark, d, "trips"), _tu(spark, d))


def run_on_time_by_weekday(spark, d):
    return marts.on_time_by_weekday(_tu(spark, d), _st(spark, d))


def run_on_time_by_vehicle(spark, d):
    return marts.on_time_by_vehicle(_tu(spark, d), _st(spark, d))


def run_network_on_time_summary(spark, d):
    return marts.network_on_time_summary(_tu(spark, d), _st(spark, d))


def run_overall_median_delay(spark, d):
    return marts.overall_median_delay(_tu(spark, d), _st(spark, d))


def run_trip_run_delays(spark, d):
    return marts.trip_run_delays(_tu(spark, d), _st(spark, d))


def run_delay_histogram_by_route(spark, d):
    return marts.delay_histogram_by_route(_tu(spark, d), _st(spark, d))


def run_delay_percentiles_by_route(spark, d):
    return marts.delay_percentiles_by_route(_tu(spark, d), _st(spark, d))


def run_approx_delay_percentiles_by_route(spark, d):
    return marts.approx_delay_percentiles_by_route(_tu(spark, d), _st(spark, d))


def run_departure_performance_by_route(spark, d):
    return marts.departure_performance_by_route(_tu(spark, d), _st(spark, d))


def run_on_time_by_route_sequence_matched(spark, d):
    return marts.on_time_by_route_sequence_matched(_tu(spark, d), _st(spark, d))


def run_on_time_by_route_lenient(spark, d):
    return marts.on_time_by_route_lenient(_tu(spark, d), _st(spark, d))


def run_on_time_by_route_min_events(spark, d):
    return marts.on_time_by_route_min_events(_tu(spark, d), _st(spark, d))


def run_elapsed_delay_by_route(spark, d):
    return marts.elapsed_delay_by_route(_tu(spark, d), _st(spark, d))


def run_on_time_by_route_latest_prediction(spark, d):
    return marts.on_time_by_route_latest_prediction(_tu(spark, d), _st(spark, d))


def run_score_by_schedule_in_force(spark, d):
    return versions.score_by_schedule_in_force(_tu(spark, d), _st(spark, d), table(spark, d, "schedule_archives"))


def run_missed_connections(spark, d):
    return transfers.missed_connections(_tu(spark, d), _st(spark, d))


def run_stops_within_walking_distance(spark, d):
    return transfers.stops_within_walking_distance(run_stg_stops(spark, d))


def run_delay_level_shifts(spark, d):
    return trends.delay_level_shifts(_tu(spark, d), _st(spark, d))


def run_suggested_schedule_times(spark, d):
    return trends.suggested_schedule_times(_tu(spark, d), _st(spark, d))


def run_delay_percentiles_by_date_range(spark, d):
    """Stores the daily summaries, then answers from them alone."""
    out = f"{new_workspace(spark, 'delay_summaries')}/summaries"
    summaries.delay_summaries(_tu(spark, d), _st(spark, d)).write.parquet(out)
    return summaries.delay_percentiles_by_date_range(spark.read.parquet(out))


# Reported analyses.
def run_daypart_summary(spark, d):
    return reports.daypart_summary(run_on_time_performance_by_hour(spark, d))


def run_worst_hour(spark, d):
    return reports.worst_groups(run_on_time_performance_by_hour(spark, d), "scheduled_hour")


def run_worst_route(spark, d):
    return reports.worst_groups(run_on_time_performance_by_route(spark, d), "route_id")


# Join diagnostics.
def run_unmatched_predictions_by_route(spark, d):
    return diagnostics.unmatched_predictions_by_route(_tu(spark, d), _st(spark, d))


def run_loop_fanout_calls(spark, d):
    return diagnostics.loop_fanout_calls(_tu(spark, d), _st(spark, d))


def run_dst_shifted_events(spark, d):
    return diagnostics.dst_shifted_events(_tu(spark, d), _st(spark, d))


def run_schedule_change_impact(spark, d):
    nxt = schedule.next_schedule(table(spark, d, "schedule_archives"))["stop_times"]
    return diagnostics.schedule_change_impact(_tu(spark, d), _st(spark, d), nxt)


def run_schedule_version_diff(spark, d):
    nxt = schedule.next_schedule(table(spark, d, "schedule_archives"))["trips"]
    return diagnostics.schedule_version_diff(table(spark, d, "trips"), nxt)


# History.
def run_repeated_history_rows(spark, d):
    return history.repeated_history_rows(_tu(spark, d))


def run_reloaded_predictions(spark, d):
    return history.reloaded_predictions(_tu(spark, d))


def run_predictions_per_visit(spark, d):
    return history.predictions_per_visit(_tu(spark, d))


def run_prediction_error_by_lead_time(spark, d):
    return history.prediction_error_by_lead_time(_tu(spark, d))


def run_schedule_relationship_counts_by_route(spark, d):
    return history.schedule_relationship_counts_by_route(_tu(spark, d))


def run_ingest_lag_by_load(spark, d):
    return history.ingest_lag_by_load(_tu(spark, d))


def run_feed_coverage_gaps(spark, d):
    return history.feed_coverage_gaps(_tu(spark, d))


def run_zero_epoch_arrivals(spark, d):
    return history.zero_epoch_arrivals(_tu(spark, d))


def run_distinct_vehicles_by_route_and_date(spark, d):
    return history.distinct_vehicles_by_route_and_date(_tu(spark, d))


def run_approx_distinct_vehicles_by_route(spark, d):
    return history.approx_distinct_vehicles_by_route(_tu(spark, d))


def run_latest_prediction_per_visit(spark, d):
    return history.latest_prediction_per_visit(_tu(spark, d))


def run_deduplicated_history(spark, d):
    """Writes the deduplicated history as a new table and returns it."""
    out = f"{new_workspace(spark, 'deduplicated_history')}/trip_updates"
    history.deduplicated_history(_tu(spark, d)).write.parquet(out)
    return spark.read.parquet(out)


def run_merge_latest_predictions(spark, d):
    root = new_workspace(spark, "latest_predictions")
    return latest.merge_latest_predictions(spark, _tu(spark, d), root)


# Quality checks.
def run_check_unique_keys(spark, d):
    return quality.check_unique_keys(_models(spark, d))


def run_check_not_null_keys(spark, d):
    return quality.check_not_null_keys(_models(spark, d))


def run_run_quality_checks(spark, d):
    """Writes the check results as a table and returns them."""
    out = f"{new_workspace(spark, 'quality_checks')}/results"
    quality.quality_report(_models(spark, d)).write.parquet(out)
    return spark.read.parquet(out)


# Feed snapshots and landed lines.
def run_decode_feed(spark, d):
    return feed.decode_feed(table(spark, d, "feed_files"))


def run_ingest_counts(spark, d):
    return feed.ingest_counts(table(spark, d, "feed_files"))


def run_ingest_feed_snapshots(spark, d):
    ws = new_workspace(spark, "ingest_feed_snapshots")
    return ingest.ingest_feed_snapshots(spark, table(spark, d, "feed_files"),
                                        f"{ws}/trip_updates", RUN_LOAD_TIME,
                                        f"{ws}/rejected_files").rows


def run_land_feed_as_jsonl(spark, d):
    ws = new_workspace(spark, "land_feed_as_jsonl")
    return ingest.land_feed_as_jsonl(spark, table(spark, d, "feed_files"), f"{ws}/landing")


def run_load_landed_jsonl(spark, d):
    ws = new_workspace(spark, "load_landed_jsonl")
    return ingest.load_landed_jsonl(spark, table(spark, d, "landing_lines"),
                                    f"{ws}/trip_updates", RUN_LOAD_TIME,
                                    f"{ws}/rejected_files").rows


def run_quarantine_landing_lines(spark, d):
    ws = new_workspace(spark, "quarantine_landing_lines")
    return ingest.quarantine_lines(table(spark, d, "landing_lines"), f"{ws}/quarantine")


def run_live_update_cycle(spark, d):
    ws = new_workspace(spark, "live_update_cycle")
    return cycle.live_update_cycle(spark, table(spark, d, "feed_files"), _tu(spark, d),
                                   f"{ws}/live_trip_updates", _st(spark, d), f"{ws}/marts",
                                   RUN_LOAD_TIME)


def run_refresh_models(spark, d):
    ws = new_workspace(spark, "refresh_models")
    return models.refresh_models(spark, _tu(spark, d), _st(spark, d), table(spark, d, "stops"),
                                 table(spark, d, "trips"), f"{ws}/marts")


def run_publish_shared_models(spark, d):
    return models.publish_shared_models(spark, _tu(spark, d), _st(spark, d), table(spark, d, "stops"),
                                        table(spark, d, "trips"))


def run_publish_checked_models(spark, d):
    return models.publish_checked_models(spark, _tu(spark, d), _st(spark, d), table(spark, d, "stops"),
                                         table(spark, d, "trips"), "checked")


# Schedule archives.
def run_extract_schedule_archives(spark, d):
    ws = new_workspace(spark, "extract_schedule_archives")
    return archives.extract_schedule_archives(table(spark, d, "schedule_archives"),
                                              f"{ws}/members")


def run_read_schedule_stops(spark, d):
    return archives.read_schedule_stops(table(spark, d, "schedule_archives"))


def run_read_schedule_trips(spark, d):
    return archives.read_schedule_trips(table(spark, d, "schedule_archives"))


def run_read_schedule_stop_times(spark, d):
    return archives.read_schedule_stop_times(table(spark, d, "schedule_archives"))


def run_refresh_schedule(spark, d):
    ws = new_workspace(spark, "refresh_schedule")
    return schedule.refresh_schedule(spark, table(spark, d, "schedule_archives"), f"{ws}/schedule")


def run_retire_table_versions(spark, d):
    """Refreshes the schedule twice, as on two days, then retires all versions but the newest."""
    root = f"{new_workspace(spark, 'retire_table_versions')}/schedule"
    for _ in range(2):
        schedule.refresh_schedule(spark, table(spark, d, "schedule_archives"), root)
    return schedule.retire_schedule_versions(spark, root)


# Streams over the prediction history table.
def run_stream_feed_snapshots(spark, d):
    ws = new_workspace(spark, "stream_feed_snapshots")
    jobs.stream_feed_snapshots(spark, jobs.landed_table_stream(spark, _table_files(d, "feed_files"), "*"),
                               f"{ws}/history", f"{ws}/rejected", f"{ws}/checkpoint")
    return jobs.read_stream_history(spark, f"{ws}/history")


def run_stream_int_trip_performance(spark, d):
    ws = new_workspace(spark, "stream_int_trip_performance")
    source = _tu_stream(spark, d)
    jobs.stream_int_trip_performance(spark, source, _st(spark, d), f"{ws}/scored",
                                     f"{ws}/checkpoint")
    return spark.read.parquet(f"{ws}/scored")


def _stream_marts(spark, d, name):
    ws = new_workspace(spark, name)
    source = _tu_stream(spark, d)
    jobs.stream_marts(spark, source, _st(spark, d), f"{ws}/history", f"{ws}/marts",
                      f"{ws}/checkpoint")
    return f"{ws}/marts"


def run_stream_on_time_by_route(spark, d):
    return jobs.published_route_mart(spark, _stream_marts(spark, d, "stream_on_time_by_route"))


def run_stream_on_time_by_hour(spark, d):
    return jobs.published_hour_mart(spark, _stream_marts(spark, d, "stream_on_time_by_hour"))


def run_vehicle_reporting_spells(spark, d):
    ws = new_workspace(spark, "vehicle_reporting_spells")
    vehicles.stream_vehicle_spells(spark, _tu_stream(spark, d), f"{ws}/spells",
                                   f"{ws}/checkpoint")
    return vehicles.read_vehicle_spells(spark, f"{ws}/spells")


def run_silent_vehicle_alerts(spark, d):
    ws = new_workspace(spark, "silent_vehicle_alerts")
    vehicles.stream_silent_vehicle_alerts(spark, _tu_stream(spark, d), f"{ws}/alerts",
                                          f"{ws}/checkpoint")
    return vehicles.read_silent_vehicle_alerts(spark, f"{ws}/alerts")
