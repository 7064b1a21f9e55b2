"""Each operator with reference SQL returns what that SQL returns, in DuckDB.

Runs over the sf0.01 tables and over the odd tables (nulls, repeated rows,
repeated keys).
"""

import pytest

from conftest import assert_same_rows, duck, sf_dir
from headway.operators import reference_sql as R
from headway.plans import runs

CASES = {
    "int_trip_performance": (runs.run_int_trip_performance, R.INT_TRIP_PERFORMANCE_SQL, False),
    "on_time_performance_by_route": (runs.run_on_time_performance_by_route, R.ON_TIME_BY_ROUTE_SQL, True),
    "on_time_performance_by_hour": (runs.run_on_time_performance_by_hour, R.ON_TIME_BY_HOUR_SQL, True),
    "on_time_by_route_and_hour": (runs.run_on_time_by_route_and_hour, R.ON_TIME_BY_ROUTE_AND_HOUR_SQL, False),
    "on_time_by_route_and_direction": (runs.run_on_time_by_route_and_direction,
                                       R.ON_TIME_BY_ROUTE_AND_DIRECTION_SQL, False),
    "on_time_by_stop": (runs.run_on_time_by_stop, R.ON_TIME_BY_STOP_SQL, False),
    "on_time_by_service_date": (runs.run_on_time_by_service_date, R.ON_TIME_BY_SERVICE_DATE_SQL, False),
    "on_time_by_route_and_date": (runs.run_on_time_by_route_and_date, R.ON_TIME_BY_ROUTE_AND_DATE_SQL, False),
    "on_time_by_weekday": (runs.run_on_time_by_weekday, R.ON_TIME_BY_WEEKDAY_SQL, False),
    "on_time_by_vehicle": (runs.run_on_time_by_vehicle, R.ON_TIME_BY_VEHICLE_SQL, False),
    "network_on_time_summary": (runs.run_network_on_time_summary, R.NETWORK_ON_TIME_SUMMARY_SQL, False),
    "overall_median_delay": (runs.run_overall_median_delay, R.OVERALL_MEDIAN_DELAY_SQL, False),
    "delay_added_by_segment": (runs.run_delay_added_by_segment, R.DELAY_ADDED_BY_SEGMENT_SQL, False),
    "trip_run_delays": (runs.run_trip_run_delays, R.TRIP_RUN_DELAYS_SQL, False),
    "delay_histogram_by_route": (runs.run_delay_histogram_by_route, R.DELAY_HISTOGRAM_BY_ROUTE_SQL, False),
    "delay_percentiles_by_route": (runs.run_delay_percentiles_by_route,
                                   R.DELAY_PERCENTILES_BY_ROUTE_SQL, False),
    "departure_performance_by_route": (runs.run_departure_performance_by_route,
                                       R.DEPARTURE_PERFORMANCE_BY_ROUTE_SQL, True),
    "on_time_by_route_min_events": (runs.run_on_time_by_route_min_events,
                                    R.ON_TIME_BY_ROUTE_MIN_EVENTS_SQL, True),
    "on_time_by_route_sequence_matched": (runs.run_on_time_by_route_sequence_matched,
                                          R.ON_TIME_BY_ROUTE_SEQUENCE_MATCHED_SQL, True),
    "unmatched_predictions_by_route": (runs.run_unmatched_predictions_by_route,
                                       R.UNMATCHED_PREDICTIONS_BY_ROUTE_SQL, False),
    "loop_fanout_calls": (runs.run_loop_fanout_calls, R.LOOP_FANOUT_CALLS_SQL, False),
    "zero_epoch_arrivals": (runs.run_zero_epoch_arrivals, R.ZERO_EPOCH_ARRIVALS_SQL, False),
    "schedule_relationship_counts_by_route": (runs.run_schedule_relationship_counts_by_route,
                                              R.SCHEDULE_RELATIONSHIP_COUNTS_BY_ROUTE_SQL, False),
    "distinct_vehicles_by_route_and_date": (runs.run_distinct_vehicles_by_route_and_date,
                                            R.DISTINCT_VEHICLES_BY_ROUTE_AND_DATE_SQL, False),
    "repeated_history_rows": (runs.run_repeated_history_rows, R.REPEATED_HISTORY_ROWS_SQL, False),
    "deduplicated_history": (runs.run_deduplicated_history, R.DEDUPLICATED_HISTORY_SQL, False),
    "reloaded_predictions": (runs.run_reloaded_predictions, R.RELOADED_PREDICTIONS_SQL, False),
    "predictions_per_visit": (runs.run_predictions_per_visit, R.PREDICTIONS_PER_VISIT_SQL, False),
    "latest_prediction_per_visit": (runs.run_latest_prediction_per_visit,
                                    R.LATEST_PREDICTION_PER_VISIT_SQL, False),
    "merge_latest_predictions": (runs.run_merge_latest_predictions,
                                 R.LATEST_PREDICTION_PER_VISIT_SQL, False),
    "ingest_lag_by_load": (runs.run_ingest_lag_by_load, R.INGEST_LAG_BY_LOAD_SQL, False),
    "feed_coverage_gaps": (runs.run_feed_coverage_gaps, R.FEED_COVERAGE_GAPS_SQL, False),
    "prediction_error_by_lead_time": (runs.run_prediction_error_by_lead_time,
                                      R.PREDICTION_ERROR_BY_LEAD_TIME_SQL, False),
    "stg_stop_times": (runs.run_stg_stop_times, R.STG_STOP_TIMES_SQL, False),
    "stg_trip_updates": (runs.run_stg_trip_updates, R.STG_TRIP_UPDATES_SQL, False),
    "stg_stops": (runs.run_stg_stops, R.STG_STOPS_SQL, False),
    "stg_trips": (runs.run_stg_trips, R.STG_TRIPS_SQL, False),
    "check_unique_keys": (runs.run_check_unique_keys, R.CHECK_UNIQUE_KEYS_SQL, False),
    "check_not_null_keys": (runs.run_check_not_null_keys, R.CHECK_NOT_NULL_KEYS_SQL, False),
    "stream_int_trip_performance": (runs.run_stream_int_trip_performance,
                                    R.INT_TRIP_PERFORMANCE_SQL, False),
    "stream_on_time_by_route": (runs.run_stream_on_time_by_route, R.ON_TIME_BY_ROUTE_SQL, True),
    "stream_on_time_by_hour": (runs.run_stream_on_time_by_hour, R.ON_TIME_BY_HOUR_SQL, True),
    "refresh_models": (runs.run_refresh_models, R.ON_TIME_BY_ROUTE_SQL, True),
    "daypart_summary": (runs.run_daypart_summary, R.DAYPART_SUMMARY_SQL, False),
    "load_landed_jsonl": (runs.run_load_landed_jsonl, R.LOAD_LANDED_JSONL_SQL, False),
    "quarantine_landing_lines": (runs.run_quarantine_landing_lines,
                                 R.QUARANTINE_LANDING_LINES_SQL, False),
    "on_time_by_route_and_daypart": (runs.run_on_time_by_route_and_daypart,
                                     R.ON_TIME_BY_ROUTE_AND_DAYPART_SQL, False),
    "worst_hour": (runs.run_worst_hour, R.WORST_HOUR_SQL, True),
    "worst_route": (runs.run_worst_route, R.WORST_ROUTE_SQL, True),
    "run_quality_checks": (runs.run_run_quality_checks, R.RUN_QUALITY_CHECKS_SQL, False),
    "int_trip_performance_by_sequence": (runs.run_int_trip_performance_by_sequence,
                                         R.INT_TRIP_PERFORMANCE_BY_SEQUENCE_SQL, False),
    "elapsed_delay_by_route": (runs.run_elapsed_delay_by_route, R.ELAPSED_DELAY_BY_ROUTE_SQL, True),
    "dst_shifted_events": (runs.run_dst_shifted_events, R.DST_SHIFTED_EVENTS_SQL, False),
    "on_time_by_route_latest_prediction": (runs.run_on_time_by_route_latest_prediction,
                                           R.ON_TIME_BY_ROUTE_LATEST_PREDICTION_SQL, True),
    "on_time_by_route_lenient": (runs.run_on_time_by_route_lenient,
                                 R.ON_TIME_BY_ROUTE_LENIENT_SQL, True),
    "vehicle_reporting_spells": (runs.run_vehicle_reporting_spells, R.VEHICLE_REPORTING_SPELLS_SQL, False),
    "silent_vehicle_alerts": (runs.run_silent_vehicle_alerts, R.SILENT_VEHICLE_ALERTS_SQL, False),
    "missed_connections": (runs.run_missed_connections, R.MISSED_CONNECTIONS_SQL, False),
    "suggested_schedule_times": (runs.run_suggested_schedule_times, R.SUGGESTED_SCHEDULE_TIMES_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    fn, sql, ordered = CASES[name]
    d = sf_dir(folder)
    assert_same_rows(fn(spark, d), duck(d, sql), ordered=ordered)
