"""Every named run returns exactly its documented columns and types."""

import pytest

from conftest import sf_dir
from headway.plans import runs

FIVE = ("total_stop_events bigint, avg_delay_seconds double, median_delay_seconds double, "
        "on_time_count bigint, pct_on_time double")
HISTORY = ("trip_id string, route_id string, direction_id int, start_date string, "
           "start_time string, vehicle_id string, stop_id string, stop_sequence int, "
           "arrival_time bigint, departure_time bigint, schedule_relationship string, "
           "feed_timestamp bigint")
PERF = ("trip_id string, route_id string, direction_id int, stop_id string, stop_sequence int, "
        "vehicle_id string, schedule_relationship string, "
        "scheduled_arrival_timestamp timestamp_ntz, actual_arrival_timestamp timestamp_ntz, "
        "arrival_delay_seconds bigint, scheduled_departure_timestamp timestamp_ntz, "
        "actual_departure_timestamp timestamp_ntz, departure_delay_seconds bigint")

SCHEMAS = {
    "on_time_performance_by_route": "route_id string, " + FIVE,
    "on_time_performance_by_hour": "scheduled_hour int, " + FIVE,
    "on_time_by_route_and_hour": "route_id string, scheduled_hour int, " + FIVE,
    "on_time_by_route_and_direction": "route_id string, direction_id int, " + FIVE,
    "on_time_by_route_and_daypart": "route_id string, period string, " + FIVE,
    "on_time_by_stop": "stop_id string, " + FIVE,
    "on_time_by_service_date": "service_date date, " + FIVE,
    "on_time_by_route_and_date": "route_id string, service_date date, " + FIVE,
    "on_time_by_weekday": "iso_weekday int, " + FIVE,
    "on_time_by_vehicle": "vehicle_id string, " + FIVE,
    "network_on_time_summary": FIVE,
    "overall_median_delay": "measured_events bigint, median_delay_seconds double",
    "trip_run_delays": "trip_id string, start_date string, total_stop_events bigint, "
                       "avg_delay_seconds double, min_delay_seconds bigint, "
                       "max_delay_seconds bigint, on_time_count bigint",
    "delay_histogram_by_route": "route_id string, bucket_start_seconds bigint, events bigint",
    "delay_percentiles_by_route": "route_id string, total_stop_events bigint, "
                                  "p10_delay_seconds double, p50_delay_seconds double, "
                                  "p90_delay_seconds double",
    "approx_delay_percentiles_by_route": "route_id string, total_stop_events bigint, "
                                         "p10_delay_seconds bigint, p50_delay_seconds bigint, "
                                         "p90_delay_seconds bigint",
    "approx_distinct_vehicles_by_route": "route_id string, predictions bigint, "
                                         "approx_vehicles bigint",
    "distinct_vehicles_by_route_and_date": "route_id string, start_date string, "
                                           "predictions bigint, vehicles bigint, trips bigint",
    "unmatched_predictions_by_route": "route_id string, predictions bigint, unmatched bigint, "
                                      "pct_unmatched double",
    "loop_fanout_calls": "trip_id string, stop_id string, scheduled_calls bigint, "
                         "predictions bigint, joined_rows bigint",
    "dst_shifted_events": "start_date string, shift_seconds bigint, events bigint",
    "zero_epoch_arrivals": "route_id string, zero_arrivals bigint, zero_departures bigint, "
                           "zero_feed_timestamps bigint",
    "schedule_change_impact": "route_id string, predictions bigint, matched_current bigint, "
                              "matched_next bigint",
    "schedule_version_diff": "trip_id string, in_current boolean, in_next boolean",
    "repeated_history_rows": HISTORY + ", ingested_at timestamp_ntz, copies bigint",
    "reloaded_predictions": HISTORY + ", loads bigint, stored_rows bigint, "
                            "first_ingested_at timestamp_ntz, last_ingested_at timestamp_ntz",
    "predictions_per_visit": "trip_id string, start_date string, stop_id string, "
                             "stop_sequence int, predictions bigint, polls bigint, "
                             "first_feed_timestamp bigint, last_feed_timestamp bigint, "
                             "arrival_spread_seconds bigint",
    "prediction_error_by_lead_time": "lead_bucket_minutes bigint, predictions bigint, "
                                     "mean_error_seconds double, mean_abs_error_seconds double",
    "schedule_relationship_counts_by_route": "route_id string, schedule_relationship string, "
                                             "predictions bigint, with_arrival bigint",
    "ingest_lag_by_load": "ingested_at timestamp_ntz, rows bigint, min_feed_timestamp bigint, "
                          "max_feed_timestamp bigint, lag_seconds bigint",
    "feed_coverage_gaps": "gap_start bigint, gap_end bigint, gap_seconds bigint",
    "ingest_feed_snapshots": HISTORY + ", ingested_at timestamp_ntz",
    "land_feed_as_jsonl": "file_name string, " + HISTORY,
    "load_landed_jsonl": HISTORY + ", ingested_at timestamp_ntz",
    "decode_feed": "path string, length bigint, entity_id string, has_trip_update boolean, "
                   "trip_id string, route_id string, direction_id int, start_date string, "
                   "start_time string, vehicle_id string, feed_timestamp bigint, "
                   "stop_time_updates array<struct<stop_sequence:int,stop_id:string,"
                   "arrival_time:bigint,departure_time:bigint,schedule_relationship:string>>",
    "ingest_counts": "path string, length bigint, decoded boolean, entities bigint, "
                     "records bigint",
    "quarantine_landing_lines": "file_name string, line_number bigint, line string, "
                                "copies bigint",
    "live_update_cycle": "scheduled_hour int, " + FIVE,
    "merge_latest_predictions": HISTORY + ", ingested_at timestamp_ntz",
    "deduplicated_history": HISTORY + ", ingested_at timestamp_ntz",
    "latest_prediction_per_visit": HISTORY + ", ingested_at timestamp_ntz",
    "stg_trip_updates": "trip_id string, route_id string, direction_id int, start_date string, "
                        "start_time string, vehicle_id string, stop_id string, stop_sequence int, "
                        "arrival_timestamp timestamp_ntz, departure_timestamp timestamp_ntz, "
                        "feed_timestamp timestamp_ntz, schedule_relationship string, "
                        "ingested_at timestamp_ntz",
    "int_trip_performance": PERF,
    "int_trip_performance_by_sequence": PERF,
    "stream_int_trip_performance": PERF,
    "refresh_models": "route_id string, " + FIVE,
    "daypart_summary": "period string, hours bigint, min_pct_on_time double, "
                       "max_pct_on_time double, min_avg_delay_seconds double, "
                       "max_avg_delay_seconds double",
    "worst_hour": "scheduled_hour int, " + FIVE,
    "worst_route": "route_id string, " + FIVE,
    "refresh_schedule": "table_name string, row_count bigint",
    "extract_schedule_archives": "path string, member string, size_bytes bigint, "
                                 "complete boolean",
    "stg_stop_times": "trip_id string, stop_id string, stop_sequence int, arrival_hour int, "
                      "arrival_minute int, arrival_second int, departure_hour int, "
                      "departure_minute int, departure_second int",
    "stg_stops": "stop_id string, stop_name string, stop_lat double, stop_lon double, "
                 "municipality string, wheelchair_boarding string",
    "stg_trips": "trip_id string, route_id string, service_id string, trip_headsign string, "
                 "direction_id int",
    "check_unique_keys": "model string, column_name string, value string, occurrences bigint",
    "check_not_null_keys": "model string, column_name string, failures bigint",
    "run_quality_checks": "model string, column_name string, check_name string, "
                          "failures bigint, passed boolean",
    "on_time_by_route_latest_prediction": "route_id string, " + FIVE,
    "on_time_by_route_sequence_matched": "route_id string, " + FIVE,
    "elapsed_delay_by_route": "route_id string, " + FIVE,
    "on_time_by_route_lenient": "route_id string, " + FIVE,
    "on_time_by_route_min_events": "route_id string, " + FIVE,
    "departure_performance_by_route": "route_id string, " + FIVE,
    "stream_on_time_by_route": "route_id string, " + FIVE,
    "stream_on_time_by_hour": "scheduled_hour int, " + FIVE,
    "score_by_schedule_in_force": "route_id string, " + FIVE,
    "retire_table_versions": "table_name string, versions_left bigint, row_count bigint",
    "publish_checked_models": "model_name string, failed_checks bigint, published boolean, row_count bigint",
    "silent_vehicle_alerts": "vehicle_id string, last_report bigint, next_report bigint",
    "vehicle_reporting_spells": "vehicle_id string, spell_start bigint, spell_end bigint, reports bigint, "
                                "trips bigint",
    "delay_percentiles_by_date_range": "route_id string, first_date date, last_date date, total_stop_events bigint, "
                                       "p10_delay_seconds bigint, p50_delay_seconds bigint, p90_delay_seconds bigint",
    "missed_connections": "from_route_id string, to_route_id string, stop_id string, connections bigint, "
                          "missed_connections bigint",
    "stops_within_walking_distance": "from_stop_id string, to_stop_id string, distance_metres double",
    "delay_level_shifts": "route_id string, first_date date, last_date date, dates bigint, level_seconds double, "
                          "shift_seconds double",
    "suggested_schedule_times": "trip_id string, stop_id string, stop_sequence int, visits bigint, "
                                "scheduled_arrival string, suggested_arrival string",
}


def _normalize(ddl: str) -> list[tuple[str, str]]:
    out, depth, cur = [], 0, ""
    for ch in ddl:
        depth += ch == "<"
        depth -= ch == ">"
        if ch == "," and depth == 0:
            out.append(cur.strip())
            cur = ""
        else:
            cur += ch
    out.append(cur.strip())
    return [tuple(part.split(" ", 1)) for part in out if part]


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_run_schema(spark, name):
    df = getattr(runs, f"run_{name}")(spark, sf_dir("sf0.001"))
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert got == _normalize(SCHEMAS[name])


def test_read_schedule_columns(spark):
    d = sf_dir("sf0.001")
    assert runs.run_read_schedule_stops(spark, d).columns[:3] == ["path", "stop_id", "stop_code"]
    assert len(runs.run_read_schedule_stops(spark, d).columns) == 20
    assert len(runs.run_read_schedule_trips(spark, d).columns) == 13
    assert len(runs.run_read_schedule_stop_times(spark, d).columns) == 13
