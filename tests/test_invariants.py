"""Cross-query invariants over the sample tables."""

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from headway.operators import marts
from headway.plans import models, runs
from test_golden import golden_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_marts_agree_on_event_totals(spark, folder):
    d = sf_dir(folder)

    def total(df, col="total_stop_events"):
        return df.agg(F.sum(col)).first()[0]

    route = total(runs.run_on_time_performance_by_route(spark, d))
    assert route == total(runs.run_on_time_performance_by_hour(spark, d))
    assert route == total(runs.run_on_time_by_route_and_hour(spark, d))
    assert route == total(runs.run_on_time_by_vehicle(spark, d))
    assert route == runs.run_network_on_time_summary(spark, d).first().total_stop_events
    assert route == runs.run_overall_median_delay(spark, d).first().measured_events
    assert route == total(runs.run_delay_histogram_by_route(spark, d), "events")
    assert route == total(runs.run_trip_run_delays(spark, d))
    on_time = runs.run_on_time_performance_by_route(spark, d).agg(F.sum("on_time_count")).first()[0]
    assert on_time == runs.run_network_on_time_summary(spark, d).first().on_time_count


def test_refresh_rescores_against_the_current_schedule(spark, scratch_dir):
    updates, stop_times = golden_tables(spark)
    stops = spark.createDataFrame([("S1",)], "stop_id string").select(
        "stop_id", *[F.lit(None).cast("string").alias(c) for c in
                     ["stop_name", "stop_lat", "stop_lon", "municipality", "wheelchair_boarding"]])
    trips = spark.createDataFrame([("T1", "Red", "WD", "x", "0")],
                                  "trip_id string, route_id string, service_id string, "
                                  "trip_headsign string, direction_id string")
    first = {r.route_id for r in models.refresh_models(
        spark, updates, stop_times, stops, trips, f"{scratch_dir}/m").collect()}
    assert first == {"1", "Red", "Owl"}
    without_t1 = stop_times.where(F.col("trip_id") != "T1")
    second = [tuple(r) for r in models.refresh_models(
        spark, updates, without_t1, stops, trips, f"{scratch_dir}/m").collect()]
    assert [r[0] for r in second] == ["1", "Owl"]
    assert second == [tuple(r) for r in marts.on_time_performance_by_route(updates, without_t1)
                      .collect()]
    assert spark.table("int_trip_performance").where("trip_id = 'T1'").count() == 0
