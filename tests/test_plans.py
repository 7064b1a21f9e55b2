"""Physical plans: pruned scans, pushed filters, no Python in the scoring path."""

import re

from conftest import sf_dir
from headway.plans import runs


def formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def scans(plan):
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_route_mart_reads_only_needed_columns(spark):
    plan = formatted(runs.run_on_time_performance_by_route(spark, sf_dir("sf0.001")))
    schemas = scans(plan)
    assert ("struct<trip_id:string,route_id:string,start_date:string,stop_id:string,"
            "arrival_time:bigint>") in schemas
    assert "struct<trip_id:string,arrival_time:string,stop_id:string>" in schemas
    assert "PushedFilters: [IsNotNull(trip_id), IsNotNull(stop_id)]" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_hour_mart_prunes_departures(spark):
    plan = formatted(runs.run_on_time_performance_by_hour(spark, sf_dir("sf0.001")))
    assert all("departure_time" not in s for s in scans(plan))
