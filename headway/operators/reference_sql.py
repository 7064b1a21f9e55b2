"""Reference SQL (DuckDB dialect) stating what several operators return.

Each constant is a complete query over tables registered under their own
names (``trip_updates``, ``stop_times``, ``stops``, ``trips``).  The tests run
them in DuckDB and compare with the Spark operators; they are a statement of
the results, not the way the library computes them.
"""

# Every prediction matched to its scheduled calls, with delays (the core model),
# carrying start_date and the raw arrival epoch for the derived marts.
_SCORED = """
with st as (
    select trip_id, stop_id, cast(stop_sequence as integer) as sched_sequence,
           cast(split_part(arrival_time, ':', 1) as integer) * 3600
         + cast(split_part(arrival_time, ':', 2) as integer) * 60
         + cast(split_part(arrival_time, ':', 3) as integer) as arr_s,
           cast(split_part(departure_time, ':', 1) as integer) * 3600
         + cast(split_part(departure_time, ':', 2) as integer) * 60
         + cast(split_part(departure_time, ':', 3) as integer) as dep_s
    from stop_times
),
joined as (
    select tu.*, st.arr_s, st.dep_s, st.sched_sequence,
           strptime(tu.start_date, '%Y%m%d') as midnight,
           (to_timestamp(tu.arrival_time) at time zone 'America/New_York') as actual_arrival_timestamp,
           (to_timestamp(tu.departure_time) at time zone 'America/New_York') as actual_departure_timestamp
    from trip_updates tu join st on tu.trip_id = st.trip_id and tu.stop_id = st.stop_id
),
scored as (
    select *,
           midnight + to_seconds(arr_s) as scheduled_arrival_timestamp,
           midnight + to_seconds(dep_s) as scheduled_departure_timestamp
    from joined
),
perf as (
    select trip_id, route_id, direction_id, stop_id, stop_sequence, vehicle_id,
           schedule_relationship, start_date, arrival_time, sched_sequence,
           scheduled_arrival_timestamp, actual_arrival_timestamp,
           cast(epoch(actual_arrival_timestamp) - epoch(scheduled_arrival_timestamp) as bigint)
               as arrival_delay_seconds,
           scheduled_departure_timestamp, actual_departure_timestamp,
           cast(epoch(actual_departure_timestamp) - epoch(scheduled_departure_timestamp) as bigint)
               as departure_delay_seconds
    from scored
),
measured as (
    select *, case when arrival_delay_seconds between -120 and 300 then 1 else 0 end as is_on_time
    from perf where arrival_delay_seconds is not null
)
"""

_MEASURES = """
    count(*) as total_stop_events,
    round(avg(arrival_delay_seconds), 1) + 0.0 as avg_delay_seconds,
    round(median(arrival_delay_seconds), 1) + 0.0 as median_delay_seconds,
    cast(sum(is_on_time) as bigint) as on_time_count,
    round(100.0 * sum(is_on_time) / count(*), 1) + 0.0 as pct_on_time
"""

INT_TRIP_PERFORMANCE_SQL = _SCORED + """
select trip_id, route_id, direction_id, stop_id, stop_sequence, vehicle_id, schedule_relationship,
       scheduled_arrival_timestamp, actual_arrival_timestamp, arrival_delay_seconds,
       scheduled_departure_timestamp, actual_departure_timestamp, departure_delay_seconds
from perf
"""

ON_TIME_BY_ROUTE_SQL = _SCORED + f"""
select route_id, {_MEASURES} from measured group by route_id order by pct_on_time, route_id
"""

ON_TIME_BY_HOUR_SQL = _SCORED + f"""
select cast(hour(scheduled_arrival_timestamp) as integer) as scheduled_hour, {_MEASURES}
from measured group by 1 order by 1
"""

ON_TIME_BY_ROUTE_AND_HOUR_SQL = _SCORED + f"""
select route_id, cast(hour(scheduled_arrival_timestamp) as integer) as scheduled_hour, {_MEASURES}
from measured group by 1, 2
"""

ON_TIME_BY_ROUTE_AND_DIRECTION_SQL = _SCORED + f"""
select route_id, direction_id, {_MEASURES} from measured group by 1, 2
"""

ON_TIME_BY_STOP_SQL = _SCORED + f"""
select stop_id, {_MEASURES} from measured group by 1
"""

ON_TIME_BY_SERVICE_DATE_SQL = _SCORED + f"""
select cast(strptime(start_date, '%Y%m%d') as date) as service_date, {_MEASURES}
from measured group by 1
"""

ON_TIME_BY_ROUTE_AND_DATE_SQL = _SCORED + f"""
select route_id, cast(strptime(start_date, '%Y%m%d') as date) as service_date, {_MEASURES}
from measured group by 1, 2
"""

ON_TIME_BY_WEEKDAY_SQL = _SCORED + f"""
select cast(isodow(strptime(start_date, '%Y%m%d')) as integer) as iso_weekday, {_MEASURES}
from measured group by 1
"""

ON_TIME_BY_VEHICLE_SQL = _SCORED + f"""
select vehicle_id, {_MEASURES} from measured group by 1
"""

NETWORK_ON_TIME_SUMMARY_SQL = _SCORED + """
select count(*) as total_stop_events,
       round(avg(arrival_delay_seconds), 1) + 0.0 as avg_delay_seconds,
       round(median(arrival_delay_seconds), 1) + 0.0 as median_delay_seconds,
       cast(coalesce(sum(is_on_time), 0) as bigint) as on_time_count,
       round(100.0 * sum(is_on_time) / nullif(count(*), 0), 1) + 0.0 as pct_on_time
from measured
"""

OVERALL_MEDIAN_DELAY_SQL = _SCORED + """
select count(*) as measured_events, median(arrival_delay_seconds) + 0.0 as median_delay_seconds
from measured
"""

TRIP_RUN_DELAYS_SQL = _SCORED + """
select trip_id, start_date, count(*) as total_stop_events,
       round(avg(arrival_delay_seconds), 1) + 0.0 as avg_delay_seconds,
       min(arrival_delay_seconds) as min_delay_seconds,
       max(arrival_delay_seconds) as max_delay_seconds,
       cast(sum(is_on_time) as bigint) as on_time_count
from measured group by 1, 2
"""

DELAY_HISTOGRAM_BY_ROUTE_SQL = _SCORED + """
select route_id, cast(60 * floor(arrival_delay_seconds / 60.0) as bigint) as bucket_start_seconds,
       count(*) as events
from measured group by 1, 2
"""

DELAY_PERCENTILES_BY_ROUTE_SQL = _SCORED + """
select route_id, count(*) as total_stop_events,
       quantile_cont(arrival_delay_seconds, 0.1) + 0.0 as p10_delay_seconds,
       quantile_cont(arrival_delay_seconds, 0.5) + 0.0 as p50_delay_seconds,
       quantile_cont(arrival_delay_seconds, 0.9) + 0.0 as p90_delay_seconds
from measured group by 1
"""

DEPARTURE_PERFORMANCE_BY_ROUTE_SQL = _SCORED + """
, dep as (
    select route_id, departure_delay_seconds as d,
           case when departure_delay_seconds between -120 and 300 then 1 else 0 end as ok
    from perf where departure_delay_seconds is not null
)
select route_id, count(*) as total_stop_events, round(avg(d), 1) + 0.0 as avg_delay_seconds,
       round(median(d), 1) + 0.0 as median_delay_seconds, cast(sum(ok) as bigint) as on_time_count,
       round(100.0 * sum(ok) / count(*), 1) + 0.0 as pct_on_time
from dep group by 1 order by pct_on_time, route_id
"""

ON_TIME_BY_ROUTE_MIN_EVENTS_SQL = _SCORED + f"""
select * from (select route_id, {_MEASURES} from measured group by route_id)
where total_stop_events >= 100 order by pct_on_time, route_id
"""

ON_TIME_BY_ROUTE_SEQUENCE_MATCHED_SQL = _SCORED + f"""
, seq as (select * from measured where stop_sequence = sched_sequence)
select route_id, {_MEASURES} from seq group by route_id order by pct_on_time, route_id
"""

UNMATCHED_PREDICTIONS_BY_ROUTE_SQL = """
with keys as (select distinct trip_id, stop_id from stop_times),
flagged as (
    select tu.route_id, k.trip_id is null as unmatched
    from trip_updates tu left join keys k on tu.trip_id = k.trip_id and tu.stop_id = k.stop_id
)
select route_id, count(*) as predictions, cast(sum(unmatched::int) as bigint) as unmatched,
       round(100.0 * sum(unmatched::int) / count(*), 1) + 0.0 as pct_unmatched
from flagged group by 1
"""

LOOP_FANOUT_CALLS_SQL = """
with calls as (
    select trip_id, stop_id, count(*) as scheduled_calls from stop_times
    group by 1, 2 having count(*) > 1
),
preds as (select trip_id, stop_id, count(*) as predictions from trip_updates group by 1, 2)
select c.trip_id, c.stop_id, c.scheduled_calls, p.predictions,
       c.scheduled_calls * p.predictions as joined_rows
from calls c join preds p on c.trip_id = p.trip_id and c.stop_id = p.stop_id
"""

ZERO_EPOCH_ARRIVALS_SQL = """
select route_id,
       cast(sum(case when arrival_time = 0 then 1 else 0 end) as bigint) as zero_arrivals,
       cast(sum(case when departure_time = 0 then 1 else 0 end) as bigint) as zero_departures,
       cast(sum(case when feed_timestamp = 0 then 1 else 0 end) as bigint) as zero_feed_timestamps
from trip_updates group by 1
having sum(case when arrival_time = 0 then 1 else 0 end)
     + sum(case when departure_time = 0 then 1 else 0 end)
     + sum(case when feed_timestamp = 0 then 1 else 0 end) > 0
"""

SCHEDULE_RELATIONSHIP_COUNTS_BY_ROUTE_SQL = """
select route_id, schedule_relationship, count(*) as predictions, count(arrival_time) as with_arrival
from trip_updates group by 1, 2
"""

DISTINCT_VEHICLES_BY_ROUTE_AND_DATE_SQL = """
select route_id, start_date, count(*) as predictions, count(distinct vehicle_id) as vehicles,
       count(distinct trip_id) as trips
from trip_updates group by 1, 2
"""

REPEATED_HISTORY_ROWS_SQL = """
select trip_id, route_id, direction_id, start_date, start_time, vehicle_id, stop_id, stop_sequence,
       arrival_time, departure_time, schedule_relationship, feed_timestamp, ingested_at,
       count(*) as copies
from trip_updates group by all having count(*) > 1
"""

DEDUPLICATED_HISTORY_SQL = """
select distinct * from trip_updates
"""

RELOADED_PREDICTIONS_SQL = """
select trip_id, route_id, direction_id, start_date, start_time, vehicle_id, stop_id, stop_sequence,
       arrival_time, departure_time, schedule_relationship, feed_timestamp,
       count(distinct ingested_at) as loads, count(*) as stored_rows,
       min(ingested_at) as first_ingested_at, max(ingested_at) as last_ingested_at
from trip_updates
group by trip_id, route_id, direction_id, start_date, start_time, vehicle_id, stop_id, stop_sequence,
         arrival_time, departure_time, schedule_relationship, feed_timestamp
having count(distinct ingested_at) > 1
"""

PREDICTIONS_PER_VISIT_SQL = """
select trip_id, start_date, stop_id, stop_sequence, count(*) as predictions,
       count(distinct feed_timestamp) as polls,
       min(feed_timestamp) as first_feed_timestamp, max(feed_timestamp) as last_feed_timestamp,
       max(case when arrival_time <> 0 then arrival_time end)
         - min(case when arrival_time <> 0 then arrival_time end) as arrival_spread_seconds
from trip_updates group by 1, 2, 3, 4
"""

LATEST_PREDICTION_PER_VISIT_SQL = """
select trip_id, route_id, direction_id, start_date, start_time, vehicle_id, stop_id, stop_sequence,
       arrival_time, departure_time, schedule_relationship, feed_timestamp, ingested_at
from (
    select *, row_number() over (
        partition by trip_id, start_date, stop_id, stop_sequence
        order by feed_timestamp desc nulls last, ingested_at desc nulls last,
                 route_id desc nulls last, direction_id desc nulls last,
                 start_time desc nulls last, vehicle_id desc nulls last,
                 arrival_time desc nulls last, departure_time desc nulls last,
                 schedule_relationship desc nulls last) as rn
    from trip_updates
) where rn = 1
"""

INGEST_LAG_BY_LOAD_SQL = """
select ingested_at, count(*) as rows,
       min(case when feed_timestamp > 0 then feed_timestamp end) as min_feed_timestamp,
       max(case when feed_timestamp > 0 then feed_timestamp end) as max_feed_timestamp,
       cast(floor(epoch(ingested_at)) as bigint)
         - max(case when feed_timestamp > 0 then feed_timestamp end) as lag_seconds
from trip_updates group by 1
"""

FEED_COVERAGE_GAPS_SQL = """
with ts as (select distinct feed_timestamp as t from trip_updates where feed_timestamp > 0),
seq as (select lag(t) over (order by t) as gap_start, t as gap_end from ts)
select gap_start, gap_end, gap_end - gap_start as gap_seconds from seq
where gap_start is not null and gap_end - gap_start > 1800
"""

PREDICTION_ERROR_BY_LEAD_TIME_SQL = """
with used as (
    select trip_id, route_id, direction_id, start_date, start_time, vehicle_id, stop_id,
           stop_sequence, arrival_time, departure_time, schedule_relationship, feed_timestamp,
           max(ingested_at) as ingested_at
    from trip_updates
    where arrival_time is not null and arrival_time <> 0 and feed_timestamp > 0
    group by all
),
finals as (
    select trip_id, start_date, stop_id, stop_sequence,
           arg_max(arrival_time, (feed_timestamp, ingested_at, arrival_time)) as final_arrival
    from used group by 1, 2, 3, 4
),
scored as (
    select f.final_arrival - u.feed_timestamp as lead, u.arrival_time - f.final_arrival as error
    from used u join finals f
      on u.trip_id = f.trip_id and u.start_date = f.start_date and u.stop_id = f.stop_id
     and u.stop_sequence = f.stop_sequence
)
select cast(5 * floor(lead / 300.0) as bigint) as lead_bucket_minutes, count(*) as predictions,
       avg(error) as mean_error_seconds, avg(abs(error)) as mean_abs_error_seconds
from scored where lead >= 0 group by 1
"""

STG_STOP_TIMES_SQL = """
select trip_id, stop_id, cast(stop_sequence as integer) as stop_sequence,
       cast(split_part(arrival_time, ':', 1) as integer) as arrival_hour,
       cast(split_part(arrival_time, ':', 2) as integer) as arrival_minute,
       cast(split_part(arrival_time, ':', 3) as integer) as arrival_second,
       cast(split_part(departure_time, ':', 1) as integer) as departure_hour,
       cast(split_part(departure_time, ':', 2) as integer) as departure_minute,
       cast(split_part(departure_time, ':', 3) as integer) as departure_second
from stop_times
"""

STG_TRIP_UPDATES_SQL = """
select trip_id, route_id, direction_id, start_date, start_time, vehicle_id, stop_id, stop_sequence,
       (to_timestamp(arrival_time) at time zone 'America/New_York') as arrival_timestamp,
       (to_timestamp(departure_time) at time zone 'America/New_York') as departure_timestamp,
       (to_timestamp(feed_timestamp) at time zone 'America/New_York') as feed_timestamp,
       schedule_relationship, ingested_at
from trip_updates
"""

STG_STOPS_SQL = """
select stop_id, stop_name, cast(stop_lat as double) as stop_lat, cast(stop_lon as double) as stop_lon,
       municipality, wheelchair_boarding
from stops
"""

STG_TRIPS_SQL = """
select trip_id, route_id, service_id, trip_headsign, cast(direction_id as integer) as direction_id
from trips
"""

CHECK_UNIQUE_KEYS_SQL = """
select 'stg_stops' as model, 'stop_id' as column_name, stop_id as value, count(*) as occurrences
from stops where stop_id is not null group by stop_id having count(*) > 1
union all
select 'stg_trips', 'trip_id', trip_id, count(*) from trips
where trip_id is not null group by trip_id having count(*) > 1
"""

CHECK_NOT_NULL_KEYS_SQL = """
select 'stg_stops' as model, 'stop_id' as column_name,
       cast(count(*) - count(stop_id) as bigint) as failures from stops
union all select 'stg_trips', 'trip_id', count(*) - count(trip_id) from trips
union all select 'stg_trip_updates', 'trip_id', count(*) - count(trip_id) from trip_updates
union all select 'stg_trip_updates', 'stop_id', count(*) - count(stop_id) from trip_updates
"""

_HOUR_MART = f"""
with hour_mart as (
    select cast(hour(scheduled_arrival_timestamp) as integer) as scheduled_hour, {_MEASURES}
    from measured group by 1
)
"""

_ROUTE_MART = f"""
with route_mart as (select route_id, {_MEASURES} from measured group by route_id)
"""

DAYPART_SUMMARY_SQL = _SCORED + ", " + _HOUR_MART.strip().removeprefix("with ") + """
, parts as (
    select *, case when scheduled_hour in (0, 3, 4, 5) then 'overnight'
                   when scheduled_hour between 7 and 9 then 'morning'
                   when scheduled_hour between 14 and 19 then 'afternoon_evening'
                   when scheduled_hour between 21 and 23 then 'late_evening' end as period
    from hour_mart
)
select period, count(*) as hours, min(pct_on_time) as min_pct_on_time,
       max(pct_on_time) as max_pct_on_time, min(avg_delay_seconds) as min_avg_delay_seconds,
       max(avg_delay_seconds) as max_avg_delay_seconds
from parts where period is not null group by 1
"""

WORST_HOUR_SQL = _SCORED + ", " + _HOUR_MART.strip().removeprefix("with ") + """
select * from hour_mart order by pct_on_time, scheduled_hour limit 1
"""

WORST_ROUTE_SQL = _SCORED + ", " + _ROUTE_MART.strip().removeprefix("with ") + """
select * from route_mart order by pct_on_time, route_id limit 1
"""

RUN_QUALITY_CHECKS_SQL = """
with u as (
    select 'stg_stops' as model, 'stop_id' as column_name, 'unique' as check_name,
           (select count(*) from (select stop_id from stops where stop_id is not null
                                  group by 1 having count(*) > 1)) as failures
    union all
    select 'stg_stops', 'stop_id', 'not_null', (select count(*) - count(stop_id) from stops)
    union all
    select 'stg_trips', 'trip_id', 'unique',
           (select count(*) from (select trip_id from trips where trip_id is not null
                                  group by 1 having count(*) > 1))
    union all
    select 'stg_trips', 'trip_id', 'not_null', (select count(*) - count(trip_id) from trips)
    union all
    select 'stg_trip_updates', 'trip_id', 'not_null',
           (select count(*) - count(trip_id) from trip_updates)
    union all
    select 'stg_trip_updates', 'stop_id', 'not_null',
           (select count(*) - count(stop_id) from trip_updates)
)
select model, column_name, check_name, cast(failures as bigint) as failures, failures = 0 as passed
from u
"""

INT_TRIP_PERFORMANCE_BY_SEQUENCE_SQL = _SCORED + """
select trip_id, route_id, direction_id, stop_id, stop_sequence, vehicle_id, schedule_relationship,
       scheduled_arrival_timestamp, actual_arrival_timestamp, arrival_delay_seconds,
       scheduled_departure_timestamp, actual_departure_timestamp, departure_delay_seconds
from perf where stop_sequence = sched_sequence
"""

_ELAPSED = _SCORED + """
, elapsed as (
    select *, arrival_time - cast(epoch(timezone('America/New_York', scheduled_arrival_timestamp))
                                  as bigint) as elapsed_delay_seconds
    from measured
)
"""

ELAPSED_DELAY_BY_ROUTE_SQL = _ELAPSED + """
, flagged as (
    select route_id, elapsed_delay_seconds as d,
           case when elapsed_delay_seconds between -120 and 300 then 1 else 0 end as ok
    from elapsed
)
select route_id, count(*) as total_stop_events, round(avg(d), 1) + 0.0 as avg_delay_seconds,
       round(median(d), 1) + 0.0 as median_delay_seconds, cast(sum(ok) as bigint) as on_time_count,
       round(100.0 * sum(ok) / count(*), 1) + 0.0 as pct_on_time
from flagged group by 1 order by pct_on_time, route_id
"""

DST_SHIFTED_EVENTS_SQL = _ELAPSED + """
select start_date, arrival_delay_seconds - elapsed_delay_seconds as shift_seconds, count(*) as events
from elapsed where arrival_delay_seconds <> elapsed_delay_seconds group by 1, 2
"""

ON_TIME_BY_ROUTE_LATEST_PREDICTION_SQL = _SCORED.replace(
    "from trip_updates tu join st",
    "from (" + LATEST_PREDICTION_PER_VISIT_SQL + ") tu join st") + f"""
select route_id, {_MEASURES} from measured group by route_id order by pct_on_time, route_id
"""

ON_TIME_BY_ROUTE_LENIENT_SQL = """
with st as (
    select trip_id, stop_id,
           try_cast(split_part(arrival_time, ':', 1) as integer) * 3600
         + try_cast(split_part(arrival_time, ':', 2) as integer) * 60
         + try_cast(split_part(arrival_time, ':', 3) as integer) as arr_s
    from stop_times
),
perf as (
    select tu.route_id,
           cast(epoch(to_timestamp(nullif(tu.arrival_time, 0)) at time zone 'America/New_York')
              - epoch(try_strptime(tu.start_date, '%Y%m%d') + to_seconds(st.arr_s)) as bigint) as d
    from trip_updates tu join st on tu.trip_id = st.trip_id and tu.stop_id = st.stop_id
),
flagged as (
    select route_id, d, case when d between -120 and 300 then 1 else 0 end as ok
    from perf where d is not null
)
select route_id, count(*) as total_stop_events, round(avg(d), 1) + 0.0 as avg_delay_seconds,
       round(median(d), 1) + 0.0 as median_delay_seconds, cast(sum(ok) as bigint) as on_time_count,
       round(100.0 * sum(ok) / count(*), 1) + 0.0 as pct_on_time
from flagged group by 1 order by pct_on_time, route_id
"""

ON_TIME_BY_ROUTE_AND_DAYPART_SQL = _SCORED + f"""
, parts as (
    select *, case when hour(scheduled_arrival_timestamp) in (0, 3, 4, 5) then 'overnight'
                   when hour(scheduled_arrival_timestamp) between 7 and 9 then 'morning'
                   when hour(scheduled_arrival_timestamp) between 14 and 19 then 'afternoon_evening'
                   when hour(scheduled_arrival_timestamp) between 21 and 23 then 'late_evening'
              end as period
    from measured
)
select route_id, period, {_MEASURES} from parts where period is not null group by 1, 2
"""

QUARANTINE_LANDING_LINES_SQL = """
select file_name, line_number, first(line) as line, count(*) as copies
from landing_lines
where not case when json_valid(line) then json_type(line) = 'OBJECT' else false end
group by 1, 2
"""

# Landed lines loaded all or nothing per file, stamped with the runs' fixed load time.
LOAD_LANDED_JSONL_SQL = """
with typed as (
    select file_name, line,
           case when json_valid(line) and json_type(line) = 'OBJECT' then
               coalesce(json_type(line, '$.direction_id'), 'NULL') in ('NULL', 'BIGINT', 'UBIGINT')
               and coalesce(abs(try_cast(json_extract(line, '$.direction_id') as hugeint)), 0) < 2147483648
               and coalesce(json_type(line, '$.stop_sequence'), 'NULL') in ('NULL', 'BIGINT', 'UBIGINT')
               and coalesce(abs(try_cast(json_extract(line, '$.stop_sequence') as hugeint)), 0) < 2147483648
               and coalesce(json_type(line, '$.arrival_time'), 'NULL') in ('NULL', 'BIGINT', 'UBIGINT')
               and coalesce(try_cast(json_extract(line, '$.arrival_time') as hugeint), 0)
                   < 9223372036854775808
               and coalesce(json_type(line, '$.departure_time'), 'NULL') in ('NULL', 'BIGINT', 'UBIGINT')
               and coalesce(try_cast(json_extract(line, '$.departure_time') as hugeint), 0)
                   < 9223372036854775808
               and coalesce(json_type(line, '$.feed_timestamp'), 'NULL') in ('NULL', 'BIGINT', 'UBIGINT')
               and coalesce(try_cast(json_extract(line, '$.feed_timestamp') as hugeint), 0)
                   < 9223372036854775808
           else false end as ok
    from landing_lines
),
good as (select file_name from typed group by 1 having bool_and(ok))
select json_extract_string(line, '$.trip_id') as trip_id,
       json_extract_string(line, '$.route_id') as route_id,
       cast(json_extract(line, '$.direction_id') as integer) as direction_id,
       json_extract_string(line, '$.start_date') as start_date,
       json_extract_string(line, '$.start_time') as start_time,
       json_extract_string(line, '$.vehicle_id') as vehicle_id,
       json_extract_string(line, '$.stop_id') as stop_id,
       cast(json_extract(line, '$.stop_sequence') as integer) as stop_sequence,
       cast(json_extract(line, '$.arrival_time') as bigint) as arrival_time,
       cast(json_extract(line, '$.departure_time') as bigint) as departure_time,
       json_extract_string(line, '$.schedule_relationship') as schedule_relationship,
       cast(json_extract(line, '$.feed_timestamp') as bigint) as feed_timestamp,
       timestamp '2026-03-16 00:00:00' as ingested_at
from typed where file_name in (select file_name from good)
"""

DELAY_ADDED_BY_SEGMENT_SQL = _SCORED.replace(
    "from trip_updates tu join st",
    "from (" + LATEST_PREDICTION_PER_VISIT_SQL + ") tu join st") + """
, visits as (
    select route_id, trip_id, start_date, stop_sequence, stop_id, min(arrival_delay_seconds) as delay
    from measured where stop_sequence = sched_sequence and arrival_time <> 0 group by all
),
segments as (
    select route_id, lag(stop_id) over run as from_stop_id, stop_id as to_stop_id, delay - lag(delay) over run as added
    from visits window run as (partition by route_id, trip_id, start_date order by stop_sequence, stop_id)
)
select route_id, from_stop_id, to_stop_id, count(*) as runs, avg(added) as avg_added_delay_seconds
from segments where from_stop_id is not null group by all
"""

VEHICLE_REPORTING_SPELLS_SQL = """
with known as (select *, feed_timestamp as t from trip_updates where vehicle_id <> '' and feed_timestamp > 0),
marked as (
    select vehicle_id, t, t - lag(t) over (partition by vehicle_id order by t) <= 1200 as joined
    from (select distinct vehicle_id, t from known)
),
numbered as (
    select *, count(*) filter (joined is not true) over (partition by vehicle_id order by t) as spell from marked
)
select vehicle_id, min(t) as spell_start, max(t) as spell_end, count(distinct t) as reports,
       count(distinct (trip_id, start_date)) as trips
from numbered join known using (vehicle_id, t) group by vehicle_id, spell
"""

SILENT_VEHICLE_ALERTS_SQL = """
with reports as (
    select vehicle_id, feed_timestamp as t, greatest(max(arrival_time), max(departure_time)) as until
    from trip_updates where vehicle_id <> '' and feed_timestamp > 0 group by all
),
followed as (select *, lead(t) over (partition by vehicle_id order by t) as following from reports)
select vehicle_id, t as last_report, following as next_report from followed
where until > t + 1200 and coalesce(following > t + 1200, true) and (select max(t) from reports) > t + 1200
"""

MISSED_CONNECTIONS_SQL = _SCORED.replace(
    "from trip_updates tu join st",
    "from (" + LATEST_PREDICTION_PER_VISIT_SQL + ") tu join st") + """
, calls as (
    select *, row_number() over () as id from (
        select distinct trip_id, start_date, stop_id, stop_sequence, route_id, direction_id, arrival_time, departure_time,
               scheduled_arrival_timestamp as due, scheduled_departure_timestamp as leaves
        from scored where stop_sequence = sched_sequence)
),
connections as (
    select a.id, a.route_id as from_route_id, d.route_id as to_route_id, a.stop_id, a.arrival_time, d.departure_time,
           row_number() over (partition by a.id, d.route_id, d.direction_id
                              order by d.leaves, d.departure_time desc) as place
    from calls a join calls d on a.stop_id = d.stop_id and a.route_id <> d.route_id
        and d.leaves between a.due and a.due + interval 600 seconds
    where a.arrival_time <> 0 and d.departure_time <> 0
)
select from_route_id, to_route_id, stop_id, count(*) as connections,
       count(*) filter (departure_time < arrival_time) as missed_connections
from connections where place = 1 group by all
"""

SUGGESTED_SCHEDULE_TIMES_SQL = _SCORED.replace(
    "from trip_updates tu join st",
    "from (" + LATEST_PREDICTION_PER_VISIT_SQL + ") tu join st") + """
, visits as (
    select trip_id, start_date, stop_sequence, stop_id, min(arrival_delay_seconds) as delay
    from measured where stop_sequence = sched_sequence and arrival_time <> 0 group by all
),
observed as (
    select trip_id, stop_id, stop_sequence, count(*) as visits, cast(round(median(delay)) as bigint) as late
    from visits group by all
),
moved as (
    select c.*, coalesce(o.visits, 0) as visits, greatest(c.planned + coalesce(o.late, 0), 0) as moved
    from (select trip_id, stop_id, sched_sequence as stop_sequence, max(arr_s) as planned
          from st where arr_s is not null group by all) c
    left join observed o using (trip_id, stop_id, stop_sequence)
),
raised as (
    select *, greatest(moved, max(moved) over (partition by trip_id order by stop_sequence
                                               range between unbounded preceding and 1 preceding)) as suggested
    from moved
)
select trip_id, stop_id, stop_sequence, visits,
       printf('%02d:%02d:%02d', planned // 3600, planned // 60 % 60, planned % 60) as scheduled_arrival,
       printf('%02d:%02d:%02d', suggested // 3600, suggested // 60 % 60, suggested % 60) as suggested_arrival
from raised
"""
