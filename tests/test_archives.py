"""Schedule archives: members, CSV parsing rules and the newest complete archive."""

import io
import zipfile
from datetime import datetime

import pytest

from headway.plans.schedule import refresh_schedule
from headway.sources import archives
from headway.sources.archives import NULL_TOKENS

# Archive members made up for the test, with a byte-order mark, quotes and null tokens.
STOPS = ("﻿STOP_ID,STOP_NAME,STOP_DESC\r\n"
         "007,\"Main St, \"\"North\"\"\",\"two\r\nlines\"\r\n"
         "8,Depot ,NA\r\n"
         ",Nameless,\r\n")
TRIPS = "route_id,service_id,trip_id,trip_headsign\r\n1,WD,T1,null\r\n"
TIMES = ("trip_id,arrival_time,departure_time,stop_id,stop_sequence\r\n"
         "T1,25:30:00,25:30:00,007,1\r\n")


def zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def archives_df(spark):
    full = zip_bytes({"stops.txt": STOPS, "trips.txt": TRIPS, "stop_times.txt": TIMES,
                      "calendar.txt": "x\r\n"})
    partial = zip_bytes({"stops.txt": STOPS, "stop_times.txt": TIMES})
    rows = [("file:/s/feed/a.zip", datetime(2026, 3, 1), len(full), bytearray(full)),
            ("file:/s/feed/b.zip", datetime(2026, 3, 2), len(partial), bytearray(partial))]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, "
                                       "content binary")


def test_members_listed_with_completeness(spark):
    got = sorted(tuple(r) for r in archives.extract_schedule_archives(archives_df(spark)).collect())
    assert [(p[-5:], m, c) for p, m, _, c in got] == [
        ("a.zip", "stop_times.txt", True), ("a.zip", "stops.txt", True),
        ("a.zip", "trips.txt", True),
        ("b.zip", "stop_times.txt", False), ("b.zip", "stops.txt", False)]


def test_csv_rules(spark):
    stops = archives.read_schedule_stops(archives_df(spark)).where("path like '%a.zip'").collect()
    assert [r.stop_id for r in stops] == ["007", "8", None]
    assert stops[0].stop_name == 'Main St, "North"'
    assert stops[0].stop_desc == "two\r\nlines"
    assert stops[1].stop_name == "Depot " and stops[1].stop_desc is None
    assert stops[0].platform_code is None
    trips = archives.read_schedule_trips(archives_df(spark)).collect()
    assert len(trips) == 1 and trips[0].trip_headsign is None


def test_null_tokens_listed():
    assert "NA" in NULL_TOKENS and "null" in NULL_TOKENS and "" not in NULL_TOKENS


def test_refresh_uses_newest_complete_archive(spark, scratch_dir):
    counts = dict(tuple(r) for r in refresh_schedule(spark, archives_df(spark),
                                                     f"{scratch_dir}/schedule").collect())
    assert counts == {"stops": 3, "trips": 1, "stop_times": 1}
    current, rejected = archives.current_archives(archives_df(spark))
    assert [r.path for r in current.collect()] == ["file:/s/feed/a.zip"]
    assert [r.path for r in rejected.collect()] == ["file:/s/feed/b.zip"]


def test_extracted_members_read_back_with_spark_csv(spark, scratch_dir):
    dest = f"{scratch_dir}/members"
    archives.extract_schedule_archives(archives_df(spark), dest).collect()
    stops = archives.read_schedule_csv(spark, f"{dest}/archive=*a.zip/member=stops.txt")
    got = stops.collect()
    assert stops.columns == ["stop_id", "stop_name", "stop_desc"]
    assert [r.stop_id for r in got] == ["007", "8", None]
    assert got[0].stop_name == 'Main St, "North"' and got[1].stop_desc is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_members_match_pandas_reader(spark, folder):
    import pandas as pd

    from conftest import sf_dir
    from headway.plans import runs

    d = sf_dir(folder)
    table = runs.table(spark, d, "schedule_archives")
    readers = {"stops.txt": runs.run_read_schedule_stops, "trips.txt": runs.run_read_schedule_trips,
               "stop_times.txt": runs.run_read_schedule_stop_times}
    for member, run in readers.items():
        want = []
        for arch in table.select("path", "content").collect():
            z = zipfile.ZipFile(io.BytesIO(arch.content))
            if member not in z.namelist():
                continue
            frame = pd.read_csv(io.BytesIO(z.read(member)), dtype=str, encoding="utf-8-sig")
            frame.columns = [c.lower() for c in frame.columns]
            for rec in frame.itertuples(index=False):
                want.append((arch.path,) + tuple(None if pd.isna(v) else v for v in rec))
        got = [tuple(r) for r in run(spark, d).collect()]
        assert sorted(got, key=str) == sorted(want, key=str), member


def test_extracted_members_round_trip_exactly(spark, scratch_dir):
    import glob

    from conftest import sf_dir
    from headway.plans import runs

    table = runs.table(spark, sf_dir("sf0.01"), "schedule_archives")
    dest = f"{scratch_dir}/members"
    archives.extract_schedule_archives(table, dest).collect()
    for arch in table.select("path", "content").collect():
        z = zipfile.ZipFile(io.BytesIO(arch.content))
        name = arch.path.rsplit("/", 1)[-1]
        for member in ["stops.txt", "trips.txt", "stop_times.txt"]:
            parts = glob.glob(f"{dest}/archive=*{name}/member={member}/part-*")
            if member not in z.namelist():
                assert parts == []
                continue
            written = b"".join(open(p, "rb").read() for p in sorted(parts))
            original = z.read(member)
            assert written == original or written == original + b"\n"
