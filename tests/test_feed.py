"""Decoding landed GTFS-realtime snapshots: defaults, presence and rejected files."""

from datetime import datetime

import pytest

from headway.sources import feed
from headway.sources.gtfs_realtime import message_classes
from headway.plans import ingest


def encode(entities):
    cls = message_classes()
    msg = cls["FeedMessage"]()
    msg.header.gtfs_realtime_version = "2.0"
    for build in entities:
        build(msg.entity.add())
    return msg.SerializeToString()


def full_entity(e):
    e.id = "e1"
    tu = e.trip_update
    tu.trip.trip_id = "T1"
    tu.trip.route_id = "R"
    tu.trip.direction_id = 1
    tu.trip.start_date = "20260301"
    tu.trip.start_time = "25:10:00"
    tu.vehicle.id = "v1"
    tu.timestamp = 1772300000
    s = tu.stop_time_update.add()
    s.stop_sequence = 3
    s.stop_id = "00761"
    s.arrival.time = 1772300100
    s = tu.stop_time_update.add()
    s.stop_id = "S2"
    s.schedule_relationship = 1
    s = tu.stop_time_update.add()
    s.stop_id = "S3"
    s.arrival.delay = 30
    s.departure.time = 1772300300


def bare_entity(e):
    e.id = "e2"
    e.trip_update.trip.trip_id = ""
    e.trip_update.vehicle.SetInParent()


def no_trip_update(e):
    e.id = "e3"


def no_updates(e):
    e.id = "e4"
    e.trip_update.trip.trip_id = "T4"


@pytest.fixture
def files(spark):
    # Snapshots made up for the test; b.pb is deliberately cut short and c.pb is empty.
    good = encode([full_entity, bare_entity, no_trip_update, no_updates])
    rows = [
        ("file:/landing/a.pb", datetime(2026, 3, 1, 12, 0, 4), len(good), bytearray(good)),
        ("file:/landing/b.pb", datetime(2026, 3, 1, 12, 15, 0), len(good) - 7,
         bytearray(good[:-7])),
        ("file:/landing/c.pb", datetime(2026, 3, 1, 12, 30, 0), 0, bytearray(b"")),
    ]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, "
                                       "content binary")


def test_flatten_applies_defaults_and_presence(spark, files):
    rows = feed.flatten_feed(feed.decode_feed(files)).collect()
    assert len(rows) == 3
    by_stop = {r.stop_id: r for r in rows}
    a = by_stop["00761"]
    assert (a.trip_id, a.route_id, a.direction_id, a.start_time, a.vehicle_id) == \
        ("T1", "R", 1, "25:10:00", "v1")
    assert (a.stop_sequence, a.arrival_time, a.departure_time, a.schedule_relationship,
            a.feed_timestamp) == (3, 1772300100, None, "SCHEDULED", 1772300000)
    assert (by_stop["S2"].stop_sequence, by_stop["S2"].schedule_relationship) == (0, "SKIPPED")
    # An arrival present without a time gives 0, not null.
    assert (by_stop["S3"].arrival_time, by_stop["S3"].departure_time) == (0, 1772300300)


def test_decode_feed_entities(spark, files):
    ents = {r.entity_id: r for r in feed.decode_feed(files).collect()}
    assert set(ents) == {"e1", "e2", "e3", "e4"}
    assert ents["e3"].has_trip_update is False and ents["e3"].trip_id is None
    assert ents["e3"].stop_time_updates == []
    assert ents["e2"].vehicle_id == "" and ents["e2"].feed_timestamp == 0
    assert ents["e4"].stop_time_updates == [] and ents["e4"].vehicle_id is None


def test_ingest_counts_and_rejects(spark, files):
    counts = {r.path: r for r in feed.ingest_counts(files).collect()}
    assert (counts["file:/landing/a.pb"].decoded, counts["file:/landing/a.pb"].entities,
            counts["file:/landing/a.pb"].records) == (True, 4, 3)
    assert counts["file:/landing/b.pb"].decoded is False
    assert counts["file:/landing/b.pb"].entities is None
    assert (counts["file:/landing/c.pb"].decoded, counts["file:/landing/c.pb"].entities,
            counts["file:/landing/c.pb"].records) == (False, None, None)


def test_ingest_appends_and_keeps_duplicates(spark, files, scratch_dir):
    at = datetime(2026, 3, 16)
    hist = f"{scratch_dir}/history"
    first = ingest.ingest_feed_snapshots(spark, files, hist, at, f"{scratch_dir}/rejects")
    assert first.rows.count() == 3 and first.appended == 3
    assert sorted(r.path for r in first.rejected.collect()) == ["file:/landing/b.pb", "file:/landing/c.pb"]
    second = ingest.ingest_feed_snapshots(spark, files, hist, at)
    assert second.rows.count() == 6
    assert {r.ingested_at for r in second.rows.collect()} == {at}


def test_land_as_jsonl_round_trip(spark, files, scratch_dir):
    out = ingest.land_feed_as_jsonl(spark, files, f"{scratch_dir}/landing")
    rows = out.collect()
    assert {r.file_name for r in rows} == {"trip_updates_20260301T120004Z.jsonl"}
    assert len(rows) == 3
    import glob
    text = open(glob.glob(f"{scratch_dir}/landing/*.jsonl")[0]).read()
    assert '"vehicle_id":"v1"' in text and '"departure_time":null' in text


def test_decoded_snapshots_line_up_with_the_schedule(spark):
    """Field numbers checked against data: decoded calls exist in the schedule and score sanely."""
    from pyspark.sql import functions as F

    from conftest import sf_dir
    from headway.operators.performance import score_predictions
    from headway.schemas import TRIP_UPDATES

    d = sf_dir("sf0.1")
    rows = feed.flatten_feed(feed.decode_feed(spark.read.parquet(f"{d}/feed_files.parquet")))
    stop_times = spark.read.parquet(f"{d}/stop_times.parquet")
    total = rows.count()
    assert total > 0
    pairs = stop_times.select("trip_id", "stop_id").distinct()
    assert rows.join(pairs, ["trip_id", "stop_id"], "left_semi").count() == total
    history = rows.withColumn("ingested_at", F.lit(None).cast("timestamp_ntz")).select(
        *TRIP_UPDATES.fieldNames())
    scored = score_predictions(history, stop_times, extra=["start_date"])
    same_seq = scored.join(
        stop_times.select("trip_id", "stop_id", F.col("stop_sequence").cast("int")),
        ["trip_id", "stop_id", "stop_sequence"], "left_semi").count()
    assert same_seq >= 0.95 * scored.count()
    med = scored.agg(F.median("arrival_delay_seconds")).first()[0]
    assert abs(med) < 900


def _peak_of_decoding(snapshots):
    """Most bytes of Python objects while one batch of snapshots is decoded, and the entities of each file."""
    import tracemalloc

    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    n = len(snapshots)
    batch = pa.RecordBatch.from_pydict({"path": ["p"] * n, "length": [1] * n, "fetched_at": [datetime(2026, 3, 1)] * n,
                                        "content": snapshots})
    decode = feed._decoder(to_arrow_schema(feed.DECODED_SNAPSHOT))
    tracemalloc.start()
    counts = [c for out in decode([batch]) for c in out.column("entities").value_lengths().to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak, counts


def test_a_long_snapshot_is_decoded_in_little_memory():
    snapshot = encode([full_entity] * 20_000)
    peak, counts = _peak_of_decoding([snapshot])
    assert counts == [20_000] and peak < 4 * len(snapshot)


def test_many_snapshots_in_one_batch_are_decoded_in_little_memory():
    snapshot = encode([full_entity] * 2_000)
    peak, counts = _peak_of_decoding([snapshot] * 60)
    assert counts == [2_000] * 60 and peak < 10 * len(snapshot)


@pytest.fixture
def long_files(spark):
    """Snapshots longer than one group of entities, around one that is cut off for the test."""
    good = encode([full_entity, no_trip_update] * (feed.ENTITY_GROUP + 1))
    rows = [(p, datetime(2026, 3, 1), len(c), bytearray(c)) for p, c in (("a", good), ("b", good[:-5]), ("c", good))]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary").coalesce(1)


def test_counts_of_long_snapshots(long_files):
    n = feed.ENTITY_GROUP + 1
    got = [(r.path, r.decoded, r.entities, r.records) for r in feed.ingest_counts(long_files).collect()]
    assert got == [("a", True, 2 * n, 3 * n), ("b", False, None, None), ("c", True, 2 * n, 3 * n)]


def test_entities_of_long_snapshots_keep_their_order(long_files):
    got = [(r.path, r.entity_id) for r in feed.decode_feed(long_files).collect()]
    assert got == [(p, e) for p in "ac" for _ in range(feed.ENTITY_GROUP + 1) for e in ("e1", "e3")]


def test_text_that_is_not_utf8_rejects_the_file(spark):
    # A snapshot made up for the test, with one byte of a trip id made invalid UTF-8.
    cls = message_classes()
    msg = cls["FeedMessage"]()
    e = msg.entity.add()
    e.id = "x"
    e.trip_update.trip.trip_id = "T"
    e.trip_update.stop_time_update.add().stop_id = "S"
    data = bytearray(msg.SerializeToString())
    data[data.index(b"T")] = 0xFF
    rows = [("file:/landing/u.pb", datetime(2026, 3, 1), len(data), data)]
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, "
                                     "content binary")
    got = feed.ingest_counts(df).first()
    assert got.decoded is False and got.entities is None


def test_jsonl_files_follow_fetch_labels(spark, scratch_dir):
    good = encode([full_entity])
    rows = [("file:/landing/a.pb", datetime(2026, 3, 1, 12, 0, 4, 100000), len(good), bytearray(good)),
            ("file:/landing/b.pb", datetime(2026, 3, 1, 12, 0, 4, 900000), len(good), bytearray(good)),
            ("file:/landing/c.pb", datetime(2026, 3, 1, 12, 15, 0), len(good), bytearray(good))]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, "
                                        "content binary")
    out = ingest.land_feed_as_jsonl(spark, files, f"{scratch_dir}/landing")
    counts = {r.file_name: r["count"] for r in out.groupBy("file_name").count().collect()}
    assert counts == {"trip_updates_20260301T120004Z.jsonl": 6,
                      "trip_updates_20260301T121500Z.jsonl": 3}
