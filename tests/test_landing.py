"""Landed JSON Lines: strict object check, all-or-nothing files, quarantine."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from headway.plans import ingest
from headway.sources.landing import is_json_object, quarantine_landing_lines

# Landed lines made up for the test; the variants below are deliberately broken or odd.
GOOD = ('{"trip_id": "T1", "route_id": "R", "direction_id": 0, "start_date": "20260301", '
        '"start_time": "08:00:00", "vehicle_id": null, "stop_id": "007", "stop_sequence": 1, '
        '"arrival_time": 1772300100, "departure_time": null, "schedule_relationship": '
        '"SCHEDULED", "feed_timestamp": 1772300000}')


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_number long, line string")


def test_is_json_object(spark):
    cases = {GOOD: True, "": False, "   ": False, "[1]": False, '"x"': False, "5": False,
             "null": False, GOOD[:-5]: False, GOOD + " x": False, GOOD + GOOD: False,
             '{"a": {"b": [1, 2]}}': True, " " + GOOD: True}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.ok for r in df.select("line", is_json_object(F.col("line")).alias("ok")).collect()}
    assert got == cases


def test_file_with_a_bad_line_is_rejected_whole(spark, scratch_dir):
    bad_type = GOOD.replace('"direction_id": 0', '"direction_id": "north"')
    extra = GOOD[:-1] + ', "extra": 1}'
    rows = [("a.jsonl", 1, GOOD), ("a.jsonl", 2, extra),
            ("b.jsonl", 1, GOOD), ("b.jsonl", 2, GOOD[:40]),
            ("c.jsonl", 1, bad_type),
            ("d.jsonl", 1, GOOD), ("d.jsonl", 1, GOOD)]
    out = ingest.load_landed_jsonl(spark, lines_df(spark, rows), f"{scratch_dir}/h",
                                   datetime(2026, 3, 16), f"{scratch_dir}/rej")
    got = out.rows.collect()
    assert len(got) == 4 and out.appended == 4
    assert {r.stop_id for r in got} == {"007"}
    assert all(r.vehicle_id is None and r.direction_id == 0 for r in got)
    assert sorted(r.file_name for r in out.rejected.collect()) == ["b.jsonl", "c.jsonl"]


def test_quarantine_lists_distinct_bad_lines(spark):
    rows = [("a.jsonl", 1, GOOD), ("a.jsonl", 2, "{cut"), ("a.jsonl", 2, "{cut"),
            ("b.jsonl", 1, ""), ("b.jsonl", 2, '{"any": ["shape"]}')]
    got = sorted(tuple(r) for r in quarantine_landing_lines(lines_df(spark, rows)).collect())
    assert got == [("a.jsonl", 2, "{cut", 2), ("b.jsonl", 1, "", 1)]


def _python_says_object(line):
    import json

    def no_constants(name):
        raise ValueError(name)
    try:
        return isinstance(json.loads(line, parse_constant=no_constants), dict)
    except ValueError:
        return False


def _json_lines():
    from hypothesis import strategies as st
    scalars = st.one_of(st.none(), st.booleans(), st.integers(-10 ** 6, 10 ** 6),
                        st.text(alphabet="abc é\"\\", max_size=4))
    values = st.recursive(scalars, lambda inner: st.one_of(
        st.lists(inner, max_size=3), st.dictionaries(st.text("xyz", max_size=3), inner, max_size=3)),
        max_leaves=6)
    import json
    docs = values.map(json.dumps)
    broken = st.tuples(docs, st.integers(0, 20), st.sampled_from(["", " ", "x", "}", ",{}", "]"]))
    return st.one_of(docs, broken.map(lambda t: t[0][: max(0, len(t[0]) - t[1])] + t[2]),
                     st.sampled_from(["{'a': 1}", '{"a": NaN}', '{"a": 01}', "", "  ", "null"]))


def test_is_json_object_matches_python_json(spark):
    from hypothesis import given, settings

    @settings(max_examples=40, deadline=None)
    @given(_json_lines())
    def check(line):
        df = spark.createDataFrame([(line,)], "line string")
        got = df.select(is_json_object(F.col("line")).alias("ok")).first().ok
        assert got == _python_says_object(line), line
    check()


def test_read_jsonl_fails_on_a_bad_line(spark, scratch_dir):
    from headway.sources.landing import read_jsonl
    good_dir, bad_dir = f"{scratch_dir}/good", f"{scratch_dir}/bad"
    import os
    os.makedirs(good_dir)
    os.makedirs(bad_dir)
    with open(f"{good_dir}/a.jsonl", "w") as fh:
        fh.write(GOOD + "\n" + GOOD + "\n")
    # A single-quoted string is not JSON; made up for the test.
    with open(f"{bad_dir}/b.jsonl", "w") as fh:
        fh.write(GOOD + "\n" + GOOD.replace('"R"', "'R'") + "\n")
    assert read_jsonl(spark, good_dir).count() == 2
    with pytest.raises(Exception):
        read_jsonl(spark, bad_dir).collect()
