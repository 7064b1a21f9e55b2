"""Column functions on hand-picked values, under several session zones."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from headway.functions import time as T
from headway.functions.time import RELATIONSHIP_NAMES

ZONES = ["UTC", "America/New_York", "Asia/Tokyo"]


@pytest.fixture(params=ZONES)
def zoned(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def one(spark, col):
    return spark.range(1).select(col.alias("x")).first().x


def test_epoch_and_zone_conversions(zoned):
    assert one(zoned, T.epoch_to_ntz(F.lit(0))) == datetime(1970, 1, 1)
    assert one(zoned, T.epoch_to_local(F.lit(0), "America/New_York")) == datetime(1969, 12, 31, 19)
    # 2026-03-08 07:30 UTC is 03:30 in New York, just after clocks go forward.
    assert one(zoned, T.epoch_to_local(F.lit(1772955000), "America/New_York")) == \
        datetime(2026, 3, 8, 3, 30)
    assert one(zoned, T.utc_to_local(F.lit("2026-01-15 12:00:00").cast("timestamp_ntz"),
                                     "America/New_York")) == datetime(2026, 1, 15, 7)
    assert one(zoned, T.wall_seconds(F.lit(None).cast("long"), "America/New_York")) is None


def test_wall_clock_read_back_as_instant(zoned):
    gap = T.seconds_between(T.epoch_ntz(), F.lit("2026-03-08 02:30:00").cast("timestamp_ntz"))
    # A wall time in the skipped hour is read with the offset before the change (UTC-5).
    assert one(zoned, T.wall_to_epoch(gap, "America/New_York")) == 1772955000
    summer = T.seconds_between(T.epoch_ntz(), F.lit("2026-07-01 12:00:00").cast("timestamp_ntz"))
    assert one(zoned, T.wall_to_epoch(summer, "America/New_York")) == 1782921600


def test_clock_parts_and_service_dates(zoned):
    assert one(zoned, T.clock_part(F.lit("8:10:00"), 1)) == 8
    assert one(zoned, T.clock_part(F.lit("25:30:07"), 3)) == 7
    assert one(zoned, T.clock_seconds(F.lit(25), F.lit(30), F.lit(0))) == 91800
    assert one(zoned, T.service_day(F.lit("19700102"))) == 1
    assert one(zoned, T.service_day(F.lit(None).cast("string"))) is None
    assert one(zoned, T.try_service_day(F.lit(""))) is None
    assert one(zoned, T.service_midnight(F.lit("20260308"))) == datetime(2026, 3, 8)
    assert one(zoned, T.hour_of_wall(F.lit(91800))) == 1
    assert one(zoned, T.hour_of_wall(F.lit(-1))) == 23


def test_durations_labels_and_codes(zoned):
    a = F.lit("2026-03-08 01:30:00").cast("timestamp_ntz")
    b = F.lit("2026-03-08 03:31:00").cast("timestamp_ntz")
    assert one(zoned, T.seconds_between(a, b)) == 7260
    assert one(zoned, T.add_seconds(a, F.lit(90))) == datetime(2026, 3, 8, 1, 31, 30)
    stamp = F.lit(datetime(2026, 2, 25, 3, 30, 4)).cast("timestamp")
    assert len(one(zoned, T.utc_label(stamp))) == len("20260225T033004Z")
    assert one(zoned, T.utc_label(F.timestamp_seconds(F.lit(1771990204)))) == "20260225T033004Z"
    for code, name in RELATIONSHIP_NAMES.items():
        assert one(zoned, T.relationship_name(F.lit(code))) == name
    assert one(zoned, T.to_double(F.lit("42.352271"))) == 42.352271
    with pytest.raises(Exception):
        one(zoned, T.to_int(F.lit("x1")))
