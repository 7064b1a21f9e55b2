"""Time and text-parsing columns.

Nothing here depends on the session time zone.  Local clock times are
carried as *wall-clock seconds* (seconds since 1970-01-01 00:00 on the local
clock): ``from_utc_timestamp`` / ``to_utc_timestamp`` shift an instant by the
zone's offset without reading the session zone, and ``timestamp_ntz`` values
are built by adding seconds to the NTZ epoch.  Durations are subtractions,
never ``timestampdiff`` (which reads the session zone).  Casts are the strict
ANSI forms, so malformed text fails the query instead of turning silently
into null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ntz() -> Column:
    """The Unix epoch as a ``timestamp_ntz`` literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def epoch_to_ntz(seconds) -> Column:
    """Epoch seconds as the UTC wall-clock time."""
    return F.timestamp_add("SECOND", _col(seconds), epoch_ntz())


def utc_to_local(ts, tz: str) -> Column:
    """A UTC wall-clock time as the wall-clock time of ``tz``, daylight saving applied."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(ts))


def wall_seconds(seconds, tz: str) -> Column:
    """Epoch seconds as the local wall clock of ``tz``, counted in seconds since 1970-01-01 00:00.

    ``from_utc_timestamp`` works on the instant itself, so the value does not
    depend on the session zone; it is much cheaper per row than converting
    ``timestamp_ntz`` values between zones.
    """
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(_col(seconds)), tz))


def wall_to_ntz(wall) -> Column:
    """Wall-clock seconds since 1970-01-01 00:00 as a ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", _col(wall), epoch_ntz())


def epoch_to_local(seconds, tz: str) -> Column:
    """Epoch seconds as the local wall-clock time of ``tz``; null stays null."""
    return wall_to_ntz(wall_seconds(seconds, tz))


def wall_to_epoch(wall, tz: str) -> Column:
    """Wall-clock seconds of ``tz`` read as an instant, in epoch seconds.

    A wall time inside the hour skipped at the spring change is read with the
    offset in force before the change.
    """
    return F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(_col(wall)), tz))


def local_to_epoch(ts, tz: str) -> Column:
    """A ``timestamp_ntz`` wall-clock time of ``tz`` read as an instant, in epoch seconds."""
    return wall_to_epoch(seconds_between(epoch_ntz(), ts), tz)


def service_day(text) -> Column:
    """Days since 1970-01-01 of a ``yyyyMMdd`` service date; malformed text fails the query.

    The text is cast once to an integer and split arithmetically, several
    times cheaper per row than a pattern-based parse.  Of texts of eight
    characters, only eight digits reach 10,000,000, so signs and blanks fail,
    and so do years before 1000; ``make_date`` rejects impossible dates.
    """
    s = _col(text)
    v = s.cast("int")
    day = F.make_date((v / 10000).cast("int"), (v / 100).cast("int") % 100, v % 100)
    return (F.when(s.isNull(), F.lit(None).cast("int"))
            .when((F.length(s) == 8) & (v >= 10_000_000), F.unix_date(day))
            .otherwise(F.raise_error(F.concat(F.lit("malformed service date: "), s)).cast("int")))


def try_service_day(text) -> Column:
    """``service_day``, but null for text that is not a ``yyyyMMdd`` date."""
    return F.unix_date(F.try_to_date(_col(text), "yyyyMMdd"))


def hour_of_wall(wall) -> Column:
    """Hour of day, 0 to 23, of wall-clock seconds."""
    return F.floor(F.pmod(_col(wall), F.lit(86400)) / 3600).cast("int")


def clock_part(text, n: int) -> Column:
    """The n-th (1-based) ':'-separated part of a clock text as an integer.

    ``8:10:00`` and ``25:30:00`` both work; a missing part or non-digits fail.
    """
    return F.split_part(_col(text), F.lit(":"), F.lit(n)).cast("int")


def to_int(text) -> Column:
    """Strict text-to-integer cast; null stays null."""
    return _col(text).cast("int")


def to_double(text) -> Column:
    """Strict text-to-double cast, nearest double to the written decimal."""
    return _col(text).cast("double")


def service_midnight(text) -> Column:
    """Midnight, as NTZ, of a ``yyyyMMdd`` service date; malformed text fails."""
    return F.to_date(_col(text), "yyyyMMdd").cast("timestamp_ntz")


def clock_seconds(h, m, s) -> Column:
    """Seconds after midnight of an hour, minute, second triple (hour may pass 23)."""
    return _col(h) * 3600 + _col(m) * 60 + _col(s)


def add_seconds(ts, n) -> Column:
    """``ts`` plus ``n`` whole seconds."""
    return F.timestamp_add("SECOND", _col(n), _col(ts))


def seconds_between(a, b) -> Column:
    """``b - a`` in whole seconds, positive when ``b`` is later; null if either is null."""
    return (_col(b) - _col(a)).cast("long")


def scheduled_hour(ts) -> Column:
    """Hour of day, 0 to 23, of a wall-clock time."""
    return F.hour(_col(ts))


def utc_label(ts) -> Column:
    """A UTC instant as ``yyyyMMdd'T'HHmmss'Z'``, cut to the second.

    The value is first turned into UTC wall time by subtracting the epoch, so
    the session zone plays no part.
    """
    wall = epoch_to_ntz(F.unix_seconds(_col(ts)))
    return F.concat(F.translate(F.translate(wall.cast("string"), "-:", ""), " ", "T"), F.lit("Z"))


# Stop-level schedule relationship codes of GTFS-realtime, by number.
RELATIONSHIP_NAMES = {0: "SCHEDULED", 1: "SKIPPED", 2: "NO_DATA", 3: "UNSCHEDULED"}


def relationship_name(code) -> Column:
    """Name of a stop-level schedule relationship code."""
    pairs = []
    for k, v in RELATIONSHIP_NAMES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), _col(code))
