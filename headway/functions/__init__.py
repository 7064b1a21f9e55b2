"""Column-level building blocks: time handling, parsing and exact rounding."""

from headway.functions.time import (
    add_seconds,
    clock_part,
    clock_seconds,
    epoch_to_local,
    epoch_to_ntz,
    local_to_epoch,
    scheduled_hour,
    seconds_between,
    service_midnight,
    to_int,
    to_double,
    utc_to_local,
    utc_label,
    relationship_name,
    service_day,
    try_service_day,
    wall_seconds,
    wall_to_epoch,
    wall_to_ntz,
    hour_of_wall,
)
from headway.functions.rounding import round_ratio

__all__ = [
    "add_seconds", "clock_part", "clock_seconds", "epoch_to_local", "epoch_to_ntz",
    "local_to_epoch", "scheduled_hour", "seconds_between", "service_midnight", "to_int",
    "to_double", "utc_to_local", "utc_label", "relationship_name", "round_ratio",
    "service_day", "try_service_day", "wall_seconds", "wall_to_epoch", "wall_to_ntz",
    "hour_of_wall",
]
