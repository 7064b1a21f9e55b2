"""headway: schedule-adherence analytics for public transport on Apache Spark.

The package loads GTFS-realtime trip updates and static GTFS schedules,
matches every predicted stop time to its scheduled call and reports delay
and on-time share by route, hour and other keys.  Every transform is a
plain ``DataFrame -> DataFrame`` function so batch jobs and Structured
Streaming share one implementation.
"""

DEFAULT_TIMEZONE = "America/New_York"
EARLY_SECONDS = 120
LATE_SECONDS = 300
