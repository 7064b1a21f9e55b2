"""Fixed schemas of the prediction history and the landed inputs."""

from pyspark.sql import types as T

# The twelve fields of one flattened stop-time update, in feed order.
FEED_FIELDS = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("direction_id", T.IntegerType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("stop_sequence", T.IntegerType()),
    T.StructField("arrival_time", T.LongType()),
    T.StructField("departure_time", T.LongType()),
    T.StructField("schedule_relationship", T.StringType()),
    T.StructField("feed_timestamp", T.LongType()),
])

# The prediction history: the feed fields plus the load time.
TRIP_UPDATES = T.StructType(
    FEED_FIELDS.fields + [T.StructField("ingested_at", T.TimestampNTZType())]
)

FEED_COLUMNS = FEED_FIELDS.fieldNames()
HISTORY_COLUMNS = TRIP_UPDATES.fieldNames()

# A stop visit: one call of one trip run.
VISIT_KEYS = ["trip_id", "start_date", "stop_id", "stop_sequence"]

# Column lists of the static schedule files (every value is text).
STOPS_COLUMNS = [
    "stop_id", "stop_code", "stop_name", "stop_desc", "platform_code", "platform_name",
    "stop_lat", "stop_lon", "zone_id", "stop_address", "stop_url", "level_id",
    "location_type", "parent_station", "wheelchair_boarding", "municipality",
    "on_street", "at_street", "vehicle_type",
]
TRIPS_COLUMNS = [
    "route_id", "service_id", "trip_id", "trip_headsign", "trip_short_name", "direction_id",
    "block_id", "shape_id", "wheelchair_accessible", "trip_route_type", "route_pattern_id",
    "bikes_allowed",
]
STOP_TIMES_COLUMNS = [
    "trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence", "stop_headsign",
    "pickup_type", "drop_off_type", "timepoint", "checkpoint_id", "continuous_pickup",
    "continuous_drop_off",
]
SCHEDULE_COLUMNS = {
    "stops": STOPS_COLUMNS,
    "trips": TRIPS_COLUMNS,
    "stop_times": STOP_TIMES_COLUMNS,
}

# What the binaryFile source yields for each landed file.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

STOP_TIME_UPDATE = T.StructType([
    T.StructField("stop_sequence", T.IntegerType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("arrival_time", T.LongType()),
    T.StructField("departure_time", T.LongType()),
    T.StructField("schedule_relationship", T.StringType()),
])

FEED_ENTITY = T.StructType([
    T.StructField("entity_id", T.StringType()),
    T.StructField("has_trip_update", T.BooleanType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("direction_id", T.IntegerType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("feed_timestamp", T.LongType()),
    T.StructField("stop_time_updates", T.ArrayType(STOP_TIME_UPDATE)),
])

# One decoded snapshot: the file's identity, whether it decoded, and its entities.
DECODED_SNAPSHOT = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("decoded", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("entities", T.ArrayType(FEED_ENTITY)),
])
