"""The part of the GTFS-realtime message schema that trip updates need.

The message classes are built at run time from a ``FileDescriptorProto`` in
a private descriptor pool, so no generated code or compiler is needed; the
function is self-contained so it can run on executors.  Every field is
declared optional: a file is rejected only when its bytes are not a valid
protobuf encoding of ``FeedMessage``.
"""

# Field numbers of the GTFS-realtime messages used here (proto2):
# (message, field, number, label, type, type_name)
FIELDS = [
    ("FeedMessage", "header", 1, "optional", "message", "FeedHeader"),
    ("FeedMessage", "entity", 2, "repeated", "message", "FeedEntity"),
    ("FeedHeader", "gtfs_realtime_version", 1, "optional", "string", None),
    ("FeedHeader", "incrementality", 2, "optional", "int32", None),
    ("FeedHeader", "timestamp", 3, "optional", "uint64", None),
    ("FeedEntity", "id", 1, "optional", "string", None),
    ("FeedEntity", "is_deleted", 2, "optional", "bool", None),
    ("FeedEntity", "trip_update", 3, "optional", "message", "TripUpdate"),
    ("TripUpdate", "trip", 1, "optional", "message", "TripDescriptor"),
    ("TripUpdate", "stop_time_update", 2, "repeated", "message", "StopTimeUpdate"),
    ("TripUpdate", "vehicle", 3, "optional", "message", "VehicleDescriptor"),
    ("TripUpdate", "timestamp", 4, "optional", "uint64", None),
    ("TripUpdate", "delay", 5, "optional", "int32", None),
    ("TripDescriptor", "trip_id", 1, "optional", "string", None),
    ("TripDescriptor", "start_time", 2, "optional", "string", None),
    ("TripDescriptor", "start_date", 3, "optional", "string", None),
    ("TripDescriptor", "schedule_relationship", 4, "optional", "int32", None),
    ("TripDescriptor", "route_id", 5, "optional", "string", None),
    ("TripDescriptor", "direction_id", 6, "optional", "uint32", None),
    ("VehicleDescriptor", "id", 1, "optional", "string", None),
    ("VehicleDescriptor", "label", 2, "optional", "string", None),
    ("VehicleDescriptor", "license_plate", 3, "optional", "string", None),
    ("StopTimeEvent", "delay", 1, "optional", "int32", None),
    ("StopTimeEvent", "time", 2, "optional", "int64", None),
    ("StopTimeEvent", "uncertainty", 3, "optional", "int32", None),
    ("StopTimeUpdate", "stop_sequence", 1, "optional", "uint32", None),
    ("StopTimeUpdate", "arrival", 2, "optional", "message", "StopTimeEvent"),
    ("StopTimeUpdate", "departure", 3, "optional", "message", "StopTimeEvent"),
    ("StopTimeUpdate", "stop_id", 4, "optional", "string", None),
    ("StopTimeUpdate", "schedule_relationship", 5, "optional", "int32", None),
]

PACKAGE = "transit_realtime"


# Stop-level schedule relationship names by code.
RELATIONSHIPS = {0: "SCHEDULED", 1: "SKIPPED", 2: "NO_DATA", 3: "UNSCHEDULED"}


def codec(fields=None, relationships=None):
    """Returns ``(build_classes, entity_row)``: self-contained functions for executors.

    Both are closures that reference no module of this package, so Spark can
    ship them to Python workers that do not have the package installed.
    ``build_classes()`` returns ``{message name: class}``; ``entity_row(e)``
    turns one decoded ``FeedEntity`` into a dict with protobuf defaults for
    absent fields and null where presence matters (vehicle, arrival,
    departure, trip update).  It raises ``ValueError`` for a string field that
    is not UTF-8, which makes the message invalid.
    """
    fields = list(FIELDS if fields is None else fields)
    relationships = dict(RELATIONSHIPS if relationships is None else relationships)
    package = PACKAGE

    def build_classes():
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

        fdp = descriptor_pb2.FileDescriptorProto(name="headway_gtfs_rt.proto", package=package,
                                                 syntax="proto2")
        fd = descriptor_pb2.FieldDescriptorProto
        labels = {"optional": fd.LABEL_OPTIONAL, "repeated": fd.LABEL_REPEATED}
        types = {"message": fd.TYPE_MESSAGE, "string": fd.TYPE_STRING, "int32": fd.TYPE_INT32,
                 "uint32": fd.TYPE_UINT32, "uint64": fd.TYPE_UINT64, "int64": fd.TYPE_INT64,
                 "bool": fd.TYPE_BOOL}
        messages = {}
        for msg, name, number, label, ftype, type_name in fields:
            m = messages.get(msg)
            if m is None:
                m = fdp.message_type.add(name=msg)
                messages[msg] = m
            f = m.field.add(name=name, number=number, label=labels[label], type=types[ftype])
            if type_name:
                f.type_name = f".{package}.{type_name}"
        pool = descriptor_pool.DescriptorPool()
        pool.Add(fdp)
        return {name: message_factory.GetMessageClass(
            pool.FindMessageTypeByName(f"{package}.{name}")) for name in messages}

    def text(v):
        # The runtime returns bytes for a string field that is not UTF-8.
        if isinstance(v, bytes):
            raise ValueError("string field is not valid UTF-8")
        return v

    def whole(v, bits):
        """An unsigned number of the feed that must fit a signed column of ``bits`` bits."""
        if v >= 1 << (bits - 1):
            raise ValueError(f"number {v} does not fit {bits} bits")
        return v

    def entity_row(e):
        if not e.HasField("trip_update"):
            return {"entity_id": text(e.id), "has_trip_update": False, "trip_id": None,
                    "route_id": None, "direction_id": None, "start_date": None,
                    "start_time": None, "vehicle_id": None, "feed_timestamp": None,
                    "stop_time_updates": []}
        tu = e.trip_update
        trip = tu.trip
        updates = [{
            "stop_sequence": whole(stu.stop_sequence, 32),
            "stop_id": text(stu.stop_id),
            "arrival_time": stu.arrival.time if stu.HasField("arrival") else None,
            "departure_time": stu.departure.time if stu.HasField("departure") else None,
            "schedule_relationship": relationships.get(stu.schedule_relationship, "SCHEDULED"),
        } for stu in tu.stop_time_update]
        return {
            "entity_id": text(e.id), "has_trip_update": True,
            "trip_id": text(trip.trip_id), "route_id": text(trip.route_id),
            "direction_id": whole(trip.direction_id, 32), "start_date": text(trip.start_date),
            "start_time": text(trip.start_time),
            "vehicle_id": text(tu.vehicle.id) if tu.HasField("vehicle") else None,
            "feed_timestamp": whole(tu.timestamp, 64),
            "stop_time_updates": updates,
        }

    return build_classes, entity_row


def message_classes(fields=None):
    """The message classes, built in this process."""
    return codec(fields)[0]()
