"""The star schema: a booking fact table, six dimensions and the quarantine tables."""

from dataclasses import replace

from flightmart.model.source import (
    AIRPORTS,
    BOOKINGS,
    CABINS,
    CALENDAR_EXTRAS,
    CARRIERS,
    FLIGHT_FEED,
    FLIGHTS,
    PAYMENT_METHODS,
)
from flightmart.model.table import (
    Check,
    KeyConstraintScope,
    Field,
    ForeignKey,
    Table,
    make_fields,
    ledger_table,
)

DIM_AIRPORT = replace(AIRPORTS, name="dim_airport")
DIM_CARRIER = replace(CARRIERS, name="dim_carrier")
DIM_CABIN = replace(CABINS, name="dim_cabin")
DIM_PAYMENT = replace(PAYMENT_METHODS, name="dim_payment")

DIM_FLIGHT = Table(
    "dim_flight",
    FLIGHTS.pick(
        "flight_id", "aircraft_id", "duration", "distance", "seats", "cancelled"
    ),
    key=FLIGHTS.key,
    checks=FLIGHTS.checks,
    ranges=FLIGHTS.ranges,
)

DIM_TIME = Table(
    "dim_time",
    CALENDAR_EXTRAS.fields,
    key=("time_id",),
    key_checked_rows=KeyConstraintScope.NONE,
    checks=(Check("is_weekend", 0, 1),),
)

LOOKUP_DIMENSIONS = (DIM_AIRPORT, DIM_CARRIER, DIM_CABIN, DIM_PAYMENT)
DIMENSIONS = (*LOOKUP_DIMENSIONS, DIM_FLIGHT, DIM_TIME)

# Source table for each dimension. The time dimension is generated instead.
SOURCE_BY_DIMENSION = {
    DIM_AIRPORT: AIRPORTS,
    DIM_CARRIER: CARRIERS,
    DIM_CABIN: CABINS,
    DIM_PAYMENT: PAYMENT_METHODS,
    DIM_FLIGHT: FLIGHTS,
}

# Flight columns stored in the fact table rather than the flight dimension.
SCHEDULE_COLUMNS = ("departure_ts", "arrival_ts", "origin_id", "dest_id", "carrier_id")

# Fact columns that reference the role-playing time dimension.
TIME_ROLES = ("booking_ts", "departure_ts", "arrival_ts")

FACT_BOOKING = Table(
    "fact_booking",
    BOOKINGS.pick("pax", "pax_female", "pax_male", "amount", "client_id", "booking_ts")
    + FLIGHTS.pick(*SCHEDULE_COLUMNS)
    + BOOKINGS.pick("flight_id", "cabin_id", "payment_id"),
    # Facts omit the booking id, so valid bookings can share this key. It is audited, not enforced.
    key=(
        "client_id",
        "booking_ts",
        *SCHEDULE_COLUMNS,
        "flight_id",
        "cabin_id",
        "payment_id",
    ),
    key_checked_rows=KeyConstraintScope.STORED,
    checks=(
        Check("pax", 1, 10),
        Check("pax_female", 0, 10),
        Check("pax_male", 0, 10),
        Check("amount", allow_null=False),
        Check("client_id", allow_null=False),
    ),
    foreign_keys=(
        *(ForeignKey(role, DIM_TIME, KeyConstraintScope.NONE) for role in TIME_ROLES),
        ForeignKey("origin_id", DIM_AIRPORT, KeyConstraintScope.NEW),
        ForeignKey("dest_id", DIM_AIRPORT, KeyConstraintScope.NEW),
        ForeignKey("carrier_id", DIM_CARRIER, KeyConstraintScope.NEW),
        ForeignKey("flight_id", DIM_FLIGHT, KeyConstraintScope.NEW),
        ForeignKey("cabin_id", DIM_CABIN, KeyConstraintScope.NEW),
        ForeignKey("payment_id", DIM_PAYMENT, KeyConstraintScope.NEW),
    ),
    ranges=FLIGHTS.ranges,
    bloom_filters=("client_id", "flight_id"),
)

FAILED_RULES = Field("failed_rules", "array<string>")

# Bookings that failed validation, with their flight's schedule. Full rows allow resubmission.
REJECTED_BOOKINGS = Table(
    "rejected_bookings",
    (*BOOKINGS.fields, *FLIGHTS.pick(*SCHEDULE_COLUMNS), FAILED_RULES),
    ranges=FLIGHTS.ranges,
)

# Bookings with no matching flight during a full load, retained in case it is inserted later.
UNMATCHED_BOOKINGS = replace(REJECTED_BOOKINGS, name="unmatched_bookings")

# The fact table has no booking id, so every writer records its processed booking ids here. Any
# that are neither rejected nor unmatched are in the fact table.
BOOKING_LEDGER = ledger_table("booking_ledger")

# Keys from the last full load. The next full load removes those missing from its export, since
# they were deleted at the source, and keeps all other rows.
LOADED_BOOKINGS = Table("loaded_bookings", BOOKINGS.pick("booking_id", "flight_id"))
LOADED_FLIGHTS = ledger_table("loaded_flights")
LOADED_MEMBERS = Table(
    "loaded_members", make_fields("string", "dimension", "member_key")
)

# Tombstones kept with stored source tables. A load removes these keys however they were ingested.
DELETED_KEYS = Table("deleted_keys", make_fields("string", "table_name", "row_key"))

# Bookings not yet included in a full load, as full rows with their original validation results.
ADDED_BOOKINGS = Table(
    "added_bookings", (*REJECTED_BOOKINGS.fields, Field("has_flight", "boolean"))
)

# Flight attributes that are needed to enrich later bookings but are not in the flight dimension.
FLIGHT_SCHEDULE = Table(
    "flight_schedule",
    FLIGHTS.pick("flight_id", *SCHEDULE_COLUMNS),
    key=FLIGHTS.key,
    ranges=FLIGHTS.ranges,
)

# Applied flight messages, tracked separately for the flight dimension and the schedule.
APPLIED_MESSAGES = {
    table: Table(
        f"{table.name}_messages",
        FLIGHT_FEED.pick("flight_id", "received_ts", "message_id"),
        ranges=FLIGHTS.ranges,
    )
    for table in (DIM_FLIGHT, FLIGHT_SCHEDULE)
}

# Ingestion metrics for the long-running streams, per micro-batch, insert log and month.
DELIVERIES = Table(
    "deliveries",
    (Field("feed", "string"), Field("delivery_month", "date"))
    + make_fields("bigint", "n_rows", "n_added")
    + make_fields("timestamp", "landed_at", "processed_at"),
)

# Store property keys: the source flights version applied to the schedule, whether fact timestamps
# are truncated to the minute, and the years and legacy rows in the time dimension.
FLIGHTS_VERSION = "flight_schedule.source_version"
WHOLE_MINUTES = "fact_booking.whole_minutes"
CALENDAR_PARTS = "dim_time.parts"
