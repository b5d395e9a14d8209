"""Source schemas for the booking system: seven normalised tables, feeds, logs and work queues."""

from flightmart.model.table import Check, Field, ForeignKey, KeyRanges, Table

TRAVELERS = Table(
    "travelers",
    (
        Field("client_id", "bigint", required=True),
        Field("last_name", "string", 20, required=True),
        Field("first_name", "string", 30, required=True),
        Field("email", "string", 40, required=True),
        Field("phone", "string", 30, required=True),
    ),
    key=("client_id",),
    ranges=KeyRanges("client_id"),
)

AIRPORTS = Table(
    "airports",
    (
        Field("airport_id", "string", 4, required=True),
        Field("city", "string", 60, required=True),
        Field("state", "string", 5, required=True),
    ),
    key=("airport_id",),
)

CARRIERS = Table(
    "carriers",
    (
        Field("carrier_id", "string", 3, required=True),
        Field("carrier_name", "string", 50, required=True),
    ),
    key=("carrier_id",),
)

CABINS = Table(
    "cabins",
    (
        Field("cabin_id", "bigint", required=True),
        Field("cabin_name", "string", 20, required=True),
    ),
    key=("cabin_id",),
)

PAYMENT_METHODS = Table(
    "payment_methods",
    (
        Field("payment_id", "bigint", required=True),
        Field("payment_name", "string", 30, required=True),
    ),
    key=("payment_id",),
)
CARD_PAYMENT_ID = 2

FLIGHTS = Table(
    "flights",
    (
        Field("flight_id", "bigint", required=True),
        Field("carrier_id", "string", 3),
        Field("aircraft_id", "string", 7),
        Field("duration", "int", 4, required=True),
        Field("distance", "int", 4, required=True),
        Field("seats", "int", 4, required=True),
        Field("cancelled", "int", 1),
        Field("departure_ts", "timestamp_ntz", required=True),
        Field("arrival_ts", "timestamp_ntz", required=True),
        Field("origin_id", "string", 4),
        Field("dest_id", "string", 4),
    ),
    key=("flight_id",),
    checks=(Check("cancelled", 0, 1),),
    foreign_keys=(
        ForeignKey("carrier_id", CARRIERS),
        ForeignKey("origin_id", AIRPORTS),
        ForeignKey("dest_id", AIRPORTS),
    ),
    ranges=KeyRanges("flight_id"),
)

BOOKINGS = Table(
    "bookings",
    (
        Field("booking_id", "bigint", required=True),
        Field("pax", "int", 2, required=True),
        Field("pax_female", "int", 2, required=True),
        Field("pax_male", "int", 2, required=True),
        Field("booking_ts", "timestamp_ntz", required=True),
        Field("amount", "bigint", 8, required=True),
        Field("client_id", "bigint"),
        Field("flight_id", "bigint"),
        Field("cabin_id", "bigint"),
        Field("payment_id", "bigint"),
    ),
    key=("booking_id",),
    checks=(
        Check("pax", low=1),
        Check("pax_female", low=0),
        Check("pax_male", low=0),
        Check("amount", low=0),
    ),
    foreign_keys=(
        ForeignKey("client_id", TRAVELERS),
        ForeignKey("flight_id", FLIGHTS),
        ForeignKey("cabin_id", CABINS),
        ForeignKey("payment_id", PAYMENT_METHODS),
    ),
    ranges=KeyRanges("booking_id"),
)

# Listed in dependency order: parent tables precede their children.
SOURCE_TABLES = (
    TRAVELERS,
    AIRPORTS,
    CARRIERS,
    CABINS,
    PAYMENT_METHODS,
    FLIGHTS,
    BOOKINGS,
)

# Feeds wrap unvalidated table rows in this message envelope. Messages may be redelivered.
ENVELOPE_FIELDS = (
    Field("message_id", "bigint", required=True),
    Field("received_ts", "timestamp_ntz", required=True),
)
BOOKING_FEED = Table("booking_feed", ENVELOPE_FIELDS + BOOKINGS.fields)
FLIGHT_FEED = Table("flight_feed", ENVELOPE_FIELDS + FLIGHTS.fields)

# Logs of committed inserts. They may overlap the export and contain duplicate rows.
BOOKING_INSERTS = Table("booking_inserts", BOOKINGS.fields)
FLIGHT_INSERTS = Table("flight_inserts", FLIGHTS.fields)

# Unvalidated rows for the lookup table in ``table_name``. Other lookup tables' columns are null.
LOOKUP_INSERTS = Table(
    "lookup_inserts",
    (
        Field("message_id", "bigint", required=True),
        Field("table_name", "string", required=True),
    )
    + AIRPORTS.fields
    + CARRIERS.fields
    + CABINS.fields
    + PAYMENT_METHODS.fields,
)

CSV_LINES = Table(
    "csv_lines",
    (
        Field("line_id", "bigint", required=True),
        Field("table_name", "string", required=True),
        Field("file_name", "string", required=True),
        Field("line_no", "int", required=True),
        Field("line_text", "string", required=True),
    ),
    key=("line_id",),
)

# Each non-null key in a request identifies one row in the table with that primary key.
DELETE_REQUESTS = Table(
    "delete_requests",
    (
        Field("request_id", "bigint", required=True),
        Field("requested_ts", "timestamp_ntz", required=True),
        Field("client_id", "bigint"),
        Field("flight_id", "bigint"),
        Field("carrier_id", "string"),
        Field("airport_id", "string"),
        Field("cabin_id", "bigint"),
        Field("payment_id", "bigint"),
    ),
    key=("request_id",),
)

# Legacy calendar rows from earlier writers. They may be incorrect.
CALENDAR_EXTRAS = Table(
    "calendar_extras",
    (
        Field("time_id", "timestamp_ntz"),
        Field("day_of_year", "int", 3, required=True),
        Field("day_of_month", "int", 2, required=True),
        Field("day_of_week", "int", 1, required=True),
        Field("month", "int", 2, required=True),
        Field("year", "int", 4, required=True),
        Field("is_weekend", "int", 1),
        Field("hour", "int", 2, required=True),
        Field("minute", "int", 2, required=True),
    ),
)
