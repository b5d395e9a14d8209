"""Small source tables for tests. All names, addresses and numbers in them are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from flightmart.model import source
from flightmart.model.table import Table

Row = dict[str, object]

TABLES = {
    table.name: table for table in vars(source).values() if isinstance(table, Table)
}
ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

LOOKUPS = {
    "airports": [
        {"airport_id": "AAA", "city": "Albany", "state": "GA"},
        {"airport_id": "BBB", "city": "Albany", "state": "NY"},
        {"airport_id": "CCC", "city": "Boston", "state": "MA"},
        {"airport_id": "DDD", "city": "boston ", "state": "MA"},
    ],
    "carriers": [
        {"carrier_id": "UA", "carrier_name": "Upland Air"},
        {"carrier_id": "HA", "carrier_name": "Harbour Air"},
        {"carrier_id": "007", "carrier_name": "Harbour Air"},
        {"carrier_id": "", "carrier_name": "Nameless Air"},
        {"carrier_id": "a/=", "carrier_name": "harbour air"},
    ],
    "cabins": [
        {"cabin_id": 1, "cabin_name": "FIRST"},
        {"cabin_id": 2, "cabin_name": "Économie"},
        {"cabin_id": 7, "cabin_name": "Économie"},
    ],
    "payment_methods": [
        {"payment_id": 1, "payment_name": "cash"},
        {"payment_id": 2, "payment_name": "CARD"},
        {"payment_id": 3, "payment_name": "CARD"},
    ],
}


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_flight(flight_id: int | None, **values) -> Row:
    """Build a flight row with valid defaults, overridden by ``values``."""
    departure_ts = values.get("departure_ts") or parse_ts("2015-02-10 08:00")
    return {
        "flight_id": flight_id,
        "carrier_id": "UA",
        "aircraft_id": "N1",
        "duration": 60,
        "distance": 500,
        "seats": 100,
        "cancelled": 0,
        "departure_ts": departure_ts,
        "arrival_ts": departure_ts + timedelta(hours=1),
        "origin_id": "AAA",
        "dest_id": "CCC",
    } | values


def make_booking(booking_id: int | None, **values) -> Row:
    """Build a booking row for flight 1 with valid defaults, overridden by ``values``."""
    return {
        "booking_id": booking_id,
        "pax": 2,
        "pax_female": 1,
        "pax_male": 1,
        "booking_ts": parse_ts("2015-02-01 12:00"),
        "amount": 100,
        "client_id": 1,
        "flight_id": 1,
        "cabin_id": 1,
        "payment_id": 1,
    } | values


def make_traveler(client_id: int, **values) -> Row:
    return {
        "client_id": client_id,
        "last_name": "Doe",
        "first_name": "Sam",
        "email": f"client{client_id}@example.test",
        "phone": "none",
    } | values


def make_message(message_id: int, row: Row, received: str = "2015-12-01") -> Row:
    return {"message_id": message_id, "received_ts": parse_ts(received)} | row


def make_csv_lines(
    table_name: str, file_name: str, id_offset: int, *lines: str
) -> list[dict]:
    file_metadata = {"table_name": table_name, "file_name": file_name}
    return [
        file_metadata
        | {"line_id": id_offset + line_no, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(("header", *lines), 1)
    ]


def append_parquet_files(folder: Path, **tables: Sequence[Row]) -> str:
    """Append one Parquet file to each given table, simulating an upstream export."""
    for name, rows in tables.items():
        schema = pa.schema(
            [(field.name, ARROW_TYPES[field.type]) for field in TABLES[name].fields]
        )
        path = folder / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), path / f"{uuid4().hex}.parquet"
        )
    return str(folder)


def write_source(folder: Path, **tables: Sequence[Row]) -> str:
    """Write a source folder with the given tables and default lookups; other tables are empty."""
    return append_parquet_files(
        folder, **(dict.fromkeys(TABLES, ()) | LOOKUPS | tables)
    )


def read_rows(folder: Path | str, table_name: str) -> list[Row]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def generate_edge_case_tables(seed: int) -> Mapping[str, Sequence[Row]]:
    """Generate tables with many ties, nulls, orphan keys, extreme values and boundary times."""
    return _EdgeCaseRowGenerator(random.Random(seed)).tables()


class _EdgeCaseRowGenerator:
    # Month and year boundaries, and the DST transitions of the test time zone.
    LANDMARKS = (
        "2015-01-01",
        "2015-01-16",
        "2015-01-31",
        "2015-02-01",
        "2015-02-01",
        "2015-02-28",
        "2015-03-01",
        "2015-03-08 02:00",
        "2015-11-01 01:00",
        "2016-01-01",
    )
    OFFSET_MINUTES = (0, 0, 0, 30, 45, 60, 105, 240, 300, 48 * 60, 72 * 60)
    NUDGE_MICROSECONDS = (0, 0, 0, 0, 0, 0, 1, -1, 30_000_000)

    def __init__(self, rng: random.Random):
        self._rng = rng

    def tables(self) -> dict[str, Sequence[Row]]:
        pick = self._pick
        return LOOKUPS | {
            "flights": [self._flight(i) for i in range(1, 201)],
            "bookings": [
                *(self._booking(i) for i in range(1, 901)),
                *(make_booking(i, flight_id=2, amount=6000) for i in (901, 902)),
            ],
            "travelers": [self._traveler(i) for i in range(1, 41)],
            "flight_feed": self._feed(lambda: self._flight(pick(range(180, 220)))),
            "booking_feed": self._feed(lambda: self._booking(pick(range(890, 980)))),
            "delete_requests": [self._delete_request(i) for i in range(1, 26)],
            "calendar_extras": [self._calendar_row() for _ in range(60)],
            "csv_lines": self._csv_lines(),
            "flight_inserts": [self._flight(i) for i in range(195, 208)] * 2,
            "booking_inserts": [self._booking(i) for i in range(880, 1000)] * 2,
            "lookup_inserts": [self._lookup_insert(i) for i in range(1, 61)] * 2,
        }

    def _pick(self, common_values: Sequence, *rare_values: object):
        return self._rng.choice(
            rare_values if rare_values and self._rng.random() < 0.08 else common_values
        )

    def _time(self) -> datetime:
        return parse_ts(
            self._pick(self.LANDMARKS, "1969-12-31 23:00", "2016-02-29")
        ) + timedelta(
            minutes=self._pick(self.OFFSET_MINUTES),
            microseconds=self._pick(self.NUDGE_MICROSECONDS),
        )

    def _airport(self) -> str | None:
        return self._pick(
            ("AAA", "AAA", "BBB", "CCC", "DDD"), None, "ZZZ", " aaa", "", "TOOLONG"
        )

    def _flight(self, flight_id: int) -> Row:
        pick, departure_ts = self._pick, self._time()
        return make_flight(
            flight_id,
            carrier_id=pick(
                ("UA", "UA", "HA", "HA", "007"), None, "", "a/=", "ha ", "XXXX"
            ),
            aircraft_id=pick(("N1", "N1", "N2"), None, "n1", "𝒩" * 7, "N1234567"),
            duration=pick((60, 90), -9999, 10_000, -(2**31)),
            distance=pick((100, 100, 350, 900), 0, 2**31 - 1),
            seats=pick((12, 25, 40), 0, 9999),
            cancelled=pick((0, 0, 1), None, 2, -1),
            departure_ts=departure_ts,
            arrival_ts=departure_ts
            + timedelta(minutes=pick((15, 60, 60, 195), 0, -300, 3000)),
            origin_id=self._airport(),
            dest_id=self._airport(),
        )

    def _booking(self, booking_id: int) -> Row:
        pick = self._pick
        return make_booking(
            booking_id,
            pax=pick((1, 2, 3, 7, 8, 10), 0, -3, 11, 100),
            pax_female=pick((0, 1, 5, 6, 10), -1, 11),
            pax_male=pick((0, 1, 2), -100, 99),
            booking_ts=self._time(),
            amount=pick(
                (0, 1, 100, 100, 201), -450, 99_999_999, -99_999_999, 100_000_000
            ),
            client_id=pick((1, 1, 2, 3, pick(range(4, 38))), None, 999),
            flight_id=pick(
                (3, pick(range(1, 170)), pick(range(1, 170))), None, 205, 210, 999
            ),
            cabin_id=pick((1, 2, 7), None, 9),
            payment_id=pick((1, 2, 3), None, 9),
        )

    def _traveler(self, client_id: int) -> Row:
        pick = self._pick
        email = pick(
            ("{}@example.test", " {}@EXAMPLE.test ", "É{}@example.test"), "n/a", " "
        )
        phone = pick(("555-01{:02}", "(555) 01{:02}", "55-01{:02}"), "none")
        return make_traveler(
            client_id,
            email=email.format(pick(range(40))),
            phone=phone.format(pick(range(40))),
        )

    def _feed(self, make_row) -> list[Row]:
        messages = []
        for message_id in range(1, 201):
            row = {
                name: value
                for name, value in make_row().items()
                if self._rng.random() > 0.02
            }
            envelope = {"message_id": message_id, "received_ts": self._time()}
            messages += [envelope | row] * self._pick((1, 1, 2, 3))
        return messages

    def _lookup_insert(self, message_id: int) -> Row:
        pick = self._pick
        keys_by_table = {
            "airports": ("AAA", "ZZZ", "NEW", "TOOLONG"),
            "carriers": ("UA", "", "ha ", "XXXX"),
            "cabins": (1, 8, 9),
            "payment_methods": (1, 7, 8),
        }
        table = pick(list(keys_by_table))
        key_column, *text_columns = TABLES[table].columns
        row = {
            name: pick(("", "Name", "𝒩" * 5, "x" * 31), None) for name in text_columns
        }
        envelope = {
            "message_id": message_id,
            "table_name": pick([table], table.upper()),
        }
        return envelope | row | {key_column: pick(keys_by_table[table], None)}

    def _delete_request(self, request_id: int) -> Row:
        keys_by_column = {
            "client_id": (2, 5, 999),
            "flight_id": (3, 4, 5, 999),
            "carrier_id": ("007", "XXXX"),
            "airport_id": ("BBB", "ZZZ"),
            "cabin_id": (7, 9),
            "payment_id": (3, 9),
        }
        key_columns = self._rng.sample(
            sorted(keys_by_column), self._pick((0, 1, 1, 2, 3, 6))
        )
        return {"request_id": request_id, "requested_ts": parse_ts("2016-01-05")} | {
            name: self._pick(keys_by_column[name]) for name in key_columns
        }

    def _calendar_row(self) -> Row:
        pick, ts = self._pick, self._time()
        return {
            "time_id": pick([ts], None),
            "day_of_year": pick([ts.timetuple().tm_yday], 0),
            "day_of_month": ts.day,
            "day_of_week": pick([ts.isoweekday() % 7 + 1], ts.isoweekday()),
            "month": pick([ts.month], 7),
            "year": ts.year,
            "is_weekend": pick((0, 1), None),
            "hour": pick([ts.hour], 12),
            "minute": ts.minute,
        }

    def _csv_lines(self) -> list[Row]:
        """Generate CSV lines, many of them intentionally malformed."""
        pick = self._pick
        edge_values = (
            "",
            " 7",
            "+7",
            "-0",
            "007",
            "1.0",
            "١",
            "12345",
            "a,b",
            '"',
            "7\n",
        )
        invalid_timestamps = (
            "2014-02-30 10:00:00",
            "2014-09-30 24:00:00",
            "2014-9-30 10:00:00",
        )
        lines = []
        for _ in range(300):
            timestamps = [
                pick(
                    ["2015-03-08 02:30:00"], *invalid_timestamps, "2014-09-30T10:00:00"
                )
                for _ in "ab"
            ]
            key = str(pick(range(-3, 150)))
            fields = [key, "UA", "N1", "60", "-5", "9", "1", *timestamps, "AAA", ""]
            if self._rng.random() < 0.6:
                fields[pick(range(len(fields)))] = pick(edge_values)
            lines.append(("flights", ",".join(fields)))
        for _ in range(40):
            code = pick(
                ("AAA", "UA", "N1", "N2", "n2", " N2", "𝒩𝒩𝒩"), "", "FOUR", "FIVE5"
            )
            name = pick(("Name", '"Name"', "x" * 50), "", "x" * 51, "x" * 61, "a,b")
            lines += [("airports", f"{code},{name},ST"), ("carriers", f"{code},{name}")]
        return [
            {
                "line_id": 1000 - i,
                "table_name": table,
                "file_name": f"{table}_{i // 50}.csv",
                "line_no": i % 50 + 1,
                "line_text": text,
            }
            for i, (table, text) in enumerate(lines)
        ]
