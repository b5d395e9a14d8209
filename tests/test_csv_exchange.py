"""CSV export and import round-trip tests. All data is synthetic, and some is malformed."""

import csv
from pathlib import Path
from random import Random

import pytest

from flightmart import etl
from flightmart.etl.csv_exchange import CORRUPT_RECORDS
from flightmart.model.source import BOOKINGS, CABINS, CARRIERS
from flightmart.sources.source import Source
from flightmart.sources.store import Store
from tests.compare import assert_same_rows
from tests.tables import parse_ts, make_booking, write_source

pytestmark = pytest.mark.side_by_side

CSV_FRAGMENTS = [
    *',,""\r\n\\ \t#\'a\x00\x1a',
    "\r\n",
    "\ufeff",
    "\u2028",
    "é",
    "𝒩",
    "null",
    "\\N",
]


def test_export_round_trips_and_is_readable_by_standard_csv_parser(
    spark, tmp_path, target
):
    rng = Random(0)
    strings = [None, "x\n" * 600_000]
    strings += [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(6))) for _ in range(6000)
    ]
    carriers = [
        {"carrier_id": code, "carrier_name": name}
        for code, name in zip(strings[::-1], strings)
    ] + [{}]
    timestamps = (
        "2015-03-08 02:30:00.000001",
        "0001-01-01",
        "1582-10-10 00:00:00.5",
        "9999-12-31",
    )
    bookings = [
        make_booking(i - 2**63, booking_ts=parse_ts(ts), cabin_id=None)
        for i, ts in enumerate(timestamps)
    ]
    source = write_source(tmp_path, carriers=carriers, bookings=bookings)
    csv_dir = tmp_path / "csv"
    etl.export_csv(spark, source, str(csv_dir), rows_per_file=2000)
    etl.import_csv(spark, str(csv_dir), target)
    for table in (CARRIERS, BOOKINGS):
        assert_same_rows(
            Store(spark, target).read(table), Source(spark, source).read(table)
        )

    csv.field_size_limit(2**21)
    parsed_rows = []
    for path in sorted(csv_dir.glob("carriers.csv/*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            parsed_rows += csv.DictReader(csv_file, strict=True)
    assert parsed_rows == [
        {name: row.get(name) or "" for name in CARRIERS.columns} for row in carriers
    ]


def test_corrupt_records_are_quarantined_with_file_name_and_raw_text(
    spark, tmp_path, target, stored
):
    corrupt_records = ["3", "4,too,many", 'five,"two\nlines"', "6" + "," * 30_000]
    lines = ["cabin_id,cabin_name", '1,"a ""b"",\nc"', *corrupt_records, "2,"]
    (tmp_path / "cabins.csv").write_text("\n".join(lines) + "\n")
    for _ in range(2):
        etl.import_csv(spark, str(tmp_path), target)
    assert stored(CABINS, "cabin_id", "cabin_name") == [(1, 'a "b",\nc'), (2, None)]
    quarantined = stored(CORRUPT_RECORDS, "raw_text", "table_name", "file_name")
    assert [(text, name, Path(path).name) for text, name, path in quarantined] == [
        (text, "cabins", "cabins.csv") for text in sorted(corrupt_records)
    ]


def test_import_raises_on_header_mismatch(spark, tmp_path):
    (tmp_path / "carriers.csv").write_text("carrier_name,carrier_id\nUpland Air,UA\n")
    with pytest.raises(Exception, match="header does not conform"):
        etl.import_csv(spark, str(tmp_path))
