"""Batch jobs that load and update tables.

Each job reads from the ``source`` directory and publishes to ``target`` in atomic commits. Without
a target, it performs a dry run that writes to the cluster's scratch directory. A job that updates a
table first initializes it from the source if it does not exist in the target.
"""

from flightmart.etl.admissions import admit_submissions
from flightmart.etl.calendar import build_calendar, extend_calendar
from flightmart.etl.compaction import compact_facts
from flightmart.etl.csv_exchange import export_csv, import_csv, round_trip_csv
from flightmart.etl.csv_files import load_flight_files, load_lookup_files
from flightmart.etl.deletes import delete_requested, preview_deletes
from flightmart.etl.export import export_wide_table
from flightmart.etl.full_load import load_facts, load_if_clean, load_warehouse
from flightmart.etl.history import build_flight_history
from flightmart.etl.incremental import (
    append_bookings,
    merge_flight_changes,
    restate_facts,
)
from flightmart.etl.purge import erase_requested, purge_superseded
from flightmart.etl.refresh import refresh_warehouse
from flightmart.etl.source_tables import seed_lookups, store_source_tables
from flightmart.etl.submissions import (
    assign_booking_ids,
    normalize_flight_codes,
    take_in_flights,
)

__all__ = [
    "admit_submissions",
    "append_bookings",
    "assign_booking_ids",
    "build_calendar",
    "build_flight_history",
    "compact_facts",
    "delete_requested",
    "erase_requested",
    "export_csv",
    "export_wide_table",
    "extend_calendar",
    "import_csv",
    "load_facts",
    "load_flight_files",
    "load_if_clean",
    "load_lookup_files",
    "load_warehouse",
    "merge_flight_changes",
    "normalize_flight_codes",
    "preview_deletes",
    "purge_superseded",
    "refresh_warehouse",
    "restate_facts",
    "round_trip_csv",
    "seed_lookups",
    "store_source_tables",
    "take_in_flights",
]
