"""Structured Streaming jobs that incrementally update stored tables as source files arrive.

Each call ingests everything that has arrived since the last call with the same ``target`` and
returns the stored result. Micro-batches are limited to ``files_per_batch`` files, or one terabyte
by default. Each micro-batch is applied exactly once, even if the job is interrupted. There are no
watermarks, so late data is never dropped. Only ``keep_in_sync`` runs continuously until stopped.
"""

from flightmart.streaming.dimensions import take_in_dimensions
from flightmart.streaming.intake import take_in_bookings
from flightmart.streaming.live import delivery_report, keep_in_sync, request_stop
from flightmart.streaming.matching import match_bookings_to_flights
from flightmart.streaming.monitors import (
    track_oversold_flights,
    track_refunds,
    track_weekly_revenue,
)
from flightmart.streaming.refunds import restate_refunds
from flightmart.streaming.sessions import track_client_sessions
from flightmart.streaming.star_sync import (
    follow_and_reload,
    load_and_follow,
    screen_bookings,
    sync_bookings,
    sync_calendar,
    sync_flights,
    sync_lookups,
    sync_warehouse,
)
from flightmart.streaming.submissions import follow_submissions
from flightmart.streaming.upkeep import compact_tables

__all__ = [
    "compact_tables",
    "delivery_report",
    "follow_and_reload",
    "follow_submissions",
    "keep_in_sync",
    "load_and_follow",
    "match_bookings_to_flights",
    "request_stop",
    "restate_refunds",
    "screen_bookings",
    "sync_bookings",
    "sync_calendar",
    "sync_flights",
    "sync_lookups",
    "sync_warehouse",
    "take_in_bookings",
    "take_in_dimensions",
    "track_client_sessions",
    "track_oversold_flights",
    "track_refunds",
    "track_weekly_revenue",
]
