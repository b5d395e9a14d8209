"""Compact the small files that micro-batches accumulate in a target."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightmart.etl.compaction import compact
from flightmart.model.star import (
    ADDED_BOOKINGS,
    APPLIED_MESSAGES,
    BOOKING_LEDGER,
    DELIVERIES,
    DIMENSIONS,
    FACT_BOOKING,
    FLIGHT_SCHEDULE,
    REJECTED_BOOKINGS,
    UNMATCHED_BOOKINGS,
)
from flightmart.plans.flights import last_messages
from flightmart.sources.edits import TARGET_FILE_BYTES
from flightmart.sources.ledger import merged
from flightmart.sources.store import Store
from flightmart.streaming.dimensions import FLIGHT_INGESTION, LOOKUP_INGESTION
from flightmart.streaming.intake import (
    ACCEPTED_SUBMISSIONS,
    REJECTED_SUBMISSIONS,
    SEEN_SUBMISSIONS,
)
from flightmart.streaming.matching import (
    ANNOUNCEMENTS,
    FLIGHT_MATCHES,
    MATCHED_MESSAGES,
    earliest,
)
from flightmart.streaming.monitors import COUNTED_MESSAGES, OVERSOLD_FLIGHTS
from flightmart.streaming.refunds import (
    FLIGHT_STATES,
    FLIGHT_SUMS,
    SUMMED_BOOKINGS_LEDGER,
    summed,
)
from flightmart.streaming.sessions import CLIENT_SESSIONS
from flightmart.streaming.star_sync import REJECTED_STREAM_BOOKINGS, STREAMED_MINUTES
from flightmart.streaming.submissions import BOOKING_SUBMISSIONS, FLIGHT_SUBMISSIONS

MERGE_ON_READ_TABLES = (
    ACCEPTED_SUBMISSIONS,
    CLIENT_SESSIONS,
    FLIGHT_INGESTION.accepted,
    FLIGHT_MATCHES,
    LOOKUP_INGESTION.accepted,
    OVERSOLD_FLIGHTS,
)
LEDGERS = (
    BOOKING_LEDGER,
    BOOKING_SUBMISSIONS.seen,
    COUNTED_MESSAGES,
    FLIGHT_INGESTION.seen,
    FLIGHT_SUBMISSIONS.seen,
    LOOKUP_INGESTION.seen,
    MATCHED_MESSAGES,
    SEEN_SUBMISSIONS,
    SUMMED_BOOKINGS_LEDGER,
)
# Tables that are reduced by key on read, mapped to their reducer functions.
COMPACTION_REDUCERS = {
    ANNOUNCEMENTS: earliest,
    FLIGHT_STATES: last_messages,
    FLIGHT_SUMS: partial(summed, FLIGHT_SUMS),
    **dict.fromkeys(LEDGERS, merged),
    **dict.fromkeys(APPLIED_MESSAGES.values(), last_messages),
}
APPEND_ONLY_TABLES = (
    *DIMENSIONS,
    ADDED_BOOKINGS,
    BOOKING_SUBMISSIONS.accepted,
    BOOKING_SUBMISSIONS.refused,
    DELIVERIES,
    FACT_BOOKING,
    FLIGHT_INGESTION.refused,
    FLIGHT_SCHEDULE,
    FLIGHT_SUBMISSIONS.accepted,
    FLIGHT_SUBMISSIONS.refused,
    LOOKUP_INGESTION.refused,
    REJECTED_STREAM_BOOKINGS,
    REJECTED_SUBMISSIONS,
    REJECTED_BOOKINGS,
    STREAMED_MINUTES,
    UNMATCHED_BOOKINGS,
)


def compact_tables(
    spark: SparkSession, source: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact all streaming tables in the ``source`` directory between micro-batches.

    Merges small files to a target size of ``file_bytes`` and drops deleted and superseded rows.
    Query results are unchanged, and a second run rewrites nothing. Returns each table's file count
    before and after compaction.
    """
    schema = "table_name string, files_before bigint, files_after bigint"
    return spark.createDataFrame(compact_all(Store(spark, source), file_bytes), schema)


def compact_all(
    store: Store, file_bytes: int = TARGET_FILE_BYTES
) -> list[tuple[str, int, int]]:
    file_counts = [
        (t.name, *t.compact(store, file_bytes))
        for t in MERGE_ON_READ_TABLES
        if t.exists(store)
    ]
    for table in filter(store.has, (*COMPACTION_REDUCERS, *APPEND_ONLY_TABLES)):
        file_counts.append(
            (
                table.name,
                *compact(store, table, file_bytes, COMPACTION_REDUCERS.get(table)),
            )
        )
    return file_counts
