"""Maintain the refund report incrementally with signed deltas as bookings and flight updates arrive.

Incoming bookings are aggregated by flight and cabin. When a flight enters or leaves the report, or
changes carrier, its totals are subtracted from the old group and added to the new one. Bookings are
never reread, and each batch scans only the key ranges of its own flights.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from flightmart.functions.times import within
from flightmart.model.source import BOOKINGS, CABINS, FLIGHT_FEED, FLIGHTS
from flightmart.model.table import Field, Table, make_fields, ledger_table
from flightmart.operators.joins import prefilter_by_keys, union_all, semi_join
from flightmart.operators.ranking import deduplicate_by_key
from flightmart.operators.rules import any_flag_set, failed_checks, missing_values
from flightmart.plans.facts import filter_valid_bookings
from flightmart.plans.flights import is_cancelled, last_messages, message_order_key
from flightmart.reports.cancellations import rollup_refunds
from flightmart.sources.ledger import build_bitmaps, filter_not_in_ledger
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source
from flightmart.sources.store import Store
from flightmart.streaming.runner import run_available_now

MEASURES = make_fields("bigint", "n_bookings", "amount", "pax")

# Initial state and applied updates per flight. A flight with no row here is not refundable.
FLIGHT_STATES = Table(
    "refund_flight_states",
    FLIGHT_FEED.pick("flight_id", "received_ts", "message_id", "carrier_id")
    + make_fields("boolean", "is_owed"),
    ranges=FLIGHTS.ranges,
)
# Per-batch booking totals for all flights, since any flight may be cancelled later.
FLIGHT_SUMS = Table(
    "refund_flight_sums",
    BOOKINGS.pick("flight_id", "cabin_id") + MEASURES,
    key=("flight_id", "cabin_id"),
    ranges=FLIGHTS.ranges,
)
SUMMED_BOOKINGS_LEDGER = ledger_table("refund_summed_bookings")
BALANCES = Table(
    "refund_balances",
    FLIGHTS.pick("carrier_id") + BOOKINGS.pick("cabin_id") + MEASURES,
    key=("carrier_id", "cabin_id"),
)
REFUND_REPORT = Table(
    "refund_report",
    (
        *make_fields("string", "carrier_id", "cabin_name"),
        *make_fields("bigint", "refund_amount", "pax_affected"),
        Field("grouping_level", "int"),
    ),
)
REPORT_PERIOD_KEY = f"{REFUND_REPORT.name}.period"


def restate_refunds(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    start: str = "2015-02-01",
    end: str = "2015-02-28",
) -> DataFrame:
    """Update the refund report from bookings and the flight feed so it matches a full recompute.

    Flight state is initialised from the source on the first run. Each flight is then upserted from
    its latest valid message, regardless of arrival order. Groups without bookings are omitted. A
    target's ``start`` and ``end`` are fixed by its first run. Returns all three rollup levels.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    is_owed = is_cancelled() & within(col("departure_ts"), start, end)
    if REPORT_PERIOD_KEY not in store.properties:
        initial_columns = {
            "is_owed": is_owed,
            "received_ts": lit(None),
            "message_id": lit(None),
        }
        initial_states = (
            inputs.read(FLIGHTS).filter(is_owed).withColumns(initial_columns)
        )
        store.publish(
            {FLIGHT_STATES: initial_states},
            properties={REPORT_PERIOD_KEY: [start, end]},
        )
    elif store.properties[REPORT_PERIOD_KEY] != [start, end]:
        raise ValueError(
            f"{store.root} keeps the refunds of {store.properties[REPORT_PERIOD_KEY]}"
        )
    for feed, process_batch in (
        (BOOKINGS, partial(_add_bookings, inputs, store)),
        (FLIGHT_FEED, partial(_apply_flight_changes, inputs, store, is_owed)),
    ):
        name = f"{REFUND_REPORT.name}_{feed.name}"
        run_available_now(
            inputs.stream(feed, files_per_batch),
            store,
            name,
            process_batch,
            ignores_repeats=True,
        )
    return store.read(REFUND_REPORT)


def summed(table: Table, rows: DataFrame) -> DataFrame:
    """Group ``rows`` by the key of ``table`` and sum the measures."""
    return rows.groupBy(*table.key).agg(
        *(F.sum(m.name).alias(m.name) for m in MEASURES)
    )


def _add_bookings(inputs: Source, store: Store, batch: DataFrame) -> None:
    unprocessed = filter_not_in_ledger(
        store, SUMMED_BOOKINGS_LEDGER, batch, "booking_id"
    )
    new_bookings = deduplicate_by_key(
        filter_valid_bookings(unprocessed).dropna(subset="flight_id"), "booking_id"
    )
    appends = {
        FLIGHT_SUMS: summed(FLIGHT_SUMS, new_bookings.withColumn("n_bookings", lit(1))),
        SUMMED_BOOKINGS_LEDGER: build_bitmaps(batch, "booking_id"),
    }
    totals = store.publish(append=appends)[FLIGHT_SUMS]
    _apply_balance_deltas(
        inputs,
        store,
        totals.join(
            _get_latest_flight_states(store, totals).filter("is_owed"), "flight_id"
        ),
    )


def _apply_flight_changes(
    inputs: Source, store: Store, is_owed: Column, batch: DataFrame
) -> None:
    valid_messages = batch.filter(
        ~any_flag_set(missing_values(FLIGHTS), failed_checks(FLIGHTS))
    )
    states = FLIGHT_STATES.conform(valid_messages.withColumn("is_owed", is_owed))
    latest_states = materialize(last_messages(states))
    state_struct = struct(
        "carrier_id", "is_owed", message_order_key().alias("stamp")
    ).alias("before")
    previous_states = _get_latest_flight_states(store, latest_states).select(
        "flight_id", state_struct
    )
    is_newer = col("before").isNull() | (message_order_key() > col("before.stamp"))
    updates = materialize(
        latest_states.join(previous_states, "flight_id", "left").filter(is_newer)
    )
    store.publish(append={FLIGHT_STATES: updates})

    retractions = updates.select("flight_id", "before.*", lit(-1).alias("sign"))
    net_changes = materialize(
        union_all([retractions, updates.withColumn("sign", lit(1))])
        .filter("is_owed")
        .groupBy("flight_id", "carrier_id")
        .agg(F.sum("sign").alias("sign"))
        .filter("sign <> 0")
    )
    totals = prefilter_by_keys(
        store.near(FLIGHT_SUMS, net_changes), net_changes, "flight_id"
    )
    signed_measures = {
        measure.name: col("sign") * col(measure.name) for measure in MEASURES
    }
    _apply_balance_deltas(
        inputs,
        store,
        totals.join(net_changes, "flight_id").withColumns(signed_measures),
    )


def _get_latest_flight_states(store: Store, flights: DataFrame) -> DataFrame:
    return last_messages(
        semi_join(store.near(FLIGHT_STATES, flights), flights, "flight_id")
    )


def _apply_balance_deltas(inputs: Source, store: Store, deltas: DataFrame) -> None:
    """Add ``deltas`` to the balances per carrier and cabin, then rebuild the rollup report."""
    updated_balances = summed(
        BALANCES, store.read(BALANCES).union(BALANCES.conform(deltas))
    )
    balances = store.publish({BALANCES: updated_balances.filter("n_bookings > 0")})[
        BALANCES
    ]
    store.publish({REFUND_REPORT: rollup_refunds(balances, inputs.read(CABINS))})
