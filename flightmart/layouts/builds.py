"""Jobs that write the table copies. Each reads its output back and returns control totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from flightmart.etl.star_writer import StarWriter
from flightmart.layouts.copies import (
    CARRIER,
    COMPOSITE_COPY,
    LIST_COPY,
    PERIOD,
    PERIOD_BOUNDS,
    RANGE_COPY,
    PartitionedCopy,
    open_copy,
)
from flightmart.model.source import FLIGHTS
from flightmart.model.star import BOOKING_LEDGER, DIM_FLIGHT, FACT_BOOKING
from flightmart.model.table import Table
from flightmart.operators.joins import union_all
from flightmart.plans.facts import build_facts, feed_amount_rule, get_new_bookings
from flightmart.plans.star import DerivedStar, LoadedStar, open_star
from flightmart.sources.ranges import partition_and_sort
from flightmart.sources.source import Source
from flightmart.sources.store import Store

FACT_BY_CANCELLED = Table(
    "fact_by_cancelled",
    FACT_BOOKING.fields + DIM_FLIGHT.pick("cancelled"),
    partition_by=("cancelled",),
)

# Maps each clustered table to its sort column and the measure summed for its control total.
CLUSTERING = {
    FACT_BOOKING: ("payment_id", "amount"),
    DIM_FLIGHT: ("cancelled", "seats"),
}


def build_range_copy(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    bounds: Sequence[str] = PERIOD_BOUNDS,
) -> DataFrame:
    """Write a copy of the fact table range-partitioned by departure time."""
    copy = PartitionedCopy(Store(spark, target), RANGE_COPY)
    copy.build(open_star(spark, source), bounds)
    return (
        copy.read()
        .groupBy(PERIOD)
        .agg(*_count_and_amount_aggs(), *_departure_range_aggs())
    )


def build_list_copy(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a copy of the fact table with a partition per known carrier and a default partition."""
    copy = PartitionedCopy(Store(spark, target), LIST_COPY)
    copy.build(open_star(spark, source))
    n_carriers = count_distinct("carrier_id").alias("n_carriers")
    return copy.read().groupBy(CARRIER).agg(*_count_and_amount_aggs(), n_carriers)


def build_composite_copy(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    bounds: Sequence[str] = PERIOD_BOUNDS,
) -> DataFrame:
    """Write a copy of the fact table partitioned by departure time range, then by carrier."""
    copy = PartitionedCopy(Store(spark, target), COMPOSITE_COPY)
    copy.build(open_star(spark, source), bounds)
    pax_total = F.sum("pax").alias("pax_total")
    return (
        copy.read()
        .groupBy(PERIOD, CARRIER)
        .agg(*_count_and_amount_aggs(), pax_total, *_departure_range_aggs())
    )


def refresh_composite_copy(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the feed's new and late-arriving bookings to the composite copy, exactly once.

    Only complete bookings that pass the star schema's check constraints are appended, and existing
    files are not modified. If the target contains a warehouse, the copy stays in sync with its fact
    table: bookings are validated against all the warehouse's rules for new rows and written to
    both. Returns the previous row count, added row count and new total amount per partition.
    """
    inputs = Source(spark, source)
    store = Store(spark, target)
    append_bookings = (
        _add_to_fact_and_copy if store.has(BOOKING_LEDGER) else _add_to_copy
    )
    existing, added = append_bookings(inputs, store)
    return (
        existing.withColumn("is_new", lit(False))
        .unionByName(added.withColumn("is_new", lit(True)))
        .groupBy(PERIOD, CARRIER)
        .agg(
            count_if(~col("is_new")).alias("n_before"),
            count_if("is_new").alias("n_added"),
            F.sum("amount").alias("amount_after"),
        )
    )


def build_clustered_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster the fact table by payment method and the flight dimension by its cancelled flag.

    Sorting groups equal values into whole pages, which filters can skip using Parquet statistics.
    The tables remain range-partitioned by flight. If ``target`` is a warehouse, its own tables are
    rewritten, which preserves any rows that were added to it.
    """
    store = Store(spark, target)
    star = open_star(spark, source)
    dfs = {FACT_BOOKING: star.facts(), DIM_FLIGHT: star.dimension(DIM_FLIGHT)}
    if store.has(BOOKING_LEDGER):
        dfs |= {table: store.read(table) for table in dfs if store.has(table)}
    written = store.publish(
        {
            t: partition_and_sort(t, dfs[t], column)
            for t, (column, _) in CLUSTERING.items()
        }
    )
    return union_all(
        written[table]
        .groupBy(
            lit(table.name).alias("table_name"),
            col(column).cast("bigint").alias("cluster_value"),
        )
        .agg(count("*").alias("n_rows"), F.sum(measure).alias("total"))
        for table, (column, measure) in CLUSTERING.items()
    )


def build_flagged_copy(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Copy the fact table, partitioned by flight cancellation so counts by it need no join."""
    facts = open_star(spark, source).facts("cancelled")
    copy = Store(spark, target).publish({FACT_BY_CANCELLED: facts})[FACT_BY_CANCELLED]
    return copy.groupBy("cancelled", "payment_id").agg(
        count("*").alias("n_bookings"), F.sum("amount").alias("amount_total")
    )


def _add_to_copy(inputs: Source, store: Store) -> tuple[DataFrame, DataFrame]:
    copy = open_copy(store, COMPOSITE_COPY, DerivedStar(inputs))
    new_bookings = get_new_bookings(inputs, copy.unhandled)
    complete_bookings = new_bookings.dropna(
        subset=["pax", "pax_female", "pax_male", "amount"]
    )
    return copy.read(), copy.add(build_facts(complete_bookings, inputs.read(FLIGHTS)))


def _add_to_fact_and_copy(inputs: Source, store: Store) -> tuple[DataFrame, DataFrame]:
    star = LoadedStar(Source(store.spark, store.root), inputs)
    copy = open_copy(store, COMPOSITE_COPY, star)
    writer = StarWriter(store, star.dimension)
    writer.adopt_flights(inputs)
    existing = copy.read()
    validated = writer.judge(
        get_new_bookings(inputs, writer.unhandled), feed_amount_rule()
    )
    if validated.isEmpty():
        return existing, existing.limit(0)
    changes = writer.admission(validated) + writer.minutes_of(validated)
    with store.one_step():
        store.apply(changes)
        added = copy.add(changes.append[FACT_BOOKING])
    copy.mark_as_current(LoadedStar(Source(store.spark, store.root), inputs))
    return existing, added


def _count_and_amount_aggs() -> list[Column]:
    return [count("*").alias("n_rows"), F.sum("amount").alias("amount_total")]


def _departure_range_aggs() -> list[Column]:
    return [
        F.min("departure_ts").alias("first_departure"),
        F.max("departure_ts").alias("last_departure"),
    ]
