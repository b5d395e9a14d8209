"""Reports on refunds and affected travelers for cancelled flights."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, grouping_id, row_number

from flightmart.functions.times import within
from flightmart.model.source import BOOKINGS, CARD_PAYMENT_ID, FLIGHTS, TRAVELERS
from flightmart.model.star import DIM_CABIN
from flightmart.plans.flights import is_cancelled, with_flight
from flightmart.plans.star import open_star
from flightmart.sources.source import Source


def refunds(
    spark: SparkSession, source: str, start: str = "2015-02-01", end: str = "2015-02-28"
) -> DataFrame:
    """Report refunds and passengers on cancelled flights, with subtotals and a grand total.

    Covers departures between the ``start`` and ``end`` timestamps; a date without a time means
    midnight. ``position`` is the display order, in which each subtotal follows its detail rows.
    """
    star = open_star(spark, source)
    facts = star.facts("cancelled").filter(within(col("departure_ts"), start, end))
    position = row_number().over(Window.orderBy(*refund_sort_order()))
    summary = summarize_refunds(facts, star.dimension(DIM_CABIN))
    return summary.withColumn("position", position).orderBy("position")


def cancelled_count(
    spark: SparkSession, source: str, payment_id: int = CARD_PAYMENT_ID
) -> DataFrame:
    """Count bookings on cancelled flights for the given payment method."""
    facts = open_star(spark, source).facts("cancelled")
    cancelled_bookings = facts.filter(
        is_cancelled() & (col("payment_id") == payment_id)
    )
    return cancelled_bookings.agg(count("*").alias("n_bookings"))


def travelers_on_cancelled_flights(spark: SparkSession, source: str) -> DataFrame:
    """Return the travelers to contact about a cancelled flight. Reads the source tables."""
    inputs = Source(spark, source)
    cancelled_flights = inputs.read(FLIGHTS).filter(is_cancelled())
    affected_clients = (
        with_flight(inputs.read(BOOKINGS), cancelled_flights)
        .select("client_id")
        .distinct()
    )
    return inputs.read(TRAVELERS).join(affected_clients, "client_id", "left_semi")


def summarize_refunds(facts: DataFrame, cabins: DataFrame) -> DataFrame:
    """Filter ``facts`` to cancelled flights and aggregate them with ``rollup_refunds``."""
    return rollup_refunds(facts.filter(is_cancelled()), cabins)


def rollup_refunds(refunds_due: DataFrame, cabins: DataFrame) -> DataFrame:
    """Roll up refund ``amount`` and ``pax`` by carrier and cabin name, by carrier and overall.

    ``grouping_level`` is 0, 1 and 3 respectively, which distinguishes a null carrier from the
    grand total.
    """
    return (
        refunds_due.join(cabins, "cabin_id")
        .rollup("carrier_id", "cabin_name")
        .agg(
            F.sum("amount").alias("refund_amount"),
            F.sum("pax").alias("pax_affected"),
            grouping_id().cast("int").alias("grouping_level"),
        )
    )


def refund_sort_order() -> list[Column]:
    """Return sort expressions that place each refund subtotal after its detail rows."""
    return [
        asc_nulls_last(name) for name in ("carrier_id", "cabin_name", "grouping_level")
    ]
