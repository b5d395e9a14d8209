"""Views of the flight table shared across jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from flightmart.operators.joins import join_skewed
from flightmart.operators.ranking import first_per_key

ROUTE_COLUMNS = ["origin_id", "dest_id"]


def is_cancelled() -> Column:
    """Return whether the flight is cancelled, treating a null flag as false."""
    return col("cancelled").eqNullSafe(1)


def has_route() -> Column:
    return col("origin_id").isNotNull() & col("dest_id").isNotNull()


def with_flight(
    bookings: DataFrame,
    flights: DataFrame,
    how: str = "inner",
    stored: DataFrame | None = None,
) -> DataFrame:
    """Join bookings or facts to flights, handling skew on ``flight_id``; see ``join_skewed``."""
    return join_skewed(bookings, flights, "flight_id", how, stored)


def message_order_key() -> Column:
    """Return the sort key for a flight's messages; the latest message takes precedence."""
    return struct("received_ts", "message_id")


def last_messages(messages: DataFrame) -> DataFrame:
    """Return the latest row for each flight. Rows with a null sort key are treated as oldest."""
    return first_per_key(
        messages, "flight_id", [desc("received_ts"), desc("message_id")]
    )


def with_booked_totals(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add ``booked_pax`` and ``booked_amount``, which are 0 for flights with no bookings.

    Bookings are aggregated before the join, so even a hot flight contributes only one row.
    """
    totals = bookings.groupBy("flight_id").agg(
        F.sum("pax").alias("booked_pax"), F.sum("amount").alias("booked_amount")
    )
    return flights.join(totals, "flight_id", "left").fillna(
        0, ["booked_pax", "booked_amount"]
    )
