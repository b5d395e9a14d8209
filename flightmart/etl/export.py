"""Denormalize the star schema for tools that do not support joins."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.model.source import BOOKINGS, FLIGHTS
from flightmart.model.star import DIM_AIRPORT, DIM_CABIN, DIM_CARRIER, DIM_PAYMENT
from flightmart.model.table import Table, make_fields
from flightmart.operators.joins import join_dimension_role
from flightmart.plans.star import open_star
from flightmart.sources.store import Store

# For each calendar dimension role, maps the exported attributes to their wide table column names.
CALENDAR_ATTRIBUTES = {
    "booking_ts": {"day_of_year": "booking_day_of_year"},
    "departure_ts": {"hour": "departure_hour", "is_weekend": "departure_is_weekend"},
    "arrival_ts": {"hour": "arrival_hour"},
}

WIDE_BOOKINGS = Table(
    "wide_bookings",
    BOOKINGS.pick("booking_id", "pax", "amount")
    + FLIGHTS.pick("distance", "cancelled")
    + make_fields("string", "carrier_name", "cabin_name", "payment_name")
    + make_fields("string", "origin_city", "origin_state", "dest_city", "dest_state")
    + make_fields(
        "int",
        *(name for role in CALENDAR_ATTRIBUTES.values() for name in role.values()),
    ),
)


def export_wide_table(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish and return a denormalized table with one row per fact.

    The airport dimension is joined in two roles and the calendar in three. Facts with an unmatched
    key or timestamp are kept, with nulls in the corresponding columns. A stored star schema has no
    booking ids, so ``booking_id`` is null when exporting from one.
    """
    star = open_star(spark, source)
    wide_df = star.facts_with_ids("distance", "cancelled")
    for dimension in (DIM_CARRIER, DIM_CABIN, DIM_PAYMENT):
        wide_df = wide_df.join(star.dimension(dimension), dimension.key_column, "left")
    for airport_role in ("origin", "dest"):
        wide_df = join_dimension_role(
            wide_df,
            f"{airport_role}_id",
            star.dimension(DIM_AIRPORT),
            f"{airport_role}_",
            "left",
        )
    for calendar_role, aliases in CALENDAR_ATTRIBUTES.items():
        wide_df = star.with_calendar(wide_df, calendar_role, aliases)
    return Store(spark, target).publish(replace={WIDE_BOOKINGS: wide_df})[WIDE_BOOKINGS]
