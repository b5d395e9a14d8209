"""Data quality checks for the booking and flight feeds. Redelivered messages are counted once."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, when

from flightmart.model.source import BOOKING_FEED, BOOKINGS, FLIGHT_FEED, FLIGHTS
from flightmart.model.star import DIM_FLIGHT, FACT_BOOKING
from flightmart.model.table import Table
from flightmart.operators.joins import union_all
from flightmart.operators.rules import (
    Flags,
    actual_size,
    any_flag_set,
    failed_checks,
    missing_values,
    oversized_values,
    set_flag_names,
    count_violations,
)
from flightmart.sources.source import Source

# Target tables for each feed.
SOURCE_TABLE_BY_FEED = {BOOKING_FEED: BOOKINGS, FLIGHT_FEED: FLIGHTS}
STAR_TABLE_BY_FEED = {BOOKING_FEED: FACT_BOOKING, FLIGHT_FEED: DIM_FLIGHT}


def missing_required_values(spark: SparkSession, source: str) -> DataFrame:
    """Report the null count and first affected message for each required column."""
    inputs = Source(spark, source)
    reports = []
    for feed, table in SOURCE_TABLE_BY_FEED.items():
        null_flags = missing_values(table)
        counts = count_violations(
            inputs.messages(feed, *null_flags), null_flags, "message_id"
        )
        reports.append(
            counts.select(lit(feed.name), "*").toDF(
                "table_name", "column_name", "n_messages", "n_nulls", "first_message_id"
            )
        )
    return union_all(reports)


def check_rule_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find feed values that violate a check constraint of the source or star schema.

    The rule sets differ: a booking for 11 passengers fails only the star schema's checks, and a
    negative amount fails only the source's.
    """
    inputs = Source(spark, source)
    reports = []
    for rule_set, tables in (
        ("source", SOURCE_TABLE_BY_FEED),
        ("star", STAR_TABLE_BY_FEED),
    ):
        for feed, table in tables.items():
            flags = failed_checks(table)
            value = _value_for_flagged_column(
                {name: col(name).cast("bigint") for name in flags}
            )
            reports.append(
                _get_flagged_values(inputs, feed, flags).select(
                    "table_name",
                    "message_id",
                    lit(rule_set).alias("rule_set"),
                    "column_name",
                    value.alias("value"),
                )
            )
    return union_all(reports).distinct()


def oversized_submissions(spark: SparkSession, source: str) -> DataFrame:
    """Find feed values that exceed their declared string length or numeric precision."""
    inputs = Source(spark, source)
    reports = []
    for feed, table in SOURCE_TABLE_BY_FEED.items():
        flags = oversized_values(table)
        fields = table.pick(*flags)
        value_size = _value_for_flagged_column(
            {field.name: actual_size(field) for field in fields}
        )
        max_size = _value_for_flagged_column(
            {field.name: lit(field.size) for field in fields}
        )
        reports.append(
            _get_flagged_values(inputs, feed, flags).select(
                "table_name",
                "message_id",
                "column_name",
                value_size.alias("actual_size"),
                max_size.alias("max_size"),
            )
        )
    return union_all(reports).distinct()


def key_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find booking and flight keys that would be null or duplicated by loading the feeds as is."""
    inputs = Source(spark, source)
    all_keys = union_all(
        df.withColumn("table_name", lit(table.name)).withColumnRenamed(
            *table.key, "key_value"
        )
        for feed, table in SOURCE_TABLE_BY_FEED.items()
        for df in (
            inputs.messages(feed, *table.key),
            inputs.read(table).select(*table.key),
        )
    )
    return (
        all_keys.groupBy("table_name", "key_value")
        .agg(
            count_if(col("message_id").isNull()).alias("n_stored"),
            count("message_id").alias("n_messages"),
            F.min("message_id").alias("first_message_id"),
            F.max("message_id").alias("last_message_id"),
        )
        .filter(col("key_value").isNull() | (col("n_stored") + col("n_messages") > 1))
    )


def _get_flagged_values(inputs: Source, feed: Table, flags: Flags) -> DataFrame:
    """Return one row per delivery and flagged ``column_name``.

    Callers only need to deduplicate this small result rather than the whole feed.
    """
    return (
        inputs.read(feed)
        .filter(any_flag_set(flags))
        .withColumn("table_name", lit(feed.name))
        .withColumn("column_name", explode(set_flag_names(flags)))
    )


def _value_for_flagged_column(values: Mapping[str, Column]) -> Column:
    """Select the expression in ``values`` keyed by the row's ``column_name``."""
    return coalesce(
        *(when(col("column_name") == name, value) for name, value in values.items())
    )
