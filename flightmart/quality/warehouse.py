"""Data quality checks for the stored source tables and the star schema built from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, trunc, when

from flightmart.functions.numbers import sum_or_zero
from flightmart.functions.times import is_whole_minute
from flightmart.model.source import BOOKINGS, FLIGHTS, SOURCE_TABLES
from flightmart.model.star import (
    DIM_FLIGHT,
    DIM_TIME,
    DIMENSIONS,
    FACT_BOOKING,
    TIME_ROLES,
)
from flightmart.model.table import ForeignKey, Table
from flightmart.operators.joins import aggregate_isolated, union_all
from flightmart.operators.rules import (
    Flags,
    any_flag_set,
    failed_checks,
    find_orphans,
    missing_values,
    oversized_values,
)
from flightmart.plans.calendar import in_calendar_year, is_generated_minute
from flightmart.plans.facts import LOOKUP_KEYS, filter_valid_bookings
from flightmart.plans.flights import with_flight
from flightmart.plans.star import LoadedStar, Star, open_star
from flightmart.sources.source import Source
from flightmart.sources.store import Store


def source_rule_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the source rows that violate each not-null, check, size and primary key constraint.

    Every row with a null or duplicate key is a key violation. Passing rules are listed with 0.
    """
    inputs = Source(spark, source)
    flag_builders = {
        "required": missing_values,
        "check": failed_checks,
        "size": oversized_values,
    }
    reports = []
    for table in SOURCE_TABLES:
        rows = inputs.read(table)
        row_rules = [
            _report_row(table, column, kind, count_if(flag))
            for kind, build_flags in flag_builders.items()
            for column, flag in build_flags(table).items()
        ]
        key_rule = _report_row(
            table, table.key_column, "key", _n_rows_where(_is_bad_key(table))
        )
        reports += [
            _build_report(rows, row_rules),
            _build_report(_count_per_key(rows, table), [key_rule]),
        ]
    return union_all(reports)


def source_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Find orphaned foreign key values in the source tables, with a row count for each."""
    inputs = Source(spark, source)
    return union_all(
        _find_orphan_values(inputs.read(table), key, inputs.read(key.parent)).select(
            lit(table.name).alias("table_name"),
            lit(key.column).alias("column_name"),
            col(key.parent.key_column).cast("string").alias("missing_value"),
            lit(key.parent.name).alias("parent_table"),
            "n_rows",
        )
        for table in SOURCE_TABLES
        for key in table.foreign_keys
    )


def fact_key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find values of the fact table's ten-column key that are duplicated or contain a null.

    A loaded star schema has no booking ids, so ``first_booking_id`` is null in that case.
    """
    star = open_star(spark, source)
    measures = F.count("*").alias("n_rows"), F.min("booking_id").alias(
        "first_booking_id"
    )
    if isinstance(star, LoadedStar):
        key_counts = star.facts_with_ids().groupBy(*FACT_BOOKING.key).agg(*measures)
    else:
        # The flight determines five of the ten columns, so aggregate by the rest before the join.
        inputs = Source(spark, source)
        booking_key_columns = [
            name for name in FACT_BOOKING.key if name in BOOKINGS.columns
        ]
        bookings = filter_valid_bookings(inputs.read(BOOKINGS))
        booking_counts = bookings.groupBy(booking_key_columns).agg(*measures)
        key_counts = with_flight(booking_counts, inputs.read(FLIGHTS), stored=bookings)
    has_null = _has_null_key(FACT_BOOKING).alias("has_null")
    key_stats = key_counts.select(
        *FACT_BOOKING.key, "n_rows", has_null, "first_booking_id"
    )
    return key_stats.filter(_is_bad_key(FACT_BOOKING))


def audit_stored_star(spark: SparkSession, source: str) -> DataFrame:
    """Report the count and total amount of facts stored in ``source`` that would distort reports.

    For the subject ``key``, a fact is ``repeated`` if its key is duplicated and ``incomplete`` if
    any key column is null. For each of the three timestamps, it is ``unmatched`` if no calendar row
    matches exactly and ``ambiguous`` if several do. Does not read the source tables.
    """
    store = Store(spark, source)
    if not store.has(FACT_BOOKING):
        raise FileNotFoundError(f"{source} holds no published fact")
    facts = store.read(FACT_BOOKING)
    measures = F.count("*").alias("n_rows"), F.sum("amount").alias("amount")
    key_checks = {
        "repeated": col("n_rows") > 1,
        "incomplete": _has_null_key(FACT_BOOKING),
    }
    audits = {"key": (facts.groupBy(*FACT_BOOKING.key).agg(*measures), key_checks)}
    calendar = (
        store.read(DIM_TIME).groupBy("time_id").agg(F.count("*").alias("n_matches"))
    )
    time_checks = {
        "unmatched": col("n_matches").isNull(),
        "ambiguous": col("n_matches") > 1,
    }
    for role in TIME_ROLES:
        timestamp_totals = facts.groupBy(col(role).alias("time_id")).agg(*measures)
        audits[role] = timestamp_totals.join(calendar, "time_id", "left"), time_checks

    def build_audit_row(subject: str, finding: str, condition: Column) -> Column:
        return struct(
            lit(subject).alias("subject"),
            lit(finding).alias("finding"),
            _n_rows_where(condition).alias("n_facts"),
            sum_or_zero(when(condition, col("amount"))).alias("amount_total"),
        )

    return union_all(
        _build_report(
            totals, [build_audit_row(subject, *check) for check in checks.items()]
        )
        for subject, (totals, checks) in audits.items()
    )


def constraint_report(spark: SparkSession, source: str) -> DataFrame:
    """List the star schema's key constraints by column, with their scope and violation counts.

    A row violates a primary key if its key is duplicated or contains a null. It violates a foreign
    key if its value is non-null and missing from the parent table.
    """
    star = open_star(spark, source)
    reports = [
        _key_report(_count_per_key(star.dimension(t), t), t, {}) for t in DIMENSIONS
    ]
    fact_keys = _count_per_key(star.facts(), FACT_BOOKING)
    orphan_flags = {}
    if isinstance(star, LoadedStar):
        reports += [
            _stored_orphan_report(star, key) for key in FACT_BOOKING.foreign_keys
        ]
    else:
        fact_keys, orphan_flags = _find_derived_orphans(star, fact_keys)
    return union_all([*reports, _key_report(fact_keys, FACT_BOOKING, orphan_flags)])


def reconcile_bookings(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile all source bookings by booking month and full-load outcome.

    ``no_flight`` and ``rejected`` bookings are excluded from the fact table. ``outside_calendar``
    and ``off_minute`` bookings are loaded, but dropped by reports that join the calendar. The rest
    are ``reportable``.
    """
    inputs = Source(spark, source)
    flights = inputs.read(FLIGHTS).withColumn("has_flight", lit(True))
    outside_calendar = {role: ~in_calendar_year(col(role)) for role in TIME_ROLES}
    off_minute = {role: ~is_whole_minute(col(role)) for role in TIME_ROLES}
    outcome = (
        when(col("has_flight").isNull(), "no_flight")
        .when(any_flag_set(failed_checks(FACT_BOOKING)), "rejected")
        .when(any_flag_set(outside_calendar), "outside_calendar")
        .when(any_flag_set(off_minute), "off_minute")
        .otherwise("reportable")
    )
    return (
        with_flight(inputs.read(BOOKINGS), flights, "left")
        .groupBy(
            trunc("booking_ts", "month").alias("booking_month"),
            outcome.alias("outcome"),
        )
        .agg(
            F.count("*").alias("n_bookings"),
            F.sum("amount").alias("amount_total"),
            F.sum("pax").alias("pax_total"),
        )
    )


def _has_null_key(table: Table) -> Column:
    return any_flag_set({name: col(name).isNull() for name in table.key})


def _is_bad_key(table: Table) -> Column:
    return (col("n_rows") > 1) | _has_null_key(table)


def _n_rows_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("n_rows")))


def _count_per_key(rows: DataFrame, table: Table) -> DataFrame:
    return aggregate_isolated(rows, table.key, F.count("*").alias("n_rows"))


def _find_orphan_values(
    rows: DataFrame, key: ForeignKey, parent: DataFrame
) -> DataFrame:
    """Return the foreign key values missing from ``parent``, with their counts in ``n_rows``."""
    return (
        rows.filter(col(key.column).isNotNull())
        .groupBy(col(key.column).alias(key.parent.key_column))
        .agg(F.count("*").alias("n_rows"))
        .join(parent, key.parent.key_column, "left_anti")
    )


def _stored_orphan_report(star: Star, key: ForeignKey) -> DataFrame:
    """Build a foreign key's report row, scanning its column and shuffling only distinct values."""
    orphans = _find_orphan_values(star.facts(), key, star.dimension(key.parent))
    return _build_report(
        orphans, [_foreign_key_report_row(FACT_BOOKING, key, sum_or_zero("n_rows"))]
    )


def _find_derived_orphans(star: Star, facts: DataFrame) -> tuple[DataFrame, Flags]:
    """Flag orphaned foreign keys without a shuffle.

    Derived facts always have a matching flight, and calendar membership is a column expression.
    """
    facts, lookup_flags = find_orphans(
        facts, LOOKUP_KEYS, lambda t: _count_per_key(star.dimension(t), t)
    )
    time_flags = {
        role: (~is_generated_minute(col(role))).eqNullSafe(True) for role in TIME_ROLES
    }
    return facts, {**lookup_flags, **time_flags, DIM_FLIGHT.key_column: lit(False)}


def _key_report(key_counts: DataFrame, table: Table, orphan_flags: Flags) -> DataFrame:
    """Build report rows for a table's primary key and flagged foreign keys from ``key_counts``."""
    pk_labels = {"parent_table": None, "checked_rows": table.key_checked_rows.value}
    n_bad_keys = _n_rows_where(_is_bad_key(table))
    report_rows = [
        _report_row(table, column, "primary", n_bad_keys, **pk_labels)
        for column in table.key
    ]
    flagged_keys = [key for key in table.foreign_keys if key.column in orphan_flags]
    report_rows += [
        _foreign_key_report_row(table, key, _n_rows_where(orphan_flags[key.column]))
        for key in flagged_keys
    ]
    return _build_report(key_counts, report_rows)


def _foreign_key_report_row(table: Table, key: ForeignKey, n_orphans: Column) -> Column:
    labels = {"parent_table": key.parent.name, "checked_rows": key.checked_rows.value}
    return _report_row(table, key.column, "foreign", n_orphans, **labels)


def _report_row(
    table: Table, column: str, kind: str, count: Column, **labels: str | None
) -> Column:
    """Build a report row as a struct of string labels and the aggregate violation ``count``."""
    labels = {"table_name": table.name, "column_name": column, "kind": kind, **labels}
    label_columns = [
        lit(value).cast("string").alias(name) for name, value in labels.items()
    ]
    return struct(*label_columns, count.alias("n_violations"))


def _build_report(rows: DataFrame, report_rows: Sequence[Column]) -> DataFrame:
    return rows.agg(array(*report_rows).alias("lines")).select(inline("lines"))
