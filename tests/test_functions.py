from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql.functions import lit

from flightmart.functions import numbers, text, times
from tests.tables import parse_ts


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_rounded_quotient_rounds_half_up_without_double_rounding(spark):
    pairs = [
        (1, 201),
        (201, 200),
        (-201, 200),
        (201, -200),
        (-1, -8),
        (10**18 - 1, 2 * 10**17),
    ]
    pairs += [(5 * 10**15 - 1, 10**18), (-(2**63), 2**62), (0, -5)]
    with localcontext(prec=60):
        expected = tuple(
            float((Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
            for a, b in pairs
        )
    quotients = [numbers.rounded_quotient(lit(a), lit(b), 2) for a, b in pairs]
    assert evaluate(spark, *quotients) == expected


def test_division_by_zero_returns_null(spark):
    assert evaluate(spark, numbers.rounded_quotient(lit(3), lit(0), 6)) == (None,)


def test_digit_count_excludes_sign(spark):
    counts = [numbers.digit_count(lit(n)) for n in (0, -9, 100, -(2**63))]
    assert evaluate(spark, *counts) == (1, 1, 3, 19)


def test_time_functions_handle_dst_gap_in_session_time_zone(spark):
    ts = times.timestamp("2015-03-08 02:30:10.5")
    assert evaluate(
        spark,
        times.truncate_to_minute(ts),
        times.truncate_to_second(ts),
        times.format_microseconds(ts),
        times.format_day(ts),
        times.elapsed(ts, times.timestamp("2015-03-08 01:00"), times.MINUTE),
    ) == (
        parse_ts("2015-03-08 02:30"),
        parse_ts("2015-03-08 02:30:10"),
        "2015-03-08 02:30:10.500000",
        "08-03-2015",
        -90,
    )


def test_weekend_defaults_to_saturday_and_sunday_and_is_configurable(spark):
    friday_to_sunday = [times.timestamp(datetime(2015, 1, day)) for day in (2, 3, 4)]
    default_flags = [times.calendar_parts(ts)["is_weekend"] for ts in friday_to_sunday]
    custom_flags = [
        times.calendar_parts(ts, (6, 7))["is_weekend"] for ts in friday_to_sunday
    ]
    assert evaluate(spark, *default_flags, *custom_flags) == (0, 1, 1, 1, 1, 0)


def test_in_month_handles_year_boundary(spark):
    timestamps = (
        "2015-11-30 23:59:59.999999",
        "2015-12-31 23:59:59.999999",
        "2016-01-01",
    )
    in_december = [times.in_month(times.timestamp(ts), 2015, 12) for ts in timestamps]
    assert evaluate(spark, *in_december) == (False, True, False)


def test_normalizes_codes_emails_and_phone_numbers(spark):
    # The contact details are made up for this test.
    assert evaluate(
        spark,
        text.normalize_code(lit(" ßé ")),
        text.normalize_code(lit("\tua")),
        text.normalize_code(lit("  ")),
        text.normalize_email(lit(" ÉA@Example.test ")),
        text.normalize_email(lit("n/a")),
        text.normalize_phone(lit("(555) 01-00")),
        text.normalize_phone(lit("55-0100")),
    ) == ("SSÉ", "\tUA", None, "Éa@example.test", None, "5550100", None)
