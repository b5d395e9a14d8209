"""Daily passenger demand forecasting per carrier."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    greatest,
    lit,
    median,
    sequence,
    try_divide,
)

from flightmart.functions.times import timestamp
from flightmart.model.source import BOOKINGS, FLIGHTS
from flightmart.plans.flights import with_flight
from flightmart.sources.scratch import materialize
from flightmart.sources.source import Source


def forecast_demand(
    spark: SparkSession,
    source: str,
    cutoff: str = "2015-12-01",
    horizon_days: int = 28,
    level_weeks: int = 8,
    rhythm_weeks: int = 52,
) -> DataFrame:
    """Return daily actual and forecast passengers per carrier over the horizon from ``cutoff``.

    The forecast is the carrier's level times a day-of-week seasonality factor. The factor is
    stable, so it is estimated across all carriers over the last ``rhythm_weeks``. The level tracks
    the time of year: it is the median deseasonalized daily demand over the last ``level_weeks``,
    including days with no bookings.
    """
    inputs = Source(spark, source)
    start = date.fromisoformat(cutoff)
    end = start + timedelta(days=horizon_days)
    day = col("departure_date")
    pax = col("actual_pax")
    flights = inputs.read(FLIGHTS).filter(
        col("carrier_id").isNotNull()
        & (col("departure_ts") < timestamp(end.isoformat()))
    )
    demand = materialize(
        with_flight(inputs.read(BOOKINGS), flights)
        .groupBy("carrier_id", col("departure_ts").cast("date").alias("departure_date"))
        .agg(F.sum("pax").alias("actual_pax"))
    )
    history = demand.filter(day < start)
    seasonality = _weekday_factor(
        history.filter(day >= start - timedelta(weeks=rhythm_weeks))
    )

    def build_daily_series(
        carriers: DataFrame, start_date: date, end_date: date
    ) -> DataFrame:
        days = explode(sequence(lit(start_date), lit(end_date - timedelta(days=1))))
        return (
            carriers.withColumn("departure_date", days)
            .join(demand, ["carrier_id", "departure_date"], "left")
            .fillna(0, ["actual_pax"])
        )

    carriers = history.select("carrier_id").distinct()
    levels = (
        build_daily_series(carriers, start - timedelta(weeks=level_weeks), start)
        .groupBy("carrier_id")
        .agg(median(try_divide(pax, seasonality)).alias("level"))
    )
    forecast = greatest(col("level") * seasonality, lit(0.0)).alias("forecast_pax")
    return build_daily_series(levels, start, end).select(
        "carrier_id", day, pax, forecast
    )


def _weekday_factor(history: DataFrame) -> Column:
    """Return demand on ``departure_date``'s weekday relative to the average day in ``history``."""
    weekday = F.weekday("departure_date")
    totals = dict(history.groupBy(weekday).sum("actual_pax").collect())
    weights = [max(totals.get(day_index, 0), 0) for day_index in range(7)]
    if not any(weights):
        return lit(1.0)
    return get(lit([7 * weight / sum(weights) for weight in weights]), weekday)
