"""Daily demand forecast per center: recent mean sales scaled by weekday and seasonal factors."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from ordermill.functions.calendar import utc_day
from ordermill.plans.sold_units import sold_units
from ordermill.sources.tables import read_exports
from ordermill.storage import materialize

FORECAST_START = date(2024, 10, 1)
FORECAST_WEEKS = 4

_LEVEL_DAYS = 12 * 7
_YEAR_DAYS = 52 * 7
# Additive smoothing for weekday and weekly totals; keeps factors near 1 at low sales volumes.
_PRIOR_UNITS = 20
# One year of history is noisy, so the seasonal effect is damped by this weight.
_SEASONALITY_WEIGHT = 0.5


def demand_forecast(
    order_items: DataFrame,
    inventory_items: DataFrame,
    start: date = FORECAST_START,
    weeks: int = FORECAST_WEEKS,
) -> DataFrame:
    """Return each center's forecast and actual daily units from ``start`` onward.

    The model is fitted only on days before ``start``. The level is estimated per center; weekday
    and seasonal factors are pooled across centers, as a single center has too few sales for them.
    """
    day_offset = datediff(utc_day("created_at"), lit(start))
    daily = materialize(
        sold_units(
            order_items.filter(day_offset < 7 * weeks), inventory_items, "center_id"
        )
        .filter(isnotnull("center_id"))
        .groupBy("center_id", day_offset.alias("day"))
        .agg(F.sum("units").alias("units")),
        "daily-units",
    )
    history = daily.filter(col("day") < 0)
    history_days = greatest(least(-F.min("day"), lit(_LEVEL_DAYS)), lit(7))
    return (
        history.groupBy("center_id")
        .agg(
            (_units_in_window(-_LEVEL_DAYS, _LEVEL_DAYS) / history_days).alias("level")
        )
        .withColumn("factors", history.agg(_day_factors(weeks)).scalar())
        .select("center_id", "level", posexplode("factors").alias("day", "factor"))
        .join(daily, ["center_id", "day"], "left")
        .select(
            "center_id",
            date_add(lit(start), "day").alias("forecast_date"),
            (col("level") * col("factor")).alias("forecast_units"),
            zeroifnull("units").alias("actual_units"),
        )
    )


def _units_in_window(start_day: int, num_days: int, step: int = 1) -> Column:
    """Sum units for every ``step``-th day in the ``num_days`` days starting at ``start_day``."""
    offset = col("day") - start_day
    is_included = offset.between(0, num_days - 1) & (offset % step == 0)
    return F.sum(when(is_included, col("units")).otherwise(0))


def _day_factors(weeks: int) -> Column:
    """Build an array of multipliers for the recent daily mean, one per forecast day."""
    weekday_mean = _units_in_window(-_YEAR_DAYS, _YEAR_DAYS) / 7 + _PRIOR_UNITS
    weekday_factors = [
        (_units_in_window(weekday - _YEAR_DAYS, _YEAR_DAYS, step=7) + _PRIOR_UNITS)
        / weekday_mean
        for weekday in range(7)
    ]
    baseline_start = -_YEAR_DAYS - _LEVEL_DAYS
    weekly_baseline = (
        _units_in_window(baseline_start, _LEVEL_DAYS) * 7 / _LEVEL_DAYS + _PRIOR_UNITS
    )
    weight = when(F.min("day") <= baseline_start, _SEASONALITY_WEIGHT).otherwise(0)
    seasonal_factors = [
        1
        + weight
        * (
            (_units_in_window(7 * week - _YEAR_DAYS, 7) + _PRIOR_UNITS)
            / weekly_baseline
            - 1
        )
        for week in range(weeks)
    ]
    return array(
        *(
            season * weekday
            for season in seasonal_factors
            for weekday in weekday_factors
        )
    )


def run_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`demand_forecast` on the exports in ``folder``."""
    return demand_forecast(
        *read_exports(spark, folder, "order_items", "inventory_items")
    )
