"""Demand forecast: units each SKU will sell in the next months, over all channels.

Most SKUs sell a few units a month, so their own months are mostly noise. The forecast takes a SKU's average month from its whole
history, and from all SKUs together how much a calendar month differs from an average one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.numeric import exact_sum
from tidemill.plans.pricing import load_feed_tables, units_sold


def monthly_units(sales: DataFrame) -> DataFrame:
    """Units per calendar month and SKU from (mat_no, sale_date, qty); rows without a date or SKU are left out."""
    dated = sales.where(F.col("mat_no").isNotNull() & F.col("sale_date").isNotNull())
    return dated.groupBy(F.trunc(F.to_date("sale_date"), "month").alias("month"), "mat_no").agg(exact_sum("qty").alias("units"))


def demand_forecast(sales: DataFrame, start: dt.date, months: int = 3) -> DataFrame:
    """Forecast of ``months`` months from ``start`` (the first of a month) for every SKU sold before it: (month, mat_no, forecast_qty).

    Only sales before ``start`` are read. A SKU with more returns than sales is forecast at 0, and a calendar month without any history counts as
    an average one.
    """
    if start.day != 1:
        raise ValueError(f"a forecast starts with a month, not on {start}")
    past = monthly_units(sales.where(F.col("sale_date") < F.lit(start).cast("timestamp_ntz")))
    # One row for each month of the history.
    totals = past.groupBy("month").agg(F.sum("units").alias("total"))
    history = totals.agg(F.min("month").alias("first"), F.avg("total").alias("average")).select(
        F.months_between(F.lit(start), "first").cast("int").alias("n_months"), "average"
    )
    seasons = totals.groupBy(F.month("month").alias("season")).agg(F.avg("total").alias("usual"))
    ahead = history.select("*", F.explode(F.expr(f"sequence(date'{start}', add_months(date'{start}', {months - 1}), interval 1 month)")).alias("month"))
    factors = ahead.join(seasons, F.month("month") == F.col("season"), "left").select(
        "month", "n_months", F.when((F.col("average") > 0) & (F.col("usual") > 0), F.col("usual") / F.col("average")).otherwise(1.0).alias("factor")
    )
    levels = past.groupBy("mat_no").agg(F.sum("units").alias("units"))
    # As many rows as months are forecast.
    return levels.join(F.broadcast(factors)).select(
        "month", "mat_no", F.greatest(F.lit(0.0), F.col("units") / F.col("n_months") * F.col("factor")).alias("forecast_qty")
    )


def demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of the last quarter of 2024."""
    return demand_forecast(units_sold(load_feed_tables(spark, root)), dt.date(2024, 10, 1))
