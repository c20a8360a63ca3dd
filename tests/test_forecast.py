"""Demand forecast: held-out months and hand-worked rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemill.plans import forecast
from tidemill.plans.pricing import load_feed_tables, units_sold

START = dt.date(2024, 10, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_years_months(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    sold = forecast.monthly_units(units_sold(load_feed_tables(spark, root)))
    last_year = sold.select(F.add_months("month", 12).alias("month"), "mat_no", F.col("units").alias("repeated"))
    joined = forecast.demand_forecast_job(spark, root).join(sold, ["month", "mat_no"], "left").join(last_year, ["month", "mat_no"], "left")

    def error(guess):
        return F.sqrt(F.avg(F.pow(F.coalesce(guess, F.lit(0.0)) - F.coalesce("units", F.lit(0.0)), 2)))

    found = joined.agg(error(F.col("forecast_qty")).alias("ours"), error(F.col("repeated")).alias("theirs"), F.min("forecast_qty").alias("least")).first()
    assert found.ours <= 0.85 * found.theirs and found.least >= 0


def test_forecast_of_small_tables(spark):
    day = dt.datetime(2024, 8, 5)
    rows = [("A", day, 4.0), ("A", dt.datetime(2024, 9, 30, 23, 59), 8.0), ("B", day, -1.0), ("C", day, None), (None, day, 9.0), ("A", None, 9.0)]
    later = [("A", dt.datetime(2024, 10, 1), 1000.0), ("new", dt.datetime(2024, 11, 1), 5.0)]
    schema = "mat_no string, sale_date timestamp_ntz, qty double"
    for table in (rows, rows + later):
        found = forecast.demand_forecast(spark.createDataFrame(table, schema), START).collect()
        months = [dt.date(2024, m, 1) for m in (10, 11, 12)]
        assert sorted(map(tuple, found)) == sorted((m, sku, qty) for m in months for sku, qty in (("A", 6.0), ("B", 0.0), ("C", 0.0)))
    assert forecast.demand_forecast(spark.createDataFrame([], schema), START).collect() == []
    with pytest.raises(ValueError, match="starts with a month"):
        forecast.demand_forecast(spark.createDataFrame([], schema), dt.date(2024, 10, 2))
