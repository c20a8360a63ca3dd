"""Price statistics over grouped rows: exact median, weighted mode, approximate median.

The exact statistics go through a *price histogram*: one row per group and distinct price
with its row count, quantity sum and price sum. Building it is a partial (map-side)
aggregation, so a SKU holding a large share of all rows is pre-aggregated in every task
before the shuffle, and the shuffle key includes the price, which spreads a hot SKU over
many tasks. The median then needs only a sort of the distinct prices of each group (a
spillable window), never a buffer of all of a group's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.functions.numeric import exact_sum

# Exact price arithmetic: a double converts to its shortest decimal text (up to 13 places
# for computed averages), so sums are exact and do not depend on summation order, and a
# mean or median that is exactly half a cent rounds the same on every run. Prices below
# 10^12 and bucket counts below 10^12 keep every product and sum inside 38 digits, so
# Spark never has to round them.
PRICE_DECIMAL = T.DecimalType(25, 13)
COUNT_DECIMAL = T.DecimalType(12, 0)
# A group with a price this large takes its mean and median from doubles instead.
LARGE_PRICE = 1e12


def price_histogram(df: DataFrame, keys: Sequence[str], price: str = "unit_price", qty: str = "qty") -> DataFrame:
    """Rows per group and distinct price: ``n_rows`` and ``qty_sum`` (NULL quantity as 0).

    NULL prices form their own histogram row so that row counts stay exact. The buffers
    are fixed-width, so this stays a hash aggregation with map-side combine.
    """
    return df.groupBy(*keys, price).agg(
        F.count(F.lit(1)).alias("n_rows"),
        exact_sum(qty).alias("qty_sum"),
    )


def stats_from_histogram(hist: DataFrame, keys: Sequence[str], price: str = "unit_price") -> DataFrame:
    """Exact unweighted statistics and the quantity-weighted mode per group.

    Output per group: ``n_rows`` (all rows), ``min_price``, ``max_price``, ``avg_exact`` and
    ``median_exact`` (decimals: mean, and middle value or mean of the two middle values),
    ``mode_price`` (price with the greatest summed quantity, ties to the lower price) and
    ``mode_qty``. ``avg_large`` and ``median_large`` are set instead of the exact ones in a group with a
    price of 10^12 or more. Statistics skip NULL prices; a group whose prices are all NULL gets NULLs.
    """
    p = F.col(price)
    n_price = F.when(p.isNotNull(), F.col("n_rows")).otherwise(F.lit(0))
    # every row of a histogram bucket has the same price, so its exact sum is price * rows
    exact = F.when(F.abs(p) < LARGE_PRICE, p).cast(PRICE_DECIMAL)
    bucket_sum = exact * F.col("n_rows").cast(COUNT_DECIMAL)
    by_price = Window.partitionBy(*keys).orderBy(p.asc_nulls_first())
    running = by_price.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranked = (
        hist.withColumn("_n", n_price)
        .withColumn("_cum", F.sum("_n").over(running))
        .withColumn("_total", F.sum("_n").over(whole))
    )
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1

    def holds(rank: Column) -> Column:
        return (F.col("_n") > 0) & (F.col("_cum") - F.col("_n") < rank) & (rank <= F.col("_cum"))

    best = F.min(F.when(p.isNotNull(), F.struct((-F.col("qty_sum")).alias("neg_qty"), p.alias("price"))))
    return ranked.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min(p).alias("min_price"),
        F.max(p).alias("max_price"),
        (F.sum(bucket_sum) / F.sum("_n")).alias("avg_exact"),
        ((F.max(F.when(holds(lo), exact)) + F.max(F.when(holds(hi), exact))) / 2).alias("median_exact"),
        F.when(F.max(F.abs(p)) >= LARGE_PRICE, F.sum(p * F.col("_n")) / F.sum("_n")).alias("avg_large"),
        F.when(F.max(F.abs(p)) >= LARGE_PRICE, (F.max(F.when(holds(lo), p)) + F.max(F.when(holds(hi), p))) / 2)
        .alias("median_large"),
        best["price"].alias("mode_price"),
        (-best["neg_qty"]).alias("mode_qty"),
    )


def approx_median(df: DataFrame, keys: Sequence[str], price: str = "unit_price", accuracy: int = 10000) -> DataFrame:
    """Approximate median per group: a stored price whose rank is within ``n / accuracy`` of the middle.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges partial
    summaries, so memory does not grow with the group.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx(price, 0.5, accuracy).alias("approx_median"),
    )
