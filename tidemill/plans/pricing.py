"""Price structure: min, max, mean, median and quantity-weighted mode of unit price.

Five feeds are brought to one schema (``conform_price_feeds``): web and shop order lines
from ``order_data`` (Online: ``ONLINE = 1``, channel = web shop; Offline: ``ONLINE = 0``,
channel ``'Offline'``; both need ``AMOUNT > 0``), modern-trade sell-out (``md_sell_out``),
mattress orders (``mtts_order``) and storefront bills (``stf_order``), the last three with
``price > 0``. Statistics are taken per feed, channel and SKU before the feeds are
combined, so a web shop literally called ``Offline`` never merges with the shop feed.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.sources.snapshots import write_groups
from tidemill.functions.dates import in_whole_days, report_window, stamp
from tidemill.functions.numeric import exact_sum, round_half_even
from tidemill.operators.stats import approx_median, price_histogram, stats_from_histogram
from tidemill.sources.schemas import SCHEMAS
from tidemill.sources.tables import read_table

ALL_FEEDS = ("Online", "Offline", "Sell-Out", "Mattress", "Storefront")
GROUP = ("feed", "channel", "mat_no")
STAT_COLUMNS = ("min_price", "max_price", "avg_price", "median_price", "mode_price")
CONFORMED_SCHEMA = "feed string, channel string, mat_no string, unit_price double, sale_date timestamp_ntz, qty double"



@dataclass(frozen=True)
class TradeFeed:
    """A feed with its own table: column names and the constant channel."""

    name: str
    table: str
    mat_no: str
    price: str
    date: str
    qty: str


TRADE_FEEDS = {
    "Sell-Out": TradeFeed("Sell-Out", "md_sell_out", "mat_no", "unit_price", "sale_date", "qty"),
    "Mattress": TradeFeed("Mattress", "mtts_order", "mat_no", "unit_price", "order_cdate", "qty"),
    "Storefront": TradeFeed("Storefront", "stf_order", "bill_mat_no", "bill_unit_price", "bill_date", "bill_qty"),
}


def load_feed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four feed tables and the two masters, read with declared schemas."""
    names = ("order_data", "md_sell_out", "mtts_order", "stf_order", "product_master", "divisions")
    return {name: read_table(spark, root, name) for name in names}


def _check_feeds(feeds: Sequence[str] | None) -> list[str]:
    chosen = list(ALL_FEEDS if feeds is None else feeds)
    unknown = [f for f in chosen if f not in ALL_FEEDS]
    if unknown or not chosen:
        raise ValueError(f"unknown or empty feed selection {chosen!r}; choose from {ALL_FEEDS}")
    return [f for f in ALL_FEEDS if f in chosen]


def _date_filter(col_name: str, table: str, start, end) -> F.Column | None:
    if start is None and end is None:
        return F.col(col_name).isNotNull()
    dtype = SCHEMAS[table][col_name].dataType
    return in_whole_days(F.col(col_name), dtype, start, end)


def conform_price_feeds(tables: dict[str, DataFrame], start=None, end=None,
                        feeds: Sequence[str] | None = None) -> DataFrame:
    """Valid sale rows of the chosen feeds in one schema.

    ``(feed, channel, mat_no, unit_price, sale_date, qty)``; a row is kept when the calendar
    date of its sale time lies in ``[start, end]`` (both ``None``: any non-NULL date) and its
    feed test holds. NULL dates, flags, amounts and prices fail. Values are as stored.
    Online and Offline come from one scan of ``order_data``.
    """
    chosen = _check_feeds(feeds)
    parts: list[DataFrame] = []
    flags = [flag for feed, flag in (("Online", 1), ("Offline", 0)) if feed in chosen]
    if flags:
        od = tables["order_data"]
        online = F.col("ONLINE") == 1
        parts.append(
            od.where(_date_filter("ORDER_CDATE", "order_data", start, end)
                     & F.col("ONLINE").isin(flags) & (F.col("AMOUNT") > 0))
            .select(
                F.when(online, F.lit("Online")).otherwise(F.lit("Offline")).alias("feed"),
                F.when(online, F.col("WEB_NAME")).otherwise(F.lit("Offline")).alias("channel"),
                F.col("MAT_NO").alias("mat_no"),
                F.col("PRICE").alias("unit_price"),
                F.col("ORDER_CDATE").alias("sale_date"),
                F.col("QUANTITY").alias("qty"),
            )
        )
    for name in chosen:
        spec = TRADE_FEEDS.get(name)
        if spec is None:
            continue
        parts.append(
            tables[spec.table]
            .where(_date_filter(spec.date, spec.table, start, end) & (F.col(spec.price) > 0))
            .select(
                F.lit(spec.name).alias("feed"),
                F.lit(spec.name).alias("channel"),
                F.col(spec.mat_no).alias("mat_no"),
                F.col(spec.price).cast("double").alias("unit_price"),
                F.col(spec.date).cast(T.TimestampNTZType()).alias("sale_date"),
                F.col(spec.qty).cast("double").alias("qty"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def units_sold(tables: dict[str, DataFrame]) -> DataFrame:
    """Every sale of the four feed tables, whatever its price, amount or flag: ``(mat_no, sale_date, qty)``."""
    parts = [tables["order_data"].select(F.col("MAT_NO").alias("mat_no"), F.col("ORDER_CDATE").alias("sale_date"), F.col("QUANTITY").alias("qty"))]
    parts += [
        tables[spec.table].select(
            F.col(spec.mat_no).alias("mat_no"), F.col(spec.date).cast(T.TimestampNTZType()).alias("sale_date"), F.col(spec.qty).cast("double").alias("qty")
        )
        for spec in TRADE_FEEDS.values()
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def _keyed(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("channel").isNotNull() & F.col("mat_no").isNotNull())


def price_stats_unweighted(conformed: DataFrame) -> DataFrame:
    """Unrounded row count, min, mean, median and max of price per feed, channel and SKU."""
    stats = stats_from_histogram(price_histogram(_keyed(conformed), GROUP), GROUP)
    return stats.select(
        *GROUP, "n_rows", "min_price",
        F.coalesce("avg_large", F.col("avg_exact").cast("double")).alias("avg_price"),
        F.coalesce("median_large", F.col("median_exact").cast("double")).alias("median_price"),
        "max_price",
    )


def weighted_mode_price(conformed: DataFrame) -> DataFrame:
    """Price with the greatest summed quantity per feed, channel and SKU (ties: lowest price).

    Quantities are summed per exact price (NULL as 0, negatives subtract). The second
    aggregation runs on the (group, price) histogram, already partitioned by group.
    """
    hist = price_histogram(_keyed(conformed).where(F.col("unit_price").isNotNull()), GROUP)
    best = F.min(F.struct((-F.col("qty_sum")).alias("neg_qty"), F.col("unit_price").alias("price")))
    return hist.groupBy(*GROUP).agg(best.alias("b")).select(
        *GROUP, F.col("b.price").alias("mode_price"), (-F.col("b.neg_qty")).alias("mode_qty")
    )


def price_structure(conformed: DataFrame, product_master: DataFrame, division_list: DataFrame,
                    divisions: Sequence[str] | None = None, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Rounded statistics per feed, channel and SKU with division and name from the master.

    Aggregation runs before the master join. SKUs absent from the master and rows of
    divisions not chosen drop; ``divisions=None`` means every name in ``division_list``.
    The master and division list are joined by key; Spark broadcasts them only while their
    measured size stays under ``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks at run
    time) and sort-merge joins them otherwise.
    """
    keys = (*extra_keys, *GROUP)
    return price_structure_from_histogram(
        price_histogram(_keyed(conformed), keys), product_master, division_list, divisions, extra_keys
    )


def price_structure_from_histogram(hist: DataFrame, product_master: DataFrame, division_list: DataFrame,
                                   divisions: Sequence[str] | None = None, extra_keys: Sequence[str] = ()) -> DataFrame:
    """The rounded, enriched report from a (group, price) histogram (see ``price_histogram``)."""
    keys = (*extra_keys, *GROUP)
    stats = stats_from_histogram(hist, keys)
    rounded = stats.select(
        *keys,
        round_half_even(F.col("min_price")).alias("min_price"),
        round_half_even(F.col("max_price")).alias("max_price"),
        F.coalesce("avg_large", F.bround("avg_exact", 2).cast("double")).alias("avg_price"),
        F.coalesce("median_large", F.bround("median_exact", 2).cast("double")).alias("median_price"),
        round_half_even(F.col("mode_price")).alias("mode_price"),
    )
    master = product_master.select(
        F.col("SKU_ID").alias("mat_no"), F.col("DIVISION_NAME").alias("division"), F.col("SHORTNAME").alias("mat_desc")
    )
    enriched = filter_divisions(rounded.join(master, "mat_no", "inner"), division_list, divisions)
    return enriched.select(*extra_keys, "feed", "channel", "division", "mat_no", "mat_desc", *STAT_COLUMNS)


def filter_divisions(df: DataFrame, division_list: DataFrame, divisions: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``division`` is chosen; ``None`` chooses every name in ``division_list``.

    A semi-join, so a name listed twice does not duplicate rows and a NULL division drops.
    """
    if divisions is None:
        chosen = division_list.select(F.col("DIVISION_NAME").alias("division"))
    else:
        chosen = division_list.sparkSession.createDataFrame([(d,) for d in divisions], "division string")
    return df.join(chosen, "division", "left_semi")


def whole_window(start, end) -> tuple | None:
    """The window if both dates are given, None if neither is; one date alone is an error."""
    if (start is None) != (end is None):
        raise ValueError("give both a start and an end date, or neither")
    return None if start is None else (start, end)


def price_structure_report(tables: dict[str, DataFrame], start=None, end=None, feeds: Sequence[str] | None = None,
                           divisions: Sequence[str] | None = None, as_of=None) -> DataFrame:
    """The price structure report for a window (default: one calendar month back to ``as_of``)."""
    start, end = whole_window(start, end) or report_window(as_of)
    conformed = conform_price_feeds(tables, start, end, feeds)
    return price_structure(conformed, tables["product_master"], tables["divisions"], divisions)


def report_name(feeds: Sequence[str] | None, start, end) -> str:
    """``<chosen feeds joined by _>_<start yyyyMMdd>_<end yyyyMMdd>``."""
    return f"{'_'.join(_check_feeds(feeds))}_{stamp(start)}_{stamp(end)}"


def write_price_report(report: DataFrame, out_dir: str, feeds: Sequence[str] | None, start, end) -> str:
    """Write the report as CSV with a header under its conventional name; returns the folder."""
    path = os.path.join(out_dir, report_name(feeds, start, end))
    report.write.mode("overwrite").option("header", True).csv(path)
    return path


def skus_missing_from_master(conformed: DataFrame, product_master: DataFrame) -> DataFrame:
    """SKUs sold in the window that the product master lacks (exact text match).

    Rows are counted per feed and SKU first (partial aggregation), so the anti-join with the
    master sees one row per SKU instead of every sale row.
    """
    per_sku = conformed.where(F.col("mat_no").isNotNull()).groupBy("feed", "mat_no").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.coalesce(F.col("qty"), F.lit(0.0))).alias("total_qty"),
    )
    skus = product_master.select(F.col("SKU_ID").alias("mat_no"))
    return per_sku.join(skus, "mat_no", "left_anti").select("feed", "mat_no", "n_rows", "total_qty")


def rejected_feed_rows(tables: dict[str, DataFrame], start=None, end=None) -> DataFrame:
    """Feed rows the report drops, each with the first rule it fails.

    Rows considered: a NULL sale time or one inside the window (every row when both ends
    are ``None``). Rules in order: ``no_date``;
    ``bad_flag`` and ``amount_not_positive`` for ``order_data`` or ``price_not_positive``
    for the others; then ``no_sku`` and, for Online, ``no_channel``.
    """
    whole = start is None and end is None

    def considered_rows(date: F.Column, dtype: T.DataType) -> F.Column:
        return F.lit(True) if whole else date.isNull() | in_whole_days(date, dtype, start, end)

    od = tables["order_data"]
    flag = F.col("ONLINE")
    considered = considered_rows(F.col("ORDER_CDATE"), T.TimestampNTZType())
    reason = (
        F.when(F.col("ORDER_CDATE").isNull(), "no_date")
        .when(flag.isNull() | ~flag.isin(0, 1), "bad_flag")
        .when(F.col("AMOUNT").isNull() | (F.col("AMOUNT") <= 0), "amount_not_positive")
        .when(F.col("MAT_NO").isNull(), "no_sku")
        .when((flag == 1) & F.col("WEB_NAME").isNull(), "no_channel")
    )
    parts = [
        od.where(considered).select(
            F.when(flag == 1, "Online").when(flag == 0, "Offline").alias("feed"),
            F.col("MAT_NO").alias("mat_no"), F.col("PRICE").alias("unit_price"),
            F.col("ORDER_CDATE").alias("sale_date"), F.col("QUANTITY").alias("qty"), reason.alias("reason"),
        )
    ]
    for spec in TRADE_FEEDS.values():
        dtype = SCHEMAS[spec.table][spec.date].dataType
        date = F.col(spec.date)
        price = F.col(spec.price)
        reason = (
            F.when(date.isNull(), "no_date")
            .when(price.isNull() | (price <= 0), "price_not_positive")
            .when(F.col(spec.mat_no).isNull(), "no_sku")
        )
        parts.append(
            tables[spec.table].where(considered_rows(date, dtype)).select(
                F.lit(spec.name).alias("feed"), F.col(spec.mat_no).alias("mat_no"), price.alias("unit_price"),
                date.cast(T.TimestampNTZType()).alias("sale_date"), F.col(spec.qty).alias("qty"), reason.alias("reason"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("reason").isNotNull())


def price_structure_monthly(tables: dict[str, DataFrame], months: DataFrame | None = None) -> DataFrame:
    """The report for every calendar month at once, or for the listed ``months``: the month is one more grouping key.

    One pass over each feed replaces a loop of per-month reports; a month with no valid
    row yields nothing.
    """
    conformed = conform_price_feeds(tables).withColumn("month", F.trunc(F.to_date("sale_date"), "month"))
    if months is not None:
        conformed = conformed.join(months.select("month"), "month", "left_semi")
    return price_structure(conformed, tables["product_master"], tables["divisions"], extra_keys=("month",))


def _web_and_shop_months(order_data: DataFrame) -> DataFrame:
    """Valid web and shop rows with their month and whether they were loaded after it had ended."""
    online = F.col("ONLINE") == 1
    month = F.trunc(F.to_date("ORDER_CDATE"), "month")
    return order_data.where(F.col("ONLINE").isin(0, 1) & (F.col("AMOUNT") > 0) & F.col("ORDER_CDATE").isNotNull()).select(
        month.alias("month"), F.when(online, "Online").otherwise("Offline").alias("feed"),
        F.when(online, F.col("WEB_NAME")).otherwise("Offline").alias("channel"), F.col("MAT_NO").alias("mat_no"),
        F.col("PRICE").alias("unit_price"), F.col("QUANTITY").alias("qty"),
        F.coalesce(F.trunc(F.to_date("UPDATED_AT"), "month") > month, F.lit(False)).alias("late"),
    )


def price_month_restatements(tables: dict[str, DataFrame]) -> DataFrame:
    """Monthly web and shop prices that changed because order rows were loaded after the month had ended.

    One row per month, feed, channel and SKU of a listed division with such a row: their number, and the unrounded
    price statistics without them (``old_``) and with them (``new_``). Both come from one histogram that holds each price
    once, with its rows and quantity before and after; only groups with late rows are taken further.
    """
    keys = ["month", *GROUP]
    late, qty = F.col("late"), F.col("qty")
    hist = _keyed(_web_and_shop_months(tables["order_data"])).groupBy(*keys, "unit_price").agg(
        F.count_if(late).alias("late_rows"), F.count("*").alias("new_rows"), F.count_if(~late).alias("old_rows"),
        exact_sum(qty).alias("new_qty"), exact_sum(F.when(~late, qty)).alias("old_qty"),
    )
    sold = filter_divisions(
        tables["product_master"].select(F.col("SKU_ID").alias("mat_no"), F.col("DIVISION_NAME").alias("division")), tables["divisions"]
    )
    changed = hist.withColumn("late_rows", F.sum("late_rows").over(Window.partitionBy(*keys))).where("late_rows > 0").join(
        sold, "mat_no", "left_semi"
    )
    versions = [F.struct(F.lit(v).alias("version"), F.col(f"{v}_rows").alias("n_rows"), F.col(f"{v}_qty").alias("qty_sum")) for v in ("old", "new")]
    both = changed.select(*keys, "late_rows", "unit_price", F.inline(F.array(*versions))).where("n_rows > 0")
    stats = stats_from_histogram(both, [*keys, "late_rows", "version"]).withColumns({
        "avg_price": F.coalesce("avg_large", F.col("avg_exact").cast("double")),
        "median_price": F.coalesce("median_large", F.col("median_exact").cast("double")),
    })
    return stats.groupBy(*keys, "late_rows").agg(*(
        F.max(F.when(F.col("version") == v, F.col(c))).alias(f"{v}_{c}") for c in STAT_COLUMNS for v in ("old", "new")
    ))


def price_mode_changes(monthly: DataFrame) -> DataFrame:
    """Month-over-month movement of the weighted mode price per feed, channel and SKU.

    For each month with a report row: the mode price, the mode price of the previous month
    that has a row for the same feed, channel and SKU, and the change (NULL for the first
    month). The window is partitioned by feed, channel and SKU and holds one row per month,
    so its size is bounded by the number of months.
    """
    w = Window.partitionBy(*GROUP).orderBy("month")
    prev = F.lag("mode_price").over(w)
    prev_month = F.lag("month").over(w)
    return monthly.select(
        "month", *GROUP, "mode_price",
        prev_month.alias("prev_month"),
        prev.alias("prev_mode_price"),
        round_half_even(F.col("mode_price") - prev).alias("mode_change"),
    )


def channel_price_gaps(conformed: DataFrame) -> DataFrame:
    """SKUs that channels sell at different mode prices in one month, with the cheapest and dearest channel.

    One row per month and SKU sold in at least two feed and channel pairs. Equal prices go to the first
    feed, then the first channel. ``gap_pct`` is the difference in percent of the low price.
    """
    rows = _keyed(conformed).where(F.col("unit_price").isNotNull()).withColumn("month", F.trunc(F.to_date("sale_date"), "month"))
    keys = ["month", *GROUP]
    best = F.min(F.struct((-F.col("qty_sum")).alias("neg_qty"), F.col("unit_price").alias("price")))
    modes = price_histogram(rows, keys).groupBy(*keys).agg(best["price"].alias("price"))
    gaps = modes.groupBy("month", "mat_no").agg(
        F.count("*").alias("n_channels"),
        F.min(F.struct("price", "feed", "channel")).alias("low"),
        F.min(F.struct((-F.col("price")).alias("neg_price"), "price", "feed", "channel")).alias("high"),
    ).where("n_channels > 1")
    return gaps.select(
        "month", "mat_no", "n_channels",
        *(F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("low", "high") for c in ("price", "feed", "channel")),
        F.when(F.col("low.price") > 0, 100 * (F.col("high.price") - F.col("low.price")) / F.col("low.price")).alias("gap_pct"),
    )


def write_monthly(report: DataFrame, path: str, loaded: DataFrame | None = None) -> None:
    """Write monthly rows partitioned by month; re-running a month replaces only it (see ``write_groups``)."""
    write_groups(report, path, "month", loaded)


def load_months(tables: dict[str, DataFrame], path: str, month=None) -> None:
    """Back-fill the monthly table: every month that has sales or is in the table already, or one month alone."""
    report = price_structure_monthly(tables)
    spark = report.sparkSession
    if month is not None:
        loaded = spark.range(1).select(F.trunc(F.lit(str(month)).cast("date"), "month").alias("month"))
        write_monthly(report.join(F.broadcast(loaded), "month", "left_semi"), path, loaded)
        return
    try:
        months = spark.read.parquet(path).select(F.col("month").cast("date")).distinct().collect()
    except AnalysisException:  # nothing has been written yet
        months = []
    write_monthly(report, path, spark.createDataFrame([tuple(m) for m in months], "month date"))


def restate_months(tables: dict[str, DataFrame], path: str, month=None) -> None:
    """Replace the months with late order rows in the monthly table, or one chosen month; the others stay as they are."""
    if month is not None:
        load_months(tables, path, month)
        return
    affected = _keyed(_web_and_shop_months(tables["order_data"])).where("late").select("month").distinct()
    write_monthly(price_structure_monthly(tables, affected), path, affected)


def approx_median_price(conformed: DataFrame) -> DataFrame:
    """Approximate median price per feed, channel and SKU, with exact row counts."""
    rows = _keyed(conformed).where(F.col("unit_price").isNotNull())
    return approx_median(rows, GROUP)


# Jobs over a lake folder: every dated sale row, all feeds, all listed divisions.

def conform_price_feeds_job(spark: SparkSession, root: str) -> DataFrame:
    return conform_price_feeds(load_feed_tables(spark, root))


def channel_price_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return channel_price_gaps(conform_price_feeds_job(spark, root))


def price_stats_unweighted_job(spark: SparkSession, root: str) -> DataFrame:
    return price_stats_unweighted(conform_price_feeds_job(spark, root))


def weighted_mode_price_job(spark: SparkSession, root: str) -> DataFrame:
    return weighted_mode_price(conform_price_feeds_job(spark, root))


def price_structure_report_job(spark: SparkSession, root: str) -> DataFrame:
    tables = load_feed_tables(spark, root)
    return price_structure(conform_price_feeds(tables), tables["product_master"], tables["divisions"])


def skus_missing_from_master_job(spark: SparkSession, root: str) -> DataFrame:
    tables = load_feed_tables(spark, root)
    return skus_missing_from_master(conform_price_feeds(tables), tables["product_master"])


def rejected_feed_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return rejected_feed_rows(load_feed_tables(spark, root))


def price_structure_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return price_structure_monthly(load_feed_tables(spark, root))


def price_mode_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return price_mode_changes(price_structure_monthly_job(spark, root))


def approx_median_price_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_median_price(conform_price_feeds_job(spark, root))


def price_month_restatements_job(spark: SparkSession, root: str) -> DataFrame:
    return price_month_restatements(load_feed_tables(spark, root))
