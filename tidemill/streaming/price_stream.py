"""Web and shop price structure kept current while order rows stream in.

Rows arrive in load order (``UPDATED_AT``), often long after their order date; every row
counts, whatever its date, so there is no watermark. Spark's state store keeps one running
histogram row per (feed, channel, SKU, price). Each micro-batch appends the histogram rows
it changed to a log under its batch id (a replay overwrites the same folder), so a batch
writes only what changed; the report reads the latest row per histogram key, whose count
is bounded by distinct prices, not by rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.numeric import exact_sum
from tidemill.plans.pricing import GROUP, price_structure_from_histogram
from tidemill.session import scratch_path
from tidemill.sources.tables import lake_stream, read_table
from tidemill.streaming.common import latest_by_key, read_log, run_available, sub, write_batch

HIST_KEYS = [*GROUP, "unit_price"]
HIST_SCHEMA = "feed string, channel string, mat_no string, unit_price double, n_rows bigint, qty_sum double"


def web_and_shop_rows(order_data: DataFrame) -> DataFrame:
    """Online and Offline feed rows of ``order_data``, any order date."""
    online = F.col("ONLINE") == 1
    return order_data.where(F.col("ONLINE").isin(0, 1) & (F.col("AMOUNT") > 0)).select(
        F.when(online, F.lit("Online")).otherwise(F.lit("Offline")).alias("feed"),
        F.when(online, F.col("WEB_NAME")).otherwise(F.lit("Offline")).alias("channel"),
        F.col("MAT_NO").alias("mat_no"), F.col("PRICE").alias("unit_price"), F.col("QUANTITY").alias("qty"),
    ).where(F.col("channel").isNotNull() & F.col("mat_no").isNotNull())


def start_price_stream(order_stream: DataFrame, log_dir: str, checkpoint: str, interval: str | None = None):
    """Run the stream over what is available, appending changed histogram rows to ``log_dir``."""
    running = web_and_shop_rows(order_stream).groupBy(*HIST_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        exact_sum("qty").alias("qty_sum"),
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*HIST_KEYS, "n_rows", "qty_sum"), log_dir, batch_id)

    return run_available(running.writeStream.outputMode("update").foreachBatch(append), checkpoint, interval=interval)


def current_histogram(spark: SparkSession, log_dir: str) -> DataFrame:
    return latest_by_key(read_log(spark, log_dir, HIST_SCHEMA), HIST_KEYS)


def price_structure_stream(spark: SparkSession, order_stream: DataFrame, product_master: DataFrame,
                           divisions: DataFrame, work_dir: str) -> DataFrame:
    """Process the available order rows and return the current report."""
    log_dir = sub(work_dir, "histogram_log")
    start_price_stream(order_stream, log_dir, sub(work_dir, "checkpoint"))
    return price_structure_from_histogram(current_histogram(spark, log_dir), product_master, divisions)


def price_structure_stream_job(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "price_structure_stream")
    return price_structure_stream(
        spark, lake_stream(spark, root, "order_data"),
        read_table(spark, root, "product_master"), read_table(spark, root, "divisions"), work,
    )
