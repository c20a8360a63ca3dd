"""Basket counts kept current while web order lines stream in.

An order's lines may arrive in several micro-batches, so an order's basket is only known
from all of its lines. Spark's state store keeps one exact sum of quantities per order and SKU, however many lines an order has.
Each micro-batch appends the sums it changed to a log under its batch id, which a replayed batch overwrites. Baskets are made from the
latest sums when the counts are read, so each order counts once, under its latest basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.numeric import exact_sum
from tidemill.functions.text import item_label
from tidemill.plans.baskets import usable_master
from tidemill.session import scratch_path
from tidemill.sources.tables import lake_stream, read_table
from tidemill.streaming.common import latest_by_key, read_log, run_available, sub, write_batch

ITEM_SCHEMA = "order_no string, sku string, description string, quantity double"


def described_line_stream(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Stream-static joins to the cleaned master: current SKU and its description per line."""
    m = usable_master(master)
    refs = m.select(F.col("MATERIAL").alias("_m"), F.col("MATERIAL_REF").alias("_ref"))
    desc = m.select(F.col("MATERIAL").alias("sku"), F.col("DESCRIPTION").alias("description"))
    canon = lines.join(refs, lines["MATERIAL"] == refs["_m"], "left").select(
        F.col("ORDER_NO").alias("order_no"),
        F.when(F.col("MATERIAL").isNotNull(), F.coalesce("_ref", "MATERIAL")).alias("sku"),
        F.col("QUANTITY").alias("quantity"),
    )
    return canon.join(desc, "sku", "inner").where(F.col("description").isNotNull() & F.col("sku").isNotNull())


def baskets_of(items: DataFrame) -> DataFrame:
    """Basket per order from its items (order_no, sku, description, quantity)."""
    labelled = items.withColumn("label", item_label(F.col("description"), F.col("sku"), F.col("quantity")))
    return labelled.groupBy("order_no").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("sku", "label"))), lambda s: s["label"]).alias("products")
    )


def start_basket_stream(line_stream: DataFrame, master: DataFrame, log_dir: str, checkpoint: str,
                        interval: str | None = None):
    """Process the available lines, appending the changed quantities per order and SKU to ``log_dir``."""
    items = described_line_stream(line_stream, master).groupBy("order_no", "sku", "description").agg(exact_sum("quantity").alias("quantity"))

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log_dir, batch_id)

    return run_available(items.writeStream.outputMode("update").foreachBatch(append), checkpoint, interval=interval)


def basket_frequency_stream(line_stream: DataFrame, master: DataFrame, work_dir: str) -> DataFrame:
    """Process the available lines and return orders per distinct basket."""
    spark = line_stream.sparkSession
    log_dir = sub(work_dir, "item_log")
    start_basket_stream(line_stream, master, log_dir, sub(work_dir, "checkpoint"))
    items = latest_by_key(read_log(spark, log_dir, ITEM_SCHEMA), ["order_no", "sku"])
    return baskets_of(items).groupBy("products").agg(F.count(F.lit(1)).alias("order_count"))


def basket_frequency_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_frequency_stream(
        lake_stream(spark, root, "order_lines"), read_table(spark, root, "material_master"),
        scratch_path(spark, "basket_frequency_stream"),
    )
