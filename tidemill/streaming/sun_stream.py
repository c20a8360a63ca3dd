"""Daily sunrise and sunset table kept current as newly fetched pages stream in.

Each micro-batch turns its pages into daily rows, keeps per (station, date) the row of its
latest page, and merges it into the target only where that page is later, by
(fetched_at, page_id), than the page the stored row came from. A page that arrives after
a later-fetched one therefore does not overwrite it, and replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.plans.sun import TARGET_KEYS, daily_rows, latest_per_key
from tidemill.session import scratch_path
from tidemill.sources.snapshots import SnapshotTable
from tidemill.sources.tables import lake_stream
from tidemill.streaming.common import run_available, sub

TARGET_SCHEMA = (
    "station_code string, date date, sunrise_time string, sunset_time string, "
    "src_fetched_at timestamp_ntz, src_page_id bigint"
)


def create_target(spark: SparkSession, path: str) -> SnapshotTable:
    """The daily table with the provenance columns the stream needs to order updates."""
    return SnapshotTable(spark, path, TARGET_KEYS).create(TARGET_SCHEMA, ["station_code"])


def start_sun_stream(page_stream: DataFrame, target: SnapshotTable, checkpoint: str,
                     interval: str | None = None) -> SnapshotTable:
    """Upsert every available page into the existing ``target``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(daily_rows(batch)).select(
            *TARGET_KEYS, "sunrise_time", "sunset_time",
            F.col("fetched_at").alias("src_fetched_at"), F.col("page_id").alias("src_page_id"),
        ).persist()
        stored = target.read(near=latest).select(*TARGET_KEYS, F.struct("src_fetched_at", "src_page_id").alias("_have"))
        newer = latest.join(stored, list(TARGET_KEYS), "left").where(
            F.col("_have").isNull() | (F.struct("src_fetched_at", "src_page_id") > F.col("_have"))
        ).drop("_have")
        target.upsert(newer)
        latest.unpersist()

    run_available(page_stream.writeStream.foreachBatch(merge), checkpoint, interval=interval)
    return target


def sun_times_stream(page_stream: DataFrame, target: SnapshotTable, checkpoint: str) -> DataFrame:
    """Process the available pages and return the daily table."""
    return start_sun_stream(page_stream, target, checkpoint).read().select(*TARGET_KEYS, "sunrise_time", "sunset_time")


def sun_times_stream_job(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "sun_times_stream")
    target = create_target(spark, sub(work, "daily"))
    return sun_times_stream(lake_stream(spark, root, "sun_pages"), target, sub(work, "checkpoint"))
