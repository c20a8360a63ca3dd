"""Place records extracted as stored map pages stream in.

Extraction is stateless per page, so the stream writes straight to a Parquet file sink;
the sink's commit log and the checkpoint make each page appear exactly once, also after a
restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.plans.places import PLACE_COLUMNS, extract_places
from tidemill.session import scratch_path
from tidemill.sources.tables import lake_stream
from tidemill.streaming.common import run_available, sub


def start_place_stream(page_stream: DataFrame, work_dir: str, interval: str | None = None):
    """Extract records of arriving pages into ``<work_dir>/records`` (a Parquet file sink)."""
    records = extract_places(page_stream).select(*PLACE_COLUMNS)
    sink = records.writeStream.format("parquet").option("path", sub(work_dir, "records")).outputMode("append")
    return run_available(sink, sub(work_dir, "checkpoint"), interval=interval)


def extract_places_stream(page_stream: DataFrame, work_dir: str) -> DataFrame:
    """Process the available pages; returns every record written so far."""
    start_place_stream(page_stream, work_dir)
    return page_stream.sparkSession.read.parquet(sub(work_dir, "records"))


def extract_places_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_places_stream(lake_stream(spark, root, "place_pages"), scratch_path(spark, "extract_places_stream"))
