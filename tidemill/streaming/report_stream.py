"""Sales report sheets normalised as their cells stream in.

A sheet's cells may arrive in several micro-batches and in any order, and a sheet can only
be normalised from all of its cells. Two tables, both split by sheet, hold the cells so far and the tidy rows. Each micro-batch
upserts its cells, reads back the parts with its own sheets, normalises these sheets again and replaces their tidy rows. So a
batch neither reads nor writes what its sheets do not touch, each part stays one folder of files however many batches have run,
and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.plans.reports import SHEET, normalize_sales_report
from tidemill.session import scratch_path
from tidemill.sources.snapshots import SnapshotTable
from tidemill.sources.tables import lake_stream
from tidemill.streaming.common import run_available, sub

CELL_SCHEMA = "doc_id string, sheet string, row_idx int, col_idx int, value string, cell_type string"
CELL_KEYS = [*SHEET, "row_idx", "col_idx"]
TIDY_SCHEMA = (
    "doc_id string, sheet string, shop_barcode string, branch_id string, qty double, amount double, sale_date date"
)
TIDY_KEYS = [*SHEET, "shop_barcode", "branch_id"]


def report_tables(spark: SparkSession, work_dir: str) -> tuple[SnapshotTable, SnapshotTable]:
    """The tables of cells and tidy rows in ``work_dir``, created where they are missing."""
    tables = SnapshotTable(spark, sub(work_dir, "cells"), CELL_KEYS), SnapshotTable(spark, sub(work_dir, "tidy"), TIDY_KEYS)
    for table, schema in zip(tables, (CELL_SCHEMA, TIDY_SCHEMA)):
        if not table.exists():
            table.create(schema, SHEET)
    return tables


def start_report_stream(cell_stream: DataFrame, work_dir: str, interval: str | None = None):
    cells, tidy = report_tables(cell_stream.sparkSession, work_dir)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(CELL_KEYS).persist()
        touched = batch.select(*SHEET).distinct()
        cells.upsert(batch)
        sheets = cells.read(near=touched).join(touched, list(SHEET), "left_semi")
        tidy.replace_groups(normalize_sales_report(sheets), touched, SHEET)
        batch.unpersist()

    return run_available(cell_stream.writeStream.foreachBatch(step), sub(work_dir, "checkpoint"), interval=interval)


def current_rows(spark: SparkSession, work_dir: str) -> DataFrame:
    """The tidy rows of every sheet, from all of its cells so far."""
    return report_tables(spark, work_dir)[1].read()


def sales_report_stream(cell_stream: DataFrame, work_dir: str) -> DataFrame:
    start_report_stream(cell_stream, work_dir)
    return current_rows(cell_stream.sparkSession, work_dir)


def sales_report_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_report_stream(lake_stream(spark, root, "report_cells"), scratch_path(spark, "sales_report_stream"))
