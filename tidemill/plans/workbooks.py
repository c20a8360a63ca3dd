"""Stored spreadsheet workbooks, loaded as the tables that the basket and report jobs take.

Users hand in orders, the material master and branch reports as .xlsx files. The files are kept as
rows of one table (``book_id``, ``kind``, ``file_name``, ``content``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.sources.schemas import MASTER_SHEET, ORDER_SHEET
from tidemill.sources.snapshots import write_groups
from tidemill.sources.tables import read_table
from tidemill.sources.workbooks import header_rows, readable, scan_workbooks, sheet_table, unreadable

REQUIRED_COLUMNS = {
    "orders": ("ORDER_NO", "ORDER_CDATE", "MATERIAL", "QUANTITY"),
    "master": ("MATERIAL", "MATERIAL REF", "DESCRIPTION"),
}


def load_books(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "workbooks")


def order_workbook_lines(books: DataFrame) -> DataFrame:
    """Order lines of the first sheet of every order workbook that has all order columns."""
    cells = scan_workbooks(books.where(F.col("kind") == "orders"), first_only=True)
    return sheet_table(readable(cells), ORDER_SHEET, REQUIRED_COLUMNS["orders"])


def master_workbook_rows(books: DataFrame) -> DataFrame:
    """Materials of the first sheet of every master workbook that has all master columns."""
    cells = scan_workbooks(books.where(F.col("kind") == "master"), first_only=True)
    return sheet_table(readable(cells), MASTER_SHEET, REQUIRED_COLUMNS["master"])


def workbook_errors(books: DataFrame) -> DataFrame:
    """Workbooks that cannot be loaded: (book_id, kind, file_name, reason, missing_columns).

    The reason is ``unreadable`` for a file that is no whole workbook, and ``missing_column`` for an order or master file whose first
    sheet lacks a column, with the names of all it lacks.
    """
    named = books.withColumn("id", F.col("book_id").cast("string"))
    has_header = F.col("kind").isin(*REQUIRED_COLUMNS)
    headed = scan_workbooks(named.where(has_header), "id", first_only=True)
    broken = unreadable(headed.unionByName(scan_workbooks(named.where(~has_header), "id"))).select("doc_id", F.lit(True).alias("broken"))
    needed = F.create_map(*(F.lit(x) for kind, names in REQUIRED_COLUMNS.items() for x in (kind, sorted(names))))
    checked = (
        named.select("id", "book_id", "kind", "file_name")
        .join(broken.withColumnRenamed("doc_id", "id"), "id", "left")
        .join(header_rows(readable(headed)).withColumnRenamed("doc_id", "id"), "id", "left")
    )
    missing = F.when(F.col("broken").isNull() & has_header, F.array_except(needed[F.col("kind")], F.coalesce("names", F.array().cast("array<string>"))))
    return checked.withColumn("missing_columns", missing).where("broken or size(missing_columns) > 0").select(
        "book_id", "kind", "file_name", F.when(F.col("broken"), "unreadable").otherwise("missing_column").alias("reason"), "missing_columns"
    )


def load_order_table(books: DataFrame, path: str) -> None:
    """Write the order lines of a load, partitioned by file name, and go on where a file cannot be loaded.

    A file that was loaded before is replaced, also when it no longer gives any rows; read the table with ``snapshots.read_groups``.
    """
    files = books.where(F.col("kind") == "orders").select(F.col("file_name").alias("source_doc"))
    write_groups(order_workbook_lines(books), path, "source_doc", files)


def load_report_workbooks(books: DataFrame) -> DataFrame:
    """Cells of every sheet of every report workbook, as the report jobs take them.

    A file that cannot be read gives one row of type ``unreadable`` with the reason and no sheet.
    """
    return scan_workbooks(books.where(F.col("kind") == "report"))


# Jobs over a lake folder.

def load_order_workbooks_job(spark: SparkSession, root: str) -> DataFrame:
    return order_workbook_lines(load_books(spark, root)).select(*REQUIRED_COLUMNS["orders"])


def load_master_workbooks_job(spark: SparkSession, root: str) -> DataFrame:
    return master_workbook_rows(load_books(spark, root))


def workbook_errors_job(spark: SparkSession, root: str) -> DataFrame:
    return workbook_errors(load_books(spark, root))


def load_report_workbooks_job(spark: SparkSession, root: str) -> DataFrame:
    return load_report_workbooks(load_books(spark, root))
