"""Operational database tables read over JDBC into the lake.

Reads are projected and filtered in the database: the column list and the predicate go
into the query Spark sends, and a numeric or date partition column splits the read into
parallel range queries. Writes to the lake are Parquet.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemill.functions.dates import as_date

# Price feed tables with the column that dates a row, for windowed extraction.
FEED_DATE_COLUMNS = {
    "order_data": "ORDER_CDATE",
    "md_sell_out": "sale_date",
    "mtts_order": "order_cdate",
    "stf_order": "bill_date",
}
MASTER_TABLES = ("product_master", "divisions")


def scan_sql(spark: SparkSession, url: str, table: str, columns: Sequence[str] | None = None,
             predicate: str | None = None, properties: dict | None = None,
             partition_column: str | None = None, lower: str | int | None = None, upper: str | int | None = None,
             num_partitions: int = 1) -> DataFrame:
    """A projected, filtered database table; with a partition column, ``num_partitions`` parallel reads."""
    cols = ", ".join(columns) if columns else "*"
    where = f" WHERE {predicate}" if predicate else ""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"(SELECT {cols} FROM {table}{where}) q")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and num_partitions > 1:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", num_partitions))
    return reader.load()


def day_window_predicate(column: str, start, end) -> str:
    """SQL text for an inclusive window of whole days on a bare column (index-friendly)."""
    lo = as_date(start)
    hi = as_date(end) + dt.timedelta(days=1)
    return f"{column} >= '{lo.isoformat()}' AND {column} < '{hi.isoformat()}'"


def extract_feeds_jdbc(spark: SparkSession, url: str, out_root: str, start, end,
                       properties: dict | None = None, num_partitions: int = 8) -> dict[str, str]:
    """Copy the four feeds for a window, and the masters whole, into ``<out_root>/<table>.parquet``.

    Each feed read is split by its date column into ``num_partitions`` range queries.
    Returns the written paths.
    """
    written = {}
    for table, date_col in FEED_DATE_COLUMNS.items():
        df = scan_sql(spark, url, table, predicate=day_window_predicate(date_col, start, end), properties=properties,
                      partition_column=date_col, lower=as_date(start).isoformat(),
                      upper=(as_date(end) + dt.timedelta(days=1)).isoformat(), num_partitions=num_partitions)
        path = os.path.join(out_root, f"{table}.parquet")
        df.write.mode("overwrite").parquet(path)
        written[table] = path
    for table in MASTER_TABLES:
        path = os.path.join(out_root, f"{table}.parquet")
        scan_sql(spark, url, table, properties=properties).write.mode("overwrite").parquet(path)
        written[table] = path
    return written
