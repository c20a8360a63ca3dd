"""Parquet table readers with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemill.sources.schemas import SCHEMAS

BATCH_BYTES = 1 << 30


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a lake folder: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one lake table with its declared schema; filters and projections reach the scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = 1,
                      file_glob: str | None = None, bytes_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files arriving in ``folder`` as a stream with table ``name``'s schema.

    ``file_glob`` limits the files taken (``"<name>.parquet"`` reads one lake table out of a
    lake folder). Each trigger takes at most ``files_per_trigger`` new files or, where that is None, new files of about
    ``bytes_per_trigger`` bytes together; without either it takes all new files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def lake_stream(spark: SparkSession, root: str, name: str, bytes_per_trigger: int | None = BATCH_BYTES) -> DataFrame:
    """Lake table ``name`` under ``root`` as a file stream, whether it is one file or a folder of part files.

    A micro-batch costs every shuffle task and state store a round, so its size goes by bytes and not by the number of files. Part files
    of one load come in no particular order; where the order of rows matters, ``bytes_per_trigger=None`` takes them all at once.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return read_stream_table(spark, table_path(root, name), name, None, bytes_per_trigger=bytes_per_trigger)
    return read_stream_table(spark, root, name, None, f"{name}.parquet", bytes_per_trigger)
