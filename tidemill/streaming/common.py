"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def run_available(writer, checkpoint: str, name: str | None = None, interval: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint and return the query.

    Without ``interval`` the query takes everything available now, is waited for and
    returns finished. With an interval (``"1 minute"``) it keeps running, one micro-batch
    per interval, and the running query is returned. Either way a saved checkpoint makes it
    resume where it stopped: files already taken are not read again.
    """
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=interval) if interval else w.trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    if interval:
        return q
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def sub(path: str, name: str) -> str:
    return os.path.join(path, name)


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Batch ids with a complete ``batch=<id>`` folder under ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def write_batch(df: DataFrame, log_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows as ``<log_dir>/batch=<id>``; a replay overwrites the same folder."""
    df.write.mode("overwrite").parquet(os.path.join(log_dir, f"batch={batch_id}"))


def read_log(spark: SparkSession, log_dir: str, schema: str) -> DataFrame:
    """All committed batches of a log with a ``batch_id`` column."""
    done = committed_batches(spark, log_dir)
    if not done:
        return spark.createDataFrame([], f"{schema}, batch_id long")
    paths = [os.path.join(log_dir, f"batch={b}") for b in done]
    df = spark.read.schema(f"{schema}, batch long").option("basePath", log_dir).parquet(*paths)
    return df.withColumn("batch_id", F.col("batch").cast("long")).drop("batch")


def latest_by_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the highest batch id (a partial aggregation, no sort of the log)."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in values])
