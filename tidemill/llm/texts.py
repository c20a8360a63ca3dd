"""Run a Python function over the texts of a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidemill.session import shared_root
from tidemill.sources.tables import table_path


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of a lake folder with the columns its files have."""
    return spark.read.parquet(table_path(root, name))


def column(name: str) -> Column:
    """A top-level column by its exact name, dots and blanks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def map_texts(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    make: Callable[[], Callable[[list], dict[str, pa.Array]]],
    fields: str,
    empty: Column | None = None,
) -> DataFrame:
    """One output row per input row: the identifier and what a function makes of the text.

    ``make`` is called once per task and returns the function from the texts of a batch (a null text
    is given as ``empty``, by default the empty string) to its output columns, which ``fields`` declares as DDL. Other columns of the
    input are not read, so their names cannot clash.
    """
    slim = docs.select(
        column(id_col).alias("id"), F.coalesce(column(text_col), F.lit("") if empty is None else empty).alias("text")
    )
    added = StructType.fromDDL(fields)
    schema = StructType([StructField(id_col, slim.schema["id"].dataType), *added.fields])
    names = [id_col, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            made = work(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(made[n] for n in added.names)], names=names
            )

    return slim.mapInArrow(run, schema)


def settled(df: DataFrame) -> DataFrame:
    """Compute a table once and keep it in the shared checkpoint folder, where any executor can read it."""
    shared_root(df.sparkSession)
    return df.checkpoint()
