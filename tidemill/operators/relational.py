"""Relational building blocks: master cleaning, ranked limits, duplicate-key checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unique_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key has exactly one distinct version; identical repeated rows count once.

    A key listed with differing rows is dropped, since no single row can be trusted.
    """
    others = [c for c in df.columns if c != key]
    versions = df.distinct().groupBy(key).agg(
        F.count(F.lit(1)).alias("_versions"), *[F.any_value(c).alias(c) for c in others]
    )
    return versions.where(F.col("_versions") == 1).select(key, *others)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of ``k``
    rows per partition (``TakeOrderedAndProject``), never a global sort. The rank is numbered
    over those ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def fail_on_duplicate_keys(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Pass ``df`` through, raising at run time if any key occurs twice.

    The check is a window over the key, so a following join or write on the same key
    reuses its partitioning; no extra action is run.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    msg = F.concat(F.lit(f"{what}: key repeated: "), F.to_json(F.struct(*keys)))
    return df.withColumn("_n", n).where(
        F.when(F.col("_n") > 1, F.raise_error(msg)).otherwise(F.lit(True))
    ).drop("_n")
