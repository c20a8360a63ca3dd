"""First-in-first-out matching of removals to earlier additions, without a row loop.

Within one key (say, production order and magnitude) rows arrive in id order; each
addition joins a queue and each removal takes the oldest queued addition, or is an orphan
when the queue is empty. With ``balance`` the running sum of +1/-1 and ``run_min`` its
running minimum, the number of orphans so far is ``max(0, -run_min)``, a removal is an
orphan exactly when that number rises on its row, and a matched removal with running
removal count ``n_minus`` takes the addition whose running addition count is
``n_minus - orphans``. The pairs then come from an equi-join on (key, rank).

Running sums over one key would put a hot key in one task, so the scan is done in two
levels: rows are cut into chunks of at most ``chunk_size`` consecutive ids per key, each
chunk is scanned in its own task, and a small per-chunk summary (sum, minimum prefix,
counts) is scanned per key to give every chunk its starting offsets. No task ever holds
more than ``chunk_size`` rows of one key, and the final join on rank spreads a hot key
over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def _scan(rows: DataFrame, keys: list[str], id_col: str, sign_col: str, chunk_size: int) -> DataFrame:
    """Every row with its rank among the additions or matched removals of its key, and how many removals are matched in all.

    ``_rank`` is NULL for an orphan.
    """
    sign = F.col(sign_col)
    base = rows.select(*keys, F.col(id_col).alias("_id"), sign.cast("long").alias("_s")).withColumn(
        "_chunk", F.floor(F.col("_id") / F.lit(chunk_size))
    )
    part = [*keys, "_chunk"]
    w = Window.partitionBy(*part).orderBy("_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_plus = F.when(F.col("_s") > 0, 1).otherwise(0)
    is_minus = F.when(F.col("_s") < 0, 1).otherwise(0)
    local = (
        base.repartition(*part)
        .withColumn("_dup", F.lag("_id").over(w) == F.col("_id"))
        .withColumn("_bal", F.sum("_s").over(upto))
        .withColumn("_plus", F.sum(is_plus).over(upto))
        .withColumn("_minus", F.sum(is_minus).over(upto))
    )
    local = (
        local.withColumn("_min", F.min("_bal").over(upto))
        .withColumn("_min_before", F.min("_bal").over(before))
        .where(F.when(F.col("_dup"), F.raise_error(F.lit("ids must be unique within a key"))).otherwise(True))
    )
    summary = local.groupBy(*part).agg(
        F.sum("_s").alias("_tot"), F.min("_bal").alias("_cmin"),
        F.sum(is_plus).alias("_cplus"), F.sum(is_minus).alias("_cminus"),
    )
    wc = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = (
        summary.withColumn("_off_bal", F.coalesce(F.sum("_tot").over(wc), F.lit(0)))
        .withColumn("_off_plus", F.coalesce(F.sum("_cplus").over(wc), F.lit(0)))
        .withColumn("_off_minus", F.coalesce(F.sum("_cminus").over(wc), F.lit(0)))
        .withColumn("_abs_min", F.col("_off_bal") + F.col("_cmin"))
        .withColumn("_prev_min", F.min("_abs_min").over(wc))
        .withColumn("_matched", F.sum("_cminus").over(whole) - F.greatest(F.lit(0), -F.min("_abs_min").over(whole)))
        .select(*part, "_off_bal", "_off_plus", "_off_minus", "_prev_min", "_matched")
    )
    scanned = local.join(offsets, part, "inner")
    run_min = F.least(F.col("_prev_min"), F.col("_off_bal") + F.col("_min"))
    run_min_before = F.least(F.col("_prev_min"), F.col("_off_bal") + F.col("_min_before"))
    orphans = F.greatest(F.lit(0), -run_min)
    orphans_before = F.coalesce(F.greatest(F.lit(0), -run_min_before), F.lit(0))
    removal_rank = F.when(orphans == orphans_before, F.col("_off_minus") + F.col("_minus") - orphans)
    return scanned.select(
        *keys, "_id", "_s", "_matched",
        F.when(F.col("_s") > 0, F.col("_off_plus") + F.col("_plus")).otherwise(removal_rank).alias("_rank"),
    )


def fifo_match(rows: DataFrame, keys: Sequence[str], id_col: str, sign_col: str,
               chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Pair every removal (sign -1) with the oldest unclaimed earlier addition (sign +1) of its key.

    ``rows`` holds ``keys``, a unique ``id_col`` giving time order, and ``sign_col`` in {+1, -1}.
    Returns one row per removal: ``keys``, ``minus_id`` and ``plus_id`` (NULL for an orphan).
    """
    keys = list(keys)
    scanned = _scan(rows, keys, id_col, sign_col, chunk_size)
    minus = scanned.where(F.col("_s") < 0).select(*keys, F.col("_id").alias("minus_id"), "_rank")
    plus = scanned.where(F.col("_s") > 0).select(*keys, "_rank", F.col("_id").alias("plus_id"))
    return minus.join(plus, [*keys, "_rank"], "left").select(*keys, "minus_id", "plus_id")


def fifo_label(rows: DataFrame, keys: Sequence[str], id_col: str, sign_col: str,
               chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Whether each row is part of a pair, without naming the other one: ``keys``, ``id_col``, ``sign_col`` and ``matched``.

    The matched removals of a key take its first additions, so comparing ranks is enough and no pairs have to be joined.
    """
    keys = list(keys)
    scanned = _scan(rows, keys, id_col, sign_col, chunk_size)
    matched = F.coalesce(F.col("_rank") <= F.col("_matched"), F.lit(False))
    return scanned.select(*keys, F.col("_id").alias(id_col), F.col("_s").alias(sign_col), matched.alias("matched"))
