"""Production ledger: pair cancellations with the postings they reverse.

A negative posting cancels an earlier wrong entry of the same production order and the
same magnitude. ``ID`` order is time order. Within each production order, negatives are
taken in ascending ID and each claims the lowest-ID unclaimed positive of equal magnitude;
a negative with none is an orphan. Zero and NULL quantities take no part and ``MATERIAL``
is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.numeric import exact_sum
from tidemill.operators.fifo import DEFAULT_CHUNK, fifo_label, fifo_match
from tidemill.operators.relational import fail_on_duplicate_keys
from tidemill.plans.pricing import load_feed_tables, units_sold
from tidemill.session import scratch_path
from tidemill.sources.tables import read_table

LEDGER_COLUMNS = ("ID", "PRODORDER", "MATERIAL", "QUANTITY")


class OrphanCancellations(ValueError):
    """Raised in strict mode when some cancellation has nothing to reverse; ``path`` holds a table of them."""

    def __init__(self, message: str, path: str):
        super().__init__(message)
        self.path = path


def load_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prod_ledger")


def cancelled_order_postings(ledger: DataFrame) -> DataFrame:
    """All postings of production orders having at least one negative posting."""
    cancelled = ledger.where(F.col("QUANTITY") < 0).select("PRODORDER").distinct()
    return ledger.join(cancelled, "PRODORDER", "left_semi").select(*LEDGER_COLUMNS)


def magnitude_key(quantity: F.Column) -> F.Column:
    """The matching key of a quantity: the text of its absolute value.

    Equal doubles have equal shortest text and different doubles different text, so the key
    matches exactly; as a string it hashes the same in every operator, where a double key
    would be normalised differently by joins and by explicit repartitioning and be shuffled twice.
    """
    return F.abs(quantity).cast("string")


def _signed(ledger: DataFrame, check_ids: bool = False) -> DataFrame:
    """Postings that take part, reduced to orders and magnitudes that have a cancellation."""
    rows = ledger.where(F.col("QUANTITY").isNotNull() & (F.col("QUANTITY") != 0)).select(
        "ID", "PRODORDER", magnitude_key(F.col("QUANTITY")).alias("magnitude"), "QUANTITY",
        F.when(F.col("QUANTITY") > 0, 1).otherwise(-1).alias("sign"),
    )
    keys = rows.where(F.col("sign") < 0).select("PRODORDER", "magnitude").distinct()
    rows = rows.join(keys, ["PRODORDER", "magnitude"], "left_semi")
    return fail_on_duplicate_keys(rows, ["ID"], "ledger IDs must be unique") if check_ids else rows


def match_cancellations(ledger: DataFrame, on_orphan: str = "keep", chunk_size: int = DEFAULT_CHUNK,
                        check_ids: bool = True) -> DataFrame:
    """One row per negative posting: ``prodorder``, ``minus_id`` and the claimed ``plus_id``.

    ``on_orphan="keep"`` gives NULL ``plus_id`` for orphans; ``"error"`` raises
    :class:`OrphanCancellations` with their number and a table of all of them. With ``check_ids`` the job fails
    when a posting that takes part shares its ID with another that takes part (a window over ID,
    one shuffle of the reduced postings).
    """
    rows = _signed(ledger, check_ids)
    pairs = fifo_match(rows, ["PRODORDER", "magnitude"], "ID", "sign", chunk_size).select(
        F.col("PRODORDER").alias("prodorder"), "minus_id", "plus_id"
    )
    if on_orphan == "error":
        path = scratch_path(ledger.sparkSession, "orphan-cancellations")
        pairs.where(F.col("plus_id").isNull()).select("prodorder", "minus_id").write.parquet(path)
        count = ledger.sparkSession.read.parquet(path).count()
        if count:
            raise OrphanCancellations(f"{count} cancellations with nothing to reverse, listed in {path}", path)
    elif on_orphan != "keep":
        raise ValueError("on_orphan must be 'keep' or 'error'")
    return pairs


def reversal_candidates(ledger: DataFrame) -> DataFrame:
    """Every (negative, earlier positive of the same order and magnitude) pair, claimed or not.

    An equi-join on (order, magnitude) with ``plus.ID < minus.ID`` as residual. Its output
    is quadratic in a key's postings by definition, which makes it a diagnostic; AQE splits
    a skewed join partition across tasks.
    """
    rows = _signed(ledger)
    minus = rows.where(F.col("sign") < 0).select("PRODORDER", "magnitude", F.col("ID").alias("minus_id"))
    plus = rows.where(F.col("sign") > 0).select(
        "PRODORDER", "magnitude", F.col("ID").alias("plus_id"), F.col("QUANTITY").alias("quantity")
    )
    joined = minus.join(plus, ["PRODORDER", "magnitude"]).where(F.col("plus_id") < F.col("minus_id"))
    return joined.select(F.col("PRODORDER").alias("prodorder"), "minus_id", "plus_id", "quantity")


def _labels(ledger: DataFrame, pairs: DataFrame | None) -> DataFrame:
    """Cancellations and the postings that one claims, by ID: ``sign`` and ``matched``; taken from ``pairs`` if given."""
    if pairs is None:
        return fifo_label(_signed(ledger, check_ids=True), ["PRODORDER", "magnitude"], "ID", "sign").select("ID", "sign", "matched")
    matched = F.col("plus_id").isNotNull()
    both = [
        F.struct(F.col(c).alias("ID"), F.lit(sign).cast("long").alias("sign"), matched.alias("matched")) for c, sign in (("minus_id", -1), ("plus_id", 1))
    ]
    return pairs.select(F.inline(F.array(*both))).where(F.col("ID").isNotNull())


def unclaimed_positives(ledger: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Positive postings of cancelled orders that no cancellation claims."""
    positives = cancelled_order_postings(ledger).where(F.col("QUANTITY") > 0)
    return positives.join(_labels(ledger, pairs).where("matched"), "ID", "left_anti").select(*LEDGER_COLUMNS)


def orphan_cancellations(ledger: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Negative postings with no earlier posting to reverse."""
    orphans = _labels(ledger, pairs).where("sign < 0 and not matched")
    return ledger.join(orphans, "ID", "left_semi").select(*LEDGER_COLUMNS)


def ledger_net_of_cancellations(ledger: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """The ledger without matched cancellations and the postings they reverse."""
    return ledger.join(_labels(ledger, pairs).where("matched"), "ID", "left_anti").select(*LEDGER_COLUMNS)


def cancellation_summary_per_order(ledger: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per cancelled order: postings, cancellations, matched, orphans and net quantity."""
    postings = cancelled_order_postings(ledger).join(_labels(ledger, pairs).where("matched"), "ID", "left")
    q, matched = F.col("QUANTITY"), F.count_if(F.col("sign") < 0)
    return postings.groupBy(F.col("PRODORDER").alias("prodorder")).agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count(F.when(q < 0, 1)).alias("n_cancellations"),
        matched.alias("n_matched"),
        (F.count(F.when(q < 0, 1)) - matched).alias("n_orphans"),
        F.coalesce(F.sum(F.when(F.col("sign").isNull(), F.coalesce(q, F.lit(0.0)))), F.lit(0.0)).alias("net_quantity"),
    )


def net_production_per_material(ledger: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per material: postings that stand once matched pairs are removed, and their net quantity.

    Planners read production per material from this instead of summing raw postings, where
    a wrong entry and its cancellation would both show. NULL quantities count 0; postings
    without a material are left out.
    """
    net = ledger_net_of_cancellations(ledger, pairs).where(F.col("MATERIAL").isNotNull())
    return net.groupBy(F.col("MATERIAL").alias("material")).agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.countDistinct("PRODORDER").alias("n_orders"),
        F.sum(F.coalesce(F.col("QUANTITY"), F.lit(0.0))).alias("net_quantity"),
    )


def production_sales_balance(ledger: DataFrame, sales: DataFrame) -> DataFrame:
    """Units produced against units sold per SKU, to find stock that piles up and SKUs sold without production.

    ``sales`` holds (mat_no, qty) of every sale, gifts and returns included. Both sides are reduced to sums before they meet, and a side
    without rows counts 0. Rows without a SKU are left out.
    """
    made = ledger.select(F.col("MATERIAL").alias("mat_no"), F.col("QUANTITY").alias("produced"), F.lit(None).cast("double").alias("sold"))
    units = made.unionByName(sales.select("mat_no", F.lit(None).cast("double").alias("produced"), F.col("qty").alias("sold")))
    sums = units.where(F.col("mat_no").isNotNull()).groupBy("mat_no").agg(
        exact_sum("produced").alias("produced_qty"), exact_sum("sold").alias("sold_qty"),
        exact_sum(F.coalesce("produced", -F.col("sold"))).alias("balance_qty"),
    )
    return sums.select("mat_no", "produced_qty", "sold_qty", "balance_qty")


def orders_per_material(ledger: DataFrame) -> DataFrame:
    """Distinct production orders per material (exact)."""
    return ledger.where(F.col("MATERIAL").isNotNull()).groupBy(F.col("MATERIAL").alias("material")).agg(
        F.count_distinct("PRODORDER").alias("n_orders")
    )


def approx_orders_per_material(ledger: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimate of distinct production orders per material from a theta sketch of bounded memory.

    A sketch keeps 2^``log_entries`` hashes and is exact up to that many orders.
    """
    return ledger.where(F.col("MATERIAL").isNotNull()).groupBy(F.col("MATERIAL").alias("material")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("PRODORDER", log_entries)).cast("double").alias("est_orders")
    )


def materials_per_order(ledger: DataFrame) -> DataFrame:
    """Distinct non-NULL materials and postings per production order."""
    return ledger.groupBy(F.col("PRODORDER").alias("prodorder")).agg(
        F.count_distinct("MATERIAL").alias("n_materials"), F.count(F.lit(1)).alias("n_postings")
    )


# Jobs over a lake folder.

def match_cancellations_job(spark: SparkSession, root: str) -> DataFrame:
    return match_cancellations(load_ledger(spark, root))


def orders_per_material_job(spark: SparkSession, root: str) -> DataFrame:
    return orders_per_material(load_ledger(spark, root))


def materials_per_order_job(spark: SparkSession, root: str) -> DataFrame:
    return materials_per_order(load_ledger(spark, root))


def cancelled_order_postings_job(spark: SparkSession, root: str) -> DataFrame:
    return cancelled_order_postings(load_ledger(spark, root))


def reversal_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return reversal_candidates(load_ledger(spark, root))


def unclaimed_positives_job(spark: SparkSession, root: str) -> DataFrame:
    return unclaimed_positives(load_ledger(spark, root))


def orphan_cancellations_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_cancellations(load_ledger(spark, root))


def ledger_net_of_cancellations_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger_net_of_cancellations(load_ledger(spark, root))


def net_production_per_material_job(spark: SparkSession, root: str) -> DataFrame:
    return net_production_per_material(load_ledger(spark, root))


def approx_orders_per_material_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_orders_per_material(load_ledger(spark, root))


def cancellation_summary_per_order_job(spark: SparkSession, root: str) -> DataFrame:
    return cancellation_summary_per_order(load_ledger(spark, root))


def production_sales_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return production_sales_balance(load_ledger(spark, root), units_sold(load_feed_tables(spark, root)))
