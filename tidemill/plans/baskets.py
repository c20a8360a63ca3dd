"""Basket combinations: how often each exact order basket occurs.

Order lines carry material codes, some retired; the material master maps a retired code to
its current code (``MATERIAL_REF``, one hop) and gives descriptions. Per order and current
SKU the quantities are summed into an item label ``<description> (<sku>)_ [<qty>]``; an
order's basket is its labels in binary SKU order. Quantity is part of a basket's identity
and single-item baskets count: this is exact basket counting, not frequent-itemset mining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.numeric import exact_sum
from tidemill.functions.text import item_label
from tidemill.operators.relational import top_k, unique_by_key
from tidemill.session import scratch_path, shared_root
from tidemill.sources.tables import read_table

DEFAULT_K = 1000


def load_basket_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Order lines and the material master, read with declared schemas."""
    return read_table(spark, root, "order_lines"), read_table(spark, root, "material_master")


def usable_master(master: DataFrame) -> DataFrame:
    """One row per material; identical repeats collapse and conflicting materials drop."""
    return unique_by_key(master.select("MATERIAL", "MATERIAL_REF", "DESCRIPTION"), "MATERIAL")


def canonical_sku_lines(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Every order line with ``sku``: its material's reference code when set, else the material.

    Only one hop is taken. The master is small and fixed, so Spark broadcasts it when its
    size is under the broadcast threshold; otherwise this is a sort-merge join on the code.
    """
    refs = usable_master(master).select(F.col("MATERIAL").alias("_m"), F.col("MATERIAL_REF").alias("_ref"))
    joined = lines.join(refs, lines["MATERIAL"] == refs["_m"], "left")
    return joined.select(
        F.col("ORDER_NO").alias("order_no"),
        F.col("MATERIAL").alias("material"),
        F.when(F.col("MATERIAL").isNotNull(), F.coalesce(F.col("_ref"), F.col("MATERIAL"))).alias("sku"),
        F.col("QUANTITY").alias("quantity"),
    )


def _described_lines(lines: DataFrame, master: DataFrame) -> DataFrame:
    canon = canonical_sku_lines(lines, master)
    desc = usable_master(master).select(F.col("MATERIAL").alias("sku"), F.col("DESCRIPTION").alias("description"))
    return canon.join(desc, "sku", "left")


def basket_dropped_lines(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Order lines left out of baskets with the first reason that holds."""
    known = usable_master(master).select(F.col("MATERIAL").alias("sku"), F.lit(True).alias("_known"))
    rows = _described_lines(lines, master).join(known, "sku", "left")
    reason = (
        F.when(F.col("material").isNull(), "no_material")
        .when(F.col("_known").isNull(), "not_in_master")
        .when(F.col("description").isNull(), "no_description")
    )
    return rows.select("order_no", "material", "sku", "quantity", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def order_sku_quantities(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Summed quantity and item label per order and current SKU.

    The sum is a partial aggregation shuffled on (order, SKU), so even an order holding a
    large share of all lines is spread over tasks and pre-summed before the shuffle; the
    per-order basket that follows only moves the order's distinct SKUs.
    """
    kept = _described_lines(lines, master).where(F.col("sku").isNotNull() & F.col("description").isNotNull())
    summed = kept.groupBy("order_no", "sku").agg(
        F.any_value("description").alias("description"),
        exact_sum("quantity").alias("quantity"),
    )
    return summed.withColumn("label", item_label(F.col("description"), F.col("sku"), F.col("quantity")))


def order_baskets(lines: DataFrame, master: DataFrame) -> DataFrame:
    """One basket per order: item labels sorted by SKU as binary strings."""
    items = order_sku_quantities(lines, master)
    return items.groupBy("order_no").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("sku", "label"))), lambda s: s["label"]).alias("products")
    ).withColumn("n_items", F.size("products").cast("int"))


def basket_frequency(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Orders per distinct basket; a popular basket is pre-counted in every task (partial aggregation)."""
    return order_baskets(lines, master).groupBy("products").agg(F.count(F.lit(1)).alias("order_count"))


def products_bought_together(lines: DataFrame, master: DataFrame) -> DataFrame:
    """SKU pairs held by a common order, and how much more often than by chance (``lift``).

    Orders with the same set of SKUs are counted first, so a popular bundle makes its pairs once. Quantities
    and repeated lines do not matter, and every pair is reported, however rare.
    """
    held = _described_lines(lines, master).where(F.col("sku").isNotNull() & F.col("description").isNotNull())
    orders = held.select("order_no", "sku").distinct().groupBy("order_no").agg(F.sort_array(F.collect_list("sku")).alias("skus"))
    sets = orders.groupBy("skus").agg(F.count(F.lit(1)).alias("n"))
    placed = sets.select("skus", "n", F.posexplode("skus").alias("at", "sku_a"))
    later = F.slice("skus", F.col("at") + 2, F.size("skus"))
    pairs = placed.select("sku_a", F.explode(later).alias("sku_b"), "n").groupBy("sku_a", "sku_b").agg(F.sum("n").alias("n_both"))
    per_sku = placed.groupBy("sku_a").agg(F.sum("n").alias("n_a"))
    n_orders = sets.select(F.sum("n")).scalar()
    return pairs.join(per_sku, "sku_a").join(per_sku.toDF("sku_b", "n_b"), "sku_b").select(
        "sku_a", "sku_b", "n_both", "n_a", "n_b",
        (F.col("n_both").cast("double") * n_orders / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def basket_combinations(lines: DataFrame, master: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` most frequent baskets; ties go to the lower comma-joined label text."""
    freq = basket_frequency(lines, master)
    ranked = top_k(freq, [F.col("order_count").desc(), F.array_join("products", ",").asc()], k, "basket_rank")
    return ranked.select("basket_rank", "order_count", "products")


def approx_top_baskets(lines: DataFrame, master: DataFrame, k: int = DEFAULT_K, tracked: int = 100_000) -> DataFrame:
    """The ``k`` most frequent baskets from a frequent-items sketch, in one pass and bounded memory.

    The sketch tracks ``tracked`` baskets; with more distinct ones than that, a count is off by at most
    about 3.5 / ``tracked`` of all orders. Baskets pass through it as JSON text.
    """
    texts = order_baskets(lines, master).select(F.to_json("products").alias("basket"))
    top = texts.agg(F.expr(f"approx_top_k(basket, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(
        F.from_json("item", "array<string>").alias("products"), F.col("count").alias("est_count")
    )


def spread_products(top: DataFrame, width: int) -> DataFrame:
    """The wide layout: ``product_1 .. product_<width>`` beside the count, NULL-padded."""
    return top.select(
        "basket_rank", "order_count", *[F.get("products", i).alias(f"product_{i + 1}") for i in range(width)]
    )


def material_master_conflicts(master: DataFrame) -> DataFrame:
    """Materials on more than one master row, with their number of distinct versions."""
    per = master.groupBy("MATERIAL").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("MATERIAL_REF", "DESCRIPTION")).alias("n_versions"),
    )
    return per.where(F.col("n_rows") > 1).select(
        F.col("MATERIAL").alias("material"), "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflicting")
    )


def resolve_material_ref_chains(master: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Final current code and hop count for every usable material, following references.

    Pointer jumping: every round joins the pointer table with itself, doubling the hops
    each pointer covers, so a chain of length L resolves in about log2(L) joins. After
    ``ceil(log2(n)) + 1`` rounds a pointer that still has a successor lies on or leads into a
    cycle and gets NULLs. Each round's table is checkpointed to cut the lineage.
    """
    spark = master.sparkSession
    usable = usable_master(master)
    edges = usable.where(F.col("MATERIAL_REF").isNotNull() & (F.col("MATERIAL_REF") != F.col("MATERIAL"))).select(
        F.col("MATERIAL").alias("m"), F.col("MATERIAL_REF").alias("p"), F.lit(1).alias("d")
    )
    shared_root(spark)
    jumps = edges.checkpoint()
    n = jumps.count()
    rounds = max_rounds if max_rounds is not None else max(1, (max(n, 1) - 1).bit_length() + 1)
    for _ in range(rounds):
        nxt = jumps.select(F.col("m").alias("p"), F.col("p").alias("p2"), F.col("d").alias("d2"))
        stepped = jumps.join(nxt, "p", "left").select(
            "m", F.coalesce("p2", "p").alias("p"), (F.col("d") + F.coalesce("d2", F.lit(0))).alias("d"),
            F.col("p2").isNotNull().alias("_moved"),
        )
        stepped = stepped.checkpoint()
        jumps = stepped.drop("_moved")
        if stepped.where("_moved").limit(1).count() == 0:
            break
    open_ = jumps.join(jumps.select(F.col("m").alias("p")), "p", "left_semi").select("m", F.lit(True).alias("_cycle"))
    resolved = jumps.join(open_, "m", "left")
    out = usable.select(F.col("MATERIAL").alias("material")).join(
        resolved, F.col("material") == F.col("m"), "left"
    )
    cyc = F.coalesce(F.col("_cycle"), F.lit(False))
    return out.select(
        "material",
        F.when(~cyc, F.coalesce("p", "material")).alias("root_material"),
        F.when(~cyc, F.coalesce("d", F.lit(0))).cast("int").alias("hops"),
    )


def approx_top_baskets_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_baskets(*load_basket_tables(spark, root))


def write_json_records(df: DataFrame, path: str) -> None:
    """One JSON object per row, NULL fields written out."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


# Jobs over a lake folder.

def basket_combinations_wide_job(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent baskets as a flat sheet, as wide as the largest of them."""
    path = scratch_path(spark, "top-baskets")
    basket_combinations(*load_basket_tables(spark, root)).write.parquet(path)
    top = spark.read.parquet(path)
    return spread_products(top, top.agg(F.max(F.size("products"))).first()[0] or 0)


def canonical_sku_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return canonical_sku_lines(*load_basket_tables(spark, root))


def order_sku_quantities_job(spark: SparkSession, root: str) -> DataFrame:
    return order_sku_quantities(*load_basket_tables(spark, root))


def order_baskets_job(spark: SparkSession, root: str) -> DataFrame:
    return order_baskets(*load_basket_tables(spark, root))


def basket_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_frequency(*load_basket_tables(spark, root))


def basket_combinations_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_combinations(*load_basket_tables(spark, root))


def basket_dropped_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_dropped_lines(*load_basket_tables(spark, root))


def material_master_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return material_master_conflicts(read_table(spark, root, "material_master"))


def resolve_material_ref_chains_job(spark: SparkSession, root: str) -> DataFrame:
    return resolve_material_ref_chains(read_table(spark, root, "material_master"))


def products_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(*load_basket_tables(spark, root))
