"""Results must not depend on row order, partition count or how a hot key is split."""

import random

from tests.oracle import diff, spark_rows
from tests.test_ledger import queue_pairs
from tidemill.plans import baskets, ledger, pricing, reports
from tidemill.sources.schemas import SCHEMAS
from tidemill.sources.tables import read_table


def test_price_report_ignores_partitioning(spark, sf001):
    tables = pricing.load_feed_tables(spark, sf001)
    base = pricing.price_structure_report(tables, "2022-01-01", "2024-12-31")
    moved = {k: (v.repartition(7) if k in ("order_data", "md_sell_out") else v.coalesce(1)) for k, v in tables.items()}
    other = pricing.price_structure_report(moved, "2022-01-01", "2024-12-31")
    assert diff(other, spark_rows(base)) is None


def test_baskets_ignore_partitioning(spark, sf001):
    lines, master = baskets.load_basket_tables(spark, sf001)
    base = baskets.basket_combinations(lines, master)
    other = baskets.basket_combinations(lines.repartition(5, "MATERIAL"), master.repartition(3))
    assert diff(other, spark_rows(base)) is None


def test_reports_ignore_partitioning(spark, sf001):
    cells = read_table(spark, sf001, "report_cells")
    base = reports.normalize_sales_report(cells)
    other = reports.normalize_sales_report(cells.repartition(6, "col_idx"))
    assert diff(other, spark_rows(base)) is None


def test_hot_order_across_many_chunks(spark):
    rng = random.Random(11)
    rows, hot = [], "000100000001"
    for i in range(1, 3001):
        order = hot if rng.random() < 0.34 else f"P{rng.randrange(40)}"
        q = rng.choice([1.0, 2.0, -1.0, -2.0, 1.0, 2.0])
        rows.append((i, order, "M", q))
    df = spark.createDataFrame(rows, SCHEMAS["prod_ledger"])
    small = {r.minus_id: r.plus_id for r in ledger.match_cancellations(df, chunk_size=50).collect()}
    whole = {r.minus_id: r.plus_id for r in ledger.match_cancellations(df, chunk_size=1 << 20).collect()}
    assert small == whole
    # the same pairs as a plain queue, hot order included
    assert small == queue_pairs([(i, o, q) for i, o, _, q in rows])
