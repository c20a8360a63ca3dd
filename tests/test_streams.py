"""Streams fed in several files and restarted part-way must end where the batch jobs do."""

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.oracle import diff, duck
from tidemill.plans.sql import reference_sql
from tidemill.sources.schemas import SCHEMAS
from tidemill.sources.tables import lake_stream, read_stream_table, read_table
from tidemill.streaming import basket_stream, ledger_stream, place_stream, price_stream, report_stream
from tidemill.streaming.common import run_available


def _split(src, parts, order=None, shuffle_seed=None):
    """Arrow table of ``src`` cut into ``parts`` slices, sorted by ``order`` or shuffled."""
    t = pq.read_table(src)
    if order:
        t = t.sort_by([(order, "ascending")])
    elif shuffle_seed is not None:
        import numpy as np

        idx = np.random.default_rng(shuffle_seed).permutation(t.num_rows)
        t = t.take(idx)
    step = -(-t.num_rows // parts)
    return [t.slice(i * step, step) for i in range(parts)]


def _feed(folder, slices, start):
    """Write slices as files whose modification times follow their order (the stream's arrival order)."""
    os.makedirs(folder, exist_ok=True)
    for k, s in enumerate(slices, start=start):
        path = os.path.join(folder, f"{k:04d}.parquet")
        pq.write_table(s, path)
        os.utime(path, (1_700_000_000 + 10 * k, 1_700_000_000 + 10 * k))


def _run_twice(spark, workdir, src, table, parts, run, **split):
    """Feed half the slices, run, feed the rest, run again from the saved checkpoint."""
    slices = _split(src, parts, **split)
    folder = os.path.join(workdir, "in")
    half = len(slices) // 2
    _feed(folder, slices[:half], 0)
    run(read_stream_table(spark, folder, table))
    _feed(folder, slices[half:], half)
    return run(read_stream_table(spark, folder, table))


def test_report_stream(spark, sf001, workdir):
    out = _run_twice(spark, workdir, os.path.join(sf001, "report_cells.parquet"), "report_cells", 3,
                     lambda s: report_stream.sales_report_stream(s, workdir + "/w"), shuffle_seed=3)
    assert diff(out, duck(sf001, reference_sql("normalize_sales_report"))) is None


def test_place_stream_keeps_running(spark, sf001, workdir):
    slices = _split(os.path.join(sf001, "place_pages.parquet"), 2, order="fetched_at")
    folder = os.path.join(workdir, "in")
    _feed(folder, slices[:1], 0)
    q = place_stream.start_place_stream(read_stream_table(spark, folder, "place_pages"), workdir + "/w", interval="1 second")
    try:
        q.processAllAvailable()
        first = spark.read.parquet(workdir + "/w/records").count()
        _feed(folder, slices[1:], 1)
        q.processAllAvailable()
    finally:
        q.stop()
    assert first == slices[0].num_rows
    assert spark.read.parquet(workdir + "/w/records").count() == slices[0].num_rows + slices[1].num_rows


def test_price_stream_adds_quantities_exactly(spark, workdir):
    # Three made-up sales: both prices sold 0.3, though 0.1 + 0.2 is more than that in floating point.
    when = dt.datetime(2024, 1, 1)
    rows = [("o", "Shop", "A", price, when, qty, 1.0, 1, when) for price, qty in ((10.0, 0.3), (12.0, 0.1), (12.0, 0.2))]
    spark.createDataFrame(rows, SCHEMAS["order_data"]).write.parquet(workdir + "/in")
    master = spark.createDataFrame([("A", "BEDDING", "Pillow")], SCHEMAS["product_master"])
    divisions = spark.createDataFrame([("BEDDING",)], SCHEMAS["divisions"])
    orders = read_stream_table(spark, workdir + "/in", "order_data")
    assert price_stream.price_structure_stream(spark, orders, master, divisions, workdir + "/w").first().mode_price == 10.0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.booleans(), max_size=30), st.integers(0, 30))
def test_claims_in_batches_equal_a_queue(signs, cut):
    ids = np.arange(1, len(signs) + 1)
    sign = np.where(np.array(signs, dtype=bool), 1, -1)
    queue, expected = [], []
    for i, s in zip(ids.tolist(), sign.tolist()):
        if s > 0:
            queue.append(i)
        else:
            expected.append((i, queue.pop(0) if queue else -1))
    found, unclaimed = [], np.empty(0, dtype=np.int64)
    for part in (slice(None, cut), slice(cut, None)):
        minus, plus, unclaimed = ledger_stream.claim_postings(ids[part], sign[part], unclaimed)
        found += zip(minus.tolist(), plus.tolist())
    assert found == expected and unclaimed.tolist() == queue


def test_basket_stream_keeps_one_row_per_order_and_sku(spark, workdir):
    # One made-up order whose lines name the same product 10,000 times.
    when = dt.datetime(2024, 1, 1)
    spark.createDataFrame([("1", when, "A", 0.1)] * 10_000, SCHEMAS["order_lines"]).coalesce(1).write.parquet(workdir + "/in")
    master = spark.createDataFrame([("A", None, "Pillow")], SCHEMAS["material_master"])
    lines = read_stream_table(spark, workdir + "/in", "order_lines")
    assert basket_stream.basket_frequency_stream(lines, master, workdir + "/w").collect() == [(["Pillow (A)_ [1000]"], 1)]
    assert spark.read.parquet(workdir + "/w/item_log").count() == 1


def test_ledger_stream_takes_part_files_in_any_order(spark, workdir):
    # Two made-up part files of one load; the one with the cancellation is older and comes first by name.
    for name, row, age in (("part-2", (1, "A", "M", 5.0), 0), ("part-10", (2, "A", "M", -5.0), 10)):
        path = os.path.join(workdir, "prod_ledger.parquet", f"{name}.parquet")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(pa.Table.from_pylist([dict(zip(("ID", "PRODORDER", "MATERIAL", "QUANTITY"), row))]), path)
        os.utime(path, (1_700_000_000 - age, 1_700_000_000 - age))
    assert ledger_stream.match_cancellations_stream_job(spark, workdir).collect() == [("A", 2, 1)]


@pytest.mark.parametrize("table", ["order_lines", "order_data", "sun_pages", "report_cells"])
def test_small_part_files_share_a_micro_batch(spark, workdir, table):
    empty_row = spark.range(1).select(F.from_json(F.lit("{}"), SCHEMAS[table]).alias("row")).select("row.*")
    for _ in range(3):
        empty_row.write.mode("append").parquet(f"{workdir}/{table}.parquet")
    rows = []
    stream = lake_stream(spark, workdir, table).writeStream.foreachBatch(lambda batch, _: rows.append(batch.count()))
    run_available(stream, workdir + "/ck")
    assert rows == [3]
