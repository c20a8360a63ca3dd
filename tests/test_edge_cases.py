"""Cases at the edges of the jobs' inputs: exact halves, very large prices, reloads, folder tables."""

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from tidemill.functions.numeric import round_half_even
from tidemill.operators.stats import price_histogram, stats_from_histogram
from tidemill.plans import baskets, ledger, pricing
from tidemill.session import build_session
from tidemill.sources.html import scan_html_attrs
from tidemill.sources.tables import read_table
from tidemill.streaming import basket_stream, ledger_stream


def test_quantities_do_not_depend_on_row_order(spark):
    master = spark.createDataFrame([("A", None, "Pillow")], "MATERIAL string, MATERIAL_REF string, DESCRIPTION string")
    for order in itertools.permutations([0.1, 0.7, 0.2]):
        rows = [("1", dt.datetime(2024, 1, 1), "A", q) for q in order]
        lines = spark.createDataFrame(rows, "ORDER_NO string, ORDER_CDATE timestamp_ntz, MATERIAL string, QUANTITY double").coalesce(1)
        assert baskets.order_sku_quantities(lines, master).first().label == "Pillow (A)_ [1]"


def test_half_cents_round_to_even_on_the_decimal_value(spark):
    prices = spark.createDataFrame([(1.015,), (1.025,), (2.5,), (1e30,), (None,)], "p double")
    assert [r[0] for r in prices.select(round_half_even("p")).collect()] == [1.02, 1.02, 2.5, 1e30, None]


def test_a_very_large_price_passes(spark):
    rows = spark.createDataFrame([("a", 3e12, 1.0), ("a", 1e12, 1.0), ("b", 0.5, 1.0)], "g string, unit_price double, qty double")
    found = {r.g: r for r in stats_from_histogram(price_histogram(rows, ["g"]), ["g"]).collect()}
    assert (found["a"].avg_large, found["a"].median_large, found["a"].max_price) == (2e12, 2e12, 3e12)
    assert found["b"].avg_large is None and float(found["b"].avg_exact) == 0.5


def test_one_date_alone_is_an_error():
    assert pricing.whole_window(None, None) is None
    with pytest.raises(ValueError):
        pricing.whole_window("2024-01-01", None)


def test_session_takes_the_master_it_finds(spark):
    assert build_session().sparkContext.master == spark.sparkContext.master


def test_small_materials_are_counted_exactly_by_the_sketch(spark):
    rows = spark.range(20_000).select(
        F.col("id").alias("ID"), F.col("id").cast("string").alias("PRODORDER"), (F.col("id") % 2_000).cast("string").alias("MATERIAL")
    )
    assert {r.est_orders for r in ledger.approx_orders_per_material(rows).collect()} == {10.0}


def test_place_tags_in_comments_do_not_count_and_values_need_no_quotes(spark):
    html = "<!-- <button data-item-id='address' aria-label='old'> --><button data-item-id=address aria-label=new>"
    pages = spark.createDataFrame([(html,), ("<button data-item-id=address2 aria-label=x>",)], "html string")
    found = scan_html_attrs(pages, {"address": ("button", "address", False, "aria-label")}).collect()
    assert [r.address for r in found] == ["new", None]


def test_tags_of_any_length_and_comments_without_end(spark):
    # Pages made up for the test: tags of a megabyte, and buttons that only look like the one asked for.
    long_name, many = "x" * 1_000_000, " data-n='1'" * 100_000
    pages = {
        0: f"<button {long_name} data-item-id='address' aria-label='a'>", 1: f"<button{many} aria-label=b data-item-id=address>",
        2: f"<button title='{long_name}>' data-item-id='address'/>", 3: "<!-- open <button data-item-id='address' aria-label='no'>",
        4: """<button title=" data-item-id='address'" aria-label='no'>""", 5: "<button aria-label = 'c' DATA-ITEM-ID = 'address'\n>",
        6: "<buttons data-item-id='address'>", 7: "<button data-item-id='address'", 8: f"<button {long_name}",
    }
    table = spark.createDataFrame(list(pages.items()), "page_id int, html string")
    found = scan_html_attrs(table, {"address": ("button", "address", False, "aria-label")}).collect()
    assert {r.page_id: r.address for r in found if r.address is not None} == {0: "a", 1: "b", 2: "", 5: "c"}


def test_streams_read_tables_stored_as_folders(spark, sf001, workdir):
    for name in ("order_lines", "material_master", "prod_ledger"):
        key = "ID" if name == "prod_ledger" else read_table(spark, sf001, name).columns[0]
        read_table(spark, sf001, name).repartitionByRange(3, key).write.parquet(os.path.join(workdir, f"{name}.parquet"))
    whole = baskets.basket_frequency_job(spark, workdir)
    streamed = basket_stream.basket_frequency_stream_job(spark, workdir).select(*whole.columns)
    assert whole.count() == streamed.count() > 0 and streamed.exceptAll(whole).count() == 0


def test_ledger_stream_refuses_postings_out_of_order(spark, workdir):
    schema = "ID long, PRODORDER string, MATERIAL string, QUANTITY double"
    folder = os.path.join(workdir, "late")
    for i, at in ((5, 1_000_000_000), (2, 2_000_000_000)):
        before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        spark.createDataFrame([(i, "P", "M", 1.0)], schema).coalesce(1).write.mode("append").parquet(folder)
        for name in set(os.listdir(folder)) - before:
            os.utime(os.path.join(folder, name), (at, at))
    postings = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    with pytest.raises(Exception, match="arrived after posting 5"):
        ledger_stream.match_cancellations_stream(postings, os.path.join(workdir, "work"))
