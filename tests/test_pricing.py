import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import diff, duck
from tidemill.functions.dates import report_window
from tidemill.plans import pricing
from tidemill.plans.sql import reference_sql
from tidemill.sources.schemas import SCHEMAS

TS = dt.datetime


def _tables(spark, order_rows=(), md_rows=(), mtts_rows=(), stf_rows=(), master=(), divisions=()):
    return {
        "order_data": spark.createDataFrame(list(order_rows), SCHEMAS["order_data"]),
        "md_sell_out": spark.createDataFrame(list(md_rows), SCHEMAS["md_sell_out"]),
        "mtts_order": spark.createDataFrame(list(mtts_rows), SCHEMAS["mtts_order"]),
        "stf_order": spark.createDataFrame(list(stf_rows), SCHEMAS["stf_order"]),
        "product_master": spark.createDataFrame(list(master), SCHEMAS["product_master"]),
        "divisions": spark.createDataFrame([(d,) for d in divisions], SCHEMAS["divisions"]),
    }


def _od(web, mat, price, when, qty, amount=1.0, online=1):
    return ("o", web, mat, price, when, qty, amount, online, when or TS(2024, 1, 1))


def test_statistics_and_weighted_mode(spark):
    # price/qty (10, 5), (8, 5), (12, 1), (20, 2): min 8, max 20, mean 12.5, median 11, mode 8 (tie -> lower)
    rows = [_od("Shop", "A", p, TS(2024, 1, 10), q) for p, q in ((10.0, 5.0), (8.0, 5.0), (12.0, 1.0), (20.0, 2.0))]
    t = _tables(spark, rows, master=[("A", "BEDDING", "Pillow")], divisions=["BEDDING"])
    out = pricing.price_structure_report(t, "2024-01-01", "2024-01-31").collect()
    assert len(out) == 1
    r = out[0]
    assert (r.feed, r.channel, r.division, r.mat_no, r.mat_desc) == ("Online", "Shop", "BEDDING", "A", "Pillow")
    assert (r.min_price, r.max_price, r.avg_price, r.median_price, r.mode_price) == (8.0, 20.0, 12.5, 11.0, 8.0)


def test_window_nulls_and_master_rules(spark):
    rows = [
        _od("Shop", "A", 10.0, TS(2024, 1, 31, 23, 59, 59, 999999), None),  # last instant of the window counts
        _od("Shop", "A", 30.0, TS(2024, 2, 1), 1.0),  # outside
        _od(None, "A", 10.0, TS(2024, 1, 5), 1.0),  # NULL channel drops
        _od("Shop", "A", 10.0, TS(2024, 1, 5), 1.0, amount=0.0),  # zero amount fails the feed test
        _od("Shop", "Z", 10.0, TS(2024, 1, 5), 1.0),  # not in master
        _od("Shop", "B", 10.0, TS(2024, 1, 5), 1.0),  # unlisted division
        _od("Offline", "A", 7.0, TS(2024, 1, 5), 1.0),  # a web shop called Offline stays Online
        ("o", None, "A", 9.0, TS(2024, 1, 6), 2.0, 5.0, 0, TS(2024, 1, 6)),  # shop row
    ]
    master = [("A", "BEDDING", "Pillow"), ("B", "OUTLET", "Blanket")]
    t = _tables(spark, rows, master=master, divisions=["BEDDING", "BEDDING"])
    out = {(r.feed, r.channel): r for r in pricing.price_structure_report(t, "2024-01-01", "2024-01-31").collect()}
    assert set(out) == {("Online", "Shop"), ("Online", "Offline"), ("Offline", "Offline")}
    assert out[("Online", "Shop")].mode_price == 10.0
    assert out[("Offline", "Offline")].min_price == 9.0
    missing = pricing.skus_missing_from_master(pricing.conform_price_feeds(t, "2024-01-01", "2024-01-31"),
                                               t["product_master"]).collect()
    assert [(r.feed, r.mat_no, r.n_rows) for r in missing] == [("Online", "Z", 1)]


def test_half_cent_mean_rounds_to_even(spark):
    rows = [_od("Shop", "A", p, TS(2024, 1, 2), 1.0) for p in (10.0, 10.01)]
    t = _tables(spark, rows, master=[("A", "BEDDING", "Pillow")], divisions=["BEDDING"])
    r = pricing.price_structure_report(t, "2024-01-01", "2024-01-31").collect()[0]
    assert r.avg_price == 10.0 and r.median_price == 10.0
    rows = [_od("Shop", "A", p, TS(2024, 1, 2), 1.0) for p in (10.01, 10.02)]
    t = _tables(spark, rows, master=[("A", "BEDDING", "Pillow")], divisions=["BEDDING"])
    assert pricing.price_structure_report(t, "2024-01-01", "2024-01-31").collect()[0].avg_price == 10.02


def test_trade_feeds_and_rejections(spark):
    md = [("A", 5.0, dt.date(2024, 1, 31), 1.0, "S1"), ("A", 0.0, dt.date(2024, 1, 3), 1.0, "S1"),
          (None, 5.0, dt.date(2024, 1, 3), 1.0, "S1"), ("A", 5.0, None, 1.0, "S1")]
    stf = [("b", "A", -1.0, dt.date(2024, 1, 3), 1.0)]
    t = _tables(spark, md_rows=md, stf_rows=stf)
    conformed = pricing.conform_price_feeds(t, "2024-01-01", "2024-01-31")
    got = sorted((r.feed, r.mat_no or "", r.unit_price) for r in conformed.collect())
    assert got == [("Sell-Out", "", 5.0), ("Sell-Out", "A", 5.0)]
    reasons = sorted((r.feed, r.reason) for r in pricing.rejected_feed_rows(t, "2024-01-01", "2024-01-31").collect())
    assert reasons == [("Sell-Out", "no_date"), ("Sell-Out", "no_sku"), ("Sell-Out", "price_not_positive"),
                       ("Storefront", "price_not_positive")]


def test_empty_feed_gives_empty_report(spark):
    t = _tables(spark, master=[("A", "BEDDING", "Pillow")], divisions=["BEDDING"])
    assert pricing.price_structure_report(t, "2024-01-01", "2024-01-31").count() == 0


def test_default_window_and_report_name():
    assert report_window("2024-03-31") == (dt.date(2024, 2, 29), dt.date(2024, 3, 31))
    assert report_window("2024-01-15") == (dt.date(2023, 12, 15), dt.date(2024, 1, 15))
    assert pricing.report_name(["Mattress", "Online"], "2024-01-01", "2024-01-31") == "Online_Mattress_20240101_20240131"
    with pytest.raises(ValueError):
        pricing.report_name(["Nope"], "2024-01-01", "2024-01-31")


def test_report_csv_round_trip(spark, workdir):
    rows = [_od("Shop", "A", 10.0, TS(2024, 1, 10), 1.0)]
    t = _tables(spark, rows, master=[("A", "BEDDING", "Pillow, soft")], divisions=["BEDDING"])
    rep = pricing.price_structure_report(t, "2024-01-01", "2024-01-31", feeds=["Online"])
    path = pricing.write_price_report(rep, workdir, ["Online"], "2024-01-01", "2024-01-31")
    assert path.endswith("Online_20240101_20240131")
    back = spark.read.option("header", True).csv(path).collect()
    assert back[0]["mat_desc"] == "Pillow, soft" and float(back[0]["mode_price"]) == 10.0


def test_monthly_rewrite_replaces_one_month(spark, workdir):
    rows = [_od("Shop", "A", 10.0, TS(2024, 1, 10), 1.0), _od("Shop", "A", 12.0, TS(2024, 2, 10), 1.0)]
    t = _tables(spark, rows, master=[("A", "BEDDING", "Pillow")], divisions=["BEDDING"])
    monthly = pricing.price_structure_monthly(t)
    path = workdir + "/monthly"
    pricing.write_monthly(monthly, path)
    pricing.write_monthly(monthly.where(F.col("month") == dt.date(2024, 2, 1)).withColumn("min_price", F.lit(1.0)), path)
    back = {r.month: r.min_price for r in spark.read.parquet(path).collect()}
    assert back == {dt.date(2024, 1, 1): 10.0, dt.date(2024, 2, 1): 1.0}


def test_approx_median_rank_bound(spark, sf001):
    approx = pricing.approx_median_price_job(spark, sf001)
    rows = pricing.conform_price_feeds_job(spark, sf001).where(
        F.col("channel").isNotNull() & F.col("mat_no").isNotNull() & F.col("unit_price").isNotNull()
    )
    joined = rows.join(approx, list(pricing.GROUP)).groupBy(*pricing.GROUP, "n_rows", "approx_median").agg(
        F.sum(F.when(F.col("unit_price") < F.col("approx_median"), 1).otherwise(0)).alias("below"),
        F.sum(F.when(F.col("unit_price") <= F.col("approx_median"), 1).otherwise(0)).alias("upto"),
        F.count(F.lit(1)).alias("n"),
    )
    for r in joined.collect():
        assert r.n == r.n_rows
        mid, tol = (r.n + 1) / 2, max(1.0, 0.01 * r.n)
        # some rank in [below + 1, upto] holds the value; it must come within tol of the middle
        assert r.below + 1 - tol <= mid <= r.upto + tol


def test_price_mode_changes(spark, sf001):
    rows = [_od("Shop", "A", 10.0, TS(2024, 1, 10), 1.0), _od("Shop", "A", 12.5, TS(2024, 3, 10), 1.0),
            _od("Shop", "A", 11.0, TS(2024, 4, 1), 1.0)]
    t = _tables(spark, rows, master=[("A", "BEDDING", "Pillow")], divisions=["BEDDING"])
    got = [(r.month, r.prev_month, r.prev_mode_price, r.mode_change)
           for r in pricing.price_mode_changes(pricing.price_structure_monthly(t)).orderBy("month").collect()]
    assert got == [(dt.date(2024, 1, 1), None, None, None), (dt.date(2024, 3, 1), dt.date(2024, 1, 1), 10.0, 2.5),
                   (dt.date(2024, 4, 1), dt.date(2024, 3, 1), 12.5, -1.5)]
    assert diff(pricing.price_mode_changes_job(spark, sf001), duck(sf001, reference_sql("price_mode_changes"))) is None


def test_late_rows_restate_their_month_only(spark, workdir):
    def order(price, when, qty, loaded, mat="A"):
        return ("o", "Shop", mat, price, when, qty, 1.0, 1, loaded)

    january, february = TS(2024, 1, 31, 23), TS(2024, 2, 1)
    rows = [
        order(10.0, january, 0.3, january), order(12.0, january, 0.1, february), order(12.0, january, 0.2, february),
        order(None, january, 5.0, february), order(7.0, february, 1.0, TS(2024, 2, 29)), order(9.0, january, 1.0, february, "B"),
        order(9.0, january, 1.0, february, "Unlisted"),
    ]
    t = _tables(spark, rows, master=[("A", "BEDDING", "Pillow"), ("B", "BEDDING", "Sheet")], divisions=["BEDDING", "BEDDING"])
    found = {r.mat_no: tuple(r)[4:] for r in pricing.price_month_restatements(t).collect()}
    # The quantities at 10 and at 12 are equal once added exactly, so the mode stays at the lower price.
    mean = 34 / 3
    assert found == {
        "A": (3, 10.0, 10.0, 10.0, 12.0, 10.0, pytest.approx(mean), 10.0, 12.0, 10.0, 10.0),
        "B": (1, None, 9.0, None, 9.0, None, 9.0, None, 9.0, None, 9.0),
    }
    path = workdir + "/monthly"
    before = pricing.price_structure_monthly(t).withColumn("min_price", F.lit(-1.0))
    pricing.write_monthly(before, path)
    pricing.restate_months(t, path)
    assert sorted({(r.month.month, r.min_price) for r in spark.read.parquet(path).collect()}) == [(1, 9.0), (1, 10.0), (2, -1.0)]
    pricing.restate_months(t, path, "2024-02-01")
    assert sorted({(r.month.month, r.min_price) for r in spark.read.parquet(path).collect()}) == [(1, 9.0), (1, 10.0), (2, 7.0)]
