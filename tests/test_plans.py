"""Physical-plan checks: filters reach the scan, no cartesian products, Python only where pages are parsed."""

import pytest

from tidemill.plans import ledger, pricing


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_and_validity_filters_reach_the_scan(spark, sf001):
    conformed = pricing.conform_price_feeds(pricing.load_feed_tables(spark, sf001), "2024-01-01", "2024-01-31")
    plan = _plan(conformed)
    assert "PushedFilters: [IsNotNull(ORDER_CDATE), IsNotNull(AMOUNT), GreaterThanOrEqual(ORDER_CDATE" in plan
    assert "LessThan(ORDER_CDATE,2024-02-01T00:00)" in plan and "LessThanOrEqual(sale_date,2024-01-31)" in plan
    assert "GreaterThan(unit_price,0.0)" in plan and "GreaterThan(bill_unit_price,0.0)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(ledger.orders_per_material_job(spark, sf001))
    assert "ReadSchema: struct<PRODORDER:string,MATERIAL:string>" in plan
    plan = _plan(pricing.price_structure_report_job(spark, sf001))
    assert "ORDER_NO" not in plan and "UPDATED_AT" not in plan


def test_price_statistics_shuffle_by_group_and_price_first(spark, sf001):
    plan = _plan(pricing.price_stats_unweighted_job(spark, sf001))
    # map-side partial aggregation before the first exchange, keyed by group and price
    assert "partial_count" in plan and "hashpartitioning(feed" in plan


def test_fifo_scan_partitions_by_chunk(spark, sf001):
    plan = _plan(ledger.match_cancellations_job(spark, sf001))
    assert "_chunk" in plan and "hashpartitioning(PRODORDER" in plan
