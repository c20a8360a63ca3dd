from collections import defaultdict, deque

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.oracle import diff, duck
from tidemill.operators.fifo import fifo_match
from tidemill.plans import ledger
from tidemill.sources.schemas import SCHEMAS


def _ledger(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["prod_ledger"])


def queue_pairs(rows):
    """Plain FIFO queue over (id, order, qty) rows: the definition the scan must equal."""
    queues, out = defaultdict(deque), {}
    for i, order, q in sorted(rows):
        if q is None or q == 0:
            continue
        key = (order, abs(q))
        if q > 0:
            queues[key].append(i)
        else:
            out[i] = queues[key].popleft() if queues[key] else None
    return out


def test_hand_worked_pairs(spark):
    rows = [(i, "P1", "M", q) for i, q in ((1, -5.0), (2, 5.0), (3, 5.0), (4, 7.0), (5, -5.0), (6, -7.0), (7, -5.0), (8, 0.0))]
    got = {r.minus_id: r.plus_id for r in ledger.match_cancellations(_ledger(spark, rows)).collect()}
    assert got == {1: None, 5: 2, 6: 4, 7: 3}
    with pytest.raises(ledger.OrphanCancellations, match="^1 cancellations") as failed:
        ledger.match_cancellations(_ledger(spark, rows), on_orphan="error")
    assert [r.minus_id for r in spark.read.parquet(failed.value.path).collect()] == [1]


def test_derived_views(spark):
    rows = [(1, "P1", "M", 5.0), (2, "P1", "M", -5.0), (3, "P1", None, 3.0), (4, "P1", "M", None),
            (5, "P1", "M", -2.0), (6, "P2", "N", 4.0)]
    df = _ledger(spark, rows)
    assert sorted(r.ID for r in ledger.unclaimed_positives(df).collect()) == [3]
    assert sorted(r.ID for r in ledger.orphan_cancellations(df).collect()) == [5]
    assert sorted(r.ID for r in ledger.ledger_net_of_cancellations(df).collect()) == [3, 4, 5, 6]
    s = ledger.cancellation_summary_per_order(df).collect()
    assert [(r.prodorder, r.n_postings, r.n_cancellations, r.n_matched, r.n_orphans, r.net_quantity) for r in s] == [
        ("P1", 5, 2, 1, 1, 1.0)
    ]
    cand = sorted((r.minus_id, r.plus_id) for r in ledger.reversal_candidates(df).collect())
    assert cand == [(2, 1)]
    per = {r.prodorder: (r.n_materials, r.n_postings) for r in ledger.materials_per_order(df).collect()}
    assert per == {"P1": (1, 5), "P2": (1, 1)}


postings = st.lists(
    st.tuples(st.sampled_from(["A", "B"]), st.sampled_from([-2.0, -1.0, 0.0, 1.0, 2.0, None])),
    min_size=1, max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(postings, st.sampled_from([1, 2, 3, 1 << 16]))
def test_scan_equals_queue(spark, items, chunk):
    rows = [(i + 1, order, "M", q) for i, (order, q) in enumerate(items)]
    expected = queue_pairs([(i, o, q) for i, o, _, q in rows])
    got = {r.minus_id: r.plus_id for r in ledger.match_cancellations(_ledger(spark, rows), chunk_size=chunk).collect()}
    assert got == expected


def test_storage_order_does_not_matter(spark):
    rows = [(i, "P", "M", q) for i, q in enumerate([1.0, 1.0, -1.0, -1.0, -1.0, 1.0, -1.0], start=10)]
    a = ledger.match_cancellations(_ledger(spark, rows)).collect()
    b = ledger.match_cancellations(_ledger(spark, list(reversed(rows))).repartition(3)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_duplicate_ledger_ids_are_rejected(spark):
    rows = [(1, "P1", "M", 5.0), (2, "P1", "M", -5.0), (2, "P2", "M", -1.0)]
    with pytest.raises(Exception, match="unique"):
        ledger.match_cancellations(_ledger(spark, rows)).collect()


def test_duplicate_ids_are_rejected(spark):
    rows = spark.createDataFrame([("k", 1, 1), ("k", 1, -1)], "k string, id long, s int")
    with pytest.raises(Exception, match="unique"):
        fifo_match(rows, ["k"], "id", "s").collect()


def test_approx_orders_within_five_percent(spark, sf001):
    exact = {r.material: r.n_orders for r in ledger.orders_per_material_job(spark, sf001).collect()}
    approx = {r.material: r.est_orders for r in ledger.approx_orders_per_material_job(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
