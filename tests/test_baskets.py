import pytest
from pyspark.sql import functions as F

from tests.oracle import diff, duck
from tidemill.plans import baskets
from tidemill.sources.schemas import SCHEMAS


def _lines(spark, rows):
    return spark.createDataFrame([(o, None, m, q) for o, m, q in rows], SCHEMAS["order_lines"])


def _master(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["material_master"])


def test_hand_worked_baskets(spark):
    master = _master(spark, [("A", None, "Pillow"), ("A2", "A", "Old pillow"), ("B", None, "Blanket")])
    lines = _lines(spark, [
        ("o1", "A", 1.0), ("o1", "A2", 1.0), ("o1", "B", 1.0),
        ("o2", "B", 1.0), ("o2", "A", 2.0),
        ("o3", "B", 1.0), ("o3", "Z", 4.0),
    ])
    top = baskets.basket_combinations(lines, master).collect()
    assert [(r.basket_rank, r.order_count, r.products) for r in top] == [
        (1, 2, ["Pillow (A)_ [2]", "Blanket (B)_ [1]"]),
        (2, 1, ["Blanket (B)_ [1]"]),
    ]
    wide = baskets.spread_products(baskets.basket_combinations(lines, master), 2).collect()
    assert wide[1].product_1 == "Blanket (B)_ [1]" and wide[1].product_2 is None
    dropped = baskets.basket_dropped_lines(lines, master).collect()
    assert [(r.order_no, r.material, r.reason) for r in dropped] == [("o3", "Z", "not_in_master")]


def test_sku_order_is_binary_and_quantity_truncates(spark):
    master = _master(spark, [("10", None, "Ten, comma"), ("2", None, "Two"), ("X", None, None)])
    lines = _lines(spark, [("o", "2", 2.7), ("o", "10", None), ("o", "10", -0.5), ("o", "X", 1.0), ("o", None, 1.0)])
    b = baskets.order_baskets(lines, master).collect()
    assert b[0].products == ["Ten, comma (10)_ [0]", "Two (2)_ [2]"] and b[0].n_items == 2
    reasons = sorted(r.reason for r in baskets.basket_dropped_lines(lines, master).collect())
    assert reasons == ["no_description", "no_material"]


def test_conflicting_master_rows_and_one_hop(spark):
    master = _master(spark, [
        ("A", None, "Pillow"), ("A", None, "Pillow"),  # identical repeat counts once
        ("C", None, "One"), ("C", None, "Two"),  # conflicting: absent
        ("R2", "R1", "Older"), ("R1", "A", "Old"),  # two hops: only one is taken
    ])
    lines = _lines(spark, [("o", "R2", 1.0), ("o", "C", 1.0)])
    canon = {r.material: r.sku for r in baskets.canonical_sku_lines(lines, master).collect()}
    assert canon == {"R2": "R1", "C": "C"}
    conflicts = {r.material: (r.n_rows, r.n_versions, r.conflicting)
                 for r in baskets.material_master_conflicts(master).collect()}
    assert conflicts == {"A": (2, 1, False), "C": (2, 2, True)}


def test_reference_chains_with_cycle(spark):
    master = _master(spark, [
        ("R3", "R2", "d"), ("R2", "R1", "d"), ("R1", "A", "d"), ("A", None, "d"),
        ("S", "S", "d"),  # self reference: no hop
        ("X", "Y", "d"), ("Y", "X", "d"), ("W", "X", "d"),  # cycle and a chain into it
        ("P", "GONE", "d"),  # reference without a master row ends there
    ])
    got = {r.material: (r.root_material, r.hops) for r in baskets.resolve_material_ref_chains(master).collect()}
    assert got == {
        "R3": ("A", 3), "R2": ("A", 2), "R1": ("A", 1), "A": ("A", 0), "S": ("S", 0),
        "X": (None, None), "Y": (None, None), "W": (None, None), "P": ("GONE", 1),
    }


def test_top_k_ties_go_to_lower_text(spark):
    master = _master(spark, [("A", None, "a"), ("B", None, "b"), ("C", None, "c")])
    lines = _lines(spark, [("1", "C", 1.0), ("2", "B", 1.0), ("3", "A", 1.0), ("4", "A", 1.0)])
    top = baskets.basket_combinations(lines, master, k=2).collect()
    assert [r.products for r in top] == [["a (A)_ [1]"], ["b (B)_ [1]"]]


def test_json_records_keep_nulls(spark, workdir):
    df = spark.createDataFrame([(1, None)], "basket_rank int, product_2 string")
    baskets.write_json_records(df, workdir + "/json")
    text = "".join(r.value for r in spark.read.text(workdir + "/json").collect())
    assert '"product_2":null' in text


def test_approx_top_baskets_bounds(spark, sf001):
    exact = baskets.basket_frequency_job(spark, sf001)
    approx = baskets.approx_top_baskets_job(spark, sf001)
    n = exact.agg(F.sum("order_count")).collect()[0][0]
    counts = sorted((r.order_count for r in exact.collect()), reverse=True)
    kth = counts[min(999, len(counts) - 1)]
    got = {tuple(r.products): r.est_count for r in approx.collect()}
    true = {tuple(r.products): r.order_count for r in exact.collect()}
    assert len(got) <= 1000
    for products, est in got.items():
        assert abs(est - true[products]) <= 0.0001 * n
    for products, c in true.items():
        if c > kth + 0.0002 * n:
            assert products in got
