"""Nearest neighbours against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemill.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, query, k):
    vector = dict(rows)[query]
    others = [(float(np.sqrt(((np.array(v, dtype=float) - vector) ** 2).sum())), i) for i, v in rows if i != query]
    return [i for _, i in sorted(others)[:k]]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(5000, 16)).astype(np.float32)
    vectors[1000:1300] = vectors[1000]
    return [(i, v.tolist()) for i, v in enumerate(vectors)]


def test_recall_and_ties(spark, rows):
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found = nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for query in range(0, 5000, 100):
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])]
        expected = brute_force(rows, query, 10)
        assert len(own) == 10
        hits += len(set(own) & set(expected))
        if 1000 <= query < 1300:  # among copies, the smallest identifiers
            assert own == expected
    assert hits / 500 >= 0.9


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0, 2.0, 3.0]]
    good = [[1.0, 0.0], [1.0, 1.0], [5.0, 0.0]]
    table = spark.createDataFrame([(i, v, "") for i, v in enumerate(good + odd)] + [(None, [1.0, 0.5], "")], SCHEMA)
    found = nearest_neighbours(table, F.lit(True)).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 1)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).collect() == []
