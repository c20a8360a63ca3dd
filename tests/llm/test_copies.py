"""Exact and near copies against brute force."""

import hashlib
import itertools
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemill.llm.components import connected_components
from tidemill.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tidemill.llm.simhash import covering_masks, drop_near_copies, fingerprint, fingerprint_links, near_copies, near_links

SCHEMA = "doc_id long, text string, kept string, _n int"


@pytest.fixture(scope="module")
def many_partitions(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def corpus():
    """Made-up rows: one text with very many copies, empty and null texts, a very long one, and singles."""
    texts = ["the same text"] * 300 + [None, "", "", "x" * 200_000, "x" * 200_000] + [f"text {i % 70}" for i in range(100)]
    return [(i, t, "a", i) for i, t in enumerate(texts)]


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_each_text_keeps_one_row(spark, many_partitions, keep, choose):
    rows = corpus()
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.sha2("text", 256))
    found = exact_duplicates(docs, keep=keep, carry=("digest",)).collect()
    assert len(found) == len(rows)
    for r in found:
        text = rows[r.doc_id][1]
        group = groups[text or ""]
        assert (r.keep_id, r.group_size, r.kept) == (choose(group), len(group), r.doc_id == choose(group))
        assert r.digest == (None if text is None else hashlib.sha256(text.encode()).hexdigest())
    left = drop_exact_duplicates(docs, keep=keep)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(map(choose, groups.values()))


def test_repeated_rows_null_identifiers_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "", 0)] * 3 + [(None, "a", "", 0), (None, "b", "", 0)], SCHEMA)
    found = exact_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 0, 1, True), (0, 1, 4, False), (1, 1, 4, False), (1, 1, 4, False), (1, 1, 4, True)
    ]
    assert sorted((r.doc_id or 0, r.text) for r in drop_exact_duplicates(docs).collect()) == [(0, "b"), (1, "a")]
    assert exact_duplicates(docs.limit(0)).collect() == drop_exact_duplicates(docs.limit(0)).collect() == []


def test_normalised_texts_are_compared(spark):
    docs = spark.createDataFrame([(1, " A b", "", 0), (2, "a B ", "", 0), (3, "ab", "", 0)], SCHEMA)
    left = drop_exact_duplicates(docs, normalise=lambda c: F.lower(F.trim(c))).collect()
    assert sorted((r.doc_id, r.text) for r in left) == [(1, " A b"), (3, "ab")]


def plain_fingerprint(text, k=4):
    words = "".join(c.lower() if c.isascii() else c for c in text).replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "a B c", "A b c d", "É b\tc d e f g", "same same same same same same"])
def test_fingerprint_equals_its_definition(text):
    assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_masks_leave_out_any_four_positions():
    masks = covering_masks(4)
    assert len(masks) == 31 and all(28 <= m.bit_count() <= 36 for m in masks)
    rng = np.random.default_rng(1)
    picks = [rng.choice(64, 4, replace=False) for _ in range(20_000)] + list(itertools.combinations(range(12), 4))
    for positions in picks:
        bits = sum(1 << int(p) for p in positions)
        assert any(m & bits == 0 for m in masks)


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 1023), unique=True, min_size=2, max_size=40), st.integers(0, 3))
def test_links_connect_what_is_near(values, radius):
    a, b = near_links(np.array(values, dtype=np.uint64), radius)
    assert all((x ^ y).bit_count() <= radius for x, y in zip(a.tolist(), b.tolist(), strict=True))
    pairs = [(x, y) for x in values for y in values if x < y and (x ^ y).bit_count() <= radius]
    assert groups(values, zip(a.tolist(), b.tolist(), strict=True)) == groups(values, pairs)


def groups(nodes, pairs):
    """The smallest node each node can reach, by repeated relabelling."""
    least, pairs = {n: n for n in nodes}, list(pairs)
    changed = True
    while changed:
        changed = False
        for x, y in pairs:
            low = min(least[x], least[y])
            changed |= least[x] != low or least[y] != low
            least[x] = least[y] = low
    return least


@pytest.mark.parametrize("bucket_rows", [5, 20_000])
def test_links_survive_split_buckets(spark, bucket_rows):
    rng = np.random.default_rng(3)
    centre = int(rng.integers(0, 1 << 62))
    values = {centre}
    for _ in range(120):
        flips = sum(1 << int(b) for b in rng.choice(63, int(rng.integers(1, 8)), replace=False))
        values.add(centre ^ flips)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [(r.a, r.b) for r in fingerprint_links(table, 4, bucket_rows).collect()]
    near = [(x, y) for x in values for y in values if x < y and (x ^ y).bit_count() <= 4]
    assert groups(values, links) == groups(values, near)


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101 + i) for i in range(80)] + [(200, 201), (201, 202), (202, 200)]
    table = spark.createDataFrame([*links, (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.root for r in connected_components(table).collect()}
    assert found == groups({n for pair in links for n in pair}, links)
    assert connected_components(table.limit(0)).collect() == []


def test_near_copies_have_the_smallest_identifier(spark):
    base = [f"word{i}" for i in range(400)]
    texts = [" ".join(base), " ".join([*base[:399], "other"]), None, "", " ".join(f"more{i}" for i in range(50))]
    rows = [(10 - i, t, "", 0) for i, t in enumerate(texts)] + [(None, texts[0], "", 0)]
    found = {(r.doc_id, r.component_id) for r in near_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(10, 9), (9, 9), (8, 7), (7, 7), (6, 6), (None, 9)}
    assert near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_dropping_near_copies_keeps_columns_of_any_name(spark):
    rows = [(3, "one two three four five", "x", 1), (1, "one two three four five", "y", 2), (2, "six seven eight nine", None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone string, `a.component_id` int")
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [rows[1], rows[2]]
