"""Find near copies of texts by SimHash fingerprints that differ in few bits.

Fingerprints within the radius are found without missing any. A family of bit masks is built so that
any few bit positions are left out together by at least one mask; two fingerprints that differ only in
such positions are equal under that mask and meet in a bucket. Inside a bucket the real distance is
measured. Each bucket reports links that connect its near copies, not all pairs of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.components import connected_components
from tidemill.llm.texts import column, map_texts, read_corpus, settled

BITS = 64
SHINGLE_WORDS, MOST_BITS = 4, 4
HASH_SEED = 42
BUCKET_ROWS = 20_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number.

    Words are runs between ASCII white space, with A-Z in lower case; shingles count as often as they occur.
    A text with fewer words than a shingle is one shingle, a text without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    k = min(shingle_words, len(words))
    shingles = map(joined.__getitem__, map(slice, starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=len(words) - k + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any ``radius`` bit positions are all left out by at least one of them.

    Every position gets a vector of radius + 1 bits, and every non-zero vector v makes a mask of the
    positions whose vectors have an odd number of ones in common with v. For at most ``radius`` positions
    there is always a v that is orthogonal to all their vectors. A mask keeps about half of the bits.
    """
    vectors = (1 << (radius + 1)) - 1
    return [
        sum(1 << i for i in range(BITS) if ((1 + i % vectors) & v).bit_count() % 2) for v in range(1, vectors + 1)
    ]


def near_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all unsigned values connected by steps of at most ``radius`` differing bits.

    Compares each value reached with those not reached yet, so a dense group costs little more than one
    pass over it.
    """
    rest, ends = values, ([], [])
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            value = reached.pop()
            near = np.bitwise_count(rest ^ value) <= radius
            if near.any():
                found = rest[near]
                ends[0].append(np.full(len(found), value))
                ends[1].append(found)
                reached.extend(found)
                rest = rest[~near]
    return tuple(np.concatenate(e) if e else np.empty(0, dtype=values.dtype) for e in ends)


def fingerprint_links(fingerprints: DataFrame, radius: int = MOST_BITS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    ``fingerprints`` has one row per distinct value in column ``fingerprint``. A bucket with more than
    ``bucket_rows`` members is split into blocks, and every two blocks are compared in a task of their own.
    """
    def signed(mask: int) -> int:
        return mask - (1 << BITS) if mask >> (BITS - 1) else mask

    value = F.col("fingerprint")
    keys = [
        F.struct(F.lit(i).alias("mask"), value.bitwiseAND(F.lit(signed(m)).cast("long")).alias("key"))
        for i, m in enumerate(covering_masks(radius))
    ]
    members = fingerprints.select("fingerprint", F.inline(F.array(*keys)))
    large = (
        members.groupBy("mask", "key").count().where(F.col("count") > bucket_rows)
        .select("mask", "key", F.ceil(F.col("count") / bucket_rows).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = F.when(F.col("blocks").isNull(), F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                    lambda other: F.struct(F.least(block, other).alias("i"), F.greatest(block, other).alias("j")))
    )
    cell = ["mask", "key", "i", "j"]
    sorted_cells = (
        members.join(large, ["mask", "key"], "left").select("fingerprint", "mask", "key", F.inline(cells))
        .repartition(*cell).sortWithinPartitions(*cell)
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            starts = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1]
            ends = np.r_[starts[1:], len(keys)]
            found = [near_links(values[a:b], radius)
                     for a, b in zip(starts.tolist(), ends.tolist(), strict=True) if b - a > 1]
            a, b = (np.concatenate([f[i] for f in found]) if found else np.empty(0, dtype=np.uint64) for i in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.column_stack([batch.column(c).to_numpy().astype(np.int64) for c in cell])
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            # the last cell of a batch may go on in the next one
            other = np.flatnonzero((keys != keys[-1]).any(axis=1))
            cut = int(other[-1]) + 1 if len(other) else 0
            if cut or (held and (held[-1][0][-1] != keys[0]).any()):
                held.append((keys[:cut], values[:cut]))
                yield links(*(np.concatenate([h[i] for h in held]) for i in (0, 1)))
                held = []
            held.append((keys[cut:], values[cut:]))
        if held:
            yield links(*(np.concatenate([h[i] for h in held]) for i in (0, 1)))

    return sorted_cells.mapInArrow(compare, "a long, b long")


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, radius: int = MOST_BITS,
) -> DataFrame:
    """The group of near copies of every text: (id, fingerprint, component_id).

    Two texts are linked if their fingerprints differ in at most ``radius`` bits, and a group is everything
    that links connect; ``component_id`` is its smallest identifier. ``fingerprint`` is a signed 64-bit
    number. A null text counts as empty, and texts without words share fingerprint 0. A null identifier is
    never the smallest unless its group has no other.
    """

    def make():
        return lambda texts: {"fingerprint": pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())}

    prints = settled(map_texts(docs, id_col, text_col, make, "fingerprint long"))
    # Copies share a fingerprint, so from here on each value is looked at once.
    distinct = settled(prints.groupBy("fingerprint").agg(F.min(column(id_col)).alias("least")))
    roots = connected_components(fingerprint_links(distinct, radius))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(smallest, "root").select(F.col("fingerprint").alias("_print"), "component_id")
    return prints.join(groups, F.col("fingerprint") == F.col("_print")).select(
        column(id_col), "fingerprint", "component_id"
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when each group of near copies keeps its smallest identifier.

    Rows that share an identifier stay or go together; rows without one stay.
    """
    copies = near_copies(docs, id_col, text_col).where(column(id_col) != F.col("component_id"))
    # The input may have any column names, also the one given here.
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    own_id = F.col(plain.columns[docs.columns.index(id_col)])
    gone = copies.select(column(id_col).alias("gone"))
    return plain.join(gone, own_id == F.col("gone"), "left_anti").toDF(*docs.columns)


def document_near_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near copies."""
    found = near_copies(read_corpus(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
