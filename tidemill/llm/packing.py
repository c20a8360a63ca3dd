"""Pack tokenised texts into training sequences of a fixed length.

Which lengths go together depends only on how many pieces of each length there are, so the plan is made
from that histogram, which never has more rows than a sequence has tokens. The plan first fills
sequences exactly: a length is joined by the one, two or three other lengths that add up to the gap it
leaves, as often as all of them are still available. What remains goes to the fullest sequence with room.
Every piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemill.llm.bpe import ChunkCache, fold_texts, load_vocabulary, vocabulary_path
from tidemill.llm.texts import column, map_texts, read_corpus, settled

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = (0).to_bytes(4, "little")

# White space as tokenizer files mean it; Python's own split() also takes the four separators below.
WHITE_SPACE = regex.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def lower_case(text: str) -> str:
    """Lower case letter by letter: a capital sigma does not depend on where it stands."""
    return text.lower() if "Σ" not in text else "".join(map(str.lower, text))


def word_ids(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str = "word_bpe_49k.json"
) -> DataFrame:
    """Token ids of every text under a lower-case word vocabulary, and id 0 behind them: (id, token_ids).

    ``token_ids`` holds little-endian unsigned 32-bit ids. A null text counts as empty: its only id is 0.
    """

    def make():
        bpe = load_vocabulary(vocabulary_path(vocabulary))

        def compute(chunks: list[str]) -> list[bytes]:
            words = [WORDS.findall(lower_case(unicodedata.normalize("NFC", c))) for c in chunks]
            flat = [w.encode() for ws in words for w in ws]
            ids, sizes = bpe.merge(flat) if flat else (np.empty(0), np.empty(0, dtype=np.int64))
            raw, upto = ids.astype("<u4").tobytes(), np.r_[0, 4 * np.cumsum(sizes)]
            ends = upto[np.cumsum([len(ws) for ws in words])].tolist()
            return [raw[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

        def cut(text: str) -> list[str]:
            if any(s in text for s in SEPARATORS):
                return WHITE_SPACE.split(text)
            return text.split()

        cache = ChunkCache(compute, most=500_000)

        def work(texts: list[str]) -> dict[str, pa.Array]:
            ids = fold_texts(texts, bpe, cache, lambda i: i.to_bytes(4, "little"), b"".join, cut)
            return {"token_ids": pa.array([i + END_OF_DOCUMENT for i in ids], pa.binary())}

        return work

    return map_texts(docs, id_col, text_col, make, "token_ids binary")


def cut_pieces(encoded: DataFrame, id_col: str = "doc_id", most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut rows of token ids longer than ``most`` into pieces: (id, piece, start, length, ids_crc32)."""
    total = (F.octet_length("token_ids") / 4).cast("long")
    pieces = F.transform(
        F.sequence(F.lit(0), F.ceil(total / most).cast("int") - 1),
        lambda i: F.struct(
            i.alias("piece"),
            (i.cast("long") * most).alias("start"),
            F.least(F.lit(most).cast("long"), total - i * most).alias("length"),
            F.crc32(F.substring("token_ids", i * (4 * most) + 1, F.lit(4 * most))).alias("ids_crc32"),
        ),
    )
    return encoded.select(column(id_col), F.inline(pieces))


def fill_plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Decide which lengths share a sequence, from the number of pieces of each length.

    Returns (lengths in one sequence, number of such sequences). Every piece is used exactly once.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(*lengths: int) -> None:
        need = Counter(lengths)
        n = min(int(left[length]) // k for length, k in need.items())
        if n:
            plan.append((lengths, n))
            for length, k in need.items():
                left[length] -= n * k

    take(capacity)
    for length in range(capacity - 1, 0, -1):
        gap = capacity - length
        if left[length] and gap <= length:
            take(length, gap)
        for a in range(min(gap - 1, length), (gap - 1) // 2, -1):
            if not left[length]:
                break
            if left[a] and left[gap - a]:
                take(length, a, gap - a)
        for a in range(min(gap - 2, length), (gap - 1) // 3, -1):
            if not left[length]:
                break
            if left[a]:
                b = np.arange(min(gap - a - 1, a), (gap - a - 1) // 2, -1)
                for x in b[(left[b] > 0) & (left[gap - a - b] > 0)].tolist():
                    take(length, a, x, gap - a - x)
    return plan + best_fit({i: int(n) for i, n in enumerate(left) if n}, capacity)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counts: longest pieces first, each into the smallest gap that takes it."""
    gaps: list[int] = []
    open_at: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(lengths: tuple[int, ...], n: int) -> None:
        gap = capacity - sum(lengths)
        if gap not in open_at:
            insort(gaps, gap)
            open_at[gap] = []
        open_at[gap].append((lengths, n))

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = capacity // length
                if n >= each:
                    put((length,) * each, n // each)
                if n % each:
                    put((length,) * (n % each), 1)
                break
            gap = gaps[at]
            lengths, bins = open_at[gap].pop()
            if not open_at[gap]:
                del open_at[gap], gaps[at]
            if bins > n:
                put(lengths, bins - n)
            put((*lengths, length), min(bins, n))
            n -= min(bins, n)
    return [x for group in open_at.values() for x in group]


def slots(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Where the pieces of each length go, sorted by (length, first rank).

    Rows are (length, first rank, first sequence, offset): the pieces from that rank on take that offset in
    one sequence after the other. Their number depends on the plan's patterns, not on the pieces.
    """
    rows, used, sequence = [], Counter(), 0
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, keys: list[str], length_col: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a place in a sequence: its columns, ``sequence_id`` and ``offset``.

    Lengths must lie between 1 and ``capacity``. Pieces fill a sequence without gaps from offset 0.
    ``keys`` are columns that tell pieces apart; equal ones are still packed one by one. The pieces are
    read three times, so a table that is costly to compute should be written first. An empty table
    gives an empty result.
    """
    spark = pieces.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A length may be as common as any: its pieces are numbered in blocks, and each block starts where
    # the blocks before it end.
    placed = pieces.withColumn("_block", F.pmod(F.xxhash64(*map(column, keys)), F.lit(blocks)))
    per_block = settled(placed.groupBy(column(length_col).alias("_length"), "_block").agg(F.count("*").alias("_n")))
    before = Window.partitionBy("_length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_block.select(
        "_length", F.col("_block").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    counts = {r._length: r.n for r in per_block.groupBy("_length").agg(F.sum("_n").alias("n")).collect()}
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    table = slots(fill_plan(counts, capacity))
    in_block = Window.partitionBy("_block", column(length_col)).orderBy(*map(column, keys))
    ranked = placed.withColumn("_rank", F.row_number().over(in_block) - 1).join(
        starts, (column(length_col) == F.col("_length")) & (F.col("_block") == F.col("_of"))
    ).select(*map(column, pieces.columns), (F.col("_before") + F.col("_rank")).alias("_rank"))
    names = [*pieces.columns, "sequence_id", "offset"]
    schema = StructType([*pieces.schema.fields, *(StructField(n, LongType()) for n in names[-2:])])
    first_of = np.searchsorted(table[:, 0], np.arange(capacity + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column(length_col).to_numpy(zero_copy_only=False).astype(np.int64)
            rank = batch.column("_rank").to_numpy(zero_copy_only=False)
            at = np.empty(len(rank), dtype=np.int64)
            for value in np.unique(length):
                own = length == value
                a, b = first_of[value], first_of[value + 1]
                at[own] = a + np.searchsorted(table[a:b, 1], rank[own], side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(table[at, 2] + rank - table[at, 1]), pa.array(table[at, 3])], names=names
            )

    return ranked.mapInArrow(place, schema)


def fewest_sequences(total_tokens: int, capacity: int = SEQUENCE_TOKENS) -> int:
    """No packing can need fewer sequences than this."""
    return math.ceil(total_tokens / capacity)


def packed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents tokenised, cut into pieces and packed into sequences of 2,048 tokens."""
    return pack_documents(read_corpus(spark, root, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenise, cut and pack a table of documents (doc_id, text); see ``word_ids`` and ``pack``."""
    return pack(settled(cut_pieces(word_ids(docs))), keys=["doc_id", "piece"])
