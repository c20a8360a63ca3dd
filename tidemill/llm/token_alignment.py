"""Align the tokens that two tokenizers make of the same texts, and rate each link by how usual it is.

Both tokenizers cut a text into runs of bytes. Where tokens of both end at the same byte, a group ends, and
all tokens of a group are linked with each other. A text is tokenised in full and split at anchors: verified
shared ends with a space-marked token of both vocabularies behind them. The token ids between two anchors
are a window. The same windows come again and again, so their alignment is remembered by their ids.

A link is usual if many documents have the pair of ids linked. The counts are a relation over the whole
corpus. Pairs in more than a fixed part of all occurrences, of which there can only be so many, are known to
every task; all other pairs are joined to their counts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from sentencepiece import SentencePieceProcessor

from tidemill.llm.bpe import ChunkCache, encode_chunks, load_vocabulary, vocabulary_path
from tidemill.llm.texts import column, read_corpus, settled
from tidemill.session import scratch_path

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
# At most this many pairs of ids hold more than one in COMMON_PAIRS of all occurrences.
COMMON_PAIRS = 1 << 19
SINGLE_SPACE = regex.compile(r"(?<=\S) (?=\S)")


def piece_bytes(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    names = map(pieces.id_to_piece, range(pieces.get_piece_size()))
    return [
        bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
        for i, name in enumerate(names)
    ]


def cut_at_spaces(text: str) -> list[str]:
    """A text with a space before it, cut before each single space between words, where no token of either kind crosses."""
    spaced = " " + text
    if "\0" not in text and " ".join(text.split()) == text.replace("\n", " "):
        return spaced.replace(" ", "\0 ").split("\0")[1:]
    starts = [0, *(m.start() for m in SINGLE_SPACE.finditer(spaced)), len(spaced)]
    return [spaced[a:b] for a, b in zip(starts, starts[1:])]


class Aligner:
    """Tokenises texts with both vocabularies and links their tokens.

    A window's bytes and its tuple of ids determine each other, so alignments are remembered by the text of the window.
    """

    def __init__(self, byte_path: str, piece_path: str, most: int = 400_000):
        self.bpe, self.pieces = load_vocabulary(byte_path), SentencePieceProcessor(model_file=piece_path)
        self.tokens = self.bpe.token_bytes, piece_bytes(self.pieces)
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in self.tokens]
        # Every id as it is written inside and at the end of its side of a group.
        self.written = [f"{i}{mark}" for mark in (",", "|", ";") for i in range(max(map(len, self.tokens)))]
        self.written_sizes = np.array([len(w) for w in self.written])
        self.windows = ChunkCache(self._align_windows, most)

    def _tokenise(self, windows: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of all windows end to end and the number of ids of each, for both vocabularies."""
        # The piece tokenizer puts the first space before a text itself.
        pieces = self.pieces.encode([w[1:] for w in windows], num_threads=1)
        return [
            encode_chunks(windows, self.bpe.merge),
            (np.fromiter(chain.from_iterable(pieces), np.int64), np.fromiter(map(len, pieces), np.int64)),
        ]

    def _align_windows(self, windows: list[str]) -> list[tuple[str, bytes, int, int] | None]:
        """For each window the groups as text, the linked pairs and both numbers of tokens; none if it has no anchors.

        Its ends are anchors if the tokens of both kinds give just its bytes: it begins with a space, and so does the next.
        """
        sides, own = self._tokenise(windows), [w.encode() for w in windows]
        if any(b"".join(map(t.__getitem__, ids.tolist())) != b"".join(own) for t, (ids, _) in zip(self.tokens, sides, strict=True)):
            if len(windows) == 1:
                return [None]
            half = len(windows) // 2
            return self._align_windows(windows[:half]) + self._align_windows(windows[half:])
        (a, n_a), (b, n_b) = sides
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        last_a, last_b = np.cumsum(in_a) - 1, np.cumsum(in_b) - 1
        # Each token of the first kind is linked with all of the second kind in its group.
        with_b = in_b[group_a]
        upto = np.cumsum(with_b)
        nth = np.arange(upto[-1]) - np.repeat(upto - with_b, with_b)
        second = b[np.repeat((last_b - in_b + 1)[group_a], with_b) + nth]
        links = (np.repeat(a, with_b) * len(self.tokens[1]) + second).tobytes()
        # The text of all groups: in each, the ids of the first kind before those of the second.
        marks = np.zeros(len(a) + len(b), np.int64)
        marks[last_a], marks[len(a) + last_b] = 1, 2
        order = np.argsort(np.r_[2 * group_a, 2 * group_b + 1], kind="stable")
        written = (np.r_[a, b] + marks * (len(self.written) // 3))[order]
        text, text_upto = "".join(map(self.written.__getitem__, written.tolist())), np.cumsum(self.written_sizes[written])
        tokens_upto, a_upto = np.cumsum(n_a + n_b) - 1, np.cumsum(n_a) - 1
        text_cuts, link_cuts = np.r_[0, text_upto[tokens_upto]].tolist(), np.r_[0, 8 * upto[a_upto]].tolist()
        return [
            (text[i:j], links[k:n], x, y)
            for i, j, k, n, x, y in zip(
                text_cuts[:-1], text_cuts[1:], link_cuts[:-1], link_cuts[1:], n_a.tolist(), n_b.tolist(), strict=True
            )
        ]

    def align(self, windows: list[str]) -> tuple | None:
        """Align one text: token numbers, groups, links and their distinct pairs with how often each comes."""
        aligned = list(map(self.windows.known.__getitem__, windows))
        if None in aligned:
            return None
        groups, links, n_a, n_b = zip(*aligned, strict=True)
        groups, links = "".join(groups)[:-1], np.frombuffer(b"".join(links), np.int64)
        distinct, times = np.unique(links, return_counts=True)
        return sum(n_a), sum(n_b), groups.count(";") + 1, len(links), groups, distinct.tobytes(), times.astype("<i4").tobytes()

    def align_all(self, texts: list[str]) -> list[tuple]:
        """Align several texts."""
        windows = [cut_at_spaces(t) if t else [] for t in texts]
        self.windows.learn(set().union(*windows))
        return [(self.align(w) if w else None) or NO_TOKENS for w in windows]


@functools.lru_cache(maxsize=1)
def load_aligner(byte_path: str, piece_path: str) -> Aligner:
    """The aligner of two tokenizer files, built once in each Python process."""
    return Aligner(byte_path, piece_path)


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"
NO_TOKENS = (0, 0, 0, 0, "", b"", b"")


def align_tokens(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    byte_vocabulary: str = BYTE_VOCABULARY,
    piece_vocabulary: str = PIECE_VOCABULARY,
    at_once: int = 1 << 20,
) -> DataFrame:
    """Align every text: (id, n_a, n_b, n_groups, n_links, groups, pairs, times).

    ``a`` is the byte-level vocabulary, ``b`` the one of pieces. ``groups`` lists the ids of each group in
    order, as in ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds the distinct linked pairs of ids as 64-bit integers,
    the first id times the size of the second vocabulary plus the second id, and ``times`` how often each
    occurs, as 32-bit integers. A text that is null or empty, or whose tokens do not give its own bytes with a
    space before them, has no tokens. Special tokens written in a text are plain text. Every row gives one
    row, repeated rows and null identifiers included.
    """
    slim = docs.select(column(id_col).alias("id"), F.coalesce(column(text_col), F.lit("")).alias("text"))
    added = StructType.fromDDL(ALIGNED)
    schema = StructType([StructField(id_col, slim.schema["id"].dataType), *added.fields])
    types = [pa.int64()] * 4 + [pa.large_string(), pa.large_binary(), pa.large_binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(vocabulary_path(byte_vocabulary), vocabulary_path(piece_vocabulary))

        def made(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
            rows = aligner.align_all(texts)
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)]
            columns[4:] = [c.cast(kind) for c, kind in zip(columns[4:], (pa.string(), pa.binary(), pa.binary()), strict=True)]
            return pa.RecordBatch.from_arrays([ids, *columns], names=schema.names)

        for batch in batches:
            texts, start, size = batch.column("text").to_pylist(), 0, 0
            for i, text in enumerate(texts, 1):
                size += len(text)
                if size >= at_once or i == len(texts):
                    yield made(batch.column("id").slice(start, i - start), texts[start:i])
                    start, size = i, 0

    return slim.mapInArrow(run, schema)


def linked_documents(aligned: DataFrame) -> DataFrame:
    """How many texts have each pair of ids linked: (pair, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(np.frombuffer(b"".join(batch.column("pairs").to_pylist()), np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    return aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame, id_col: str, piece_count: int, common: int = COMMON_PAIRS) -> DataFrame:
    """Rate the links of aligned texts: (id, n_best, count_sum), one row per value of ``id_col``, which must be unique.

    The count of a pair of ids is the number of texts that have it linked. ``count_sum`` adds the counts of all links of a text,
    and ``n_best`` is the number of its links whose count is the highest that their first id has anywhere.
    """
    spark = aligned.sparkSession
    counts = linked_documents(aligned).withColumn("a", F.floor(F.col("pair") / piece_count))
    # One row for each id of the first vocabulary.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("n").alias("most")))
    counts = settled(counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best")))
    least = (counts.agg(F.sum("n")).first()[0] or 0) / common
    is_common = F.col("n") > least
    rows = counts.where(is_common).orderBy("pair").toArrow()
    # The last entry is no pair, so that a search always ends on an entry.
    known = spark.sparkContext.broadcast((
        np.r_[rows["pair"].to_numpy(), -1], np.r_[rows["n"].to_numpy(), 0],
        np.r_[rows["best"].to_numpy(zero_copy_only=False), False].astype(np.int64),
    ))

    def split(batch: pa.RecordBatch) -> Iterator[tuple]:
        keys = known.value[0]
        for pairs, times in zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist(), strict=True):
            pairs, times = np.frombuffer(pairs, np.int64), np.frombuffer(times, "<i4").astype(np.int64)
            at = np.searchsorted(keys[:-1], pairs)
            yield pairs, times, at, keys[at] == pairs

    def add_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, n, best = known.value
        for batch in batches:
            sums = [(int(t[k] @ best[at[k]]), int(t[k] @ n[at[k]])) for _, t, at, k in split(batch)]
            best_sums, count_sums = zip(*sums, strict=True) if sums else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(best_sums, pa.int64()), pa.array(count_sums, pa.int64())], names=["id", "n_best", "count_sum"]
            )

    def list_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = [(p[~k], t[~k]) for p, t, _, k in split(batch)]
            owner = np.repeat(np.arange(len(rare)), [len(p) for p, _ in rare])
            empty = np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(owner)),
                pa.array(np.concatenate([empty, *(p for p, _ in rare)])), pa.array(np.concatenate([empty, *(t for _, t in rare)])),
            ], names=["id", "pair", "times"])

    slim = aligned.select(column(id_col).alias("id"), "pairs", "times")
    id_type = slim.schema["id"]
    sums = StructType([id_type, *StructType.fromDDL("n_best long, count_sum long").fields])
    listed = StructType([id_type, *StructType.fromDDL("pair long, times long").fields])
    rare = slim.mapInArrow(list_rare, listed).join(counts.where(~is_common), "pair").select(
        "id", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum")
    )
    rated = slim.mapInArrow(add_common, sums).unionByName(rare).groupBy("id")
    return rated.agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")).withColumnRenamed("id", id_col)


def alignment_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", common: int = COMMON_PAIRS) -> DataFrame:
    """Token numbers, links with their ratings and a digest of the groups for every text."""
    spark = docs.sparkSession
    path = scratch_path(spark, "token-alignment")
    aligned = align_tokens(docs.select(column(id_col).alias("doc"), column(text_col).alias("text")), "doc", "text")
    aligned.select(
        F.monotonically_increasing_id().alias("row"), "doc", "n_a", "n_b", "n_groups", "n_links", "pairs", "times",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
    ).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    pieces = SentencePieceProcessor(model_file=vocabulary_path(PIECE_VOCABULARY)).get_piece_size()
    return stored.drop("pairs", "times").join(rate_links(stored, "row", pieces, common), "row").select(
        F.col("doc").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def document_alignments_job(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how usual their links are in the corpus."""
    return alignment_digests(read_corpus(spark, root, "documents"))
