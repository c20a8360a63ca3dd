"""Score texts with a stupid-backoff language model that is counted on the corpus itself.

A word is as likely as its share of all words that follow the same first word; a pair never seen elsewhere
backs off to a fixed part of the second word's own share. What a document says about itself is no
evidence: its own occurrences are taken out of a pair's count before it is scored, so a text scores well
only if other documents read like it.

The model has every word and every pair of the corpus. The pairs of each text are dealt out by key to parts, packed into one row for
each part, counted where they meet and summed per document. Words are known by a hash of 63 bits, so no task needs the
vocabulary. Two bounded tables that every task holds keep the parts even and the keys short: frequent words go by a small
number, and pairs of two very frequent words, which nearly every document has, are counted apart. Any other pair has at most the
share of the corpus that its rarer word has. A pair with a hashed word is dealt out by that word and so meets the word's own count.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain, groupby, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from tidemill.llm.texts import column, read_corpus, settled

BACKOFF = 0.4
# Keys of words: by frequency from FIRST_WORD on for frequent words, a negative hash for all others.
# TEXT_START stands before the first word of a text.
NO_WORD, TEXT_START, FIRST_WORD = 0, 1, 2
NUMBERED_WORDS = 1 << 16
FREQUENT_WORDS = 1 << 9
MIX = np.int64(0x1E3779B97F4A7C17)
# Texts are looked at in runs of about this many characters, so that short texts share their array operations.
RUN_CHARS = 1 << 20
# A task holds the pairs of one part at a time, which come from about this many words of the corpus.
PART_WORDS, LEAST_PARTS = 1 << 21, 1 << 6


def split_words(text: str) -> list[str]:
    """The words of a text: lower-case runs between white space."""
    return text.lower().split()


def runs(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in runs of about ``RUN_CHARS`` characters; a longer text is not cut."""
    ends = accumulate(map(len, texts))
    for _, run in groupby(zip(texts, ends, strict=True), key=lambda t: t[1] // RUN_CHARS):
        yield [text for text, _ in run]


def hash_words(words: np.ndarray) -> np.ndarray:
    """A negative number for each word, the same in every process."""
    return (pd.util.hash_array(words, categorize=False) | np.uint64(1 << 63)).view(np.int64)


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word occurs in all texts: (word, n), with words as their hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(chain.from_iterable(map(split_words, batch.column("text").to_pylist())))
            words = hash_words(np.array(list(found), dtype=object))
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(found.values(), pa.int64())], names=["word", "n"])

    texts = docs.select(column(text_col).alias("text")).where("text is not null")
    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordKeys:
    """The keys of words, and how often each numbered word occurs."""

    def __init__(self, top: list[tuple[int, int]], total: int, texts: int):
        by_hash = sorted((word, i) for i, (word, _) in enumerate(top, FIRST_WORD))
        # The last entry is no hash, so that a search always ends on an entry.
        self.hashes, self.numbers = np.array([*by_hash, (0, 0)], dtype=np.int64).T.copy()
        self.counts = np.array([1, texts, *(n for _, n in top)], dtype=np.int64)
        self.total = total
        self.met: dict[str, int] = {}

    def keys(self, words: list[str]) -> np.ndarray:
        """The key of each word; numbered words are remembered once met."""
        keys = np.fromiter(map(self.met.get, words, repeat(0)), dtype=np.int64, count=len(words))
        new = np.flatnonzero(keys == 0)
        if len(new):
            names = np.array([words[i] for i in new], dtype=object)
            hashes = hash_words(names)
            at = np.searchsorted(self.hashes, hashes)
            numbered = self.hashes[at] == hashes
            keys[new] = np.where(numbered, self.numbers[at], hashes)
            self.met.update(zip(names[numbered].tolist(), self.numbers[at[numbered]].tolist(), strict=True))
        return keys

    def pairs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many words each text has, the keys of all words, and before them of the words they follow."""
        words = [split_words(text) for text in texts]
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        second = self.keys(list(chain.from_iterable(words)))
        first = np.r_[TEXT_START, second[:-1]][: len(second)]
        first[(np.cumsum(sizes) - sizes)[sizes > 0]] = TEXT_START
        return sizes, first, second


def is_frequent(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether both words of a pair are very frequent."""
    return (first >= 0) & (first < FREQUENT_WORDS) & (second >= 0) & (second < FREQUENT_WORDS)


def learn_words(counts: DataFrame, texts: int) -> WordKeys:
    """Number the frequent words.

    Words are taken by frequency until they no longer fit; words about as frequent as the first that does
    not fit go by their hashes with it, so that only the chosen ones reach the driver.
    """
    levelled = counts.withColumn("level", F.floor(F.log("n") * 50))
    levels = levelled.groupBy("level").agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    least, room = 0, NUMBERED_WORDS - FIRST_WORD
    for row in sorted(levels, key=lambda r: -r.level):
        room -= row.words
        if room < 0:
            least = row.level + 1
            break
    top = levelled.where(F.col("level") >= least).collect()
    return WordKeys(sorted(((r.word, r.n) for r in top), key=lambda w: (-w[1], w[0])), sum(r.n for r in levels), texts)


def frequent_pair_counts(docs: DataFrame, text_col: str, words: Broadcast) -> np.ndarray:
    """How often each pair of very frequent words occurs in all texts, by the numbers of both."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(FREQUENT_WORDS**2, dtype=np.int64)
        for batch in batches:
            for run in runs(batch.column("text").to_pylist()):
                _, first, second = words.value.pairs(run)
                often = is_frequent(first, second)
                np.add.at(sums, first[often] * FREQUENT_WORDS + second[often], 1)
        found = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums[found])], names=["pair", "n"])

    texts = docs.select(column(text_col).alias("text")).where("text is not null")
    rows = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(FREQUENT_WORDS**2, dtype=np.int64)
    table[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return table.reshape(FREQUENT_WORDS, FREQUENT_WORDS)


def binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Values cut at ``ends``, each piece as the bytes of its values."""
    offsets = np.r_[0, ends].astype(np.int32) * np.int32(values.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def pack_pairs(ids: pa.Array, sizes: np.ndarray, first: np.ndarray, second: np.ndarray, parts: int) -> dict[str, pa.Array]:
    """All pairs of some texts but the very frequent ones, as one row for each part that they are dealt to.

    An entry is a pair of numbered words, or a hashed word between its neighbours. A pair of two hashed words is so given twice,
    once for each of them.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    after = np.r_[second[1:], TEXT_START][: len(second)]
    after[(np.cumsum(sizes) - 1)[sizes > 0]] = TEXT_START
    hashed = second < 0
    at = np.flatnonzero(hashed | ((first >= 0) & ~is_frequent(first, second)))
    hashed, text = hashed[at], text[at]
    word = np.where(hashed, second[at], NO_WORD)
    near = np.stack([first[at], np.where(hashed, after[at], second[at])], axis=1)
    part = ((np.where(hashed, word, near[:, 0] * NUMBERED_WORDS + near[:, 1]) * MIX >> 32) % parts).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    part, text, word, near, hashed = part[order], text[order], word[order], near[order], hashed[order]
    used, ends = np.unique(part, return_counts=True)
    ends = np.cumsum(ends)
    # Entries of one text stay together, so that its identifier travels once for each part.
    starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (text[1:] != text[:-1])][: len(part)])
    texts = np.searchsorted(starts, ends)
    far = np.cumsum(np.r_[0, (near < 0).sum(axis=1)])
    return {
        "part": pa.array(used.astype(np.int32)),
        "ids": pa.ListArray.from_arrays(pa.array(np.r_[0, texts].astype(np.int32)), ids.take(pa.array(text[starts]))),
        "entries": binaries(np.diff(np.r_[starts, len(part)]).astype(np.uint32), texts),
        "hashed": binaries(hashed, ends),
        "words": binaries(word[hashed], np.cumsum(np.r_[0, hashed])[ends]),
        "near": binaries(np.maximum(near, NO_WORD).astype(np.uint16).ravel(), 2 * ends),
        "far": binaries(near[near < 0], far[ends]),
    }


def score_frequent(
    sizes: np.ndarray, first: np.ndarray, second: np.ndarray, counts: np.ndarray, logs: np.ndarray, back: float
) -> tuple[np.ndarray, ...]:
    """What each text gets for its numbered words and its pairs of very frequent words: n_words, seen, score."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    often = is_frequent(first, second)
    found, n = np.unique((text[often] * FREQUENT_WORDS + first[often]) * FREQUENT_WORDS + second[often], return_counts=True)
    of, one, two = found // FREQUENT_WORDS**2, found // FREQUENT_WORDS % FREQUENT_WORDS, found % FREQUENT_WORDS
    elsewhere = counts[one, two] - n
    n = np.where(elsewhere > 0, n, 0)
    gain = n * (np.log(np.maximum(elsewhere, 1)) - logs[one] - logs[two] - back)
    numbered = second >= 0

    def total(of: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(of, weights=values, minlength=len(sizes))

    return sizes, total(of, n).astype(np.int64), total(text[numbered], logs[second[numbered]]) + sizes * back + total(of, gain)


def unpack_pairs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of a part: position of the text among all identifiers, hashed word, and its neighbours or the pair."""

    def values(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(rows[name].to_pylist()), dtype=kind)

    entries, hashed = values("entries", np.uint32), values("hashed", np.bool_)
    word = np.full(len(hashed), NO_WORD, dtype=np.int64)
    word[hashed] = values("words", np.int64)
    near = values("near", np.uint16).astype(np.int64)
    near[near == NO_WORD] = values("far", np.int64)
    return np.repeat(np.arange(len(entries)), entries), word, near.reshape(-1, 2)


def score_pairs(text: np.ndarray, word: np.ndarray, near: np.ndarray, texts: int, logs: np.ndarray, back: float) -> tuple[np.ndarray, np.ndarray]:
    """What each text gets for its hashed words and for its pairs that other texts have too: seen, score."""
    plain, hashed = np.flatnonzero(word == NO_WORD), np.flatnonzero(word)
    _, which, times = np.unique(word[hashed], return_inverse=True, return_counts=True)
    alone = np.log(times)[which]
    follows = near[hashed, 1] != TEXT_START
    after = hashed[follows]
    one, two, before, behind = near[plain, 0], near[plain, 1], near[hashed, 0], near[after, 1]
    # A pair of two hashed words has its count with the second; its entry with the first only brings the count of that word.
    rest = behind < 0
    known = np.concatenate([
        logs[one] + logs[two] + back,
        np.where(before < 0, 0.0, logs[np.maximum(before, NO_WORD)]) + alone + back,
        np.where(rest, 0.0, logs[np.maximum(behind, NO_WORD)] + back) + alone[follows],
    ])
    rest = np.r_[np.zeros(len(plain) + len(hashed), dtype=bool), rest]
    keys = np.concatenate([one * NUMBERED_WORDS + two, word[hashed] * MIX + before, (word[after] * MIX + behind) * MIX])
    _, at, pair, total = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    found, n = np.unique(pair * texts + np.concatenate([text[plain], text[hashed], text[after]]), return_counts=True)
    pair, of = np.divmod(found, max(texts, 1))
    elsewhere = total[pair] - n
    kept = elsewhere > 0
    at, of, n, elsewhere = at[pair[kept]], of[kept], n[kept], elsewhere[kept]
    gain = n * (np.where(rest[at], 0.0, np.log(elsewhere)) - known[at])
    seen = np.bincount(of, weights=np.where(rest[at], 0, n), minlength=texts)
    return seen, np.bincount(of, weights=gain, minlength=texts) + np.bincount(text[hashed], weights=alone, minlength=texts)


def text_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", backoff: float = BACKOFF) -> DataFrame:
    """The likelihood of every text: (id, n_words, seen_words, log_likelihood, mean_log_likelihood).

    Logarithms are natural; ``seen_words`` counts the words that follow their predecessor in another
    document too. A null text, or one without words, has 0 words, likelihood 0 and a null mean. Every row is
    evidence for the others, copies included. Rows with the same identifier, or with none, are parts of one
    document and give one result.
    """
    every_word = settled(word_counts(docs, text_col))
    words = docs.sparkSession.sparkContext.broadcast(learn_words(every_word, docs.where(column(text_col).rlike(r"\S")).count()))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_pair_counts(docs, text_col, words))
    total = max(words.value.total, 1)
    logs = np.log(np.maximum(words.value.counts, 1))
    back = math.log(backoff) - math.log(total)
    parts = min(max(LEAST_PARTS, total // PART_WORDS), 1 << 16)
    texts = docs.select(column(id_col).alias("id"), F.coalesce(column(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType
    packed = StructType([
        StructField("part", IntegerType()), StructField("ids", ArrayType(id_type)),
        *(StructField(name, BinaryType()) for name in ("entries", "hashed", "words", "near", "far", "scores")),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            for run in runs(batch.column("text").to_pylist()):
                own, ids = ids.slice(0, len(run)), ids.slice(len(run))
                sizes, first, second = words.value.pairs(run)
                # What a text gets without any other text's pairs travels along, so that texts are taken apart once.
                scores = np.stack(score_frequent(sizes, first, second, frequent.value, logs, back), axis=1).astype(np.float64)
                alone = {
                    "part": pa.array([len(second) % parts], pa.int32()), "ids": pa.ListArray.from_arrays([0, len(own)], own),
                    "scores": pa.array([scores.tobytes()]),
                }
                for columns in (alone, pack_pairs(own, sizes, first, second, parts)):
                    missing = pa.nulls(len(columns["part"]), pa.binary())
                    yield pa.RecordBatch.from_arrays([columns.get(name, missing) for name in packed.names], names=packed.names)

    def score(part: pa.Table) -> pa.Table:
        alone, pairs = (part.filter(test(part["scores"])) for test in (pc.is_valid, pc.is_null))
        alone_ids, pair_ids = (rows["ids"].combine_chunks().flatten() for rows in (alone, pairs))
        seen, gained = score_pairs(*unpack_pairs(pairs), len(pair_ids), logs, back)
        found = np.flatnonzero((seen > 0) | (gained != 0))
        scores = np.frombuffer(b"".join(alone["scores"].to_pylist())).reshape(-1, 3)
        n_words, seen, gained = np.concatenate([scores, np.stack([np.zeros(len(found)), seen[found], gained[found]], axis=1)]).T
        return pa.table({
            "id": pa.chunked_array([alone_ids, pair_ids.take(pa.array(found))]),
            "n_words": n_words.astype(np.int64), "seen": seen.astype(np.int64), "score": np.ascontiguousarray(gained),
        })

    fields = StructType.fromDDL("n_words long, seen long, score double").fields
    scored = texts.mapInArrow(pack, packed).groupBy("part").applyInArrow(score, StructType([StructField("id", id_type), *fields]))
    return scored.groupBy("id").agg(
        F.sum("n_words").alias("n_words"), F.sum("seen").alias("seen_words"), F.sum("score").alias("log_likelihood")
    ).withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))).withColumnRenamed("id", id_col)


def document_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """How much every document reads like the rest of the corpus."""
    return text_scores(read_corpus(spark, root, "documents"))
