"""Tell the language of texts with piece probabilities, summed over all ways to cut a word.

The pieces come from a fixed public vocabulary. Each language has its own probability for every piece, and
the probability of a word is the sum over all its segmentations into pieces, found by one pass over the
word from left to right. A text belongs to the language that makes its words most likely.
"""

from __future__ import annotations

import functools
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.bpe import vocabulary_path
from tidemill.llm.texts import column, map_texts, read_corpus

UNDETERMINED = "und"
LETTERS = regex.compile(r"\p{L}+")
WORD_START = "▁"
SMOOTHING = 0.1
UNKNOWN_LETTER = np.log(1e-9)
WORDS_AT_ONCE = 20_000


class PieceVocabulary:
    """The pieces of a tokenizer model and the places where they occur in words."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        self.size = len(pieces)
        self.lengths = np.array([*map(len, pieces), 1], dtype=np.int64)
        self.matcher = ahocorasick.Automaton()
        for i, piece in enumerate(pieces):
            self.matcher.add_word(piece, i)
        self.matcher.make_automaton()


@functools.lru_cache(maxsize=2)
def load_pieces(path: str) -> PieceVocabulary:
    """The vocabulary of a model file, read once in each Python process."""
    return PieceVocabulary(path)


class Segmentations:
    """All ways to cut some words into pieces, as edges between letter positions.

    Besides the pieces, every single letter has an edge of its own (the piece after the last), so that
    any word can be cut.
    """

    def __init__(self, words: list[str], vocabulary: PieceVocabulary):
        text = "".join(f"{WORD_START}{w}\n" for w in words)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
        self.last = np.cumsum(sizes) - 1
        self.first = self.last - sizes + 1
        self.nodes = len(text)
        found = np.fromiter(chain.from_iterable(vocabulary.matcher.iter(text)), dtype=np.int64).reshape(-1, 2)
        letter = np.ones(self.nodes, dtype=bool)
        letter[self.last] = False
        single = np.flatnonzero(letter)
        piece = np.r_[found[:, 1], np.full(len(single), vocabulary.size)]
        end = np.r_[found[:, 0], single]
        order = np.argsort(end, kind="stable")
        self.piece, self.end = piece[order], end[order] + 1
        self.start = self.end - vocabulary.lengths[self.piece]
        self.word = np.repeat(np.arange(len(words)), sizes)[self.start]

    def totals(self, weights: np.ndarray, backward: bool = False) -> np.ndarray:
        """Log of the summed probability of all paths from a word's start to each position.

        ``weights`` has the log probability of each edge, in one column per language. With ``backward``
        the paths lead from each position to the word's end.
        """
        source, target = (self.end, self.start) if backward else (self.start, self.end)
        origin = self.last if backward else self.first
        step = np.abs(target - origin[self.word])
        order = np.lexsort((target, step)) if backward else np.argsort(step.astype(_narrow(step)), kind="stable")
        source, target, step, weights = source[order], target[order], step[order], weights[order]
        sums = np.full((self.nodes, weights.shape[1]), -np.inf)
        sums[origin] = 0
        groups = np.r_[np.flatnonzero(np.r_[True, np.diff(step) != 0]), len(step)].tolist()
        for a, b in zip(groups[:-1], groups[1:], strict=True):
            paths, to = sums[source[a:b]] + weights[a:b], target[a:b]
            starts = np.flatnonzero(np.r_[True, np.diff(to) != 0])
            most = np.maximum.reduceat(paths, starts, axis=0)
            scaled = np.exp(paths - np.repeat(most, np.diff(np.r_[starts, b - a]), axis=0))
            sums[to[starts]] = most + np.log(np.add.reduceat(scaled, starts, axis=0))
        return sums


def _narrow(values: np.ndarray) -> type:
    """Integers of 16 bits sort much faster than wider ones."""
    return np.int16 if not len(values) or values.max() < 1 << 15 else np.int64


def letter_words(chunk: str) -> list[str]:
    """The runs of letters in a lower-case chunk of text."""
    return [chunk] if chunk.isalpha() else LETTERS.findall(chunk)


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of every piece (rows, the last for an unknown letter) in every language (columns)."""

    languages: tuple[str, ...]
    weights: np.ndarray
    vocabulary: str


def learn_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", vocabulary: str = "piece_bpe_32k.model",
    rows_per_language: int = 2_000,
) -> LanguageModel:
    """Learn piece probabilities from a bounded sample of the rows with a language.

    A language with more than ``rows_per_language`` rows gives about that many, chosen by a hash of their
    text, so that the cost of learning does not grow with the corpus.

    Every word counts for the pieces of all its segmentations, in proportion to their probability when
    all pieces are equally likely, which favours long pieces. Tasks send at most one number for each piece
    and language, and so does the result that reaches the driver.
    """
    labelled = docs.where(column(lang_col).isNotNull()).select(
        column(lang_col).alias("lang"), F.coalesce(column(text_col), F.lit("")).alias("text")
    )
    share = F.lit(0.0)
    for row in labelled.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == row["lang"], rows_per_language / row["count"]).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(vocabulary_path(vocabulary))
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(pieces.size + 1))
        chunks: dict[str, Counter] = defaultdict(Counter)

        def settle() -> None:
            for lang, counted in chunks.items():
                words = Counter()
                for chunk, n in counted.items():
                    for word in letter_words(chunk):
                        words[word] += n
                every = list(words)
                for at in range(0, len(every), WORDS_AT_ONCE):
                    some = every[at : at + WORDS_AT_ONCE]
                    cuts = Segmentations(some, pieces)
                    flat = np.where(cuts.piece < pieces.size, -np.log(pieces.size), UNKNOWN_LETTER)[:, None]
                    forward, backward = cuts.totals(flat)[:, 0], cuts.totals(flat, backward=True)[:, 0]
                    share = np.exp(forward[cuts.start] + flat[:, 0] + backward[cuts.end] - forward[cuts.last][cuts.word])
                    times = np.array([words[w] for w in some], dtype=float)
                    sums[lang] += np.bincount(cuts.piece, share * times[cuts.word], minlength=pieces.size + 1)
            chunks.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                chunks[lang].update(text.lower().split())
            if sum(map(len, chunks.values())) > 500_000:
                settle()
        settle()
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])], names=["lang", "piece", "n"]
            )

    counts = chosen.mapInArrow(expected, "lang string, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    languages = tuple(sorted(table["lang"].unique()))
    size = load_pieces(vocabulary_path(vocabulary)).size
    n = np.full((size + 1, len(languages)), SMOOTHING)
    for i, lang in enumerate(languages):
        own = table[table["lang"] == lang]
        n[own["piece"], i] += own["n"]
    weights = np.log(n / n.sum(axis=0))
    weights[size] = UNKNOWN_LETTER
    return LanguageModel(languages, weights, vocabulary)


class WordScores:
    """Log probability of chunks of text in every language, remembered up to a number of chunks."""

    def __init__(self, model: LanguageModel, most: int = 500_000):
        self.model, self.most = model, most
        self.pieces = load_pieces(vocabulary_path(model.vocabulary))
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = np.empty((self.most, len(self.model.languages) + 1))

    def learn(self, chunks: set[str]) -> None:
        """Score the chunks not known yet; the last column counts their words."""
        new = [c for c in chunks if c not in self.rows]
        if len(self.rows) + len(new) > self.most and self.rows:
            self.forget()
            new = list(chunks)
        if len(new) > len(self.table):
            self.table = np.empty((len(new), self.table.shape[1]))
        for at in range(0, len(new), WORDS_AT_ONCE):
            words = [letter_words(c) for c in new[at : at + WORDS_AT_ONCE]]
            owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
            block = np.zeros((len(words), self.table.shape[1]))
            if len(owner):
                cuts = Segmentations([w for ws in words for w in ws], self.pieces)
                logs = cuts.totals(self.model.weights[cuts.piece])[cuts.last]
                np.add.at(block, owner, np.column_stack([logs, np.ones(len(owner))]))
            self.table[len(self.rows) + at : len(self.rows) + at + len(words)] = block
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))

    def texts(self, texts: list[str], at_once: int = 1 << 20) -> np.ndarray:
        """The summed scores of each text, taken in slices of about ``at_once`` characters."""
        sums = np.zeros((len(texts), self.table.shape[1]))
        group: list[tuple[int, list[str]]] = []
        size = 0
        for i, text in enumerate(texts):
            start = 0
            while start < len(text):
                stop = min(start + at_once, len(text))
                while stop < len(text) and not text[stop].isspace():
                    stop += 1
                group.append((i, text[start:stop].lower().split()))
                size += stop - start
                start = stop
                if size >= at_once:
                    self._add(group, sums)
                    group, size = [], 0
        self._add(group, sums)
        return sums

    def best(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The most likely language of each text, by position, and its probability; 0 if there is none."""
        if not self.model.languages:
            return np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
        sums = self.texts(texts)
        logs, words = sums[:, :-1], sums[:, -1]
        likely = np.exp(logs - logs.max(axis=1, keepdims=True, initial=-np.inf))
        return logs.argmax(axis=1), np.where(words > 0, 1 / likely.sum(axis=1), 0.0)

    def _add(self, group: list[tuple[int, list[str]]], sums: np.ndarray) -> None:
        self.learn(set().union(*(chunks for _, chunks in group)))
        row = self.rows.__getitem__
        for i, chunks in group:
            sums[i] += self.table[np.fromiter(map(row, chunks), dtype=np.int64, count=len(chunks))].sum(axis=0)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The most likely language of every text: (id, lang_pred, score).

    ``score`` is the probability of that language if all are equally common beforehand. A text that is null
    or has no letter, and any text if the model knows no language, gives ``und`` with score 0. Languages
    that are equally likely go by name.
    """

    def make():
        scores = WordScores(model)

        def work(texts: list[str]) -> dict[str, pa.Array]:
            best, score = scores.best(texts)
            return {
                "lang_pred": pa.array([model.languages[b] if s else UNDETERMINED for b, s in zip(best, score, strict=True)], pa.string()),
                "score": pa.array(score),
            }

        return work

    return map_texts(docs, id_col, text_col, make, "lang_pred string, score double")


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", least_score: float = 0.5
) -> DataFrame:
    """The rows of ``docs`` whose text has a language that the model is at least ``least_score`` sure of."""
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(model)
        for batch in batches:
            _, score = scores.best([t or "" for t in batch.column(at).to_pylist()])
            yield batch.filter(pa.array((score > 0) & (score >= least_score)))

    return plain.mapInArrow(keep, plain.schema).toDF(*docs.columns)


def document_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from a model that has not seen the held-out quarter of them."""
    docs = read_corpus(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
