"""Find licence names and texts in documents, also where a text was changed in places.

All templates go into one suffix automaton of words. A document is read word by word through it, which gives
at every word the longest run ending there that stands in some template. A name counts wherever a run
ends with all of its words. For whole texts, long runs that come in the template's order, close to each other,
are chained into a span; it counts if it covers enough of the template.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.license_texts import NAMES, TEXTS
from tidemill.llm.texts import map_texts, read_corpus

# Letters A-Z in lower case; signs, white space and control characters end a word. Bytes of other characters stay.
WORD_BYTES = bytes(
    b if chr(b).isdigit() or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)
# Runs of fewer words say nothing about a long text.
SHORTEST_RUN = 4
# Words that may stand between two runs of one span, and the part of a text that a span has to cover.
WIDEST_GAP, LEAST_COVER = 30, 0.5
BASE_NAMES = 4


def split_words(text: str, block: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists for parts of about ``block`` bytes."""
    data = text.encode().translate(WORD_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + block)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


@dataclass(frozen=True)
class Span:
    """Words ``first`` to ``last`` of a document that cover a part of a template."""

    template: int
    first: int
    last: int
    cover: float


class SuffixAutomaton:
    """All runs of words in a set of templates; state 0 is the empty run."""

    def __init__(self, templates: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        places: list[list[tuple[int, int]]] = [[]]
        for t, words in enumerate(templates):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._extend(last, word, places)
                places[last].append((t, end))
        # A run stands wherever a longer run stands that ends with it.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.link[state]:
                places[self.link[state]] += places[state]
        self.places = places

    def _extend(self, last: int, word: bytes, places: list) -> int:
        """The state of the run that ``word`` makes of the last one."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, known, word, places)
        new = self._add({}, 0, self.length[last] + 1, places)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[new] = known if exact else self._split(last, known, word, places)
        return new

    def _add(self, following: dict[bytes, int], link: int, length: int, places: list) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        places.append([])
        return len(self.link) - 1

    def _split(self, last: int, state: int, word: bytes, places: list) -> int:
        """Give the shorter runs of a state, those that also stand elsewhere, a state of their own."""
        new = self._add(dict(self.next[state]), self.link[state], self.length[last] + 1, places)
        self.link[state] = new
        while last >= 0 and self.next[last].get(word) == state:
            self.next[last][word] = new
            last = self.link[last]
        return new

    def read(self, words: Iterable[bytes], state: int = 0, length: int = 0) -> Iterator[tuple[int, int]]:
        """After each word, the state and the length of the longest run that ends there."""
        following, link, lengths = self.next, self.link, self.length
        for word in words:
            while state and word not in following[state]:
                state = link[state]
                length = lengths[state]
            to = following[state].get(word)
            state, length = (0, 0) if to is None else (to, length + 1)
            yield state, length


class LicenseScanner:
    """Names and long texts to look for."""

    def __init__(self, names: list[str], texts: list[str]):
        templates = [[w for part in split_words(t) for w in part] for t in [*names, *texts]]
        self.sizes = [len(t) for t in templates]
        self.automaton = SuffixAutomaton(templates)
        self.places = [[(t, end) for t, end in places if t >= len(names)] for places in self.automaton.places]
        # The names that the longest run of each state ends with, each with its number of words.
        self.names = [tuple(self._names_at(state, len(names))) for state in range(len(self.places))]

    def _names_at(self, state: int, count: int) -> Iterator[tuple[int, int]]:
        while state > 0:
            size = self.automaton.length[state]
            yield from ((t, end) for t, end in self.automaton.places[state] if t < count and end == size == self.sizes[t])
            state = self.automaton.link[state]

    def scan(self, text: str) -> tuple[int, list[Span]]:
        """The number of words of a text and all spans in it, names before texts and by place."""
        spans: list[Span] = []
        runs: list[tuple[int, int, int]] = []
        at = state = length = 0
        names, shortest = self.names, SHORTEST_RUN
        for words in split_words(text):
            for state_now, length_now in self.automaton.read(words, state, length):
                if length >= shortest and length_now <= length:
                    runs.append((at, length, state))
                state, length = state_now, length_now
                at += 1
                if length > 1 and names[state]:
                    spans += [Span(t, at - size, at - 1, 1.0) for t, size in names[state] if size <= length]
        if length >= shortest:
            runs.append((at, length, state))
        return at, sorted(spans, key=lambda s: (s.first, s.template)) + self._chain(runs)

    def _chain(self, runs: list[tuple[int, int, int]]) -> list[Span]:
        """Join runs (end in the document, length, state) into spans of long texts."""
        by_text: dict[int, list[tuple[int, int, int]]] = {}
        for end, length, state in runs:
            for t, place in self.places[state]:
                by_text.setdefault(t, []).append((end, place, length))
        spans = []
        for t, parts in sorted(by_text.items()):
            # For each run, the most words covered by a chain that ends with it, and where that chain starts.
            chains: list[tuple[int, int]] = []
            oldest = 0
            for i, (end, place, length) in enumerate(parts):
                best = (length, end - length)
                while parts[oldest][0] + WIDEST_GAP < end - self.sizes[t]:
                    oldest += 1
                for k in range(oldest, i):
                    end_k, place_k, _ = parts[k]
                    if end_k < end and place_k < place and end - length - end_k <= WIDEST_GAP:
                        fresh = min(length, end - end_k, place - place_k)
                        best = max(best, (chains[k][0] + fresh, chains[k][1]))
                chains.append(best)
            taken: list[tuple[int, int]] = []
            for (cover, start), (end, _, _) in sorted(zip(chains, parts, strict=True), key=lambda c: (-c[0][0], c[1])):
                if cover < LEAST_COVER * self.sizes[t]:
                    break
                if all(end <= a or start >= b for a, b in taken):
                    taken.append((start, end))
                    spans.append(Span(t, start, end - 1, min(1.0, cover / self.sizes[t])))
        return sorted(spans, key=lambda s: (s.first, s.template))


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    names: list[tuple[str, str]] = NAMES,
    texts: list[tuple[str, str]] = TEXTS,
) -> DataFrame:
    """The licences of every document: (id, n_words, spans).

    ``spans`` lists (template, label, first_word, last_word, cover): ``template`` is the place in ``names`` followed by ``texts``,
    words count from 0, and ``cover`` is the part of the template that the span has. A null text counts as empty; texts without
    words have no spans. Every row gives one row, repeated rows and null identifiers included.
    """
    labels = [label for label, _ in [*names, *texts]]
    kind = pa.list_(pa.struct([("template", pa.int32()), ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("cover", pa.float64())]))

    def make():
        scanner = LicenseScanner([n for _, n in names], [t for _, t in texts])

        def work(rows: list[str]) -> dict[str, pa.Array]:
            found = [scanner.scan(text) for text in rows]
            spans = [
                [{"template": s.template, "label": labels[s.template], "first_word": s.first, "last_word": s.last, "cover": s.cover} for s in own]
                for _, own in found
            ]
            return {"n_words": pa.array([n for n, _ in found], pa.int64()), "spans": pa.array(spans, kind)}

        return work

    fields = "n_words long, spans array<struct<template int, label string, first_word long, last_word long, cover double>>"
    return map_texts(docs, id_col, text_col, make, fields)


def document_licenses_job(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names or quotes, with the places of the four commonest names."""
    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    base = F.filter("spans", lambda s: s["template"] < BASE_NAMES)
    starts = F.transform("base", lambda s: s["first_word"])
    return scan_licenses(read_corpus(spark, root, "documents")).withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0)).alias("score"),
    )
