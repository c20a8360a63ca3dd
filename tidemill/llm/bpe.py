"""Byte-pair vocabularies and exact merging of many words at once.

The words of a batch lie end to end in one ragged array of symbols. A round looks up the rank of
every adjacent pair, finds each word's lowest rank, and merges all occurrences of that pair in all
words together. Merging a pair only creates pairs of higher rank, so a round does what a word-by-word
encoder would do in several steps, and the number of rounds is bounded by the merges of one word.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import regex

NO_MERGE = np.iinfo(np.int32).max

# Words as byte-level BPE splits them: contractions, then letters, digits or other signs with at
# most one leading space, then white space.
BYTE_LEVEL_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def vocabulary_path(name: str) -> str:
    """The path of a tokenizer file: as given if it has a folder, else inside TOKENIZER_DIR."""
    return name if os.path.dirname(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others take code points from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class BpeVocabulary:
    """Symbols, merges and special tokens of a tokenizer file in JSON form."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], dtype=np.int64)
        self.final = np.array([vocab[c + suffix] for c in characters], dtype=np.int64)
        self.size = 1 + max(max(vocab.values()), *(t["id"] for t in spec["added_tokens"]))
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], dtype=np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], dtype=np.int64)
        self.merged = np.array(
            [vocab[a.removesuffix(suffix) + b if suffix else a + b] for a, b in pairs], dtype=np.int64
        )
        self._tables = _rank_tables(self.left * self.size + self.right)
        as_byte = {c: b for b, c in enumerate(characters)}
        self.token_bytes: list[bytes] = [b""] * self.size
        for token, i in vocab.items():
            if i not in self.specials.values():
                self.token_bytes[i] = bytes(as_byte[c] for c in token.removesuffix(suffix) if c in as_byte)
        for token, i in self.specials.items():
            self.token_bytes[i] = token.encode()
        self.special_pattern = (
            regex.compile("(" + "|".join(regex.escape(s) for s in sorted(self.specials, key=len, reverse=True)) + ")")
            if self.specials else None
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, NO_MERGE where the pair never merges."""
        keys = left * self.size + right
        found = np.full(len(keys), NO_MERGE, dtype=np.int32)
        open_at = None
        for multiplier, shift, slot_keys, slot_ranks in self._tables:
            probe = keys if open_at is None else keys[open_at]
            slot = _slots(probe, multiplier, shift)
            hit = slot_keys[slot] == probe
            if open_at is None:
                found[hit] = slot_ranks[slot[hit]]
                open_at = np.flatnonzero(~hit)
            else:
                found[open_at[hit]] = slot_ranks[slot[hit]]
                open_at = open_at[~hit]
        return found

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words; returns all ids end to end and the number of ids of each word."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        raw = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(lengths)
        symbols[ends - 1] = self.final[raw[ends - 1]]
        word = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            rank = np.full(len(symbols), NO_MERGE, dtype=np.int32)
            inside = np.flatnonzero(word[1:] == word[:-1])
            rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            finished = lowest == NO_MERGE
            if finished.any():
                done.append((word[finished], symbols[finished]))
                live = ~finished
                symbols, word, rank, lowest = symbols[live], word[live], rank[live], lowest[live]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == lowest)
            # of overlapping occurrences, as in "aaa", the first, third, ... merge
            fresh = np.r_[True, np.diff(at) != 1]
            run_start = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
            at = at[(at - run_start) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            stay = np.ones(len(symbols), dtype=bool)
            stay[at + 1] = False
            symbols, word = symbols[stay], word[stay]
        if not done:
            return np.empty(0, dtype=np.int64), np.zeros(len(words), dtype=np.int64)
        owner = np.concatenate([w for w, _ in done])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([s for _, s in done])[order], np.bincount(owner, minlength=len(words))


def _slots(keys: np.ndarray, multiplier: int, shift: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * np.uint64(multiplier)) >> np.uint64(shift)).astype(np.int64)


def _rank_tables(keys: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hash tables from pair key to rank; each table takes the keys that found no free slot before."""
    tables, ranks, multiplier = [], np.arange(len(keys), dtype=np.int32), 0x9E3779B97F4A7C15
    while len(keys):
        bits = max(4, int(len(keys)).bit_length() + 2)
        slot = _slots(keys, multiplier, 64 - bits)
        slot_keys = np.full(1 << bits, -1, dtype=np.int64)
        slot_ranks = np.zeros(1 << bits, dtype=np.int32)
        _, first = np.unique(slot, return_index=True)
        slot_keys[slot[first]], slot_ranks[slot[first]] = keys[first], ranks[first]
        tables.append((multiplier, 64 - bits, slot_keys, slot_ranks))
        left = np.ones(len(keys), dtype=bool)
        left[first] = False
        keys, ranks = keys[left], ranks[left]
        multiplier = (multiplier * 0xBF58476D1CE4E5B9 + 2) % (1 << 64) | 1
    return tables


@functools.lru_cache(maxsize=4)
def load_vocabulary(path: str) -> BpeVocabulary:
    """The vocabulary of a file, read once in each Python process."""
    return BpeVocabulary(path)


def byte_level_chunks(text: str) -> list[str]:
    """Cut a text where byte-level words are certain to end, into pieces that are often repeated.

    A single space belongs to the word behind it and a single line feed stands alone, so a text with no
    other white space is cut there without a regular expression. Any other text is cut into words.
    """
    if "\0" not in text and " ".join(text.split()) == text.replace("\n", " "):
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") if text else []
    return BYTE_LEVEL_WORDS.findall(text)


WORD_START = regex.compile(r" (?=\S)")


def sections(text: str, vocabulary: BpeVocabulary, most: int = 1 << 20) -> Iterator[tuple[str, int | None]]:
    """The special tokens in a text with their ids, and the text between them with None.

    Text of more than ``most`` characters comes in several parts, cut at a space that starts a word, so
    that a very long text is never held as a list of its words.
    """
    parts = [text]
    if vocabulary.special_pattern is not None and any(s in text for s in vocabulary.specials):
        parts = vocabulary.special_pattern.split(text)
    for part in parts:
        if part in vocabulary.specials:
            yield part, vocabulary.specials[part]
            continue
        start = 0
        while len(part) - start > most and (cut := WORD_START.search(part, start + most)):
            yield part[start : cut.start()], None
            start = cut.start()
        yield part[start:], None


class ChunkCache:
    """Remembers what was computed for a chunk of text, up to a number of chunks."""

    def __init__(self, compute: Callable[[list[str]], list], most: int):
        self.compute, self.most, self.known = compute, most, {}

    def learn(self, chunks: set[str]) -> None:
        """Compute together what is not known yet."""
        new = [c for c in chunks if c not in self.known]
        if len(self.known) + len(new) > self.most:
            self.known.clear()
            new = list(chunks)
        if new:
            self.known.update(zip(new, self.compute(new), strict=True))


def fold_texts(
    texts: list[str],
    vocabulary: BpeVocabulary,
    cache: ChunkCache,
    of_special: Callable[[int], object],
    fold: Callable[[Iterable], object],
    cut: Callable[[str], list[str]] = byte_level_chunks,
    at_once: int = 1 << 20,
) -> list:
    """Fold the cached values of each text's chunks, in order, into one value per text.

    Texts are taken in groups of about ``at_once`` characters, so that unknown chunks are computed in
    large batches while memory stays bounded.
    """
    results: list = []
    groups: list[list] = [[]]
    size = 0
    for i, text in enumerate(texts):
        for part, special in sections(text, vocabulary, at_once):
            groups[-1].append((i, cut(part) if special is None else special))
            size += len(part)
            if size >= at_once:
                _fold_group(groups.pop(), results, cache, of_special, fold)
                groups.append([])
                size = 0
    _fold_group(groups.pop(), results, cache, of_special, fold)
    whole: list[list] = [[] for _ in texts]
    for i, value in results:
        whole[i].append(value)
    return [fold(values) for values in whole]


def _fold_group(group: list, results: list, cache: ChunkCache, of_special: Callable, fold: Callable) -> None:
    cache.learn(set().union(*(chunks for _, chunks in group if isinstance(chunks, list))))
    value = cache.known.__getitem__
    for i, chunks in group:
        results.append((i, fold(map(value, chunks)) if isinstance(chunks, list) else of_special(chunks)))


def encode_chunks(
    chunks: list[str], encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode chunks of byte-level text word by word; returns all ids and the number of ids per chunk."""
    words = [BYTE_LEVEL_WORDS.findall(c) for c in chunks]
    flat = [w.encode() for ws in words for w in ws]
    if not flat:
        return np.empty(0, dtype=np.int64), np.zeros(len(chunks), dtype=np.int64)
    ids, sizes = encode(flat)
    upto = np.r_[0, np.cumsum(sizes)]
    last = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
    return ids, np.diff(np.r_[0, upto[last]])
