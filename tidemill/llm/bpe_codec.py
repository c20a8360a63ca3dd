"""Encode texts to token ids and back under a byte-level BPE vocabulary.

Encoding guesses first: each word is cut greedily into the longest tokens. A row of tokens is what
merging would give exactly when every token encodes to itself and no merge could ever have crossed the
border between two neighbours, so all borders of a batch are tested together, and only words with a
failing border are merged symbol by symbol.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.bpe import (
    NO_MERGE,
    BpeVocabulary,
    ChunkCache,
    encode_chunks,
    fold_texts,
    load_vocabulary,
    vocabulary_path,
)
from tidemill.llm.texts import map_texts, read_corpus


class GuessingEncoder:
    """Longest-match encoding with a check of every border between tokens."""

    def __init__(self, vocabulary: BpeVocabulary):
        self.vocabulary = vocabulary
        size = vocabulary.size
        # How each token came to be: its two parts and its rank; single bytes have rank -1.
        self.rank = np.full(size, -1, dtype=np.int64)
        self.first_part, self.last_part = np.arange(size), np.arange(size)
        self.rank[vocabulary.merged] = np.arange(len(vocabulary.merged))
        self.first_part[vocabulary.merged] = vocabulary.left
        self.last_part[vocabulary.merged] = vocabulary.right
        special = set(vocabulary.specials.values())
        tokens = [(b, i) for i, b in enumerate(vocabulary.token_bytes) if b and i not in special]
        ids, sizes = vocabulary.merge([b for b, _ in tokens])
        upto = np.cumsum(sizes)
        self.by_bytes = {
            b: i for (b, i), n, end in zip(tokens, sizes, upto, strict=True) if n == 1 and ids[end - 1] == i
        }
        self.longest = max(map(len, self.by_bytes))

    def guess(self, word: bytes) -> list[int]:
        """Cut a word into the longest tokens from the left."""
        known, ids, at, end = self.by_bytes, [], 0, len(word)
        while at < end:
            stop = min(end, at + self.longest)
            while (token := known.get(word[at:stop])) is None:
                stop -= 1
            ids.append(token)
            at = stop
        return ids

    def borders_hold(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether no merge crosses the border between two tokens, for many pairs of tokens.

        Walks back in time from the finished tokens: undoing the later merge of the two shows which
        symbols met at the border before. They would have merged if their rank came before the merge
        that took either of them away; at equal rank the pair further left goes first.
        """
        holds = np.ones(len(left), dtype=bool)
        at = np.arange(len(left))
        x, y = left, right
        x_gone = np.full(len(left), NO_MERGE, dtype=np.int64)
        y_gone = x_gone.copy()
        while len(at):
            rank = self.vocabulary.ranks(x, y)
            crossed = (rank < x_gone) & (rank <= y_gone) & (rank != NO_MERGE)
            holds[at[crossed]] = False
            go = ~crossed & ((self.rank[x] >= 0) | (self.rank[y] >= 0))
            at, x, y, x_gone, y_gone = at[go], x[go], y[go], x_gone[go], y_gone[go]
            undo_x = self.rank[x] >= self.rank[y]
            x_gone = np.where(undo_x, self.rank[x], x_gone)
            y_gone = np.where(undo_x, y_gone, self.rank[y])
            x, y = np.where(undo_x, self.last_part[x], x), np.where(undo_x, y, self.first_part[y])
        return holds

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words; returns all ids end to end and the number of ids of each word."""
        guesses = list(map(self.guess, words))
        sizes = np.fromiter(map(len, guesses), dtype=np.int64, count=len(words))
        ids = np.fromiter((i for g in guesses for i in g), dtype=np.int64, count=int(sizes.sum()))
        word = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(word[1:] == word[:-1])
        holds = self.borders_hold(ids[inside], ids[inside + 1])
        wrong = np.unique(word[inside[~holds]])
        if not len(wrong):
            return ids, sizes
        merged, merged_sizes = self.vocabulary.merge([words[i] for i in wrong])
        keep = ~np.isin(word, wrong)
        owner = np.concatenate([word[keep], np.repeat(wrong, merged_sizes)])
        order = np.argsort(owner, kind="stable")
        sizes[wrong] = merged_sizes
        return np.concatenate([ids[keep], merged])[order], sizes


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> GuessingEncoder:
    """The encoder of a vocabulary file, built once in each Python process."""
    return GuessingEncoder(load_vocabulary(path))


def encode_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str = "byte_bpe_50k.json"
) -> DataFrame:
    """Token ids of every text: (id, n_tokens, token_ids).

    ``token_ids`` holds little-endian unsigned 32-bit ids. Special tokens written in a text become their
    ids and none are added. A null text counts as empty and has no ids.
    """

    def make():
        encoder = load_encoder(vocabulary_path(vocabulary))

        def compute(chunks: list[str]) -> list[bytes]:
            ids, sizes = encode_chunks(chunks, encoder.encode)
            raw, upto = ids.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
            return [raw[a:b] for a, b in zip([0, *upto[:-1]], upto, strict=True)]

        cache = ChunkCache(compute, most=250_000)

        def work(texts: list[str]) -> dict[str, pa.Array]:
            ids = fold_texts(
                texts, encoder.vocabulary, cache, lambda i: i.to_bytes(4, "little"), b"".join
            )
            return {
                "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "token_ids": pa.array(ids, pa.binary()),
            }

        return work

    return map_texts(docs, id_col, text_col, make, "n_tokens long, token_ids binary")


def decode_ids(
    encoded: DataFrame, id_col: str = "doc_id", ids_col: str = "token_ids", vocabulary: str = "byte_bpe_50k.json"
) -> DataFrame:
    """The text of every row of token ids, with the ids: (id, token_ids, decoded_text).

    Special tokens are written out. Bytes that are no valid UTF-8 become replacement characters; null
    ids give an empty text.
    """

    def make():
        tokens = load_vocabulary(vocabulary_path(vocabulary)).token_bytes

        def work(rows: list[bytes]) -> dict[str, pa.Array]:
            texts = [
                b"".join(map(tokens.__getitem__, np.frombuffer(r, dtype="<u4").tolist())).decode("utf-8", "replace")
                for r in rows
            ]
            return {"token_ids": pa.array(rows, pa.binary()), "decoded_text": pa.array(texts, pa.string())}

        return work

    return map_texts(encoded, id_col, ids_col, make, "token_ids binary, decoded_text string", empty=F.lit(b""))


def document_token_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to compare two encodings."""
    decoded = decode_ids(encode_texts(read_corpus(spark, root, "documents")))
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
