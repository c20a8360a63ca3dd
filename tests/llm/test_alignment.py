"""Alignment of two tokenizers' tokens against a plain reading of the tokenizer libraries' output."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemill.llm.bpe import load_vocabulary, vocabulary_path
from tidemill.llm.token_alignment import BYTE_VOCABULARY, PIECE_VOCABULARY, align_tokens, alignment_digests, piece_bytes

# Texts made up for the tests: odd white space, marks, special strings, other scripts and a text with the piece vocabulary's space mark.
ODD_TEXTS = [
    None, "", " ", "  ", "\n", "a\0b c", "▁x y", "<|endoftext|> a <s> b", "a  b   c ", "\x1cfile \x1d x", "数据 データ 🙂🙂 é", "x" * 5000,
    "trail ", "  lead", "don't  'll", "\r\n a\tb", "a \n b", "The cat, the dog. The cat!", "The cat, the dog. The cat!", "the cat sat " * 500,
]


@pytest.fixture(scope="module")
def expected():
    """Ids of both kinds, groups and links of each text."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))
    tokenizer.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=vocabulary_path(PIECE_VOCABULARY))
    names = load_vocabulary(vocabulary_path(BYTE_VOCABULARY)).token_bytes, piece_bytes(pieces)
    found = []
    for text in ODD_TEXTS:
        ids = (tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        if any(b"".join(t[i] for i in own) != f" {text}".encode() for t, own in zip(names, ids)):
            ids = [], []
        ends = [list(accumulate(len(t[i]) for i in own)) for t, own in zip(names, ids)]
        groups, at = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            upto = [e.index(end) + 1 for e in ends]
            groups.append(tuple(own[a:b] for own, a, b in zip(ids, at, upto)))
            at = upto
        found.append((len(ids[0]), len(ids[1]), groups, [(a, b) for left, right in groups for a in left for b in right]))
    return found


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, n_a int")


@pytest.mark.parametrize("at_once", [1, 1 << 20])
def test_groups_end_where_both_tokenizers_do(docs, expected, at_once):
    rows = {r.doc_id: r for r in align_tokens(docs, at_once=at_once).collect()}
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        assert tuple(rows[i])[1:6] == (n_a, n_b, len(groups), len(links), written(groups))
    assert sum(n_a > 0 for n_a, *_ in expected) == len(ODD_TEXTS) - 3


@pytest.mark.parametrize("common", [1, 50, 1 << 19])
def test_links_are_rated_by_their_documents(docs, expected, common):
    counts = Counter(pair for *_, links in expected for pair in set(links))
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    rows = {r.doc_id: r for r in alignment_digests(docs, common=common).collect()}
    for i, (*_, groups, links) in enumerate(expected):
        assert rows[i].count_sum == sum(counts[p] for p in links)
        assert rows[i].n_best == sum(counts[p] == most[p[0]] for p in links)
        assert rows[i].groups_sha256 == (hashlib.sha256(written(groups).encode()).hexdigest() if groups else "")
    assert len(rows) == len(ODD_TEXTS)


def test_no_texts(docs):
    assert alignment_digests(docs.limit(0)).collect() == []
    repeated = docs.where("doc_id = 17").unionByName(docs.where("doc_id = 17"))
    assert [r.doc_id for r in alignment_digests(repeated).collect()] == [17, 17]
