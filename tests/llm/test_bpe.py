"""Token counts, encoding and packing against the tokenizer library."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemill.llm.bpe import byte_level_chunks, encode_chunks, load_vocabulary, sections, vocabulary_path
from tidemill.llm.bpe_codec import decode_ids, encode_texts, load_encoder
from tidemill.llm.packing import best_fit, fewest_sequences, fill_plan, pack, pack_documents
from tidemill.llm.token_counts import token_counts

# Texts made up for the tests: odd white space, marks, repeated letters, special strings and other scripts.
ODD_TEXTS = [
    None, "", " ", "\n", "a", "aaaaaaaaaaaaaaaaaaaaaaaaa", "Hello,  world!\n\n  it's\tfine \n x", "été ÉTÉ é",
    "<|endoftext|>", "one<|endoftext|>two <|endoftext|> three", "\x1cfile\x1dsep\x1e", "ΑΣ ὈΔΥΣΣΕΎΣ", "数据 データ 🙂🙂",
    "\0 zero \0", "they'll we've I'M '' 's", "x" * 5000, "word " * 3000, "  lead", "trail  ", "1234567 89 ½",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "src", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, n_bytes int")


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts_equal_the_library(docs):
    encode = library("byte_bpe_50k.json").encode
    expected = [
        (i, len((t or "").encode()), len(encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD_TEXTS)
    ]
    assert sorted(map(tuple, token_counts(docs).collect())) == expected


def test_encoding_and_decoding_equal_the_library(docs):
    tokenizer = library("byte_bpe_50k.json")
    rows = {r.doc_id: r for r in decode_ids(encode_texts(docs)).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].token_ids, "<u4").tolist() == ids
        assert rows[i].decoded_text == tokenizer.decode(ids, skip_special_tokens=False)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="abcdehilnorst'. \né", max_size=40), min_size=1, max_size=8))
def test_both_encoders_agree_with_the_library(texts):
    path = vocabulary_path("byte_bpe_50k.json")
    tokenizer = library("byte_bpe_50k.json")
    for text in texts:
        chunks = byte_level_chunks(text)
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode_chunks(chunks, load_vocabulary(path).merge)[0].tolist() == expected
        assert encode_chunks(chunks, load_encoder(path).encode)[0].tolist() == expected


def test_long_texts_are_cut_only_where_words_start():
    vocabulary = load_vocabulary(vocabulary_path("byte_bpe_50k.json"))
    text = "some  words \n here and<|endoftext|>there " * 50
    parts = list(sections(text, vocabulary, most=20))
    assert "".join(p for p, _ in parts) == text
    encode = library("byte_bpe_50k.json").encode
    ids = []
    for part, special in parts:
        ids += [special] if special is not None else encode_chunks(byte_level_chunks(part), vocabulary.merge)[0].tolist()
    assert ids == encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_of_the_library(docs):
    tokenizer = library("word_bpe_49k.json")
    rows = pack_documents(docs).collect()
    found = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows}
    expected = {}
    for i, text in enumerate(ODD_TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for at in range(0, len(ids), 2048):
            piece = ids[at : at + 2048]
            expected[i, at // 2048] = (at, len(piece), zlib.crc32(piece.tobytes()))
    assert found == expected
    assert_gapless(rows, 2048)


def assert_gapless(rows, capacity):
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert all(end <= capacity for end in ends.values())
    return len(ends)


def test_pack_places_ties_and_repeated_rows_and_empty_tables(spark):
    lengths = [7] * 40 + [3] * 41 + [10, 10, 4, 1, None]
    pieces = spark.createDataFrame([(1, n) for n in lengths if n], "id int, length long")
    rows = pack(pieces, keys=["id"], capacity=10).collect()
    assert sorted(r.length for r in rows) == sorted(n for n in lengths if n)
    assert assert_gapless(rows, 10) == 43
    assert pack(pieces.limit(0), keys=["id"], capacity=10).collect() == []
    with pytest.raises(ValueError):
        pack(pieces, keys=["id"], capacity=5)


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 30), min_size=1), st.integers(50, 60))
def test_plan_uses_every_piece_once_and_is_no_worse_than_best_fit(counts, capacity):
    plan = fill_plan(counts, capacity)
    used = {}
    for lengths, n in plan:
        assert sum(lengths) <= capacity
        for length in lengths:
            used[length] = used.get(length, 0) + n
    assert used == counts
    bins = sum(n for _, n in plan)
    least = fewest_sequences(sum(k * n for k, n in counts.items()), capacity)
    assert least <= bins <= 1 + 1.25 * max(least, sum(n for _, n in best_fit(dict(counts), capacity)))
