"""Jobs over a whole lake folder, each against a plain reading of the stored documents."""

import importlib.util
import os
import re
import zlib
from collections import defaultdict
from pathlib import Path

import pytest
import xxhash
from tokenizers import Tokenizer

from tidemill.llm import bpe_codec, exact_dedup, language_id, packing, simhash, token_counts
from tidemill.llm.texts import read_corpus


@pytest.fixture(scope="module")
def lake(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, lake):
    return {r.doc_id: r for r in read_corpus(spark, lake, "documents").collect()}


def by_doc(rows):
    found = {r.doc_id: r for r in rows.collect()}
    return found


def test_languages_of_documents_held_out(spark, lake, docs):
    found = by_doc(language_id.document_languages_job(spark, lake))
    assert found.keys() == docs.keys()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in found.items())
    known = [r.lang_pred == docs[i].lang for i, r in found.items() if r.held_out and docs[i].lang and r.lang_pred != "und"]
    assert len(known) > 10 and sum(known) >= 0.9 * len(known)


def test_tokens_of_documents(spark, lake, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sizes = {i: len(tokenizer.encode(d.text or "", add_special_tokens=False).ids) for i, d in docs.items()}
    counts = by_doc(token_counts.document_token_counts_job(spark, lake))
    assert {i: (r.n_tokens, r.over_limit) for i, r in counts.items()} == {i: (n, n > 1024) for i, n in sizes.items()}
    encoded = by_doc(bpe_codec.document_token_ids_job(spark, lake))
    assert {i: r.n_tokens for i, r in encoded.items()} == sizes


def test_exact_copies_of_documents(spark, lake, docs):
    groups = defaultdict(list)
    for i, d in docs.items():
        groups[d.text or ""].append(i)
    found = by_doc(exact_dedup.document_copies_job(spark, lake))
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in found.items()} == {
        i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids
    }


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_of_documents(spark, lake, docs):
    marks = {i: fingerprint(d.text) for i, d in docs.items()}
    group = {i: i for i in docs}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in marks:
        for b in marks:
            if a < b and (marks[a] ^ marks[b]).bit_count() <= 4:
                low, high = sorted((top(a), top(b)))
                group[high] = low
    found = by_doc(simhash.document_near_copies_job(spark, lake))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{m:016x}", top(i)) for i, m in marks.items()}


def test_packed_documents(spark, lake, docs):
    sequences = defaultdict(list)
    pieces = packing.packed_documents_job(spark, lake).collect()
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {r.doc_id for r in pieces} == docs.keys()
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 2048


def test_whole_pipeline(spark, lake, docs):
    spec = importlib.util.spec_from_file_location("corpus_pipeline", Path(__file__).parents[2] / "corpus_pipeline.py")
    pipeline = importlib.util.module_from_spec(spec)
    spec.loader.exec_module(pipeline)
    kept = {r.doc_id for r in pipeline.run(spark, lake).collect()}
    texts = [docs[i].text for i in kept]
    assert len(set(texts)) == len(texts) > 0.5 * len({d.text for d in docs.values()})
    marks = sorted(fingerprint(t) for t in texts)
    assert len(set(marks)) == len(marks)
