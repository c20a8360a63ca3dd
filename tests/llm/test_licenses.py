"""The licence scan against a plain search, and on licence texts that were changed."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemill.llm.license_scan import SHORTEST_RUN, LicenseScanner, SuffixAutomaton, document_licenses_job, scan_licenses, split_words
from tidemill.llm.license_texts import NAMES, TEXTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LETTERS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=9)


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@settings(max_examples=200, deadline=None)
@given(st.lists(LETTERS, min_size=1, max_size=4), st.lists(st.sampled_from([b"a", b"b", b"c", b"x"]), max_size=15))
def test_longest_runs_and_their_places(templates, words):
    automaton = SuffixAutomaton(templates)
    for at, (state, length) in enumerate(automaton.read(words), 1):
        def places(n):
            return sorted((t, i + n) for t, own in enumerate(templates) for i in range(len(own) - n + 1) if own[i : i + n] == words[at - n : at])

        assert length == max(n for n in range(at + 1) if n == 0 or places(n))
        assert length == 0 or sorted(automaton.places[state]) == places(length)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from(["a b", "b c", "c", "A", "b", "x", "b-c"]), max_size=12))
def test_names_are_found_wherever_their_words_stand(parts):
    names = ["a b", "b c", "c a b", "a b c a", "b"]
    text = " ".join(parts)
    words = words_of(text)
    expected = sorted(
        (i, t) for t, name in enumerate(names) for i in range(len(words)) if words[i : i + len(name.split())] == name.split() and name != "b"
    )
    n_words, spans = LicenseScanner(names[:4], ["b"]).scan(text)
    assert (n_words, [(s.first, s.template) for s in spans]) == (len(words), expected)


def test_words_come_in_parts_of_any_size():
    text = "Ünder the MIT-License, 2.0\tand \0 more words " * 3
    for block in (1, 7, 1000):
        assert [w.decode() for part in split_words(text, block) for w in part] == words_of(text)


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner([n for _, n in NAMES], [t for _, t in TEXTS])


def test_each_text_is_found_whole_and_changed(scanner):
    for t, (label, text) in enumerate(TEXTS, len(NAMES)):
        words = words_of(text)
        # Every eleventh word is replaced by one made up for the test.
        changed = [w if i % 11 else f"zz{i}" for i, w in enumerate(words)]
        for version, least in ((words, 1.0), (changed, 0.7)):
            found = [s for s in scanner.scan("before it " + " ".join(version) + " after it")[1] if s.template == t]
            assert len(found) == 1 and found[0].cover >= least, label
            assert 2 <= found[0].first <= 3 and found[0].last <= len(words) + 1
        twice = [s for s in scanner.scan(f"{text} and once more {text}")[1] if s.template == t]
        assert [s.cover for s in twice] == [1.0, 1.0]
        assert len(twice) == 2 and twice[0].last < twice[1].first
    few = " ".join(words_of(TEXTS[0][1])[: SHORTEST_RUN * 3])
    assert scanner.scan(few)[1] == []


def test_odd_rows(spark, workdir):
    texts = [None, "", "...", "Released under the MIT License. CC BY-NC 4.0", "no licence here", "MIT License " * 20_000, "mit license", "mit license"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    assert {r.doc_id: len(r.spans) for r in scan_licenses(docs).collect()} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 0, 5: 20_000, 6: 1, 7: 1}
    assert scan_licenses(docs.limit(0)).collect() == []
    docs.write.parquet(f"{workdir}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in document_licenses_job(spark, workdir).collect()}
    assert found[3] == (10, 2, 3, 5, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0)
    assert found[0] == (0, 0, None, None, "", "", 0.0)
