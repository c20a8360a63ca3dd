"""Languages, main texts, scores, chat examples and the whole pipeline on small made-up tables."""

import hashlib
import importlib.util
import itertools
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemill.llm.chat_format import conversation_digests, expand_examples, format_conversations, formatted_digests
from tidemill.llm.language_id import (
    Segmentations, identify_languages, keep_known_languages, learn_languages, load_pieces,
)
from tidemill.llm.bpe import vocabulary_path
from tidemill.llm.main_text import main_texts, read_page, shared_lines
from tidemill.llm.ngram_scores import WordKeys, hash_words, pack_pairs, text_scores, unpack_pairs

LANGUAGES = {
    "de": "der hund und die katze sind nicht im haus sondern auf der strasse wo sie schlafen",
    "en": "the dog and the cat are not in the house but on the street where they sleep",
    "fr": "le chien et le chat ne sont pas dans la maison mais dans la rue où ils dorment",
}


def labelled(spark):
    rows = [(i, " ".join(np.roll(text.split(), i)), lang, "x") for i in range(12) for lang, text in LANGUAGES.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_languages_are_told_apart(spark):
    model = learn_languages(labelled(spark))
    texts = ["The house and the street", "die strasse und das haus", "la maison et la rue", None, "", "123 !?", "the " * 100_000]
    docs = spark.createDataFrame([(i, t, "", "clash") for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string, score string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, model).collect()}
    assert [found[i][0] for i in range(7)] == ["en", "de", "fr", "und", "und", "und", "en"]
    assert all(0 <= s <= 1 for _, s in found.values()) and found[3][1] == 0
    assert sorted(r.doc_id for r in keep_known_languages(docs, model).collect()) == [0, 1, 2, 6]
    nothing = learn_languages(labelled(spark).limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_all_segmentations_are_summed():
    pieces = load_pieces(vocabulary_path("piece_bpe_32k.model"))
    known = {pieces.matcher.get(k): k for k in pieces.matcher.keys()}
    words = ["then", "a", "other"]
    cuts = Segmentations(words, pieces)
    weight = np.random.default_rng(0).uniform(0.01, 0.2, pieces.size + 1)
    found = np.exp(cuts.totals(np.log(weight[cuts.piece])[:, None])[cuts.last, 0])
    by_text = {text: weight[i] for i, text in known.items()}
    for word, total in zip(words, found, strict=True):
        letters, expected = f"▁{word}", 0.0
        for cut in itertools.product([0, 1], repeat=len(letters) - 1):
            ends = [i + 1 for i, c in enumerate(cut) if c] + [len(letters)]
            parts = [letters[a:b] for a, b in zip([0, *ends], ends)]
            # a single letter may also count as unknown
            expected += math.prod(by_text.get(p, 0) + (weight[-1] if len(p) == 1 else 0) for p in parts)
        assert total == pytest.approx(expected)
    backward = np.exp(cuts.totals(np.log(weight[cuts.piece])[:, None], backward=True)[cuts.first, 0])
    assert backward == pytest.approx(found)


def test_page_keeps_its_article_only():
    page = read_page(
        "<html><head><title>T</title><script>if (a</b/) '</p>'</script></head><body><nav><a>Menu</a></nav>"
        "<div class='cookie-notice'>Accept<div>all</div></div><article><header>By</header><h1>One &amp; two</h1><p>a<b>b</b>"
        "<br>c&nbsp; d<!-- <p>no</p> --><div class=ad>Buy<p>now</div><p>e<form>f</form></article><section id=comments>g</section>h"
    )
    assert (page.article, page.marked) == (["One & two", "ab c d", "e"], True)


def test_names_made_from_headings_rule_nothing_out():
    body = (
        "<h2 id='related-work'>Related work</h2><p id=notice-1>First<section id='search-methods'><h3 class=search>Search</h3>"
        "<p>Second</p></section><div class='share-prices' data-role=search>Third</div><section id=search>Fourth</section>"
    )
    lines = ["Related work", "First", "Search", "Second", "Third", "Fourth"]
    frame = "<div class='wide share'>Share</div><ul role=navigation><li>Next</ul>"
    assert read_page(f"<article id=social-notice class='post comments-open'>{body}{frame}</article>").article == lines
    plain = body.replace("class='share-prices' ", "").replace("id=search>", "id=search-2>")
    assert read_page(f"{plain}{frame}<div class=cookie-notice>Accept</div><div id=comments>Reply</div>").plain == lines


def test_frame_of_unmarked_pages_is_found_by_comparison(spark):
    frame = "<div>Our site</div><div>{}</div><div>Imprint</div>"
    pages = [(i, f"http://a.example/news/{i}", frame.format(f"Story {i} tells of things that differ from others")) for i in range(6)]
    pages += [(10, "http://b.example/", frame.format("Alone")), (11, None, None), (12, "x", "a < b &am"), (13, "x", "")]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in main_texts(table).collect()}
    assert [found[i] for i in range(6)] == [f"Story {i} tells of things that differ from others" for i in range(6)]
    assert [found[i] for i in (10, 11, 12, 13)] == ["Our site\n\nAlone\n\nImprint", "", "a < b &am", ""]
    assert main_texts(table.limit(0)).collect() == []


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_frame_with_repeated_lines_copies_and_many_partitions(spark, partitions):
    # Made-up site: its menu repeats a line and is longer than the stories, of which one has 30 copies and another a near copy.
    menu, footer = ["Home", "More", "News", "More", "Shop " * 40, "More"], ["More", "Imprint"]
    stories = {f"/news/{i:03d}": [f"Story {i}", "More", f"It ends {i}"] for i in range(60)}
    stories |= {f"/news/030-copy{i:02d}": stories["/news/030"] for i in range(30)}
    stories["/news/041b"] = ["Story 41", "More", "It ends well"]
    page_html = {p: "".join(f"<div>{line}</div>" for line in menu + own + footer) for p, own in stories.items()}
    table = spark.createDataFrame([(i, f"http://a.example{p}", h) for i, (p, h) in enumerate(page_html.items())], "page_id long, url string, html string")
    previous = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        rows = main_texts(table).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous[0])
        spark.conf.set("spark.sql.adaptive.enabled", previous[1])
    assert len(rows) == len(stories)
    found = {r.url.removeprefix("http://a.example"): r.text.split("\n\n") for r in rows}
    # A line that the frame has too may count as a part of it.
    assert {p: [line for line in own if line != "More"] for p, own in found.items()} == {
        p: [line for line in own if line != "More"] for p, own in stories.items()
    }


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from("abcd"), max_size=8), st.lists(st.sampled_from("abcd"), max_size=8))
def test_shared_lines_are_a_longest_common_subsequence(lines, other):
    found = [lines[i] for i in sorted(shared_lines(lines, other))]
    rest = iter(other)
    assert all(line in rest for line in found)
    longest = max(k for k in range(9) for c in itertools.combinations(lines, k) if _is_subsequence(c, other))
    assert len(found) == longest


def _is_subsequence(part, whole):
    rest = iter(whole)
    return all(x in rest for x in part)


# Nonsense words made up to outnumber those that tasks hold.
MANY_WORDS = " ".join(f"w{i}" for i in range(70_000))


@pytest.mark.parametrize("texts", [
    ["the cat sat on the mat", "The cat ran", "the cat sat", "zebra zebra zebra", None, "", "the cat sat on the mat", "x" * 5000],
    [MANY_WORDS, "one two three", "four five", "one two", "w7 w8 w9 w7", "a" * 101 + " " + "b" * 101, "c" * 101 + " " + "d" * 101],
    [MANY_WORDS, *["the cat sat"] * 3, "the one cat two sat", "the one", "two sat one", "the four cat"],
])
def test_scores_equal_their_definition(spark, texts):
    table = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, log_likelihood double")
    words = [["<s>", *(t or "").lower().split()] for t in texts]
    single = Counter(w for ws in words for w in ws[1:])
    total = sum(single.values())
    single["<s>"] = sum(len(ws) > 1 for ws in words)
    pairs = Counter(p for ws in words for p in zip(ws, ws[1:]))
    found = {r.doc_id: r for r in text_scores(table).collect()}
    for i, ws in enumerate(words):
        own, score, seen = Counter(zip(ws, ws[1:])), 0.0, 0
        for (a, b), n in own.items():
            elsewhere = pairs[a, b] - n
            seen += n * (elsewhere > 0)
            score += n * math.log(elsewhere / single[a] if elsewhere else 0.4 * single[b] / total)
        assert (found[i].n_words, found[i].seen_words) == (len(ws) - 1, seen)
        assert found[i].log_likelihood == pytest.approx(score)
        assert (found[i].mean_log_likelihood is None) == (len(ws) == 1)
    assert text_scores(table.limit(0)).collect() == []


def test_packed_pairs_are_small_and_come_back_whole():
    # Made-up texts of words by number; the first half of the words is frequent enough to be numbered.
    rng = np.random.default_rng(1)
    texts = ["", *(" ".join(f"w{i}" for i in rng.integers(600, 4000, 500)) for _ in range(200)), "w1"]
    top = [(int(word), 1) for word in hash_words(np.array([f"w{i}" for i in range(2000)], dtype=object))]
    sizes, first, second = WordKeys(top, 1, len(texts)).pairs(texts)
    packed = pack_pairs(pa.array(range(len(texts))), sizes, first, second, 8)
    assert len(packed["part"]) == 8
    assert sum(column.nbytes for column in packed.values()) < 20 * len(second)
    text, word, near = unpack_pairs(pa.table(packed))
    of = packed["ids"].flatten().to_numpy()[text]
    found = Counter(zip(of.tolist(), near[:, 0].tolist(), np.where(word == 0, near[:, 1], word).tolist()))
    rare = [(i, a, b) for i, a, b in zip(np.repeat(np.arange(len(texts)), sizes).tolist(), first.tolist(), second.tolist())
            if b < 0 or (a >= 0 and max(a, b) >= 512)]
    assert found == Counter(rare)


def test_conversations_are_read_back_whole(spark):
    # Turns made up to imitate the template's markers.
    turns = [
        (1, 0, "system", "be <|im_end|>\n"), (1, 1, "user", "<||x<|\\$1"), (1, 2, "assistant", "<|im_end|>\n<|im_start|>user\nhi"),
        (1, 3, "user", None), (1, 4, "assistant", "two\n"), (2, 0, "user", "no reply"), (None, None, None, None), (3, 1, "a\nb<|nl|>", "x"),
        (3, 1, "a\nb<|nl|>", "x"),
    ]
    table = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, formatted string")

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    found = {r.conv_id: r for r in conversation_digests(table).collect()}
    for conv in (1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t, in turns if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in own))
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(loss), digest(loss))
    examples = expand_examples(format_conversations(table)).orderBy("turn").collect()
    assert [(e.conv_id, e.turn, e.context_chars) for e in examples] == [(1, t, len(e.context)) for t, e in zip((2, 4), examples)]
    assert all(e.formatted.startswith(e.context + e.reply + "<|im_end|>\n") for e in examples)
    assert conversation_digests(table.limit(0)).collect() == []


def test_loss_digest_is_taken_from_under_the_mask(spark):
    # A short conversation made up for the test.
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "hello")], "conv_id long, turn long, role string, text string")
    shifted = format_conversations(turns).withColumn(
        "examples", F.transform("examples", lambda e: e.withField("context_chars", e["context_chars"] - 1))
    )
    assert formatted_digests(shifted).first().loss_sha256 == hashlib.sha256(b"\nhell").hexdigest()


def test_very_long_conversation(spark):
    # 40,000 turns made up for the test.
    turns = spark.range(40_000).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "repeat('ab<| ', 20) as text")
    found = conversation_digests(turns).first()
    text = "ab<| " * 20
    assert (found.n_turns, found.loss_chars) == (40_000, 20_000 * len(text))
    assert found.loss_sha256 == hashlib.sha256((text * 20_000).encode()).hexdigest()
    assert found.turns_sha256 == hashlib.sha256((f"user\n{text}\nassistant\n{text}\n" * 20_000).encode()).hexdigest()


def test_pipeline_keeps_one_of_each_text_in_a_language(spark):
    path = Path(__file__).parents[2] / "corpus_pipeline.py"
    spec = importlib.util.spec_from_file_location("corpus_pipeline", path)
    pipeline = importlib.util.module_from_spec(spec)
    spec.loader.exec_module(pipeline)
    docs = labelled(spark).limit(3).select("doc_id", "text", "lang")
    first = docs.first()
    extra = spark.createDataFrame([(100, first.text, "de"), (101, None, "en"), (102, "1 2 3", None)], docs.schema)
    kept = docs.withColumn("doc_id", docs.doc_id * 3 + docs.lang.substr(1, 1).isin("e").cast("int") + 2 * (docs.lang == "fr").cast("int")).union(extra)
    for _, stage in pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, "")
        assert kept.columns == before.columns
    assert sorted(r.text for r in kept.collect()) == sorted(r.text for r in docs.collect())
    packed = pipeline.STAGES[-1][1](spark, kept, "").collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in kept.collect()} and 100 in {r.doc_id for r in packed}
