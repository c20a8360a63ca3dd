"""Take the main text out of web pages.

A page is read as lines, one for each block of text. What its markup names as a menu, header, footer,
sidebar, notice, advert, form or reader comment is left out. A page that marks its article is reduced to
it. On other pages, what is left of the site's frame is found by comparison: pages are sorted by host and
path, each is aligned line by line with its nearest neighbours on both sides, and lines that it shares with most of them, in the same
order, are deleted. Copies of a page say nothing about its frame, so the next different page takes their place.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemill.llm.texts import column, read_corpus

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe|template|svg|select|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*)>"""
    r"|<[a-z/!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
HINT = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements that start and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACES = frozenset(("br", "td", "th"))
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLES = frozenset(("article", "main"))

# Elements that mark what surrounds an article, and words that mark it in the class, id or role of a container.
FRAME = frozenset("aside button dialog footer form header head menu nav".split())
CONTAINERS = frozenset("article center details div dl fieldset figure ol section table ul".split())
FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup "
    "promo promotion related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)


@dataclass
class Page:
    """The lines of a page: those of its marked articles, and those in no part with a known purpose."""

    article: list[str] = field(default_factory=list)
    plain: list[str] = field(default_factory=list)
    marked: bool = False


def read_page(source: str) -> Page:
    """Read the text lines of a page; character references are decoded and white space is one space."""
    page, parts = Page(), []
    articles, frame, depth, frame_articles, at = 0, "", 0, 0, 0

    def end_line() -> None:
        if parts:
            line = " ".join("".join(parts).split())
            if line:
                (page.article if articles else page.plain).append(line)
            parts.clear()

    for token in TOKEN.finditer(source):
        if not frame and token.start() > at:
            parts.append(html.unescape(source[at : token.start()]))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        closes = bool(token["close"])
        if frame:
            if tag == frame:
                depth += -1 if closes else 1
            # an element left open ends with the article around it
            if depth == 0 or (closes and tag in ARTICLES and articles and frame_articles == articles):
                frame = ""
                if tag not in ARTICLES:
                    continue
            else:
                continue
        if tag in BLOCKS:
            end_line()
        elif tag in SPACES:
            parts.append(" ")
        if closes:
            articles -= tag in ARTICLES and articles > 0
        elif tag not in EMPTY and _surrounds(tag, token["attributes"], articles > 0):
            end_line()
            frame, depth, frame_articles = tag, 1, articles
        elif tag in ARTICLES:
            articles += 1
            page.marked = True
    if not frame:
        parts.append(html.unescape(source[at:]))
    end_line()
    return page


def _surrounds(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is a part of the frame.

    Ids are often made from headings and say what a text is about, so no part of an id counts, and inside an
    article no id at all. There, and on an article itself, a class has to be one of the words; elsewhere a part of it is enough.
    """
    if tag in FRAME:
        return True
    if tag not in CONTAINERS:
        return False
    for name, *values in HINT.findall(attributes):
        names = "".join(values).lower().split()
        if name.lower() == "id" and (in_article or tag in ARTICLES):
            continue
        if name.lower() == "class" and not in_article and tag not in ARTICLES:
            names = [part for n in names for part in re.split(r"[^a-z0-9]+", n)]
        if not FRAME_WORDS.isdisjoint(names):
            return True
    return False


def shared_lines(lines: Sequence[str], other: Sequence[str]) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``other``."""
    places: dict[str, list[int]] = {}
    for i in range(len(other) - 1, -1, -1):
        places.setdefault(other[i], []).append(i)
    # For each length of a common subsequence, the earliest place in the other page where one can end, and its last pair of lines.
    ends: list[int] = []
    tails: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(lines):
        # Later places first, so that one line is never used twice.
        for place in places.get(line, ()):
            k = bisect_left(ends, place)
            if k == len(ends) or place < ends[k]:
                ends[k : k + 1], tails[k : k + 1] = [place], [(i, tails[k - 1] if k else None)]
    found, tail = set(), tails[-1] if tails else None
    while tail is not None:
        found.add(tail[0])
        tail = tail[1]
    return found


def without_frame(lines: Sequence[str], others: list[Sequence[str]]) -> list[str]:
    """The lines that a page does not share with most of its neighbours; all lines, if it has none of its own."""
    shared = Counter(i for other in others for i in shared_lines(lines, other))
    own = [line for i, line in enumerate(lines) if 2 * shared[i] <= len(others)]
    return own or list(lines)


@dataclass
class Run:
    """Pages in a row of one host that have the same lines outside of any article."""

    host: str
    lines: tuple[str, ...]
    pages: list[tuple] = field(default_factory=list)
    neighbours: list[tuple[str, ...]] = field(default_factory=list)
    # Whether pages of the host before or after these may lie in another partition.
    open: bool = False
    at_edge: bool = False


def compare_runs(pages: Iterator[tuple], reach: int, whole: bool = False) -> Iterator[Run]:
    """Group sorted pages, given as (host, lines, page), and name up to ``reach`` different neighbours on each side of every group.

    Unless the pages are ``whole``, the first and the last host may go on in another partition.
    """
    first_host, window, at, seen = None, [], 0, 0

    def close(last: bool) -> Iterator[Run]:
        """Give out the groups with enough groups behind them, or all at the end of a host."""
        nonlocal at, seen
        while at < len(window) and (last is not None or len(window) - at > 2 * reach):
            run = window[at]
            before, after = window[max(0, at - reach) : at], window[at + 1 : at + 1 + reach]
            run.neighbours = [r.lines for r in before + after if r.lines != run.lines]
            starts, ends = not whole and run.host == first_host, not whole and bool(last)
            left = len(window) - at - 1
            run.open = (starts and seen < reach) or (ends and left < reach)
            run.at_edge = (starts and seen < 2 * reach) or (ends and left < 2 * reach)
            yield run
            seen += 1
            at += 1
            if at > reach:
                window.pop(0)
                at -= 1

    for host, lines, page in pages:
        first_host = host if first_host is None else first_host
        if window and window[-1].host != host:
            yield from close(last=False)
            window, at, seen = [], 0, 0
        if not window or window[-1].lines != lines:
            window.append(Run(host, lines))
            yield from close(last=None)
        window[-1].pages.append(page)
    yield from close(last=True)


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", reach: int = 2) -> DataFrame:
    """The main text of every page: (id, url, text).

    Blocks of text are joined by an empty line. A null page, or one without text, gives an empty text;
    a page without a neighbour on its host keeps all lines that its markup does not rule out. A host may
    have any number of pages: they are spread over tasks by path, and each is compared with ``reach`` different pages on each side. The few
    pages at the edges of a task are compared in a second step, together with those at the edge of the next one.
    """
    url = F.coalesce(column(url_col), F.lit(""))
    rows = pages.select(
        column(id_col).alias("id"), column(url_col).alias("url"), F.coalesce(column(html_col), F.lit("")).alias("html"),
        F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^(?:(?:[a-zA-Z][\w+.-]*:)?//[^/?#]*)?([^?#]*)", 1).alias("path"),
    )
    # The splitters go to the driver: a path of any length is cut for them, not for the comparison.
    key = ("host", F.substring("path", 1, 200), "id")
    ranged = rows.repartitionByRange(*key).sortWithinPartitions("host", "path", "id").select("id", "url", "html", "host", "path")
    schema = StructType([StructField(id_col, rows.schema["id"].dataType), StructField(url_col, StringType()), StructField("text", StringType())])
    edge_schema = StructType([rows.schema["id"], *StructType.fromDDL("url string, host string, path string, lines string, open boolean").fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            ids, urls, sources, hosts, paths = batch.columns
            for i in range(batch.num_rows):
                page = read_page(sources[i].as_py())
                text = "\n\n".join(page.article) if page.marked else None
                yield hosts[i].as_py(), tuple(page.plain), (ids[i], urls[i].as_py(), paths[i].as_py(), text)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> Iterator[tuple]:
            for run in compare_runs(read(batches), reach):
                own = None if run.open or all(p[3] is not None for p in run.pages) else "\n\n".join(without_frame(run.lines, run.neighbours))
                yield from ((i, u, own if text is None else text) for i, u, _, text in run.pages if text is not None or not run.open)

        return _batches(texts(), schema)

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def at_edges() -> Iterator[tuple]:
            for run in compare_runs(read(batches), reach):
                if run.at_edge:
                    unmarked = [p for p in run.pages if p[3] is None] if run.open else []
                    # One page stands for a group that only serves as a neighbour.
                    for i, u, path, _ in unmarked or run.pages[:1]:
                        yield i, u, run.host, path, "\n".join(run.lines), bool(unmarked)

        return _batches(at_edges(), edge_schema)

    def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pages() -> Iterator[tuple]:
            for batch in batches:
                for i, row in enumerate(batch.drop_columns(["id"]).to_pylist()):
                    yield row["host"], tuple(row["lines"].split("\n") if row["lines"] else ()), (batch.column("id")[i], row["url"], row["open"])

        def texts() -> Iterator[tuple]:
            for run in compare_runs(pages(), reach, whole=True):
                if any(p[2] for p in run.pages):
                    own = "\n\n".join(without_frame(run.lines, run.neighbours))
                    yield from ((i, u, own) for i, u, is_open in run.pages if is_open)

        return _batches(texts(), schema)

    at_edges = ranged.mapInArrow(edges, edge_schema).repartition("host").sortWithinPartitions("host", "path", "id")
    return ranged.mapInArrow(extract, schema).unionByName(at_edges.mapInArrow(join_edges, schema))


def _batches(rows: Iterator[tuple], schema: StructType) -> Iterator[pa.RecordBatch]:
    """Rows with an Arrow value first, in batches of bounded size."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row[1:] if isinstance(v, str))
        if len(held) == 5_000 or size > 1 << 24:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    ids, *columns = zip(*rows, strict=True)
    kinds = [pa.bool_() if f.dataType.typeName() == "boolean" else pa.string() for f in schema.fields[1:]]
    return pa.RecordBatch.from_arrays(
        [pa.array([i.as_py() for i in ids], ids[0].type), *(pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True))], names=schema.names
    )


def page_main_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored web page and its length."""
    return main_texts(read_corpus(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
