"""Stored web pages as rows: table cells and tag attributes.

Pages are rows of a DataFrame (``page_id``, ``html``), so parsing is spread over tasks by
Spark and each page is parsed once, inside the task that holds it. The only Python here is
a small cell scanner built on the standard library's ``html.parser``; everything after the
scan (month lookup, dates, joins, upserts) is Spark expressions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

try:
    from pyspark import cloudpickle

    # Python workers get this module's code with the task, so they need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

TABLE_SCHEMA = (
    "has_header boolean, has_body boolean, "
    "cells array<struct<section: string, row_idx: int, grid_col: int, row_class: string, rowspan: int, text: string>>"
)
_CELL = pa.struct({
    "section": pa.string(), "row_idx": pa.int32(), "grid_col": pa.int32(), "row_class": pa.string(), "rowspan": pa.int32(), "text": pa.string(),
})
# Cells of a page take many times the memory of its text, so only those of a few pages are held at once.
PAGES_AT_ONCE = 32


class _TableScanner(HTMLParser):
    """Collects the cells of the first header ``tr`` and the first body ``tbody`` of given classes."""

    def __init__(self, header_class: str, body_class: str):
        super().__init__(convert_charrefs=True)
        self.header_class, self.body_class = header_class, body_class
        self.header_done = self.body_done = False
        self.found_header = self.found_body = False
        self.section: str | None = None
        self.depth = 0
        self.rows: dict[str, list[dict]] = {"header": [], "body": []}
        self.row: dict | None = None
        self.cell: dict | None = None

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row["cells"].append(self.cell)
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None and self.section is not None:
            self.rows[self.section].append(self.row)
        self.row = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        cls = a.get("class")
        if self.section is None:
            if tag == "tr" and not self.header_done and cls == self.header_class:
                self.section, self.found_header = "header", True
                self.row = {"cells": [], "cls": None}
            elif tag == "tbody" and not self.body_done and cls == self.body_class:
                self.section, self.found_body = "body", True
            return
        if self.section == "body" and tag == "tbody":
            self.depth += 1
        if tag == "tr":
            if self.section == "header":
                return
            self._close_row()
            self.row = {"cells": [], "cls": None}
            return
        if self.row is None:
            return
        if self.row["cls"] is None and cls is not None and cls.split():
            self.row["cls"] = cls.split()[0]
        if tag in ("td", "th"):
            self._close_cell()
            if tag == "td":
                try:
                    span = max(1, int(a.get("rowspan") or 1))
                except ValueError:
                    span = 1
                self.cell = {"span": span, "text": []}

    def handle_endtag(self, tag):
        if self.section is None:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            if self.section == "header":
                self._close_row()
                self.section, self.header_done = None, True
            else:
                self._close_row()
        elif tag == "tbody" and self.section == "body":
            if self.depth:
                self.depth -= 1
                return
            self._close_row()
            self.section, self.body_done = None, True
        elif tag in ("table", "thead") and self.section == "header":
            self._close_row()
            self.section, self.header_done = None, True

    def handle_data(self, data):
        if self.cell is not None:
            self.cell["text"].append(data)

    def finish(self):
        self.close()
        if self.section is not None:
            self._close_row()
            if self.section == "header":
                self.header_done = True
            else:
                self.body_done = True
            self.section = None


def _grid(rows: list[dict]) -> Iterator[tuple[int, int, str | None, int, str]]:
    """Grid positions of cells, with cells of earlier rows occupying their rowspan."""
    taken: dict[tuple[int, int], bool] = {}
    for r, row in enumerate(rows):
        col = 0
        for cell in row["cells"]:
            while (r, col) in taken:
                col += 1
            for k in range(1, cell["span"]):
                taken[(r + k, col)] = True
            yield r, col, row["cls"], cell["span"], "".join(cell["text"])
            col += 1


def scan_table(html: str, header_class: str, body_class: str) -> tuple[bool, bool, list[tuple]]:
    """Cells of one page: (header found, body found, [(section, row_idx, grid_col, row_class, rowspan, text)])."""
    p = _TableScanner(header_class, body_class)
    p.feed(html or "")
    p.finish()
    cells = [("header", *c) for c in _grid(p.rows["header"])] + [("body", *c) for c in _grid(p.rows["body"])]
    return p.found_header, p.found_body, cells


def scan_pages(batches: Iterator[pa.Array], header_class: str, body_class: str) -> Iterator[pa.Array]:
    """:func:`scan_table` of every page, one struct each, a few pages at a time."""
    for batch in batches:
        for start in range(0, len(batch), PAGES_AT_ONCE):
            found = [scan_table(page.as_py(), header_class, body_class) for page in batch.slice(start, PAGES_AT_ONCE)]
            cells = [cell for _, _, of_page in found for cell in of_page]
            columns = zip(*cells) if cells else [()] * len(_CELL)
            flat = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _CELL)], fields=list(_CELL))
            ends = accumulate((len(of_page) for _, _, of_page in found), initial=0)
            yield pa.StructArray.from_arrays([
                pa.array([header for header, _, _ in found], pa.bool_()), pa.array([body for _, body, _ in found], pa.bool_()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat),
            ], names=["has_header", "has_body", "cells"])


def scan_html_table(html: Column, header_class: str, body_class: str) -> Column:
    """The first matching header row and body of a page: whether each was found, and every ``td`` of both.

    The result is one struct per page (``has_header``, ``has_body``, ``cells``), so a page is parsed once
    however many of its parts a query uses.
    """

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return scan_pages(batches, header_class, body_class)

    return F.arrow_udf(scan, TABLE_SCHEMA)(html)


# Attributes of the first tag with a given data-item-id, by JVM regular expressions. Every repetition is possessive,
# so a match neither goes back nor takes a deeper stack for a longer tag.

_ATTRIBUTE = r"""(?<=[\s"'/])[^\s=>"'/]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]++))?"""
_NAME_AND_VALUE = r"""(?s)^[^=]*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|(.*+)))?$"""


def tags(html: Column, tag: str) -> Column:
    """The text of every ``<tag ...>`` of a page, in any case; a ``>`` inside quotes does not end a tag."""
    return F.regexp_extract_all(html, F.lit(rf"""<(?i:{tag})(?=[\s>/])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""), F.lit(0))


def attribute(tag_text: Column, name: str) -> Column:
    """Raw (undecoded) value of a tag's first attribute ``name``, '' when it has none; NULL when absent."""
    own = F.filter(
        F.regexp_extract_all(tag_text, F.lit(_ATTRIBUTE), F.lit(0)),
        lambda a: F.lower(F.regexp_extract(a, r"^[^\s=]++", 0)) == name,
    )
    return F.regexp_replace(F.get(own, F.lit(0)), _NAME_AND_VALUE, "$1$2$3")


def first_tag(html: Column, tag: str, item_id: str, prefix: bool = False) -> Column:
    """Text of the first ``<tag ...>`` whose ``data-item-id`` equals (or starts with) ``item_id``; NULL if none.

    Tag and attribute names match in any case, as in HTML; attribute values match exactly.
    """
    def is_item(text: Column) -> Column:
        value = attribute(text, "data-item-id")
        return value.startswith(item_id) if prefix else value == item_id

    # Only tags that hold the text at all are taken apart.
    return F.get(F.filter(tags(html, tag), lambda t: t.contains(item_id) & is_item(t)), F.lit(0))


def _unescape_series(s: pd.Series) -> pd.Series:
    import html as _html

    return s.map(lambda v: _html.unescape(v) if isinstance(v, str) else v)


_unescape = F.pandas_udf(_unescape_series, T.StringType())


def decode_entities(c: Column) -> Column:
    """HTML character references decoded; text without ``&`` is passed through untouched.

    Only text holding ``&`` reaches the Python decoder; all other rows hand it a NULL.
    """
    return F.coalesce(_unescape(F.when(c.contains("&"), c)), c)


def scan_html_attrs(pages: DataFrame, selectors: dict[str, tuple[str, str, bool, str]]) -> DataFrame:
    """One column per selector: ``name -> (tag, data-item-id, prefix match, attribute)``.

    The value is the decoded attribute of the first matching tag, '' when the tag has no
    such attribute, and NULL when no tag matches.
    """
    # Each step is a projection of its own, so that no tag is looked for twice.
    shown = pages.withColumn("_shown", F.regexp_replace("html", r"(?s)<!--.*?(?:-->|\z)", ""))
    found = shown.withColumns({f"_tag_{n}": first_tag(F.col("_shown"), *where) for n, (*where, _) in selectors.items()})
    raw = found.withColumns({
        f"_raw_{n}": F.when(F.col(f"_tag_{n}").isNotNull(), F.coalesce(attribute(F.col(f"_tag_{n}"), attr), F.lit("")))
        for n, (*_, attr) in selectors.items()
    })
    return raw.select(*pages.columns, *(decode_entities(F.col(f"_raw_{n}")).alias(n) for n in selectors))
