"""Element extraction from fetched HTML pages.

Parsing runs on the executors in ``mapInPandas``: each Arrow batch of pages is
decoded and parsed with the standard library's lenient ``html.parser`` and turned
into flat rows, so Spark still partitions the pages and shuffles the results.

Parsing rules:

* bytes are decoded by the ``charset`` parameter of the content type (any case),
  else as UTF-8; invalid bytes become U+FFFD;
* an element without an end tag stays open, so later elements nest inside it,
  until the end tag of an enclosing element closes everything opened within it;
  an end tag that matches no open element is ignored;
* comments, declarations and the content of ``script`` and ``style`` add neither
  elements nor text; character references are decoded (``&nbsp;`` is U+00A0);
* an element's text is all its descendant text; a text node of ASCII whitespace
  only counts as one line feed if it holds one, else as one space.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements that never hold content, so they open nothing.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr "
    "basefont bgsound frame keygen command menuitem spacer".split()
)
# Elements whose content is raw text that is not part of the document's text.
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))
# The whitespace that collapses a text node: space, tab, line feed, form feed, return.
ASCII_SPACES = " \t\n\f\r"

_CHARSET = re.compile(r"charset\s*=\s*[\"']?([^\s;\"']+)", re.IGNORECASE)


def decode_body(body: bytes, content_type: str | None) -> str:
    """Decode a response body by its declared charset, else UTF-8, with replacement.

    A charset that is unknown or can't decode text (``base64``, ``idna``) counts as none.
    """
    declared = _CHARSET.search(content_type or "")
    if declared:
        try:
            return bytes(body).decode(declared.group(1), errors="replace")
        except (LookupError, ValueError):
            pass
    return bytes(body).decode("utf-8", errors="replace")


class _ElementCollector(HTMLParser):
    """Collects the wanted elements in document order with their attributes and text.

    An element's text is a range of the page's text, so nested elements share it.
    """

    def __init__(self, wanted: frozenset[str]):
        super().__init__(convert_charrefs=True)
        self.wanted = wanted
        self.stack: list[tuple[str, int | None]] = []
        self.open: Counter[str] = Counter()
        self.records: list[tuple[str, dict[str, str | None], int]] = []
        self.ends: dict[int, int] = {}
        self.text: list[str] = []
        self.length = 0
        self.pending: list[str] = []
        self.raw_depth = 0

    def updatepos(self, i: int, j: int) -> int:
        """Nothing here asks for line numbers, so they are not counted."""
        return j

    def _flush(self) -> None:
        if not self.pending:
            return
        text = "".join(self.pending)
        self.pending = []
        if self.raw_depth:
            return
        if not text.strip(ASCII_SPACES):
            text = "\n" if "\n" in text else " "
        self.text.append(text)
        self.length += len(text)

    def _record(self, tag: str, attrs) -> int | None:
        if tag not in self.wanted or self.raw_depth:
            return None
        values: dict[str, str | None] = {}
        for name, value in attrs:
            values[name] = "" if value is None else value
        self.records.append((tag, values, self.length))
        return len(self.records) - 1

    def handle_starttag(self, tag, attrs):
        self._flush()
        record = self._record(tag, attrs)
        if tag in VOID_ELEMENTS:
            self._close(record)
            return
        self.stack.append((tag, record))
        self.open[tag] += 1
        if tag in RAW_TEXT_ELEMENTS:
            self.raw_depth += 1

    def handle_startendtag(self, tag, attrs):
        self._flush()
        self._close(self._record(tag, attrs))

    def _close(self, record: int | None) -> None:
        if record is not None:
            self.ends[record] = self.length

    def handle_endtag(self, tag):
        self._flush()
        while self.open[tag]:
            name, record = self.stack.pop()
            self.open[name] -= 1
            self._close(record)
            if name in RAW_TEXT_ELEMENTS:
                self.raw_depth -= 1
            if name == tag:
                return

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()


    def spans(self) -> list[tuple[int, int]]:
        """Where the text of each collected element starts and ends in the page's text."""
        return [(start, self.ends.get(number, self.length)) for number, (_, _, start) in enumerate(self.records)]


def _parsed(html: str, wanted: Iterable[str]) -> tuple[_ElementCollector, str]:
    parser = _ElementCollector(frozenset(wanted))
    parser.feed(html)
    parser.close()
    parser._flush()
    return parser, "".join(parser.text)


def collect_elements(html: str, wanted: Iterable[str]) -> list[tuple[str, dict[str, str | None], str]]:
    """``(tag, attributes, text)`` of every wanted element, in document order."""
    parser, text = _parsed(html, wanted)
    places = zip(parser.records, parser.spans(), strict=True)
    return [(tag, attrs, text[start:end]) for (tag, attrs, _), (start, end) in places]


def element_lines(html: str, tag: str) -> set[str]:
    """The distinct non-empty lines of the texts of all ``tag`` elements.

    Elements that are nested, or never closed, hold the same lines again and again. Only
    where an element starts or ends can it have a line of its own; the whole lines between
    are ranges of the page's lines, and their union is read once.
    """
    parser, text = _parsed(html, (tag,))
    breaks = [m.start() for m in re.finditer("\n", text)]
    whole = [0] * (len(breaks) + 1)
    pieces = set()
    for start, end in set(parser.spans()):
        first, after = bisect_left(breaks, start), bisect_left(breaks, end)
        if first == after:
            pieces.add((start, end))
        else:
            pieces |= {(start, breaks[first]), (breaks[after - 1] + 1, end)}
            whole[first] += 1
            whole[after - 1] -= 1
    inner = enumerate(accumulate(whole))
    pieces |= {(breaks[line] + 1, breaks[line + 1]) for line, covered in inner if covered}
    return {text[start:end] for start, end in pieces if start < end}


def _page_rows(batches: Iterator[pd.DataFrame], tag: str, with_href: bool) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        urls, positions, hrefs, texts = [], [], [], []
        for url, body, content_type in zip(pdf["url"], pdf["body"], pdf["content_type"]):
            if body is None:
                continue
            html = decode_body(body, None if pd.isna(content_type) else content_type)
            for pos, (_, attrs, text) in enumerate(collect_elements(html, (tag,))):
                urls.append(url)
                positions.append(pos)
                hrefs.append(attrs.get("href"))
                texts.append(text)
        if not urls:
            continue
        columns = {"url": urls, "pos": pd.array(positions, dtype="int32")}
        if with_href:
            columns["href"] = pd.array(hrefs, dtype=object)
        columns["text"] = texts
        yield pd.DataFrame(columns)


def _list_item_rows(batches):
    return _page_rows(batches, "li", with_href=False)


def _link_rows(batches):
    return _page_rows(batches, "a", with_href=True)


def extract_list_items(pages: DataFrame) -> DataFrame:
    """One row per ``li`` element of each page: ``url, pos, text`` (pos 0-based).

    ``pages`` needs ``url``, ``body`` (binary) and ``content_type`` columns.
    """
    return pages.select("url", "body", "content_type").mapInPandas(
        _list_item_rows, "url string, pos int, text string"
    )


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per ``a`` element: ``url, pos, href, text``; href NULL when absent."""
    return pages.select("url", "body", "content_type").mapInPandas(
        _link_rows, "url string, pos int, href string, text string"
    )


def first_link(body: Column, content_type: Column, marker: str) -> Column:
    """``struct<missing_href boolean, text string>`` of one page, parsed once.

    ``missing_href`` tells whether any ``a`` element lacks a target; ``text`` is that of
    the first link whose target contains ``marker`` (case-sensitive), NULL without one.
    A NULL body has no links.
    """

    @F.pandas_udf("missing_href boolean, text string")
    def summary(bodies: pd.Series, types: pd.Series) -> pd.DataFrame:
        rows = []
        for raw, declared in zip(bodies, types):
            links = []
            if raw is not None:
                links = collect_elements(decode_body(raw, None if pd.isna(declared) else declared), ("a",))
            targets = [(attrs.get("href"), text) for _, attrs, text in links]
            found = next((text for href, text in targets if href is not None and marker in href), None)
            rows.append((any(href is None for href, _ in targets), found))
        return pd.DataFrame(rows, columns=["missing_href", "text"])

    return summary(body, content_type)


def list_item_lines(body: Column, content_type: Column) -> Column:
    """``array<string>``: the distinct non-empty lines of a page's ``li`` elements.

    NULL for a NULL body. Takes time and space in proportion to the page where
    ``extract_list_items`` repeats the text of nested items.
    """

    @F.pandas_udf("array<string>")
    def lines(bodies: pd.Series, types: pd.Series) -> pd.Series:
        return pd.Series(
            [
                None if raw is None else list(element_lines(decode_body(raw, None if pd.isna(declared) else declared), "li"))
                for raw, declared in zip(bodies, types)
            ],
            dtype=object,
        )

    return lines(body, content_type)


# The functions above run in Python workers, which need not have this package
# installed: their code travels with each task instead of being imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
