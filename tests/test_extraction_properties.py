"""Brute-force checks of the extraction rules on generated input.

* On well-formed nested lists, the lenient collector finds the same items, with the
  same text, as a strict XML parser that applies the same whitespace rule.
* ``parse_count`` (Spark expressions) agrees with a plain-Python statement of the
  count rule on random strings.
"""

from __future__ import annotations

import time
import xml.etree.ElementTree as ET
from html import escape

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from volumewatch.functions.text import WHITESPACE, parse_count
from volumewatch.operators.html import ASCII_SPACES, collect_elements, element_lines

TEXT = st.text(alphabet=st.sampled_from(list("Ab é&<>,. \n\t")), max_size=6)


@st.composite
def trees(draw, depth=0):
    """A list of nodes; each node is text or (tag, children)."""
    nodes = []
    for _ in range(draw(st.integers(min_value=0, max_value=3))):
        if depth < 3 and draw(st.booleans()):
            tag = draw(st.sampled_from(["li", "ul", "b", "a", "span"]))
            nodes.append((tag, draw(trees(depth + 1))))
        else:
            nodes.append(draw(TEXT))
    return nodes


def render(nodes) -> str:
    out = []
    for node in nodes:
        if isinstance(node, str):
            out.append(escape(node, quote=False))
        else:
            tag, children = node
            out.append(f"<{tag}>{render(children)}</{tag}>")
    return "".join(out)


def collapse(text: str) -> str:
    if text and not text.strip(ASCII_SPACES):
        return "\n" if "\n" in text else " "
    return text


def strict_items(html: str) -> list[str]:
    root = ET.fromstring(f"<root>{html}</root>")

    def text_of(el) -> str:
        parts = [collapse(el.text or "")]
        for child in el:
            parts.append(text_of(child))
            parts.append(collapse(child.tail or ""))
        return "".join(parts)

    return [text_of(el) for el in root.iter("li")]


@settings(max_examples=200, deadline=None)
@given(nodes=trees())
def test_collector_matches_a_strict_parser(nodes):
    html = render(nodes)
    got = [text for _, _, text in collect_elements(html, ("li",))]
    assert got == strict_items(html)
    assert element_lines(html, "li") == {line for text in got for line in text.split("\n") if line}


@settings(max_examples=300, deadline=None)
@given(parts=st.lists(st.sampled_from(["<li>", "</li>", "<ol>", "</ol>", "<b>", "</b>", "A", "B ", "\n", " \n", "<li/>", "<!-- -->"]), max_size=30))
def test_lines_of_damaged_lists_equal_those_of_their_items(parts):
    html = "".join(parts)
    items = [text for _, _, text in collect_elements(html, ("li",))]
    assert element_lines(html, "li") == {line for text in items for line in text.split("\n") if line}


def test_unclosed_items_take_linear_time():
    started = time.time()
    found = element_lines("".join(f"<li>Person {i}\n</b>" for i in range(40_000)), "li")
    assert found == {f"Person {i}" for i in range(40_000)}
    assert time.time() - started < 10


COUNT_TEXT = st.text(alphabet=st.sampled_from(list("0123456789,+- ._x 　")), max_size=12)


def count_rule(text: str):
    cleaned = text.replace(",", "").strip(WHITESPACE)
    body = cleaned[1:] if cleaned[:1] in ("+", "-") else cleaned
    if not body or not all("0" <= c <= "9" for c in body):
        return None
    value = int(cleaned)
    return value if -(2**63) <= value < 2**63 else None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(COUNT_TEXT, min_size=1, max_size=60))
def test_parse_count_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_count(F.col("t")).alias("v")).collect()}
    assert got == {i: count_rule(t) for i, t in enumerate(texts)}
