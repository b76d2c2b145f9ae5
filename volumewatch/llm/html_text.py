"""The main text of web pages, by a graphical model on the page's tree of elements.

Each block element, and each inline element that names a part of the page, is content or
not. What the element looks like speaks for one or the other, and so do its parent and its
children. Messages sent up the tree and down again give every element's probability given
the whole page. The weights are learned from pages that mark their article themselves.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volumewatch.llm.tables import read_table

SAMPLE_PAGES = 300
SAMPLE_CHARS = 50_000
_NODES_AT_ONCE = 10_000
_DEEPEST = 500

# Elements that start a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table "
    "tbody tfoot thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("iframe script style textarea title xmp".split())  # hold text up to their end tag, no elements
UNSEEN = RAW | frozenset("button canvas datalist head noscript object select svg template".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("blockquote p pre".split())
# Elements and ARIA roles for the article, and for what stands beside it.
MAIN_TAGS = frozenset("article main".split())
SIDE_TAGS = frozenset("aside dialog footer form menu nav search".split())
SIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words that classes and ids use for the article, and for what stands beside it.
MAIN_WORDS = frozenset("article content entry main post story".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "promoted promotion recommended related replies reply respond share sharing sidebar signup social sponsor sponsored "
    "subscribe teaser toolbar widget widgets".split()
)
# An item ends the open item of its kind, up to the element that holds such items.
ITEMS = {"li": "li", "dt": "term", "dd": "term", "tr": "row", "td": "cell", "th": "cell"}
HOLDERS = {"ul": ("li",), "ol": ("li",), "menu": ("li",), "dl": ("term",), "table": ("row", "cell"), "tr": ("cell",)}

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s"'/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_END = re.compile(r"[.!?。！？](?:\s|$)")

MAIN, SIDE, FORM = 1, -1, -2  # some sites wrap a whole page in a form, so a form may hold a main part
# What the model sees of an element, with the weight that learning starts from and is drawn to.
FEATURES = {
    "any element": -0.5,
    "names itself main": 1.0,
    "names itself side": -1.0,
    "in a part named main": 4.0,
    "in a part named side": -8.0,
    "share of text in links": -2.0,
    "length of text": 1.0,
    "sentences": 1.0,
    "paragraph": 0.5,
    "heading": 0.0,
    "no text": 0.0,
}
_NAMED = slice(1, 5)
_CHANGE = 2.0  # starting cost of an element that differs from its parent


@dataclass
class Frame:
    """An open element: its node in the model, and what its contents inherit."""

    tag: str
    node: int
    depth: int
    block: int  # place of the innermost open block on the stack
    part: int
    unseen: bool
    items: dict[str, int]
    inline: dict[str, int] = field(default_factory=dict)  # how many plain inline elements are open


def named_part(tag: str, attributes: str, part: int) -> int:
    """Whether an element names itself a main or a side part of the page; 0 if neither."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    role = found.get("role", "").lower()
    if "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", ""):
        return SIDE
    words = []
    if tag not in ("html", "body"):
        for name in f"{found.get('class', '')} {found.get('id', '')}".split():
            own = [w.lower() for w in _WORD.findall(name)]
            words += [] if own[:1] in (["has"], ["no"], ["with"]) else [*own, "".join(own)]
    if tag in SIDE_TAGS or role in SIDE_ROLES or not SIDE_WORDS.isdisjoint(words):
        return SIDE
    if tag == "header" or "header" in words:  # an article's own header holds its title
        return 0 if part == MAIN else SIDE
    return MAIN if tag in MAIN_TAGS or role in MAIN_TAGS or not MAIN_WORDS.isdisjoint(words) else 0


class Page:
    """The tree of a page: each node's parent, depth and features, and the text it holds."""

    def __init__(self, source: str | None):
        self.parents: list[int] = []
        self.depths: list[int] = []
        self.marked: list[bool] = []  # inside an article or main element, and in no side part
        self.kinds: list[tuple] = []
        self.chars: list[list[int]] = []  # characters, characters in links, sentence ends
        self.pieces: list[tuple[int, int, str]] = []  # number of the block, node, text
        self.number = 0
        self.stack: list[Frame] = []
        self.open: dict[str, int] = {}
        self.link = -1  # place on the stack where a link was opened
        self._push("html", "", 0)
        self._read(source or "")

    def _push(self, tag: str, attributes: str, own: int) -> None:
        above = self.stack[-1] if self.stack else Frame("", -1, -1, 0, 0, False, {})
        part = own if own and (above.part != SIDE or tag == "main") else above.part
        part = FORM if part == SIDE and tag == "form" and above.part != SIDE else part
        items = {k: v for k, v in above.items.items() if k not in HOLDERS.get(tag, ())}
        place = len(self.stack)
        if tag in ITEMS:
            items[ITEMS[tag]] = place
        deeper = above.depth < _DEEPEST
        parent = above.node if deeper or above.node < 0 else self.parents[above.node]
        self.parents.append(parent)
        self.depths.append(above.depth + 1 if deeper else above.depth)
        marked = tag in MAIN_TAGS or (above.node >= 0 and self.marked[above.node])
        self.marked.append(marked and part >= 0)
        self.kinds.append((own == MAIN, own == SIDE, part == MAIN, part < 0, tag in PARAGRAPHS, tag in HEADINGS))
        self.chars.append([0, 0, 0])
        block = place if tag in BLOCKS else above.block
        unseen = above.unseen or tag in UNSEEN
        self.stack.append(Frame(tag, len(self.parents) - 1, self.depths[-1], block, part, unseen, items))
        self.open[tag] = self.open.get(tag, 0) + 1

    def _pop_to(self, place: int) -> None:
        """Close the element at ``place`` of the stack and all in it; the root stays."""
        for frame in self.stack[max(place, 1) :]:
            self.open[frame.tag] -= 1
            self.number += frame.tag in BLOCKS
        if self.link >= max(place, 1):
            self.link = -1
        del self.stack[max(place, 1) :]

    def _start(self, tag: str, attributes: str) -> None:
        top = self.stack[-1]
        if tag == "br" or tag in ("td", "th"):
            self._text(" ")
        if tag in BLOCKS:
            self.number += 1
            if self.stack[top.block].tag == "p":
                self._pop_to(top.block)
        if tag in ITEMS and ITEMS[tag] in self.stack[-1].items:
            self._pop_to(self.stack[-1].items[ITEMS[tag]])
        if tag in VOID or tag == "html":
            return
        own = named_part(tag, attributes, self.stack[-1].part)
        if tag in BLOCKS or tag in UNSEEN or tag in ITEMS or own:
            self._push(tag, attributes, own)
        else:
            top = self.stack[-1]
            top.inline[tag] = top.inline.get(tag, 0) + 1
        if tag == "a":
            self.link = len(self.stack) - 1

    def _end(self, tag: str) -> None:
        top = self.stack[-1]
        if tag == "a":
            self.link = -1
        if top.inline.get(tag):
            top.inline[tag] -= 1
        elif self.open.get(tag) and tag != "html":
            place = len(self.stack) - 1
            # An inline element is not closed from within another block, nor from too deep inside.
            lowest = 0 if tag in BLOCKS or tag in UNSEEN or tag in ITEMS else max(top.block, place - _DEEPEST)
            while place > lowest and self.stack[place].tag != tag:
                place -= 1
            if place > lowest:
                self._pop_to(place)
        elif tag == "p":  # stands for an empty paragraph
            self.number += 1

    def _text(self, text: str) -> None:
        top = self.stack[-1]
        if top.unseen or not text:
            return
        self.pieces.append((self.number, top.node, text))
        length = len(text) if not text.isspace() else 0
        if length:
            counts = self.chars[top.node]
            counts[0] += length
            counts[1] += length if self.link >= 0 else 0
            counts[2] += len(_SENTENCE_END.findall(text))

    def _read(self, source: str) -> None:
        at = 0
        while at < len(source):
            token = _TOKEN.search(source, at)
            self._text(html.unescape(source[at : token.start() if token else len(source)]))
            if not token:
                return
            at = token.end()
            if not token["tag"]:
                continue
            tag = token["tag"].lower()
            if token["end"]:
                self._end(tag)
            elif tag in RAW:
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.I).search(source, at)
                at = end.end() if end else len(source)
            else:
                self._start(tag, token["attributes"])

    def features(self) -> np.ndarray:
        kinds = np.array(self.kinds, np.float32)
        chars = np.array(self.chars, np.float32)
        length = chars[:, 0]
        shown = [chars[:, 1] / np.maximum(length, 1), np.log1p(length) / 5, np.log1p(chars[:, 2]) / 2]
        ones = np.ones((len(kinds), 1), np.float32)
        return np.hstack([ones, kinds[:, :4], np.stack(shown, axis=1), kinds[:, 4:], (length == 0)[:, None]]).astype(np.float32)

    def text(self, content: np.ndarray) -> str:
        """The text of the nodes in ``content``: blocks in page order, an empty line between them."""
        blocks: dict[int, list[str]] = {}
        for number, node, text in self.pieces:
            if content[node]:
                blocks.setdefault(number, []).append(text)
        joined = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n\n".join(block for block in joined if block)


@dataclass
class ContentModel:
    """Weights of the features, and of each pair of states of a parent (row) and its child."""

    weights: np.ndarray
    pairs: np.ndarray


def starting_model() -> ContentModel:
    return ContentModel(np.array(list(FEATURES.values())), np.array([[0.0, -_CHANGE], [-_CHANGE, 0.0]]))


def _either(scores: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp(scores.take(0, axis), scores.take(1, axis))


def content_marginals(model: ContentModel, x: np.ndarray, parents: np.ndarray, depths: np.ndarray):
    """Each node's probability of being content, and each node's joint one with its parent.

    The nodes form any number of trees; roots have depth 0. Messages go up the trees, then
    down, all nodes of one depth at a time.
    """
    below = np.zeros((len(x), 2))  # what a node and all under it say of its two states
    below[:, 1] = x @ model.weights
    order = np.argsort(depths, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(depths))[:-1]) if len(x) else []
    sent = np.zeros((len(x), 2))
    for level in reversed(levels[1:]):
        sent[level] = _either(model.pairs[None] + below[level][:, None, :], 2)
        sent[level] -= sent[level].max(axis=1, keepdims=True)
        np.add.at(below, parents[level], sent[level])
    whole = below.copy()
    joint = np.zeros((len(x), 2, 2))
    for level in levels[1:]:
        others = whole[parents[level]] - sent[level]
        both = others[:, :, None] + model.pairs[None] + below[level][:, None, :]
        both -= both.max(axis=(1, 2), keepdims=True)
        whole[level] = _either(both, 1)
        joint[level] = np.exp(both) / np.exp(both).sum(axis=(1, 2), keepdims=True)
    return 1 / (1 + np.exp(np.clip(whole[:, 0] - whole[:, 1], -50, 50))), joint


def forest(pages: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, parents and depths of several pages as one table of nodes."""
    starts = np.cumsum([0, *(len(p[0]) for p in pages)])
    parents = [np.where(p[1] < 0, -1, p[1] + start) for p, start in zip(pages, starts, strict=False)]
    return np.concatenate([p[0] for p in pages]), np.concatenate(parents), np.concatenate([p[2] for p in pages])


def fit(pages: list, labels: np.ndarray, rounds: int = 150, rate: float = 0.05, decay: float = 0.01) -> ContentModel:
    """The weights under which the labels of all nodes together are likeliest.

    ``decay`` draws them to the starting weights, so that what the pages don't show keeps a
    sensible weight.
    """
    x, parents, depths = forest(pages)
    start, inner, scale = starting_model(), depths > 0, 1 / len(pages)
    truth = np.zeros((len(x), 2, 2))
    truth[np.flatnonzero(inner), labels[parents[inner]].astype(int), labels[inner].astype(int)] = 1
    model = starting_model()
    moments = [np.zeros(start.weights.shape), np.zeros(start.weights.shape), np.zeros((2, 2)), np.zeros((2, 2))]
    for step in range(1, rounds + 1):
        found, joint = content_marginals(model, x, parents, depths)
        slopes = (
            (found - labels) @ x * scale + decay * (model.weights - start.weights),
            (joint - truth).sum(axis=0) * scale + decay * (model.pairs - start.pairs),
        )
        for which, slope in enumerate(slopes):
            mean, square = moments[2 * which], moments[2 * which + 1]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            change = rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            (model.weights, model.pairs)[which][...] -= change
    return model


def train_content_model(pages: DataFrame, sample_pages: int = SAMPLE_PAGES, sample_chars: int = SAMPLE_CHARS) -> ContentModel:
    """Learn from ``html`` of pages that mark their text with an article or main element.

    At most ``sample_pages`` different pages of up to ``sample_chars`` characters are used,
    chosen by a hash of the page. Each is learned from twice: as it is, and with the names of
    its parts hidden, so that the model also learns to tell parts by their looks. Without any
    such page the starting weights stay.
    """
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]") & (F.length("html") <= sample_chars))
    hashed = marked.select("html", F.xxhash64("html").alias("h"))
    chosen = hashed.select("h").distinct().orderBy("h").limit(sample_pages)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = dict(zip(batch["h"].to_pylist(), batch["html"], strict=True))
            read = {h: Page(source.as_py()) for h, source in seen.items()}
            arrays = [
                [p.features().tobytes() for p in read.values()],
                [np.array([p.parents, p.depths, p.marked], np.int32).tobytes() for p in read.values()],
            ]
            yield pa.RecordBatch.from_arrays([pa.array(read, pa.int64()), *(pa.array(a, pa.binary()) for a in arrays)], names=["h", "x", "tree"])

    described = hashed.join(F.broadcast(chosen), "h").mapInArrow(describe, "h bigint, x binary, tree binary")
    learned, labels = [], []
    for row in sorted(described.dropDuplicates(["h"]).collect(), key=lambda r: r["h"]):
        x = np.frombuffer(row["x"], np.float32).reshape(-1, len(FEATURES))
        parents, depths, own = np.frombuffer(row["tree"], np.int32).reshape(3, -1)
        hidden = x.copy()
        hidden[:, _NAMED] = 0
        learned += [(x, parents, depths), (hidden, parents, depths)]
        labels += [own, own]
    return fit(learned, np.concatenate(labels).astype(float)) if learned else starting_model()


def main_texts(sources: list[str | None], model: ContentModel) -> Iterator[str]:
    """The main text of each page; several pages share one pass of messages."""
    waiting: list[Page] = []

    def decide() -> Iterator[str]:
        described = [(p.features(), np.array(p.parents), np.array(p.depths)) for p in waiting]
        content = content_marginals(model, *forest(described))[0] > 0.5
        start = 0
        for page in waiting:
            yield page.text(content[start : start + len(page.parents)])
            start += len(page.parents)
        waiting.clear()

    nodes = 0
    for source in sources:
        waiting.append(Page(source))
        nodes += len(waiting[-1].parents)
        if nodes > _NODES_AT_ONCE:
            yield from decide()
            nodes = 0
    if waiting:
        yield from decide()


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, and ``n_chars``, its code points.

    Blocks such as paragraphs, headings and list items are joined by an empty line. Pages
    without any main text, and NULL pages, get an empty text. Repeated rows stay. Columns of
    these names are replaced, all others stay.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)
    others = pages.drop("text", "n_chars")
    names = others.columns
    place = names.index("html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(main_texts([s.as_py() for s in batch.column(place)], sent.value))
            added = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*names, "text", "n_chars"])

    added = [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
    return others.mapInArrow(extract, T.StructType([*others.schema, *added]))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page, with weights learned from pages that mark theirs."""
    pages = read_table(spark, location, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train_content_model(pages)).select("page_id", "url", "text", "n_chars")
