"""The main text of web pages, found by a conditional random field.

A page becomes a row of blocks: stretches of text that no block-level tag interrupts, each
with the tags and attributes around it. Every block has features of its ancestors and of
its text. A linear-chain CRF scores a label, main text or not, for each block and each
pair of neighbours; Viterbi finds the best labels of the whole page. The field is trained
on labelled pages of common layouts (see `page_layouts`).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from docflow.llm.page_layouts import labelled_pages
from docflow.tables import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=(?:\s*"[^"]*"|\s*'[^']*')?+)*+)>|<[!?][^>]*>""", re.S)
#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template svg iframe title textarea select math canvas audio video".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag ends an open element of these kinds.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CLOSES_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())

TAGS = "article main section nav header footer aside form button ul ol li table blockquote pre figure figcaption h1 h2 h3 h4 h5 h6 p dl address body".split()
#: Parts of class, id and role names, by what they tell of an element.
NAMES = {
    "content": r"content|article|post|entry|story|main|body|text",
    "menu": r"nav|menu|breadcrumb|pagination|pager|toc|skip",
    "header": r"header|masthead|logo|topbar|hero",
    "footer": r"foot|copyright|legal|imprint|colophon",
    "side": r"side|widget|rail|related|recommend|trending|popular|more-",
    "advert": r"\bads?\b|advert|sponsor|promo|banner|\bad-|-ad\b|affiliate",
    "notice": r"cookie|consent|gdpr|notice|alert|popup|modal|overlay|toast|warning",
    "form": r"form|subscribe|newsletter|signup|login|search|poll",
    "share": r"share|social|follow|tags?\b|meta|byline|author-box",
    "comment": r"comment|disqus|repl(?:y|ies)|discussion|respond|review",
}
_NAMES = {k: re.compile(v) for k, v in NAMES.items()}
_ATTRIBUTE = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
TEXT_FEATURES = ("short", "medium", "long", "sentence", "linked", "rights", "bar", "always")
FEATURES = {name: i for i, name in enumerate([*(f"<{t}>" for t in TAGS), *NAMES, *TEXT_FEATURES])}


class Block(NamedTuple):
    text: str
    features: list[int]


@lru_cache(maxsize=10_000)
def _told(tag: str, attributes: str) -> frozenset[int]:
    """What an element tells of the blocks inside it."""
    names = " ".join(_ATTRIBUTE.findall(attributes)).lower()
    own = {FEATURES[f"<{tag}>"]} if f"<{tag}>" in FEATURES else set()
    return frozenset(own | {FEATURES[k] for k, found in _NAMES.items() if names and found.search(names)})


@lru_cache
def _end_of(name: str) -> re.Pattern:
    return re.compile(rf"</{name}\s*>", re.I)


def _of_text(text: str, linked: int) -> Iterator[int]:
    words = text.count(" ") + 1
    yield FEATURES["short" if words < 5 else "medium" if words < 15 else "long"]
    if text[-1] in ".!?…:;\"”'»)" and words > 3:
        yield FEATURES["sentence"]
    if linked * 2 > len(text):
        yield FEATURES["linked"]
    if "©" in text or "(c)" in text:
        yield FEATURES["rights"]
    if " | " in text and words < 15:
        yield FEATURES["bar"]
    yield FEATURES["always"]


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space turned into single spaces."""
    found: list[Block] = []
    stack: list[tuple[str, frozenset[int]]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                told = frozenset().union(*(t for _, t in stack))
                found.append(Block(text, [*told, *_of_text(text, linked)]))
            parts.clear()
        linked = 0

    while tag := TAG.search(html, at):
        if tag.start() > at:
            parts.append(html[at : tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                in_link = not tag[1]
        elif name in ("svg", "math") and tag[3].endswith("/"):
            pass
        elif name in HIDDEN:
            # Nothing but its end tag counts in there. Without one, a script or style runs to the end of the page.
            if not tag[1] and (end := _end_of(name).search(html, at)):
                at = end.end()
            elif not tag[1] and name in ("script", "style"):
                at = len(html)
        elif name:
            end_block()
            if tag[1]:
                if any(open_name == name for open_name, _ in stack):
                    while stack.pop()[0] != name:
                        pass
            elif name not in EMPTY:
                if stack and (stack[-1][0] in CLOSES.get(name, ()) or stack[-1][0] == "p" and name in CLOSES_P):
                    stack.pop()
                stack.append((name, _told(name, tag[3])))
    parts.append(html[at:])
    end_block()
    return found


class Field(NamedTuple):
    """Weights per feature and label, and per pair of neighbouring labels (0: other, 1: main text)."""

    features: np.ndarray
    pairs: np.ndarray

    def best(self, page: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks."""
        scores = [self.features[b.features].sum(axis=0).tolist() for b in page]
        (oo, om), (mo, mm) = self.pairs.tolist()
        other, main, back = *scores[0], []
        for o, m in scores[1:]:
            back.append((int(main + mo > other + oo), int(main + mm > other + om)))
            other, main = max(other + oo, main + mo) + o, max(other + om, main + mm) + m
        labels = [int(main > other)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def train(pages: Iterable[tuple[list[Block], list[int]]], passes: int = 15, rate: float = 0.2, decay: float = 1e-4) -> Field:
    """Fit a field by AdaGrad on the likelihood of each page's labels."""
    pages = [(page, np.array(labels)) for page, labels in pages if page]
    weights, pairs = np.zeros((len(FEATURES), 2)), np.zeros((2, 2))
    seen, seen_pairs = np.full(weights.shape, 1e-3), np.full((2, 2), 1e-3)
    rng = np.random.default_rng(5)
    for _ in range(passes):
        for i in rng.permutation(len(pages)):
            page, labels = pages[i]
            n = len(page)
            on = np.zeros((n, len(FEATURES)))
            for k, block in enumerate(page):
                on[k, block.features] = 1
            scores = on @ weights
            ahead, behind = scores.copy(), np.zeros((n, 2))
            for k in range(1, n):
                ahead[k] += np.logaddexp(*(ahead[k - 1][:, None] + pairs))
                behind[-k - 1] = np.logaddexp(*(pairs + scores[-k] + behind[-k]).T)
            total = np.logaddexp(*ahead[-1])
            wrong = np.exp(ahead + behind - total) - np.eye(2)[labels]
            both = np.exp(ahead[:-1, :, None] + pairs + (scores + behind)[1:, None, :] - total).sum(axis=0)
            np.subtract.at(both, (labels[:-1], labels[1:]), 1)
            for w, s, g in ((weights, seen, on.T @ wrong + decay * weights), (pairs, seen_pairs, both)):
                s += g**2
                w -= rate * g / np.sqrt(s)
    return Field(weights, pairs)


def trained_field() -> Field:
    """A field trained on the labelled layouts."""
    return train((page, [int(MAIN_MARK in b.text) for b in page]) for page in map(blocks, labelled_pages(MAIN_MARK)))


#: A made-up word that marks the main text of training pages.
MAIN_MARK = "mmaintextt"


def main_text(html: str, model: Field) -> str:
    """The main blocks of a page, with an empty line between them."""
    page = blocks(html)
    return "\n\n".join(b.text for b, main in zip(page, model.best(page)) if main) if page else ""


def extract_text(pages: DataFrame, model: Field | None = None) -> DataFrame:
    """The main text of each page.

    Needs page_id, url and html; other columns are ignored. Returns page_id, url, text (empty
    where there is none, as for a null page) and n_chars. Repeated rows stay.
    """
    model = model or trained_field()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", model) for html in batch.column("html")]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch.column("page_id"), "url": batch.column("url"),
                "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64()),
            })

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_text(read_table(spark, root, "pages"))
