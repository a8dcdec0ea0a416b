"""Main text of web pages, by a graphical model over the page's tree.

Every block element of a page is a node that either holds main text or does not.
Its own look (tag, class names, length, links) speaks for one state, and a
parent-child potential ties it to its parent. Sum-product messages up and
down the tree give each node's exact marginal. The weights are learned from
labelled pages with the same messages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from math import exp, log1p

import pyarrow as pa
from pyspark.sql import DataFrame

from cadence.llm.batches import with_batch_columns
from cadence.llm.columns import text_or_empty
from cadence.llm.labelled_pages import labelled_pages

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*+>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORDS = re.compile(r"[a-z]+")
LABEL = re.compile(r"\bdata-(main|other)\b")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Looks of nodes with at least 1, 2, 4 and so on characters of text, in themselves or in their children.
TEXT_OVER = tuple(f"text over {bits}" for bits in range(12))
CHILDREN_OVER = tuple(f"children over {bits}" for bits in range(12))
# Elements whose content is never text of the page.
SILENT = frozenset("script style template noscript head title textarea select option button svg math iframe "
                   "object canvas audio video datalist".split())
# Elements whose content is not markup: it ends at their own end tag.
RAW = frozenset("script style title textarea iframe noscript".split())
# Elements that can stand in a head. Any other one ends it, as text does.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Elements in which a slash at a tag's end closes it, unless the slash belongs to a value without quotes.
FOREIGN = frozenset("svg math".split())
BARE_VALUE = re.compile(r"""=\s*[^\s"']+\Z""")
# Start tags that end an open element of these kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "tbody": {"tr", "td", "th", "thead", "tbody"}}
# An open element of these kinds bounds what a tag can end.
SCOPES = frozenset("html body table ul ol dl article section div main aside nav header footer form blockquote".split())


@dataclass
class Page:
    """Block elements in page order (parents first) and the text blocks between their tags."""

    parents: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    attributes: list[str] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)
    lengths: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)

    def open(self, parent: int, tag: str, attributes: str) -> int:
        for column, value in ((self.parents, parent), (self.tags, tag), (self.attributes, attributes),
                              (self.lengths, 0), (self.linked, 0)):
            column.append(value)
        return len(self.tags) - 1


def parse(html: str) -> Page:
    """Read the tree as leniently as browsers do: end tags may be missing, astray or crossed."""
    page = Page()
    stack = [("html", page.open(-1, "html", ""))]  # open elements; inline ones belong to the block around them
    held, place, links, silent = [], 0, 0, 0

    def end_block() -> None:
        text = " ".join("".join(held).split())
        held.clear()
        if text:
            page.blocks.append((stack[-1][1], text))

    def close(position: int) -> None:
        nonlocal links, silent
        if any(tag not in INLINE for tag, _ in stack[position:]):
            end_block()
        for tag, _ in stack[position:]:
            links -= tag == "a"
            silent -= tag in SILENT
        del stack[position:]

    def closed_by_slash(tag: str, attributes: str) -> bool:
        return attributes.endswith("/") and not BARE_VALUE.search(attributes) and (
            tag in FOREIGN or any(around in FOREIGN for around, _ in stack))

    def text_until(end: int) -> None:
        if stack[-1][0] == "head" and html[place:end].strip():
            close(len(stack) - 1)
        if end > place and not silent:
            text = html[place:end]
            held.append(unescape(text) if "&" in text else text)
            size, node = len(text.strip()), stack[-1][1]
            page.lengths[node] += size
            page.linked[node] += size * (links > 0)

    while found := MARKUP.search(html, place):
        text_until(found.start())
        place = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            for position in range(len(stack) - 1, 0, -1):
                if stack[position][0] == tag:
                    close(position)
                    break
                if tag in INLINE and stack[position][0] not in INLINE:
                    break
            continue
        if stack[-1][0] == "head" and tag not in IN_HEAD:
            close(len(stack) - 1)
        if tag in INLINE:
            if tag == "br":
                held.append(" ")
        else:
            ended = CLOSES.get(tag, {"p"})
            for position in range(len(stack) - 1, 0, -1):
                if stack[position][0] in ended or stack[position][0] == "p":
                    close(position)
                    break
                if stack[position][0] in SCOPES:
                    break
            end_block()
        if tag in VOID or closed_by_slash(tag, found[3]):
            continue
        node = stack[-1][1] if tag in INLINE else page.open(stack[-1][1], tag, found[3])
        stack.append((tag, node))
        links += tag == "a"
        silent += tag in SILENT
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, place)
            place = end.end() if end else len(html)
            close(len(stack) - 1)
    text_until(len(html))
    end_block()
    return page


def looks(page: Page) -> list[list[str]]:
    """What speaks for or against each node: tag, class names, length of the text in it and its children, links."""
    found, children = [], [0] * len(page.tags)
    for parent, length, linked in zip(page.parents[1:], page.lengths[1:], page.linked[1:]):
        children[parent] += length - linked
    for tag, attributes, length, linked, held in zip(
            page.tags, page.attributes, page.lengths, page.linked, children):
        # A longer text has all the looks of a shorter one, so lengths never seen in training still count.
        own = ["any", f"<{tag}>", *TEXT_OVER[:length.bit_length()], *CHILDREN_OVER[:held.bit_length()]]
        if length:
            own.append(f"links {3 * linked // length}")
        if "=" in attributes:
            own += {f".{w}" for names in NAMES.findall(attributes) for w in WORDS.findall("".join(names).lower())}
        found.append(own)
    return found


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + log1p(exp(-abs(a - b)))


def _chance(odds: float) -> float:
    return 1 / (1 + exp(-odds)) if odds > -700 else 0.0


@dataclass
class ContentModel:
    """Weights of the looks, and of a parent's and its child's states together (``pair[parent][child]``)."""

    weights: dict[str, float]
    pair: list[list[float]]

    def messages(self, page: Page, own: list[list[str]]) -> tuple[list[float], list[float], list[float]]:
        """Log-odds of main text: from each node's subtree, from it to its parent, and in all."""
        (a, b), (c, d) = self.pair
        weights = self.weights
        below = [sum([weights.get(look, 0.0) for look in looks]) for looks in own]
        upward = [0.0] * len(own)
        for node in range(len(own) - 1, 0, -1):
            odds = below[node]
            upward[node] = message = _log_sum(c, d + odds) - _log_sum(a, b + odds)
            below[page.parents[node]] += message
        total = below[:]
        for node in range(1, len(own)):
            rest = total[page.parents[node]] - upward[node]
            total[node] += _log_sum(b, d + rest) - _log_sum(a, c + rest)
        return below, upward, total

    def extract(self, html: str) -> str:
        """The blocks whose node more likely than not holds main text, one per line."""
        page = parse(html)
        total = self.messages(page, looks(page))[2]
        return "\n".join([text for node, text in page.blocks if total[node] > 0])


def _labels(page: Page) -> list[int]:
    states = []
    for parent, attributes in zip(page.parents, page.attributes):
        label = LABEL.search(attributes)
        states.append(int(label[1] == "main") if label else states[parent] if parent >= 0 else 0)
    return states


def train_content_model(pages: list[str], rounds: int = 60, rate: float = 1.0, decay: float = 1e-4) -> ContentModel:
    """Fit the model to labelled pages by gradient steps on their likelihood.

    The gradient is the difference between what the labels show and what the
    marginals expect, for every look and every pair of states. Steps shrink with the
    gradients that a weight has seen.
    """
    model = ContentModel(defaultdict(float), [[0.0, 0.0], [0.0, 0.0]])
    seen = defaultdict(lambda: 1.0)
    examples = [(page, looks(page), _labels(page)) for page in map(parse, pages)]
    for page, own, states in examples * rounds:
        below, upward, total = model.messages(page, own)
        change = defaultdict(float)
        for node, state in enumerate(states):
            error = state - _chance(total[node])
            for look in own[node]:
                change[look] += error
            if node:
                before = states[page.parents[node]]
                rest = total[page.parents[node]] - upward[node]
                joint = [[exp(min(50.0, p * rest + c * below[node] + model.pair[p][c])) for c in (0, 1)]
                         for p in (0, 1)]
                whole = sum(map(sum, joint))
                for p, c in ((0, 0), (0, 1), (1, 0), (1, 1)):
                    change[p, c] += ((before, state) == (p, c)) - joint[p][c] / whole
        for name, gradient in change.items():
            seen[name] += gradient * gradient
            step = rate * gradient / seen[name] ** 0.5
            if isinstance(name, tuple):
                model.pair[name[0]][name[1]] += step
            else:
                model.weights[name] += step - decay * rate * model.weights[name]
    return ContentModel(dict(model.weights), model.pair)


def extract_main_text(pages: DataFrame, html: str = "html", model: ContentModel | None = None) -> DataFrame:
    """Replace each page's markup by ``text``, its main text, with ``n_chars`` characters.

    A block of text lies between the tags of block elements. Character references
    are decoded, white space in a block becomes one space, and blocks follow each
    other in page order, one per line. Whole pages are read. A page that is null, empty or without
    main text has an empty text. Without ``model``, one is trained on the
    library's labelled pages.
    """
    model = model or train_content_model(labelled_pages())

    def prepare():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = [model.extract(page.as_py()) for page in batch.column(html)]
            return [pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())]
        return compute

    pages = pages.drop(*({"text", "n_chars"} - {html})).withColumn(html, text_or_empty(html))
    return with_batch_columns(pages, "text string, n_chars long", prepare, drop=(html,))
