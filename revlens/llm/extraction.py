"""Extract the main text of web pages with a tree-structured probabilistic model.

Every element of a page is main text or not. Its names and text speak for one or the other, and so
does its parent, in a way that depends on the tag: list items in an article are mostly part of it,
those in a menu never are. Links and other marks within a line belong to the element around them,
unless a name sets them apart. Sum-product messages, first from the leaves to the root and then back,
combine all of it into the exact probability of each element. The weights are counted on labelled
pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from revlens.llm import labelled_pages

# Elements without content; those whose content is no text; those that end a line of text; and
# those that an open paragraph can't contain.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = "script|style|title|noscript|template|textarea|svg|iframe|select|object|head"
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br wbr img".split())
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("html body table td th button ul ol dl article section div nav aside header footer main form".split())

# A quote opens a value only after "=", and only if it is closed later; ">" can stand in such a value.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
# Group 1 or 3 is there for a comment or a hidden element that is never closed.
_TOKEN = re.compile(
    r"<!--(?:.*?-->|.*())"
    r"|<svg(?=[\s/>])" + _ATTRIBUTES + r"(?<=/)>"
    r"|<(" + HIDDEN.removesuffix("|head") + r")(?=[\s/>])" + _ATTRIBUTES + r">(?:.*?</\2\s*+>|.*())"
    r"|<[!?][^>]*+>"
    r"|<(/?)([a-z][^\s/>]*+)(" + _ATTRIBUTES + ")>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
_MARK = re.compile(r"""data-main="([01])\"""")


@dataclass
class Page:
    """Elements in page order, so that parents come before their children."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["html"])
    attributes: list[str] = field(default_factory=lambda: [""])
    letters: list[int] = field(default_factory=lambda: [0])
    # (block, element, text); None as text is a line break.
    texts: list[tuple[int, int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """The elements and texts of a page, however badly its tags are closed."""
    page, stack, opened, block, at = Page(), [0], Counter(), 0, 0

    def text(raw: str) -> None:
        if raw and not raw.isspace():
            page.letters[stack[-1]] += len(raw)
            page.texts.append((block, stack[-1], html.unescape(raw)))
        elif raw:
            page.texts.append((block, stack[-1], " "))

    def close(names: Iterable[str], within: frozenset = frozenset()) -> None:
        if any(opened[n] for n in names):
            for i in range(len(stack) - 1, 0, -1):
                tag = page.tags[stack[i]]
                if tag in names:
                    for element in stack[i:]:
                        opened[page.tags[element]] -= 1
                    del stack[i:]
                    return
                if tag in within:
                    return

    # Up to the last ">" every tag has an end, so none is searched for in vain and time stays linear.
    for token in _TOKEN.finditer(source, 0, source.rfind(">") + 1):
        text(source[at:token.start()])
        at = token.end() if token[1] is token[3] is None else len(source)
        tag = token[5]
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            block += 1
        if token[4]:
            close((tag,))
            continue
        if tag == "br":
            page.texts.append((block, stack[-1], " "))
        if tag in VOID or tag in ("html", "body"):
            continue
        if tag not in INLINE:
            close(("p",), SCOPES)
        if tag in SIBLINGS:
            close(SIBLINGS[tag], frozenset(("ul", "ol", "dl", "table", "select")))
        page.parents.append(stack[-1])
        page.tags.append(tag)
        page.attributes.append(token[6])
        page.letters.append(0)
        stack.append(len(page.tags) - 1)
        opened[tag] += 1
    text(source[at:].partition("<!--")[0])
    return page


def traits(attributes: str, letters: int) -> tuple[str, ...]:
    """What speaks for or against an element: the words in its names, and its own text."""
    names = [w for found in _NAMES.findall(attributes) for w in _WORD.findall("".join(found).lower())] if attributes else ()
    size = "none" if not letters else "short" if letters < 60 else "long"
    return f"text {size}", *names


@dataclass
class Model:
    """Log odds of each trait, and how often an element is main text, by its tag and its parent (no,
    yes). Tags not seen have the tag ``""``."""

    weights: dict[str, float]
    child: dict[str, tuple[float, float]]

    def within_line(self, tag: str, attributes: str) -> bool:
        """Whether an element only marks a part of the line it stands in."""
        return tag in INLINE and not any(t in self.weights for t in traits(attributes, 0)[1:])

    def main_elements(self, page: Page) -> list[bool]:
        own = [0.0] * len(page.tags)
        known: dict[tuple, tuple] = {}
        links = [(0.0, 1.0)] * len(own)
        for i, (tag, attributes, letters) in enumerate(zip(page.tags, page.attributes, page.letters)):
            about = tag, attributes, min(letters, 60)
            if about not in known:
                known[about] = (0.0, None) if self.within_line(tag, attributes) else (
                    sum(self.weights.get(t, 0.0) for t in traits(*about[1:])), self.child.get(tag, self.child[""]))
            own[i], links[i] = known[about]
        up = [0.0] * len(own)
        for i in range(len(own) - 1, 0, -1):
            if links[i] is None:
                continue
            no, yes = links[i]
            odds = exp(min(max(own[i], -500), 500))
            up[i] = log((1 - yes + yes * odds) / (1 - no + no * odds))
            own[page.parents[i]] += up[i]
        for i in range(1, len(own)):
            if links[i] is None:
                own[i] = own[page.parents[i]]
                continue
            no, yes = links[i]
            odds = exp(min(max(own[page.parents[i]] - up[i], -500), 500))
            own[i] += log((no + yes * odds) / (1 - no + (1 - yes) * odds))
        return [x > 0 for x in own]


def train(pages: Iterable[str]) -> Model:
    """Count traits and parent-child pairs on pages with ``data-main`` marks."""
    seen, elements, children = (Counter(), Counter()), [0, 0], defaultdict(lambda: [[0, 0], [0, 0]])
    for source in pages:
        page, main = parse(source), []
        for i, (parent, attributes) in enumerate(zip(page.parents, page.attributes)):
            mark = _MARK.search(attributes)
            main.append(int(mark[1]) if mark else main[parent] if i else 0)
            if page.tags[i] in INLINE and not mark:
                continue
            if i:
                for tag in ("", page.tags[i]):
                    children[tag][main[parent]][main[i]] += 1
            elements[main[i]] += 1
            seen[main[i]].update(set(traits(attributes.replace("data-main", ""), page.letters[i])))
    weights = {t: log((seen[1][t] + 0.1) / (elements[1] + 0.2) / ((seen[0][t] + 0.1) / (elements[0] + 0.2))) for t in seen[0] | seen[1]}
    overall = [(1 + yes) / (2 + no + yes) for no, yes in children[""]]
    # A tag's own counts weigh more the more there are.
    child = {tag: tuple((yes + 2 * any_tag) / (2 + no + yes) for (no, yes), any_tag in zip(counts, overall)) for tag, counts in children.items()}
    return Model(weights, child)


def main_text(source: str, model: Model) -> str:
    """Blocks of main text, with single spaces, joined by an empty line."""
    page = parse(source)
    main = model.main_elements(page)
    blocks: dict[int, list[str]] = {}
    for block, element, text in page.texts:
        if main[element]:
            blocks.setdefault(block, []).append(text)
    return "\n\n".join(filter(None, (" ".join("".join(texts).split()) for texts in blocks.values())))


def extract(pages: DataFrame, model: Model) -> DataFrame:
    """``pages`` with ``main_text`` and ``main_text_chars`` instead of ``html``; empty for null and empty ``html``.

    Repeated rows are extracted each, and other columns stay as they are,
    but for earlier columns of these names.
    """
    pages = pages.drop("main_text", "main_text_chars")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source.as_py() or "", model) for source in batch.column("html")]
            keep = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n != "html"]
            yield pa.RecordBatch.from_arrays([*(c for _, c in keep), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             names=[*(n for n, _ in keep), "main_text", "main_text_chars"])

    fields = "".join(f"`{n}` {t}, " for n, t in pages.dtypes if n != "html")
    return pages.mapInArrow(read, f"{fields}main_text string, main_text_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages, train(labelled_pages.PAGES)).selectExpr("page_id", "url", "main_text as text", "main_text_chars as n_chars")
