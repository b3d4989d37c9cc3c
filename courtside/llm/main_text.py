"""Extract the main text of web pages with boosted trees over DOM nodes.

Every block element of a page is a node with features of its markup, text and place.
Trees tell how likely it is to hold main text. They are fitted on pages that mark
their article or main part; the marks themselves are no features. Decoding chooses
the most likely set of nodes in which whatever lies inside a dropped node is
dropped too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.boosted_trees import Trees, fit_trees
from courtside.llm.words import with_fields
from courtside.session import configure
from courtside.sources.tables import read_table

# Elements that start and end a block of text.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is never shown as text of the page.
HIDDEN = set("audio button canvas datalist head iframe math noscript object script select style svg template textarea title video".split())
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# A new element of the first kind ends an open one of the second, if that is nearer than the third.
IMPLIED_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}
# Elements and words in class, id and role that usually mark other parts than the main text.
SIDE_TAGS = {"nav", "aside", "footer", "header", "form", "menu", "dialog", "fieldset"}
SIDE_WORDS = set(
    "ad ads advert adverts advertisement alert banner banners breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disclaimer discussion disqus dialog footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notices notification pagination popup privacy promo promotion recommended related replies reply responses search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe tags toc toolbar widget widgets".split()
)
MAIN_TAGS = {"article", "main"}

# An attribute's name and value. Quotes bound a value only where they follow the equals sign; elsewhere they are plain characters.
_ATTRIBUTE = r"""[\s/]*+([^\s/>][^\s/>=]*+)(?>\s*+=\s*+(?>"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+"""
_ATTRIBUTES = re.compile(_ATTRIBUTE)
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:%s)*+)([\s/]*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)" % re.sub(r"\((?!\?)", "(?:", _ATTRIBUTE), re.S
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

FEATURES = (
    "depth", "children", "subtree elements", "subtree characters", "characters per element", "share of link text", "own characters",
    "place among siblings", "siblings", "siblings of the same kind", "side words", "side words or elements above", "sentence ends",
)
# The trees are fitted on this many pages and nodes at most.
SAMPLE_PAGES, SAMPLE_NODES = 1000, 50_000


class Page:
    """Block elements of a page in page order, and its runs of text with the element that each lies in."""

    def __init__(self, html: str):
        self.parent, self.tag, self.side, self.texts = [-1], ["html"], [0], []
        self.links = [0]
        parts: list[str] = []
        stack: list[tuple[str, int]] = [("html", 0)]  # open elements, each with the block it belongs to
        hidden = in_link = 0

        def close_block() -> None:
            text = " ".join(unescape("".join(parts)).split())
            parts.clear()
            if text:
                self.texts.append((stack[-1][1], text))

        def close_to(depth: int) -> None:
            nonlocal hidden, in_link
            if any(name in BLOCKS for name, _ in stack[depth:]):
                close_block()
            for name, _ in stack[depth:]:
                hidden -= name in HIDDEN
                in_link -= name == "a"
            del stack[depth:]

        at = 0
        while at < len(html):
            found = _MARKUP.search(html, at)
            end = found.start() if found else len(html)
            if end > at and not hidden:
                parts.append(html[at:end])
                if in_link:
                    self.links[stack[-1][1]] += end - at
            if not found:
                break
            at = found.end()
            closing, name = found[1], (found[2] or "").lower()
            if not name or name == "html":
                continue
            if closing:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
                if depth:
                    close_to(depth)
                continue
            if name == "br" or name == "hr":
                parts.append(" ")
            if name in BLOCKS:
                ends, within = IMPLIED_ENDS.get(name, ({"p"}, {"table", "td", "th"}))
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] in ends or stack[k][0] == "p":
                        close_to(k)
                        break
                    if stack[k][0] in within:
                        break
                close_block()
            if name in VOID or found[4].endswith("/") and name not in BLOCKS:
                continue
            block = stack[-1][1]
            if name in BLOCKS and not hidden:
                names = " ".join("".join(value) for key, *value in _ATTRIBUTES.findall(found[3]) if key.lower() in ("class", "id", "role"))
                self.side.append(sum(w.lower() in SIDE_WORDS for w in _WORD.findall(names)))
                self.parent.append(block)
                self.tag.append(name)
                self.links.append(0)
                block = len(self.tag) - 1
            hidden += name in HIDDEN
            in_link += name == "a"
            stack.append((name, block))
            if name in RAW:  # its content is no markup
                stop = re.compile(f"</{name}", re.I).search(html, at)
                at = stop.start() if stop else len(html)
        close_block()

    def features(self) -> np.ndarray:
        """One row of ``FEATURES`` per element."""
        n = len(self.tag)
        own, ends, children = [0] * n, [0] * n, [0] * n
        for node, text in self.texts:
            own[node] += len(text)
            ends[node] += text.count(".") + text.count("!") + text.count("?")
        size, chars, links = [1] * n, own.copy(), self.links.copy()
        place, kinds, depth, above = [0] * n, {}, [0] * n, [0] * n
        for k in range(1, n):
            p = self.parent[k]
            place[k] = children[p]
            children[p] += 1
            kinds[p, self.tag[k]] = kinds.get((p, self.tag[k]), 0) + 1
            depth[k] = depth[p] + 1
            above[k] = above[p] + self.side[k] + (self.tag[k] in SIDE_TAGS)
        for k in range(n - 1, 0, -1):
            p = self.parent[k]
            size[p] += size[k]
            chars[p] += chars[k]
            links[p] += links[k]
            ends[p] += ends[k]
        return np.array(
            [
                (depth[k], children[k], size[k], chars[k], chars[k] / size[k], min(links[k] / (chars[k] + 1), 1), own[k], place[k],
                 children[self.parent[k]] if k else 1, kinds.get((self.parent[k], self.tag[k]), 1), self.side[k], above[k], ends[k])
                for k in range(n)
            ],
            np.float64,
        )

    def marked(self) -> np.ndarray | None:
        """Whether each element lies in the marked main part or around it; null if the page marks none."""
        n = len(self.tag)
        inside, side = [False] * n, [False] * n
        for k in range(1, n):
            p = self.parent[k]
            side[k] = side[p] or self.side[k] > 0 or self.tag[k] in SIDE_TAGS
            inside[k] = (inside[p] or self.tag[k] in MAIN_TAGS) and not side[k]
        if not any(inside):
            return None
        for k in range(n - 1, 0, -1):
            inside[self.parent[k]] |= inside[k]
        return np.array(inside)

    def chosen(self, log_odds: np.ndarray) -> list[bool]:
        """The most likely choice of elements in which no kept one lies in a dropped one; the root is kept."""
        keep = log_odds.tolist()  # worth of keeping an element with the best choice inside it; dropping it is worth 0
        for k in range(len(self.tag) - 1, 0, -1):
            keep[self.parent[k]] += max(keep[k], 0.0)
        out = [True] * len(self.tag)
        for k in range(1, len(out)):
            out[k] = out[self.parent[k]] and keep[k] > 0
        return out


def fit(pages: DataFrame) -> Trees | None:
    """Fit trees on a sample of ``pages(page_id, html)`` that mark their main part; ``None`` if there are none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels = [], []
            for html in batch.column(0).to_pylist():
                page = Page(html or "")
                marked = page.marked()
                if marked is not None:
                    rows += page.features()[1:].tolist()
                    labels += marked[1:].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), pa.array(labels, pa.bool_())], ["x", "y"])

    ids = pages.filter("page_id is not null").select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    nodes = pages.join(F.broadcast(ids), "page_id", "left_semi").select("html").mapInArrow(run, "x array<double>, y boolean")
    sample = nodes.orderBy(F.xxhash64("x")).limit(SAMPLE_NODES).collect()
    labels = np.array([r["y"] for r in sample], np.float64)
    if not 0 < labels.sum() < len(labels):
        return None
    return fit_trees(np.array([r["x"] for r in sample]), labels)


def extract(pages: DataFrame, trees: Trees | None) -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``, its main text.

    Blocks come in page order, parted by an empty line; white space within a block
    is one space. Null and empty pages, and pages without main text, give an empty text.
    Without trees, only elements marked as other parts are left out.
    """
    pages = pages.drop("text")
    rest = [c for c in pages.columns if c != "html"]
    above = FEATURES.index("side words or elements above")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for k in range(0, batch.num_rows, 256):
                parsed = [Page(html or "") for html in batch.column(0).slice(k, 256).to_pylist()]
                features = [page.features() for page in parsed]
                x = np.concatenate(features)
                odds = trees.log_odds(x) if trees else np.where(x[:, above] > 0, -1.0, 1.0)
                for page, own in zip(parsed, np.split(odds, np.cumsum([len(f) for f in features])[:-1])):
                    kept = page.chosen(own)
                    texts.append("\n\n".join(text for node, text in page.texts if kept[node]))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], [*rest, "text"])

    return pages.select("html", *[F.col(f"`{c}`") for c in rest]).mapInArrow(run, with_fields(pages, rest, "text string"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored web page."""
    configure(spark)
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract(pages, fit(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
