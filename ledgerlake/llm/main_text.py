"""The main text of web pages, by boosted trees over the elements of a page.

Each element is described by its kind, its own and its ancestors' attribute
words, its place among its siblings, and the text and links below it.  Trees
estimate how likely it belongs to the article.  The choice for a whole page is
made from the bottom up: an element can only stay if its parent stays, and the
most likely such choice wins, so no paragraph survives in a rejected block.

There are no pages with marked article text to learn from.  The model learns
from the page's own mark-up instead: the blocks inside ``<article>`` of a
sample of pages are set again in made-up layouts whose frames, menus, notices,
forms, adverts and comments are known.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

TRAINING_PAGES = 600
LEAST_LAYOUTS = 160
TREES, DEPTH = 20, 5

# Elements whose content is no text of the page.
HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "select", "textarea", "canvas"}
# Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that make no block of their own: those in a line of text, and the head, which may lack its end.
INLINE = set(
    "head a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var".split()
)
# Opening one of these ends an open element of the listed kinds in the same container.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}}
ENDS_OPEN |= {"th": ENDS_OPEN["td"], "option": {"option"}}
_CONTAINERS = {"ul", "ol", "dl", "table", "div", "section", "article", "body", "html", "root", "main", "aside"}

# Attribute words that tell what a block is for.
CONTENT_WORDS = "article body content entry main post story text".split()
FRAME_WORDS = (
    "ad ads advert advertisement banner bar breadcrumb byline comment comments consent cookie discussion disqus footer "
    "form header login masthead menu meta nav navigation newsletter notice pagination popup promo recommended related "
    "reply response search share sidebar signup social sponsor sponsored subscribe tags toolbar widget"
).split()
_WORDS = {word: i for i, word in enumerate([*CONTENT_WORDS, *FRAME_WORDS])}
_TAGS = "p div section article main h1 h2 h3 ul ol li nav aside header footer form table td blockquote pre button".split()
_KINDS = {tag: i for i, tag in enumerate(_TAGS)}
_MEASURES = 15
FEATURES = _MEASURES + len(_TAGS) + 2 * len(_WORDS) + 4
_SPACE = re.compile(r"\s+")


class Element:
    """A block of a page; text in and between inline elements belongs to the block around them."""

    __slots__ = ("tag", "parent", "children", "words", "parts", "chars", "linked", "size", "depth")

    def __init__(self, tag: str, parent: Element | None, words: frozenset[int]):
        self.tag, self.parent, self.words = tag, parent, words
        self.children: list[Element] = []
        self.parts: list[str] = []  # pieces of a text element
        self.chars = self.linked = self.size = 0
        self.depth = parent.depth + 1 if parent else 0


class PageParser(HTMLParser):
    """Builds the block elements of a page; ``elements`` lists them in page order.

    A stretch of text becomes a child of its block, with the tag ``text``.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("root", None, frozenset())]
        self.at = self.elements[0]
        self.open: Counter[str] = Counter()  # elements from the root to ``at``, by tag
        self.hidden: str | None = None
        self.links = 0

    def _add(self, tag: str, words: frozenset[int]) -> Element:
        element = Element(tag, self.at, words)
        self.at.children.append(element)
        self.elements.append(element)
        return element

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            return
        if tag == "body":
            self._close(self.elements[0])
        if tag in HIDDEN:
            self.hidden = tag
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.links += 1
        elif tag not in VOID and tag not in INLINE:
            self._end_open(ENDS_OPEN.get(tag, set()) | {"p"})
            told = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop", "aria-label"))
            found = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", told).lower())
            self.at = self._add(tag, frozenset(_WORDS[w] for w in found if w in _WORDS))
            self.open[tag] += 1
            self.links = 0

    def _close(self, until: Element) -> None:
        """Ends the open elements below ``until``."""
        while self.at is not until:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def _end_open(self, kinds: set[str]) -> None:
        if not any(self.open[kind] for kind in kinds):
            return
        element = until = self.at
        while element.parent and element.tag not in _CONTAINERS:
            if element.tag in kinds:
                until = element.parent
            element = element.parent
        self._close(until)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden or tag in ("head", "body"):
                self.hidden = None
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif self.open[tag]:
            element = self.at
            while element.tag != tag:
                element = element.parent
            self._close(element.parent)
            self.links = 0

    def handle_data(self, data: str) -> None:
        if self.hidden or not data:
            return
        last = self.at.children[-1] if self.at.children else None
        if last is None or last.tag != "text":
            if data.isspace():
                return
            last = self._add("text", frozenset())
        last.parts.append(data)
        length = len(data.strip())
        last.chars += length
        last.linked += length if self.links else 0


def parse_page(html: str | None) -> list[Element]:
    """The elements of a page in order; the first is its root.  Null counts as empty."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    _add_up(parser.elements)
    return parser.elements


def _add_up(elements: list[Element]) -> None:
    """Adds each element's characters and size to its ancestors'."""
    for element in reversed(elements):
        element.size += 1
        if element.parent:
            element.parent.chars += element.chars
            element.parent.linked += element.linked
            element.parent.size += element.size


def element_features(elements: list[Element]) -> np.ndarray:
    """One row of features per element but the root."""
    table = np.zeros((len(elements), FEATURES), np.float32)
    above: dict[int, frozenset[int]] = {id(elements[0]): frozenset()}
    framed = _within(elements, {"nav", "aside", "footer", "form", "button", "header"})
    whole = max(1, elements[0].chars)
    place = {id(c): i for e in elements for i, c in enumerate(e.children)}
    for row, e in zip(table[1:], elements[1:], strict=True):
        parent, own = e.parent, e if e.tag != "text" else e.parent
        i, siblings = place[id(e)], parent.children
        before = siblings[i - 1].chars if i else 0
        after = siblings[i + 1].chars if i + 1 < len(siblings) else 0
        row[:_MEASURES] = (
            np.log1p(e.chars),
            e.chars / whole,
            e.chars / e.size,  # density of the subtree
            e.linked / max(1, e.chars),
            e.size,
            e.depth,
            i,
            len(siblings),
            i / len(siblings),
            sum(s.tag == e.tag for s in siblings[max(0, i - 3) : i + 4]),
            np.log1p(before),
            np.log1p(after),
            e.chars / max(1, parent.chars),
            parent.linked / max(1, parent.chars),
            np.log1p(parent.chars),
        )
        if own.tag in _KINDS:
            row[_MEASURES + _KINDS[own.tag]] = 1
        held = above[id(parent)]
        at = _MEASURES + len(_TAGS)
        row[[at + w for w in own.words]] = 1
        row[[at + len(_WORDS) + w for w in held]] = 1
        inherited = held | own.words
        above[id(e)] = inherited
        row[-4:] = (
            any(w < len(CONTENT_WORDS) for w in own.words),
            any(w >= len(CONTENT_WORDS) for w in own.words),
            any(w >= len(CONTENT_WORDS) for w in inherited),
            id(e) in framed,
        )
    return table[1:]


def _within(elements: list[Element], tags: set[str]) -> set[int]:
    """``id`` of the elements with one of the tags, and of all elements inside them."""
    found: set[int] = set()
    for e in elements:  # parents come first
        if e.tag in tags or (e.parent and id(e.parent) in found):
            found.add(id(e))
    return found


def choose_elements(elements: list[Element], chance: np.ndarray) -> np.ndarray:
    """Which elements stay: the likeliest choice in which each stays only under a parent that stays."""
    keep = np.log(np.clip(np.concatenate([[1.0], chance]), 1e-6, 1))
    drop = np.log(np.clip(1 - np.concatenate([[0.0], chance]), 1e-6, 1))
    index = {id(e): i for i, e in enumerate(elements)}
    parents = [index[id(e.parent)] if e.parent else -1 for e in elements]
    for i in range(len(elements) - 1, 0, -1):  # children come after their parent
        keep[parents[i]] += max(keep[i], drop[i])
        drop[parents[i]] += drop[i]
    stays = np.zeros(len(elements), bool)
    stays[0] = True
    for i in range(1, len(elements)):
        stays[i] = stays[parents[i]] and keep[i] > drop[i]
    return stays


# Frames around and inside an article in made-up pages: opening tag, closing tag, and what it holds.
_FRAMES = [
    ('<nav class="menu">', "</nav>", "links"),
    ('<div class="navigation">', "</div>", "links"),
    ("<nav>", "</nav>", "links"),
    ('<ul class="breadcrumb">', "</ul>", "links"),
    ("<header>", "</header>", "short"),
    ('<div id="header" class="masthead">', "</div>", "short"),
    ("<footer>", "</footer>", "short"),
    ('<div class="site-footer">', "</div>", "short"),
    ('<aside class="sidebar">', "</aside>", "mixed"),
    ("<aside>", "</aside>", "mixed"),
    ('<div id="sidebar">', "</div>", "mixed"),
    ('<div class="cookie-notice">', "</div>", "short"),
    ('<div class="notice consent" role="dialog">', "</div>", "short"),
    ('<div class="ad">', "</div>", "short"),
    ('<div class="advert">', "</div>", "long"),
    ('<div class="sponsored promo">', "</div>", "long"),
    ('<section class="banner">', "</section>", "short"),
    ('<form class="search">', "<input><button>Go</button></form>", "short"),
    ("<form>", "<input><button>Send</button></form>", "short"),
    ('<div class="newsletter-signup">', "</div>", "short"),
    ('<div class="social share">', "</div>", "links"),
    ('<div class="related">', "</div>", "links"),
]
_COMMENTS = [
    ('<section id="comments">', "</section>", "comments"),
    ('<div class="comments">', "</div>", "comments"),
    ('<ol class="comment-list">', "</ol>", "comments"),
    ('<div class="discussion">', "</div>", "comments"),
]
_ARTICLES = [
    ("<article>", "</article>"),
    ('<article class="post">', "</article>"),
    ("<main>", "</main>"),
    ('<main><div class="content">', "</div></main>"),
    ('<div id="content">', "</div>"),
    ('<div class="entry-content">', "</div>"),
    ('<div class="article-body">', "</div>"),
    ('<section class="story">', "</section>"),
    ("<div><div>", "</div></div>"),
]


def made_up_page(blocks: list[str], random: np.random.Generator) -> str:
    """A training page: the blocks as its article, amid frames with other text."""

    def text(most: int) -> str:
        words = blocks[random.integers(len(blocks))].split()
        at = random.integers(max(1, len(words)))
        return " ".join(words[at : at + int(random.integers(2, most))]) or "more"

    def frame(opening: str, closing: str, holds: str) -> str:
        links = "".join(f'<li><a href="/">{text(4)}</a></li>' for _ in range(random.integers(3, 9)))
        inside = {
            "links": f"<ul>{links}</ul>",
            "short": text(14) if random.random() < 0.5 else f"<p>{text(14)}</p>",
            "long": "".join(f"<p>{text(50)}</p>" for _ in range(random.integers(1, 4))),
            "mixed": f"<h3>{text(5)}</h3><p>{text(30)}</p><ul>{links}</ul>",
            "comments": "".join(
                f'<div class="{("comment", "reply", "item")[random.integers(3)]}"><p>{text(60)}</p></div>'
                for _ in range(random.integers(1, 7))
            ),
        }[holds]
        return opening + inside + closing

    def some(most: int) -> str:
        return "".join(frame(*_FRAMES[i]) for i in random.integers(len(_FRAMES), size=random.integers(0, most + 1)))

    marks = ["p", "p", "p", "p", "p", "li", "blockquote", "h2", "div", "pre"]
    body = [f"<h1>{text(12)}</h1>"] if random.random() < 0.8 else []
    for block in blocks[: int(random.integers(1, len(blocks) + 1))]:
        mark = marks[random.integers(len(marks))]
        body.append(f"<ul><li>{text(20)}</li><li>{block}</li></ul>" if mark == "li" else f"<{mark}>{block}</{mark}>")
    if random.random() < 0.3:
        body.insert(int(random.integers(len(body) + 1)), some(1))
    if random.random() < 0.2:
        body.append(frame(*_COMMENTS[random.integers(len(_COMMENTS))]))
    opening, closing = _ARTICLES[random.integers(len(_ARTICLES))]
    after = frame(*_COMMENTS[random.integers(len(_COMMENTS))]) if random.random() < 0.5 else ""
    page = f"{some(4)}<mainarticle>{opening}{''.join(body)}{closing}</mainarticle>{after}{some(3)}"
    if random.random() < 0.4:
        page = f'<div class="{("page", "wrapper", "container")[random.integers(3)]}">{page}</div>'
    return f"<html><body>{page}</body></html>"


_FRAME_TAGS = {re.match(r"<(\w+)([^>]*)>", f[0]).groups() for f in [*_FRAMES, *_COMMENTS]}


class _MarkedParser(PageParser):
    """Also notes which elements are article (1), frame (0), or hold the article (1)."""

    def __init__(self) -> None:
        super().__init__()
        self.inside = 0
        self.frames: set[int] = set()
        self.article: set[int] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "mainarticle":
            self.inside += 1
            element = self.at
            while element:
                self.article.add(id(element))
                element = element.parent
            return
        super().handle_starttag(tag, attrs)
        if (tag, "".join(f' {k}="{v}"' for k, v in attrs)) in _FRAME_TAGS:
            self.frames.add(id(self.at))

    def handle_endtag(self, tag: str) -> None:
        if tag == "mainarticle":
            self.inside -= 1
        else:
            super().handle_endtag(tag)

    def _add(self, tag: str, words: frozenset[int]) -> Element:
        element = super()._add(tag, words)
        if self.inside:
            self.article.add(id(element))
        return element


def training_rows(html: str, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the elements of a made-up page from the blocks of a page's ``<article>``.

    A page without one gives its paragraphs, or all its text if it has none.
    """
    elements = parse_page(html)
    inside = _within(elements, {"article"}) or _within(elements, {"p"}) or _within(elements, {"root"})
    blocks = ["".join(e.parts) for e in elements if e.tag == "text" and id(e) in inside]
    blocks = [b.replace("&", "&amp;").replace("<", "&lt;") for b in blocks if b.strip()]
    if not blocks:
        return np.zeros((0, FEATURES), np.float32), np.zeros(0)
    parser = _MarkedParser()
    parser.feed(made_up_page(blocks, np.random.default_rng(seed)))
    parser.close()
    framed: set[int] = set()
    for e in parser.elements:
        if id(e) in parser.frames or (e.parent and id(e.parent) in framed):
            framed.add(id(e))
    _add_up(parser.elements)
    labels = [float(id(e) in parser.article and id(e) not in framed) for e in parser.elements[1:]]
    return element_features(parser.elements), np.array(labels)


def _training(layouts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, html in zip(batch.column("id").to_pylist(), batch.column("html").to_pylist(), strict=True):
                for layout in range(layouts):
                    rows, labels = training_rows(html, abs(layouts * (key or 0) + layout))
                    yield pa.record_batch({"x": pa.array(list(rows), pa.list_(pa.float32())), "label": labels})

    return train


Tree = list[tuple[int, float, int, int, float]]


def _read_tree(lines: Iterator[str], tree: Tree) -> int:
    """Appends the node that the printed tree continues with, and all below it; returns its index."""
    line, at = next(lines).strip(), len(tree)
    if line.startswith("Predict:"):
        tree.append((0, np.inf, at, at, float(line.split()[1])))
        return at
    feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    tree.append((0, 0.0, 0, 0, 0.0))
    left = _read_tree(lines, tree)
    next(lines)
    tree[at] = (int(feature), float(threshold), left, _read_tree(lines, tree), 0.0)
    return at


def train_extractor(
    pages: DataFrame, id_column: str = "page_id", html_column: str = "html", most: int = TRAINING_PAGES
) -> list[tuple[float, np.ndarray]]:
    """Weighted trees learned from about ``most`` pages with an ``<article>`` (from all, if fewer).

    If no page has one, other pages serve.  Few pages are set in more layouts each.
    Pages without any text give no trees.
    Each tree is a table of feature, threshold, left, right and value by node.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("html")).dropna()
    marked = rows.where(F.contains("html", F.lit("<article")))
    found = marked.count()
    if found:
        rows = marked
    else:
        found = rows.count()
    sample = rows.sample(min(1.0, most / max(found, 1)), seed=1)
    layouts = max(2, LEAST_LAYOUTS // max(found, 1))
    table = stored(sample.mapInArrow(_training(layouts), "x array<float>, label double"))
    if table.select("label").distinct().count() < 2:
        return []
    table = table.select(array_to_vector(F.col("x").cast("array<double>")).alias("features"), "label")
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(table)
    forest = []
    for weight, tree in zip(model.treeWeights, model.trees, strict=True):
        nodes: Tree = []
        _read_tree(iter(tree.toDebugString.strip().split("\n")[1:]), nodes)
        forest.append((weight, np.array(nodes)))
    return forest


def article_chance(forest: list[tuple[float, np.ndarray]], rows: np.ndarray) -> np.ndarray:
    total = np.zeros(len(rows))
    for weight, tree in forest:
        at, each = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for _ in range(DEPTH):
            node = tree[at]
            left = rows[each, node[:, 0].astype(np.int64)] <= node[:, 1]
            at = np.where(left, node[:, 2], node[:, 3]).astype(np.int64)
        total += weight * tree[at, 4]
    return 1 / (1 + np.exp(-2 * total))


def _extracting(forest: list[tuple[float, np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 64):
                batch = whole.slice(start, 64)
                pages = [parse_page(html) for html in batch.column("html").to_pylist()]
                rows = [element_features(page) for page in pages]
                chance = np.split(article_chance(forest, np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
                texts = []
                for page, own in zip(pages, chance, strict=True):
                    kept = [e for e, stays in zip(page, choose_elements(page, own), strict=True) if stays and e.parts]
                    blocks = (_SPACE.sub(" ", "".join(e.parts)).strip() for e in kept)
                    texts.append("\n".join(b for b in blocks if b))
                yield batch.drop_columns(["html"]).append_column("text", pa.array(texts, pa.string()))

    return extract


def extract_main_text(
    pages: DataFrame, forest: list[tuple[float, np.ndarray]], kept: list[str], html_column: str = "html"
) -> DataFrame:
    """The columns ``kept`` and ``text`` of every page: the article's blocks in page order, one per line.

    Pages without an article, and null or empty ones, have an empty text.
    """
    rows = pages.select(*kept, F.col(html_column).alias("html"))
    schema = rows.drop("html").schema.add("text", "string")
    return rows.mapInArrow(_extracting(forest), schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    texts = extract_main_text(pages, train_extractor(pages), kept=["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))
