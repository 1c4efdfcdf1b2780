"""Main text of web pages, by boosted trees over the page's block elements.

A page is parsed into its block elements. For each, features describe its subtree (text,
text per tag, share of links), its place (depth, position, siblings) and the words in its tag,
class and id and in those around it. Gradient-boosted trees estimate how likely a block holds
main text. The final choice is made for the page as a whole: it is the likeliest one in which
nothing inside a dropped block is kept.

Pages carry no labels. Training pages are therefore laid out from the paragraphs of a sample
of the given pages, in many arrangements of article, menus, adverts, notices, forms and
comments, so the role of each block is known.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass, field
from html import escape
from html.parser import HTMLParser

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.workers import Shared, map_rows

# Pages whose paragraphs training pages are made of, and the number of training pages.
SAMPLE_PAGES = 200
TRAINING_PAGES = 600
TREES, DEPTH = 20, 4

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
# Elements whose content is never text of the page.
SILENT = frozenset("head script style noscript template iframe object svg select textarea button title".split())
# Elements that can stand in a head; any other one ends it.
IN_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
# An element of the first kind ends an open one of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

AROUND = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs byline comment commentlist comments consent cookie "
    "cookies copyright disclaimer disqus footer foot form header login masthead menu menubar modal nav navbar "
    "navigation newsletter notice outbrain pager pagination popup promo promoted promotion related reply replies "
    "respond search share sharing sidebar side signup social sponsor sponsored subscribe tags teaser toolbar topbar "
    "trending widget widgets aside".split()
)
INSIDE = frozenset("article body content entry main post story text page prose".split())
FEATURES = 20


@dataclass
class Block:
    """One block element: its tag, attribute words, parent (index) and what its subtree holds."""

    tag: str
    words: list[str]
    parent: int
    depth: int
    before: int
    main: bool = False
    text: int = 0
    linked: int = 0
    tags: int = 1
    children: int = 0
    inputs: int = 0
    stops: int = 0


@dataclass
class Page:
    """The blocks of a page in order, and its text as (block, text) runs in reading order."""

    blocks: list[Block] = field(default_factory=list)
    runs: list[tuple[int, str]] = field(default_factory=list)


class PageParser(HTMLParser):
    """Builds a :class:`Page`. Missing end tags are supplied as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Page([Block("body", [], -1, 0, 0)])
        self.open, self.links, self.silent, self.read = [0], 0, [], 0
        self.pieces: list[str] = []

    def _end_run(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.page.runs.append((self.open[-1], text))
        self.pieces = []

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag == "body":
            self.silent.clear()
            return
        if self.silent == ["head"] and tag not in IN_HEAD:
            self.silent.clear()
        if self.silent or tag in SILENT:
            if tag not in VOID:
                self.silent.append(tag)
            return
        blocks = self.page.blocks
        if tag in BLOCKS:
            self._end_run()
            if blocks[self.open[-1]].tag == "p":
                self.open.pop()
            while len(self.open) > 1 and blocks[self.open[-1]].tag in ENDS.get(tag, ()):
                self.open.pop()
            self.links = 0
            if tag != "hr":
                named = " ".join(v for k, v in attributes if k in ("class", "id", "role") and v)
                words = [w for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()) if w]
                parent = self.open[-1]
                blocks[parent].children += 1
                main = any(k == "data-main" for k, _ in attributes)
                blocks.append(Block(tag, words, parent, len(self.open), self.read, main))
                self.open.append(len(blocks) - 1)
            return
        blocks[self.open[-1]].tags += 1
        if tag == "a":
            self.links = 1
        elif tag == "br":
            self.pieces.append(" ")
        elif tag == "input":
            blocks[self.open[-1]].inputs += 1

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Declarations that are none, such as ``<![ x]>``, are comments, as in browsers."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_endtag(self, tag: str) -> None:
        if self.silent and self.silent[0] == "button" and tag in BLOCKS and tag not in self.silent:
            # The end of a block around it closes a button that was left open.
            self.silent.clear()
        if self.silent:
            if tag in self.silent:
                del self.silent[len(self.silent) - 1 - self.silent[::-1].index(tag) :]
            return
        if tag == "a":
            self.links = 0
        elif tag in BLOCKS and tag != "body":
            at = next((i for i in range(len(self.open) - 1, 0, -1) if self.page.blocks[self.open[i]].tag == tag), 0)
            if at:
                self._end_run()
                del self.open[at:]
                self.links = 0

    def handle_data(self, data: str) -> None:
        if self.silent == ["head"] and data.strip():
            self.silent.clear()
        if not self.silent:
            self.pieces.append(data)
            size, block = len(data.strip()), self.page.blocks[self.open[-1]]
            block.text += size
            block.linked += size * self.links
            block.stops += data.count(". ") + data.endswith(".")
            self.read += size


def parse_page(html: str | None) -> Page:
    """The blocks and text runs of a page; each block's totals cover its whole subtree."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    parser._end_run()
    blocks = parser.page.blocks
    for block in reversed(blocks[1:]):
        parent = blocks[block.parent]
        for total in ("text", "linked", "tags", "inputs", "stops"):
            setattr(parent, total, getattr(parent, total) + getattr(block, total))
        parent.main |= block.main
    return parser.page


def block_features(page: Page) -> np.ndarray:
    """One row of features per block."""
    blocks, rows = page.blocks, np.empty((len(page.blocks), FEATURES))
    whole = max(1, blocks[0].text)
    seen = [0] * len(blocks)
    around, inside = [0] * len(blocks), [0] * len(blocks)
    for i, b in enumerate(blocks):
        names = {b.tag, *b.words}
        own_around, own_inside = len(names & AROUND), len(names & INSIDE) - (i == 0)
        up = b.parent if i else 0
        rows[i] = (
            np.log1p(b.text), b.text / whole, b.linked / max(1, b.text), b.text / b.tags, b.depth, b.children,
            b.before / whole, seen[up] / max(1, blocks[up].children), b.text / max(1, blocks[up].text),
            b.stops / max(1, b.text) * 100, own_around, around[up], own_inside, inside[up],
            b.tag in ("nav", "header", "footer", "aside", "form", "menu", "dialog"), b.tag in ("article", "main"),
            b.tag[0] == "h" and b.tag[1:].isdigit(), b.tag in ("li", "ul", "ol", "dl", "td", "tr"), b.inputs, b.tag == "p",
        )
        seen[up] += 1
        around[i], inside[i] = around[up] + own_around, inside[up] + own_inside
    return rows


@dataclass(frozen=True)
class BoostedTrees:
    """Binary trees as arrays, one row per tree; a leaf points to itself."""

    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    weights: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        margin, every = np.zeros(len(rows)), np.arange(len(rows))
        for tree, weight in enumerate(self.weights):
            at = np.zeros(len(rows), int)
            for _ in range(DEPTH):
                below = rows[every, self.feature[tree, at]] <= self.split[tree, at]
                at = np.where(below, self.left[tree, at], self.right[tree, at])
            margin += weight * self.value[tree, at]
        return 1 / (1 + np.exp(-2 * margin))


def read_trees(description: str, weights: list[float]) -> BoostedTrees:
    """The trees of a fitted model, from its printed form (``toDebugString``)."""
    shape = (len(weights), 2 ** (DEPTH + 1))
    feature, left, right = np.zeros(shape, int), np.zeros(shape, int), np.zeros(shape, int)
    split, value = np.full(shape, np.inf), np.zeros(shape)
    for tree, text in enumerate(re.split(r"\n\s*Tree \d+ .*", description)[1:]):
        lines = iter(re.findall(r"(If|Else|Predict)\D*?(?:feature (\d+) (?:<=|>) |: )(\S+?)\)?\n", text + "\n"))
        free = iter(range(1, shape[1]))

        def grow(at: int) -> None:
            kind, column, number = next(lines)
            left[tree, at] = right[tree, at] = at
            if kind == "Predict":
                value[tree, at] = float(number)
                return
            feature[tree, at], split[tree, at] = int(column), float(number)
            below, above = next(free), next(free)
            grow(below)
            next(lines)  # the matching Else
            grow(above)
            left[tree, at], right[tree, at] = below, above

        grow(0)
    return BoostedTrees(feature, split, left, right, value, np.array(weights))


def main_blocks(page: Page, chance: np.ndarray) -> np.ndarray:
    """The likeliest set of kept blocks in which every kept block lies in a kept one."""
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    keep, drop = np.log(chance), np.log(1 - chance)
    for i in range(len(chance) - 1, 0, -1):
        up = page.blocks[i].parent
        keep[up] += max(keep[i], drop[i])
        drop[up] += drop[i]
    kept = keep > drop
    for i in range(1, len(kept)):
        kept[i] &= kept[page.blocks[i].parent]
    return kept


def main_text(page: Page, chance: np.ndarray) -> str:
    """The text of the kept blocks in page order, with an empty line between blocks."""
    kept = main_blocks(page, chance)
    return "\n\n".join(text for block, text in page.runs if kept[block])


def training_page(random: random.Random, paragraphs: list[str]) -> str:
    """A page in a random arrangement; blocks of its main text carry a ``data-main`` attribute."""

    def words(low: int, high: int) -> str:
        return escape(" ".join(random.choice(paragraphs).split()[: random.randint(low, high)]))

    def named(tags: str, names: str) -> tuple[str, str]:
        tag = random.choice(tags.split())
        name = random.choice(names.split())
        attribute = random.choice([f' class="{name}"', f' id="{name}"', f' class="x {name}-box"'])
        plain = tag not in ("div", "section", "ul", "p") and random.random() < 0.6
        return f"<{tag}{'' if plain else attribute}>", f"</{tag}>"

    def links() -> str:
        return "<ul>" + "".join(f'<li><a href="/">{words(1, 4)}</a></li>' for _ in range(random.randint(2, 9))) + "</ul>"

    def prose(count: int) -> str:
        return "".join(f"<p>{words(4, 120)}</p>" for _ in range(count))

    def around(kind: str) -> str:
        tags, names, body = {
            "menu": ("nav div nav", "menu nav navbar navigation breadcrumbs", links),
            "header": ("header div", "header masthead topbar banner", lambda: f"<h2>{words(1, 6)}</h2>" + random.choice(["", links()])),
            "footer": ("footer footer div", "footer copyright", lambda: random.choice([words(3, 30), prose(1), links()])),
            "side": ("aside div", "sidebar widget related trending", lambda: random.choice([links(), prose(2), f"<h3>{words(1, 4)}</h3>" + links()])),
            "advert": ("div div aside section", "ad ads advert promo sponsored", lambda: random.choice([words(3, 90), prose(1)])),
            "notice": ("div section", "cookie notice consent popup", lambda: random.choice([words(5, 50), prose(1)]) + "<button>OK</button>"),
            "form": ("form form div", "newsletter login search subscribe", lambda: f"<p>{words(2, 20)}</p><input><input><label>{words(1, 3)}</label>"),
            "comments": ("section div ol", "comments comment-list replies comment", lambda: f"<h3>{words(1, 3)}</h3>" + "".join(
                f'<div class="{random.choice(["comment", "reply", "item"])}"><p>{words(2, 90)}</p></div>' for _ in range(random.randint(1, 6)))),
            "share": ("div ul", "share social tags", links),
        }[kind]
        start, end = named(tags, names)
        return start + body() + end

    def article() -> str:
        kinds = ["p"] * 12 + ["h2", "h3", "blockquote", "li", "pre"]
        parts = [f"<h1 data-main>{words(2, 16)}</h1>"] if random.random() < 0.8 else []
        for _ in range(random.randint(1, 14)):
            kind = random.choice(kinds)
            size = (1, 8) if kind[0] == "h" else (1, 30) if kind == "li" else (1, 200)
            text = words(*size)
            inner = random.choice([text] * 5 + [f"<b>{text}<br>", f'<a href="/">{words(1, 3)}</a> {text}'])
            item = f"<{kind} data-main>{inner}</{kind}>"
            parts.append(f"<ul>{item}</ul>" if kind == "li" else item)
        if random.random() < 0.25:
            parts.insert(random.randint(0, len(parts)), around(random.choice(["advert", "share", "side", "form"])))
        start, end = random.choice([
            ("<article>", "</article>"), ("<article>", "</article>"), ("<main>", "</main>"),
            *[(f'<div {k}="{n}">', "</div>") for k in ("class", "id") for n in ("content", "post", "entry-content", "story", "c1")],
        ])
        return start + "".join(parts) + end

    top = [around(k) for k in ("header", "menu", "notice", "advert", "form") if random.random() < 0.5]
    end = [around(k) for k in ("comments", "side", "advert", "share", "form", "notice", "footer") if random.random() < 0.45]
    page = "".join([*top, article(), *end])
    if random.random() < 0.3:
        page = f'<div id="{random.choice(["page", "wrapper", "container"])}">{page}</div>'
    return f"<html><head><title>{words(2, 9)}</title></head><body>{page}</body></html>"


def train_extractor(spark: SparkSession, pages: DataFrame, sample: int = SAMPLE_PAGES, seed: int = 1) -> BoostedTrees:
    """Fit the trees on training pages made of the paragraphs of ``sample`` given pages.

    The pages are chosen by a hash of their content. Without any text, stand-in words are used.
    """
    rows = pages.select("html").where("html IS NOT NULL").orderBy(F.xxhash64("html")).limit(sample).collect()
    paragraphs = [text for row in rows for _, text in parse_page(row.html).runs if len(text) > 20]
    random_ = random.Random(seed)
    examples = []
    for _ in range(TRAINING_PAGES):
        page = parse_page(training_page(random_, paragraphs or ["lorem ipsum dolor sit amet. " * 20]))
        examples += [
            (float(block.main), row) for block, row in zip(page.blocks, block_features(page).tolist()) if block.text
        ]
    frame = spark.createDataFrame(examples, "label double, cells array<double>").select(
        "label", array_to_vector("cells").alias("features")
    )
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=seed).fit(frame)
    return read_trees(model.toDebugString, model.treeWeights)


def extract_pages(spark: SparkSession, pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    White space inside a block becomes one space. Null and empty pages, and pages without main
    text, give an empty text. Every row gives a row.
    """
    shared = Shared(spark, "page model", vars(trees), lambda arrays: BoostedTrees(**arrays))

    def run(batch) -> dict:
        parsed = [parse_page(html) for html in batch.column(2).to_pylist()]
        features = [block_features(page) for page in parsed]
        chances = shared.get().probability(np.concatenate(features))
        borders = np.cumsum([len(f) for f in features])[:-1]
        texts = [main_text(page, chance) for page, chance in zip(parsed, np.split(chances, borders))]
        return {"page_id": batch.column(0), "url": batch.column(1), "text": texts, "n_chars": [len(t) for t in texts]}

    kinds = [pages.schema[c].dataType.simpleString() for c in ("page_id", "url")]
    schema = f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars bigint"
    return map_rows(pages.select("page_id", "url", "html"), run, schema)
