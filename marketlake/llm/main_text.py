"""The main text of web pages, chosen by boosted trees over the page's block elements.

A page is read into a tree of blocks.  Each block gets a chance of holding main
text from features of its subtree (amount and density of text, share of links),
its place (depth, siblings), and the words in its tag, class, id and role.  The
chances are decoded from the root down: a dropped block takes everything inside
it along, so the choice never contradicts itself.

No page comes with an answer.  The trees learn from pages whose own markup says
what is what (``article`` or ``main`` against ``nav``, ``footer``, ``ad`` and
the like).  Each of these is shown twice, the second time with the helpful
words for main text hidden, so that the other features carry pages without them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.batches import with_columns
from marketlake.llm.boosting import BoostedTrees, fit_trees

# Elements whose content is never shown as text, and elements without an end tag.
SILENT = frozenset("head title script style noscript noframes template svg iframe object canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What can stand in a page's head; anything else ends it, whether or not its end tag is there.
HEAD = frozenset("head html title base basefont bgsound link meta script style noscript noframes template".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section select
    summary table tbody td textarea tfoot th thead tr ul button""".split())
# An opening tag on the left ends an open element on the right, unless one that holds such elements lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol menu dl table select".split())
# Words in tags, classes, ids and roles that speak for main text or against it.
CONTENT_WORDS = frozenset("article main content post entry story articlebody".split())
OTHER_WORDS = frozenset("""nav navigation navbar menu header footer aside sidebar ad ads advert adverts advertisement
    banner cookie cookies consent notice alert popup modal promo sponsor sponsored form search login subscribe newsletter
    signup comment comments disqus respond reply replies social share sharing related recommended breadcrumb breadcrumbs
    pagination pager widget toolbar button select textarea dialog complementary contentinfo""".split())
# Those of them that name places with articles of their own: comments, teasers, advertisements.
APART_WORDS = frozenset("""nav navigation navbar menu footer aside ad ads advert adverts advertisement promo sponsor sponsored comment
    comments disqus respond reply replies related recommended widget complementary contentinfo""".split())
ARTICLES = frozenset(["article", "main"])
# Elements that hold a passage of text.  Only a whole name speaks against them, so ``related-work`` doesn't.
PASSAGES = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt figcaption td th".split())
# Pages and blocks that the trees are fitted on.
SAMPLE_PAGES = 1000
SAMPLE_BLOCKS = 100_000

_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


class Block:
    __slots__ = ("tag", "parent", "depth", "place", "says", "apart", "region", "chars", "linked", "tags", "inside", "last", "text")

    def __init__(self, tag: str, parent: int, depth: int, place: int, says: int, apart: bool = False):
        self.tag, self.parent, self.depth, self.place = tag, parent, depth, place
        self.says, self.apart, self.region = says, apart, 0
        self.chars = self.linked = self.tags = self.inside = 0
        self.last, self.text = 0, ""


class Page(HTMLParser):
    """Blocks of a page in page order.  Every run of text is a block of its own, tagged ``#text``."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("html", -1, 0, 0, 0)]
        self.open, self.children, self.run = [0], [0], []
        # How many elements of each tag are open, so that a stray end tag costs no search.
        self.tags = Counter(["html"])
        self.silent, self.link = [], 0
        self.feed(html)
        self.close()
        self.end_run()
        for i in range(len(self.blocks) - 1, 0, -1):
            own, parent = self.blocks[i], self.blocks[self.blocks[i].parent]
            own.last = max(own.last, i)
            parent.last = max(parent.last, own.last)
            parent.chars += own.chars
            parent.linked += own.linked
            parent.tags += own.tags + 1
        self.clear_wrappers()
        for own in self.blocks[1:]:
            around = self.blocks[own.parent].region
            own.region = -1 if around < 0 else own.says or around
        for own in reversed(self.blocks[1:]):
            parent = self.blocks[own.parent]
            parent.inside = max(parent.inside, own.inside, own.says > 0)

    def clear_wrappers(self) -> None:
        """Take back the word against blocks that hold an article or most of the page, such as ``content has-sidebar``.

        Places with articles of their own stay surroundings, unless they hold the longest article.
        """
        articles = [i for i, b in enumerate(self.blocks) if b.tag in ARTICLES]
        longest = max(articles, key=lambda i: (self.blocks[i].tag == "article", self.blocks[i].chars), default=0)
        for i in articles:
            at = i
            while at > 0:
                block = self.blocks[at]
                if block.says < 0 and (i == longest or not block.apart):
                    block.says = int(block.tag in ARTICLES)
                at = block.parent
        for block in self.blocks:
            if block.tag == "form" and not block.apart and 2 * block.chars > self.blocks[0].chars:
                block.says = max(block.says, 0)

    def add(self, tag: str, says: int, apart: bool = False) -> Block:
        block = Block(tag, self.open[-1], len(self.open), self.children[-1], says, apart)
        self.children[-1] += 1
        self.blocks.append(block)
        return block

    def end_run(self) -> None:
        text = _SPACE.sub(" ", "".join(t for t, _ in self.run)).strip()
        if text:
            block = self.add("#text", 0)
            block.text, block.chars = text, len(text)
            block.linked = min(len(text), sum(len(t) for t, link in self.run if link))
        self.run = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent == ["head"] and tag not in HEAD:
            self.silent = []
        if tag in SILENT:
            self.silent.append(tag)
        if self.silent:
            if tag != "body":
                return
            self.silent = []
        self.link += tag == "a"
        if tag == "br":
            self.run.append((" ", False))
        if tag not in BLOCKS:
            return
        self.end_run()
        if tag in VOID or tag in ("html", "body") and len(self.open) > 1:
            return
        ended = {t for t in ENDS.get(tag, ()) if self.tags[t]}
        for i in range(len(self.open) - 1, 0, -1):
            name = self.blocks[self.open[i]].tag
            if name in ended or name == "p":
                self.shut(i)
            elif name in HOLDERS or not ended:
                break
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role", "itemprop")).lower()
        words = {tag, *(names.split() if tag in PASSAGES else _WORD.findall(names))}
        if tag == "header" and any(self.tags[t] for t in ARTICLES):
            words = {"main"}  # An article's own heading.
        self.add(tag, -1 if words & OTHER_WORDS and tag != "body" else int(bool(words & CONTENT_WORDS)), bool(words & APART_WORDS))
        self.open.append(len(self.blocks) - 1)
        self.tags[tag] += 1
        self.children.append(0)

    def shut(self, i: int) -> None:
        self.end_run()
        self.tags.subtract(self.blocks[at].tag for at in self.open[i:])
        del self.open[i:], self.children[i:]

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.silent:
                del self.silent[self.silent.index(tag):]
            return
        self.link -= tag == "a" and self.link > 0
        if tag in BLOCKS:
            self.end_run()
        if self.tags[tag]:
            for i in range(len(self.open) - 1, 0, -1):
                if self.blocks[self.open[i]].tag == tag:
                    self.shut(i)
                    break

    def handle_data(self, data: str) -> None:
        if self.silent == ["head"] and data.strip():
            self.silent = []
        if not self.silent:
            self.run.append((data, self.link > 0))

    def features(self, hidden: bool = False) -> np.ndarray:
        """One row per block; ``hidden`` leaves out the words that speak for main text."""
        page, rows = self.blocks[0], []
        before = 0
        for b in self.blocks:
            parent = self.blocks[max(b.parent, 0)]
            says, region, inside = (min(b.says, 0), min(b.region, 0), 0) if hidden else (b.says, b.region, b.inside)
            rows.append((says, region, inside, 0 if hidden else page.inside, b.depth, b.place, b.tag == "#text",
                         np.log1p(b.chars), b.chars / (1 + b.tags), b.linked / max(b.chars, 1), b.chars / max(parent.chars, 1),
                         b.chars / max(page.chars, 1), before / max(page.chars, 1), np.log1p(b.tags),
                         np.log1p(parent.chars), parent.linked / max(parent.chars, 1)))
            before += len(b.text)
        return np.array(rows, dtype="f8")

    def answers(self) -> np.ndarray | None:
        """What the markup itself says: 1 for blocks with main text inside; None if it doesn't say."""
        if not self.blocks[0].inside:
            return None
        holds = np.array([b.tag == "#text" and b.region > 0 for b in self.blocks], dtype="f8")
        for i in range(len(holds) - 1, 0, -1):
            holds[self.blocks[i].parent] = max(holds[self.blocks[i].parent], holds[i])
        return holds

    def choose(self, chance: np.ndarray) -> list[str]:
        """Texts of the kept blocks: of all choices in which kept blocks have kept parents, the likeliest.

        ``chance`` is each block's chance of holding main text.
        """
        chance = np.clip(chance, 1e-6, 1 - 1e-6)
        keep, drop = np.log(chance).tolist(), np.log(1 - chance).tolist()
        for i in range(len(keep) - 1, 0, -1):
            parent = self.blocks[i].parent
            keep[parent] += max(keep[i], drop[i])
            drop[parent] += drop[i]
        kept = [True] * len(keep)
        for i in range(1, len(keep)):
            kept[i] = kept[self.blocks[i].parent] and keep[i] > drop[i]
        return [b.text for b, k in zip(self.blocks, kept) if k and b.text]


def fit(pages: DataFrame, html_col: str = "html", seed: int = 5) -> BoostedTrees:
    """Fit the trees on at most ``SAMPLE_PAGES`` pages, about, and ``SAMPLE_BLOCKS`` of their blocks."""
    pages = pages.select(html_col).where(F.col(html_col).isNotNull())
    share = min(1.0, SAMPLE_PAGES / max(pages.count(), 1))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for html in batch.column(0):
                page = Page(html.as_py())
                if (answers := page.answers()) is not None:
                    rows += [np.column_stack([answers, page.features(hidden)]) for hidden in (False, True)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(list(np.concatenate(rows)), pa.list_(pa.float64()))], names=["row"])

    chosen = pages.where(F.pmod(F.xxhash64(html_col, F.lit(seed)), F.lit(1 << 30)) < share * (1 << 30))
    found = chosen.mapInArrow(learn, "row array<double>").limit(SAMPLE_BLOCKS).toArrow()
    if not found.num_rows:
        return fit_trees(np.zeros((1, 16)), np.ones(1))
    table = np.stack(found.column("row").to_numpy())
    table = table[np.lexsort(table.T)]
    return fit_trees(table[:, 1:], table[:, 0])


def extract(pages: DataFrame, trees: BoostedTrees, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with each page's main text, blocks joined by an empty line; NULL and empty pages give an empty text."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            read = [Page(h.as_py() or "") for h in batch.column(html_col)]
            chances = np.split(trees.chance(np.concatenate([p.features() for p in read])), np.cumsum([len(p.blocks) for p in read])[:-1])
            yield [pa.array(["\n\n".join(p.choose(c)) for p, c in zip(read, chances)], pa.string())]

    return with_columns(pages, compute, [T.StructField(text_col, T.StringType())])
