"""Main text of web pages.

A page is cut into flat text blocks.  Each block is described by its number of
words and share of linked words, by those of its neighbours, and by whether the
markup around it speaks for an article or for something beside it.  A decision
tree, trained on the blocks of a few labelled pages, picks those that belong to
the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field, replace
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements that start and end a block.
BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Of those, the ones that hold no other, and the ones that others lie in.
LEAVES = set("p pre h1 h2 h3 h4 h5 h6".split())
CONTAINERS = set("article aside body details dialog div dl fieldset figure footer form header li main menu nav ol section table td ul".split())
#: Elements whose content is no text of the page.
UNSEEN = set("script style noscript template svg math iframe object canvas audio video select textarea button title head".split())
#: Of those, the ones whose content is markup: a page may forget to close them.
UNSEEN_MARKUP = set("noscript template svg math object canvas audio video select button".split())
#: Elements that end where the next of their kind begins, and what keeps two apart.
ENDED_BY_NEXT = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "td": "table", "th": "table", "tr": "table"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in class, id or role, that speak against an article.
BESIDE_TAGS = set("nav footer aside form menu dialog".split())
BESIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar side aside footer foot header masthead cookie cookies consent gdpr notice notices alert popup modal overlay "
    "newsletter subscribe subscription signup login comment comments respond reply replies disqus discussion related recommended share "
    "sharing social widget toolbar pagination pager tags copyright legal disclaimer complementary contentinfo search hidden".split()
)
MAIN_WORDS = set("article post entry story content main body text".split())
#: Words that also tell what an article is about or has; beside a name such as
#: "post" they don't count.
TOPIC_WORDS = set("tags share sharing social search legal copyright alert notice notices related".split())
#: Names with these words tell of a page's layout: has-sidebar, content-sidebar-wrap.
STATE_WORDS, WRAP_WORDS = set("has with without no".split()), set("wrap wrapper container layout".split())


def _speaks_against(names: list[str], leaf: bool) -> bool:
    """Whether a class name, id or role stands for something beside an article.
    The header of an article, and a single line named header, hold a title."""
    words = [set(re.findall(r"[a-z]+", name)) for name in names if not name.startswith(("tag-", "category-"))]
    spared = TOPIC_WORDS if any(w and w <= MAIN_WORDS for w in words) else set()
    for own in words:
        layout = own & STATE_WORDS or own & WRAP_WORDS and own & MAIN_WORDS
        title = {"header"} if leaf or own & MAIN_WORDS else set()
        if own & BESIDE_WORDS - spared - title and not layout:
            return True
    return False


@dataclass
class Block:
    text: str
    words: int
    linked: int
    beside: bool
    inside: bool
    heading: bool
    main: bool  # marked as main text in a labelled page
    names: int  # elements around it whose names speak against an article
    article: bool  # in an article or main element, and in nothing that can't hold the page's own
    parent: int  # number of the element that holds this block and its neighbours


@dataclass
class _Open:
    tag: str
    beside: bool
    inside: bool
    main: bool
    names: int = 0
    article: bool = False
    apart: bool = False  # by element or hidden, not by name
    number: int = 0
    inline: bool = False


@dataclass
class _Blocks(HTMLParser):
    """Collects the blocks of a page."""

    blocks: list[Block] = field(default_factory=list)
    stack: list[_Open] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    in_link: bool = False
    unseen: str = ""
    nested: int = 0  # elements of the same name in the unseen one
    unclosed: set[str] = field(default_factory=set)
    heading: bool = False
    opened: int = 0

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)

    def still_unseen(self, tag: str) -> bool:
        """Whether a tag belongs to the unseen element that is open.  The head ends
        with the first block, as does an element that the page forgets to close."""
        if self.unseen and tag in BLOCK_TAGS and (self.unseen == "head" or self.unseen in self.unclosed):
            self.unseen = ""
        return bool(self.unseen)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.still_unseen(tag):
            self.nested += tag == self.unseen
            return
        if tag in UNSEEN:
            self.unseen, self.nested = tag, 0
            self.parts.append(" ")
            return
        if tag == "a":
            self.in_link = True
        if tag == "br":
            self.parts.append(" ")
        elif tag in BLOCK_TAGS:
            self.end_block()
            self.end_implied(tag)
            self.heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6")
            if tag not in VOID and tag != "html":
                self.open(tag, dict(attrs))
        elif tag not in VOID and (attrs or self.stack and self.stack[-1].inline):
            self.open_inline(tag, dict(attrs))

    def end_implied(self, tag: str) -> None:
        """Close what the start of a block ends without an end tag."""
        for k in range(len(self.stack) - 1, -1, -1):
            if not self.stack[k].inline:
                if self.stack[k].tag in LEAVES:
                    del self.stack[k:]
                break
        if tag in ENDED_BY_NEXT:
            ends = {"dt", "dd"} if tag in ("dt", "dd") else {"td", "th"} if tag in ("td", "th") else {tag}
            for k in range(len(self.stack) - 1, -1, -1):
                if self.stack[k].tag in ends:
                    del self.stack[k:]
                    break
                if self.stack[k].tag in ENDED_BY_NEXT[tag].split():
                    break

    def around(self) -> _Open:
        return self.stack[-1] if self.stack else _Open("", False, False, False)

    def open(self, tag: str, attrs: dict[str, str | None]) -> None:
        around = self.around()
        names = " ".join(attrs.get(k) or "" for k in ("class", "id", "role")).lower() if attrs else ""
        hidden = "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(" ", "").lower()
        apart = tag in BESIDE_TAGS - {"form"} or hidden  # some sites put the whole page into a form
        named = tag not in ("body", "article", "main") and _speaks_against(names.split(), tag in LEAVES)
        beside = apart or tag == "form" or named
        if tag == "header":  # that of an article holds its title
            beside = apart = not around.inside
        inside = tag in ("article", "main") or tag in CONTAINERS - {"body"} and bool(set(re.findall(r"[a-z]+", names)) & MAIN_WORDS)
        main = "data-main" in attrs or around.main and "data-beside" not in attrs
        apart = around.apart or apart
        article = (around.article or tag in ("article", "main")) and not apart
        self.opened += 1
        number = around.number if tag in LEAVES else self.opened
        self.stack.append(
            _Open(tag, around.beside or beside, around.inside or inside, main, around.names + beside, article, apart, number)
        )

    def open_inline(self, tag: str, attrs: dict[str, str | None]) -> None:
        """Text in a line that is named for something beside the article is a block
        of its own.  In program listings such names stand for parts of the program."""
        around = self.around()
        names = " ".join(attrs.get(k) or "" for k in ("class", "id", "role")).lower()
        if not around.inline:
            if not names or any(x.tag == "pre" for x in self.stack) or not _speaks_against(names.split(), True):
                return
            heading = self.heading
            self.end_block()
            self.heading = heading
        self.stack.append(replace(around, tag=tag, beside=True, names=around.names + 1, inline=True))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag not in UNSEEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen == tag:
            self.nested -= 1
            if self.nested < 0:
                self.unseen = ""
            return
        if self.still_unseen(tag):
            return
        if tag == "a":
            self.in_link = False
        if tag in BLOCK_TAGS:
            self.end_block()
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k].tag == tag:
                if self.stack[k].inline and not (k and self.stack[k - 1].inline):
                    heading = self.heading
                    self.end_block()
                    self.heading = heading
                del self.stack[k:]
                break
            if tag not in BLOCK_TAGS and not self.stack[k].inline:
                break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data.split())

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            around = self.around()
            words = text.count(" ") + 1
            self.blocks.append(
                Block(
                    text, words, min(self.linked, words), around.beside, around.inside, self.heading, around.main,
                    around.names, around.article, around.number,
                )
            )
        self.parts, self.linked, self.heading = [], 0, False


def page_blocks(html: str) -> list[Block]:
    lowered = html.lower()
    parser = _Blocks(unclosed={t for t in UNSEEN_MARKUP if lowered.count(f"<{t}") > lowered.count(f"</{t}")})
    parser.feed(html)
    parser.close()
    parser.end_block()
    _free_wrapped_article(parser.blocks)
    return parser.blocks


def _free_wrapped_article(blocks: list[Block]) -> None:
    """Where the only article of a page lies in an element named for something
    beside it, that name is wrong.  Comments and teasers are often article
    elements too, so the outermost count, and only if they outweigh the rest."""
    held = [b for b in blocks if b.article]
    if not held or any(b.inside and not b.beside for b in blocks):
        return
    outermost = min(b.names for b in held)
    own = [b for b in held if b.names == outermost]
    if sum(b.words - b.linked for b in own) > sum(b.words - b.linked for b in blocks if not b.beside):
        for b in own:
            b.beside = False


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row for each block: words and link density of the block, the one
    before and the one after, what markup and position say, and the words without
    a link in the element that holds the block."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    held: Counter[int] = Counter()
    for b in blocks:
        held[b.parent] += b.words - b.linked
    marks = np.array([(b.beside, b.inside, b.heading, held[b.parent]) for b in blocks], float).reshape(-1, 4)
    return np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], marks])


@dataclass
class Tree:
    """A leaf has ``value``; other nodes send rows with x[feature] <= cut to ``low``."""

    value: float
    feature: int = -1
    cut: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.feature < 0 or not len(x):
            return np.full(len(x), self.value)
        low = x[:, self.feature] <= self.cut
        out = np.empty(len(x))
        out[low], out[~low] = self.low.predict(x[low]), self.high.predict(x[~low])
        return out


def fit_tree(x: np.ndarray, labels: np.ndarray, depth: int = 5) -> Tree:
    """Decision tree by Gini impurity; among equal cuts the earliest feature wins."""
    rate, best = float(labels.mean()), (1e-9, -1, 0.0)
    if depth and 0 < rate < 1:
        whole = len(labels) * rate * (1 - rate)
        for k, column in enumerate(x.T):
            values = np.unique(column)
            for cut in (values[:-1] + values[1:]) / 2:
                low = column <= cut
                rest = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
                if whole - rest > best[0] + 1e-9:
                    best = (whole - rest, k, float(cut))
    if best[1] < 0:
        return Tree(rate)
    low = x[:, best[1]] <= best[2]
    halves = [fit_tree(x[part], labels[part], depth - 1) for part in (low, ~low)]
    return Tree(rate, best[1], best[2], *halves)


# Labelled pages: what lies in data-main is main text, but for what lies in
# data-beside.  {n} stands for n words of plain text, {n*} for n linked words.
LABELLED_PAGES = (
    # marked up by element
    "<nav><ul><li>{1*}<li>{1*}<li>{2*}</ul></nav><div class=ad>{9}</div><article data-main><h1>{8}</h1><p>{40}<p>{1}<p>{6}<p>{90}"
    "<p>{3}</article><footer>{12}</footer>",
    "<header><a href=/>{2}</a><p>{6}</header><main><article data-main><header><h1>{6}</h1></header><p>{70}<p>{55}<p>{2*}<ul><li>{4}<li>{7}"
    "<li>{5}</ul><p>{30}<aside data-beside>{25}</aside><p>{12}</article></main><aside><p>{30}<p>{8*}</aside><footer><p>{20}<p>{4*}</footer>",
    "<div class=cookie-notice>{35}</div><nav>{5*}</nav><article data-main><h1>{5}</h1><p>{2}</article><section class=comments><p>{45}<p>{12}<p>{60}"
    "</section><form><p>{8}</form><footer>{15}</footer>",
    "<article data-main><h1>{4}</h1><p>{25}<div class=share data-beside>{3*}</div><p>{33}<section id=comments data-beside><h2>{2}</h2><p>{28}</section></article>",
    # in wrappers whose names speak of what else they hold
    "<div class=content-sidebar-wrap><main data-main><h1>{5}</h1><p>{42}<p>{8}<p>{66}</main><aside><p>{24}<p>{5*}</aside></div><footer>{9}</footer>",
    "<div class='page has-sidebar'><article data-main><h1>{6}</h1><p>{38}<p>{71}</article><div class=sidebar><p>{19}<p>{6*}</div></div>",
    "<div class=sidebar-right><article data-main><h1>{7}</h1><p>{52}<p>{11}</article><div id=comments><article><p>{33}</article></div></div>",
    # marked up by class names
    "<div id=header>{4}</div><div class=menu>{6*}</div><div class=content data-main><h1>{7}</h1><p>{48}<p>{5}<p>{80}</div><div class=sidebar><p>{22}<p>{9*}"
    "</div><div id=footer>{14}</div>",
    "<div class=banner>{11}</div><div class=post data-main><h2>{6}</h2><p>{20}<p>{64}</div><div class=related><p>{7*}<p>{6*}</div><div class=newsletter>{18}</div>",
    # hardly marked up: only words and links tell
    "<div><div>{1*}</div><div>{1*}</div><div>{2*}</div></div><div>{3}</div><div data-main><p>{50}<p>{75}<p>{18}<p>{62}</div><div>{2*}</div><div>{3*}</div><div>{4}</div>",
    "<table><tr><td>{2*}<td>{1*}</table><div data-main><h1>{6}</h1><p>{35}<p>{90}<p>{14}<p>{44}</div><p>{3*}<p>{2*}<p>{5}",
    "<div>{12}</div><div>{5*}</div><div>{7}</div><div data-main><p>{45}<p>{60}<p>{38}</div><div>{9}</div><div>{4*}</div><div>{13}</div>",
    "<p>{8}<p>{14}<p>{6*}<div data-main><h1>{9}</h1><p>{31}<p>{52}<p>{27}</div><p>{10*}<p>{11}<p>{6}",
    "<div>{6}</div><div data-main><p>{36}<p>{1}<p>{58}<p>{1}<p>{2}<p>{49}<p>{1}</div><div>{8}</div><div><p>{2}<p>{4*}</div>",
    "<div>{3*}</div><div data-main><h1>{5}</h1><p>{61}<p>{2}<p>{1}<p>{34}</div><div><p>{3}<p>{9}</div><div>{1}</div>",
    "<p>{2*}<p>{3*}<p>{1}<div data-main><p>{28}<p>{41}</div><p>{2}<p>{2*}",
)


@cache
def labelled_tree() -> Tree:
    """The tree that :data:`LABELLED_PAGES` give."""

    def words(m: re.Match) -> str:
        text = " ".join(["word"] * int(m[1]))
        return f"<a href=/x>{text}</a>" if m[2] else text

    pages = [page_blocks(re.sub(r"\{(\d+)(\*?)\}", words, page)) for page in LABELLED_PAGES]
    labels = np.array([b.main for page in pages for b in page], float)
    return fit_tree(np.vstack([block_features(page) for page in pages]), labels)


def main_text(html: str | None) -> str:
    blocks = page_blocks(html or "")
    kept = labelled_tree().predict(block_features(blocks)) >= 0.5
    return " ".join(b.text for b, keep in zip(blocks, kept) if keep)


@F.arrow_udf(StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p) for p in pages.to_pylist()], pa.string())


def extract_main_text(html: Column) -> Column:
    """Main text of a page: its blocks in order, joined by one space, with
    character references decoded and white space reduced to single spaces.  Null
    and empty pages and those without an article give an empty text."""
    return _main_texts(html)
