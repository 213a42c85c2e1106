"""Extract the main text of web pages.

Every paragraph passes points for its length and its commas to the elements around it,
fewer to those further out, and an element full of links loses its points. The element
with the most points holds the article; siblings that look like more of it are kept.
Menus, adverts, comments and the like, known by their element or by the words of its
class, id and role, never take part.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm.tables import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text stands apart from the text around them.
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption summary address legend".split())
CONTAINERS = set("html head body main article section div header footer nav aside form fieldset ul ol dl menu table thead "
                 "tbody tfoot tr figure details dialog center hr".split())
BLOCKS = PARAGRAPHS | CONTAINERS
# A start tag that ends an open element of the first set, unless one of the second lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

ARTICLES = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
NOT_ARTICLE = set("head header footer nav aside form menu dialog script style noscript template iframe object svg canvas "
                  "button select textarea input label".split())
# Words of a class, id or role that say the same of an element.
NOISE = set("ad ads advert adverts advertisement adsbygoogle sponsor sponsored promo promotion banner menu nav navbar navigation "
            "breadcrumb breadcrumbs pagination pager toolbar header masthead footer contentinfo copyright sidebar aside complementary "
            "widget related recommended notice notices cookie cookies consent gdpr alert popup modal overlay dialog newsletter "
            "subscribe subscription signup login search form share sharing social comment comments commentlist disqus reply "
            "replies respond".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
STATE = re.compile(r"(has|with|no|is)-")  # such a class tells what a page has, not what the element is
HIDDEN = re.compile(r"display\s*:\s*none")

LEVELS = 5  # elements around a paragraph that get points
MENU_LINKS = 3

TAG_START = re.compile("</?[a-zA-Z]")
# A tag: whether it ends an element, its name and its attributes, whose quoted values may hold a ">".
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?+""")
RAW = set("script style textarea title xmp iframe noembed noframes".split())  # hold text, whatever it looks like


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """Texts ("text", its characters, ""), starts and ends ("start" or "end", the tag, its attributes) in order.

    What is left open at the end of the page, such as a comment, lasts until there. The
    time grows with the length of the page, however broken it is.
    """
    at, size = 0, len(html)
    while at < size:
        if TAG_START.match(html, at):
            if not (tag := TAG.match(html, at)):
                return
            name, at = tag[2].lower(), tag.end()
            yield "end" if tag[1] else "start", name, tag[3]
            if name in RAW and not tag[1]:
                end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
                yield "text", html[at:end.start() if end else size], ""
                at = end.start() if end else size
        elif html.startswith(("<!", "<?", "</"), at):
            end = html.find("-->", at + 2) + 2 if html.startswith("<!--", at) else html.find(">", at)
            at = end + 1 if end > 1 else size
        else:
            end = html.find("<", at + 1)
            yield "text", unescape(html[at:end if end > 0 else size]), ""
            at = end if end > 0 else size


class Element:
    """A part of the page, and what was counted in it."""

    __slots__ = ("tag", "parent", "depth", "block", "noise", "score", "chars", "linked", "links")

    def __init__(self, tag: str, parent: Element | None = None, noise: bool = False):
        self.tag, self.parent, self.noise = tag, parent, noise
        self.depth = parent.depth + 1 if parent else 0
        self.block = self if tag in BLOCKS or parent is None else parent.block  # holds the element's own text
        self.score, self.chars, self.linked, self.links = 0.0, 0, 0, 0

    def link_density(self) -> float:
        return self.linked / self.chars if self.chars else 0.0


def is_noise(tag: str, written: str) -> bool:
    """Whether an element is none of the article by its name or its attributes."""
    if tag in NOT_ARTICLE:
        return True
    attributes = {a[1].lower(): unescape(a[2] or a[3] or a[4] or "") for a in ATTRIBUTE.finditer(written)}
    if "hidden" in attributes or HIDDEN.search(attributes.get("style", "")):
        return True
    if tag in ("html", "body", "main"):
        return False
    names = " ".join(attributes.get(a, "") for a in ("class", "id", "role")).split()
    if tag == "article":  # its classes often list the article's topics and states
        return any(name.lower() in NOISE for name in names)
    return any(word.lower() in NOISE for name in names if not STATE.match(name) for word in WORD.findall(name))


class Page:
    """The elements of a page in order, and its blocks of text: (element, text)."""

    def __init__(self, html: str):
        root = Element("html")
        self.elements, self.blocks = [root], []
        self._open = [root]
        self._depths: dict[str, list[int]] = defaultdict(list)  # of the open elements of each tag
        self._wrappers: list[Element] = []  # open forms and headers, which may turn out to hold the article
        self._muted = 0  # open elements within a line that are no part of it, such as scripts
        self._text, self._linked = [], 0
        for kind, value, attributes in tokens(html):
            if kind == "start":
                self._start(value, attributes)
            elif kind == "end":
                self._end(value)
            elif not self._muted:
                self._text.append(value)
                self._linked += len(value) if self._depths["a"] else 0
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            element = self._open[-1].block
            element.chars += len(text)
            element.linked += min(self._linked, len(text))
            self.blocks.append((element, text))
        self._text, self._linked = [], 0

    def _close(self, tags: Iterable[str], within: Iterable[str] = ()) -> None:
        """Close the innermost open element of ``tags`` with all in it, unless one of ``within`` lies between."""
        innermost = lambda some: max((self._depths[tag][-1] for tag in some if self._depths[tag]), default=0)
        if (depth := innermost(tags)) > innermost(within):
            for element in self._open[depth:]:
                self._depths[element.tag].pop()
                self._muted -= element.noise and element.tag not in BLOCKS
            del self._open[depth:]
            while self._wrappers and self._wrappers[-1].depth >= depth:
                self._wrappers.pop()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._end_block()
            if self._open[-1].tag == "head":
                self._close(["head"])
            self._close(["p"], ["td", "th"])
            self._close(*ENDS.get(tag, ([],)))
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID or tag in ("html", "body"):
            return
        if tag == "a" and "href" not in attributes.lower():
            tag = "span"
        if tag in ARTICLES or tag == "h1":
            # A form around an article is the page's own, and an article's header holds its title.
            for wrapper in self._wrappers:
                wrapper.noise = False
            self._wrappers = []
        element = Element(tag, self._open[-1], is_noise(tag, attributes))
        element.parent.links += tag == "a"
        if tag == "form" or tag == "header" and any(self._depths[a] for a in ARTICLES):
            self._wrappers.append(element)
        self._muted += element.noise and tag not in BLOCKS
        self.elements.append(element)
        self._open.append(element)
        self._depths[tag].append(element.depth)

    def _end(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
            self._close([tag], ["td", "th"] if tag == "p" else [])
        elif self._depths[tag] and self._depths[tag][-1] > self._open[-1].block.depth:
            self._close([tag])  # what is within a line closes no block


def _score(page: Page) -> None:
    """Points of every element that may hold the article; sums of characters and links over all that is in it."""
    for element in page.elements[1:]:  # parents come first
        element.noise = element.noise or element.parent.noise
    for element, text in page.blocks:
        if element.noise:
            continue
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - element.link_density())
        around = element.parent if element.tag in PARAGRAPHS and element.parent else element
        for level in range(LEVELS):
            around.score += points / (1, 2, 6, 9, 12)[level]
            if (around := around.parent) is None:
                break
    for element in reversed(page.elements[1:]):
        if not element.noise:
            element.parent.chars += element.chars
            element.parent.linked += element.linked
            element.parent.links += element.links
    for element in page.elements:
        element.score *= 1 - element.link_density()


def main_text(html: str) -> str:
    """The article of a page: its blocks of text, one a line; empty if there is none."""
    page = Page(html)
    _score(page)
    candidates = [e for e in page.elements if not e.noise and e.chars]
    if not candidates:
        return ""
    best = max(candidates, key=lambda e: e.score)
    around = best
    while around and around.tag not in ARTICLES:
        around = around.parent
    best = around or best

    def belongs(element: Element) -> bool:
        """Whether a sibling of the best element is more of the article."""
        return element.link_density() < 0.25 and (
            element.tag == "p" or element.tag in HEADINGS or element.score >= best.score / 5)

    kept = {id(best)}
    if best.tag not in ARTICLES and best.parent:
        kept.update(id(e) for e in candidates if e.parent is best.parent and belongs(e))
    for element in page.elements[1:]:
        menu = element.tag in CONTAINERS and element.links >= MENU_LINKS and element.link_density() > 0.9
        if id(element.parent) in kept and not element.noise and not menu:
            kept.add(id(element))
    return "\n".join(text for element, text in page.blocks if id(element) in kept)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()),
                                          pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    A null or empty html has an empty text, and so has a page without an article. Rows
    that repeat a page are all extracted; other columns are not read.
    """
    return pages.select("page_id", "url", "html").mapInArrow(
        _extracted, "page_id long, url string, text string, n_chars long")


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``folder``."""
    return extract_main_text(read_table(spark, folder, "pages"))
