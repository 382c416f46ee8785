"""The main text of raw web pages, by rules over their text blocks in two passes.

The first pass decides the clear blocks by what encloses them, by the share of
their text inside links, by length and by the density of stop words. The second
pass gives each undecided, short block the label of its nearest decided
neighbours, so headings and one-line paragraphs stay with the article and
captions of menus go with the menu.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose content is never shown as text.
UNSEEN = frozenset("script style noscript template title svg math object iframe select button textarea".split())
#: Elements that don't end a block; all others do.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements inside which a new block doesn't end a paragraph outside.
BORDERS = frozenset("td th caption table".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements around text that belongs to the page, not to its article.
FURNITURE = frozenset("nav aside footer form menu dialog".split())
ARTICLE = frozenset("article main".split())
#: Elements that may stand open until the next one of their kind begins, and the elements that keep them apart.
ENDED_BY_NEXT = {
    **dict.fromkeys(["li"], (frozenset(["li"]), frozenset("ul ol menu".split()))),
    **dict.fromkeys(["dt", "dd"], (frozenset(["dt", "dd"]), frozenset(["dl"]))),
    **dict.fromkeys(["td", "th"], (frozenset(["td", "th"]), frozenset(["tr", "table"]))),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
}
#: Their ids are targets of links, not names of page parts.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Names in class, id or role that mark such parts.
FURNITURE_NAMES = frozenset((
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disqus footer login menu modal nav navbar navigation newsletter notice "
    "pagination pager popup promo promoted related reply replies respond search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription tags toolbar widget").split())
#: The same for elements that are articles by name, such as a reader's comment, and for all articles inside such parts.
NOT_ARTICLES = frozenset((
    "ad ads advert adverts advertisement advertising comment comments disqus promo promoted related replies reply respond "
    "sponsor sponsored").split())
#: Words that a name may add to these, as in "site-footer"; "has-sidebar" or "content-sidebar" name what holds the part.
SITE = frozenset("site page main global top".split())
ADDED = SITE | frozenset("area section block box list item items bar buttons links slot unit post posts articles".split())
STOP_WORDS = frozenset((
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to was we were what which with you "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei "
    "le la les de des du et en un une est que qui dans pour pas au sur par plus ce il elle ne se avec sont aux "
    "el los las del y que en un una es por con no para su al lo como más pero sus o este se").split())
FEW_WORDS, MANY_LINKS = 12, 0.33
HIGH_DENSITY, LOW_DENSITY = 0.25, 0.08


@dataclass
class Block:
    text: str
    linked: int
    #: True inside an article, False inside page furniture, None if the markup doesn't say.
    inside: bool | None


def named(names: list[set[str]], words: frozenset[str], added: frozenset[str] = ADDED) -> bool:
    """Whether a whole name, given as the set of its words, consists of ``words`` and perhaps ``added`` ones."""
    return any(name & words and name <= words | added for name in names)


class PageBlocks(HTMLParser):
    """Cuts a page into blocks of text with their white space collapsed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        #: Open elements: tag, as ``Block.inside``, and whether an article inside would count as one.
        self.open: list[tuple[str, bool | None, bool]] = []
        self.tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = self.unseen = self.links = 0

    def begin(self, tag: str, around: bool | None, welcome: bool) -> None:
        self.open.append((tag, around, welcome))
        self.tags[tag] += 1

    def end_from(self, at: int) -> None:
        """Close the open elements from the place ``at`` on."""
        for closed, *_ in self.open[at:]:
            self.tags[closed] -= 1
            self.links -= closed == "a"
            self.unseen -= closed in UNSEEN
        del self.open[at:]

    def end_unclosed(self, tag: str) -> None:
        """A new block ends an open paragraph, and an item, cell or row the one before it."""
        ends, borders = ENDED_BY_NEXT.get(tag, (frozenset(), frozenset()))
        for wanted, limits in ((frozenset(["p"]), BORDERS), (ends, borders)):
            if any(self.tags[w] for w in wanted):
                at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] in wanted | limits), None)
                if at is not None and self.open[at][0] in wanted:
                    self.end_from(at)

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(Block(text, self.linked, self.open[-1][1] if self.open else None))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            if tag not in INLINE:
                self.end_block()
            return
        if tag not in UNSEEN and tag not in INLINE:
            self.end_block()
            self.end_unclosed(tag)
        around, welcome = self.open[-1][1:] if self.open else (None, True)
        if tag in UNSEEN:
            self.unseen += 1
            self.begin(tag, around, welcome)
            return
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "a":
                self.begin(tag, around, welcome)
            return
        given = {k: v or "" for k, v in attrs}
        split = lambda *keys: [set(re.findall("[a-z]+", name)) for k in keys for name in given.get(k, "").lower().split()]
        names, roles = split("class", "role", *([] if tag in HEADINGS else ["id"])), split("role")
        hidden = "hidden" in given or "display:none" in given.get("style", "").replace(" ", "")
        if tag in ARTICLE and welcome:
            around = True
        whole = tag in ("html", "body")
        other = NOT_ARTICLES if tag in ARTICLE else frozenset() if whole else FURNITURE_NAMES
        by_markup = tag in FURNITURE or hidden or tag == "header" and not around or named(roles, other)
        if by_markup or named(names, other) or not around and named(names, frozenset(["header"]), SITE):
            around = False
            welcome = welcome and not by_markup and (whole or not named(names, NOT_ARTICLES))
        self.begin(tag, around, welcome)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID or tag in INLINE and tag != "a":
            return
        if tag != "a" and tag not in UNSEEN:
            self.end_block()
        if self.tags[tag]:
            self.end_from(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag))

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def first_label(block: Block) -> bool | None:
    """True for article text, False for the rest, None if it is too short or too plain to tell."""
    if block.inside is False:
        return False
    if block.linked > MANY_LINKS * len(block.text):
        return None if block.inside else False
    if block.inside:
        return True
    words = block.text.lower().split()
    if "©" in block.text and len(words) < 2 * FEW_WORDS:
        return False
    if len(words) < FEW_WORDS:
        return None
    density = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)
    return True if density >= HIGH_DENSITY else False if density < LOW_DENSITY else None


def labels(blocks: list[Block]) -> list[bool]:
    """Final labels: undecided blocks follow the nearer decided neighbour, an article's on equal distance.

    A page without any decided block has no article.
    """
    first = [first_label(b) for b in blocks]
    before: list[tuple[int, bool | None]] = []
    last: tuple[int, bool | None] = (-1, None)
    for i, label in enumerate(first):
        last = last if label is None else (i, label)
        before.append(last)
    out, after = [False] * len(first), (-1, None)
    for i in range(len(first) - 1, -1, -1):
        after = after if first[i] is None else (i, first[i])
        (a, x), (b, y) = before[i], after
        if x is None or y is None:
            out[i] = bool(x or y)
        else:
            out[i] = x if x == y or i - a < b - i else y if b - i < i - a else True
    return out


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by empty lines."""
    parser = PageBlocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return "\n\n".join(b.text for b, kept in zip(parser.blocks, labels(parser.blocks)) if kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, empty if it has none.

    A null or empty page has an empty text. Repeated rows each get their text;
    other columns are ignored.
    """
    kinds = dict(pages.dtypes)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extracted, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
