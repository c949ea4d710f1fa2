"""Main text of web pages by two passes of rules over their blocks.

The first pass decides the clear cases: blocks in page furniture (menus, adverts,
forms, comments and the like) and blocks that are mostly links are boilerplate;
long blocks with many stop words are text. The second pass gives every
other block, most of them short, the label of the nearest decided one. Where the
first pass finds no text, these blocks are all the text there is, and stay.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
the of and to in is that for it was on are with as be this have from or by not but at they we you
le la les de des du un une et en est que qui dans pour par sur au aux ne pas plus ce il elle se sont avec
der die das und ist nicht ein eine zu von mit den dem auf für im sich es auch als an wird bei aus
el los las que y en del se no por con una para es al lo como más su sus pero este esta son
""".split())

HIDDEN = frozenset("head title script style noscript template textarea select option button iframe object svg canvas audio video datalist annotation annotation-xml".split())
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
FURNITURE = frozenset("nav footer aside dialog menu".split())
FIELDS = frozenset("input textarea select".split())
MAIN = frozenset("article main".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FORMULA = frozenset("""math mi mn mo ms mtext mrow mfrac msqrt mroot mstyle mspace mpadded mphantom merror msub msup msubsup munder mover munderover
mmultiscripts mprescripts mtable mtr mtd semantics annotation annotation-xml""".split())
INLINE = FORMULA | frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br img".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ENDED_BY_BLOCK = frozenset(["p"])

# Words in class, id or role that name furniture wherever they stand.
FURNITURE_NAMES = frozenset("""
ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar nav navbar navigation menu
breadcrumb breadcrumbs footer comment comments disqus respond cookie cookies consent gdpr notice newsletter subscribe signup
popup modal overlay dialog alert share sharing social related widget login search complementary contentinfo pagination
""".split())
NAME = re.compile(r"[a-z]+|[0-9]+")
# Articles inside a part named like this are comments, unless the name only tells a state, as in "comments-open".
COMMENT_NAMES = frozenset("comment comments disqus respond".split())
STATES = frozenset("has with no open closed".split())

UNFINISHED = re.compile(r"<[a-zA-Z/!?].*", re.DOTALL)

LONG_WORDS, STOP_SHARE, LINK_SHARE = 10, 0.2, 0.5
FORM_WORDS = 100  # from which a form is a page that happens to stand inside one


@dataclass
class Block:
    text: str
    links: int  # characters inside links
    furniture: bool
    main: bool
    inner: bool  # in an article or main part, and no furniture within that
    form: int  # number of the form around it, -1 if none

    def label(self) -> bool | None:
        """True for text, False for boilerplate, None if the block alone does not tell."""
        if self.links > LINK_SHARE * len(self.text):
            return False
        words = self.text.lower().split()
        if len(words) >= LONG_WORDS and sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_SHARE * len(words):
            return True
        return None


@dataclass
class Part:
    """An open element, and what it and those around it say about the text inside."""

    tag: str = ""
    hidden: bool = False
    comments: bool = False  # nothing inside is the page's own text
    furniture: bool = False
    named: bool = False  # furniture by a class or id
    main: bool = False
    inner: bool = False
    form: int = -1


class Blocks(HTMLParser):
    """Cuts a page into blocks of text at every tag that is not inline."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Part] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements, by tag
        self.outer: list[int] = []  # places of those that are not inline
        self.fields: list[int] = []  # of each form
        self.parts: list[str] = []
        self.links = 0

    def state(self) -> Part:
        return self.open[-1] if self.open else Part()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            now = self.state()
            self.blocks.append(Block(text, self.links, now.furniture or now.named or now.comments, now.main, now.inner, now.form))
        self.parts, self.links = [], 0

    def close_from(self, place: int) -> None:
        for part in self.open[place:]:
            self.places[part.tag].pop()
            if part.tag not in INLINE:
                self.outer.pop()
        del self.open[place:]

    def end_head(self) -> None:
        """Close a head left open, as pages may leave out its end tag."""
        if self.places["head"]:
            self.handle_endtag("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and self.state().tag == "title":
            self.handle_endtag("title")  # a title holds no blocks, so its end tag is missing
        if tag == "body" or tag not in IN_HEAD and self.state().tag == "head":
            self.end_head()
        if tag not in INLINE:
            self.end_block()
            if self.state().tag in ENDED_BY_BLOCK:
                self.close_from(len(self.open) - 1)
        elif tag == "br":
            self.parts.append(" ")
        around = self.state()
        if tag in FIELDS and around.form >= 0 and ("type", "hidden") not in attrs:
            self.fields[around.form] += 1
        if tag in VOID:
            return
        if tag == "form":
            self.fields.append(0)
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.outer.append(len(self.open))
        self.open.append(self.inside(tag, attrs, around))

    def inside(self, tag: str, attrs: list[tuple[str, str | None]], around: Part) -> Part:
        """What holds inside a new element."""
        # A heading's id is made from its text, and a paragraph's names describe its text.
        telling = () if tag == "p" else ("class", "role") if tag in HEADINGS else ("class", "id", "role")
        marks = [(key, set(NAME.findall(name))) for key, value in attrs if key in telling and value for name in value.lower().split()]
        names = {n for _, words in marks for n in words}
        main, whole = tag in MAIN, tag in ("html", "body", *MAIN)
        comments = any(("comment" in words or words & COMMENT_NAMES and not whole) and not words & STATES for _, words in marks)
        role = not whole and any(key == "role" and words & FURNITURE_NAMES for key, words in marks)
        furniture = tag in FURNITURE or role or tag == "header" and not around.main
        # Wrappers of whole layouts carry such names too ("with-sidebar"), so a name does not reach an article inside.
        named = not whole and bool(names & FURNITURE_NAMES or "header" in names and not around.main)
        comments = around.comments or comments
        return Part(tag, around.hidden or tag in HIDDEN or any(key == "hidden" for key, _ in attrs), comments, around.furniture or furniture,
                    not main and (around.named or named), around.main or main, (around.inner or main) and not (furniture or named or comments),
                    len(self.fields) - 1 if tag == "form" else around.form)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        place = self.places[tag][-1] if self.places[tag] else None
        # An inline end tag closes no block around it.
        if place is not None and not (tag in INLINE and self.outer and self.outer[-1] > place):
            self.close_from(place)

    def handle_data(self, data: str) -> None:
        if self.state().tag == "head" and data.strip():
            self.end_head()
        if not self.state().hidden:
            self.parts.append(data)
            if self.places["a"]:
                self.links += len(data.strip())

    def own_blocks(self) -> list[Block]:
        """The blocks outside of furniture, from the best marked part of the page."""
        words = [0] * len(self.fields)
        for b in self.blocks:
            if b.form >= 0:
                words[b.form] += len(b.text.split())
        forms = {i for i, n in enumerate(self.fields) if n and words[i] < FORM_WORDS}
        blocks = [b for b in self.blocks if b.form not in forms]
        free = [b for b in blocks if not b.furniture]
        # An article inside furniture counts where there is none outside, as after a menu without an end tag.
        return [b for b in free if b.main] or [b for b in blocks if b.inner] or free


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if the page has none.

    Where a page marks its article or main part, only that part counts. White
    space inside a block becomes one space. Broken markup is read as far as it
    goes; text without markup is one block.
    """
    page, html = Blocks(), html or ""
    end = html.rfind(">") + 1  # no tag ends after this
    page.feed(html[:end])
    if not page.rawdata:
        page.handle_data(unescape(UNFINISHED.sub("", html[end:])))
    elif page.rawdata.startswith("<!--"):  # a comment without an end hides all that follows
        page.rawdata = ""
    page.close()
    page.end_block()
    blocks = page.own_blocks()
    labels = [b.label() for b in blocks]
    decided = [i for i, label in enumerate(labels) if label is not None] if True in labels else []
    before = after = 0
    kept = []
    for i, block in enumerate(blocks):
        while after < len(decided) and decided[after] < i:
            before, after = after, after + 1
        near = [decided[j] for j in {before, min(after, len(decided) - 1)} if decided]
        # Between two equally near blocks, and on a page without decided text, the block counts as text.
        least = min((abs(i - j) for j in near), default=0)
        if labels[i] if labels[i] is not None else any(labels[j] for j in near if abs(i - j) == least) or not near:
            kept.append(block.text)
    return "\n".join(kept)


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract(html: Column) -> Column:
    """Main text of a column of pages; NULL gives an empty text."""
    return F.pandas_udf(_main_texts, "string")(F.coalesce(html, F.lit("")))
