"""Parse a web page into lines of text using the standard library's streaming HTML parser.

A line is the text between two block boundaries, so source formatting does not matter. No DOM tree is built:
each block element is represented by the range of lines it spans.
"""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by their role in text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section td".split()
)
TEXT_BLOCKS = frozenset(
    """address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend li ol p pre summary table
    tbody tfoot th thead tr ul""".split()
)
BLOCKS = HEADINGS | CONTAINERS | TEXT_BLOCKS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
IGNORED_TAGS = frozenset(
    [
        *RAW_TEXT_TAGS,
        *"audio button canvas datalist label object select svg template video".split(),
    ]
)
# Open elements that each start tag implicitly closes, innermost first.
IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
IMPLIED_END_TAGS["tr"] = ["td", "th", "tr"]
# Form controls cannot contain an article, so one still open when an article starts is missing its end tag.
FORM_CONTROL_TAGS = ("button", "label", "select")

# Tags, ARIA roles and class name words that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright disqus foot footer gdpr login menu modal nav navbar
    navigation newsletter notice notices overlay pager pagination popup promo recommended related replies reply respond
    share sharing side sidebar signup skip social sponsor sponsored subscribe tags toolbar topbar topnav""".split()
)
HEADER_WORDS = frozenset("head header masthead".split())
# Class names such as "has-sidebar" or "tag-cookies" describe the page, not the element.
MODIFIER_WORDS = frozenset(
    "category closed disabled enabled has no open tag with without".split()
)

NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
COMMENT_PATTERN = re.compile(r"<!--(?:-?>|.*?--!?>)", re.DOTALL)
OVERLONG_REFERENCE = re.compile("&#([0-9]{9,})")


class MarkupHint(Enum):
    """An element's role as inferred from markup. Class names and ids can mislead, so a boilerplate name is only ``SUSPECT``."""

    NONE = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    SUSPECT = auto()
    FURNITURE = auto()


@dataclass(eq=False, slots=True)
class Block:
    """A block element spanning the lines from ``start`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    classes: str
    mark: MarkupHint
    parent: "Block | None"
    start: int
    end: int = 0

    @property
    def lines(self) -> slice:
        return slice(self.start, self.end)


class Line(NamedTuple):
    """A line of text. ``tags`` counts the tags in and before it, and ``block`` is its innermost enclosing block."""

    text: str
    link_chars: int
    tags: int
    block: Block


class Page(NamedTuple):
    """A parsed page. ``blocks`` are in document order, starting with a root block that spans the whole page."""

    title: str
    lines: list[Line]
    blocks: list[Block]


def _classify_by_name(names: str) -> MarkupHint:
    word_sets = (
        {word.lower() for word in NAME_WORD_PATTERN.findall(name)}
        for name in names.split()
    )
    words = set().union(
        *(words for words in word_sets if words.isdisjoint(MODIFIER_WORDS))
    )
    return (
        MarkupHint.SUSPECT
        if words & BOILERPLATE_WORDS
        else MarkupHint.HEADER if words & HEADER_WORDS else MarkupHint.NONE
    )


def _is_heading_slug(element_id: str, heading: str) -> bool:
    """Return whether an id is the heading's slug ("social-history") and not just boilerplate words ("comments")."""
    words = NAME_WORD_PATTERN.findall(element_id.lower())
    return words == NAME_WORD_PATTERN.findall(
        heading.lower()
    ) and not BOILERPLATE_WORDS.issuperset(words)


def _classify_element(tag: str, attributes: dict[str, str]) -> MarkupHint:
    role = attributes.get("role", "").lower()
    if tag in ("html", "body"):
        return MarkupHint.NONE
    if "main" in (tag, role) or attributes.get("itemprop") == "articleBody":
        return MarkupHint.MAIN
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        return MarkupHint.FURNITURE
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if (
        tag == "form"
        or hidden
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    ):
        return MarkupHint.SUSPECT
    name_hint = _classify_by_name(
        f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    if name_hint is not MarkupHint.NONE:
        return name_hint
    if tag == "header" or role == "banner":
        return MarkupHint.HEADER
    return MarkupHint.ARTICLE if "article" in (tag, role) else MarkupHint.NONE


class _LineParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = RAW_TEXT_TAGS

    def __init__(self) -> None:
        super().__init__()
        self.title = ""
        self.lines = []
        self.blocks = [Block("html", "", MarkupHint.NONE, None, 0)]
        self._block = self.blocks[0]
        self._open: list[tuple[str, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._silenced = self._tags = self._link_chars = 0
        self._in_link = False
        self._sections: dict[Block, dict[str, str]] = {}

    def read(self, html: str) -> Page:
        """Parse a page. The parser is never closed, so truncated trailing markup is dropped, as in a browser."""
        self.feed(
            OVERLONG_REFERENCE.sub(
                lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", html
            )
            + "\n"
        )
        while self._open:
            self._pop()
        self._end_line()
        self.blocks[0].end = len(self.lines)
        return Page(self.title, self.lines, self.blocks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("article", "main"):
            for control in filter(self._open_tags.get, FORM_CONTROL_TAGS):
                self._close(control)
        if tag in BLOCKS:
            for implied_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._block.tag == implied_tag and not self._silenced:
                    self._close(implied_tag)
        if (tag in BLOCKS or tag in ("br", "hr")) and not self._silenced:
            self._end_line()
        self._tags += not self._silenced
        if tag in VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        # Ignore ids on or inside a heading, since they are usually generated from its text.
        hint = _classify_element(
            tag,
            (
                attributes | {"id": ""}
                if tag in HEADINGS or self._block.tag in HEADINGS
                else attributes
            ),
        )
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        is_inline_boilerplate = (
            tag not in BLOCKS
            and hint in (MarkupHint.SUSPECT, MarkupHint.FURNITURE)
            and not in_code
        )
        suppressed = (
            bool(self._silenced) or tag in IGNORED_TAGS or is_inline_boilerplate
        )
        self._open.append((tag, suppressed))
        self._open_tags[tag] += 1
        self._silenced += suppressed
        if tag == "a":
            is_anchor = self._block.tag in HEADINGS and attributes.get(
                "href", ""
            ).startswith("#")
            self._in_link = "href" in attributes and not is_anchor
        elif tag in BLOCKS and not suppressed:
            self._block = Block(
                tag, attributes.get("class", ""), hint, self._block, len(self.lines)
            )
            self.blocks.append(self._block)
            if tag == "section" and "id" in attributes:
                self._sections[self._block] = attributes

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADINGS and self._block.tag in HEADINGS:
            tag = self._block.tag
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br") and not self._silenced:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._silenced:
            self._pieces.append(data)
            self._link_chars += len(" ".join(data.split())) if self._in_link else 0
        elif self._open[-1][0] == "title":
            self.title = self.title or " ".join(unescape(data).split())

    def parse_comment(self, start: int, report: bool = True) -> int:
        """Find the end of a comment per the HTML spec, which allows more terminators than the base class does."""
        return (
            match.end() if (match := COMMENT_PATTERN.match(self.rawdata, start)) else -1
        )

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Treat marked sections as comments per the HTML spec; the base class fails on unrecognised ones."""
        return self.parse_bogus_comment(start, report)

    def _close(self, tag: str) -> None:
        while self._pop(ended=tag) != tag:
            pass

    def _pop(self, ended: str | None = None) -> str:
        """Close the innermost element and return its tag.

        A boilerplate block whose tag is not ``ended`` was left unclosed and may contain the article, so it is
        downgraded to ``SUSPECT``.
        """
        tag, suppressed = self._open.pop()
        self._open_tags[tag] -= 1
        self._silenced -= suppressed
        if tag == "a":
            self._in_link = False
        elif tag in BLOCKS and not suppressed:
            self._end_line()
            if tag != ended and self._block.mark is MarkupHint.FURNITURE:
                self._block.mark = MarkupHint.SUSPECT
            self._block.end, self._block = len(self.lines), self._block.parent
        return tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            if self._block.tag in HEADINGS and (
                section_attrs := self._sections.pop(self._block.parent, None)
            ):
                if _is_heading_slug(section_attrs["id"], text):
                    self._block.parent.mark = _classify_element(
                        "section", section_attrs | {"id": ""}
                    )
            self.lines.append(
                Line(text, self._link_chars, max(self._tags, 1), self._block)
            )
            self._tags = 0
        self._pieces, self._link_chars = [], 0


def parse_page(html: str) -> Page:
    """Extract a page's visible text, decoding character references and collapsing whitespace."""
    return _LineParser().read(html)
