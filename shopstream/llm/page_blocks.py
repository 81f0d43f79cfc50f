"""Parse a web page into text blocks and their containing elements. Malformed markup is tolerated."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Tag categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)

# Maps each tag with an optional end tag to the open tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody", "caption"},
    "tfoot": {"td", "th", "tr", "thead", "tbody", "caption"},
}

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe toolbar topbar".split()
)
_STATE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. `step` is its tag-path segment, built from its tag and classes."""

    tag: str
    step: str
    parent: "Element | None"
    in_article: bool = False
    marked_furniture: bool = False

    def lineage(self) -> list["Element"]:
        """Return this element and its ancestors, ending with the root."""
        ancestors = [self]
        while ancestors[-1].parent is not None:
            ancestors.append(ancestors[-1].parent)
        return ancestors


class Block(NamedTuple):
    """A run of text between block-level tags, of which `link_length` characters are inside links."""

    element: Element
    text: str
    link_length: int

    @property
    def prose(self) -> int:
        """The number of prose characters, excluding headings and link text."""
        return (
            0 if self.element.tag in HEADING_TAGS else len(self.text) - self.link_length
        )


class Page(NamedTuple):
    """A parsed page: its elements (root first) and visible blocks in document order, plus its `<title>` text."""

    elements: list[Element]
    blocks: list[Block]
    title: str


def parse_page(html: str) -> Page:
    """Parse a full HTML page, implicitly closing any unclosed tags."""
    parser = _PageParser()
    # Browsers treat `<![` as the start of a comment, but some versions of HTMLParser fail on it.
    parser.feed(html.replace("<![", "<!?["))
    parser.close()
    return Page(parser.elements, parser.blocks, parser.title)


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    hidden: bool
    linked: bool


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", "body", None)]
        self.blocks, self.title = [], ""
        self._stack = [_OpenElement("body", self.elements[0], False, False)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_length = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        elif tag in BLOCK_TAGS:
            self._end_implied(tag)
            if not self._stack[-1].hidden:
                self._end_block()
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        _, element, hidden, in_link = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        if tag in BLOCK_TAGS:
            element = _build_element(tag, attributes, element)
            self.elements.append(element)
        hidden = hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        self._stack.append(
            _OpenElement(
                tag, element, hidden, in_link or (tag == "a" and "href" in attributes)
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            current = self._stack[-1]
            if current.tag in BLOCK_TAGS and not current.hidden:
                if tag not in BLOCK_TAGS and tag != "a":
                    return
                self._end_block()
            self._open_tags[self._stack.pop().tag] -= 1
            if current.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._stack[-1].linked:
                self._link_length += len(data.strip())
        elif self._stack[-1].tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def close(self) -> None:
        super().close()
        self._end_block()

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self._end_block()
        self.handle_data(" ")
        self._after_break = True

    def _end_implied(self, tag: str) -> None:
        if self._stack[-1].hidden and any(
            self._open_tags[name] for name in _NON_TEXT_TAGS
        ):
            return
        while (
            current_tag := self._stack[-1].element.tag
        ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(current_tag)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(
                        self._stack[-1].element, text, min(self._link_length, len(text))
                    )
                )
            self._pieces, self._link_length = [], 0
        self._after_break = False


def _build_element(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    role = attributes.get("role", "")
    words = (
        _tokenize_names(f"{attributes.get('class', '')} {attributes.get('id', '')}")
        if attributes
        else ()
    )
    in_article = (
        parent.in_article
        or tag == "article"
        or attributes.get("itemprop") == "articleBody"
    )
    is_page_header = not in_article and (
        tag == "header" or words[:1] == ("header",) or words[:2] == ("site", "header")
    )
    # Per the HTML standard, a nested article is a comment on the enclosing article.
    is_comment = parent.in_article and tag == "article"
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
    step = (
        "main"
        if "main" in (tag, role)
        else ".".join([tag, *attributes.get("class", "").split()])
    )
    return Element(
        tag, step, parent, in_article, is_page_header or is_comment or is_boilerplate
    )


@lru_cache(maxsize=1 << 12)
def _tokenize_names(names: str) -> tuple[str, ...]:
    """Split class names and ids into lowercase words, skipping names like `has-*` that describe state, not purpose."""
    filtered_names = (
        name for name in names.split() if not name.startswith(_STATE_PREFIXES)
    )
    return tuple(
        word.lower()
        for name in filtered_names
        for word in _NAME_WORD_PATTERN.findall(name)
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes
        and _HIDDEN_STYLE_PATTERN.search(attributes["style"]) is not None
    )
