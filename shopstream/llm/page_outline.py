"""Filter and weight a page's elements based on its structure, before tag paths are scored.

Semantic markup is used when available: elements marked as menus, ads, forms or comments are removed, as scripts
are, and text outside a declared article is down-weighted. Otherwise, the title marks where the story begins.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

from shopstream.llm.page_blocks import HEADING_TAGS, Block, Element, Page

# Tags used for page layout.
REGION_TAGS = frozenset("body main article section div center td".split())
MAX_LINK_SHARE = 0.5

_LAYOUT_TAGS = REGION_TAGS | {"form"}
_WEIGHT_OUTSIDE_ARTICLE = 0.02
_WEIGHT_OUTSIDE_STORY = 0.1

# Site taglines and comment bylines are shorter than this; a story is longer.
_LINE_LENGTH = 100
_YEAR_OR_TIME_PATTERN = re.compile(r"\b(19|20)\d\d\b|\d:\d\d")


@dataclass(slots=True)
class ElementContent:
    """Statistics for an element's subtree, which spans blocks `first` to `last`. `prose` counts prose characters."""

    first: int
    last: int = 0
    length: int = 0
    link_length: int = 0
    prose: int = 0
    has_title: bool = False
    children: int = 0
    first_child: str = ""

    def is_of_links(self) -> bool:
        return self.link_length > MAX_LINK_SHARE * self.length


class Outline:
    """A page with marked boilerplate removed: the remaining `blocks`, the `elements` with text and their `contents`.

    `title` is the index of the headline block, if any. `story` is the innermost element that contains both the
    headline and some prose.
    """

    def __init__(self, page: Page):
        self.blocks = _remove_boilerplate_blocks(page)
        self.contents = _summarize_contents(page.elements, self.blocks)
        self.elements = [
            element for element in page.elements if element in self.contents
        ]
        self.title = _find_title_index(self.blocks, page.title)
        self._around_title = (
            [] if self.title is None else self.blocks[self.title].element.lineage()
        )
        self.story = next(
            (element for element in self._around_title if self.contents[element].prose),
            None,
        )
        self.threads = self._threads()

    def weights(self) -> dict[Element, float]:
        """Return a weight for each element's text based on its location in the page."""
        articles = self._declared_articles()
        outside_story = self._beside_story() | self.threads
        in_article = {None: not articles}
        weights = {None: 1.0}
        for element in self.elements:
            in_article[element] = in_article[element.parent] or element in articles
            weights[element] = (
                _WEIGHT_OUTSIDE_STORY
                if element in outside_story
                else weights[element.parent]
            )
        return {
            elem: weights[elem] * (1.0 if in_article[elem] else _WEIGHT_OUTSIDE_ARTICLE)
            for elem in self.elements
        }

    def _declared_articles(self) -> set[Element]:
        """Return the articles that have a title, falling back to the page's main element."""
        articles = (
            element
            for element in self.elements
            if element.in_article and not element.parent.in_article
        )
        title_ancestors = set(self._around_title)
        titled = {
            article
            for article in articles
            if self.contents[article].has_title or article in title_ancestors
        }
        return titled or {
            element for element in self.elements if element.step == "main"
        }

    def _beside_story(self) -> set[Element]:
        """Find the elements outside the story.

        These are the elements before the title and, after the story, everything from the first container that
        has its own heading onwards.
        """
        if self.story is None:
            return set()
        story = self.contents[self.story]
        title_ancestors = set(self._around_title)
        outside_story, story_ended = set(), False
        for element in self.elements:
            if element.parent in title_ancestors and element not in title_ancestors:
                content = self.contents[element]
                if (
                    content.first > story.last
                    and story.prose >= _LINE_LENGTH
                    and not element.in_article
                ):
                    story_ended |= (
                        content.prose > 0
                        and self.blocks[content.first].element.tag in HEADING_TAGS
                    )
                if story_ended or (
                    content.last < self.title and not element.parent.in_article
                ):
                    outside_story.add(element)
        return outside_story

    def _threads(self) -> set[Element]:
        """Find comment threads: the outermost elements whose prose is entirely in posts that start with a byline."""
        post_lengths = defaultdict(list)
        for element in filter(self._is_signed, self.elements):
            post_lengths[element.parent].append(self.contents[element].prose)
        threads = set()
        excluded = {
            None,
            self.elements[0] if self.elements else None,
            *self._around_title,
        }
        for container, lengths in post_lengths.items():
            if (
                container not in excluded
                and len(lengths) > 1
                and sum(lengths) == self.contents[container].prose
            ):
                while container.parent not in excluded and self.contents[
                    container.parent
                ].prose == sum(lengths):
                    container = container.parent
                threads.add(container)
        return threads

    def _is_signed(self, element: Element) -> bool:
        content = self.contents[element]
        if element.tag not in ("div", "li", "section") or content.first == content.last:
            return False
        container, line, link_length = self.blocks[content.first]
        is_label = (
            container.tag not in HEADING_TAGS
            and len(line) < _LINE_LENGTH
            and not line.endswith((".", "!", "?"))
        )
        return is_label and (
            link_length > 0 or _YEAR_OR_TIME_PATTERN.search(line) is not None
        )


def _find_title_index(blocks: list[Block], page_title: str) -> int | None:
    """Return the index of the candidate heading followed by the most prose before the next candidate, if any.

    Candidates are `h1` blocks and headings that are a prefix of the page title.
    """
    prose_lengths, candidate = Counter(), None
    for index, block in enumerate(blocks):
        if block.element.tag == "h1" or (
            block.element.tag in HEADING_TAGS and page_title.startswith(block.text)
        ):
            candidate = index
        elif candidate is not None:
            prose_lengths[candidate] += block.prose
    return max(+prose_lengths, key=prose_lengths.get, default=None)


def _remove_boilerplate_blocks(page: Page) -> list[Block]:
    """Return the blocks that are not inside an element marked as boilerplate."""
    contents = _summarize_contents(page.elements, page.blocks)

    def is_page_wrapper(element: Element) -> bool:
        """Detect page wrappers, since some sites wrap the whole page in a form or an element named like a sidebar."""
        content = contents[element]
        page_content = contents[page.elements[0]]
        return (
            element.tag in _LAYOUT_TAGS
            and content.has_title
            and 2 * content.length > page_content.length
        )

    boilerplate = set()
    for element in filter(contents.__contains__, page.elements):
        if element.parent in boilerplate or (
            element.marked_furniture and not is_page_wrapper(element)
        ):
            boilerplate.add(element)
    return [block for block in page.blocks if block.element not in boilerplate]


def _summarize_contents(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, ElementContent]:
    """Aggregate block statistics for each element that contains text."""
    contents = defaultdict(lambda: ElementContent(first=len(blocks)))
    for index, block in enumerate(blocks):
        content = contents[block.element]
        content.first, content.last = min(content.first, index), index
        content.length += len(block.text)
        content.link_length += block.link_length
        content.prose += block.prose
        content.has_title = block.element.tag == "h1"
    for element in filter(contents.__contains__, reversed(elements[1:])):
        child = contents[element]
        parent = contents[element.parent]
        parent.first, parent.last = min(parent.first, child.first), max(
            parent.last, child.last
        )
        parent.length += child.length
        parent.link_length += child.link_length
        parent.prose += child.prose
        parent.has_title |= child.has_title
        parent.children += 1
        parent.first_child = element.tag
    return dict(contents)
