"""Extract the main text of web pages using tag-path ratios (based on Wu et al. 2013).

Article paragraphs share a tag path from the root, and that path has a high ratio of text and punctuation per
container element. Menus have little of either, and comments spread theirs over many containers. Both ratios are
smoothed over related paths, so that headings, lists and quotations benefit from neighbouring paragraphs. They are
then combined into one score per path, and paths near the page's highest score are classified as content.

Scores are weighted by the page outline: paths before the title or after the story are down-weighted.
"""

from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from shopstream.llm.page_blocks import HEADING_TAGS, Block, Element, parse_page
from shopstream.llm.page_outline import (
    MAX_LINK_SHARE,
    REGION_TAGS,
    ElementContent,
    Outline,
)
from shopstream.llm.tasks import as_text, with_computed_columns
from shopstream.llm.words import to_unicode_strings

# Sentence and clause punctuation in Latin, Chinese, Arabic and Indic scripts.
_PUNCTUATION = ".,;:!?。，、；：！？،؟।"

# Decay factors for propagating a region's ratios to its parent and to its children.
_OUTWARDS, _INWARDS = 0.2, 0.85

_PUNCTUATION_WEIGHT = 0.25


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Extract the article from the `html` column into `text`, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank
    line. A path is content if its score is at least `threshold` times the page's highest, so tied paths are all
    kept. Null, empty and boilerplate-only pages yield an empty string. All rows, including duplicates, and all
    other columns are preserved, and an empty input stays empty. Each page is parsed in full, so time and memory
    grow with its length. No shuffle is required.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        return [
            [
                extract_article(html, threshold)
                for html in to_unicode_strings(html_batch)
            ]
        ]

    return with_computed_columns(
        pages, extract_batch, pa.schema({"text": pa.string()}), as_text("html")
    )


def extract_article(html: str, threshold: float = 0.5) -> str:
    """Extract the article text from a single HTML page."""
    outline = Outline(parse_page(html))
    blocks = outline.blocks
    if not blocks:
        return ""
    sections = _find_sections(outline)
    paths = _build_tag_paths(outline, sections)
    containers = _map_containers(outline, sections)
    for block in blocks:
        paths[block.element].add(block, containers[block.element.parent])
    _smooth_path_ratios(list(dict.fromkeys(paths.values())))

    scores = [paths[block.element].value() for block in blocks]
    min_score = threshold * max(scores)
    keep_mask = [score > 0 and score >= min_score for score in scores]
    for index in _find_lead_blocks(outline, keep_mask):
        element = blocks[index].element
        keep_mask[index] |= (
            scores[index] > 0
            and element.tag not in REGION_TAGS
            and paths[element].region.inherits
        )
    # A heading is often in its own region, so keep it if the text that follows it is kept.
    for index in range(len(blocks) - 1):
        if (
            blocks[index].element.tag in HEADING_TAGS
            and blocks[index + 1].element.tag not in HEADING_TAGS
        ):
            keep_mask[index] |= keep_mask[index + 1]
    return "\n\n".join(
        block.text for block, keep in zip(blocks, keep_mask, strict=True) if keep
    )


def _find_lead_blocks(outline: Outline, keep_mask: list[bool]) -> range:
    """Return the block indices from the title up to the last content block, which cover any lead paragraph.

    The range is empty unless the content is inside or adjacent to the story.
    """
    kept_indices = [index for index, keep in enumerate(keep_mask) if keep]
    if outline.story is None or outline.story.parent is None or not kept_indices:
        return range(0)
    story = outline.contents[outline.story]
    is_adjacent = (
        outline.story.parent.parent is not None and story.last + 1 in kept_indices
    )
    return (
        range(outline.title, kept_indices[-1])
        if kept_indices[-1] <= story.last or is_adjacent
        else range(0)
    )


@dataclass(slots=True, eq=False)
class _Region:
    """A group of related tag paths, with their summed text-length and punctuation ratios."""

    outer: "_Region | None"
    inherits: bool = True
    length: float = 0.0
    punctuation: float = 0.0

    def take(self, other: "_Region", decay: float) -> None:
        self.length = max(self.length, decay * other.length)
        self.punctuation = max(self.punctuation, decay * other.punctuation)


@dataclass(slots=True, eq=False)
class _PathStats:
    """Aggregate statistics for all blocks that share a tag path. `length` excludes link text."""

    region: _Region
    weight: float
    is_prose: bool
    length: int = 0
    link_length: int = 0
    punctuation: int = 0
    holders: set[Element | None] = field(default_factory=set)

    def add(self, block: Block, container: Element | None) -> None:
        self.length += len(block.text) - block.link_length
        self.link_length += block.link_length
        self.punctuation += sum(map(block.text.count, _PUNCTUATION))
        self.holders.add(container)

    def is_menu(self) -> bool:
        return not self.is_prose and self.link_length > MAX_LINK_SHARE * (
            self.length + self.link_length
        )

    def value(self) -> float:
        """Score the path using the weighted geometric mean of the smoothed ratios."""
        if self.is_menu():
            return 0.0
        length = self.region.length
        punctuation = 1 + self.region.punctuation
        return (
            self.weight
            * length ** (1 - _PUNCTUATION_WEIGHT)
            * punctuation**_PUNCTUATION_WEIGHT
        )


def _build_tag_paths(
    outline: Outline, sections: set[Element]
) -> dict[Element, _PathStats]:
    """Map each element that contains text to its tag path.

    A layout tag starts a new region, and any other tag belongs to its parent's region. Inside an article, only
    insets start a new region.
    """
    root, *descendants = outline.elements
    weights = outline.weights()
    insets = _find_insets(outline)
    paths = {root: _PathStats(_Region(None), weights[root], False)}
    paths_by_key = {}
    for element in descendants:
        parent = paths[element.parent]
        is_inset = element in insets
        signature = (
            ()
            if element in sections
            else _element_signature(element, outline.contents[element])
        )
        key = parent, element.step, weights[element], is_inset, signature
        if key not in paths_by_key:
            is_region = is_inset or (
                element.tag in REGION_TAGS and not element.parent.in_article
            )
            region = (
                _Region(parent.region, parent.region.inherits and not is_inset)
                if is_region
                else parent.region
            )
            is_prose = element.in_article and (
                element.tag == "p" or element.tag in HEADING_TAGS
            )
            paths_by_key[key] = _PathStats(region, weights[element], is_prose)
        paths[element] = paths_by_key[key]
    return paths


def _find_insets(outline: Outline) -> set[Element]:
    """Find elements that inherit no ratios: comment threads, link boxes, and isolated lines with a link (e.g. ads)."""
    sibling_counts = Counter(
        (element.parent, element.step) for element in outline.elements
    )
    page_content = outline.contents[outline.elements[0]]

    def is_inset(element: Element) -> bool:
        content = outline.contents[element]
        if (
            element.tag not in ("div", "section")
            or content.has_title
            or 4 * content.prose > page_content.prose
        ):
            return False
        is_isolated_line = (
            content.first == content.last
            and sibling_counts[element.parent, element.step] == 1
        )
        return content.is_of_links() or (
            is_isolated_line and content.link_length > 0 and not content.children
        )

    return outline.threads | set(filter(is_inset, outline.elements))


def _find_sections(outline: Outline) -> set[Element]:
    """Find the story's sections: the layout elements enclosing its first paragraph, and their matching siblings."""
    if outline.story is None:
        return set()
    first_paragraph = next(
        block for block in outline.blocks[outline.title :] if block.prose
    )
    ancestors = set(first_paragraph.element.lineage()) - set(outline.story.lineage())
    section_keys = {
        (element.parent, element.step)
        for element in ancestors
        if element.tag in REGION_TAGS
    }
    candidates = (
        element
        for element in outline.elements
        if (element.parent, element.step) in section_keys
    )
    return {
        element for element in candidates if not outline.contents[element].is_of_links()
    } - outline.threads


def _map_containers(
    outline: Outline, sections: set[Element]
) -> dict[Element | None, Element | None]:
    """Map each element to the container its blocks are counted under. Story sections share a single container."""
    containers = {None: None}
    for element in outline.elements:
        containers[element] = (
            containers[element.parent] if element in sections else element
        )
    return containers


def _element_signature(element: Element, content: ElementContent) -> tuple:
    """Return a key that separates link lists from text lists, and regions with missing or identical classes."""
    is_link_list = content.children > 0 and content.is_of_links()
    if element.tag in ("div", "td") and (
        element.step == element.tag or content.children > 1
    ):
        return is_link_list, content.first_child, content.children > 1
    return (is_link_list,)


def _smooth_path_ratios(paths: list[_PathStats]) -> None:
    """Sum the path ratios per region, then propagate them with decay to parent and child regions."""
    for path in paths:
        if path.holders and not path.is_menu():
            path.region.length += path.length / len(path.holders)
            path.region.punctuation += path.punctuation / len(path.holders)
    _, *inner_regions = dict.fromkeys(path.region for path in paths)
    for region in reversed(inner_regions):
        region.outer.take(region, _OUTWARDS)
    for region in inner_regions:
        region.take(region.outer, _INWARDS * region.inherits)
