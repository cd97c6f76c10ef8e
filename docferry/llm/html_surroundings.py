"""Detect boilerplate by its structure when no class or id identifies it.

A *post* starts or ends with a byline, a *teaser* starts with a linked heading, and a *prompt* is a
few lines next to a form or button. Enough of these can outscore a short article, so they are
removed before the element tree is scored.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator

from docferry.llm.html_blocks import HEADING_TAGS, TextBlock, Element

_BOX_TAGS = frozenset("div li article section blockquote".split())
# Headings that start an article section. Lower-level headings often contain a commenter's name.
_SECTION_HEADINGS = frozenset(["h1", "h2", "h3"])
_MAX_BYLINE_CHARS = 60
# A container with more blocks than this is treated as page layout or standalone content.
_PROMPT_BLOCKS, _TEASER_BLOCKS = 2, 4
# Matches comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments?|kommentare?|commentaires?|comentarios?)[\W\d]*"
    r"|\d+ (?:responses?|repl(?:y|ies)|thoughts?)(?: (?:to|on) [\"“].*)?",
    re.IGNORECASE,
)


def remove_boilerplate(
    elements: list[Element],
    blocks: list[TextBlock],
    is_article: Callable[[Element], bool],
) -> list[TextBlock]:
    """Drop teasers, prompts and reader comments, unless they are the only prose on the page."""
    if not any(element.tag in _BOX_TAGS for element in elements):
        return blocks
    detector = _BoilerplateDetector(elements, blocks, is_article)
    dropped = {*detector.teasers(), *detector.prompts()}
    prose_indices = (
        i for i, block in enumerate(blocks) if _is_body_text(block) and i not in dropped
    )
    if (first_prose_index := next(prose_indices, None)) is None:
        return blocks
    dropped.update(detector.comments(first_prose_index))
    return [block for i, block in enumerate(blocks) if i not in dropped]


class _BoilerplateDetector:
    """Finds the block indices for each type of boilerplate."""

    def __init__(
        self,
        elements: list[Element],
        blocks: list[TextBlock],
        is_article: Callable[[Element], bool],
    ):
        self._blocks = blocks
        self._is_article = is_article
        self._spans = _spans(elements, blocks)
        self._boxes = [
            (e, s) for e, s in zip(elements, self._spans) if s and e.tag in _BOX_TAGS
        ]
        self._headlines = [
            i for i, block in enumerate(blocks) if block.element.tag == "h1"
        ]
        self._in_text = _find_content_elements(elements, blocks)

    def comments(self, after_index: int) -> Iterator[int]:
        """Find posts after ``after_index`` that follow a comments heading or form a separate list."""

        def is_post(span: range) -> bool:
            first = self._blocks[span[0]]
            last = self._blocks[span[-1]]
            has_byline = _is_byline(first) or _is_byline(last)
            return (
                span.start > after_index
                and has_byline
                and first.element.tag not in _SECTION_HEADINGS
            )

        for (parent, tag), posts in self._runs(is_post).items():
            heading_index = posts[0].start - 1
            if _COMMENTS_HEADING.fullmatch(self._blocks[heading_index].text):
                yield from range(heading_index, posts[-1].stop)
            elif self._stand_apart(parent, tag, posts):
                yield from self._spans[parent.number]

    def teasers(self) -> Iterator[int]:
        """Find lists of related articles, each starting with a heading that is mostly link text."""

        def is_teaser(span: range) -> bool:
            title = self._blocks[span[0]]
            is_linked = title.link_chars > 0.8 * len(title.text)
            return (
                title.element.tag in HEADING_TAGS
                and is_linked
                and len(span) <= _TEASER_BLOCKS
            )

        for (parent, tag), teasers in self._runs(is_teaser).items():
            if self._stand_apart(parent, tag, teasers):
                yield from self._spans[parent.number]

    def prompts(self) -> Iterator[int]:
        """Find consent, subscription and login prompts."""
        for container, span in self._boxes:
            is_prompt = container.has_control and len(span) <= _PROMPT_BLOCKS
            if is_prompt and not (self._is_text(container) or self._has_headline(span)):
                yield from span

    def _runs(
        self, predicate: Callable[[range], bool]
    ) -> dict[tuple[Element, str], list[range]]:
        """Group the spans of multi-block containers that match ``predicate`` by parent and tag."""
        groups = defaultdict(list)
        for container, span in self._boxes:
            if len(span) > 1 and predicate(span):
                groups[container.parent, container.tag].append(span)
        return groups

    def _stand_apart(self, parent: Element, tag: str, group: list[range]) -> bool:
        """Return whether multiple spans, plus an optional heading, fill a non-content parent."""
        span = self._spans[parent.number]
        has_heading = (
            span[0] < group[0][0] and self._blocks[span[0]].element.tag in HEADING_TAGS
        )
        fills_parent = len(group) > 1 and sum(map(len, group)) + has_heading == len(
            span
        )
        is_content = tag != "article" and self._is_text(parent)
        return fills_parent and not is_content and not self._has_headline(span)

    def _has_headline(self, span: range) -> bool:
        return bisect_left(self._headlines, span.start) < bisect_left(
            self._headlines, span.stop
        )

    def _is_text(self, element: Element) -> bool:
        return element in self._in_text or self._is_article(element)


def _spans(elements: list[Element], blocks: list[TextBlock]) -> list[range]:
    """Return the range of block indices in each element's subtree."""
    starts = [len(blocks)] * len(elements)
    stops = [0] * len(elements)
    for i, block in enumerate(blocks):
        node = block.element.number
        starts[node], stops[node] = min(starts[node], i), i + 1
    for element in reversed(elements[1:]):
        node = element.number
        parent = element.parent.number
        starts[parent], stops[parent] = min(starts[parent], starts[node]), max(
            stops[parent], stops[node]
        )
    return list(map(range, starts, stops))


def _is_body_text(block: TextBlock) -> bool:
    return block.is_prose and block.element.tag not in HEADING_TAGS


def _is_byline(block: TextBlock) -> bool:
    return len(block.text) <= _MAX_BYLINE_CHARS and not block.is_prose


def _find_content_elements(
    elements: list[Element], blocks: list[TextBlock]
) -> set[Element]:
    """Return elements that are in an ``article`` subtree or share a parent with a prose paragraph."""
    in_article = set()
    for element in elements:
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
    prose_parents = {
        b.element.parent for b in blocks if b.element.tag == "p" and b.is_prose
    }
    return in_article | {
        element for element in elements if element.parent in prose_parents
    }
