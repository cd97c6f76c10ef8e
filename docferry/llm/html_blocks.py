"""Parse possibly malformed HTML into an element tree and text blocks."""

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre li dt dd caption figcaption address summary".split()
)
_CONTAINER_TAGS = frozenset(
    """html body main article section div center blockquote figure details hgroup ul ol dl table
    thead tbody tfoot tr td th header footer nav aside form fieldset menu dialog""".split()
)
_BLOCK_LEVEL_TAGS = PARAGRAPH_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset("form input button".split())
_SKIPPED_TAGS = frozenset(
    """title script style noscript template svg canvas iframe object audio video select textarea
    button""".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# On these tags, the name "header" means a section or table header rather than the page header.
_CONTENT_HEADER_TAGS = HEADING_TAGS | {"thead", "tr", "th"}
_HEADER = re.compile("header", re.IGNORECASE)

_MIN_PROSE_CHARS = 80
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_UNFINISHED_MARKUP = re.compile(r"<[A-Za-z/!?]")
# Thousands of digits exceed Python's int conversion limit and are not a valid code point anyway.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """A block-level element. ``names`` holds its class, id and role.

    ``has_control`` is true if it directly contains a form, input or button.
    """

    number: int
    tag: str
    names: str
    parent: "Element | None"
    has_control: bool = False


@dataclass
class TextBlock:
    """The text between two block-level tags, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int

    @property
    def is_prose(self) -> bool:
        """Whether the text meets the minimum prose length or ends with sentence punctuation."""
        return len(self.text) >= _MIN_PROSE_CHARS or self.text[-1] in ".!?。"


def parse_blocks(
    html: str, is_noise: Callable[[str], bool]
) -> tuple[list[Element], list[TextBlock]]:
    """Return a page's elements, parents first, and its visible text blocks in document order.

    Inline elements whose names match the ``is_noise`` predicate are treated as hidden.
    """
    parser = _BlockParser(is_noise)
    # Browsers treat marked sections as comments; the stdlib parser fails on unknown ones.
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("&#xFFFD;", html).replace("<![", "<!-["))
    # If the page is truncated inside a tag or comment, there is no text left to flush.
    if not _UNFINISHED_MARKUP.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self, is_noise: Callable[[str], bool]):
        super().__init__()
        self.elements = [Element(0, "html", "", None)]
        self.blocks: list[TextBlock] = []
        self._is_noise = is_noise
        # Stack of open tags: (tag name, own or enclosing block-level element, hidden flag).
        self._open = [("", self.elements[0], False)]
        self._open_by_tag: dict[str, list[Element]] = defaultdict(list)
        self._holder = self.elements[0]
        self._texts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_block = tag in _BLOCK_LEVEL_TAGS
        if is_block:
            tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
            while (
                current_tag := self._open[-1][1].tag
            ) == "p" or current_tag in tags_to_close:
                if self._open[-1][2] and any(map(self._open_by_tag.get, _SKIPPED_TAGS)):
                    break
                self.handle_endtag(current_tag)
        _, element, hidden = self._open[-1]
        if not hidden and (is_block or tag in ("br", "hr")):
            self.end_block()
        if tag in _CONTROL_TAGS:
            element.has_control = True
        if tag in _VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        names = _get_element_names(tag, attributes) if attributes else ""
        hidden = (
            hidden
            or tag in _SKIPPED_TAGS
            or bool(attributes)
            and _is_hidden(tag, attributes)
        )
        if is_block:
            element = Element(len(self.elements), tag, names, element)
            self.elements.append(element)
        elif names and element.tag not in PARAGRAPH_TAGS:
            hidden = hidden or self._is_noise(names)
        if tag != "a" or "href" in attributes:
            self._open.append((tag, element, hidden))
            self._open_by_tag[tag].append(element)

    def handle_endtag(self, tag: str) -> None:
        open_elements = self._open_by_tag[tag]
        # Inline end tags never close a block, except for links and skipped tags.
        can_close_blocks = (
            tag in _BLOCK_LEVEL_TAGS or tag in _SKIPPED_TAGS or tag == "a"
        )
        still_open = open_elements and (
            can_close_blocks or open_elements[-1] is self._open[-1][1]
        )
        while still_open:
            closed_tag, _, hidden = self._open.pop()
            self._open_by_tag[closed_tag].pop()
            if closed_tag in _BLOCK_LEVEL_TAGS and not hidden:
                self.end_block()
            still_open = closed_tag != tag

    def handle_data(self, data: str) -> None:
        _, element, hidden = self._open[-1]
        if not hidden:
            self._holder = element
            self._texts.append(data)
            self._link_chars += len(data.strip()) if self._open_by_tag["a"] else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                TextBlock(self._holder, text, min(self._link_chars, len(text)))
            )
        self._texts, self._link_chars = [], 0


def _get_element_names(tag: str, attributes: dict[str, str]) -> str:
    # Ignore heading ids: they are slugs of the text, like "related-work", and do not imply a role.
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = " ".join(attributes[key] for key in keys if key in attributes)
    return _HEADER.sub("", names) if tag in _CONTENT_HEADER_TAGS else names


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    # Treat html and body as visible, since pages that hide them reveal them with JavaScript.
    return tag not in ("html", "body") and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
