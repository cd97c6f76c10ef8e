"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors
with decreasing weight. An element's score is discounted by its link density and boosted if it is
marked as an article or contains the headline. The highest-scoring container is selected, along with
any siblings that appear to continue its content.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from docferry.llm.html_blocks import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    TextBlock,
    Element,
    parse_blocks,
)
from docferry.llm.html_surroundings import remove_boilerplate
from docferry.llm.words import text_udf

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_NOISE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_NOISE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disqus footer gdpr header masthead menu menubar modal nav navbar navigation
    newsletter notice outbrain pager pagination popup promo recommended related replies reply
    respond share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar topbar
    trending widget""".split()
)
# Tags and keywords that indicate the article itself.
_ARTICLE_TAGS = frozenset(["article", "main"])
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# Tags that structure text within an article but never contain a whole article.
_TEXT_STRUCTURE_TAGS = PARAGRAPH_TAGS | set(
    "ul ol dl blockquote figure hgroup thead tbody tfoot tr".split()
)
# Tags exempt from the link density filter.
_LINK_TOLERANT_TAGS = PARAGRAPH_TAGS | {"td", "tr"}

# Modifier names like "has-sidebar" or "tag-social" do not describe the element's own role.
_QUALIFIER = re.compile(r"(?<!\S)(?:has|with|without|no|is|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Fraction of a paragraph's score propagated to its parent, grandparent and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 10
# Typical score of one full prose paragraph.
_PARAGRAPH_SCORE = 5
_SIBLING_SCORE_RATIO = 0.2
_SHORT_TEXT_CHARS = 25


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article from each page's full ``html``, without a shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, hidden elements and
    reader comments are removed. Character references are decoded, whitespace within a block is
    collapsed to a single space, and blocks are joined with newlines in document order.

    Markup may be malformed, truncated or nested to any depth. A null or empty page, or one without
    an article, produces an empty string. Score ties go to the first container. Duplicate rows and
    other columns pass through, and an existing ``text`` column is replaced. Empty input produces
    empty output.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html) for html in htmls.to_pylist()], pa.string()
        )

    return pages.withColumn("text", text_udf(extract_batch, "string")("html"))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single page."""
    elements, blocks = parse_blocks(html, _has_noise_keyword)
    blocks = remove_boilerplate(
        elements, _remove_noise(elements, blocks), _is_marked_as_article
    )
    if not blocks:
        return ""
    chars = _subtree_totals(
        elements, [(block.element, len(block.text)) for block in blocks]
    )
    link_chars = _subtree_totals(
        elements, [(block.element, block.link_chars) for block in blocks]
    )
    link_density = [linked / max(total, 1) for linked, total in zip(link_chars, chars)]
    direct_scores, total_scores = _score_containers(elements, blocks, chars)
    h1_counts = _subtree_totals(
        elements, [(b.element, 1) for b in blocks if b.element.tag == "h1"]
    )

    def score_element(element: Element) -> float:
        score = total_scores[element.number] + _ARTICLE_BONUS * _is_marked_as_article(
            element
        )
        has_h1_and_prose = (
            h1_counts[element.number]
            and direct_scores[element.number] > _PARAGRAPH_SCORE
        )
        return (
            score * (1 - link_density[element.number]) * (2 if has_h1_and_prose else 1)
        )

    best = max(
        (e for e in elements if total_scores[e.number]), key=score_element, default=None
    )
    best = _find_enclosing_article(best) or best or elements[0]
    selected = _expand_to_siblings(best, elements, blocks, direct_scores, chars)
    for element in elements:
        is_link_list = (
            link_density[element.number] > 0.5
            and element.tag not in _LINK_TOLERANT_TAGS
        )
        if is_link_list and element is not best:
            selected.discard(element)
        elif element.parent in selected:
            selected.add(element)
    return "\n".join(block.text for block in blocks if block.element in selected)


def _score_containers(
    elements: list[Element], blocks: list[TextBlock], chars: list[int]
) -> tuple[list[float], list[float]]:
    """Return each container's direct paragraph score and its total including propagated scores."""
    direct_scores = [0.0] * len(elements)
    total_scores = [0.0] * len(elements)
    for block in blocks:
        score = 1 + sum(map(block.text.count, ",，、")) + min(len(block.text) / 100, 3)
        non_link_ratio = (len(block.text) - block.link_chars) / max(
            len(block.text), _SHORT_TEXT_CHARS
        )
        direct_scores[block.element.number] += score * non_link_ratio
    for element in reversed(elements):
        if element.tag in _TEXT_STRUCTURE_TAGS:
            direct_scores[element.parent.number] += direct_scores[element.number]
            continue
        ancestor = element
        for weight in _ANCESTOR_WEIGHTS:
            if ancestor:
                total_scores[ancestor.number] += weight * direct_scores[element.number]
                ancestor = ancestor.parent
    # A wrapper whose text all comes from one child inherits that child's direct score.
    for element in reversed(elements[1:]):
        if chars[element.parent.number] == chars[element.number]:
            direct_scores[element.parent.number] = direct_scores[element.number]
    return direct_scores, total_scores


def _expand_to_siblings(
    best: Element,
    elements: list[Element],
    blocks: list[TextBlock],
    direct_scores: list[float],
    chars: list[int],
) -> set[Element]:
    """Return the best container, its title, and any siblings that belong to the same article."""
    if best.tag in _ARTICLE_TAGS:
        return {best}
    while best.parent and chars[best.parent.number] == chars[best.number]:
        best = best.parent
    headings = [
        (b.element, len(b.text)) for b in blocks if b.element.tag in HEADING_TAGS
    ]
    heading_chars = _subtree_totals(elements, headings)
    prose_elements = {block.element for block in blocks if block.is_prose}

    def is_same_article(sibling: Element) -> bool:
        if heading_chars[sibling.number] == chars[sibling.number]:
            return sibling.number < best.number
        if sibling.tag in PARAGRAPH_TAGS:
            return sibling in prose_elements
        has_same_markup = (
            sibling.names == best.names != "" or sibling.tag == best.tag == "section"
        )
        min_score = max(
            _PARAGRAPH_SCORE, _SIBLING_SCORE_RATIO * direct_scores[best.number]
        )
        return has_same_markup or direct_scores[sibling.number] >= min_score

    siblings = [e for e in elements if e.parent is best.parent and chars[e.number]]
    selected = [
        sibling for sibling in siblings if sibling is best or is_same_article(sibling)
    ]
    intervening = (
        e for e in siblings if selected[0].number < e.number < selected[-1].number
    )
    return {
        *selected,
        *(element for element in intervening if element.tag in _TEXT_STRUCTURE_TAGS),
    }


def _remove_noise(elements: list[Element], blocks: list[TextBlock]) -> list[TextBlock]:
    """Drop blocks in elements marked as noise, except for the article's title and wrappers."""
    wrappers = _find_page_wrappers(elements, blocks)
    prose_parents = {
        b.element.parent for b in blocks if b.element.tag == "p" and b.is_prose
    }
    noise, in_header, in_article = set(), set(), set()
    for element in elements:
        if element.tag in _ARTICLE_TAGS or element.parent in in_article:
            in_article.add(element)
        is_content = (
            element in in_article
            or element.parent in prose_parents
            and element.parent.tag == "div"
        )
        if element.parent in noise:
            noise.add(element)
        elif element.tag == "header" and is_content or element.parent in in_header:
            in_header.add(element)
        elif element not in wrappers and _is_marked_as_noise(element):
            noise.add(element)
    noise.update(element for element in in_header if element.tag not in HEADING_TAGS)
    return [block for block in blocks if block.element not in noise]


def _find_page_wrappers(
    elements: list[Element], blocks: list[TextBlock]
) -> set[Element]:
    """Return the elements that wrap the article, even if their names mark them as noise.

    The article is located by ``h1`` or ``main`` elements, falling back to the ``article`` element
    if there is exactly one.
    """
    chars = _subtree_totals(
        elements, [(block.element, len(block.text)) for block in blocks]
    )
    primary_landmarks = [
        element for element in elements if element.tag in ("h1", "main")
    ]
    articles = [element for element in elements if element.tag == "article"]
    landmarks = primary_landmarks or (articles if len(articles) == 1 else [])
    landmark_counts = _subtree_totals(elements, [(element, 1) for element in landmarks])

    def is_wrapper(element: Element) -> bool:
        if not landmark_counts[element.number] or element.tag in ("header", "nav"):
            return False
        has_most_text = chars[element.number] > chars[0] / 2
        is_article = _is_marked_as_article(element)
        if primary_landmarks:
            return has_most_text or is_article
        return has_most_text and (is_article or element.tag == "form")

    return {
        element
        for element in elements
        if element.tag in ("html", "body") or is_wrapper(element)
    }


def _find_enclosing_article(element: Element | None) -> Element | None:
    while element and element.tag != "article":
        element = element.parent
    return element


def _subtree_totals(
    elements: list[Element], counts: list[tuple[Element, int]]
) -> list[int]:
    """Sum ``counts`` over each element's subtree, including the element itself."""
    totals = [0] * len(elements)
    for element, count in counts:
        totals[element.number] += count
    for element in reversed(elements[1:]):
        totals[element.parent.number] += totals[element.number]
    return totals


def _tokenize_names(names: str) -> set[str]:
    return {
        word.lower() for word in names and _NAME_WORD.findall(_QUALIFIER.sub("", names))
    }


def _is_marked_as_article(element: Element) -> bool:
    return element.tag in _ARTICLE_TAGS or bool(
        _tokenize_names(element.names) & _ARTICLE_WORDS
    )


def _is_marked_as_noise(element: Element) -> bool:
    return element.tag in _NOISE_TAGS or _has_noise_keyword(element.names)


def _has_noise_keyword(names: str) -> bool:
    return bool(_tokenize_names(names) & _NOISE_WORDS)
