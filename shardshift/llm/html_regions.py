"""Assign each block of a page to a region, using only the markup and the document outline.

A block's *region* is ``furniture`` (boilerplate such as menus, adverts and comments), ``article``, ``content`` (a
weaker main-content signal), ``beside`` (outside the page's article or content), or empty if unknown. The *body* is
the part of the tree with the headline and the densest running text. Both are features for the classifier.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate

from shardshift.llm.html_blocks import HEADING_TAGS, Block, Element

# Headings that introduce a comment, teaser or advert section, in English, German, Spanish and French.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader |user )?comments?|replies|leave a (?:reply|comment)|kommentare?|comentarios?|commentaires?"
    r"|related (?:articles|posts|stories)|you (?:may|might) also like|share this"
    r"|advertisement|sponsored|anzeige|publicidad|publicité)(?: \(\d+\))?:?",
    re.IGNORECASE,
)
_NON_CONTENT_REGIONS = ("furniture", "beside")
# Content with no heading and at most this share of the running text, such as a "post-date", is not the main content.
_MIN_CONTENT_RATIO = 0.1


def assign_regions(
    elements: list[Element], blocks: list[Block]
) -> tuple[list[str], list[bool]]:
    """Return each block's region and whether the block is in the body."""
    region_by_element = _infer_markup_regions(elements, blocks)
    regions = [region_by_element[block.element] for block in blocks]
    if "article" in regions:
        regions = _demote_side_articles(elements, blocks, regions)
    regions = _restrict_to_main_region(blocks, regions)

    body, is_complete = _find_body(elements, blocks, regions)
    in_body = [block.element in body for block in blocks]
    if is_complete and "article" not in regions:
        by_outline = ("content" if inside else "beside" for inside in in_body)
        regions = [
            markup if markup in _NON_CONTENT_REGIONS else outline
            for markup, outline in zip(regions, by_outline)
        ]
    return regions, in_body


def get_container(block: Block) -> Element:
    """Return the container element that the block's running text counts towards."""
    element = block.element
    return (
        element
        if element.mark or element.tag in ("body", "div", "section", "td")
        else element.parent
    )


def _infer_markup_regions(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, str]:
    """Infer each element's region from its own markup and that of its ancestors.

    All descendants of boilerplate are boilerplate. So are those of a header, except an article or content headline.
    """
    overrides = dict.fromkeys(
        _find_page_wrappers(elements, blocks), ""
    ) | dict.fromkeys(_find_boilerplate_by_heading(blocks), "furniture")
    regions = {None: ""}
    in_header = set()
    last_headline = None
    for element in elements:
        parent_region = regions[element.parent]
        mark = overrides.get(element, element.mark)
        if parent_region == "furniture" or mark not in ("", "content", "header"):
            regions[element] = "furniture"
            continue
        if mark == "header" or element.parent in in_header:
            regions[element] = parent_region
            in_header.add(element)
        elif parent_region == "article" or element.tag == "article":
            regions[element] = "article"
        else:
            regions[element] = mark or parent_region
        if element.tag == "h1":
            last_headline = element
    for element in in_header:
        is_article_headline = element.tag == "h1" and regions[element] == "article"
        if not (
            is_article_headline
            or element is last_headline
            and regions[element] == "content"
        ):
            regions[element] = "furniture"
    return regions


def _find_page_wrappers(elements: list[Element], blocks: list[Block]) -> list[Element]:
    """Find apparent boilerplate that wraps the article and most of the text, e.g. a page-wide form or unclosed menu."""
    has_content = {
        element for element in elements if element.tag in ("h1", "article", "main")
    }
    has_content = has_content or {
        element for element in elements if element.mark == "content"
    }
    char_counts, candidates = Counter(), []
    for block in blocks:
        char_counts[block.element] += block.running_chars
    for element in reversed(elements):
        if element.mark not in ("", "content"):
            is_explicit_boilerplate = element.is_closed and element.tag in (
                "aside",
                "footer",
                "header",
                "nav",
            )
            if (
                is_explicit_boilerplate
                or element.mark in ("comments", "hidden")
                or element not in has_content
            ):
                continue
            candidates.append(element)
        char_counts[element.parent] += char_counts[element]
        if element in has_content:
            has_content.add(element.parent)
    return [
        element
        for element in candidates
        if 2 * char_counts[element] > char_counts[None]
    ]


def _find_boilerplate_by_heading(blocks: list[Block]) -> list[Element]:
    """Find elements that start with a boilerplate heading such as "3 comments", ignoring the page's first block."""
    containers = []
    for index, block in enumerate(blocks):
        element = block.element
        if (
            index
            and element.tag in HEADING_TAGS
            and element.tag != "h1"
            and _BOILERPLATE_HEADING.fullmatch(block.text)
        ):
            while element.stop - element.start == 1:
                element = element.parent
            if element.start == index and element.mark != "content":
                containers.append(element)
    return containers


def _demote_side_articles(
    elements: list[Element], blocks: list[Block], regions: list[str]
) -> list[str]:
    """Demote articles without a headline (comments, teasers) if the page has a headline with paragraphs elsewhere."""
    article_of = {None: None}
    for element in elements:
        article_of[element] = (
            element if element.tag == "article" else article_of[element.parent]
        )
    in_article = [
        block.element for block, region in zip(blocks, regions) if region == "article"
    ]
    with_h1, with_p = (
        {article_of[element] for element in in_article if element.tag == tag}
        for tag in ("h1", "p")
    )
    demoted = {article_of[element] for element in in_article} - with_h1
    if main_article := min(
        with_h1 & with_p,
        key=lambda article: (article.start, article.depth),
        default=None,
    ):
        demoted = {article for article in demoted if not article.holds(main_article)}
    elif with_h1 or not _has_longer_text_outside_articles(blocks, regions, demoted):
        return regions
    return [
        "furniture" if article_of[block.element] in demoted else region
        for block, region in zip(blocks, regions)
    ]


def _has_longer_text_outside_articles(
    blocks: list[Block], regions: list[str], articles: set[Element]
) -> bool:
    """Return whether a headline's container before or after all the articles has more text than any one of them."""
    text_mask = [region != "furniture" for region in regions]
    offsets = [
        0,
        *accumulate(
            block.running_chars * keep for block, keep in zip(blocks, text_mask)
        ),
    ]
    max_article_chars = max(
        offsets[article.stop] - offsets[article.start] for article in articles
    )
    start = min(article.start for article in articles)
    stop = max(article.stop for article in articles)
    containers = (
        block.element.parent
        for block, keep in zip(blocks, text_mask)
        if keep and block.element.tag == "h1"
    )
    outside = (
        container
        for container in containers
        if container.stop <= start or container.start >= stop
    )
    return any(
        offsets[container.stop] - offsets[container.start] > max_article_chars
        for container in outside
    )


def _restrict_to_main_region(blocks: list[Block], regions: list[str]) -> list[str]:
    """Label text outside the main region (article, else content) ``beside``. A headline just before it is included."""
    main = "article" if "article" in regions else "content"
    main_blocks = [block for block, region in zip(blocks, regions) if region == main]
    if main == "content" and not any(
        block.element.tag in HEADING_TAGS for block in main_blocks
    ):
        total_chars = sum(
            block.running_chars
            for block, region in zip(blocks, regions)
            if region != "furniture"
        )
        if (
            sum(block.running_chars for block in main_blocks)
            <= _MIN_CONTENT_RATIO * total_chars
        ):
            return regions
    restricted = [
        region if region in (main, "furniture") else "beside" for region in regions
    ]
    first = restricted.index(main)
    if (
        first
        and restricted[first - 1] == "beside"
        and main_blocks[0].element.tag not in HEADING_TAGS
    ):
        restricted[first - 1] = (
            main if blocks[first - 1].element.tag == "h1" else "beside"
        )
    return restricted


def _find_body(
    elements: list[Element], blocks: list[Block], regions: list[str]
) -> tuple[set[Element], bool]:
    """Return the elements of the body and whether the body is complete.

    The body is the container with the most running text, its headline's container, and the siblings that continue
    them. It is complete if the headline's container encloses that text and no headline is outside the body.
    Headlines are the highest-level headings outside the boilerplate.
    """
    content_blocks = [
        block
        for block, region in zip(blocks, regions)
        if region not in _NON_CONTENT_REGIONS
    ]
    if not content_blocks:
        return set(), False
    headline_tag = min(
        HEADING_TAGS.intersection(block.element.tag for block in content_blocks),
        default="h1",
    )
    headlines = {
        block.element for block in content_blocks if block.element.tag == headline_tag
    }
    headline_parents = {headline.parent for headline in headlines}
    chars, container_of = Counter(), {}
    for block in content_blocks:
        node = get_container(block)
        # Treat a single-block container as a paragraph if it is a sibling of a headline.
        container_of[block.element] = node = (
            node.parent
            if node.stop - node.start == 1 and node.parent in headline_parents
            else node
        )
        chars[node] += block.running_chars

    densest = max(chars, key=chars.get)
    headline_parent = _find_headline_container(blocks, headlines, container_of, densest)
    body = {densest, headline_parent} - {None}
    signatures = {(node.parent, node.tag, node.classes) for node in body}
    parents = {node.parent for node in body}
    for element in elements:
        is_descendant = element.parent in body and (
            element.parent.depth or element.tag != "div"
        )
        is_section = (
            element.tag == "section"
            or element in headline_parents
            and 2 * chars[element] > chars[densest]
        )
        is_similar = (element.parent, element.tag, element.classes) in signatures and (
            element.classes or is_section
        )
        if (
            is_descendant
            or is_similar
            or element.mark == "content"
            and element.parent in parents
        ):
            body.add(element)
    return body, bool(
        headline_parent
        and headline_parent.depth
        and headline_parent.holds(densest)
        and headlines <= body
    )


def _find_headline_container(
    blocks: list[Block],
    headlines: set[Element],
    container_of: dict[Element, Element],
    densest: Element,
) -> Element | None:
    """Return the parent of the last headline before the text of ``densest``, unless a menu separates the two."""
    container = None
    after_menu = False
    after_subheading = False
    for block in blocks:
        element = block.element
        if element in headlines:
            container = element.parent
            after_menu = False
            after_subheading = False
        elif element not in container_of or block.link_share > 0.5:
            after_menu = True
        elif element.tag in HEADING_TAGS:
            after_subheading = True
        elif container_of[element] is densest:
            break
    return (
        None
        if container is None
        or after_menu
        and (after_subheading or not container.holds(densest))
        else container
    )
