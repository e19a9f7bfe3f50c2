"""Parse a web page into text blocks, each with its position in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Void elements have no content, skipped elements contain no prose, and inline elements do not end a block.
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_SKIPPED_TAGS = _names(
    "audio button canvas iframe noscript object script select style svg template textarea title video"
)
_INLINE_TAGS = _names(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var"
)
HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
# Open elements that each start tag implicitly closes, in addition to <p>.
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id and role keywords that commonly identify page sections.
_BOILERPLATE_TAGS = _names("aside dialog footer form menu nav")
_COMMENT_WORDS = _names(
    "comment commentlist comments discussion disqus replies reply respond responses"
)
_BOILERPLATE_WORDS = _names(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies copyright dialog foot footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related search share sharing side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget"
)
_CONTENT_WORDS = _names("article content entry main post story")
# Common prefixes and suffixes of those keywords, as in "pagefooter" and "adbox".
_AFFIXED_WORD = re.compile(
    r"(?:bottom|global|left|main|page|right|site|top)?(.+?)"
    r"(?:area|bar|block|box|bygoogle|container|links|list|menu|slot|unit|wrap|wrapper)?"
)
# Prefixes and suffixes of classes that describe the page or post rather than the element itself.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_STATE_SUFFIXES = ("-closed", "-disabled", "-enabled", "-open")
# Longer classes and ids are treated as generated data and ignored.
_MAX_NAME_LENGTH = 200

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WHITE_SPACE = re.compile(r"[\t\n\v\f\r][ \t\n\v\f\r]*| [ \t\n\v\f\r]+")
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{20})0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    """A block-level element spanning the page's blocks in the index range ``[start, stop)``.

    ``mark`` is the category inferred from markup: content, header, furniture (boilerplate), comments, hidden, or empty.
    """

    tag: str
    parent: Element | None = None
    mark: str = ""
    classes: str = ""
    depth: int = 0
    start: int = 0
    stop: int = 0
    is_closed: bool = False

    def holds(self, other: Element) -> bool:
        return self.start <= other.start and other.stop <= self.stop


@dataclass
class Block:
    """A span of text uninterrupted by block-level tags. ``link_share`` is the fraction of it inside links."""

    text: str
    element: Element
    link_share: float

    @property
    def running_chars(self) -> float:
        return len(self.text) * (1 - self.link_share)


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return the page's block-level elements, parents first, and its non-blank text blocks in document order.

    Character references are decoded and ASCII whitespace is collapsed. Missing and unmatched end tags are tolerated.
    """
    parser = _BlockParser()
    # HTMLParser raises on unknown marked sections and on numeric references with thousands of digits.
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html).replace("<![", "<! ["))
    parser.close()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements, self.blocks = [Element("body")], []
        self._current = self.elements[0]
        self._open = Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        self._unread_tag = ""
        self._open_in_unread = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unread_tag:
            self._open_in_unread[tag] += 1
        elif tag in _SKIPPED_TAGS:
            self._unread_tag, self._open_in_unread = tag, Counter([tag])
        elif tag in ("br", "hr"):
            self._parts.append(" ")
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            if tag == "a":
                self._in_link = any(name == "href" for name, _ in attrs)
            attributes = dict(attrs)
            # Skip classification inside <pre>, where syntax highlighting also uses classes such as "comment".
            category = "" if self._open["pre"] else _classify_element(tag, attributes)
            if tag not in _INLINE_TAGS:
                self._end_block()
                while self._current.tag == "p" or self._current.tag in _CLOSED_BY.get(
                    tag, ()
                ):
                    self._leave()
                self._enter(tag, category, attributes.get("class") or "")
            elif self._open[tag] or category not in ("", "content"):
                self._end_block()
                self._enter(tag, category)

    def handle_endtag(self, tag: str) -> None:
        if self._unread_tag and self._open_in_unread[tag]:
            self._open_in_unread[tag] -= 1
            if not self._open_in_unread[self._unread_tag]:
                self._unread_tag = ""
            return
        if tag == "a":
            self._in_link = False
        if self._open[tag]:
            # An unclosed skipped element, such as <button> or <svg>, ends with its enclosing element.
            self._unread_tag = ""
            self._end_block()
            while self._current.tag != tag:
                self._leave()
            self._current.is_closed = True
            self._leave()
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._unread_tag:
            self._parts.append(data)
            if self._in_link:
                self._link_chars += _count_non_whitespace(data)

    def close(self) -> None:
        # Discard a truncated tag or comment at the end of the page so it is not emitted as text.
        if re.match(r"<[!/?a-zA-Z]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()
        while self._current:
            self._leave()

    def _enter(self, tag: str, category: str, classes: str = "") -> None:
        self._current = Element(
            tag,
            self._current,
            category,
            classes,
            self._current.depth + 1,
            len(self.blocks),
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _leave(self) -> None:
        element, self._current = self._current, self._current.parent
        element.stop = len(self.blocks)
        self._open[element.tag] -= 1
        if element.mark or element.tag == "li":
            self._in_link = False

    def _end_block(self) -> None:
        if self._parts:
            raw = "".join(self._parts)
            if raw.strip():
                text = _WHITE_SPACE.sub(" ", raw).strip(" ")
                self.blocks.append(
                    Block(
                        text,
                        self._current,
                        self._link_chars
                        and self._link_chars / _count_non_whitespace(raw),
                    )
                )
            self._parts, self._link_chars = [], 0


def _count_non_whitespace(text: str) -> int:
    """Count non-whitespace characters, so that indentation does not dilute a menu's link density."""
    return sum(map(len, text.split()))


def _classify_element(tag: str, attributes: dict[str, str | None]) -> str:
    names = [tag] if "-" in tag else []
    if attributes:
        style = attributes.get("style") or ""
        if (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(style)
        ):
            return "hidden"
        # Ignore heading attributes, long ids and long labels, which usually just repeat a title.
        if tag not in HEADING_TAGS:
            names += " ".join(
                attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
            ).split()
            label_words = (attributes.get("aria-label") or "").split()
            names += (
                label_words if len(label_words) < 3 and tag not in _INLINE_TAGS else ()
            )
    words = {
        word
        for name in names
        if len(name) <= _MAX_NAME_LENGTH
        for word in _tokenize_name(name)
    }
    if words & _COMMENT_WORDS:
        return "comments"
    if tag == "main":
        return "content"
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return "furniture"
    if tag == "header" or "header" in words:
        return "furniture" if "site" in words else "header"
    return "content" if tag == "article" or words & _CONTENT_WORDS else ""


@lru_cache(maxsize=4096)
def _tokenize_name(name: str) -> tuple[str, ...]:
    """Split a class or id into lowercase words, returning each with and without common affixes."""
    if (
        name.startswith(_MODIFIER_PREFIXES)
        or name.endswith(_STATE_SUFFIXES)
        or name.count("-") >= 4
    ):
        return ()
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    return *words, *(_AFFIXED_WORD.fullmatch(word)[1] for word in words)
