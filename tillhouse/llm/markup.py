"""Tokenize an HTML page into tags and text nodes, each labelled with its page zone."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Content zones: inside the article element, outside it, or on a page with no article markup.
# Boilerplate zones (menus, ads, comments, etc.): INSET inside the article, FURNITURE elsewhere.
ARTICLE = "article"
OUTSIDE = "outside"
UNMARKED = "unmarked"
INSET, FURNITURE = "inset", "furniture"
# Token names for text nodes.
WORDS, LINK_WORDS = "#words", "#link_words"


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_RENDERED_TAGS = _name_set(
    "script style title textarea noscript noembed noframes iframe"
)
_PARAGRAPH_TAGS = _name_set(
    "p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd table caption thead tbody tfoot tr td th"
    " figure figcaption hr"
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _name_set(
    "html head body main article section div center address details summary hgroup nav header"
    " footer aside form fieldset menu dialog"
)
_INLINE_TAGS = _name_set(
    "b i u s em strong span small mark code kbd abbr cite q sub sup time font br wbr img"
)
# Tags typically used for text formatting rather than page layout.
TEXT_TAGS = _PARAGRAPH_TAGS | _INLINE_TAGS

_BOILERPLATE_TAGS = _name_set(
    "nav header footer aside form menu dialog button select label svg canvas template object"
    " audio video"
)
_BOILERPLATE_ROLES = _name_set(
    "navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar"
)
_BOILERPLATE_KEYWORDS = _name_set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header"
    " masthead footer copyright sidebar aside widget related recommended trending share sharing"
    " social notice cookie cookies consent gdpr disclaimer popup modal banner newsletter subscribe"
    " signup login ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored"
    " promo comment comments reply replies discussion"
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?:main|article|post|entry|story)(?:[-_]?(?:body|content|text))?|content",
    re.IGNORECASE,
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not indicate the element's own role.
_MODIFIER_PREFIX_PATTERN = re.compile(
    r"(?:has|with|no|tag|category)[-_]", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate numeric character references to stay under Python's int conversion limit. Eight digits
# are already outside the Unicode range.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """A tag (such as ``p`` or ``/p``) or a text node, with its block index."""

    zone: str
    name: str
    size: int
    text: str
    block: int


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    is_furniture: bool = False
    # Article score based on markup: 0 = none, 1 = class or id match, 2 = main, 3 = article.
    claim: int = 0
    prose_words: int = 0
    has_headline: bool = False
    has_main: bool = False
    zone: str = UNMARKED


def page_tokens(html: str) -> list[Token]:
    """Tokenize a page, tolerating malformed HTML and skipping script, style and comment text."""
    parser = _PageParser()
    parser.feed(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", html) if "&#" in html else html)
    parser.close()
    _assign_zones(parser.elements)
    return [Token(element.zone, *rest) for element, *rest in parser.tokens]


class _PageParser(HTMLParser):
    """Collects tokens and their elements, closing elements as a browser would."""

    CDATA_CONTENT_ELEMENTS = tuple(_NON_RENDERED_TAGS)

    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element("", None)]
        self.tokens: list[tuple] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._block += 1
            self._close("p")
        if tag == "a" or (
            tag in ("li", "dt", "dd", "td", "th") and self._current.tag == tag
        ):
            self._close(tag)
        element = _Element(tag, self._current, *_classify_element(tag, dict(attrs)))
        element.has_headline, element.has_main = tag == "h1", tag == "main"
        self.elements.append(element)
        self.tokens.append((element, tag, 1, " " if tag == "br" else "", self._block))
        if tag not in _VOID_TAGS:
            self._current = element
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _VOID_TAGS:
            self.tokens.append((self._close(tag), f"/{tag}", 1, "", self._block))
            self._block += tag in _BLOCK_TAGS

    def handle_data(self, data: str) -> None:
        if self._current.tag not in _NON_RENDERED_TAGS:
            word_count = len(data.split())
            is_link = self._open["a"] > 0
            self._current.prose_words += 0 if is_link else word_count
            name = LINK_WORDS if is_link and not self._open["h1"] else WORDS
            self.tokens.append((self._current, name, word_count, data, self._block))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do; the base class may raise."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, dropping a truncated tag or comment so it is not emitted as text."""
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()

    def _close(self, tag: str) -> _Element:
        """Close the innermost open element with this tag, if any, and its descendants."""
        while self._open[tag]:
            element, self._current = self._current, self._current.parent
            self._open[element.tag] -= 1
            if element.tag == tag:
                return element
        return self._current


def _classify_element(tag: str, attributes: dict[str, str | None]) -> tuple[bool, int]:
    """Return ``(is_boilerplate, article_score)`` for an element."""
    is_boilerplate = tag in _BOILERPLATE_TAGS
    article_score = {"main": 2, "article": 3}.get(tag, 0)
    if not attributes or tag in ("html", "body", "main"):
        return is_boilerplate, article_score
    role = attributes.get("role")
    # Ignore heading ids, which are usually slugs of the heading text.
    element_id = "" if re.fullmatch(r"h\d", tag) else attributes.get("id")
    has_boilerplate_name, has_article_name = _classify_names(
        f"{attributes.get('class') or ''} {element_id or ''}"
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    if role == "main" or attributes.get("itemprop") == "articleBody":
        article_score = max(article_score, 2)
    return (
        is_boilerplate
        or is_hidden
        or has_boilerplate_name
        or role in _BOILERPLATE_ROLES,
        max(article_score, has_article_name and tag in ("div", "section", "td")),
    )


@lru_cache(maxsize=4096)
def _classify_names(names: str) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, is_article)`` based on an element's class names and id."""
    semantic_names = [
        name for name in names.split() if not _MODIFIER_PREFIX_PATTERN.match(name)
    ]
    parts = {
        part.lower()
        for name in semantic_names
        for part in _NAME_PART_PATTERN.findall(name)
    }
    return bool(parts & _BOILERPLATE_KEYWORDS), any(
        map(_ARTICLE_NAME_PATTERN.fullmatch, semantic_names)
    )


def _assign_zones(elements: list[_Element]) -> None:
    """Set each element's zone in place. Parents must precede their children in ``elements``."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.prose_words += element.prose_words
        element.parent.has_headline |= element.has_headline
        element.parent.has_main |= element.has_main
    content_words = root.prose_words
    for element in descendants:
        # A form or a "sidebar-layout" around the headline and most of the text is just a wrapper.
        is_wrapper = element.has_headline and element.prose_words > max(
            root.prose_words / 2, 40
        )
        if element.parent.zone == FURNITURE:
            element.zone = FURNITURE
        elif element.is_furniture and not (element.has_main or is_wrapper):
            element.zone = FURNITURE
            content_words -= element.prose_words
    candidates = [
        element
        for element in descendants
        if element.claim
        and element.zone != FURNITURE
        and (element.has_headline or 5 * element.prose_words >= content_words)
    ]
    if not candidates:
        return
    best = max((element.claim, element.has_headline) for element in candidates)
    articles = {
        element
        for element in candidates
        if (element.claim, element.has_headline) == best
    }
    root.zone = OUTSIDE
    for element in descendants:
        is_in_article = element in articles or element.parent.zone in (ARTICLE, INSET)
        if element.zone == FURNITURE and not _is_in_headline(element):
            element.zone = INSET if is_in_article else FURNITURE
        else:
            element.zone = ARTICLE if is_in_article else OUTSIDE


def _is_in_headline(element: _Element) -> bool:
    """Return whether the element is part of the headline in an article's header.

    The rest of the header is treated as boilerplate.
    """
    parent = element.parent
    is_headline = (
        element.tag == "h1" and parent.tag == "header" and parent.parent.zone == ARTICLE
    )
    return not element.is_furniture and (is_headline or parent.zone == ARTICLE)
