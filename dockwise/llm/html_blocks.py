"""Extract text blocks from HTML in a single pass that tolerates malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# A block's region according to the markup: boilerplate (menus, adverts, etc.), outside the marked
# article, on a page with no marked article, or inside the article.
FURNITURE, BESIDE, UNMARKED, ARTICLE = REGIONS = (
    "furniture",
    "beside",
    "unmarked",
    "article",
)

# In order: elements that do not split a block, have no end tag, contain raw text, contain no
# prose, or are implicitly closed by another start tag of the same name.
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr
    picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = set("area base col embed hr input link meta param track".split())
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_OPTIONAL_END_TAGS = set("dd dt li option td th tr".split())

# Tags, roles and class or id keywords that identify boilerplate or article content.
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disqus footer form
    gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe
    toolbar""".split()
)
_ARTICLE_WORDS = set("article content entry main post story".split())

# Minimum fraction of the prose that marked blocks need to count as the article and not as teasers.
_ARTICLE_SHARE = 0.2

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,}+;?")


class Block(NamedTuple):
    """A span of text between block-level tags."""

    text: str
    words: int
    link_words: int
    is_heading: bool
    region: str


@dataclass
class _Furniture:
    """A candidate boilerplate element, with its enclosing candidate and content statistics."""

    outer: "_Furniture | None"
    words: int = 0
    holds_title: bool = False
    applies: bool = True


class _Element(NamedTuple):
    tag: str
    furniture: _Furniture | None = None
    claim: int = 0
    unseen: bool = False


def extract_text_blocks(page: str) -> list[Block]:
    """Return the visible blocks in order, with HTML entities decoded and whitespace collapsed."""
    extractor = _BlockExtractor()
    for text, is_end_tag, tag, attributes in _tokenize(page):
        if text:
            extractor.add(text)
        if tag == "a":
            extractor.in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            extractor.line_break()
        elif tag and tag not in _INLINE_TAGS:
            extractor.close(tag) if is_end_tag else extractor.open(tag, attributes)
    return extractor.blocks()


def _tokenize(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments, scripts, etc. get an empty tag name."""
    pos = 0
    while match := _MARKUP.search(page, pos):
        text, pos = page[pos : match.start()], match.end()
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if (
            tag in _RAW_TEXT_TAGS
            and not slash
            and (tag == "script" or not attributes.endswith("/"))
        ):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(page, pos).end()
        yield text, bool(slash), "" if tag in _RAW_TEXT_TAGS else tag, attributes
    yield page[pos:], False, "", ""


@lru_cache(maxsize=1024)
def _parse_element_hints(tag: str, attributes: str) -> tuple[set[str], bool]:
    """Return the keywords in an element's tag and attributes, and whether it is hidden."""
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    keywords = set(map(str.lower, _NAME_PART.findall(names)))
    if tag in ("html", "body", "main", "article"):
        # Classes on these tags describe the layout or topic, e.g. "has-sidebar" or "tag-social".
        keywords &= {"comment"} if tag == "article" else set()
    hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return keywords | {tag}, hidden and tag != "body"


class _BlockExtractor:
    """Parser state: the stack of open elements, the buffered text and the completed blocks."""

    def __init__(self):
        self.in_link = False
        self._stack = [_Element("")]
        self._open = Counter()
        self._parts = []
        self._linked = []
        self._after_break = False
        self._found: list[tuple[str, int, int, _Element]] = []
        self._furniture: list[_Furniture] = []

    def add(self, text: str) -> None:
        if self._stack[-1].unseen:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REF.sub("�", text))
        self._parts.append(text)
        self._after_break = self._after_break and text.isspace()
        if self.in_link:
            self._linked.append(text)

    def line_break(self) -> None:
        """Treat a single <br> as a space, and end the block on a second consecutive one."""
        self._end_block() if self._after_break else self.add(" ")
        self._after_break = True

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _HIDDEN_TAGS:
            if self._stack[-1].tag == "p":
                self.close("p")
            if self._stack[-1].tag == tag and tag in _OPTIONAL_END_TAGS:
                self.close(tag)
            self._end_block()
        if tag in _VOID_TAGS or attributes.endswith("/"):
            return
        _, boilerplate, article_level, parent_hidden = self._stack[-1]
        keywords, hidden = _parse_element_hints(tag, attributes)
        if not keywords.isdisjoint(_BOILERPLATE_WORDS) or (
            "header" in keywords and not article_level
        ):
            boilerplate = _Furniture(boilerplate)
            self._furniture.append(boilerplate)
        elif not keywords.isdisjoint(_ARTICLE_WORDS):
            article_level = 2 if tag == "article" else max(article_level, 1)
        if boilerplate and tag in ("h1", "main"):
            boilerplate.holds_title = True
        self._stack.append(
            _Element(
                tag,
                boilerplate,
                article_level,
                parent_hidden or hidden or tag in _HIDDEN_TAGS,
            )
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the element and its open descendants; an unmatched end tag only ends the block."""
        while self._open[tag]:
            self._end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                self.in_link = (
                    self.in_link and tag != "p" and tag not in _OPTIONAL_END_TAGS
                )
                return
        self._end_block()

    def _end_block(self) -> None:
        """Flush the buffered text, except in a hidden element like a mid-sentence icon or button."""
        if self._stack[-1].unseen:
            return
        if words := "".join(self._parts).split():
            link_words = min(len(" ".join(self._linked).split()), len(words))
            self._found.append(
                (" ".join(words), len(words), link_words, self._stack[-1])
            )
        self._parts, self._linked = [], []

    def blocks(self) -> list[Block]:
        while self._stack[-1].unseen:
            self._stack.pop()
        self._end_block()
        self._dismiss_wrappers()
        words_by_level = [0, 0, 0]
        for _, words, link_words, element in self._found:
            if not _is_boilerplate(element):
                words_by_level[element.claim] += words - link_words
        min_words = max(_ARTICLE_SHARE * sum(words_by_level), 1)
        min_level = next(
            (level for level in (2, 1) if sum(words_by_level[level:]) >= min_words), 0
        )
        return [
            Block(
                text,
                words,
                link_words,
                _is_heading(element),
                _classify_region(element, min_level),
            )
            for text, words, link_words, element in self._found
        ]

    def _dismiss_wrappers(self) -> None:
        """Clear the boilerplate flag on elements that wrap the whole page.

        A wrapper, such as a form or a "sidebar-layout", contains the title and most of the text.
        """
        for _, words, link_words, element in self._found:
            if element.furniture:
                element.furniture.words += words - link_words
        for inner in reversed(self._furniture):
            if inner.outer:
                inner.outer.words += inner.words
                inner.outer.holds_title |= inner.holds_title
        total_words = sum(words - link_words for _, words, link_words, _ in self._found)
        for candidate in self._furniture:
            wraps_page = candidate.holds_title and 2 * candidate.words > total_words
            candidate.applies = not wraps_page or bool(
                candidate.outer and candidate.outer.applies
            )


def _is_boilerplate(element: _Element) -> bool:
    return element.furniture is not None and element.furniture.applies


def _is_heading(element: _Element) -> bool:
    return element.tag in ("h1", "h2", "h3", "h4", "h5", "h6")


def _classify_region(element: _Element, min_article_level: int) -> str:
    if _is_boilerplate(element):
        return FURNITURE
    if not min_article_level:
        return UNMARKED
    return ARTICLE if element.claim >= min_article_level else BESIDE
