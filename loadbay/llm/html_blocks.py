"""Fault-tolerant HTML parser that extracts visible text blocks with their structural metadata."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

PAGE, MAIN, ARTICLE = range(3)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|iframe|svg)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# HTML element categories: void (no content), inline (no new block), and implicitly closed by the next sibling.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr optgroup option q "
    "s samp select small span strike strong sub sup time tt u var wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags, roles and class name keywords that distinguish boilerplate from article content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select template".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies crumbs dialog foot footer gdpr login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies reply responses "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
WRAPPER_TAGS = frozenset({"form", "header"})
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
MODIFIER_KEYWORDS = frozenset("category has is no tag with without".split())


class Block(NamedTuple):
    """A block of whitespace-normalized text.

    ``slot`` hashes the ancestor tags and classes, so it identifies the same DOM path across pages sharing a template.
    ``zone`` indicates whether the ancestors include a ``MAIN`` or an ``ARTICLE``, and ``shared_depth`` is the number
    of ancestors shared with the previous block. ``furniture`` is true if the markup identifies it as boilerplate.
    """

    text: str
    slot: int
    zone: int
    shared_depth: int
    furniture: bool
    headline: bool


class _Element(NamedTuple):
    """An open element and the state inherited from its ancestors.

    Wrapper content is boilerplate unless it belongs to a nested article. ``muted`` marks inline boilerplate, whose
    text is dropped.
    """

    name: str = ""
    muted: bool = False
    slot: int = 0
    zone: int = PAGE
    furniture: bool = False
    in_wrapper: bool = False
    headline: bool = False


def html_blocks(html: str) -> list[Block]:
    """Extract visible text blocks in document order, decoding character references. ``<br>`` also ends a block."""
    parser = _BlockParser()
    parts = MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.text(parts[0])
    for closing_slash, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [_Element()]
        self._open = Counter()
        self._texts: list[str] = []
        self._owner = self._stack[0]
        self._shared_depth = 0
        self._in_link = self._has_plain_words = False

    def text(self, raw_text: str) -> None:
        element = self._stack[-1]
        if element.muted:
            return
        text = (
            unescape(
                OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", raw_text)
            )
            if "&" in raw_text
            else raw_text
        )
        self._texts.append(text)
        self._owner = element
        if not (self._in_link or self._has_plain_words):
            self._has_plain_words = any(map(str.isalnum, text))

    def open(self, name: str, attributes: str) -> None:
        is_inline = name in INLINE_TAGS
        if name == "a":
            self._in_link = "href" in attributes.lower()
        if not is_inline:
            self.end_block()
        if name in VOID_TAGS or is_inline and attributes.endswith("/"):
            return
        if not is_inline:
            self._end_implied(name)
        parent = self._stack[-1]
        path_segment, zone, is_boilerplate, is_wrapper = _classify_tag(name, attributes)
        if is_inline:
            element = _Element(name, parent.muted or is_boilerplate, *parent[2:])
        else:
            is_headline = parent.headline or name == "h1"
            exits_wrapper = zone > PAGE or is_headline and parent.zone > PAGE
            in_wrapper = (is_wrapper or parent.in_wrapper) and not exits_wrapper
            path_hash = xxh64_intdigest(path_segment, parent.slot)
            zone = max(zone, parent.zone)
            element = _Element(
                name,
                False,
                path_hash,
                zone,
                parent.furniture or is_boilerplate,
                in_wrapper,
                is_headline,
            )
        self._stack.append(element)
        self._open[name] += 1

    def close(self, name: str) -> None:
        if name == "a":
            self._in_link = False
        if name not in INLINE_TAGS:
            self.end_block()
        while self._open[name] and (
            name not in INLINE_TAGS or self._stack[-1].name in INLINE_TAGS
        ):
            if self._pop() == name:
                break

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            element = self._owner
            is_prose = (
                element.headline or element.zone == ARTICLE and not self._open["li"]
            )
            is_menu = not (self._has_plain_words or is_prose) and any(
                map(str.isalnum, text)
            )
            is_boilerplate = element.furniture or element.in_wrapper or is_menu
            self.blocks.append(
                Block(
                    text,
                    element.slot,
                    element.zone,
                    self._shared_depth,
                    is_boilerplate,
                    element.headline,
                )
            )
            self._shared_depth = len(self._stack)
        self._texts, self._has_plain_words = [], False

    def _end_implied(self, name: str) -> None:
        """Implicitly close open inline elements, paragraphs and any same-tag list or table item before a new block."""
        in_link = self._in_link
        while self._stack[-1].name in INLINE_TAGS or self._stack[-1].name == "p":
            self._pop()
        self._in_link = in_link
        if name in IMPLICITLY_CLOSED_TAGS and self._stack[-1].name == name:
            self._pop()

    def _pop(self) -> str:
        name = self._stack.pop().name
        self._open[name] -= 1
        self._in_link &= name in INLINE_TAGS
        self._shared_depth = min(self._shared_depth, len(self._stack))
        return name


@lru_cache(maxsize=4096)
def _classify_tag(name: str, attributes: str) -> tuple[bytes, int, bool, bool]:
    """Return a tag's DOM path segment, the zone it opens, and its boilerplate and wrapper flags."""
    attrs = {
        key.lower(): "".join(value)
        for key, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    if name in ("html", "body"):
        attrs = {}
    label_tokens = (
        NAME_TOKEN_PATTERN.findall(label)
        for key in ("class", "id", "role")
        for label in attrs.get(key, "").split()
    )
    keywords = {
        token.lower()
        for tokens in label_tokens
        if MODIFIER_KEYWORDS.isdisjoint(tokens)
        for token in tokens
    }
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    is_boilerplate = bool(
        name in BOILERPLATE_TAGS
        or is_hidden
        or name != "main"
        and keywords & BOILERPLATE_KEYWORDS
    )
    tag_and_role = (name, attrs.get("role"))
    zone = (
        ARTICLE
        if "article" in tag_and_role
        else MAIN if "main" in tag_and_role else PAGE
    )
    path_segment = ".".join(
        [name, *NAME_TOKEN_PATTERN.findall(attrs.get("class", ""))]
    ).encode()
    return (
        path_segment,
        zone,
        is_boilerplate,
        ARTICLE_KEYWORDS.isdisjoint(keywords)
        and not WRAPPER_TAGS.isdisjoint({name, *keywords}),
    )
