"""Strip HTML markup, producing a sequence of text lines and blank lines.

Each text block becomes one line. Markup between two blocks becomes blank lines, whose count grows
with the distance between the blocks. Scripts, styles, comments and elements marked up as
boilerplate (menus, ads, forms and so on) are dropped. Malformed HTML is parsed on a best-effort
basis, in linear time.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Tag names grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer header main nav section table".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _CONTAINER_TAGS
    | frozenset(
        "address br caption dd details dialog dl dt fieldset figcaption figure form hr html li menu "
        "ol summary td th tr ul".split()
    )
)
_FORMATTING_TAGS = frozenset("b em font i small span strong u".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object select svg "
    "template video".split()
)

# Words in a class, id or role that indicate boilerplate, and words that only describe layout.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
_LAYOUT_WORDS = frozenset("category has no tag with without".split())
_CONTENT_ROLES = frozenset({"article", "articlebody", "main"})


class Line(NamedTuple):
    """A block's text, preceding blank line count, and whether it is in article or main content."""

    text: str
    blanks_before: int
    in_content: bool


@dataclass(slots=True, eq=False)
class _Element:
    """An open element and the state it inherits from its ancestors."""

    name: str = ""
    block: int = 0
    kin: tuple = ()
    hidden: bool = False
    in_link: bool = False
    in_content: bool = False
    in_article: bool = False


def strip_markup(html: str) -> list[Line]:
    """Return a page's text lines, falling back to articles inside boilerplate if there are none."""
    html = _OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff"))
    return _MarkupStripper(False).read(html) or _MarkupStripper(True).read(html)


@lru_cache(maxsize=4_096)
def _classify_by_names(names: str) -> str:
    """Classify an element by its class, id and role values."""
    for name in names.split():
        words = set(re.split(r"[^a-z]+", name))
        if words.isdisjoint(_LAYOUT_WORDS):
            if not words.isdisjoint(_BOILERPLATE_WORDS):
                return "furniture"
            if "header" in words:
                return "header"
    return ""


def _classify_element(tag: str, attribute_text: str) -> str:
    """Return ``furniture`` (boilerplate), ``header``, ``article``, ``main`` or ''."""
    if tag in _BOILERPLATE_TAGS:
        return "furniture"
    if attribute_text and tag not in ("html", "body"):
        pairs = _ATTRIBUTE.findall(attribute_text.lower())
        attrs = {key: value.strip("\"'") for key, value in pairs}
        if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        ):
            return "furniture"
        if tag == "main" or {attrs.get("role"), attrs.get("itemprop")} & _CONTENT_ROLES:
            return "article" if tag == "article" else "main"
        # Ignore the id of a heading or paragraph, since it is often generated from the text.
        keys = ("class", "role") if tag in _PROSE_TAGS else ("class", "role", "id")
        if category := _classify_by_names(" ".join(attrs.get(key, "") for key in keys)):
            return category
    return tag if tag in ("article", "header", "main") else ""


class _MarkupStripper:
    def __init__(self, articles_anywhere: bool):
        self._articles_anywhere = articles_anywhere
        self._open = [_Element()]
        self._depths = defaultdict(list)
        self._lines: list[Line] = []
        self._runs: list[str] = []
        self._blanks = self._link_length = 0
        self._previous_kin = None

    def read(self, html: str) -> list[Line]:
        parts = _MARKUP.split(html)
        self._text(parts[0])
        for slash, tag, attributes, text in zip(
            *(parts[group::5] for group in range(2, 6))
        ):
            if tag:
                tag = tag.lower()
                if tag in _BLOCK_TAGS:
                    self._end_line()
                if slash:
                    self._close(tag)
                elif tag not in _VOID_TAGS and not (
                    tag in _BOILERPLATE_TAGS and attributes.endswith("/")
                ):
                    self._start(tag, attributes)
            self._text(text)
        self._end_line()
        return self._lines

    def _text(self, text: str) -> None:
        if text and not self._open[-1].hidden:
            self._runs.append(text := unescape(text))
            if self._open[-1].in_link:
                self._link_length += len(text.strip())

    def _end_line(self) -> None:
        if not self._runs:
            return
        text = " ".join("".join(self._runs).split())
        block = self._open[self._open[-1].block]
        is_menu = 2 * self._link_length > len(text) and block.name not in _PROSE_TAGS
        if is_menu and not block.in_article:
            self._blanks += 1
        elif text:
            blanks = 0 if block.kin == self._previous_kin else self._blanks
            self._lines.append(Line(text, blanks, block.in_content))
            self._blanks, self._previous_kin = 0, block.kin
        self._runs, self._link_length = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            enclosing_tag = self._open[self._open[-1].block].name
            if enclosing_tag == "p" or (
                enclosing_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self._close(enclosing_tag)
        parent = self._open[-1]
        category = _classify_element(tag, attributes)
        # Treat the page-level header as boilerplate, and a nested article as a user comment.
        should_hide = (
            category == "furniture"
            or (category == "header" and not parent.in_content)
            or (category == "article" and parent.in_article)
        )
        should_unhide = tag == "main" or (
            category in ("article", "main") and self._articles_anywhere
        )
        element = _Element(
            tag,
            parent.block,
            parent.kin,
            should_hide or (parent.hidden and not should_unhide),
            parent.in_link or tag == "a",
            parent.in_content or category in ("article", "main"),
            parent.in_article or category == "article",
        )
        if tag in _BLOCK_TAGS:
            # Sibling blocks with identical start tags count as contiguous text. So do all blocks
            # in a main section, except for its articles.
            element.block = len(self._open)
            if element.in_article or not parent.in_content:
                element.kin = (parent, tag, attributes)
        self._count_blank(element, parent)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def _close(self, tag: str) -> None:
        """Close the innermost ``tag`` and its descendants; visible formatting closes no blocks."""
        depths = self._depths[tag]
        if not depths:
            return
        depth = depths[-1]
        if (
            tag in _FORMATTING_TAGS
            and depth < self._open[-1].block
            and not self._open[depth].hidden
        ):
            return
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.name].pop()
            self._count_blank(element, self._open[-1])

    def _count_blank(self, element: _Element, parent: _Element) -> None:
        if element.name in _CONTAINER_TAGS and not (
            element.hidden or parent.in_article
        ):
            self._blanks += 1
