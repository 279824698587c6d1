"""Parse HTML into an element tree and classify each element's role from its markup.

The parser tolerates unclosed and unmatched tags, runs in linear time and does not use recursion.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tag names, grouped by parsing and rendering behaviour.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_PROSE_TAGS = _name_set(
    "blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre tbody tfoot thead tr ul"
)
_BLOCK_TAGS = _PROSE_TAGS | _name_set(
    "address article aside br center details dialog div fieldset figure footer form header hgroup"
    " hr legend main menu nav section summary table td th"
)
_BOILERPLATE_TAGS = _name_set(
    "aside audio button canvas dialog footer menu nav object select svg template video"
)
# Start tag -> (tags it implicitly closes, scope boundaries). An element stays open if a scope
# boundary was opened after it.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
_BOILERPLATE_KEYWORDS = _name_set(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs"
    " comment comments consent cookie cookies copyright disqus footer gdpr login masthead menu"
    " modal nav navbar navigation newsletter notice pager pagination popup promo recommended"
    " related replies reply share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar topbar widget"
)

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|hidden|style|itemprop", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class TagInfo(NamedTuple):
    """Classification of a start tag. ``label`` combines the tag name with its class and id tokens.

    ``role`` is ``furniture`` (always boilerplate), ``suspect`` (named like boilerplate),
    ``header``, ``article``, ``main`` or empty. A *section* is a structural block in the site's
    layout, as opposed to a block of prose.
    """

    tag: str
    label: str
    role: str
    is_block: bool
    is_section: bool


@dataclass(slots=True, eq=False)
class Element:
    kind: TagInfo
    parent: Element | None
    children: list[Element] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Page:
    """Elements (parents first) and text in document order. Block boundaries have no element."""

    elements: list[Element]
    texts: list[tuple[Element | None, str]]


@lru_cache(maxsize=4096)
def _classify_tag(tag: str, attribute_text: str) -> TagInfo:
    matches = _ATTRIBUTE.findall(attribute_text)
    attributes = {name.lower(): "".join(value) for name, *value in reversed(matches)}
    class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    tokens = {token.lower() for token in _NAME_WORD.findall(class_and_id)}
    # A heading's id is derived from its text, so it does not indicate a role.
    hints = (
        set() if re.fullmatch("h[1-6]", tag) and "class" not in attributes else tokens
    )
    aria_role = attributes.get("role", "").lower()
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    if is_hidden or tag in _BOILERPLATE_TAGS or aria_role in _BOILERPLATE_ROLES:
        role = "furniture"
    elif "main" in (tag, aria_role):
        role = "main"
    elif tag == "form" or hints & _BOILERPLATE_KEYWORDS:
        role = "suspect"
    elif "article" in (tag, aria_role):
        role = "article"
    else:
        role = "header" if tag == "header" or "header" in hints else ""
    is_section = tag in _BLOCK_TAGS and (tag not in _PROSE_TAGS or bool(hints or role))
    return TagInfo(
        tag, ".".join([tag, *sorted(hints)]), role, tag in _BLOCK_TAGS, is_section
    )


class _PageBuilder:
    """Build a ``Page`` incrementally, tracking the stack of open elements."""

    def __init__(self):
        self.open = [Element(_classify_tag("div", ""), None)]
        self.page = Page(list(self.open), [])
        self._depths: dict[str, list[int]] = {}

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
        self.open[-1].texts.append(text)
        self.page.texts.append((self.open[-1], text))

    def start(self, tag_info: TagInfo) -> None:
        if tag_info.is_block:
            self.end(("p",), ("table", "button"))
        if tag_info.tag in _IMPLIED_END_TAGS:
            self.end(*_IMPLIED_END_TAGS[tag_info.tag])
        element = Element(tag_info, self.open[-1])
        element.parent.children.append(element)
        self.page.elements.append(element)
        self._depths.setdefault(tag_info.tag, []).append(len(self.open))
        self.open.append(element)

    def end(self, tags: tuple[str, ...], scope_tags: tuple[str, ...] = ()) -> None:
        if (depth := self._innermost(tags)) and depth > self._innermost(scope_tags):
            while len(self.open) > depth:
                self._depths[self.open.pop().kind.tag].pop()

    def _innermost(self, tags: tuple[str, ...]) -> int:
        max_depth = 0
        for tag in tags:
            if depths := self._depths.get(tag):
                max_depth = max(max_depth, depths[-1])
        return max_depth


def parse(html: str) -> Page:
    """Parse HTML into a ``Page``, skipping comments, scripts, styles and the title."""
    builder, position = _PageBuilder(), 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups("")
        if (tag := tag.lower()) in _BLOCK_TAGS:
            builder.page.texts.append((None, " "))
        if not tag or tag in _VOID_TAGS or tag in ("html", "head", "body"):
            continue
        if is_end_tag:
            builder.end(
                (tag,),
                (
                    ()
                    if tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS
                    else ("article", "main")
                ),
            )
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            position = _RAW_TEXT_ENDS[tag].search(html, position).start()
        elif tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/"):
            builder.start(
                _classify_tag(
                    tag, attributes if _RELEVANT_ATTRIBUTE.search(attributes) else ""
                )
            )
    if position < len(html):
        builder.add_text(html[position:])
    return builder.page


def sibling_names(element: Element) -> list[str]:
    """Return each child's label, adding ``[position/count]`` to disambiguate repeated sections."""
    if len(element.children) < 2:
        return [child.kind.label for child in element.children]
    totals = Counter(child.kind for child in element.children)
    seen = Counter()
    names = []
    for child in element.children:
        if child.kind.is_section and totals[child.kind] > 1:
            seen[child.kind] += 1
            names.append(f"{child.kind.label}[{seen[child.kind]}/{totals[child.kind]}]")
        else:
            names.append(child.kind.label)
    return names
