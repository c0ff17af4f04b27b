"""A lenient, single-pass, non-recursive HTML parser that extracts block elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import xxhash

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# The role of the root element, which represents the whole page.
PAGE_ROLE = 0
# Elements that group other blocks.
CONTAINERS = frozenset("article center div main section td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level and inline elements that never contain article text.
_BOILERPLATE_BLOCKS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCKS | frozenset(
    "audio button canvas label object select svg template video".split()
)
_TEXT_BLOCKS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure li ol p pre summary table th tr ul".split()
)
_BLOCKS = CONTAINERS | HEADINGS | _BOILERPLATE_BLOCKS | _TEXT_BLOCKS
_BREAKS = _BLOCKS | {"br", "hr"}
# Void elements, and elements that are implied on every page even when their tags are omitted.
_UNTRACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Keywords in a class, id or role attribute that indicate boilerplate, excluding layout modifiers like "has-sidebar".
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?"
    r"|complementary|consent|contentinfo|cookies?|footer|header|masthead|menu|nav|navbar|navigation|newsletter|notice"
    r"|pagination|popup|promo|related|replies|share|sidebar|social|sponsor|sponsored|subscribe)(?![a-z])"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """An HTML element. Its `role` hashes the tags and class names on its DOM path, so it is stable across pages."""

    tag: str
    parent: Element | None
    role: int
    furniture: bool


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries, with HTML entities decoded and whitespace collapsed."""

    element: Element
    text: str
    link_chars: int

    @property
    def prose_chars(self) -> int:
        """The number of characters outside links."""
        return max(len(self.text) - self.link_chars, 0)

    @property
    def token(self) -> int:
        """A hash of the block's text and its element's role."""
        return _hash_role(self.element.role, "=" + self.text)


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse HTML into elements and text blocks in document order. The first element is the page root."""
    root = Element("div", None, PAGE_ROLE, False)
    elements = [root]
    blocks = []
    current = root
    open_tags = Counter()
    text_buffer, link_chars, in_link = [], 0, False
    # Each text segment is followed by the next match's four capture groups. A sentinel <br> flushes the last block.
    parts = [*_MARKUP.split(html.lstrip("\ufeff")), None, "", "br", ""]
    for text, closing, name, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5], strict=True
    ):
        if text and current.tag in _BLOCKS:
            text_buffer.append(unescape(text))
            link_chars += len(text_buffer[-1]) if in_link else 0
        tag = name.lower() if name else ""
        if tag in _BREAKS and text_buffer:
            if block_text := " ".join("".join(text_buffer).split()):
                blocks.append(Block(_enclosing_block(current), block_text, link_chars))
            text_buffer, link_chars = [], 0
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        if not tag or tag in _UNTRACKED_TAGS:
            continue
        if closing:
            closed_tag = None
            while open_tags[tag] and closed_tag != tag:
                closed_tag = current.tag
                current = current.parent
                in_link = False
                open_tags[closed_tag] -= 1
        elif tag in _BLOCKS or _opens_hidden_inline(tag, attributes, current):
            while tag in _BLOCKS and (
                current.tag == "p" or current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                open_tags[current.tag] -= 1
                current = current.parent
            path_segment, is_boilerplate = _classify_element(tag, attributes)
            inherits_boilerplate = (
                current.furniture
                and tag != "main"
                and (tag, current.tag) != ("article", "form")
            )
            current = Element(
                tag,
                current,
                _hash_role(current.role, path_segment),
                is_boilerplate or inherits_boilerplate,
            )
            elements.append(current)
            open_tags[tag] += 1
    return elements, blocks


def _enclosing_block(element: Element) -> Element:
    while element.tag not in _BLOCKS:
        element = element.parent
    return element


def _opens_hidden_inline(tag: str, attributes: str, current: Element) -> bool:
    """Return whether to track an inline element, which is only necessary when its text must be skipped."""
    return not attributes.endswith("/") and (
        tag == current.tag or _classify_element(tag, attributes)[1]
    )


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return the element's DOM path segment, with page-specific numbers stripped, and whether it is boilerplate."""
    if not attributes:
        return tag, tag in _BOILERPLATE_TAGS
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = [values[name] for name in ("class", "id", "role") if name in values]
    hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
    has_boilerplate_name = (
        names
        and tag != "main"
        and tag not in HEADINGS
        and _BOILERPLATE_NAME.search(" ".join(names))
    )
    path_segment = tag + "." + re.sub(r"\d+", "", names[0]) if names else tag
    return path_segment, bool(
        tag in _BOILERPLATE_TAGS or hidden or has_boilerplate_name
    )


def _hash_role(parent_role: int, path_segment: str) -> int:
    return xxhash.xxh3_64_intdigest(path_segment.encode(), parent_role) >> 1
