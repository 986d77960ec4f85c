"""Parse possibly malformed HTML into a flat sequence of tag and text tokens."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Element categories, based on the HTML standard.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu
    nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = "script|style|title|textarea|noscript|template|iframe|xmp"
_ENDED_BY_SIBLING = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
}

_TOKEN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
        | ({_NON_TEXT_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
        | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")


class Element(NamedTuple):
    """An HTML element, with its ``parent`` index and nearest ``block`` tag (possibly its own)."""

    name: str = ""
    attributes: str = ""
    parent: int = 0
    block: str = "body"
    in_link: bool = False


class Token(NamedTuple):
    """A tag or text run, with the index of the element it belongs to."""

    tag: str
    text: str
    element: int


@dataclass(frozen=True)
class Page:
    """A parsed page: its tokens, and its elements in document order after a synthetic root."""

    tokens: list[Token]
    elements: list[Element]


def attribute_values(attributes: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name."""
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


def parse(html: str) -> Page:
    """Parse an HTML page on a best-effort basis.

    Character references are decoded. Comments, scripts, styles and similar content are skipped. An
    end tag also closes any unclosed descendants; an unmatched end tag closes nothing.
    """
    tokens = []
    elements = [Element()]
    stack = [0]
    open_counts = Counter()

    def close_element(name: str) -> int:
        while True:
            element_idx = stack.pop()
            open_counts[elements[element_idx].name] -= 1
            if elements[element_idx].name == name:
                return element_idx

    position = 0
    for match in _TOKEN.finditer(html):
        if match.start() > position:
            tokens.append(
                Token("", unescape(html[position : match.start()]), stack[-1])
            )
        position = match.end()
        _, slash, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if slash:
            tokens.append(
                Token(name, "", close_element(name) if open_counts[name] else stack[-1])
            )
            continue
        if not (
            name in _VOID_TAGS
            or attributes.endswith("/")
            and name not in BLOCK_TAGS
            and name != "a"
        ):
            block = elements[stack[-1]].block
            if name in BLOCK_TAGS and block in (
                "p",
                *_ENDED_BY_SIBLING.get(name, "").split(),
            ):
                close_element(block)
            parent = elements[stack[-1]]
            block = name if name in BLOCK_TAGS else parent.block
            in_link = parent.in_link or name == "a"
            elements.append(Element(name, attributes, stack[-1], block, in_link))
            stack.append(len(elements) - 1)
            open_counts[name] += 1
        tokens.append(Token(name, "", stack[-1]))
    if position < len(html):
        tokens.append(Token("", unescape(html[position:]), stack[-1]))
    return Page(tokens, elements)
