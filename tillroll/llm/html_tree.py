"""A lenient HTML parser that stores a page's visible elements as a flat list in document order.

Parsing is iterative and single-pass, so unclosed, unmatched and deeply nested tags add no overhead.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

# HTML tag categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "script style textarea title iframe noembed noframes noscript".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_PAGE_TAGS = frozenset({"html", "head", "body"})

# Maps a start tag to (tags it implicitly closes, scope boundary tags). An element stays open if a
# boundary tag is open inside it.
_IMPLIED_ENDS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    **{tag: (HEADING_TAGS, ()) for tag in ("p", *HEADING_TAGS)},
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_NUMBER = re.compile(r"&#0*+([0-9]{0,8}+)[0-9]*+(?<=[0-9]{9})")


@dataclass
class Page:
    """A parsed HTML page, stored as parallel lists indexed by element.

    Element `i` is described by `tags[i]`, `attributes[i]` and `parents[i]`. Element 0 is the body,
    and parents always precede their children.

    `texts` holds `(element, block, text)` tuples in document order. The block number increases at
    every line break and at the start and end of every block element.
    """

    tags: list[str] = field(default_factory=lambda: ["body"])
    attributes: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    texts: list[tuple[int, int, str]] = field(default_factory=list)


def read_page(source: str) -> Page:
    """Parse any string as HTML, skipping comments, scripts, styles and the title."""
    page, stack, block, pos = Page(), [0], 0, 0
    open_by_tag: dict[str, list[int]] = defaultdict(list)

    def find_innermost_open(tags) -> int:
        return max(
            (open_by_tag[tag][-1] for tag in tags if open_by_tag[tag]), default=0
        )

    def close_element(tags, boundary_tags=()) -> None:
        nonlocal block
        element = find_innermost_open(tags)
        if element > find_innermost_open(boundary_tags):
            while stack[-1] >= element:
                tag = page.tags[stack.pop()]
                open_by_tag[tag].pop()
                block += tag in BLOCK_TAGS

    while markup := _MARKUP.search(source, pos):
        if markup.start() > pos:
            page.texts.append(
                (stack[-1], block, _decoded(source[pos : markup.start()]))
            )
        pos = markup.end()
        is_end_tag, tag, attributes = markup[1], (markup[2] or "").lower(), markup[3]
        if not tag or tag in _PAGE_TAGS:
            continue
        block += tag in BLOCK_TAGS or tag == "br"
        if is_end_tag:
            close_element(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        elif tag in RAW_TEXT_TAGS:
            if not attributes.endswith("/"):
                end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                    source, pos
                )
                pos = end_tag.start() if end_tag else len(source)
        else:
            if tag in BLOCK_TAGS:
                close_element(("p",))
            if tag in _IMPLIED_ENDS:
                close_element(*_IMPLIED_ENDS[tag])
            if tag not in VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
                page.parents.append(stack[-1])
                stack.append(len(page.tags))
                open_by_tag[tag].append(len(page.tags))
                page.tags.append(tag)
                page.attributes.append(attributes)
    if pos < len(source):
        page.texts.append((stack[-1], block, _decoded(source[pos:])))
    return page


def read_attributes(attributes: str) -> dict[str, str]:
    """Parse a tag's attribute string into a dict of lowercase names and values."""
    matches = _ATTRIBUTE.findall(attributes.lower())
    return {name: "".join(value_groups) for name, *value_groups in reversed(matches)}


def _decoded(text: str) -> str:
    """Decode HTML character references.

    Overlong decimal references are truncated to eight significant digits, which is enough to
    detect an out-of-range code point.
    """
    if "&#" in text:
        text = _OVERLONG_NUMBER.sub(r"&#0\1", text)
    return html.unescape(text)
