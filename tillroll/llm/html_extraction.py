"""Main text extraction by composite text density.

An element's density is its number of characters per tag, penalised by its proportion of links. The
container with the largest sum of child densities is selected as the main content. The minimum
density on the path from that container to the body is the threshold for selecting additional
content. See Sun et al., "DOM Based Content Extraction via Text Density" (2011).

Density alone cannot distinguish a long user comment or cookie notice from an article paragraph, so
elements whose markup identifies them as boilerplate are treated as having no text. Unmarked
boilerplate that is denser than the article is still misclassified as main content.
"""

import math
import re
from collections import Counter
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import Columns, map_texts
from tillroll.llm.documents import text_bytes
from tillroll.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    Page,
    read_attributes,
    read_page,
)

# Tags, ARIA roles, and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header label menu nav object select svg
    template video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe
    widget""".split()
)
# Names such as `has-sidebar` or `tag-social` describe an element's contents rather than its role,
# so they are kept as single tokens to avoid matching a boilerplate keyword.
_NAME_TOKEN_PATTERN = re.compile(r"(?:category|has|no|tag|with|without)[-_]\S*|[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_ARTICLE_TAGS = frozenset({"article", "main"})
_CONTAINER_TAGS = _ARTICLE_TAGS | {"body", "center", "div", "form", "section", "td"}
_BOX_TAGS = frozenset({"div", "ol", "section", "table", "ul"})

# Additional content must score above this fraction of the largest density sum.
_MIN_CONTENT_RATIO = 0.25


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from each row of `pages` (`page_id`, `url`, `html`).

    Returns `page_id`, `url`, `text` and `n_chars`. The text has one line per content block, with
    character references decoded and whitespace runs collapsed to a single space. Null, empty and
    textless pages produce an empty string. Malformed HTML is parsed on a best-effort basis.
    """
    sources = pages.select("page_id", "url", text_bytes("html"))
    extracted = map_texts(sources, _extract_texts, "text string")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _extract_texts(sources: pa.Array) -> Columns:
    return {
        "text": [
            extract_article(source.decode(errors="replace"))
            for source in sources.to_pylist()
        ]
    }


def extract_article(source: str) -> str:
    """Extract the article text from a single HTML page."""
    page = read_page(source.removeprefix("\ufeff"))
    is_boilerplate = _flag_boilerplate(page)
    is_content = _flag_content(page, _compute_text_densities(page, is_boilerplate))
    texts = (
        node
        for node in page.texts
        if is_content[node[0]] and not is_boilerplate[node[0]]
    )
    blocks = (
        "".join(node[2] for node in run)
        for _, run in groupby(texts, lambda node: node[1])
    )
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag elements that have a boilerplate marker, along with their descendants.

    Markers on wrappers, such as a page-wide form, are ignored. Within an article's own header,
    only the headings are kept.
    """
    wrappers = {
        *_path_to_body(page, _find_declared_content(page)),
        *_find_page_wrappers(page),
    }
    is_boilerplate, is_header_meta, in_article = (
        [False] * len(page.tags) for _ in range(3)
    )
    for element in range(1, len(page.tags)):
        tag = page.tags[element]
        parent = page.parents[element]
        in_article[element] = in_article[parent] or tag == "article"
        if tag == "header" and in_article[element]:
            is_boilerplate[element], is_header_meta[element] = (
                is_boilerplate[parent],
                True,
            )
        else:
            marked = element not in wrappers and _has_boilerplate_marker(
                tag, page.attributes[element]
            )
            is_boilerplate[element] = is_boilerplate[parent] or marked
            is_header_meta[element] = is_header_meta[parent] and tag not in HEADING_TAGS
    return [
        marked or header_meta
        for marked, header_meta in zip(is_boilerplate, is_header_meta)
    ]


def _find_declared_content(page: Page) -> int:
    """Return the first `<h1>` in an `<article>`, falling back to `<main>` and then the body.

    Headings inside `<aside>`, `<footer>` or `<nav>` are skipped.
    """
    in_article = [False] * len(page.tags)
    in_boilerplate = [False] * len(page.tags)
    for element, (tag, parent) in enumerate(zip(page.tags, page.parents)):
        in_article[element] = in_article[parent] or tag == "article"
        in_boilerplate[element] = in_boilerplate[parent] or tag in (
            "aside",
            "footer",
            "nav",
        )
        if tag == "h1" and in_article[element] and not in_boilerplate[element]:
            return element
    return page.tags.index("main") if "main" in page.tags else 0


def _find_page_wrappers(page: Page) -> list[int]:
    """Return the containers that enclose both the last `<h1>` and over half of the page's text."""
    chars = [0] * len(page.tags)
    for element, _, text in page.texts:
        chars[element] += len(text.strip())
    for element in range(len(chars) - 1, 0, -1):
        chars[page.parents[element]] += chars[element]
    heading = max(
        (element for element, tag in enumerate(page.tags) if tag == "h1"), default=0
    )
    ancestors = (
        e for e in _path_to_body(page, heading) if page.tags[e] in _CONTAINER_TAGS
    )
    return [
        element
        for element in ancestors
        if 2 * (chars[element] - chars[heading]) > chars[0]
    ]


def _has_boilerplate_marker(tag: str, attributes: str) -> bool:
    if tag in _BOILERPLATE_TAGS:
        return True
    if not attributes:
        return False
    values = read_attributes(attributes)
    tokens = _NAME_TOKEN_PATTERN.findall(
        f"{values.get('class', '')} {values.get('id', '')}"
    )
    return (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or values.get("role") in _BOILERPLATE_ROLES
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", "")))
        or (
            tag in BLOCK_TAGS - HEADING_TAGS
            and not _BOILERPLATE_KEYWORDS.isdisjoint(tokens)
        )
    )


def _path_to_body(page: Page, element: int) -> list[int]:
    path = [element]
    while path[-1]:
        path.append(page.parents[path[-1]])
    return path


def _compute_text_densities(page: Page, is_boilerplate: list[bool]) -> list[float]:
    """Compute each subtree's composite text density from its character, tag and link counts."""
    num_elements = len(page.tags)
    in_link = [False] * num_elements
    for element in range(1, num_elements):
        in_link[element] = in_link[page.parents[element]] or page.tags[element] == "a"
    chars, link_chars, tags, links = ([0] * num_elements for _ in range(4))
    for element, _, text in page.texts:
        if in_link[element] or not is_boilerplate[element]:
            length = len(text.strip())
            chars[element] += length
            link_chars[element] += length * in_link[element]
    for element in range(num_elements - 1, 0, -1):
        parent = page.parents[element]
        chars[parent] += chars[element]
        link_chars[parent] += link_chars[element]
        tags[parent] += tags[element] + 1
        links[parent] += links[element] + (page.tags[element] == "a")

    page_link_ratio = link_chars[0] / max(chars[0], 1)

    def compute_density(chars: int, link_chars: int, tags: int, links: int) -> float:
        if chars == link_chars:
            return 0.0
        tags = max(tags, 1)
        links = max(links, 1)
        non_link_chars = chars - link_chars
        link_chars = max(link_chars, 1)
        base = math.log(
            chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
        )
        return chars / tags * math.log(1 + chars / link_chars * tags / links, base)

    return list(map(compute_density, chars, link_chars, tags, links))


def _flag_content(page: Page, densities: list[float]) -> list[bool]:
    """Flag elements in the selected content subtrees, excluding link-only containers."""
    num_elements = len(page.tags)
    scores = _sum_child_densities(page, densities)
    best_in_subtree = list(range(num_elements))
    for element in range(num_elements - 1, 0, -1):
        parent = page.parents[element]
        if scores[best_in_subtree[element]] > scores[best_in_subtree[parent]]:
            best_in_subtree[parent] = best_in_subtree[element]

    path = _path_to_body(page, best_in_subtree[0])
    is_content = [False] * num_elements
    if article := _find_article_element(page, path, scores):
        is_content[article] = True
    else:
        threshold = min(densities[element] for element in path)
        eligible = [True] * num_elements
        min_score = _MIN_CONTENT_RATIO * scores[path[0]]
        for element in range(num_elements):
            eligible[element] = (
                eligible[page.parents[element]] and densities[element] >= threshold
            )
            if eligible[element] and (
                scores[best_in_subtree[element]] > min_score or not element
            ):
                is_content[best_in_subtree[element]] = True
    for element in range(1, num_elements):
        is_menu = page.tags[element] in _BOX_TAGS and not densities[element]
        is_content[element] |= is_content[page.parents[element]] and not is_menu
    return is_content


def _sum_child_densities(page: Page, densities: list[float]) -> list[float]:
    """Sum the child densities of each container, treating its direct text as children.

    A generic container with a single line scores zero: it is effectively a paragraph and should be
    selected together with its siblings.
    """
    num_elements = len(page.tags)
    density_sums = [0.0] * num_elements
    contains_blocks = [False] * num_elements
    lines = {
        (element, block) for element, block, text in page.texts if not text.isspace()
    }
    for element, count in Counter(element for element, _ in lines).items():
        density_sums[element], contains_blocks[element] = (
            count * densities[element],
            count > 1,
        )
    for element in range(num_elements - 1, 0, -1):
        parent = page.parents[element]
        density_sums[parent] += densities[element]
        if densities[element] and (
            page.tags[element] in BLOCK_TAGS or contains_blocks[element]
        ):
            contains_blocks[parent] = True
    return [
        (
            total
            if tag in _CONTAINER_TAGS and (has_blocks or tag in _ARTICLE_TAGS)
            else 0.0
        )
        for total, tag, has_blocks in zip(density_sums, page.tags, contains_blocks)
    ]


def _find_article_element(page: Page, path: list[int], scores: list[float]) -> int:
    """Return the article element for the highest-scoring subtree, or 0 if there is none.

    Prefers the nearest enclosing `<article>`. If the subtree is only a wrapper, falls back to the
    single `<article>` or `<main>` inside it.
    """
    enclosing_articles = [
        element for element in path if page.tags[element] == "article"
    ]
    if enclosing_articles:
        return enclosing_articles[0]
    subtree = {path[0]}
    for element in range(path[0] + 1, len(page.tags)):
        if page.parents[element] in subtree:
            subtree.add(element)
    for tag in ("article", "main"):
        matches = [
            element
            for element in subtree
            if page.tags[element] == tag and scores[element]
        ]
        if len(matches) == 1:
            return matches[0]
    return 0
