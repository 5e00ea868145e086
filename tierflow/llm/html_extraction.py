"""Main content extraction from web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

A node's density is its characters per tag, penalized by its proportion of link text. An article has many dense
children, so the subtree with the highest sum of child densities is selected. The minimum density on its path to the
body is the threshold: additional subtrees must meet it, and link blocks below it are dropped.

Density alone cannot distinguish a short article from long comments, so the menus, ads and comments detected by
`html_furniture` are pruned first, and subtrees that start near the headline are preferred.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tierflow.llm.arrays import to_byte_strings
from tierflow.llm.html_furniture import (
    prune_subtrees,
    find_explicit_boilerplate,
    find_comments_and_teasers,
)
from tierflow.llm.html_tree import HEADINGS, Node, parse_page
from tierflow.llm.tasks import apply_arrow_udf

# Lower bound on a page's link text ratio. Density has no finite value when the ratio is zero.
MIN_LINK_RATIO = 0.05

# A subtree whose markup differs from the best subtree's needs this fraction of the best density sum to be selected.
MIN_RATIO_TO_BEST = 0.6

# Multiplier for the density sum of a subtree whose text starts within HEADLINE_DISTANCE characters of the headline.
HEADLINE_WEIGHT = 4
HEADLINE_DISTANCE = 80

# Content elements that form part of an article and so are never treated as its container.
_PARAGRAPH_TAGS = HEADINGS | {"", "p", "pre"}
_CONTENT_TAGS = _PARAGRAPH_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol table tbody thead tr ul".split()
)


def extract_pages(pages_df: DataFrame) -> DataFrame:
    """Replace the `html` column with the page's main `text`, overwriting any existing `text` and keeping other columns.

    Each row is processed in full and independently, so other columns may be null and rows may be duplicated. Null or
    empty pages, and pages without an article, produce empty text. Ties between subtrees go to the outer or earlier
    one. Empty input returns no rows.
    """
    return pages_df.withColumn("text", extract_main_text(col("html"))).drop("html")


def extract_main_text(html: Column) -> Column:
    """Extract a page's article blocks in document order, one per line, decoding entities and collapsing whitespace."""

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract(page.decode(errors="replace"))
                for page in to_byte_strings(pages)
            ],
            pa.string(),
        )

    return apply_arrow_udf(extract_batch, "string", html.cast("binary"))


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that is large for plain text and zero for a list of links."""
    if not node.chars:
        return 0.0
    tag_count = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    log_base = math.log(
        node.chars / non_link_chars * node.link_chars
        + page_link_ratio * node.chars
        + math.e
    )
    return (
        node.chars
        / tag_count
        * math.log(
            node.chars / max(node.link_chars, 1) * tag_count / max(node.links, 1),
            log_base,
        )
    )


def _extract(html: str) -> str:
    title, nodes = parse_page(html)
    body = nodes[0]
    link_ratio = max(MIN_LINK_RATIO, body.link_chars / max(body.chars, 1))
    nodes = prune_subtrees(
        nodes, find_explicit_boilerplate(nodes, _find_headline(nodes, title))
    )
    nodes = prune_subtrees(
        nodes,
        find_comments_and_teasers(
            nodes, set(_nodes_near_headline(_find_headline(nodes, title), nodes))
        ),
    )

    density = {node: composite_density(node, link_ratio) for node in nodes}
    headline = _find_headline(nodes, title)
    scores = {
        node: sum(density[child] for child in node.children)
        for node in nodes
        if node.tag not in _CONTENT_TAGS
    }
    for node in scores.keys() & _nodes_near_headline(headline, nodes):
        scores[node] *= HEADLINE_WEIGHT
    best_node = max(scores, key=scores.get)
    threshold = min(density[node] for node in _path_to_body(best_node))

    if best_node.article:
        selected = {best_node.article}
    else:
        candidates = _select_dense_nodes(nodes, density, threshold) - set(
            _path_to_body(best_node)
        )
        selected = {
            node
            for node in candidates & scores.keys()
            if scores[node] >= MIN_RATIO_TO_BEST * scores[best_node]
        }
        selected.update([best_node], _continuation_siblings(best_node, headline))
    if headline and nodes.index(headline) < nodes.index(best_node):
        selected.add(headline)
    for node in nodes:
        if node.parent in selected and not (
            _is_mostly_links(node) and density[node] < threshold
        ):
            selected.add(node)
    return "\n".join(node.text for node in nodes if node.text and node in selected)


def _find_headline(nodes: list[Node], title: str) -> Node | None:
    """Return the longest heading among the first unlinked `h1` and those that are a prefix or suffix of the title."""
    heading_texts = {
        node.parent: node.text
        for node in nodes
        if node.text and node.parent.tag in HEADINGS
    }
    unlinked_h1s = [
        heading
        for heading in heading_texts
        if heading.tag == "h1" and not heading.link_chars
    ]
    title_matches = [
        heading
        for heading, text in heading_texts.items()
        if title.startswith(text) or title.endswith(text)
    ]
    return max(
        unlinked_h1s[:1] + title_matches,
        key=lambda heading: heading.chars,
        default=None,
    )


def _nodes_near_headline(headline: Node | None, nodes: list[Node]) -> list[Node]:
    """Return the nodes that contain the headline and start shortly before it, or that start shortly after it."""
    if not headline:
        return []
    offsets = dict(
        zip(nodes, accumulate((len(node.text) for node in nodes), initial=0))
    )
    enclosing_nodes = [
        node
        for node in _path_to_body(headline)
        if offsets[headline] - offsets[node] <= HEADLINE_DISTANCE
    ]
    headline_end = offsets[headline] + headline.chars
    return enclosing_nodes + [
        node
        for node in nodes
        if headline_end <= offsets[node] <= headline_end + HEADLINE_DISTANCE
    ]


def _is_mostly_links(node: Node) -> bool:
    """Return whether a node is mostly link text. Paragraphs and single-link content elements never qualify."""
    return (
        node.tag not in _PARAGRAPH_TAGS
        and 2 * node.link_chars > node.chars
        and node.links > (node.tag in _CONTENT_TAGS)
    )


def _select_dense_nodes(
    nodes: list[Node], density: dict[Node, float], threshold: float
) -> set[Node]:
    selected = {nodes[0]}
    for node in nodes:
        if node.parent in selected and density[node] >= threshold:
            selected.add(node)
    return selected


def _continuation_siblings(best_node: Node, headline: Node | None) -> Iterator[Node]:
    """Yield siblings that continue the article: content elements, and containers with the best node's tag and class.

    Content elements directly in the body, and classless containers except `section`, must be siblings of the headline.
    """
    is_headline_sibling = headline and headline.parent is best_node.parent
    for node in best_node.parent.children if best_node.parent else ():
        if node.tag in _CONTENT_TAGS:
            is_continuation = is_headline_sibling or best_node.parent.parent
        else:
            has_same_markup = (node.tag, node.css_class) == (
                best_node.tag,
                best_node.css_class,
            )
            is_continuation = has_same_markup and (
                is_headline_sibling or node.css_class or node.tag == "section"
            )
        if is_continuation and not _is_mostly_links(node):
            yield node


def _path_to_body(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent
