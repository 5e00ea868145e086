"""Remove boilerplate whose text density is as high as that of the main article.

Most pages mark boilerplate by tag, role or class. Unmarked reader comments and teasers are detected by structure:
repeated sibling containers, each with an author name or a link at the start or end of its text.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator

from tierflow.llm.html_tree import HEADINGS, Node, aggregate_subtree_stats

# Maximum characters in a byline or thread heading, and maximum words in an unlinked author name.
MAX_LABEL_CHARS = 80
MAX_NAME_WORDS = 4

# Maximum text runs in a post with no similar siblings: an author name, a paragraph and a reply link.
MAX_POST_RUNS = 3

_SENTENCE_ENDS = (".", "?", "!", "。")
_CONTAINER_TAGS = frozenset("article div li section".split())
_LIST_TAGS = frozenset("ol ul".split())


def find_explicit_boilerplate(nodes: list[Node], headline: Node | None) -> set[Node]:
    """Return nodes marked up as boilerplate, except page wrappers that contain the headline and most of the text."""
    headline_containers = set()
    for node in reversed(nodes):
        if (
            node is headline
            or node.tag in ("h1", "main")
            or node in headline_containers
        ):
            headline_containers.update((node, node.parent))
    return {
        node
        for node in nodes
        if node.is_furniture
        and not (node in headline_containers and 2 * node.chars > nodes[0].chars)
    }


def find_comments_and_teasers(
    nodes: list[Node], headline_nodes: Collection[Node]
) -> set[Node]:
    """Return a page's comments and teasers, including their dedicated containers.

    Posts count as main content if their group overlaps `headline_nodes`, as in a forum, if the page has no other
    prose, or if paragraphs follow them, as in an interview. Posts in a list, single posts and posts in the headline's
    own element are only returned if they have a dedicated container.
    """
    boilerplate = set()
    followed_by_prose = set(_followed_by_paragraphs(nodes))
    for parent in nodes:
        for posts in _find_post_groups(parent):
            container = _find_post_container(posts, headline_nodes)
            if (
                any(post in headline_nodes for post in posts)
                or (container or posts[0]) in followed_by_prose
            ):
                continue
            if (
                container
                and container.tag not in _LIST_TAGS
                and (len(posts) > 1 or headline_nodes)
            ):
                boilerplate.add(container)
            elif (
                len(posts) > 1
                and parent.tag not in _LIST_TAGS
                and parent not in headline_nodes
            ):
                boilerplate.update(posts)
    has_other_text = boilerplate and any(
        node.text and _is_prose(node) for node in _exclude_subtrees(nodes, boilerplate)
    )
    return boilerplate if has_other_text else set()


def prune_subtrees(nodes: list[Node], subtrees: Collection[Node]) -> list[Node]:
    """Remove subtrees in place and return the remaining nodes with their statistics recomputed."""
    if not subtrees:
        return nodes
    remaining = _exclude_subtrees(nodes, subtrees)
    for node in remaining:
        node.children = [child for child in node.children if child not in subtrees]
    aggregate_subtree_stats(remaining)
    return remaining


def _exclude_subtrees(nodes: list[Node], subtrees: Collection[Node]) -> list[Node]:
    remaining = {nodes[0]: None}
    for node in nodes[1:]:
        if node.parent in remaining and node not in subtrees:
            remaining[node] = None
    return list(remaining)


def _find_post_groups(parent: Node) -> Iterator[list[Node]]:
    """Group child containers by tag and first CSS class, and yield the groups in which every member has a byline."""
    sibling_groups = defaultdict(list)
    for child in parent.children:
        if child.tag in _CONTAINER_TAGS and child.chars:
            sibling_groups[child.tag, child.css_class.partition(" ")[0]].append(child)
    return (
        group
        for group in sibling_groups.values()
        if all(_has_byline(node, len(group) > 1) for node in group)
    )


def _has_byline(node: Node, is_repeated: bool) -> bool:
    """Return whether a container's text starts with an author name, or starts or ends with a link.

    A container that starts with an unlinked heading is a section, not a post. One with several paragraphs and no
    similar siblings is also rejected, because it may be the article body.
    """
    parts = [child for child in node.children if child.chars]
    first_run = node.opening
    is_section = first_run.parent.tag in HEADINGS and not first_run.opens_with_link
    if (
        is_section
        or 2 * node.link_chars > node.chars + MAX_LABEL_CHARS
        or not (is_repeated or node.runs <= MAX_POST_RUNS)
    ):
        return False
    if len(parts) == 1:
        return (
            is_repeated and first_run.opens_with_link and node.link_chars < node.chars
        )
    if is_repeated:
        return (
            _is_linked_label(parts[0])
            or _is_name(parts[0])
            or _is_linked_label(parts[-1])
        )
    return (_is_linked_label(parts[0]) or _is_name(parts[0])) and node.links > 0


def _is_linked_label(node: Node) -> bool:
    """Check for a short line with one or two links, such as an author and a date. More links suggest a menu."""
    return (
        node.chars <= MAX_LABEL_CHARS
        and 1 <= node.links <= 2
        and not _is_sentence(node)
    )


def _is_name(node: Node) -> bool:
    is_label = node.runs == 1 and node.chars <= MAX_LABEL_CHARS
    return (
        is_label
        and len(node.opening.text.split()) <= MAX_NAME_WORDS
        and not _is_sentence(node)
    )


def _is_sentence(node: Node) -> bool:
    return node.tag == "p" and node.opening.text.endswith(_SENTENCE_ENDS)


def _is_prose(node: Node) -> bool:
    return node.chars - node.link_chars > MAX_LABEL_CHARS


def _find_post_container(
    posts: list[Node], headline_nodes: Collection[Node]
) -> Node | None:
    """Return the outermost element that contains the posts and at most a heading's worth of other text."""
    max_chars = sum(post.chars for post in posts) + MAX_LABEL_CHARS
    container = None
    node = posts[0].parent
    while node.parent and node.chars <= max_chars and node not in headline_nodes:
        container, node = node, node.parent
    return container


def _followed_by_paragraphs(nodes: list[Node]) -> Iterator[Node]:
    for parent in nodes:
        prose_indices = [
            i
            for i, child in enumerate(parent.children)
            if child.tag in ("", "p") and _is_prose(child)
        ]
        yield from parent.children[: max(prose_indices, default=0)]
