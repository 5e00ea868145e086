"""A web page as a tree of block elements and runs of text, as forgiving of broken markup as a browser."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories, based on the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp
    small span strike strong sub sup time tt u var""".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADINGS, "p"], HEADINGS),
}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply search share sharing sidebar signup
    social sponsor sponsored subscribe toolbar topbar""".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python raises an error when parsing an integer with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a run of `text` if `tag` is empty. Inline elements only contribute to the statistics.

    `is_furniture` flags nodes marked up as boilerplate, such as menus or ads. `opening` is the first text run in the
    subtree, and `runs` is the number of text runs.
    """

    tag: str
    parent: "Node | None" = None
    css_class: str = ""
    is_furniture: bool = False
    article: "Node | None" = None
    text: str = ""
    opens_with_link: bool = False
    children: list["Node"] = field(default_factory=list)
    opening: "Node | None" = None
    runs: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0


def parse_page(html: str) -> tuple[str, list[Node]]:
    """Return the page title and all nodes in document order, starting with the body."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    # Avoid flushing a truncated tag or comment at the end of the input as text.
    if not re.match(r"<[a-zA-Z/!?]", builder.rawdata):
        builder.close()
    builder.end_run()
    aggregate_subtree_stats(builder.nodes)
    return _collapse_whitespace(builder.title_parts), builder.nodes


def aggregate_subtree_stats(nodes: list[Node]) -> None:
    """Recompute each element's statistics in place by aggregating its children bottom-up."""
    for node in reversed(nodes):
        if not node.tag:
            node.opening, node.runs = node, 1
            continue
        node.opening = None
        node.runs = node.chars = node.link_chars = node.tags = node.links = 0
        for child in node.children:
            node.opening = node.opening or child.opening
            node.runs += child.runs
            node.chars += child.chars
            node.link_chars += child.link_chars
            node.tags += child.tags + bool(child.tag)
            node.links += child.links


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body")]
        self.title_parts: list[str] = []
        self._block = self.nodes[0]
        self._open = Counter()
        self._parts: list[str] = []
        self._link_parts: list[str] = []
        self._inline_tags = self._links = 0
        self._link_within: Node | None = None
        self._unshown, self._unshown_depth = "", 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if self._unshown_depth and tag != "body":
            self._unshown_depth += tag == self._unshown
        elif tag in ("html", "head", "body"):
            self._unshown_depth = 0
        elif tag in _VOID_TAGS:
            self._inline_tags += 1
            if tag in ("br", "hr"):
                self.end_run()
        elif tag in _IGNORED_TAGS or (tag in _INLINE_TAGS and _is_hidden(attributes)):
            self._unshown, self._unshown_depth = tag, 1
        elif tag in _INLINE_TAGS:
            self._inline_tags += 1
            is_heading_anchor = self._block.tag in HEADINGS and attributes.get(
                "href", ""
            ).startswith("#")
            if tag == "a" and "href" in attributes and not is_heading_anchor:
                self._links += 1
                self._link_within = self._block
        else:
            self._start_block(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self._unshown_depth and not (
            self._unshown in _INLINE_TAGS and tag == self._block.tag
        ):
            self._unshown_depth -= tag == self._unshown
        elif tag == "a":
            self._link_within = None
        elif self._open[tag]:
            self._unshown_depth = 0
            while self._end_block() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unshown_depth:
            self._parts.append(data)
            if self._link_within:
                self._link_parts.append(data)
        elif self._unshown == "title":
            self.title_parts.append(data)

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a text node."""
        if text := _collapse_whitespace(self._parts):
            link_chars = min(len(text), len(_collapse_whitespace(self._link_parts)))
            stats = {
                "chars": len(text),
                "link_chars": link_chars,
                "tags": self._inline_tags,
                "links": self._links,
            }
            opens_with_link = link_chars > 0 and text.startswith(
                _collapse_whitespace(self._link_parts[:1])
            )
            self._add(
                Node(
                    "", self._block, text=text, opens_with_link=opens_with_link, **stats
                )
            )
        self._parts, self._link_parts, self._inline_tags, self._links = [], [], 0, 0

    def _start_block(self, tag: str, attributes: dict[str, str]) -> None:
        self.end_run()
        while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._end_block()
        article = self._block.article
        # Skip keyword matching for headings, whose ids are often slugs of their text, such as "related-work".
        attribute_text = (
            ""
            if tag in HEADINGS
            else " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        )
        words = {word.lower() for word in _WORD_PATTERN.findall(attribute_text)}
        boilerplate_markers = words & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
        # An article's own header contains its title, so it is not boilerplate.
        if article or self._open["main"] or words & _ARTICLE_KEYWORDS:
            boilerplate_markers.discard("header")
        is_boilerplate = bool(boilerplate_markers) or _is_hidden(attributes)
        self._block = self._add(
            Node(tag, self._block, attributes.get("class", ""), is_boilerplate)
        )
        self._block.article = self._block if tag == "article" else article
        self._open[tag] += 1

    def _end_block(self) -> str:
        self.end_run()
        closed_block, self._block = self._block, self._block.parent
        self._open[closed_block.tag] -= 1
        if self._link_within is closed_block:
            self._link_within = None
        return closed_block.tag

    def _add(self, node: Node) -> Node:
        self.nodes.append(node)
        node.parent.children.append(node)
        return node


def _collapse_whitespace(parts: list[str]) -> str:
    return " ".join("".join(parts).split())


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        "style" in attributes and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )
