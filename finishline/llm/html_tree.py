"""Parse HTML into a tree of block elements with text leaves, and extract per-node features."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import zip_longest

# Block-level elements. Custom elements are also treated as blocks; all others are inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
CONTROL_TAGS = frozenset("button input select textarea".split())
# Open elements that each start tag implicitly closes. Any block also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
LANDMARK_TAGS = frozenset({"article", "main", "h1"})

_HEADING_TAGS = frozenset({"header", "h1", "h2", "h3"})
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TRUNCATED_MARKUP = re.compile(r"<[a-zA-Z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Node:
    """An element, or a text block if ``text`` is set. Sizes cover the node's entire subtree."""

    tag: str
    parent: int
    depth: int = 0
    names: set[str] = field(default_factory=set)
    text: str = ""
    size: int = 0
    linked_size: int = 0
    holds: set[str] = field(default_factory=set)

    @property
    def plain_size(self) -> int:
        return self.size - self.linked_size


def parse_page(html: str) -> list[Node]:
    """Return the nodes containing text, in document order (parents first). Node 0 is the root."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.size += node.size
        parent.linked_size += node.linked_size
        parent.holds |= node.holds
        if node.size and node.tag in LANDMARK_TAGS:
            parent.holds.add(node.tag)
    return _simplify_tree(nodes)


def _simplify_tree(nodes: list[Node]) -> list[Node]:
    """Prune elements without text, and collapse each ``div`` wrapping one element into its child.

    Otherwise each wrapper would repeat the same features, and nesting would dominate the result.
    """
    child_counts = Counter(node.parent for node in nodes if node.size)
    wrappers = {
        node.parent
        for node in nodes[1:]
        if node.size and not node.text
        if child_counts[node.parent] == 1 and nodes[node.parent].tag == "div"
    }
    simplified, index_map = [nodes[0]], {0: 0}
    for index, node in enumerate(nodes[1:], start=1):
        if node.parent in wrappers:
            node.names |= nodes[node.parent].names
            node.holds |= nodes[node.parent].holds - {node.tag}
        if index in wrappers:
            index_map[index] = index_map[node.parent]
        elif node.size:
            index_map[index], node.parent = len(simplified), index_map[node.parent]
            node.depth = simplified[node.parent].depth + 1
            simplified.append(node)
    return simplified


def node_features(nodes: list[Node]) -> list[list[str]]:
    """Return each node's features. They use no words from the text, so are language-agnostic."""
    children: list[list[int]] = [[] for _ in nodes]
    for index, node in enumerate(nodes[1:], start=1):
        children[node.parent].append(index)

    features_by_node = []
    for node, child_indices in zip(nodes, children):
        parent = nodes[max(node.parent, 0)]
        link_level = 4 * node.linked_size // max(node.size, 1)
        features = ["node", f"tag={node.tag}", *(f"name={name}" for name in node.names)]
        features += _thermometer_encode("links", link_level)
        features += _thermometer_encode(
            "text" if node.text else "size", min(node.size.bit_length() // 2, 5)
        )
        sibling_landmarks = (parent.holds & LANDMARK_TAGS) - node.holds - {node.tag}
        features += [f"beside={tag}" for tag in sibling_landmarks]
        if node.text:
            features.append(f"in={parent.tag}")
        else:
            n_paragraphs = sum(
                nodes[child].tag in ("p", "#text") for child in child_indices
            )
            features += [f"holds={tag}" for tag in node.holds]
            features += [f"linking={node.tag}"] * (node.linked_size > 0)
            features += _thermometer_encode(
                "share", 5 * node.plain_size // (nodes[0].plain_size + 1)
            )
            features += _thermometer_encode("paragraphs", min(n_paragraphs, 4))
        features_by_node.append(features)
    for indices in children:
        if len(indices) > 1:
            for index, extra in zip(
                indices, _sibling_features([nodes[i] for i in indices])
            ):
                features_by_node[index] += extra
    return features_by_node


def _thermometer_encode(name: str, level: int) -> list[str]:
    """Return one feature per level reached, so that adjacent levels share learned weights."""
    return [f"{name}>{threshold}" for threshold in range(level)]


def _sibling_features(siblings: list[Node]) -> Iterator[list[str]]:
    """Yield each node's features relative to the sibling with the most text and to headings."""
    largest_index = max(range(len(siblings)), key=lambda i: siblings[i].plain_size)
    largest = siblings[largest_index]
    title_indices = [
        i for i, node in enumerate(siblings) if "h1" in (node.tag, *node.holds)
    ]
    before_another_title = set(title_indices[:-1])
    for i, (node, next_node) in enumerate(zip_longest(siblings, siblings[1:])):
        position = (
            "largest"
            if i == largest_index
            else "before" if i < largest_index else "after"
        )
        features = [position, f"{position}={node.tag}"]
        if i != largest_index and (node.tag, node.names) == (
            largest.tag,
            largest.names,
        ):
            features.append("named alike" if node.names else "alike")
        if next_node and node.tag in _HEADING_TAGS:
            features.append(f"heads={next_node.tag}")
        if i in before_another_title:
            features.append("before another title")
        yield features


@dataclass(frozen=True)
class _OpenElement:
    """An open element, with the index of the block that owns its text and its inherited flags."""

    tag: str
    node: int
    is_unread: bool
    is_linked: bool


class _TreeBuilder(HTMLParser):
    """Lenient, browser-like tree builder: infers missing end tags and ignores unmatched ones."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#page", parent=-1, depth=0)]
        self._stack = [_OpenElement("#page", 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[str] = []
        self._linked_size = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = (tag in BLOCK_TAGS or "-" in tag) and not self._is_in_unread_tag()
        if is_block:
            self._end_implied(tag)
        parent = self._stack[-1]
        if tag in CONTROL_TAGS:
            self.nodes[parent.node].holds.add("control")
        if tag in ("br", "hr") and not parent.is_unread:
            self._end_block()
        if tag in VOID_TAGS:
            return

        attr_map = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attr_map or bool(
            _HIDDEN_STYLE.search(attr_map.get("style", ""))
        )
        node = parent.node
        if is_block:
            self._end_block()
            names = " ".join(
                attr_map.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            node = self._add(
                tag, names={part.lower() for part in _NAME_PART.findall(names)}
            )
        is_unread = parent.is_unread or is_hidden or tag in SKIPPED_TAGS
        self._stack.append(
            _OpenElement(tag, node, is_unread, parent.is_linked or "href" in attr_map)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.is_unread:
            self._runs.append(data)
            self._linked_size += len(data.strip()) * current.is_linked

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        if _TRUNCATED_MARKUP.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _is_in_unread_tag(self) -> bool:
        return self._stack[-1].is_unread and any(
            self._open_tags[tag] for tag in SKIPPED_TAGS
        )

    def _end_implied(self, tag: str) -> None:
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        while (
            open_tag := self.nodes[self._stack[-1].node].tag
        ) == "p" or open_tag in tags_to_close:
            self.handle_endtag(open_tag)

    def _pop(self) -> str:
        if self._stack[-1].node != self._stack[-2].node:
            self._end_block()
        tag = self._stack.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._runs).split()):
            linked_size = min(self._linked_size, len(text))
            self._add("#text", text=text, size=len(text), linked_size=linked_size)
        self._runs, self._linked_size = [], 0

    def _add(self, tag: str, **fields) -> int:
        self.nodes.append(Node(tag, self._stack[-1].node, **fields))
        return len(self.nodes) - 1
