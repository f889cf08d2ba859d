"""Represent a page as a graph, with features for each text block and edges between related blocks.

Tags and names are treated as hints rather than rules, weighted by where the page's prose is located. Each
container is scored by the prose it directly contains, scaled by its own and its ancestors' hints. The
highest-scoring one is the main container, called the core in feature names. An element's `relative_weight` is
the highest score in its subtree relative to the core's. Boilerplate hints weaken as that ratio grows, since a
sidebar containing the core is just a wrapper. Main-content hints scale with it, since an article that scores
far below the core is just a teaser.
"""

import math
from collections import Counter
from typing import NamedTuple

from tarmac.llm.html_blocks import Block, Element, parse_page

FEATURES = (
    "length",
    "ends_sentence",
    "link_share",
    "paragraph",
    "title",
    "heading",
    "item",
    "aside_text",
    "frame_tag",
    "frame_name",
    "frame_part",
    "form",
    "main_tag",
    "main_name",
    "outside_main",
    "own_weight",
    "container_weight",
    "container_density",
    "container_links",
    "in_record",
    "in_section",
    "in_list",
    "in_section_tag",
    "in_core",
    "directly_in_core",
    "core_share",
    "core_nearness",
    "before_core",
    "before_title",
    "core_strength",
)
# Edges connect consecutive blocks and blocks that share a container. The latter connection is stronger
# if both blocks are plain: they have no hints of their own and are not mostly links.
EDGE_KINDS = NEXT_TO, SAME_CONTAINER, PLAIN_SIBLING = range(3)

# Prose score multiplier for each of an element's hints, in the order of `_element_hints`.
_HINT_FACTORS = (0.05, 0.05, 0.4, 0.25, 3.0, 2.0)
# Characters added to each block's length when scoring, and the minimum core weight used for normalization.
_BLOCK_BONUS, _LEAST_CORE = 25, 50.0
# Fraction of a section's weight that is also added to its parent.
_SECTION_SHARE = 0.6
# Clipping bounds for block length; values outside this range carry no extra signal.
_SHORT_BLOCK, _LONG_BLOCK = 10, 600
_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
_ITEMS = frozenset("li dt dd td th".split())
_ASIDE_TEXTS = frozenset("blockquote pre figcaption caption".split())
_SENTENCE_ENDS = '.!?…。！？"”»'


class PageGraph(NamedTuple):
    """A page's blocks, one row of `FEATURES` per block, and edges as (block index, block index, kind)."""

    blocks: list[Block]
    features: list[tuple]
    edges: list[tuple[int, int, int]]


class _Node:
    """Hints and aggregate statistics for an element and its subtree."""

    def __init__(self, element: Element, parent: "_Node | None") -> None:
        self.element = element
        self.parent = parent
        self.hints = _element_hints(element)
        hint_factor = math.prod(
            factor
            for factor, hint in zip(_HINT_FACTORS, self.hints, strict=True)
            if hint
        )
        self.factor = min(
            (parent.factor if parent else 1.0) * hint_factor, max(_HINT_FACTORS) ** 2
        )
        self.in_list = element.tag == "li" or bool(parent and parent.in_list)
        self.in_section_tag = element.tag == "section" or bool(
            parent and parent.in_section_tag and not any(self.hints)
        )
        self.blocks = self.chars = self.linked = self.weight = self.heaviest = 0
        self.first: Block | None = None
        self.container = self
        self.is_plain = True
        self.in_record = False
        self.evidence = (0.0,) * len(self.hints)
        # Lowest common ancestor of this node and the core, and its distance above the core in containers.
        self.meeting: tuple[_Node, int] | None = None


def build_page_graph(html: str) -> PageGraph:
    """Build the block graph in time linear in the page length, regardless of nesting depth."""
    blocks, elements = parse_page(html)
    if not blocks:
        return PageGraph([], [], [])
    nodes = _build_node_tree(blocks, elements)
    core = _find_main_container(blocks, nodes)
    _propagate_hints(nodes, core)
    block_nodes = [nodes[block.element.number] for block in blocks]
    return PageGraph(
        blocks, _features(blocks, block_nodes, core), _build_edges(blocks, block_nodes)
    )


def _element_hints(element: Element) -> tuple[bool, ...]:
    return (
        element.frame_tag,
        element.frame_name,
        element.frame_part,
        element.form,
        element.main_tag,
        element.main_name,
    )


def _prose_score(block: Block) -> float:
    return (min(len(block.text), _LONG_BLOCK) + _BLOCK_BONUS) * (1 - block.link_share)


def _build_node_tree(blocks: list[Block], elements: list[Element]) -> dict[int, _Node]:
    """Build nodes, with sizes and containers, for elements containing text. Keyed by element number, parents first.

    An element's container is its nearest ancestor, including itself, that contains more than one block.
    """
    has_text = [False] * len(elements)
    for block in blocks:
        element = block.element
        while element and not has_text[element.number]:
            has_text[element.number], element = True, element.parent
    nodes: dict[int, _Node] = {}
    for element in elements:
        if has_text[element.number]:
            nodes[element.number] = _Node(
                element, element.parent and nodes[element.parent.number]
            )
    for block in blocks:
        node = nodes[block.element.number]
        node.blocks, node.chars = node.blocks + 1, node.chars + len(block.text)
        node.linked += block.link_share * len(block.text)
        while node and node.first is None:
            node.first, node = block, node.parent
    for node in reversed(nodes.values()):
        if parent := node.parent:
            parent.blocks, parent.chars = (
                parent.blocks + node.blocks,
                parent.chars + node.chars,
            )
            parent.linked += node.linked
    for node in nodes.values():
        if node.blocks == 1 and node.parent:
            node.container, node.is_plain = (
                node.parent.container,
                node.parent.is_plain and not any(node.hints),
            )
    return nodes


def _find_main_container(blocks: list[Block], nodes: dict[int, _Node]) -> _Node:
    """Score containers and return the highest-scoring one. Sections also contribute to their parent's score."""
    for block in blocks:
        node = nodes[block.element.number]
        node.heaviest = max(node.heaviest, weight := _prose_score(block) * node.factor)
        (node.container if node.is_plain else node).weight += weight
    for node in reversed(nodes.values()):
        node.heaviest = max(node.heaviest, node.weight)
        if parent := node.parent:
            parent.heaviest = max(parent.heaviest, node.heaviest)
            parent.weight += _SECTION_SHARE * node.weight * _is_section(node)
    return max(reversed(nodes.values()), key=lambda node: node.weight)


def _is_section(node: _Node) -> bool:
    first_block = node.first
    return (
        node.blocks > 1
        and first_block.element.tag in _HEADINGS - {"h1"}
        and first_block.link_share < 0.5
    )


def _propagate_hints(nodes: dict[int, _Node], core: _Node) -> None:
    """Propagate hints down the tree, scaled by relative weight, and locate each node relative to the core.

    Also flag records: similarly structured sibling containers that are not sections, such as comments and teasers.
    """
    node, distance = core, 0
    while node:
        node.meeting = node, distance
        distance += bool(node.parent) and node.parent.blocks > node.blocks
        node = node.parent
    containers = [node for node in nodes.values() if node.blocks > 1]
    signatures = {
        node: (node.parent, node.element.tag, node.first.element.tag)
        for node in containers
    }
    signature_counts = Counter(signatures.values())
    for node in nodes.values():
        if parent := node.parent:
            node.meeting, node.evidence = (
                node.meeting or parent.meeting,
                parent.evidence,
            )
            is_record = (
                1 < node.blocks < 6
                and signature_counts[signatures[node]] > 1
                and not _is_section(node)
            )
            node.in_record = parent.in_record or is_record
        if any(node.hints):
            relative_weight = min(1.0, node.heaviest / max(core.weight, _LEAST_CORE))
            strengths = (1 - relative_weight**4,) * 4 + (relative_weight,) * 2
            weighted_hints = (
                hint * strength
                for hint, strength in zip(node.hints, strengths, strict=True)
            )
            node.evidence = tuple(map(max, node.evidence, weighted_hints))


def _features(
    blocks: list[Block], block_nodes: list[_Node], core: _Node
) -> list[tuple]:
    scale, rows = max(core.weight, _LEAST_CORE), []
    core_start = next(i for i, block in enumerate(blocks) if block is core.first)
    title_indices = [
        i
        for i, block in enumerate(blocks)
        if block.element.tag == "h1" and block.link_share < 0.5
    ]
    title_index = min(title_indices, key=lambda i: abs(i - core_start), default=0)
    for i, (block, node) in enumerate(zip(blocks, block_nodes, strict=True)):
        tag, container, (common_ancestor, distance) = (
            block.element.tag,
            node.container,
            node.meeting,
        )
        rows.append(
            (
                _scaled_length(len(block.text)),
                block.text[-1] in _SENTENCE_ENDS,
                block.link_share,
                tag == "p",
                tag == "h1",
                tag in _HEADINGS,
                tag in _ITEMS,
                tag in _ASIDE_TEXTS,
                *node.evidence,
                max(0.0, max(core.evidence[-2:]) - max(node.evidence[-2:])),
                math.sqrt(min(1.0, _prose_score(block) * node.factor / scale)),
                container.weight / scale,
                _scaled_length(container.chars / container.blocks),
                container.linked / container.chars,
                node.in_record,
                _is_section(container),
                node.in_list,
                node.in_section_tag,
                distance == 0,
                container is core or node is core,
                core.chars / common_ancestor.chars,
                1 / (1 + distance),
                i < core_start,
                i < title_index,
                core.weight / scale,
            )
        )
    return rows


def _scaled_length(num_chars: float) -> float:
    return math.log(min(max(num_chars, _SHORT_BLOCK), _LONG_BLOCK)) / 2 - 2


def _build_edges(
    blocks: list[Block], block_nodes: list[_Node]
) -> list[tuple[int, int, int]]:
    """Connect consecutive blocks within the page, within each container, and among each container's plain blocks."""
    edges = [(i - 1, i, NEXT_TO) for i in range(1, len(block_nodes))]
    last_index = {}
    for i, node in enumerate(block_nodes):
        for kind in (SAME_CONTAINER, PLAIN_SIBLING)[
            : 1 + (node.is_plain and blocks[i].link_share < 0.5)
        ]:
            if (node.container, kind) in last_index:
                edges.append((last_index[node.container, kind], i, kind))
            last_index[node.container, kind] = i
    return edges
