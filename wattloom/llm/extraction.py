"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Each node is assigned a density (characters per tag, penalized for links) and the sum of its children's densities.
The node with the highest sum is the core of the article. Other candidate nodes must meet a threshold:
the minimum density on the path from the core towards the body, up to the ancestor that contains the candidate.
No rule depends on absolute text length, only on how a text compares with the rest of its page.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wattloom.llm.batches import limit_arrow_batch_size, sanitize_text
from wattloom.llm.dom import HEADING_TAGS, LIST_TAGS, Node, parse
from wattloom.llm.furniture import mark_boilerplate, is_furniture_class

# Lower bound on a page's link ratio. Below it, the formula would score a word nearly as high as a paragraph.
LEAST_LINK_SHARE = 0.2
# Density sum multiplier, applied once under the page's main heading and again inside its declared content.
_HINT_WEIGHT = 8


def extract_main_text(pages: DataFrame, block_separator: str = " ") -> DataFrame:
    """Add a ``text`` column with the article text extracted from ``html``; see ``main_text``.

    The text is empty if the page is null or has only links and boilerplate. Character references outside the
    Unicode range become U+FFFD. An existing ``text`` column is replaced, and all others are preserved. Pages are
    processed independently with no shuffle, so duplicate rows are kept and empty input yields empty output.
    """

    @arrow_udf("string")
    def main_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page.as_py(), block_separator) for page in html], pa.string()
        )

    return limit_arrow_batch_size(pages).withColumn(
        "text", main_text_udf(sanitize_text("html"))
    )


def main_text(html: str, block_separator: str = " ") -> str:
    """Return the article's text blocks in document order, with whitespace collapsed. The first core wins a tie."""
    body = parse(html, is_furniture_class)
    mark_boilerplate(body)
    if not body.plain_chars:
        return ""
    nodes = list(body.walk())
    page_link_ratio = max(body.link_chars / body.chars, LEAST_LINK_SHARE)
    for node in reversed(nodes):
        node.density = composite_density(node, page_link_ratio)
        # A single text run is the element's own text and does not count as a child.
        if len(node.children) > 1 or (node.children and not node.children[0].text):
            node.density_sum = sum(child.density for child in node.children)
    article_nodes = _collect_article_nodes(_find_core_container(nodes), body)
    return block_separator.join(
        block
        for root, threshold in article_nodes
        for block in _extract_text_blocks(root, threshold)
    )


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Compute characters per tag, scaled down as links make up more of the node's characters and tags."""
    if not node.chars:
        return 0.0
    chars, tags = node.chars, max(node.tags, 1)
    base = math.log(
        chars / max(chars - node.link_chars, 1) * node.link_chars
        + page_link_ratio * chars
        + math.e
    )
    inverse_link_ratio = chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
    return chars / tags * math.log(inverse_link_ratio) / math.log(base)


def _find_core_container(nodes: list[Node]) -> Node:
    """Return the container with the highest weighted density sum.

    A container with no prose of its own that wraps a text with a heading is a layout element. It scores zero,
    because its sum combines unrelated content.
    """
    layout_nodes, titled_nodes = set(), set()
    for node in reversed(nodes):
        if node in layout_nodes or _find_text_heading(node):
            layout_nodes.add(node.parent)
    for node in nodes:
        if node.parent in titled_nodes or _find_text_heading(node) == "h1":
            titled_nodes.add(node)

    def weighted_density_sum(node: Node) -> float:
        if node in layout_nodes and not any(
            child.is_prose and child.plain_chars for child in node.children
        ):
            return 0.0
        return node.density_sum * _HINT_WEIGHT ** (
            (node in titled_nodes) + node.in_content
        )

    return max((node for node in nodes if node.holds_blocks), key=weighted_density_sum)


def _find_text_heading(node: Node) -> str | None:
    """Return the highest-level heading among the node's children that is followed by running text."""
    top_heading, has_text = None, False
    if node.tag not in ("header", "hgroup"):
        for child in reversed(node.children):
            if has_text and _is_heading(child):
                top_heading = min(top_heading or child.heading, child.heading)
            has_text |= child.has_running_text and child.plain_chars > 0
    return top_heading


def _is_heading(node: Node) -> bool:
    """Return whether the node is a heading or only a wrapper around one."""
    is_heading_only = node.tag in ("header", "hgroup") or not node.has_running_text
    return bool(node.heading) and is_heading_only and not node.is_furniture


def _collect_article_nodes(core: Node, body: Node) -> list[tuple[Node, float]]:
    """Collect the core's children and the siblings along its ancestor path that continue the article.

    Returns (node, threshold) pairs in document order.
    """
    threshold, heading, has_title = core.density, core.heading, core.has_title
    before = []
    after = [
        (child, threshold)
        for child in _filter_dense_children(
            core, threshold, _select_candidate_children(core, None, body)
        )
    ]
    for node in [core, *core.ancestors()][:-1]:
        parent, threshold = node.parent, min(threshold, node.parent.density)
        index = parent.children.index(node)
        heading_siblings = [
            sibling
            for sibling in parent.children[:index]
            if _provides_heading(sibling, heading, has_title, body)
        ]
        if (
            parent.is_article
            or parent.in_article
            or any(sibling.is_prose for sibling in heading_siblings)
        ):
            candidates = _select_candidate_children(parent, node, body)
        else:
            candidates = {
                *heading_siblings,
                *(
                    sibling
                    for sibling in parent.children
                    if _is_continuation(sibling, node, core, threshold)
                ),
            }
        dense_children = set(_filter_dense_children(parent, threshold, candidates))
        preceding = [
            (sibling, threshold)
            for sibling in parent.children[:index]
            if sibling in dense_children
        ]
        before += preceding[::-1]
        after += [
            (sibling, threshold)
            for sibling in parent.children[index + 1 :]
            if sibling in dense_children
        ]
        heading = min(
            filter(None, [heading, *(sibling.heading for sibling, _ in preceding)]),
            default=None,
        )
        has_title |= any(sibling.has_title for sibling, _ in preceding)
    return before[::-1] + after


def _provides_heading(
    sibling: Node, heading: str | None, has_title: bool, body: Node
) -> bool:
    """Return whether a preceding sibling provides a heading for a text whose top heading so far is ``heading``.

    A main heading at the top of the page may be the site name, so it is only used if the text has no heading.
    """
    if (
        sibling.is_furniture
        or has_title
        or (
            heading and _spans_whole_page(sibling.parent, body) and not sibling.is_prose
        )
    ):
        return False
    return (
        sibling.has_title
        if not _is_heading(sibling)
        else heading is None or sibling.heading < heading
    )


def _is_continuation(sibling: Node, node: Node, core: Node, threshold: float) -> bool:
    """Return whether a sibling is another section of the same kind, or the body text when the core is only a header."""
    if sibling.kind == node.kind and (
        node.tag == "section" or (node.kind[1] and node.parent.parent)
    ):
        return node.tag == "section" or sibling.density >= threshold
    if (
        sibling is node
        or not node.has_title
        or sibling.heading
        or sibling.density < threshold
    ):
        return False
    containers = (
        descendant.parent for descendant in sibling.walk() if descendant.tag == "p"
    )
    return any(
        len(container.children) > 1 and container.density_sum > core.density_sum
        for container in containers
    )


def _select_candidate_children(
    parent: Node, path_child: Node | None, body: Node
) -> set[Node]:
    """Return the children of an article's container that may belong to the article.

    If the container spans the whole page, only include those from the main heading through the last child that is
    prose, ``path_child`` or similar to it.
    """
    children = parent.children
    first = next(
        (
            index
            for index, child in enumerate(children)
            if child.has_title or child is path_child
        ),
        None,
    )
    if first is None or not _spans_whole_page(parent, body):
        return set(children)

    def is_text(child: Node) -> bool:
        is_similar = (
            path_child is not None
            and child.kind == path_child.kind
            and all(grandchild.is_prose for grandchild in child.children)
        )
        return (
            child is path_child
            or is_similar
            or not (child.is_box or child.tag in HEADING_TAGS)
        )

    last = max(
        (index for index in range(first, len(children)) if is_text(children[index])),
        default=len(children),
    )
    return set(children[first : last + 1])


def _spans_whole_page(node: Node, body: Node) -> bool:
    return node.chars == body.chars and not node.in_content


def _filter_dense_children(
    parent: Node, threshold: float, candidates: set[Node] | None = None
) -> list[Node]:
    """Keep children that meet ``threshold``, plus plain prose, since a short line would never meet it."""
    children = parent.children
    return [
        child
        for before, child, after in zip(
            [None, *children], children, [*children[1:], None]
        )
        if (candidates is None or child in candidates)
        and (
            child.density >= threshold
            or not _is_possible_boilerplate(before, child, after)
        )
    ]


def _is_possible_boilerplate(
    before: Node | None, node: Node, after: Node | None
) -> bool:
    if node.is_furniture or not node.has_bare_link or node.has_title:
        return node.is_furniture
    if node.tag in LIST_TAGS or node.tag == "section":
        # A link list belongs to the article if a sentence introduces it or it sits between paragraphs.
        intro_text = (
            before.children[-1].text
            if before and before.tag == "p" and before.children
            else None
        )
        belongs_to_article = intro_text is not None and (
            intro_text.endswith(":") or bool(after and after.is_prose)
        )
        return node.link_chars > 2 * node.plain_chars and not belongs_to_article
    is_article_section = (
        node.heading
        and all(child.is_prose for child in node.children)
        and node.plain_chars > node.link_chars
    )
    return node.is_box and not (is_article_section or node.has_exhibit)


def _extract_text_blocks(root: Node, threshold: float) -> list[str]:
    blocks, stack = [], [root]
    while stack:
        node = stack.pop()
        blocks += [node.text] if node.text else []
        # A wrapper's only child was already evaluated together with the wrapper.
        is_wrapper = len(node.children) == 1 and not node.children[0].is_furniture
        stack += (
            node.children if is_wrapper else _filter_dense_children(node, threshold)
        )[::-1]
    return blocks
