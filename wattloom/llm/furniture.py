"""Markup-based detection of page boilerplate, such as menus, notices and user comments.

No nodes are removed here. Boilerplate is counted as link text, which gives it zero density.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import takewhile

from wattloom.llm.dom import ASIDE_TAGS, HEADING_TAGS, Node

# Keywords that identify boilerplate in classes, ids and ARIA roles, followed by those that only describe layout.
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs"
    " complementary consent contentinfo cookie cookies copyright dialog footer gdpr login masthead menu menubar"
    " modal nav navbar navigation newsletter notice pager pagination popup promo recommended related search"
    " share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_WRAPPER_WORDS = frozenset("container content layout main page wrapper".split())
_LAYOUT_WORDS = _WRAPPER_WORDS | frozenset(
    "area article articles bar block body bottom box buttons entry form global icons inline inner item left links list"
    " panel post posts primary reader right section side site slot stories text thread top unit user wrap".split()
)
_KNOWN_WORDS = _BOILERPLATE_WORDS | _LAYOUT_WORDS | {"header"}
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes with these prefixes describe a layout or topic rather than the element's role.
_QUALIFIER_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_COMMENT_HEADING_PATTERN = re.compile(
    r"(\d+ |readers?'? |user )?(comments?|replies|responses)\W*\d*\W*", re.IGNORECASE
)
_SENTENCE_TERMINATORS = tuple(".?!。？！")


def is_furniture_class(classes: str) -> bool:
    return bool(_words(classes) & _BOILERPLATE_WORDS)


def mark_boilerplate(body: Node) -> None:
    """Flag boilerplate nodes under ``body`` and count all their characters and tags as link characters and tags."""
    nodes, seen_tags, pending_counts = [], set(), {}
    for node in body.walk():
        nodes.append(node)
        for child in node.children:
            child.is_furniture = node.is_furniture or _has_boilerplate_markup(
                child, body
            )
        if not node.is_furniture:
            seen_tags.add("heading" if node.tag in HEADING_TAGS else node.tag)
            for child in _find_comments(node.children, seen_tags):
                child.is_furniture = True

    for node in reversed(nodes):
        chars, tags = pending_counts.pop(node, (0, 0))
        if node.is_furniture:
            chars = node.plain_chars
            tags = node.tags - node.link_tags
        node.link_chars += chars
        node.link_tags += tags
        if chars or tags or node.is_furniture:
            parent_counts = pending_counts.get(node.parent, (0, 0))
            pending_counts[node.parent] = parent_counts[0] + chars, parent_counts[
                1
            ] + tags + (node.is_furniture and not node.text)


def _has_boilerplate_markup(node: Node, body: Node) -> bool:
    """Return whether the node is marked up as a menu, notice, comment or similar and does not wrap the article."""
    if node.text or node.has_main:
        return False
    markup_words = _extract_markup_words(node)
    if node.tag in ASIDE_TAGS or (markup_words & _COMMENT_WORDS and not node.has_title):
        return True
    if node.tag == "form" or markup_words & _BOILERPLATE_WORDS:
        has_most_text = 2 * node.plain_chars > body.plain_chars
        is_page_wrapper = markup_words & _WRAPPER_WORDS and not (
            body.has_title or body.has_article or body.has_main
        )
        return not (
            has_most_text
            and (
                node.has_title
                or is_page_wrapper
                or (node.tag == "form" and node.has_article)
            )
        )
    if node.tag == "header" or "header" in markup_words:
        return not node.in_content and not (
            node.has_title and not node.link_tags and node.parent is not body
        )
    return False


def _extract_markup_words(node: Node) -> set[str]:
    """Return the words in an element's class, role and id attributes that describe its purpose.

    An id, or a class on an element within a text, may describe the topic instead. These only count if they consist
    entirely of known keywords, and a section's anchor only counts if it is "comments".
    """
    if not node.attributes:
        return set()
    classes = " ".join(
        node.attributes.get(name) or "" for name in ("class", "role")
    ).split()
    class_words = {
        word
        for words in map(_words, classes)
        if node.is_box or words <= _KNOWN_WORDS
        for word in words
    }
    id_words = _words(node.attributes.get("id") or "")
    is_article_section = node.tag in HEADING_TAGS or (
        node.heading and node.children[0].is_prose and _is_inside_article(node)
    )
    if (id_words <= _KNOWN_WORDS and not is_article_section) or (
        id_words == {"comments"} and node.holds_blocks
    ):
        return class_words | id_words
    return class_words


def _is_inside_article(node: Node) -> bool:
    return node.in_article or node.parent.children[0].tag in HEADING_TAGS


def _words(names: str) -> set[str]:
    return set(map(str.lower, _WORD_PATTERN.findall(_QUALIFIER_PATTERN.sub("", names))))


def _find_comments(siblings: list[Node], seen_tags: set[str]) -> list[Node]:
    """Return the user comments among ``siblings`` and their heading, detected by that heading or by structure.

    Comments repeat the same structure, each starting with a byline. They respond to an article, so a heading and a
    paragraph must precede them (in ``seen_tags`` or among the siblings), and no paragraph may follow them.
    """
    if len(siblings) < 2:
        return []
    for index, sibling in enumerate(siblings):
        if (
            sibling.tag in HEADING_TAGS
            and sibling.first_run
            and _COMMENT_HEADING_PATTERN.fullmatch(sibling.first_run.text)
        ):
            section_nodes = list(
                takewhile(
                    lambda node: node.tag not in HEADING_TAGS, siblings[index + 1 :]
                )
            )
            # An article section may have the same heading, but it is followed by prose and listings.
            if any(
                _has_byline(node) or (node.is_box and not node.has_exhibit)
                for node in section_nodes
            ):
                return [sibling, *section_nodes]

    last_paragraph = max(
        (index for index, node in enumerate(siblings) if node.tag == "p"), default=-1
    )
    preceding_tags = {
        "heading" if node.tag in HEADING_TAGS else node.tag
        for node in siblings[: last_paragraph + 1]
    }
    trailing = (
        siblings[last_paragraph + 1 :]
        if {"heading", "p"} <= seen_tags | preceding_tags
        else []
    )
    signatures = [_structure_signature(node) for node in trailing]
    counts = Counter(filter(None, signatures))
    comment_flags = [counts[signature] > 1 for signature in signatures]
    return [
        node
        for node, is_comment, next_is_comment in zip(
            trailing, comment_flags, [*comment_flags[1:], False]
        )
        if is_comment
        or (next_is_comment and node.tag in HEADING_TAGS and not node.has_title)
    ]


def _structure_signature(node: Node) -> tuple | None:
    if node.tag == "article" and node.in_article and not node.has_title:
        return node.kind
    if (
        node.is_box
        and _has_byline(node)
        and not node.has_title
        and not (node.has_exhibit and not node.link_chars)
    ):
        return *node.kind, node.first_run.parent.tag, node.first_run.tags
    return None


def _has_byline(node: Node) -> bool:
    """Return whether the first line is neither a heading nor a sentence, and markup separates it from the rest."""
    first_run = node.first_run
    if (
        first_run is None
        or node.heading
        or first_run.text.endswith(_SENTENCE_TERMINATORS)
        or node.plain_chars <= first_run.plain_chars
    ):
        return False
    return (
        first_run.tags > 0
        or first_run.parent.tag == "header"
        or bool(first_run.parent is not node and first_run.parent.attributes)
    )
