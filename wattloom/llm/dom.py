"""Parse HTML into a tree of block elements and text runs, with the counts needed to compute text density."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dl ol ul".split())
ASIDE_TAGS = frozenset("aside dialog footer menu nav".split())
_PROSE_TAGS = HEADING_TAGS | LIST_TAGS | frozenset("blockquote p pre".split())
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "caption dt figcaption p pre summary".split()
)
_RICH_CONTENT_TAGS = frozenset("blockquote figure pre table".split())
_CONTAINER_TAGS = ASIDE_TAGS | frozenset(
    "article center div fieldset form header".split()
)
_STRUCTURAL_TAGS = frozenset(
    "address dd details hgroup li main section tbody td tfoot th thead tr".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _PARAGRAPH_TAGS
    | _RICH_CONTENT_TAGS
    | _CONTAINER_TAGS
    | _STRUCTURAL_TAGS
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits, so long character references are truncated.
# Eight significant digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Node:
    """A block element, or a text run if ``text`` is set. Inline elements count towards their enclosing run.

    The counts and ``has_`` flags are aggregated over the node's subtree. Form controls count as links, and a
    *bare* link is one with no plain text after it in the same run.
    """

    text = ""
    chars = link_chars = tags = link_tags = 0
    density = density_sum = 0.0
    has_title = has_main = has_article = has_exhibit = has_bare_link = (
        has_running_text
    ) = False
    is_furniture = False
    first_run: Node | None = None

    def __init__(
        self,
        tag: str,
        parent: Node | None,
        attributes: dict[str, str | None] | None = None,
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.children = []
        self.attributes = attributes or {}
        self.is_article = (
            tag == "article" or self.attributes.get("itemprop") == "articleBody"
        )
        self.in_article = parent is not None and (
            parent.is_article or parent.in_article
        )
        self.in_content = (
            self.is_article
            or tag == "main"
            or (parent is not None and parent.in_content)
        )

    def ancestors(self) -> Iterator[Node]:
        node = self
        while node := node.parent:
            yield node

    def walk(
        self, should_visit: Callable[[Node], bool] = lambda node: True
    ) -> Iterator[Node]:
        """Yield this node and its descendants in document order, pruning subtrees where ``should_visit`` is false."""
        stack = [self]
        while stack:
            if should_visit(node := stack.pop()):
                yield node
                stack += node.children[::-1]

    @property
    def plain_chars(self) -> int:
        return self.chars - self.link_chars

    @property
    def kind(self) -> tuple[str, str]:
        return self.tag, self.attributes.get("class") or ""

    @property
    def is_prose(self) -> bool:
        return self.tag in _PROSE_TAGS

    @property
    def is_box(self) -> bool:
        """Whether this is a generic container, which may belong to either the page layout or the content."""
        return self.tag in _CONTAINER_TAGS

    @property
    def holds_blocks(self) -> bool:
        return (
            not self.text
            and self.tag not in _PROSE_TAGS
            and self.tag not in _PARAGRAPH_TAGS
        )

    @property
    def heading(self) -> str | None:
        """The tag of the heading this node starts with, or None."""
        tag = self.first_run.parent.tag if self.first_run else None
        return tag if tag in HEADING_TAGS else None


def parse(
    html: str, is_inline_boilerplate: Callable[[str], bool] = lambda classes: False
) -> Node:
    """Parse any string as HTML and return its body. Unclosed elements are closed, and unmatched end tags are ignored.

    Hidden and non-text elements are dropped, as are inline elements outside a paragraph whose class attribute
    satisfies ``is_inline_boilerplate``.
    """
    builder = _TreeBuilder(is_inline_boilerplate)
    builder.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    builder.close()
    return builder.finish()


class _TreeBuilder(HTMLParser):
    def __init__(self, is_inline_boilerplate: Callable[[str], bool]) -> None:
        super().__init__()
        self._is_loose_furniture = is_inline_boilerplate
        self._node = self._body = Node("body", None)
        self._open_blocks: Counter[str] = Counter()
        self._run, self._parts = Node("", self._body), []
        self._in_link = False
        self._skipped = ""
        self._open_in_skipped: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped and not _is_implicitly_closed(self._skipped, tag):
            self._open_in_skipped[tag] += 1
            return
        self._skipped, attributes = "", dict(attrs)
        if tag in ("html", "head", "body"):
            return
        if tag in _FORM_CONTROL_TAGS:
            self._node.tags += 1
            self._node.link_tags += 1
            self._node.has_bare_link = True
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._parts.append(" ")
                if self._node.holds_blocks:
                    self._end_run()
        elif (
            tag in _NON_TEXT_TAGS
            or _is_hidden(attributes)
            or self._is_loose(tag, attributes.get("class") or "")
        ):
            self._skipped, self._open_in_skipped = tag, Counter([tag])
        elif tag in _BLOCK_TAGS:
            self._end_run()
            while _is_implicitly_closed(self._node.tag, tag):
                self._end_block()
            self._node = Node(tag, self._node, attributes)
            self._open_blocks[tag] += 1
        else:
            self._run.tags += 1
            if (
                tag == "a"
                and "href" in attributes
                and not self._is_own_anchor(attributes["href"])
            ):
                self._run.link_tags += 1
                self._in_link = True

    def handle_endtag(self, tag: str) -> None:
        if self._skipped:
            if self._open_in_skipped[tag]:
                self._open_in_skipped[tag] -= 1
                self._skipped = (
                    self._skipped if self._open_in_skipped[self._skipped] else ""
                )
                return
            if not self._open_blocks[tag]:
                return
            self._skipped = ""
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_run()
            target_depth = self._open_blocks[tag] - 1
            while 0 <= target_depth < self._open_blocks[tag]:
                self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._parts.append(data)
            if visible_chars := len(data.strip()):
                self._run.link_chars += visible_chars * self._in_link
                self._run.has_bare_link = self._in_link

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def finish(self) -> Node:
        self._end_run()
        while self._node is not self._body:
            self._end_block()
        return self._body

    def _is_own_anchor(self, href: str | None) -> bool:
        return self._node.tag in HEADING_TAGS and (href or "").startswith("#")

    def _is_loose(self, tag: str, classes: str) -> bool:
        return (
            tag not in _BLOCK_TAGS
            and self._node.holds_blocks
            and self._is_loose_furniture(classes)
        )

    def _end_run(self) -> None:
        if not self._parts:
            return
        run = self._run
        text = " ".join("".join(self._parts).split())
        self._run, self._parts = Node("", self._node), []
        if text:
            run.text, run.parent, run.has_running_text = (
                text,
                self._node,
                self._node.tag not in HEADING_TAGS,
            )
            run.chars, run.link_chars = len(text), min(run.link_chars, len(text))
            _attach_to_parent(run, own_tags=0)

    def _end_block(self) -> None:
        node, self._node = self._node, self._node.parent
        self._open_blocks[node.tag] -= 1
        node.has_title |= node.tag == "h1"
        node.has_main |= node.tag == "main"
        node.has_article |= node.is_article
        node.has_exhibit |= node.tag in _RICH_CONTENT_TAGS
        _attach_to_parent(node, own_tags=1)


def _is_implicitly_closed(open_tag: str, new_tag: str) -> bool:
    """Return whether ``new_tag`` implicitly closes ``open_tag``, an element whose end tag is optional in HTML."""
    return new_tag in (
        _BLOCK_TAGS if open_tag == "p" else _IMPLICITLY_CLOSED_BY.get(open_tag, ())
    )


def _attach_to_parent(node: Node, own_tags: int) -> None:
    parent = node.parent
    parent.children.append(node)
    parent.first_run = parent.first_run or (node if node.text else node.first_run)
    parent.chars += node.chars
    parent.link_chars += node.link_chars
    parent.tags += node.tags + own_tags
    parent.link_tags += node.link_tags
    parent.has_title |= node.has_title
    parent.has_main |= node.has_main
    parent.has_article |= node.has_article
    parent.has_exhibit |= node.has_exhibit
    parent.has_bare_link |= node.has_bare_link
    parent.has_running_text |= node.has_running_text


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        "style" in attributes
        and _HIDDEN_STYLE_PATTERN.search(attributes["style"] or "")
    )
