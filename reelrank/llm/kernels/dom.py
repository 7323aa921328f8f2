"""A lenient, non-recursive parser for real-world HTML that runs in linear time."""

import re
from collections import defaultdict
from html import unescape

# Elements grouped by their role in the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr figure figcaption".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "body main article section div center td th nav aside header hgroup footer form fieldset legend details summary "
    "dialog menu br hr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript noframes iframe".split()
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# Start tag -> (tags it closes, scope boundaries). The innermost match is closed unless a boundary is open inside it.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}


class Node:
    """An element, or a text node if `tag` is None. Its subtree spans the node range `[index, end)`."""

    __slots__ = ("tag", "content", "parent", "index", "end")

    def __init__(self, tag: str | None, content: str, parent: int, index: int):
        self.tag = tag
        self.content = content
        self.parent = parent
        self.index = index
        self.end = index + 1

    def attributes(self) -> dict[str, str]:
        return {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(self.content)
        }


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, rooted at the body. Skips comments, scripts, styles and the title."""
    builder, pos = _TreeBuilder(), 0
    html = html.lstrip("\ufeff")
    while match := _MARKUP_PATTERN.search(html, pos):
        builder.text(html[pos : match.start()])
        pos = match.end()
        if match[2]:
            tag = match[2].lower()
            if match[1]:
                builder.close(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = (
                    pos
                    if match[3].endswith("/")
                    else _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
                )
            elif tag not in _DOCUMENT_TAGS:
                builder.open(tag, match[3])
    builder.text(html[pos:])
    return builder.finish()


class _TreeBuilder:
    """Builds the node tree, inferring omitted end tags and ignoring unmatched ones."""

    def __init__(self) -> None:
        self._nodes = [Node("body", "", 0, 0)]
        self._stack = self._nodes[:]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def text(self, content: str) -> None:
        if content:
            self._add(None, _decode_entities(content))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags)) for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if tag == "a":
            self.close("a")
        elif tag in BLOCK_TAGS and tag != "br":
            self.close("p")
        node = self._add(tag, attributes)
        if tag not in _VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self._depths[tag].append(len(self._stack))
            self._stack.append(node)

    def close(self, tag: str) -> None:
        if depth := (
            max(map(self._depth, HEADING_TAGS))
            if tag in HEADING_TAGS
            else self._depth(tag)
        ):
            self._close_from(depth)

    def finish(self) -> list[Node]:
        self._close_from(1)
        self._nodes[0].end = len(self._nodes)
        return self._nodes

    def _add(self, tag: str | None, content: str) -> Node:
        self._nodes.append(Node(tag, content, self._stack[-1].index, len(self._nodes)))
        return self._nodes[-1]

    def _depth(self, tag: str) -> int:
        """Return the stack depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            node = self._stack.pop()
            node.end = len(self._nodes)
            self._depths[node.tag].pop()


def _decode_entities(content: str) -> str:
    """Decode character references. Numeric ones too long for Python to parse are out of range and become U+FFFD."""
    return (
        unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", content))
        if "&" in content
        else content
    )
