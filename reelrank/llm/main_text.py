"""Main content extraction from web pages using composite text density (Sun, Song and Liao, 2011).

An article has many characters per tag and few links, and its paragraphs share a parent element. Each node is scored
with a link-adjusted density, and the node with the highest sum of child densities is taken as the article. The minimum
density on the path from the body to that node is the threshold for including other nodes and pruning descendants.
"""

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reelrank.llm.kernels.dom import BLOCK_TAGS, HEADING_TAGS, PROSE_TAGS, Node, parse

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form dialog menu button select label template svg object video audio".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sharing "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# Class names such as "has-sidebar" or "tag-social" describe an article rather than boilerplate.
_MODIFIER_WORDS = frozenset("has no with without tag category".split())
_MIN_SHARE_NEAR_HEADING = 0.25
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a `text` column with each page's main content: one block per line in page order, with whitespace collapsed.

    Null pages and pages with only boilerplate or links produce an empty string. Malformed HTML is parsed roughly as
    a browser would parse it. Ties in density sum resolve to the first node. No shuffle is required.
    """

    @arrow_udf("string")
    def extract_main_text(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (Page(html.as_py() or "").main_text() for html in html_batch), pa.string()
        )

    return pages.withColumn("text", extract_main_text(html_col))


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, weighted up for few links and down for many. Zero denominators are treated as 1."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    return chars / tags * math.log(inverse_link_ratio, base)


class Page:
    """A parsed page with the `density` and `density_sum` of every node.

    Text nodes count as children, so an article without paragraph tags still has a density sum. Boilerplate nodes
    (`is_chrome`) contribute tags and links to their ancestors but not plain text; otherwise a long comment thread
    would outweigh a short article.
    """

    def __init__(self, html: str):
        self.nodes = nodes = parse(html)
        self.is_chrome = self._find_chrome()
        self.chars, self.link_chars, tags, link_tags = (
            [0] * len(nodes) for _ in range(4)
        )
        for node in reversed(nodes[1:]):
            index, parent = node.index, node.parent
            is_link = node.tag == "a" and "href" in node.content.lower()
            if node.tag is None:
                self.chars[index] = len(" ".join(node.content.split()))
            elif is_link:
                self.link_chars[index] = self.chars[index]
            is_boilerplate_root = self.is_chrome[index] and not self.is_chrome[parent]
            self.chars[parent] += (
                self.link_chars[index] if is_boilerplate_root else self.chars[index]
            )
            self.link_chars[parent] += self.link_chars[index]
            tags[parent] += tags[index] + (node.tag is not None)
            link_tags[parent] += link_tags[index] + is_link

        link_ratio = max(self.link_chars[0], 1) / max(self.chars[0], 1)
        counts = zip(self.chars, tags, self.link_chars, link_tags)
        self.density = [
            composite_density(*node_counts, link_ratio) for node_counts in counts
        ]
        self.density_sum = [0.0] * len(nodes)
        for node in nodes[1:]:
            if not self.is_chrome[node.index]:
                self.density_sum[node.parent] += self.density[node.index]
        self.heading = self._heading_of(self._greatest_sum(nodes[0]))

    def main_text(self) -> str:
        best = self._densest()
        threshold = min(self.density[node.index] for node in self._path_to_body(best))
        fragments = [
            fragment
            for root in self._article(best, threshold)
            for fragment in self._runs(root, threshold)
        ]
        return "\n".join(
            filter(
                None,
                (" ".join(block.split()) for block in "".join(fragments).split("\0")),
            )
        )

    def _densest(self) -> Node:
        """Return the container with the highest density sum, searching near the page's heading if it has one.

        The search is scoped to the heading's closest ancestor that has additional text and either is an `article` or
        `main` element or has at least `_MIN_SHARE_NEAR_HEADING` times the non-link text of the page's best container.
        """
        best = self._greatest_sum(self.nodes[0])
        for node in self._path_to_body(self.heading) if self.heading else ():
            extra_chars = self._plain_chars(node) - self._plain_chars(self.heading)
            is_eligible = node.tag in (
                "article",
                "main",
            ) or extra_chars >= _MIN_SHARE_NEAR_HEADING * self._plain_chars(best)
            if (
                extra_chars
                and is_eligible
                and _is_container(node)
                and node.tag not in ("header", "hgroup")
            ):
                return self._greatest_sum(node)
        return best

    def _heading_of(self, container: Node) -> Node | None:
        """Return the first `h1` in a container, falling back to the last one before it, then the first one after it."""
        headings = [
            node
            for node in self.nodes
            if node.tag == "h1" and not self.is_chrome[node.index]
        ]
        within = [
            node for node in headings if container.index <= node.index < container.end
        ]
        before = [node for node in reversed(headings) if node.index < container.index]
        return next(iter(within + before + headings), None)

    def _greatest_sum(self, root: Node) -> Node:
        containers = (
            node for node in self.nodes[root.index : root.end] if _is_container(node)
        )
        return max(containers, key=lambda node: self.density_sum[node.index])

    def _article(self, best: Node, threshold: float) -> list[Node]:
        """Return the article's subtree roots: the `article` enclosing `best`, or `best` and siblings continuing it."""
        for node in self._path_to_body(best):
            if node.tag == "article":
                return [node]
        while best.index and (
            self._is_wrapped(best)
            or self.nodes[best.parent].tag in ("li", "blockquote")
        ):
            best = self.nodes[best.parent]
        if not best.index:
            return [best]
        siblings = list(self._children(self.nodes[best.parent]))
        contents = list(filter(self._is_content, siblings))
        if (
            best.parent
            and best in contents
            and not self._holds_heading(best)
            and all(map(self._is_part, contents))
        ):
            return contents
        return [
            node
            for node in siblings
            if node is best or self._continues(best, node, threshold)
        ]

    def _continues(self, best: Node, sibling: Node, threshold: float) -> bool:
        """Check if a sibling is the article's heading, prose below it, or a similar node that meets the threshold."""
        if self._holds_heading(sibling):
            is_title = sibling.tag == "h1" or not self.link_chars[sibling.index]
            return sibling.index < best.index and (is_title or self._is_part(sibling))
        is_under_heading = best.parent > 0 and self._holds_heading(
            self.nodes[best.parent]
        )
        is_under_heading = is_under_heading and self.heading.index < min(
            best.index, sibling.index
        )
        if is_under_heading and sibling.tag in PROSE_TAGS:
            return True
        signatures = [
            (node.tag, node.attributes().get("class") if node.tag else None)
            for node in (best, sibling)
        ]
        is_similar = (
            (
                signatures[0] == signatures[1]
                and (signatures[0][1] or best.tag in ("section", "li"))
            )
            or (
                best.parent > 0
                and sibling.tag in PROSE_TAGS
                and not self._holds_heading(best)
            )
            or (is_under_heading and self._is_part(sibling))
        )
        return bool(is_similar) and self.density[sibling.index] >= threshold

    def _holds_heading(self, node: Node) -> bool:
        return self.heading is not None and node.index <= self.heading.index < node.end

    def _is_content(self, node: Node) -> bool:
        return (
            not self.is_chrome[node.index]
            and 4 * self._plain_chars(node) > self.chars[node.index]
        )

    def _is_part(self, node: Node) -> bool:
        """Check if a node is prose or holds only paragraphs, with no boilerplate-style bare labels or link lists."""
        children = (child for child in self._children(node) if self.chars[child.index])
        only_paragraphs = node.tag in BLOCK_TAGS and all(
            self._is_paragraph(child) and self._is_content(child) for child in children
        )
        return only_paragraphs or node.tag in PROSE_TAGS

    def _is_paragraph(self, node: Node) -> bool:
        is_leaf = node.tag in BLOCK_TAGS and not any(
            child.tag in BLOCK_TAGS for child in self._children(node)
        )
        return is_leaf or node.tag in PROSE_TAGS

    def _is_wrapped(self, node: Node) -> bool:
        return self.chars[node.parent] == self.chars[node.index]

    def _plain_chars(self, node: Node) -> int:
        return self.chars[node.index] - self.link_chars[node.index]

    def _runs(self, root: Node, threshold: float) -> Iterator[str]:
        """Yield a subtree's text, skipping boilerplate and low-density link blocks. NUL marks block boundaries."""
        index, block_boundaries = root.index, {root.index}
        while index < root.end:
            node = self.nodes[index]
            if node.tag in BLOCK_TAGS:
                block_boundaries.update((index, node.end))
            if index in block_boundaries:
                yield "\0"
            if self.is_chrome[index] or self._is_link_box(node, threshold):
                index = node.end
                continue
            if node.tag is None:
                yield node.content.replace("\0", "")
            index += 1

    def _is_link_box(self, node: Node, threshold: float) -> bool:
        if (
            node.tag not in BLOCK_TAGS
            or node.tag in HEADING_TAGS
            or not self.link_chars[node.index]
        ):
            return False
        link_ratio = self.link_chars[node.index] / self.chars[node.index]
        if node.tag in ("p", "td", "th", "body"):
            return link_ratio == 1
        return (
            link_ratio == 1 or link_ratio > 0.5 and self.density[node.index] < threshold
        )

    def _find_chrome(self) -> list[bool]:
        """Flag nodes marked up as boilerplate, along with their descendants.

        Nodes that contain the page's `main` element or an `article` with an `h1` are never flagged.
        """
        in_article = [False] * len(self.nodes)
        is_protected = [False] * len(self.nodes)
        for node in self.nodes:
            in_article[node.index] = in_article[node.parent] or node.tag in (
                "article",
                "main",
            )
        for node in reversed(self.nodes):
            is_protected[node.index] |= (
                node.tag == "main" or node.tag == "h1" and in_article[node.index]
            )
            is_protected[node.parent] |= is_protected[node.index]
        is_boilerplate = [False] * len(self.nodes)
        for node in self.nodes[1:]:
            is_boilerplate[node.index] = is_boilerplate[node.parent] or (
                node.tag is not None
                and not is_protected[node.index]
                and (
                    node.tag == "header"
                    and not in_article[node.index]
                    or _has_boilerplate_markup(node)
                )
                and not self._wraps_page(node)
            )
        return is_boilerplate

    def _wraps_page(self, node: Node) -> bool:
        """Check if a node wraps most of the page, including a heading and paragraphs.

        Some sites use a form or a misleading class name for this wrapper, so it must not count as boilerplate.
        """
        if node.tag not in ("form", "div") or 2 * (node.end - node.index) <= len(
            self.nodes
        ):
            return False
        return {"h1", "p"} <= {
            descendant.tag for descendant in self.nodes[node.index : node.end]
        }

    def _children(self, parent: Node) -> Iterator[Node]:
        index = parent.index + 1
        while index < parent.end:
            yield self.nodes[index]
            index = self.nodes[index].end

    def _path_to_body(self, node: Node) -> Iterator[Node]:
        yield node
        while node.index:
            node = self.nodes[node.parent]
            yield node


def _is_container(node: Node) -> bool:
    return node.tag in BLOCK_TAGS and node.tag not in PROSE_TAGS


def _has_boilerplate_markup(node: Node) -> bool:
    if node.tag in _BOILERPLATE_TAGS:
        return True
    if not node.content:
        return False
    attributes = node.attributes()
    if (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return True
    names = (
        _IDENTIFIER_WORD_PATTERN.findall(name)
        for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    )
    words = (
        word.lower()
        for name in names
        if name and name[0] not in _MODIFIER_WORDS
        for word in name
    )
    return not _BOILERPLATE_WORDS.isdisjoint(words) or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
