"""Extract the article from the parts of a page that are not in its site's template.

Ads, comments and some menus vary between pages just as the article does. Only the page's main block is therefore
kept, excluding anything that is marked as boilerplate or has a high link density.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

from modelyard.llm.dom import TEXT_TAG, Node

# Tags for layout containers, article landmarks, and groups that may be unmarked menus.
_LAYOUT_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_LANDMARK_TAGS = frozenset(["article", "main"])
_GROUP_TAGS = frozenset("div dl ol section table ul".split())


def extract_article_blocks(page: Node, template: Collection[Node] = ()) -> list[str]:
    """Return the texts in a page's main block, excluding ``template`` nodes."""
    content = _extract_page_content(page, template)
    return list(content.main_block().texts()) if content else []


def extract_headline_and_body(page: Node) -> tuple[str, list[str]]:
    """Return the article's headline and body texts. Without a headline, use all non-boilerplate text for both."""
    if not (content := _extract_page_content(page, ())):
        return "", []
    candidates = (
        (heading, article)
        for article in content.find({"article"})
        for heading in article.find({"h1"})
    )
    heading, article = next(candidates, (content, content))
    return " ".join(heading.texts()), list(article.texts())


def _extract_page_content(page: Node, template: Collection[Node]) -> _Content | None:
    return _extract_content(page, template, frames=()) or _extract_content(
        page, template, frames=_find_article_ancestors(page)
    )


@dataclass(eq=False)
class _Content:
    """A pruned DOM subtree with its total and link-text character counts."""

    node: Node
    parts: list[_Content]
    chars: int
    linked_chars: int

    @property
    def weight(self) -> int:
        return self.chars - self.linked_chars

    def texts(self) -> Iterator[str]:
        return (part.node.text for part in self.find({TEXT_TAG}))

    def find(self, tags: Collection[str]) -> Iterator[_Content]:
        """Yield the outermost subtrees matching any of ``tags``, in document order."""
        if self.node.tag in tags:
            yield self
        else:
            for part in self.parts:
                yield from part.find(tags)

    def main_block(self) -> _Content:
        """Find the main block by following landmark tags, or the child with most of the text and no prose siblings."""
        if self.node.tag == "article":
            return self
        landmarks = [part for part in self.parts if any(part.find(_LANDMARK_TAGS))]
        candidates = (
            landmarks
            if 5 * sum(part.weight for part in landmarks) >= self.weight
            else self.parts
        )
        best = max(candidates, key=lambda part: part.weight, default=None)
        if (
            not best
            or best.node.tag not in _LAYOUT_TAGS
            or 5 * best.weight < 3 * sum(part.weight for part in candidates)
        ):
            return self
        preceding = self.parts[: self.parts.index(best)]
        follows_headline = any(
            any(part.find({"h1"})) for part in preceding
        ) and not any(best.find({"h1"}))
        has_prose_sibling = self.node.tag != "html" and any(
            part.node.tag not in _LAYOUT_TAGS for part in self.parts
        )
        has_repeated_label = any(
            part.node.label == best.node.label != "div."
            for part in self.parts
            if part is not best
        )
        return (
            self
            if candidates is not landmarks
            and (follows_headline or has_prose_sibling or has_repeated_label)
            else best.main_block()
        )


def _extract_content(
    node: Node, template: Collection[Node], frames: Collection[Node]
) -> _Content | None:
    """Prune template nodes, boilerplate nodes not in ``frames``, and groups with a high link density."""
    if node in template or (node.is_furniture and node not in frames):
        return None
    if node.text:
        return _Content(node, [], len(node.text), node.linked_chars)
    parts = [
        part
        for child in node.children
        if (part := _extract_content(child, template, frames))
    ]
    content = _Content(
        node,
        parts,
        sum(part.chars for part in parts),
        sum(part.linked_chars for part in parts),
    )
    return (
        None
        if not parts or (node.tag in _GROUP_TAGS and 3 * content.weight < content.chars)
        else content
    )


def _find_article_ancestors(page: Node) -> set[Node]:
    """Find h1 and landmark elements and their ancestors, for sites that wrap a page in a form or a "sidebar-layout"."""
    ancestors = {
        node for child in page.children for node in _find_article_ancestors(child)
    }
    contains_article = ancestors or page.tag in ("h1", *_LANDMARK_TAGS)
    return (
        ancestors | {page}
        if contains_article and page.tag not in ("header", "nav", "aside", "footer")
        else set()
    )
