"""Parse HTML into a simplified DOM tree of block elements, with text nodes as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"

# HTML tags grouped by their role in a page.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_DOCUMENT_TAGS = frozenset("body head html".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role that mark menus, headers, footers, sidebars, notices, adverts, forms and comments.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply respond search share sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# Words that indicate article content or layout state rather than boilerplate, as in "entry-header" or "has-sidebar".
_ARTICLE_WORDS = frozenset("article entry post story".split())
_STATE_WORDS = frozenset("category has no tag with without".split())

_MAX_DEPTH = 128
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{16})0*([0-9]{1,8})[0-9]*")
_MARKUP_START = re.compile("<[A-Za-z!/?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Node:
    """A block element or text node. ``label`` is the tag plus its first class or id, with digits removed."""

    tag: str
    label: str
    children: list[Node] = field(default_factory=list)
    text: str = ""
    linked_chars: int = 0
    is_furniture: bool = False


def parse(html: str) -> Node:
    """Parse an HTML page into a tree, tolerating malformed markup.

    Elements nested more than 128 levels deep are merged into their ancestor. An unterminated tag or comment consumes
    the rest of the page.
    """
    builder = _TreeBuilder()
    # HTMLParser rejects some marked sections, which browsers treat as comments, and overlong character references.
    builder.feed(_OVERLONG_CHAR_REF.sub(r"&#\1", html.replace("<![", "<!_[")))
    if not _MARKUP_START.match(builder.rawdata):
        builder.close()
    builder.end_text()
    return builder.root


class _OpenElement(NamedTuple):
    """An entry on the open-element stack: the tag, its enclosing block and the flags that apply to its text."""

    tag: str
    block: Node
    depth: int
    is_hidden: bool
    is_link: bool
    in_article: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = Node("html", "html")
        self._open = [_OpenElement("html", self.root, 0, False, False, False)]
        self._n_open: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        if tag in _BLOCK_TAGS:
            self.end_text()
            while not self._open[-1].is_hidden and (
                open_tag := self._open[-1].block.tag
            ) in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(open_tag)
        _, block, depth, is_hidden, is_link, in_article = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_boilerplate = _is_boilerplate(tag, attributes, in_article)
        is_hidden |= (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        if tag in _BLOCK_TAGS and not is_hidden and depth < _MAX_DEPTH:
            name = "".join(
                _NAME_WORD.findall(
                    (attributes.get("class") or attributes.get("id", "")).partition(
                        " "
                    )[0]
                )
            )
            block.children.append(
                Node(tag, f"{tag}.{name}", is_furniture=is_boilerplate)
            )
            block, depth = block.children[-1], depth + 1
        else:
            is_hidden = is_hidden or is_boilerplate
        is_link = is_link or (tag == "a" and "href" in attributes)
        self._open.append(
            _OpenElement(
                tag, block, depth, is_hidden, is_link, in_article or tag == "article"
            )
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_text()
        if tag in _HEADING_TAGS and self._open[-1].block.tag in _HEADING_TAGS:
            tag = self._open[-1].block.tag
        remaining = self._n_open[tag] - 1
        while self._n_open[tag] > remaining >= 0:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_text()
            self._n_open[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._text.append(data)
            self._linked_chars += len(data.strip()) if self._open[-1].is_link else 0

    def end_text(self) -> None:
        if text := " ".join("".join(self._text).split()):
            leaf = Node(
                TEXT_TAG,
                TEXT_TAG,
                text=text,
                linked_chars=min(self._linked_chars, len(text)),
            )
            self._open[-1].block.children.append(leaf)
        self._text, self._linked_chars = [], 0


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Return whether an element's tag, class, id or role marks it as boilerplate. Article headers count as content."""
    if tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article):
        return True
    for name in (
        " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
        if attributes
        else ()
    ):
        words = set(map(str.lower, _NAME_WORD.findall(name)))
        if in_article or words & _ARTICLE_WORDS:
            words.discard("header")
        if (
            words & _BOILERPLATE_WORDS
            and not words & _STATE_WORDS
            and tag not in _HEADING_TAGS
        ):
            return True
    return False
