"""Parse an HTML page into a tree of block elements and text runs."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Marks main content in labelled pages: "1" includes an element, "0" excludes a nested element.
LABEL_ATTRIBUTE = "data-main"

# Block-level tags, grouped into the categories used by the classifier.
BLOCK_TAGS = {
    "article": "article",
    "main": "main",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p pre blockquote",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "figure": "figure figcaption",
    "header": "header hgroup",
    "furniture": "nav menu aside footer address dialog",
    "form": "form fieldset legend",
    "box": "div section center details summary hr",
}
# Tokens in id, class, role and itemprop attributes, grouped by the section they usually indicate.
ATTRIBUTE_TOKENS = {
    "content": "article body content entry hentry main post primary prose story text",
    "headline": "headline title",
    "masthead": "brand head header logo masthead top topbar",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager"
    " pagination toolbar",
    "sidebar": "aside complementary more popular rail recommended related secondary side sidebar"
    " teaser trending widget",
    "advert": "ad ads adsbygoogle advert advertisement advertising banner promo sponsor sponsored",
    "notice": "alert consent cookie cookies disclaimer gdpr modal notice overlay paywall popup",
    "signup": "form login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond"
    " responses thread",
    "byline": "author byline date meta share sharing social tags",
    "colophon": "bottom colophon contentinfo copyright foot footer legal",
}
FLAGS = {
    name: 1 << bit
    for bit, name in enumerate(
        [*BLOCK_TAGS, *ATTRIBUTE_TOKENS, "link", "hidden", "control"]
    )
}

_BLOCK_FLAGS = {
    tag: FLAGS[kind] for kind, tags in BLOCK_TAGS.items() for tag in tags.split()
}
_TOKEN_FLAGS = {
    token: FLAGS[kind]
    for kind, tokens in ATTRIBUTE_TOKENS.items()
    for token in tokens.split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset("button input select textarea".split())
_SKIPPED_TAGS = _CONTROL_TAGS | set(
    "audio canvas iframe noscript script style svg template title video".split()
)
# Maps a start tag to the open blocks it implicitly closes, innermost first, until one doesn't match.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    **dict.fromkeys(("dt", "dd"), ("p", "dt", "dd")),
    **dict.fromkeys(("td", "th"), ("p", "td", "th")),
    "tr": ("p", "td", "th", "tr"),
}
_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """An element or text run. An element containing only one run stores its ``text`` directly."""

    parent: int
    depth: int
    flags: int
    signature: str
    text: str = ""
    link_chars: int = 0
    is_main: bool = False


@dataclass(slots=True)
class _OpenElement:
    """Parser state for an open element, with the stack index and node index of its block."""

    tag: str
    block: int
    node: int
    inline_flags: int
    is_read: bool
    is_main: bool


class Page(HTMLParser):
    """Parse possibly malformed HTML into ``nodes``, in document order with the root first."""

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [Node(0, 0, 0, "")]
        self.title = ""
        self._stack = [_OpenElement("", 0, 0, 0, True, False)]
        self._n_open = Counter()
        self._run: list[tuple[str, _OpenElement]] = []
        # Browsers treat marked sections as comments, but HTMLParser can raise an error on them.
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
        self.close()
        self._close_from(1)
        self._end_run()
        self.title = " ".join(self.title.split())

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        is_block = tag in _BLOCK_FLAGS and self._stack[-1].is_read
        while is_block and self._stack[
            self._stack[-1].block
        ].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close_from(self._stack[-1].block)
        parent, attributes = self._stack[-1], dict(attrs)
        flags = _attribute_flags(attributes) if attrs else 0
        if is_block or tag == "br":
            self._end_run()
        if tag in _CONTROL_TAGS:
            self.nodes[parent.node].flags |= FLAGS["control"]
        if tag in _VOID_TAGS:
            return
        if is_block:
            self._add_node(
                flags | _BLOCK_FLAGS[tag], f"{tag} {attributes.get('class')}"
            )
            context = (len(self._stack), len(self.nodes) - 1, parent.inline_flags)
        else:
            flags |= parent.inline_flags | FLAGS["link"] * (
                tag == "a" and "href" in attributes
            )
            context = (parent.block, parent.node, flags)
        is_main = attributes.get(LABEL_ATTRIBUTE, "01"[parent.is_main]) == "1"
        self._stack.append(
            _OpenElement(
                tag, *context, parent.is_read and tag not in _SKIPPED_TAGS, is_main
            )
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        # An inline end tag does not close blocks that were opened inside the element.
        stop_index = (
            0 if tag in _BLOCK_FLAGS or tag in _SKIPPED_TAGS else self._stack[-1].block
        )
        for stack_index in range(len(self._stack) - 1, stop_index, -1):
            if self._stack[stack_index].tag == tag:
                return self._close_from(stack_index)

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.is_read:
            self._run.append((data, element))
        elif element.tag == "title" and not self.title:
            self.title = data

    def _close_from(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            if self._stack[-1].block == len(self._stack) - 1:
                self._end_run(ends_block=True)
            self._n_open[self._stack.pop().tag] -= 1

    def _add_node(self, flags: int, signature: str) -> None:
        parent = self._stack[-1].node
        self.nodes.append(Node(parent, self.nodes[parent].depth + 1, flags, signature))

    def _end_run(self, ends_block: bool = False) -> None:
        run, self._run = self._run, []
        text = " ".join("".join([data for data, _ in run]).split())
        if not text:
            return
        if not ends_block or self._stack[-1].node != len(self.nodes) - 1:
            self._add_node(0, "text")
        node, common_flags = self.nodes[-1], -1
        for data, element in run:
            if data.strip():
                common_flags &= element.inline_flags
                node.link_chars += (
                    len(data) if element.inline_flags & FLAGS["link"] else 0
                )
                node.is_main = element.is_main
        node.text = text
        node.flags |= common_flags


def _attribute_flags(attributes: dict[str, str | None]) -> int:
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    flags = FLAGS["hidden"] if is_hidden else 0
    for name in attributes.keys() & {"id", "class", "role", "itemprop"}:
        for token in _TOKEN_PATTERN.findall(attributes[name] or ""):
            flags |= _TOKEN_FLAGS.get(token.lower(), 0)
    return flags
