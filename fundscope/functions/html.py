"""A lenient HTML reader for company pages (runs inside tasks, one page at a time).

It builds a small element tree with the standard library's ``HTMLParser``:
tag and attribute names are case-insensitive, entities are decoded, an end tag
closes the nearest open element of its name and is otherwise ignored, and no
element is ever closed implicitly (an unclosed ``p`` spans up to its parent's
end).  Script and style content is raw text that never counts as page text.
"""

from __future__ import annotations

import json
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr", "basefont", "bgsound", "frame", "keygen", "spacer"}
RAW = {"script", "style"}
BLOCKS = {"p", "li"}


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []

    def strings(self):
        """Descendant text pieces in document order, skipping script and style."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, str):
                    yield child
                elif child.tag not in RAW:
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def text(self, sep: str) -> str:
        return sep.join(s for s in (p.strip() for p in self.strings()) if s)

    def raw(self) -> str:
        return "".join(c for c in self.children if isinstance(c, str))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("[document]", {})
        self.stack = [self.root]
        self.first: dict[str, Node] = {}
        self.metas: list[Node] = []
        self.scripts: list[Node] = []
        self.blocks: list[Node] = []

    def _new(self, tag: str, attrs) -> Node:
        node = Node(tag, dict(attrs))
        self.stack[-1].children.append(node)
        self.first.setdefault(tag, node)
        if tag == "meta":
            self.metas.append(node)
        elif tag == "script":
            self.scripts.append(node)
        elif tag in BLOCKS:
            self.blocks.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._new(tag, attrs)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._new(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_page(html: str, min_block: int = 40, max_blocks: int = 6) -> dict:
    """Metadata fields and leading text blocks of one page.

    ``blocks`` holds the texts of p and li elements in start-tag order, up to
    and including the ``max_blocks``-th one of at least ``min_block``
    characters; later blocks are never needed for a summary.
    """
    b = _TreeBuilder()
    try:
        b.feed(html)
        b.close()
    except Exception:
        pass

    def first_text(tag: str) -> str | None:
        node = b.first.get(tag)
        return node.text("") if node is not None else None

    def meta(key: str, value: str) -> str | None:
        for m in b.metas:
            if m.attrs.get(key) == value:
                content = m.attrs.get("content")
                return content.strip() if content is not None else None
        return None

    ld = {}
    for s in b.scripts:
        if s.attrs.get("type") == "application/ld+json":
            try:
                data = json.loads(s.raw())
            except ValueError:
                data = None
            if isinstance(data, list):
                data = data[0] if data else None
            ld = data if isinstance(data, dict) else {}
            break

    def ld_field(key: str) -> str | None:
        v = ld.get(key)
        return v if isinstance(v, str) or v is None else json.dumps(v)

    blocks, kept = [], 0
    for node in b.blocks:
        t = node.text(" ")
        blocks.append(t)
        if len(t) >= min_block:
            kept += 1
            if kept >= max_blocks:
                break
    return {"title": first_text("title"), "h1": first_text("h1"),
            "og_title": meta("property", "og:title"),
            "og_description": meta("property", "og:description"),
            "meta_description": meta("name", "description"),
            "ld_headline": ld_field("headline"), "ld_description": ld_field("description"),
            "blocks": blocks}
