"""Split an HTML page into leaf text blocks, each with its DOM path."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

from tallyhouse.llm.html_scanner import StartTag, scan

# Inline elements, void elements, and elements whose content is not rendered as text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas datalist iframe noscript script select style svg template textarea title video".split()
)

# Elements with optional end tags, mapped to the start tags that implicitly close them. Any block element closes a <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
} | dict.fromkeys(("td", "th"), {"td", "th", "tr"})
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Prefixes of modifier classes, which describe an element's state or topic rather than its role.
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "is-", "tag-", "category-")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_PATH_END_LENGTH = 32


class Block(NamedTuple):
    """Text between two block boundaries.

    `path` lists the ancestor tags and the dot-prefixed tokens of their classes, ids and roles, without duplicates.
    Very long paths are truncated in the middle. `link_share` is the fraction of the text inside links.
    """

    path: tuple[str, ...]
    text: str
    link_share: float


def split_blocks(html: str | None) -> list[Block]:
    """Return the visible text blocks in page order, with character references decoded and whitespace collapsed."""
    splitter = _BlockSplitter()
    for token in scan((html or "").removeprefix("\N{BYTE ORDER MARK}")):
        if isinstance(token, str):
            splitter.add_text(token)
        elif isinstance(token, StartTag):
            splitter.start_element(token.name, token.attributes)
        else:
            splitter.end_element(token.name)
    splitter.end_block()
    return splitter.blocks


class _Element(NamedTuple):
    tag: str
    path: tuple[str, ...]
    is_shown: bool
    block_depth: int


class _BlockSplitter:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_Element("", (), True, 0)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        # Stack index of the current block's lowest common ancestor, and its path when text was last added.
        self._holder, self._path = 0, ()

    def start_element(self, tag: str, attrs: dict[str, str]) -> None:
        is_block = tag not in INLINE_TAGS and tag not in HIDDEN_TAGS
        if is_block:
            self._close_implied(tag)
            if self._stack[-1].is_shown:
                self.end_block()
        if tag in VOID_TAGS:
            if tag == "br":
                self.add_text(" ")
            return
        parent = self._stack[-1]
        is_shown = (
            parent.is_shown
            and tag not in HIDDEN_TAGS
            and (tag in ("html", "body") or not _is_hidden(attrs))
        )
        block_depth = parent.block_depth if tag in INLINE_TAGS else len(self._stack)
        self._stack.append(
            _Element(tag, _child_path(parent.path, tag, attrs), is_shown, block_depth)
        )
        self._open[tag] += 1

    def end_element(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p" and self._stack[-1].is_shown:
            self.end_block()

    def add_text(self, data: str) -> None:
        if not self._stack[-1].is_shown or not data:
            return
        if not data.isspace():
            if not self._pieces:
                self._holder = len(self._stack) - 1
            self._path = self._stack[self._holder].path
        elif not self._pieces:
            return
        self._pieces.append(data)
        if self._open["a"]:
            self._linked += len(data.strip())

    def end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(self._path, text, min(self._linked / len(text), 1.0))
            )
            self._pieces, self._linked = [], 0

    def _close_implied(self, tag: str) -> None:
        while True:
            depth = self._stack[-1].block_depth
            enclosing_tag = self._stack[depth].tag
            if enclosing_tag not in ("p", "head") and tag not in _IMPLIED_END_TAGS.get(
                enclosing_tag, ()
            ):
                return
            while len(self._stack) > depth:
                self._pop()

    def _pop(self) -> str:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        self._holder = min(self._holder, len(self._stack) - 1)
        if element.is_shown and element.tag not in INLINE_TAGS:
            self.end_block()
        return element.tag


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or (
        "style" in attrs and _HIDDEN_STYLE.search(attrs["style"]) is not None
    )


def _child_path(
    path: tuple[str, ...], tag: str, attrs: dict[str, str]
) -> tuple[str, ...]:
    """Build a child element's path, omitting page-level wrappers such as the <form> that some sites use."""
    if tag in ("html", "body"):
        return path
    if tag in ("main", "article") and "form" in path:
        path = path[: path.index("form")]
    segments = [tag]
    for attribute in _NAMING_ATTRIBUTES:
        if value := attrs.get(attribute):
            names = (
                name
                for name in value.split()
                if not name.startswith(_MODIFIER_PREFIXES)
            )
            segments += (
                f".{part.lower()}"
                for name in names
                for part in _NAME_PART.findall(name)
            )
    path = tuple(dict.fromkeys((*path, *segments)))
    return (
        path
        if len(path) <= 2 * _PATH_END_LENGTH
        else path[:_PATH_END_LENGTH] + path[-_PATH_END_LENGTH:]
    )
