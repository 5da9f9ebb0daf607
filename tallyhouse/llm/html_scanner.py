"""Single-pass HTML tokenizer that tolerates malformed markup.

As in a browser, an unclosed tag, quote or comment extends to the end of the page, so no input is rescanned. The
standard library parser instead restarts at every `<` and can take hours on a single malformed page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?:
        (?P<closing>/?) (?P<name>[A-Za-z][^\s/>]*+)
        (?P<attributes>(?: [^>=/]++ | /(?!>) | =\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+) )*+)
        (?P<empty>/?) >?
      | !--(?: -?> | .*?(?:--!?>|\Z) )
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
# Raw text elements: everything up to the matching end tag is treated as text.
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}[\s/>]", re.ASCII | re.IGNORECASE)
    for name in ("script", "style", "textarea", "title")
}
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class StartTag(NamedTuple):
    name: str
    attributes: dict[str, str]


class EndTag(NamedTuple):
    name: str


def scan(html: str) -> Iterator[StartTag | EndTag | str]:
    """Yield tags with lowercased names and the decoded text between them, skipping comments and declarations."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield _decode_char_refs(html[pos : match.start()])
        pos = match.end()
        closing, name, attributes, self_closing = match.groups()
        if not name:
            continue
        name = name.lower()
        if not closing:
            yield StartTag(name, _parse_attributes(attributes) if attributes else {})
        if closing or self_closing:
            yield EndTag(name)
        elif name in _RAW_TEXT_ENDS:
            end_match = _RAW_TEXT_ENDS[name].search(html, pos)
            start = pos
            pos = end_match.start() if end_match else len(html)
            yield html[start:pos]
    if pos < len(html):
        yield _decode_char_refs(html[pos:])


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate name."""
    return {
        name.lower(): _decode_char_refs("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


def _decode_char_refs(text: str) -> str:
    # Python's int conversion limit rejects references with thousands of digits. Browsers render them as U+FFFD.
    return (
        unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
