"""Tests for the HTML scanner on synthetic markup, much of it deliberately malformed."""

from __future__ import annotations

import time

import pytest

from tallyhouse.llm.html_blocks import split_blocks
from tallyhouse.llm.html_scanner import EndTag, StartTag, scan


@pytest.mark.parametrize(
    "html, tokens",
    [
        ("a &lt; b < c &#x41;", ["a < b < c A"]),
        (
            "<P ID=x id=y hidden title = 'a>b&amp;'>",
            [StartTag("p", {"id": "x", "hidden": "", "title": "a>b&"})],
        ),
        (
            "<a href=/it's/>x</A >",
            [StartTag("a", {"href": "/it's/"}), "x", EndTag("a")],
        ),
        (
            '<script src="s"/>x',
            [StartTag("script", {"src": "s"}), EndTag("script"), "x"],
        ),
        (
            "<style></p><!--</styles></STYLE>x",
            [StartTag("style", {}), "</p><!--</styles>", EndTag("style"), "x"],
        ),
        (
            "<!DOCTYPE html>a<!-->b<!-- <p> -- > -->c<?xml?>d<![if x]>e</>f",
            list("abcdef"),
        ),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=[
        "text",
        "attributes",
        "unquoted",
        "self-closed",
        "raw text",
        "comments",
        "endless number",
    ],
)
def test_tokenizes_tags_and_text(html, tokens):
    assert list(scan(html)) == tokens


@pytest.mark.parametrize(
    "opening",
    ["<a ", "<a", '<a b="', "<a b= ", "<!--", "</", "<?", "<!", "<script></scr"],
)
def test_unclosed_markup_scans_in_linear_time_and_preserves_preceding_text(opening):
    start_time = time.process_time()
    blocks = split_blocks("<p>Kept.</p>" + opening * (1_000_000 // len(opening)))
    assert [block.text for block in blocks] == ["Kept."]
    assert time.process_time() - start_time < 10
