"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import math
import random
import re

from tallyhouse.llm.sanitisation import (
    DisclosurePolicy,
    revealing_terms,
    sanitise,
    find_sensitive_spans,
)
from tests.llm.corpus import collect_by_id, documents, with_conflicting_columns

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def listed(row, terms: bool = False) -> list[tuple]:
    return [
        (span.kind, span.start, span.end)
        for span in row.spans
        if (span.kind == "term") == terms
    ]


def test_identifier_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = "a@b.example|x.y_z|@|.|-| | |\n|😀|é|+|256|0007"
    fragments += "|+1 (555) 010-0199|10.0.0.255|4111 1111 1111 1111|+30569309025904"
    texts = [
        None,
        "",
        "a@b.cd_e@f.gh",
        "1.2.3.4.5.6.7.8",
        "1 4111111111111111",
        "999.1.1.1.1",
    ]
    texts += (
        "".join(rng.choices(fragments.split("|"), k=rng.randint(1, 14)))
        for _ in range(600)
    )
    results = collect_by_id(
        find_sensitive_spans(documents(spark, list(enumerate(texts))))
    )
    assert [listed(results[doc_id]) for doc_id in range(len(texts))] == list(
        map(plain_spans, texts)
    )
    for row in results.values():
        assert not any(
            t[1] < i[2] and i[1] < t[2]
            for t in listed(row, terms=True)
            for i in listed(row)
        )


def test_handles_long_character_runs_and_many_identifiers(spark):
    texts = [
        "1 " * 100_000,
        "a" * 400_000 + " @",
        "a@b" + ".c" * 100_000,
        "7" * 300_000 + ".1",
        "é 1.2.3.4" * 20_000,
    ]
    results = collect_by_id(
        find_sensitive_spans(documents(spark, list(enumerate(texts))))
    )
    assert [len(listed(results[doc_id])) for doc_id in range(5)] == [0, 0, 1, 0, 20_000]
    assert listed(results[4])[-1] == ("ip", 179_993, 180_000)


def test_identifying_terms_are_generalised_or_redacted_in_all_documents(big_spark):
    identifying_texts = [
        "Write to Zyxwort at zw@a.example about the quillmaker shop",
        "The quillmaker Zyxwort reads ZW@A.example daily",
        "Ask the quillmaker or Zyxwort: zw@a.example",
        *(
            f"Order {chr(97 + n)} went to the quillmaker Zyxwort, zw@a.example"
            for n in range(17)
        ),
        "😀 ZYXWORT, not Zyxworts",
    ]
    duplicate_texts = ["Kept vornish at 10.0.0.1"] * 5
    neutral_template = (
        "Write to ask about the quiet shop, or order at {}; it went daily, reads"
    )
    neutral_texts = [neutral_template.format(chr(97 + n % 26)) for n in range(300)]
    rows = [
        *enumerate(identifying_texts + duplicate_texts + neutral_texts),
        (0, identifying_texts[0]),
        (None, identifying_texts[0]),
        (-1, None),
    ]
    docs_df = with_conflicting_columns(documents(big_spark, rows))

    assert "vornish" in collect_by_id(revealing_terms(docs_df), "term")
    policy = DisclosurePolicy(min_contexts=2)
    terms = collect_by_id(revealing_terms(docs_df, policy), "term")
    assert {term: row.replacement for term, row in terms.items()} == {
        "zyxwort": "[REMOVED]",
        "quillmaker": "qu*",
    }
    entity_prior = 20 / 327
    assert math.isclose(
        terms["zyxwort"].disclosure,
        math.log(20 / 21 / entity_prior) / -math.log(entity_prior),
    )

    sanitised_df = sanitise(docs_df, policy)
    assert sanitised_df.dtypes == docs_df.dtypes
    texts = dict(sanitised_df.select("doc_id", "text").collect())
    assert texts[0] == "Write to [REMOVED] at [EMAIL] about the qu* shop"
    assert [texts[n] for n in (20, 21, 26, -1)] == [
        "😀 [REMOVED], not Zyxworts",
        "Kept vornish at [IP]",
        neutral_texts[0],
        None,
    ]


def test_detects_names_at_any_position_in_entity_documents(spark):
    texts = [
        "Zyxwort paid 25 with 4111 1111 1111 1111",
        "Vornish" + " paid" * 40 + " 10.0.0.1",
    ]
    texts += [
        "Quillby paid with quillby@a.example",
        "paid with quillby@b.example",
        *["She paid 25 with cash"] * 20,
    ]
    terms_df = revealing_terms(documents(spark, list(enumerate(texts)))).select(
        "term", "disclosure"
    )
    assert dict(terms_df.collect()) == {"zyxwort": 1.0, "vornish": 1.0, "quillby": 1.0}


def test_context_window_spans_ten_words_including_other_numbers(spark):
    texts = [
        f"{verb}{' it' * 6} 25 for Zyxwort 4111 1111 1111 1111"
        for verb in ("paid", "sent")
    ]
    texts += [f"{verb}{' it' * 7} 25 for Vornish 10.0.0.1" for verb in ("paid", "sent")]
    docs_df = documents(spark, list(enumerate(texts + ["paid for it, sent 25"] * 20)))
    assert set(
        collect_by_id(
            revealing_terms(docs_df, DisclosurePolicy(min_contexts=2)), "term"
        )
    ) == {"zyxwort"}


def test_overlapping_identifiers_are_masked_once(spark):
    assert (
        sanitise(documents(spark, [(1, "call +30569309025904 now")])).first().text
        == "call [PHONE] now"
    )


def test_long_contact_list_is_fully_sanitised(spark):
    entries = (
        f"😀 Name{chr(0x4E00 + number)} is at u{number}@a.example"
        for number in range(20_000)
    )
    rows = [(1, "\n".join(entries)), (2, "It is at a place, for example")]
    assert collect_by_id(sanitise(documents(spark, rows)))[1].text == "\n".join(
        ["😀 [REMOVED] is at [EMAIL]"] * 20_000
    )
