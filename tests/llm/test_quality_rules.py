from __future__ import annotations

import random
from collections import Counter

import pytest

from tallyhouse.llm.quality_rules import (
    BASE_POLICY,
    PROSE_POLICY,
    RULES,
    Policy,
    compute_rule_ablations,
    apply_policy,
    evaluate_rules,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def faulty_texts() -> dict[str, str]:
    """Return sample texts keyed by the comma-separated names of the rules they fail."""
    words = generate_words(random.Random(1), 100)
    return {
        "": " ".join(words),
        "too_few_words": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:20]),
        "many_symbols": " ".join(words) + " " + "#" * 11,
        "repeated_lines": " ".join(words) + "\nagain" * 4,
        "short_words": " ".join(word[0] for word in words),
        "long_words": " ".join(word * 4 for word in words),
        "few_letters": " ".join(f"{word}12345" for word in words),
        "mostly_capitals": " ".join(words).upper(),
        "bullet_lines": "\n".join(f" - {word}" for word in words),
        "trailing_ellipses": "\n".join(f"{word}… " for word in words),
        "too_few_words,mostly_capitals": "BUY THIS NOW",
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "b",
        "a b",
        "😀é",
        "#|",
        "\xa0",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\t\x0b\x0c",
    ]
    texts = [
        None,
        "",
        " \n \n",
        "x " * 8,
        "x " * 9,
        " ".join(generate_words(rng, 60_000) * 2),
    ]
    texts += (
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) * rng.randint(1, 3)
        for _ in range(150)
    )
    texts += (" ".join(rng.choices("ab", k=rng.randint(8, 70))) for _ in range(150))
    results = collect_by_id(
        evaluate_rules(
            with_conflicting_columns(documents(spark, list(enumerate(texts))))
        )
    )
    assert [
        tuple(results[doc_id][name] for name in BASE_METRICS)
        for doc_id in range(len(texts))
    ] == list(map(measured, texts))


def test_each_rule_flags_its_violation_and_duplicate_rows_get_same_result(
    spark, faulty_texts
):
    rows = [(None, text) for text in faulty_texts.values()] * 2
    results_df = apply_policy(evaluate_rules(documents(spark, rows))).select(
        "failed_rules", "kept", "policy"
    )
    assert sorted(results_df.collect()) == sorted(
        (failed, not failed, "prose-1") for failed in list(faulty_texts) * 2
    )


def test_thresholds_are_exclusive(spark):
    words = [f"word{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(85)]
    texts = [
        " ".join(words[:20]),
        " ".join(words + words[:15]),
        " ".join(words[:84] + words[:15]),
    ]
    results = collect_by_id(
        apply_policy(
            evaluate_rules(documents(spark, list(enumerate(texts)))), BASE_POLICY
        )
    )
    assert [results[doc_id].kept for doc_id in range(3)] == [True, True, False]


@pytest.mark.parametrize("policy", [BASE_POLICY, PROSE_POLICY])
def test_ablations_predict_effect_of_toggling_each_rule(spark, faulty_texts, policy):
    results_df = evaluate_rules(
        documents(spark, list(enumerate(list(faulty_texts.values()) * 3)))
    )
    rows = results_df.collect()
    report = collect_by_id(compute_rule_ablations(results_df, policy), "rule")
    for rule in RULES:
        toggled_mask = policy.mask ^ 1 << rule.bit
        changed_rows = [
            row
            for row in rows
            if bool(row.failure_bits & policy.mask)
            != bool(row.failure_bits & toggled_mask)
        ]
        ablation = report[rule.name]
        assert ablation.in_policy == (rule.name in policy.rules)
        assert ablation.failing == sum(row.failure_bits >> rule.bit & 1 for row in rows)
        assert (ablation.decisive, ablation.decisive_words) == (
            len(changed_rows),
            sum(row.n_words for row in changed_rows),
        )
    assert (
        report["mostly_capitals"].fails_with,
        report["mostly_capitals"].implies,
    ) == (1, 0)


def test_handles_empty_table_and_rejects_unknown_rule(spark):
    assert compute_rule_ablations(evaluate_rules(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="no_such_rule"):
        Policy("broken", ("no_such_rule",))
