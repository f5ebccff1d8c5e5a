import random
from collections import Counter

import pytest

from leeway.llm.quality_rules import Rule, apply_rules
from tests.llm.corpus import (
    documents,
    has_clashing_columns,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, get_physical_plan

CLEAN_TEXT = " ".join(f"the {word}" for word in prose(0, 40).split())


def brute_force_text_stats(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é😀",
        "#",
        "<|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
    ]
    texts = [
        None,
        "",
        " ",
        "a",
        "a a a",
        "a a a a",
        "a a a a",
        prose(1, 200_000, vocabulary=60),
    ]
    rows = list(
        enumerate(
            texts
            + ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
        )
    )
    result_df = apply_rules(
        with_conflicting_columns(documents(spark, [*rows, (None, "no id")]))
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = result_df.collect()
    expected = [
        (doc_id, *brute_force_text_stats(text))
        for doc_id, text in [*rows, (None, "no id")]
    ]
    assert_same_rows([[row[column] for column in columns] for row in actual], expected)
    assert all(map(has_clashing_columns, actual))
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_each_rule_rejects_only_violating_text(spark):
    pairs = [f"the {word}" for word in prose(0, 40).split()]
    cases = [
        (CLEAN_TEXT, "en", []),
        (" ".join(pairs[:25]), "en", []),
        (" ".join(pairs[:25])[4:], "en", ["too_short"]),
        (None, None, ["too_short"]),
        (" ".join(pairs[:30] + pairs[:10]), "en", []),
        (" ".join(pairs[:29] + pairs[:10]), "en", ["repeated_phrases"]),
        (CLEAN_TEXT.replace("w", "w" * 30), "en", ["odd_word_length"]),
        (CLEAN_TEXT.replace("w", "#"), "en", ["symbols"]),
        (CLEAN_TEXT.replace("w", "ÉCOLES"), "en", ["capitals"]),
        (prose(1, 80), "en", ["no_stop_words"]),
        (prose(1, 80), "fi", []),
        (CLEAN_TEXT + "\nok" * 7, "en", ["repeated_lines"]),
        ("\n".join(f"• {pair}longer" for pair in pairs), "en", ["bullet_lines"]),
        ("... \n".join(pairs), "en", ["unfinished_lines"]),
    ]
    docs = documents(
        spark,
        [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(cases)],
        "lang string",
    )
    actual = apply_rules(docs).orderBy("doc_id").collect()
    assert [(row.failed_rules, row.kept) for row in actual] == [
        (failed, not failed) for _, _, failed in cases
    ]


def test_rules_are_configurable(spark):
    docs = documents(spark, [(1, "one two"), (2, "one two three")])
    assert_same_rows(
        apply_rules(docs, [Rule("long", "n_words", at_most=2)])
        .filter("kept")
        .select("doc_id"),
        [(1,)],
    )
    assert apply_rules(docs, []).filter("kept").count() == 2
    with pytest.raises(ValueError, match="n_vowels"):
        apply_rules(docs, [Rule("odd", "n_vowels")])


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(documents(spark, [])).collect() == []
