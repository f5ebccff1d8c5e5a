"""Flag low-quality documents using threshold rules compiled into a single projection of built-in functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from leeway.llm.rows import ShieldedTable
from leeway.llm.words import NON_WHITESPACE, WHITESPACE, split_on_whitespace


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count, or on its ratio ``per`` another count. Documents outside the bounds fail."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Check for a violation. Return null (not a failure) if the count does not apply or the ratio is undefined."""
        value = (
            try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return (value < lit(self.at_least)) | (value > lit(self.at_most))


BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("odd_word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("capitals", "n_capitals", per="word_chars", at_most=0.4),
    Rule("no_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.7),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("unfinished_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)

COUNT_COLUMNS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_capitals", "n_stop_words", "n_lines", "n_bullet_lines", "n_ellipsis_lines"),
)

# The most common function words per language. Documents in other languages are exempt from the stop-word rule.
STOP_WORDS = {
    "de": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to a in is that it for with as was on be by at this are from have",
    "es": "de la que el en y a los del se las por un para con no una su al lo",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec",
}


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` for each ``text``, the names of its ``failed_rules``, and ``kept`` (no rule failed).

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered
    by a trigram that occurs more than once. If there is a ``lang`` column, ``n_stop_words`` is null for languages not
    in ``STOP_WORDS``. A null text is treated as empty. Each row is evaluated independently, without truncation or a
    shuffle, so ids, duplicates and empty input need no special handling. Other columns pass through, unless an output
    column has the same name.
    """
    if unknown_counts := {
        name for rule in rules for name in (rule.count, rule.per or rule.count)
    } - set(COUNT_COLUMNS):
        raise ValueError(f"no such counts: {', '.join(sorted(unknown_counts))}")
    has_lang_col = "lang" in docs.columns
    shielded = ShieldedTable(docs, "text", *["lang"] * has_lang_col)
    is_supported_lang = col("lang").isin(*STOP_WORDS) if has_lang_col else lit(True)

    def evaluate_rules(counts: Column) -> Column:
        failures = array(
            *[when(rule.is_broken(counts), rule.name) for rule in rules]
        ).cast("array<string>")
        return struct(
            counts.alias("counts"), array_compact(failures).alias("failed_rules")
        )

    rule_results = _let(
        _text_counts(coalesce(col("text").cast("string"), lit("")), is_supported_lang),
        evaluate_rules,
    )
    # Emit the results through a generator so they are computed once, even if a caller both filters on and selects them.
    df = shielded.rows.select("*", inline(array(rule_results)))
    df = df.select("*", "counts.*", (size("failed_rules") == 0).alias("kept"))
    return shielded.restore(df, *COUNT_COLUMNS, "failed_rules", "kept")


def _text_counts(text: Column, is_supported_lang: Column) -> Column:
    stop_word_text = " ".join(STOP_WORDS.values())
    stop_words = sorted({*stop_word_text.split(), *stop_word_text.title().split()})

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(text) - parts["spaces"],
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": when(
                is_supported_lang,
                size(F.filter(words, lambda word: word.isin(stop_words))),
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(f"^{WHITESPACE}*[-*•‣◦]"))
            ),
            "n_ellipsis_lines": size(
                F.filter(
                    lines, lambda line: _ends_with(line, "...") | _ends_with(line, "…")
                )
            ),
        }
        return struct(
            *[counts[name].cast("long").alias(name) for name in COUNT_COLUMNS]
        )

    def build_text_parts(tokens: Column) -> Column:
        words = array_remove(tokens, "")
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE))
        return struct(
            words.alias("words"),
            lines.alias("lines"),
            (size(tokens) - 1).alias("spaces"),
        )

    return _let(_let(split_on_whitespace(text), build_text_parts), compute_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting makes duplicates adjacent. Truncated hashes are sorted first, so only trigrams with matching hashes need to
    be sorted as strings.
    """
    start_mask = (1 << 31) - 1

    def get_trigram(start: Column) -> list[Column]:
        return [get(words, start), get(words, start + 1), get(words, start + 2)]

    def encode_key(start: Column) -> Column:
        return (
            xxhash64(*get_trigram(start))
            .bitwiseAND(~start_mask)
            .bitwiseOR(start.cast("long"))
        )

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(start_mask).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("phrase"), start.alias("start")
        )

    keys = transform(sequence(lit(0), size(words) - 3), encode_key)
    candidates = _filter_duplicates_by_key(
        keys, lambda key: key.bitwiseAND(~start_mask)
    )
    starts = _filter_duplicates_by_key(
        transform(candidates, decode_key), lambda candidate: candidate["phrase"]
    )["start"]
    positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return when(size(words) > 3, size(array_distinct(positions))).otherwise(0)


def _filter_duplicates_by_key(
    items: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. The key must be a prefix of the item's sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, idx: Column) -> Column:
            prev_key, next_key = (
                key_func(get(sorted_items, idx + offset)) for offset in (-1, 1)
            )
            return (key_func(item) == prev_key) | (key_func(item) == next_key)

        return F.filter(sorted_items, has_duplicate)

    return _let(sort_array(items), keep_duplicates)


def _ends_with(line: Column, suffix: str) -> Column:
    return rtrim(line, lit(" \t\r")).endswith(suffix)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``; Spark does not reuse subexpressions across lambda calls."""
    return transform(array(value), func)[0]
