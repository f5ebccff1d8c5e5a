import math
import random
from collections import Counter, defaultdict

import pytest

from leeway.llm.kneser_ney import (
    discounts,
    fit_language_model,
    log_probabilities,
    perplexities,
)
from leeway.llm.perplexity_filter import filter_by_perplexity, language_quantiles
from leeway.session import create_small_dataframe
from tests.llm.corpus import documents, with_conflicting_columns, words
from tests.support import assert_same_rows

EDGE, RARE = "<edge>", "<rare>"


def generate_markov_text(seed: int, length: int) -> str:
    """Generate synthetic text in which each word is usually followed by one of three successors."""
    rng, word_ids = random.Random(seed), [0]
    while len(word_ids) < length:
        successor = (7 * word_ids[-1] + rng.randrange(3)) % 150
        word_ids.append(
            successor if rng.random() < 0.9 else int(rng.paretovariate(0.3))
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


class ReferenceLanguageModel:
    """Reference Kneser-Ney trigram model, implemented directly from the recursive definition."""

    def __init__(self, texts: list[str | None]):
        word_counts = Counter(word for text in texts for word in words(text))
        self.known = {word for word, count in word_counts.items() if count > 1}
        self.rare_types = max(len(word_counts) - len(self.known), 1)
        counts = Counter(trigram for text in texts for trigram in self.trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in 3, 2, 1:
            counts_of_counts = Counter(counts.values())
            self.discounts[order] = discounts(
                counts_of_counts[count] for count in range(1, 5)
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text: str | None) -> list[tuple]:
        tokens = [
            EDGE,
            EDGE,
            *[word if word in self.known else RARE for word in words(text)],
            EDGE,
        ]
        return list(zip(tokens, tokens[1:], tokens[2:])) if words(text) else []

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.known) + 2)
        if not (successor_counts := self.followers.get(ngram[:-1])):
            return self.probability(ngram[1:])
        order_discounts = self.discounts[len(ngram)]
        count = successor_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            order_discounts[min(successor_count, 3)]
            for successor_count in successor_counts.values()
        )
        return (
            count
            - order_discounts[min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / sum(successor_counts.values())

    def perplexity(self, text: str) -> float:
        ngrams = self.trigrams(text)
        log_probs = [
            math.log(
                self.probability(ngram) / (self.rare_types if ngram[-1] == RARE else 1)
            )
            for ngram in ngrams
        ]
        return math.exp(-sum(log_probs) / len(log_probs))


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts([100, 50, 20, 10]).tolist() == pytest.approx([0, 0.5, 1.4, 2])
    assert (
        discounts([5, 0, 0, 0]).tolist()
        == discounts([1, 1, 9, 0]).tolist()
        == [0, 0.5, 1, 1.5]
    )


def test_sharded_scores_match_reference_model(spark):
    trusted = [None, "", *[generate_markov_text(seed, 1 + seed) for seed in range(80)]]
    reference = ReferenceLanguageModel(trusted)
    for context in (EDGE, EDGE), ("w0", "w1"), ("w1", RARE), ("w5", "w5"):
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.known, RARE, EDGE]
        ) == pytest.approx(1)
    texts = [
        *[generate_markov_text(100 + seed, 60) for seed in range(8)],
        trusted[-1],
        "w0",
        "never seen before",
        "w0 " * 300,
    ]
    model = fit_language_model(documents(spark, enumerate(trusted)), shard_words=300)
    actual = perplexities(
        log_probabilities(
            documents(spark, enumerate(texts)), model, passes=2, lane_words=50
        )
    )
    expected = [
        (doc_id, len(words(text)) + 1, reference.perplexity(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(actual, expected, tolerance=1e-5)


@pytest.mark.parametrize(
    "trusted",
    [
        ["each word once"],
        ["no rare word"] * 2,
        [generate_markov_text(0, 90)] * 5 + [generate_markov_text(1, 90)],
    ],
)
def test_counts_duplicate_texts_and_handles_empty_known_or_rare_vocabulary(
    spark, trusted
):
    texts = [trusted[0], trusted[-1], "no word seen"]
    model = fit_language_model(documents(spark, enumerate(trusted)))
    reference = ReferenceLanguageModel(trusted)
    actual = perplexities(
        log_probabilities(documents(spark, enumerate(texts)), model, passes=1)
    )
    expected = [
        (doc_id, len(words(text)) + 1, reference.perplexity(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(actual, expected, tolerance=1e-5)


def test_large_vocabulary_has_no_id_collisions(spark):
    # Synthetic texts with no words in common, each included twice. At this vocabulary size, three word IDs overflow 64 bits.
    num_texts, length = 2700, 1000
    text_expr = f"array_join(transform(sequence(1, {length}), place -> hex(id % {num_texts} * {length} + place)), ' ') AS text"
    trusted_df = spark.range(2 * num_texts).selectExpr("id AS doc_id", text_expr)
    model = fit_language_model(trusted_df)
    assert model.vocabulary.size == num_texts * length
    actual = perplexities(
        log_probabilities(trusted_df.filter(f"doc_id < {num_texts}"), model, passes=1)
    )
    # Each word gets probability 1/2 from its trigram and 1/4 from its bigram; the texts' first words split that mass.
    expected = 4 / 3 * num_texts ** (1 / (length + 1))
    assert [row.perplexity for row in actual.collect()] == pytest.approx(
        [expected] * num_texts, rel=1e-5
    )


def test_rejects_shuffled_text_and_handles_edge_case_rows(spark):
    valid_rows = [
        (seed, generate_markov_text(seed, 150), ["en", None][seed % 2])
        for seed in range(180)
    ]
    rng = random.Random(0)
    shuffled_rows = [
        (200 + seed, " ".join(rng.sample(text.split(), 150)), lang)
        for seed, text, lang in valid_rows[:20]
    ]
    edge_case_rows = [
        (300, None, "en"),
        (301, " ", "xx"),
        (None, "w0", "en"),
        *[(302, generate_markov_text(0, 200_000), "de")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, valid_rows + shuffled_rows + edge_case_rows, "lang string")
    )
    actual = filter_by_perplexity(docs, docs.filter("doc_id < 120")).collect()
    assert sorted(row.doc_id for row in actual if row.kept) == [*range(180), 302, 302]
    assert {row.doc_id for row in actual if row.perplexity is None} == {
        300,
        301,
        None,
    } and len(actual) == 205
    scores = {row.doc_id: row.perplexity for row in actual}
    trusted_mean, held_out_mean = (
        sum(scores[doc_id] for doc_id in ids) / len(ids)
        for ids in (range(120), range(120, 180))
    )
    assert trusted_mean == pytest.approx(held_out_mean, rel=0.1)


def test_thresholds_are_exact_per_language_and_keep_ties(spark):
    rows = (
        [("en", float(value)) for value in range(1, 11)]
        + [(None, 5.0)] * 4
        + [(None, 9.0), ("xx", None)]
    )
    thresholds = language_quantiles(
        create_small_dataframe(spark, rows, "lang string, perplexity double"), 0.7
    )
    assert_same_rows(thresholds, [("en", 7.0), (None, 5.0)])


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text", "en"), (2, "any other text", "en")]]
)
def test_keeps_all_rows_when_trusted_corpus_is_empty(spark, rows):
    actual = filter_by_perplexity(
        documents(spark, rows, "lang string"), documents(spark, []), 0.5, folds=1
    )
    assert [row.kept for row in actual.collect()] == [True] * len(rows)
