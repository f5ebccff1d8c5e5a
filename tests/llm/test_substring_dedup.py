import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from leeway.llm.lempel_ziv import ReferenceIndex, suffix_array
from leeway.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    has_clashing_columns,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, get_physical_plan


def brute_force_substring_dedup(rows: list[tuple], ngram_size: int = 13) -> list[tuple]:
    def get_ngrams(text: str | None) -> list[tuple]:
        tokens = words(text)
        return [
            tuple(tokens[start : start + ngram_size])
            for start in range(len(tokens) - ngram_size + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_ids.update(dict.fromkeys(get_ngrams(text), doc_id))
    results = []
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(ngram_size)
        }
        remaining_words = [
            word
            for position, word in enumerate(words(text))
            if position not in removed_positions
        ]
        results.append(
            (
                doc_id,
                len(words(text)),
                len(removed_positions),
                " ".join(remaining_words),
            )
        )
    return results


def summarise_rows(rows: list) -> list[tuple]:
    assert all(sum(span.length for span in row.spans) == row.n_removed for row in rows)
    return [
        (row.doc_id, row.n_words, row.n_removed, " ".join(words(row.text)))
        for row in rows
    ]


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 3]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=70), min_size=1, max_size=4),
    st.text("ab", max_size=70),
    st.integers(0, 4),
)
def test_each_factor_is_the_longest_match_in_an_earlier_document(corpus, text, doc_id):
    def to_symbols(chars: str) -> np.ndarray:
        return np.array([ord(char) for char in chars], np.int64)

    text, expected, start = text + corpus[0], [], 0
    while start + 3 <= len(text):
        stops = [
            stop
            for stop in range(start + 3, len(text) + 1)
            if text[start:stop] in " ".join(corpus[:doc_id])
        ]
        expected += [(start, stop) for stop in stops[-1:]]
        start = stops[-1] - 2 if stops else start + 1
    reference = ReferenceIndex(
        to_symbols("".join(corpus)),
        np.array([len(doc) for doc in corpus]),
        np.arange(len(corpus)),
    )
    assert list(reference.long_factors(to_symbols(text), doc_id, 3)) == expected


def test_near_duplicates_and_shared_passages_match_brute_force_across_blocks(spark):
    base_text = prose(1, 300)
    boilerplate = prose(2, 55)
    texts = [
        *[apply_random_edits(base_text, seed, seed % 9) for seed in range(40)],
        *[
            f"{prose(10 + seed, 20)}\n{boilerplate}\n{prose(90 + seed, seed)}"
            for seed in range(60)
        ],
        *[prose(200 + seed, 400, vocabulary=2) for seed in range(20)],
        *["la " * count for count in (12, 13, 14, 500)],
    ]
    rows = [(index * 7919 % 1009 - 500, text) for index, text in enumerate(texts)]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), block_bytes=10_000
    )
    assert_same_rows(
        summarise_rows(deduplicated_df.collect()), brute_force_substring_dedup(rows)
    )
    assert get_physical_plan(deduplicated_df).count("ReusedExchange") == 3


def test_removes_duplicate_across_factor_boundary_and_preserves_whitespace(spark):
    rows = [
        (1, "a b c d"),
        (2, "c d e"),
        (3, " x\ty a b c d e  z\n"),
        (4, "p\nq a b c\n"),
        (5, "r s t r s t"),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(
            documents(spark, rows), min_words=3
        ).collect()
    }
    assert [rows_by_id[doc_id].text for doc_id in range(1, 6)] == [
        "a b c d",
        "c d e",
        " x\ty z\n",
        "p\nq",
        "r s t r s t",
    ]
    assert rows_by_id[3].spans == [(2, 5)]


def test_handles_edge_case_rows(spark):
    text, long_text = prose(3, 20), prose(4, 300_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (None, text),
            (None, None),
            (5, text),
            (5, text),
            (5, f"{text} more"),
        ],
        *[
            (6, text),
            (7, text.upper()),
            (8, long_text),
            (9, f"é {long_text[-200:]} 😀"),
            (10, apply_random_edits(long_text, 0, 20)),
        ],
    ]
    deduplicated = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_same_rows(summarise_rows(deduplicated), brute_force_substring_dedup(rows))
    assert [row.text for row in deduplicated if row.doc_id == 1] == [None]
    assert all(map(has_clashing_columns, deduplicated))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
