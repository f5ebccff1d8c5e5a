from collections import Counter, defaultdict

import pytest

from leeway.llm.mixing import SourceMixture, round_robin_weights, golden_ratio_stride
from leeway.session import create_small_dataframe
from tests.llm.corpus import (
    documents,
    has_clashing_columns,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, get_physical_plan

WORD_COUNTS_BY_SOURCE = {"B": 1000, "a": 10_000, "é": 8000, None: 3000}
ROWS = [
    (1000 * source_index + doc_index, prose(doc_index, 100), source)
    for source_index, (source, word_count) in enumerate(WORD_COUNTS_BY_SOURCE.items())
    for doc_index in range(word_count // 100)
]


def make_documents_with_source(spark, rows: list[tuple]):
    return documents(spark, rows, "source string")


@pytest.fixture(scope="module")
def mix(spark) -> SourceMixture:
    docs = make_documents_with_source(spark, ROWS)
    return SourceMixture(
        docs, round_robin_weights(docs, (5, 2, 1)), budget=1.5, block_words=64
    )


@pytest.fixture(scope="module")
def schedule(mix) -> list:
    return mix.schedule().orderBy("slot", "offset").collect()


def test_redistributes_source_shortfall_and_meets_targets(mix):
    targets = {"B": 2000, None: 6000, "a": 25_000 * 2 / 3, "é": 25_000 / 3}
    usage_df, sampled_words = mix.usage(), Counter()
    for row in usage_df.collect():
        assert (row.source_size, row.target) == (
            WORD_COUNTS_BY_SOURCE[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.size <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == {
        source: round(target) for source, target in targets.items()
    }
    assert not any(
        operator in get_physical_plan(usage_df)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_slots_are_full_blocks_and_every_prefix_preserves_source_proportions(schedule):
    slot_sizes, source_by_slot = Counter(), {}
    for piece in schedule:
        assert (
            piece.offset == slot_sizes[piece.slot]
            and source_by_slot.setdefault(piece.slot, piece.source) == piece.source
        )
        slot_sizes[piece.slot] += piece.length
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    assert sum(size != 64 for size in slot_sizes.values()) <= len(WORD_COUNTS_BY_SOURCE)
    totals = Counter(source_by_slot.values())
    running_counts = Counter()
    for slot, source in source_by_slot.items():
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - (slot + 1) * total / len(source_by_slot)) < 3
            for name, total in totals.items()
        )


def test_schedule_is_independent_of_row_order_and_partitioning(
    spark, schedule, as_if_large
):
    docs = make_documents_with_source(spark, ROWS[::-1]).repartition(5)
    weights = create_small_dataframe(
        spark, zip(WORD_COUNTS_BY_SOURCE, (5, 2, 1, 5)), "source string, weight long"
    )
    assert_same_rows(
        SourceMixture(docs, weights, budget=1.5, block_words=64).schedule(), schedule
    )


def test_edge_case_documents_are_repeated_truncated_or_dropped(spark):
    long_text = "first\n\tsecond  " + prose(0, 199_998)
    rows = [
        *[
            (1, None, "a"),
            (2, " ", "a"),
            (None, "no id", "a"),
            (3, "said twice", "a"),
            (3, "said twice", "a"),
        ],
        *[(4, long_text, None), (5, "without a weight here", "b"), (6, "", "c")],
    ]
    weights = create_small_dataframe(
        spark,
        [("a", 1.0), (None, 1.0), ("b", None), ("c", 1.0)],
        "source string, weight double",
    )
    mixed_rows = (
        SourceMixture(
            with_conflicting_columns(make_documents_with_source(spark, rows)),
            weights,
            budget=0.5,
        )
        .documents()
        .collect()
    )
    texts_by_id = defaultdict(list)
    for row in mixed_rows:
        texts_by_id[row.doc_id].append(row.text)
    (truncated_text,) = texts_by_id.pop(4)
    assert texts_by_id == {None: ["no id"] * 2, 3: ["said twice"] * 4}
    assert (
        long_text.startswith(f"{truncated_text} ")
        and len(words(truncated_text)) == 100_005 - 12
    )
    assert all(map(has_clashing_columns, mixed_rows))


def test_empty_input_returns_empty_mixture(spark):
    docs = make_documents_with_source(spark, [])
    assert SourceMixture(docs, round_robin_weights(docs, (1,))).usage().collect() == []


@pytest.mark.parametrize("points", [1, 2, 3, 10, 360, 30_030])
def test_golden_ratio_stride_visits_every_point(points):
    stride = golden_ratio_stride(points)
    assert {slot * stride % points for slot in range(points)} == set(range(points))
