from collections import Counter

import pyarrow.parquet as pq
import pytest

from leeway.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    documents,
    has_clashing_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

DOC_COUNTS_BY_SOURCE = {"hot": 700, "warm": 211, None: 90, "rare": 2}
ROWS = [
    (doc_id, f"text {doc_id}", source)
    for doc_id, source in enumerate(Counter(DOC_COUNTS_BY_SOURCE).elements())
]


def make_documents_with_source(spark, rows: list[tuple]):
    return documents(spark, rows, "source string")


@pytest.fixture(scope="module")
def sharded(spark):
    return assign_shards(make_documents_with_source(spark, ROWS), 7)


def test_shards_are_balanced_and_stratified_with_contiguous_slots(sharded):
    rows = sharded.collect()
    assert_same_rows([row[:3] for row in rows], ROWS)
    for shard in range(7):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(
            range(len(shard_rows))
        ) and len(shard_rows) in (143, 144)
        counts = Counter(row.source for row in shard_rows)
        assert all(
            abs(counts[source] - size / 7) < 2
            for source, size in DOC_COUNTS_BY_SOURCE.items()
        )


def test_shard_assignment_depends_on_seed_but_not_partitioning(
    spark, sharded, as_if_large
):
    docs = make_documents_with_source(spark, ROWS[::-1]).repartition(5)
    assert_same_rows(assign_shards(docs, 7), sharded)
    assert (
        len(set(assign_shards(docs, 7, seed=1).collect()) & set(sharded.collect())) < 20
    )


def test_writes_each_shard_in_slot_order(sharded, tmp_path):
    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_texts = [
        text for file in files for text in pq.read_table(file)["text"].to_pylist()
    ]
    assert written_texts == [
        row.text for row in sharded.orderBy("shard", "slot").collect()
    ]


def test_assigns_shard_and_slot_to_edge_case_rows(spark):
    rows = [(None, None, None)] * 2 + [
        (1, "", "a"),
        (2, "same", "a"),
        (2, "same", "a"),
        (3, prose(0, 300_000), "b"),
    ]
    actual = assign_shards(
        with_conflicting_columns(
            make_documents_with_source(spark, rows).selectExpr("*", "'old' AS shard")
        ),
        24,
    ).collect()
    assert_same_rows([row[:3] for row in actual], rows)
    assert len({row.shard for row in actual}) == len(rows) and {
        row.slot for row in actual
    } == {0}
    assert all(map(has_clashing_columns, actual))


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(make_documents_with_source(spark, []), 3).collect() == []
