import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leeway.errors import MissingInputError
from leeway.llm.links import connected_components
from leeway.llm.parcels import decode_payloads, make_records, encode_payloads
from leeway.llm.rows import ShieldedTable, staged
from leeway.llm.words import WordOffsets
from leeway.session import create_small_dataframe
from tests.llm.corpus import find_connected_components, words
from tests.support import get_physical_plan

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x0c\r\x00\xa0é😀", max_size=90), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_hashes_match_only_for_equal_words(texts):
    texts = [*texts, "a" * 47, "a" * 48, "a" * 49, "a" * 48 + "b", "a" * 49]
    offsets = WordOffsets(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in words(text)]
    assert [word.decode() for word in offsets.spelled().to_pylist()] == expected
    assert offsets.counts.tolist() == [len(words(text)) for text in texts]
    assert (
        len(set(zip(expected, offsets.hashes())))
        == len(set(expected))
        == len(set(offsets.hashes()))
    )


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_windows_do_not_cross_document_boundaries(texts, keep_short):
    expected = [
        (row, tuple(tokens[start : start + 3]))
        for row, tokens in enumerate(map(words, texts))
        for start in range(max(len(tokens) - 2, keep_short and bool(tokens)))
    ]
    rows, _, hashes = WordOffsets(pa.array(texts, pa.string())).windows(3, keep_short)
    assert rows.tolist() == [row for row, _ in expected]
    ngrams = [ngram for _, ngram in expected]
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300))))
def test_payload_round_trip_preserves_records_and_order_per_target(pairs):
    dtype = np.dtype([("number", "<i8"), ("target", "<u4")])
    records = make_records(
        dtype,
        number=[number for number, _ in pairs],
        target=[target for _, target in pairs],
    )
    payloads = encode_payloads(records, records["target"])
    assert payloads["target"].to_pylist() == sorted({target for _, target in pairs})
    assert decode_payloads(payloads, dtype).tolist() == sorted(
        pairs, key=lambda pair: pair[1]
    )


def test_connected_components_match_reference_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(200, 500)],
        (600, 601),
        (602, 600),
        (700, 700),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_dataframe(spark, edges, "node long, root long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_restore_preserves_duplicate_column_names_and_overwrites_output_columns(spark):
    shielded = ShieldedTable(
        spark.sql("SELECT 1 AS twin, 'a' AS text, 2 AS twin, 3 AS Kept"), "text"
    )
    restored = shielded.restore(shielded.rows.selectExpr("*", "true AS kept"), "kept")
    assert restored.columns == ["twin", "text", "twin", "kept"]
    assert tuple(restored.first()) == (1, "a", 2, True)
    with pytest.raises(MissingInputError, match="doc_id"):
        ShieldedTable(restored, "doc_id")


def test_attach_shuffles_each_join_side_once(spark, as_if_large):
    shielded = ShieldedTable(
        spark.range(9).selectExpr("id AS doc_id", "string(id) AS text"),
        "doc_id",
        "text",
    )
    joined = shielded.attach(
        staged(shielded.rows.filter("doc_id < 3").select(shielded.key().alias("key")))
    )
    assert get_physical_plan(joined).count("Exchange") == 2
    assert sorted(row.text for row in joined.collect()) == ["0", "1", "2"]


def test_staging_restores_session_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    assert staged(spark.range(5).repartition(2)).count() == 5
    assert spark.conf.get(conf_key) == original_value
