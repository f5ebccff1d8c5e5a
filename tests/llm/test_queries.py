import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from leeway.llm import queries, queries_sql
from leeway.llm.rows import staged
from leeway.llm.tokens import read_tokenizer
from leeway.sources.tables import table_path
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    has_clashing_columns,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", ["jaccard_join", "substring_dedup", "embedding_dedup"])
def test_queries_match_reference_sql(spark, small, name):
    connection = duckdb.connect()
    for table in "documents", "embeddings":
        connection.read_parquet(table_path(small, table)).create_view(table)
    expected = connection.sql(getattr(queries_sql, name.upper()))
    actual = getattr(queries, name)(spark, small)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def test_quality_rules_match_labels(spark, small):
    labelled_rows = (
        queries.quality_rules(spark, small)
        .join(queries.load(spark, small, "labels"), "doc_id")
        .collect()
    )
    assert not any(
        row.kept for row in labelled_rows if row.base_failed or row.quality == 0
    )
    assert (
        np.mean(
            [
                row.kept
                for row in labelled_rows
                if row.quality == 1 and not row.base_failed
            ]
        )
        > 0.98
    )


def test_perplexity_filter_keeps_high_quality_and_rejects_most_low_quality_documents(
    spark, small
):
    labelled_rows = (
        queries.perplexity_filter(spark, small)
        .join(queries.load(spark, small, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in labelled_rows if row.quality == 1]) > 0.97
    assert np.mean([row.kept for row in labelled_rows if row.quality == 0]) < 0.5


def test_html_extraction_returns_article_for_every_page(spark, small):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "<[^>]*>", page_html.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = queries.load(spark, small, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert_same_rows(queries.html_extraction(spark, small), expected)


def test_shard_manifest_covers_every_document(spark, tiny):
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.load(spark, tiny, "documents").collect()
    }
    manifest = queries.stratified_sharding(spark, tiny).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in manifest], expected)
    assert {row.shard for row in manifest} == set(range(24))


def test_packing_manifest_checksums_match_token_ids(spark, tiny):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.TOKENIZER_FILE)["definition"])
    docs = queries.load(spark, tiny, "documents").collect()
    token_ids = {
        row.doc_id: np.array([*tokenizer.encode(row.text).ids, 1], "<u4")
        for row in docs
    }
    pieces = queries.tiered_packing(spark, tiny).collect()
    assert all(
        piece.ids_crc32
        == zlib.crc32(token_ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert all(piece.doc_tokens == len(token_ids[piece.doc_id]) for piece in pieces)
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))


def test_unquoted_turns_keep_their_order(spark, tiny):
    turn_counts = Counter(
        row.conv_id for row in queries.load(spark, tiny, "conversations").collect()
    )
    actual = queries.chat_transcripts(spark, tiny).select("conv_id", "turns")
    assert_same_rows(
        actual,
        [(conv_id, list(range(count))) for conv_id, count in turn_counts.items()],
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark):
    first, second, third = (
        " ".join(f"the {word}" for word in prose(seed, 100).split())
        for seed in range(3)
    )
    excerpt = " ".join(first.split()[:80])
    texts = [
        first,
        first,
        apply_random_edits(first, 0, 1),
        None,
        "",
        "too short",
        f"{second}\n{first}",
        third,
        excerpt,
    ]
    rows = [
        (doc_id, text, "en", None if doc_id == 7 else "web", None)
        for doc_id, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + rows[:1], "lang string, source string, n_chars long")
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, ""))
        results.append(docs.orderBy("doc_id").collect())
    ids_by_stage = [[row.doc_id for row in result] for result in results]
    assert ids_by_stage[:4] == [
        [0, 0, 1, 2, 6, 7, 8],
        [0, 6, 7, 8],
        [0, 6, 7],
        [0, 0, 6, 6, 7, 7],
    ]
    assert [(row.text, row.n_chars) for row in results[2]] == [
        (text, len(text)) for text in (first, second, third)
    ]
    assert sum(len(words(row.text)) for row in results[3]) == 900
    assert all(
        has_clashing_columns(row) for result in results[:4] for row in result
    ) and set(ids_by_stage[4]) == {0, 6, 7}


def test_pipeline_returns_no_rows_when_all_documents_are_rejected(spark, tmp_path):
    docs = documents(
        spark, [(1, None, None, None, None)], "lang string, source string, n_chars long"
    )
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
