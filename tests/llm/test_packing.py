import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leeway.llm.packing import balance_steps, pack_documents, plan_sequences
from leeway.llm.queries import TOKENIZER_FILE
from leeway.llm.tokens import encode, read_tokenizer
from tests.llm.corpus import documents, prose, with_conflicting_columns

FRAGMENTS = [
    *[
        "the",
        "A",
        "é",
        "漢字",
        "😀",
        "12",
        "'s",
        "'",
        ".",
        ",",
        "...",
        "—",
        "<|endoftext|>",
    ],
    *[" ", " ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", " ", " ", "　", "﻿"],
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def any_tokenizer(request) -> tuple[dict, Tokenizer]:
    state = read_tokenizer(request.param)
    return state, Tokenizer.from_str(state["definition"])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(any_tokenizer, texts):
    state, tokenizer = any_tokenizer
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids, lengths = encode(pa.chunked_array([texts], pa.string()), state)
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


@given(st.lists(st.integers(1, 150), max_size=60))
def test_every_token_is_packed_once_with_at_most_one_partial_sequence(lengths):
    sequences = [
        (tier, pieces)
        for tier, tier_sequences in plan_sequences(lengths, [8, 16, 64]).items()
        for pieces in tier_sequences
    ]
    packed_tokens = [
        (doc, start + offset)
        for _, pieces in sequences
        for length, doc, start in pieces
        for offset in range(length)
    ]
    assert sorted(packed_tokens) == [
        (doc, offset) for doc, length in enumerate(lengths) for offset in range(length)
    ]
    padding = [
        tier - sum(piece.length for piece in pieces) for tier, pieces in sequences
    ]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1


def test_short_documents_fill_long_sequences_before_starting_new_ones():
    sequences = plan_sequences([50, 14, 16, 5, 3], [8, 16, 64])
    lengths = {
        tier: [[piece.length for piece in pieces] for pieces in tier_sequences]
        for tier, tier_sequences in sequences.items()
    }
    assert lengths == {64: [[50, 14]], 16: [[16]], 8: [[5, 3]]}


def test_each_step_uses_one_tier_and_balances_load_across_devices():
    rng = random.Random(0)
    sequences = plan_sequences(
        [1 + int(rng.lognormvariate(6, 1)) for _ in range(3000)], [512, 1024, 2048]
    )
    costs = defaultdict(Counter)
    for tier, step, device, pieces in balance_steps(sequences, 2048, 8):
        costs[step, tier][device] += sum(piece.length**2 for piece in pieces)
    assert len({step for step, _ in costs}) == len(costs) and all(sequences.values())
    assert sum(cost.total() for cost in costs.values()) > 0.97 * sum(
        8 * max(cost.values()) for cost in costs.values()
    )


def test_packing_preserves_token_ids_of_regular_and_edge_case_rows(spark):
    state = read_tokenizer(TOKENIZER_FILE)
    rows = [(doc_id, prose(doc_id, 3 * doc_id)) for doc_id in range(200)]
    rows += [
        (300, None),
        (None, "no id"),
        (301, "twice é"),
        (301, "twice é"),
        (302, prose(0, 100_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    sequences = pack_documents(docs, state, end_id=1, pool_bytes=300_000).collect()
    actual = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            actual.update(
                (piece.doc_id, piece.start + i, ids[offset + i])
                for i in range(piece.length)
            )
            offset += piece.length
        assert offset == len(ids) == sequence.n_tokens <= sequence.tier
    tokenizer = Tokenizer.from_str(state["definition"])
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, position, token_id)
        for doc_id, ids in encoded
        for position, token_id in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sorted(
        pack_documents(docs.repartition(3), state, 1, pool_bytes=300_000).collect()
    ) == sorted(sequences)


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(
            documents(spark, []), read_tokenizer(TOKENIZER_FILE), end_id=1
        ).collect()
        == []
    )
