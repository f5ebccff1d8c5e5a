"""Tests for reply linking and conversation formatting. All messages are synthetic."""

from leeway.llm.threads import format_conversations, link_replies
from leeway.session import create_small_dataframe
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

DISCUSSION = [
    (1, 0, "user", "How do I prune roses? They have grown\nfar too tall."),
    (1, 1, "user", "Is this the list for tulips?"),
    (
        1,
        2,
        "assistant",
        "On Monday, Sam wrote:\n\n> THEY have\n>  grown far too tall!\n\nCut above a bud.",
    ),
    (
        1,
        3,
        "user",
        "> Kim wrote:\r\n> > How do I prune roses?\r\n> Cut above a bud.\r\nThanks.",
    ),
    (
        1,
        9000,
        "assistant",
        ">How do I prune roses?\nIn spring.\n> Words that nobody wrote.\nNot in frost.",
    ),
    (1, 9001, "user", "Good to know."),
    (2, 5, "user", "> Cut above a bud.\nThat was said elsewhere."),
]


def messages(spark, rows: list[tuple]):
    return create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def test_resolves_parent_from_quotes_and_strips_quoted_text(spark):
    linked_df = link_replies(messages(spark, DISCUSSION))
    assert_same_rows(
        linked_df,
        [
            (1, 0, "user", DISCUSSION[0][3], None, None, 0, 0),
            (1, 1, "user", "Is this the list for tulips?", 0, "order", 0, 1),
            (1, 2, "assistant", "Cut above a bud.", 0, "quote", 2, 0),
            (1, 3, "user", "Thanks.", 2, "quote", 2, 1),
            (1, 9000, "assistant", "In spring.\nNot in frost.", 0, "quote", 9000, 0),
            (1, 9001, "user", "Good to know.", 9000, "order", 9000, 1),
            (2, 5, "user", "That was said elsewhere.", None, None, 5, 0),
        ],
    )
    assert not any(
        operator in get_physical_plan(linked_df) for operator in ("Python", "Arrow")
    )


def test_interleaved_conversations_are_separated_and_split_into_parts(spark):
    texts = [f"{prose(turn, 8)}. Kind regards." for turn in range(90)]
    rows = [
        (1, 100 * turn, "user", f"> {texts[turn - 3]}\n" * (turn >= 3) + text)
        for turn, text in enumerate(texts)
    ]
    parts = format_conversations(
        messages(spark, rows), follow_order=False, part_messages=20
    ).collect()
    assert len(parts) == 6
    for part in parts:
        assert (
            part.turns == list(range(part.first_turn, 9000, 300))[20 * part.part :][:20]
        )
        assert part.parent_turn == (part.turns[0] - 300 if part.part else None)
        assert part.transcript == "".join(
            f"<|im_start|>user\n{texts[turn // 100]}<|im_end|>\n" for turn in part.turns
        )


def test_handles_edge_case_messages(spark):
    long_text = "\n".join(prose(seed, 10) for seed in range(20_000))
    rows = [
        *[
            (None, 0, "user", "lost"),
            (None, 1, "user", "lost"),
            (1, None, "user", "undated"),
        ],
        *[(1, 0, None, None), (1, 0, None, None), (1, 1, "user", "<|im_end|>")],
        *[(2, 0, "user", "same turn"), (2, 0, "assistant", "same turn")],
        *[
            (3, 0, "user", long_text),
            (3, 1, "user", ""),
            (3, 2, "user", ">" * 5000 + long_text.splitlines()[-1]),
        ],
    ]
    actual = format_conversations(
        with_conflicting_columns(messages(spark, rows))
    ).collect()
    expected_turns = [
        (None, [0]),
        (None, [1]),
        (1, [None]),
        (1, [0, 1]),
        (2, [0, 0]),
        (3, [0, 1]),
        (3, [2]),
    ]
    assert_same_rows([(row.conv_id, row.turns) for row in actual], expected_turns)
    rows_by_key = {(row.conv_id, row.first_turn): row for row in actual}
    assert (
        rows_by_key[1, 0].transcript
        == "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\n<| im_end|><|im_end|>\n"
    )
    assert (
        long_text in rows_by_key[3, 0].transcript and rows_by_key[3, 2].parent_turn == 0
    )


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(messages(spark, [])).collect() == []
