"""Reconstruct conversation threads from quoted replies using only DataFrame operations.

Messages have ``conv_id``, ``turn``, ``role`` and ``text``. ``conv_id`` identifies a discussion, such as a mailing list
or forum topic, and ``turn`` numbers its messages in arrival order. Quoted lines start with one ``>`` per nesting level.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    floor,
    get,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from leeway.llm.rows import select_columns, staged
from leeway.operators.ordering import RANGE_ID_COL, add_carry_in_rows

# Quote attribution lines added by email clients, in English, French, German and Spanish.
_ATTRIBUTION_PATTERN = r"\b(?:wrote|writes|a écrit|schrieb[^:]{0,200}|escribió) ?:\s*$"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s++|\n[ \t]*+\n"

# Caps the number of turns per window partition, regardless of discussion length.
_TURNS_PER_BUCKET = 4096
# Sentinel level that ranks below all real quotes. Each message emits an empty passage at both level 0 and this level,
# which links it to the previous message as a fallback.
_UNQUOTED_LEVEL = 2**31 - 1


def link_replies(messages: DataFrame, follow_order: bool = True) -> DataFrame:
    """Return each message with quotes stripped, along with its ``parent_turn`` and position in a conversation.

    Quoted sentences and lines are normalised to lower-case letters and digits, hashed, and joined to the latest earlier
    message in the discussion that contains them unquoted. The parent is the message with the most matching text at the
    shallowest quote level that has a match; ties go to the latest. With ``follow_order``, a message with no matching
    quotes falls back to the previous message. ``linked_by`` is ``quote``, ``order`` or null.

    The first reply to a message continues its conversation and later replies start new ones, so each conversation is a
    linear reply chain. ``first_turn`` identifies the conversation, and ``position`` is the zero-based index within it.

    Identical rows are deduplicated, and distinct messages with the same turn are ordered by hash. A message with a null
    ``conv_id`` or ``turn`` forms its own conversation. Null text is treated as empty, text is never truncated, empty
    input produces empty output, and other columns are ignored.
    """
    return _build_threads(messages, follow_order).drop("conversation")


def format_conversations(
    messages: DataFrame, follow_order: bool = True, part_messages: int = 256
) -> DataFrame:
    """Format ``link_replies`` conversations as ChatML in reply order, with at most ``part_messages`` messages per part.

    Each row has ``conv_id``, ``first_turn``, ``part``, the ``parent_turn`` of its first message, its ``turns``, a
    ``linked_by_quote`` count, and the ``transcript``. Null roles become ``unknown``. ChatML markers inside a message
    are escaped by inserting a space, so message content cannot inject a turn.
    """
    role, text = (
        replace(column, lit("<|im_"), lit("<| im_")) for column in ("role", "text")
    )
    role = coalesce(role, lit("unknown"))
    rendered = concat(lit("<|im_start|>"), role, lit("\n"), text, lit("<|im_end|>\n"))
    parts = _build_threads(messages, follow_order).withColumn(
        "part", expr(f"position div {part_messages}")
    )
    aggregated = parts.groupBy("conversation", "conv_id", "first_turn", "part").agg(
        min_by("parent_turn", "position").alias("parent_turn"),
        count_if(col("linked_by") == "quote").alias("linked_by_quote"),
        sort_array(
            collect_list(struct("position", "turn", rendered.alias("rendered")))
        ).alias("messages"),
    )
    turns = col("messages.turn").alias("turns")
    transcript = array_join("messages.rendered", "").alias("transcript")
    return aggregated.select(
        "conv_id",
        "first_turn",
        "part",
        "parent_turn",
        turns,
        "linked_by_quote",
        transcript,
    )


def _build_threads(messages: DataFrame, follow_order: bool) -> DataFrame:
    messages = select_columns(messages, "conv_id", "turn", "role", "text").distinct()
    # Messages sort by turn and content hash. The generated id only makes the key unique; staging keeps it stable.
    message_key = struct(
        col("turn").cast("long").alias("turn"),
        xxhash64("role", col("role").isNull(), "text").alias("content"),
        monotonically_increasing_id().alias("number"),
    )
    parsed = messages.select(
        "conv_id",
        "role",
        message_key.alias("message"),
        _parse_lines(col("text")).alias("lines"),
    )
    parsed = staged(parsed.withColumn("lines", _drop_attributions(col("lines"))))
    parents = staged(
        _find_parents(
            parsed.filter("conv_id IS NOT NULL AND message.turn IS NOT NULL"),
            follow_order,
        )
    )
    unquoted_text = array_join(
        F.filter("lines", lambda line: line.level == 0)["body"], "\n"
    )
    return (
        parsed.join(_resolve_reply_chains(parsed.select("message"), parents), "message")
        .join(parents, "message", "left")
        .select(
            *["conv_id", "message.turn", "role"],
            rtrim(regexp_replace(unquoted_text, r"\A\s*\n", ""), lit(" \t\n")).alias(
                "text"
            ),
            col("parent.turn").alias("parent_turn"),
            "linked_by",
            col("head.turn").alias("first_turn"),
            "position",
            col("head.number").alias("conversation"),
        )
    )


def _parse_lines(text: Column) -> Column:
    def parse_line(line: Column) -> Column:
        quote_prefix = regexp_extract(line, r"^[ \t>]*>", 0)
        body = substring(line, length(quote_prefix) + 1, length(line))
        return struct(
            regexp_count(quote_prefix, lit(">")).alias("level"), body.alias("body")
        )

    return transform(split(coalesce(text, lit("")), r"\r\n|\r|\n"), parse_line)


def _drop_attributions(lines: Column) -> Column:
    def is_attribution(line: Column, idx: Column) -> Column:
        next_line = get(lines, idx + 1)
        line_after_next = get(lines, idx + 2)
        is_before_quote = (next_line.level > line.level) | (
            trim(next_line.body) == ""
        ) & (line_after_next.level > line.level)
        return coalesce(is_before_quote, lit(False)) & line.body.rlike(
            _ATTRIBUTION_PATTERN
        )

    return F.filter(lines, lambda line, idx: ~is_attribution(line, idx))


def _hash_passages(parsed: DataFrame, follow_order: bool) -> DataFrame:
    """Return the hash and length of each sentence and line, per message and quote level.

    Sentence hashes still match when quoted text has been rewrapped.
    """
    bodies = transform(
        "lines", lambda line: when(line.level == col("level"), line.body).otherwise("")
    )
    levels = parsed.withColumn(
        "level", explode(array_distinct("lines.level"))
    ).withColumn("bodies", bodies)
    segments = concat(
        split(array_join("bodies", "\n"), _SENTENCE_END_PATTERN), "bodies"
    )
    normalised = transform(
        segments,
        lambda segment: trim(
            regexp_replace(lower(segment), r"[^\p{L}\p{M}\p{N}]+", " ")
        ),
    )
    passages = (
        levels.select(
            "conv_id",
            "message",
            "level",
            explode(array_distinct(normalised)).alias("words"),
        )
        .filter(col("words") != "")
        .selectExpr(
            "conv_id",
            "message",
            "level",
            "xxhash64(words) AS passage",
            "length(words) AS weight",
        )
    )
    if not follow_order:
        return passages
    levels = f"explode(array(0, {_UNQUOTED_LEVEL})) AS level"
    return passages.union(
        parsed.selectExpr(
            "conv_id", "message", levels, "xxhash64('') AS passage", "0 AS weight"
        )
    )


def _find_parents(parsed: DataFrame, follow_order: bool) -> DataFrame:
    """Find each message's parent with an as-of join from quoted to unquoted passages.

    Each bucket of turns gets a carry-in row with the passage's latest source message from earlier buckets.
    """
    join_keys = ["conv_id", "passage"]
    passages = _hash_passages(parsed, follow_order).withColumns(
        {
            RANGE_ID_COL: floor(col("message.turn") / _TURNS_PER_BUCKET),
            "is_written": col("level") == 0,
            "writer": when(col("level") == 0, col("message")),
        }
    )
    prev_buckets_window = (
        Window.partitionBy(*join_keys)
        .orderBy(RANGE_ID_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_sources = passages.groupBy(*join_keys, RANGE_ID_COL).agg(
        F.max("writer").alias("writer")
    )
    carry_in = latest_sources.withColumn(
        "writer", F.max("writer").over(prev_buckets_window)
    ).filter("writer IS NOT NULL")
    with_carry_in, running_window = add_carry_in_rows(
        passages, carry_in, join_keys, ["message", "is_written"]
    )
    quotes = with_carry_in.withColumn(
        "parent", F.max("writer").over(running_window)
    ).filter("level > 0 AND parent IS NOT NULL")
    scores = quotes.groupBy("message", "level", "parent").agg(
        F.sum("weight").alias("weight")
    )
    best_matches = scores.groupBy("message").agg(
        expr("max(struct(-level AS height, weight, parent)) AS best")
    )
    linked_by = when(col("best.height") == -_UNQUOTED_LEVEL, "order").otherwise("quote")
    return best_matches.select("message", "best.parent", linked_by.alias("linked_by"))


def _resolve_reply_chains(messages: DataFrame, parents: DataFrame) -> DataFrame:
    """Compute each message's chain ``head`` and ``position`` by pointer doubling along first replies.

    No two unresolved messages point to the same message, so the joins have no hot keys. A conversation of n messages
    takes O(log n) iterations.
    """
    first_replies = parents.groupBy("parent").agg(F.min("message").alias("message"))
    chains = messages.join(first_replies, "message", "left").selectExpr(
        "message",
        "coalesce(parent, message) AS head",
        "bigint(parent IS NOT NULL) AS position",
        "parent IS NULL AS is_done",
    )
    chains = staged(chains)
    while not (unresolved := chains.filter("NOT is_done")).isEmpty():
        updated = unresolved.join(
            chains.toDF("head", "next_head", "further", "next_is_done"), "head"
        )
        updated = updated.selectExpr(
            "message", "next_head", "position + further", "next_is_done"
        )
        chains = staged(chains.filter("is_done").union(updated))
    return chains
