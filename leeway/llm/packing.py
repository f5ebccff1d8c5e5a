"""Pack documents into training sequences of several context lengths.

Documents are hash-partitioned into pools of bounded size, and each pool is tokenized and packed by a single task. The
texts are shuffled once; the token ids, which are larger, are never shuffled.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import accumulate, batched
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leeway.llm.rows import select_columns, estimate_text_bytes, assign_blocks
from leeway.llm.tokens import encode
from leeway.llm.words import sort_by_doc_id

TIERS = (512, 1024, 2048)
POOL_BYTES = 6 << 20

SEQUENCE_SCHEMA = """
    sequence_id long, tier int, step long, device int, n_tokens int, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""


class Piece(NamedTuple):
    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer: dict,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    num_devices: int = 8,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each (``doc_id``, ``text``), append ``end_id``, and pack the tokens into ``SEQUENCE_SCHEMA`` rows.

    ``tokenizer`` comes from ``read_tokenizer``. Documents are split into pieces no longer than the longest of the
    ``tiers``, and each piece is assigned to the shortest tier it fits. Each tier uses best-fit bin packing, and free
    space is filled from the shorter tiers, with whole pieces first and a split piece last. At most one sequence per
    pool is not full. ``ids`` holds unpadded little-endian 32-bit integers, and ``pieces`` maps them to their documents.

    A ``step`` contains sequences of one tier with similar attention cost, and gives each ``device`` a token count equal
    to the longest tier. The last step of each tier in a pool may be partial. Sequence ids and step numbers are not
    contiguous.

    A null or empty text is encoded as just ``end_id``. Rows with null or duplicate ids are packed as separate
    documents. Empty input produces no sequences, other columns are ignored, and the result does not depend on
    partitioning or row order.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or num_devices < 1:
        raise ValueError(
            "packing needs at least one tier and one device, and tiers must be positive"
        )
    docs = select_columns(docs, "doc_id", "text")
    schema = StructType.fromDDL(SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = sort_by_doc_id(pool)
        token_ids, lengths = encode(pool["text"], broadcast_tokenizer.value)
        # Workers are reused, so release the memory Arrow would otherwise retain from the word table.
        pa.default_memory_pool().release_unused()
        token_ids = np.insert(token_ids, np.cumsum(lengths), end_id).astype(
            "<u4", copy=False
        )
        lengths, doc_ids = (lengths + 1).tolist(), pool["doc_id"].to_pylist()
        doc_offsets = [0, *accumulate(lengths)]
        base_id = pool["block"][0].as_py() << 32
        rows = []
        for tier, step, device, pieces in balance_steps(
            plan_sequences(lengths, tiers), tiers[-1], num_devices
        ):
            offsets = [0, *accumulate(piece.length for piece in pieces)]
            token_bytes = b"".join(
                token_ids[doc_offsets[doc_idx] + start :][:length]
                for length, doc_idx, start in pieces
            )
            piece_metadata = [
                (doc_ids[doc_idx], start, length, lengths[doc_idx], offset)
                for (length, doc_idx, start), offset in zip(pieces, offsets)
            ]
            rows.append(
                (
                    base_id + len(rows),
                    tier,
                    base_id + step,
                    device,
                    offsets[-1],
                    token_bytes,
                    piece_metadata,
                )
            )
        return pa.table(list(map(list, zip(*rows))), schema=arrow_schema)

    num_pools = max(1, math.ceil(estimate_text_bytes(docs) / pool_bytes))
    return (
        assign_blocks(docs, num_pools).groupBy("block").applyInArrow(pack_pool, schema)
    )


def plan_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Plan the sequences of each tier for the given document lengths. ``tiers`` must be in ascending order."""
    pending = [Piece(length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    sequences = {tier: [] for tier in reversed(tiers)}
    for tier, shorter_tier in reversed(list(zip(tiers, [0, *tiers]))):
        pending = sorted(
            Piece(min(tier, length - offset), doc_idx, start + offset)
            for length, doc_idx, start in pending
            for offset in range(0, length, tier)
        )
        split_idx = bisect_right(pending, shorter_tier, key=attrgetter("length"))
        bins, pending = _pack_best_fit(pending[split_idx:], tier), pending[:split_idx]
        while bins:
            free_space, pieces = bins.popleft()
            while free_space and (pending or bins):
                # Once the shorter tiers are exhausted, redistribute the pieces of this tier's emptiest bin.
                pending = pending or sorted(bins.pop()[1])
                pieces.append(_take_filler(pending, free_space))
                free_space -= pieces[-1].length
            sequences[tier].append(pieces)
    if pending:
        sequences[tiers[0]].append(pending)
    return sequences


def balance_steps(
    sequences: dict[int, list[list[Piece]]], tokens_per_device: int, num_devices: int
) -> Iterator[tuple[int, int, int, list[Piece]]]:
    """Yield (tier, step, device, pieces) for each sequence.

    Sequences with similar attention cost are batched together, because each step waits for its slowest device.
    """
    step = 0
    for tier, tier_sequences in sequences.items():
        sorted_by_cost = sorted(
            tier_sequences,
            key=lambda pieces: sum(piece.length**2 for piece in pieces),
            reverse=True,
        )
        for batch in batched(sorted_by_cost, num_devices * (tokens_per_device // tier)):
            for idx, pieces in enumerate(batch):
                round_idx, device_idx = divmod(idx, num_devices)
                yield tier, step, (
                    num_devices - 1 - device_idx if round_idx % 2 else device_idx
                ), pieces
            step += 1


def _pack_best_fit(
    pieces: list[Piece], capacity: int
) -> deque[tuple[int, list[Piece]]]:
    """Pack pieces by best-fit decreasing and return (free space, pieces) for each bin, fullest first.

    ``pieces`` must be sorted by ascending length.
    """
    free_list, bins = [], []
    for piece in reversed(pieces):
        best_fit_idx = bisect_left(free_list, (piece.length,))
        if best_fit_idx == len(free_list):
            free_list.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_idx = free_list.pop(best_fit_idx)
        bins[bin_idx].append(piece)
        insort(free_list, (free_space - piece.length, bin_idx))
    return deque((free_space, bins[bin_idx]) for free_space, bin_idx in free_list)


def _take_filler(pending: list[Piece], free_space: int) -> Piece:
    """Pop the longest pending piece that fits. If none fits, split off and return the tail of the shortest."""
    if num_fitting := bisect_right(pending, free_space, key=attrgetter("length")):
        return pending.pop(num_fitting - 1)
    length, doc_idx, start = pending[0]
    pending[0] = Piece(length - free_space, doc_idx, start)
    return Piece(free_space, doc_idx, start + length - free_space)
