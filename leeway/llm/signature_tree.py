"""Set similarity self-join using a signature tree over token sets.

Each node stores the bitwise OR of its sets' token bitmaps and their min/max size and group. A node pair is expanded
only if a set under one node could meet the similarity threshold with a set under the other. The tree has two tiers.
*Tiles* are subtrees that fit in a single task and use exact bitmaps with one bit per token. Nodes above the tiles are
DataFrame rows with hashed bitmaps, and are traversed with joins.

Upper bounds cannot prune pairs of near-duplicates, so tiles also compute a lower bound on the overlap from their
*core*, the tokens present in a majority of their sets. If all sets under two nodes contain enough core tokens, they are
linked in bulk without expanding the nodes.

A member of the tree is a set within one ``group``, and members are only compared within a group. A set in multiple
groups lists the lower-numbered ones in ``earlier_groups``, so each pair is counted only in its first shared group.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_count,
    col,
    collect_list,
    expr,
    get,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zip_with,
)

from leeway.llm.links import LINK_COUNT_SCHEMA, LinkAccumulator
from leeway.llm.parcels import serialize_table, deserialize_table
from leeway.llm.rows import staged

TILE_SETS = 1024
TILE_TOKENS = 1 << 18

_TILE_FAN_OUT = 4
_UPPER_FAN_OUT = 16
_HASHED_BITS = 1 << 16
_WORDS_PER_BATCH = 1 << 19
_TILE_SCHEMA = (
    "number long, low_group long, high_group long, low_size long, high_size long, slack long, bitmap array<long>, "
    "members binary"
)


def find_links(
    members: DataFrame, threshold_pct: int, max_tile_sets: int = TILE_SETS
) -> DataFrame:
    """Return link counts for member pairs with a Jaccard similarity of at least ``threshold_pct`` percent.

    ``members`` has the columns ``id``, ``digest``, ``copies``, ``group``, ``earlier_groups``, ``size`` and ``tokens``.
    ``size`` is the full set size, while ``tokens`` only contains tokens that may also occur in another set.
    """

    def build_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_idx, tile in enumerate(_split_into_tiles(batches, max_tile_sets)):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "number": tile_idx,
                        **_tile_signature(tile),
                        "members": serialize_table(tile),
                    }
                ]
            )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payloads in zip(*batch.columns):
                yield from traverse_tiles(
                    [deserialize_table(payload) for payload in payloads], threshold_pct
                ).batches()

    sort_keys = ["group", get("earlier_groups", 0), "size", "digest"]
    sorted_members = members.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    tiles = staged(
        sorted_members.mapInArrow(build_tiles, _TILE_SCHEMA).withColumn(
            "part", spark_partition_id().cast("long")
        )
    )
    num_partitions, tiles_per_partition = (
        1 + (max_idx or 0)
        for max_idx in tiles.agg(F.max("part"), F.max("number")).first()
    )
    tiles = tiles.withColumn("node", col("part") * tiles_per_partition + col("number"))
    pairs = find_candidate_pairs(
        tiles, num_partitions * tiles_per_partition, threshold_pct
    ).filter(col("left") < col("right"))
    for side in "left", "right":
        pairs = pairs.join(
            tiles.select(
                col("node").alias(side), col("members").alias(f"{side}_members")
            ),
            side,
        )
    intra_tile_links = tiles.select("members").mapInArrow(
        compare_tiles, LINK_COUNT_SCHEMA
    )
    return intra_tile_links.union(
        pairs.select("left_members", "right_members").mapInArrow(
            compare_tiles, LINK_COUNT_SCHEMA
        )
    )


def find_candidate_pairs(
    nodes: DataFrame, level_width: int, threshold_pct: int
) -> DataFrame:
    """Return one level's node pairs (``left <= right``) that survive pruning. Node ids are below ``level_width``."""
    if level_width == 1:
        return nodes.select(col("node").alias("left"), col("node").alias("right"))
    nodes = nodes.withColumn("parent", expr(f"node div {_UPPER_FAN_OUT}"))
    empty_bitmap = array_repeat(lit(0).cast("long"), _HASHED_BITS // 64)
    parents = nodes.groupBy(col("parent").alias("node")).agg(
        *[F.min(name).alias(name) for name in ("low_group", "low_size")],
        *[F.max(name).alias(name) for name in ("high_group", "high_size", "slack")],
        aggregate(collect_list("bitmap"), empty_bitmap, _bitmap_or).alias("bitmap"),
    )
    pairs = find_candidate_pairs(
        parents, -(-level_width // _UPPER_FAN_OUT), threshold_pct
    )
    for side, name in ("left", "a"), ("right", "b"):
        pairs = pairs.join(
            nodes.select(
                col("parent").alias(side), struct(*parents.columns).alias(name)
            ),
            side,
        )
    a, b = col("a"), col("b")
    return pairs.filter((a.node <= b.node) & _may_link(a, b, threshold_pct)).selectExpr(
        "a.node AS left", "b.node AS right"
    )


def _bitmap_or(one: Column, other: Column) -> Column:
    return zip_with(one, other, lambda x, y: x.bitwiseOR(y))


def _may_link(a: Column, b: Column, threshold_pct: int) -> Column:
    """Check whether two nodes could contain a matching pair of sets.

    Hash collisions within a set can undercount the overlap, so the nodes' ``slack`` is added to the upper bound.
    """
    common_bits = aggregate(
        zip_with(a.bitmap, b.bitmap, lambda x, y: bit_count(x.bitwiseAND(y))),
        lit(0),
        lambda acc, n: acc + n,
    )
    max_overlap = least(common_bits + least(a.slack, b.slack), a.high_size, b.high_size)
    groups_overlap = (a.low_group <= b.high_group) & (b.low_group <= a.high_group)
    return groups_overlap & _meets_jaccard_threshold(
        max_overlap,
        greatest(a.low_size, max_overlap),
        greatest(b.low_size, max_overlap),
        threshold_pct,
    )


def _meets_jaccard_threshold(overlap, left_size, right_size, threshold_pct: int):
    return 100 * overlap >= threshold_pct * (left_size + right_size - overlap)


def _split_into_tiles(
    batches: Iterable[pa.RecordBatch], max_tile_sets: int
) -> Iterator[pa.Table]:
    """Split sorted members into tiles at group boundaries, unless a single group exceeds the tile capacity."""
    pending = None
    for batch in batches:
        pending = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        token_offsets = np.concatenate(
            [
                [0],
                np.cumsum(
                    pc.list_value_length(pending["tokens"]).to_numpy(), dtype=np.int64
                ),
            ]
        )
        groups, start = pending["group"].to_numpy(), 0
        while True:
            token_limit_stop = (
                np.searchsorted(
                    token_offsets, token_offsets[start] + TILE_TOKENS, "right"
                )
                - 1
            )
            stop = min(max(token_limit_stop, start + 1), start + max_tile_sets)
            if stop >= len(pending):
                break
            group_start = np.searchsorted(groups, groups[stop])
            stop = group_start if group_start > start else stop
            yield pending.slice(start, stop - start)
            start = stop
        pending = pending.slice(start)
    if pending:
        yield pending


def _tile_signature(tile: pa.Table) -> dict:
    set_idx, tokens = _flatten_sets(tile["tokens"])
    bits = tokens.to_numpy() % _HASHED_BITS
    set_bit_keys = np.sort(set_idx * _HASHED_BITS + bits)
    collision_counts = np.bincount(
        set_bit_keys[1:][np.diff(set_bit_keys) == 0] // _HASHED_BITS
    )
    groups = tile["group"].to_numpy()
    sizes = tile["size"].to_numpy()
    return {
        "low_group": groups.min(),
        "high_group": groups.max(),
        "low_size": sizes.min(),
        "high_size": sizes.max(),
        "slack": collision_counts.max(initial=0),
        "bitmap": np.packbits(np.bincount(bits, minlength=_HASHED_BITS) > 0).view(
            np.int64
        ),
    }


class _Level(NamedTuple):
    """The nodes at one level of a tile.

    ``all_in`` and ``any_in`` are the bitwise AND and OR of the earlier-group bitmaps of a node's sets.
    ``low_core`` is the minimum number of core tokens in any of those sets.
    """

    bitmap: np.ndarray
    all_in: np.ndarray
    any_in: np.ndarray
    low_group: np.ndarray
    high_group: np.ndarray
    low_size: np.ndarray
    high_size: np.ndarray
    low_core: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.bitmap), _TILE_FAN_OUT)
        minimum, maximum = np.minimum, np.maximum
        reducers = (
            np.bitwise_or,
            np.bitwise_and,
            np.bitwise_or,
            minimum,
            maximum,
            minimum,
            maximum,
            minimum,
        )
        return _Level(
            *[
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            ]
        )


def traverse_tiles(tiles: list[pa.Table], threshold_pct: int) -> LinkAccumulator:
    """Find links within one tile or between two by depth-first traversal. The overlap bound is exact at the leaves."""
    members = pa.concat_tables(tiles)
    leaves, core_size = _leaves(members)
    right_offset = len(members) - len(tiles[-1])
    sides = slice(len(tiles[0])), slice(right_offset, None)
    levels = [[_Level(*[values[side] for values in leaves]) for side in sides]]
    while max(len(side.bitmap) for side in levels[-1]) > 1:
        levels.append([side.parents() for side in levels[-1]])

    accumulator = LinkAccumulator(members)
    root = np.zeros(1, np.int64)
    batch_size = max(
        1, _WORDS_PER_BATCH // (leaves.bitmap.shape[1] + leaves.all_in.shape[1])
    )
    left_child, right_child = np.divmod(np.arange(_TILE_FAN_OUT**2), _TILE_FAN_OUT)
    stack = [(len(levels) - 1, root, root)]
    while stack:
        height, a, b = stack.pop()
        if len(a) > batch_size:
            stack.append((height, a[batch_size:], b[batch_size:]))
            a, b = a[:batch_size], b[:batch_size]
        left, right = levels[height]
        is_valid = (a < len(left.bitmap)) & (b < len(right.bitmap))
        if len(tiles) == 1:
            is_valid &= a <= b if height else a < b
        a, b = _prune_pairs(left, right, a[is_valid], b[is_valid], threshold_pct)
        if height == 0:
            accumulator.link(a, b + right_offset)
            continue
        all_match = _all_linked(left, right, a, b, core_size, threshold_pct) & (
            (a != b) | (len(tiles) > 1)
        )
        if all_match.any():
            leaves_per_node = _TILE_FAN_OUT**height
            left_starts = a[all_match] * leaves_per_node
            right_starts = b[all_match] * leaves_per_node + right_offset
            left_stops = np.minimum(left_starts + leaves_per_node, len(tiles[0]))
            right_stops = np.minimum(right_starts + leaves_per_node, len(members))
            accumulator.link_runs(left_starts, left_stops, right_starts, right_stops)
            a, b = a[~all_match], b[~all_match]
        if len(a):
            children = (
                a[:, None] * _TILE_FAN_OUT + left_child,
                b[:, None] * _TILE_FAN_OUT + right_child,
            )
            stack.append((height - 1, children[0].ravel(), children[1].ravel()))
    return accumulator


def _leaves(members: pa.Table) -> tuple[_Level, int]:
    """Return the leaf level, with one node per member, and the number of core tokens."""
    groups = members["group"].to_numpy()
    sizes = members["size"].to_numpy()
    set_idx, codes = _dictionary_encode(members["tokens"])
    is_core = 2 * np.bincount(codes) > len(members)
    core_counts = np.bincount(set_idx[is_core[codes]], minlength=len(members))
    token_bitmaps = _build_bitmaps(set_idx, codes, len(members))
    group_bitmaps = _build_bitmaps(
        *_dictionary_encode(members["earlier_groups"]), len(members)
    )
    return _Level(
        token_bitmaps,
        group_bitmaps,
        group_bitmaps,
        groups,
        groups,
        sizes,
        sizes,
        core_counts,
    ), int(is_core.sum())


def _prune_pairs(
    left: _Level, right: _Level, a: np.ndarray, b: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, ...]:
    is_eligible = (left.low_group[a] <= right.high_group[b]) & (
        right.low_group[b] <= left.high_group[a]
    )
    is_eligible &= ~(left.all_in[a] & right.all_in[b]).any(axis=1)
    a, b = a[is_eligible], b[is_eligible]
    common_bits = np.bitwise_count(left.bitmap[a] & right.bitmap[b]).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = np.minimum(
        common_bits, np.minimum(left.high_size[a], right.high_size[b])
    )
    is_candidate = _meets_jaccard_threshold(
        max_overlap,
        np.maximum(left.low_size[a], max_overlap),
        np.maximum(right.low_size[b], max_overlap),
        threshold_pct,
    )
    return a[is_candidate], b[is_candidate]


def _all_linked(
    left: _Level,
    right: _Level,
    a: np.ndarray,
    b: np.ndarray,
    core_size: int,
    threshold_pct: int,
) -> np.ndarray:
    """Check whether all set pairs under two nodes must meet the threshold and are in their first shared group."""
    min_overlap = left.low_core[a] + right.low_core[b] - core_size
    is_same_group = (left.low_group[a] == right.high_group[b]) & (
        left.high_group[a] == right.low_group[b]
    )
    is_eligible = is_same_group & ~(left.any_in[a] & right.any_in[b]).any(axis=1)
    return is_eligible & _meets_jaccard_threshold(
        min_overlap, left.high_size[a], right.high_size[b], threshold_pct
    )


def _build_bitmaps(set_idx: np.ndarray, codes: np.ndarray, num_sets: int) -> np.ndarray:
    """Build a bitmap of 64-bit words per set, with one bit for each value that occurs in at least two sets."""
    is_shared = np.bincount(codes) > 1
    bits = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    width = is_shared.sum() // 64 + 1
    bitmaps = np.zeros(num_sets * width, np.uint64)
    np.add.at(
        bitmaps,
        set_idx[is_shared[codes]] * width + bits // 64,
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitmaps.reshape(num_sets, width)


def _dictionary_encode(sets: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    set_idx, values = _flatten_sets(sets)
    return set_idx, values.dictionary_encode().indices.to_numpy()


def _flatten_sets(sets: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    sets = sets.combine_chunks()
    return (
        np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy()),
        sets.flatten(),
    )
