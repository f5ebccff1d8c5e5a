"""Exact near-duplicate clustering of embeddings using dual-tree traversal of cover trees.

A top-level pivot tree is fitted on a bounded sample, and each vector is assigned to the *cell* of its nearest pivot.
A self-join of the pivot tree gives the candidate cell pairs, whose bounding balls are close enough to contain a match.
Each cell is hash-partitioned into *tiles* of bounded size, each with its own cover tree, and each candidate tile pair
is traversed by one task. The sample affects only the partitioning, never which rows are linked.

Pruning by covering radius is effective when vectors are clustered or have low intrinsic dimensionality. No exact method
prunes well on uniformly distributed high-dimensional vectors, where the cost approaches an all-pairs comparison.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, min_by, pmod, xxhash64

from leeway.llm.cover_tree import CoverTree, distance, range_cross_product, traverse
from leeway.llm.links import (
    LINK_COUNT_SCHEMA,
    LinkAccumulator,
    deduplicate_by_digest,
    with_components,
)
from leeway.llm.parcels import serialize_table, deserialize_table
from leeway.llm.rows import select_columns, staged
from leeway.session import collect_bounded, create_small_dataframe

TILE_VECTORS = 4096
MAX_PIVOTS = 2048

_MAX_LENGTHS = 1 << 16
_ROUTING_BATCH_SIZE = 2048
_NODE_FIELDS = ("start", "stop", "radius", "first_child", "children")

# Maps each vector dimension in the sample to its first cell ID and its pivot tree.
PivotTrees = dict[int, tuple[int, CoverTree]]


def cluster_by_embedding(
    vectors_df: DataFrame,
    min_cosine: float = 0.9,
    tile_size: int = TILE_VECTORS,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """Cluster rows by ``embedding`` and return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their float64 cosine similarity is greater than or equal to ``min_cosine``.
    ``component_id`` is the smallest ID in the connected component, and that row is marked ``kept``. The pivot trees
    are fitted on at most ``max_pivots`` vectors.

    Vectors that are null, empty, all zero, or contain a null or non-finite element are never linked, nor are vectors of
    different dimensions. A row with a null ID has no links and a null component. Repeated rows are treated like any
    other duplicates and each gets an output row. Empty input gives empty output, and other columns are ignored.
    """
    if not -1 <= min_cosine < 1:
        raise ValueError("the cosine must be at least -1 and below 1")
    vectors_df = select_columns(vectors_df, "vec_id", "embedding").selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    hashed_df = staged(
        vectors_df.mapInArrow(
            _compute_digests, "id long, vector array<double>, digest binary"
        )
    )
    distinct_df = staged(deduplicate_by_digest(hashed_df, ["vector"]))
    pivot_trees = _fit_pivot_trees(
        distinct_df, min(max_pivots, 1 + 3 * distinct_df.count() // (2 * tile_size))
    )
    components_df = with_components(
        hashed_df.drop("vector"),
        distinct_df,
        _find_links(distinct_df, pivot_trees, min_cosine, tile_size),
    )
    return components_df.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def _compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch["vector"].values.to_numpy(zero_copy_only=False)
        offsets = batch["vector"].offsets.to_pylist()
        digests = []
        for has_id, start, stop in zip(
            batch["id"].is_valid().to_pylist(), offsets, offsets[1:]
        ):
            vector = values[start:stop]
            is_valid = has_id and vector.any() and np.isfinite(vector).all()
            digests.append(xxhash.xxh3_128_digest(vector) if is_valid else None)
        yield batch.append_column("digest", pa.array(digests, pa.binary()))


def _fit_pivot_trees(distinct_df: DataFrame, num_pivots: int) -> PivotTrees:
    """Fit one pivot tree per vector dimension on a sample of the vectors.

    Digests are pseudorandom, so taking the smallest in each of ``num_pivots`` hash buckets gives a uniform sample.
    """
    sample_df = distinct_df.groupBy(pmod(F.hash("digest"), lit(num_pivots))).agg(
        min_by("vector", "digest").alias("vector")
    )
    sample = sorted(
        (row.vector for row in sample_df.collect()),
        key=lambda vector: (len(vector), vector),
    )
    pivot_trees, first_cell = {}, 0
    for dim, vectors in groupby(sample, len):
        pivot_trees[dim] = (
            first_cell,
            CoverTree.build(_l2_normalize(np.array(list(vectors))))[0],
        )
        first_cell += len(pivot_trees[dim][1].points)
    return pivot_trees


def _find_links(
    distinct_df: DataFrame, pivot_trees: PivotTrees, min_cosine: float, tile_size: int
) -> DataFrame:
    spark = distinct_df.sparkSession
    broadcast_pivots = spark.sparkContext.broadcast(
        {
            dim: (first_cell, tree.points)
            for dim, (first_cell, tree) in pivot_trees.items()
        }
    )

    def route_to_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                yield _assign_cells(
                    batch.slice(start, _ROUTING_BATCH_SIZE), broadcast_pivots.value
                )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tiles in zip(*batch.columns):
                yield from _traverse_tiles(tiles, min_cosine).batches()

    distinct_df = distinct_df.select("id", "digest", "copies", "vector")
    routed_df = staged(
        distinct_df.mapInArrow(
            route_to_cells, f"{distinct_df.schema.toDDL()}, cell long, distance double"
        )
    )
    cell_stats_df = routed_df.groupBy("cell").agg(count("*"), F.max("distance"))
    cell_stats = collect_bounded(
        cell_stats_df,
        sum(len(tree.points) for _, tree in pivot_trees.values()) + _MAX_LENGTHS,
        "vector lengths",
    )
    tile_counts_df = create_small_dataframe(
        spark,
        [(cell, -(-size // tile_size)) for cell, size, _ in cell_stats],
        "cell long, parts long",
    )
    bucketed_df = routed_df.join(broadcast(tile_counts_df), "cell").withColumn(
        "part", pmod(xxhash64("digest"), col("parts"))
    )
    tile_schema = "cell long, part long, tile struct<members: binary, nodes: binary>"
    tiles_df = staged(
        bucketed_df.groupBy("cell", "part").applyInArrow(_build_tile, tile_schema)
    )

    cell_pairs = _candidate_cell_pairs(
        pivot_trees,
        {cell: radius for cell, _, radius in cell_stats},
        distance(min_cosine),
    )
    pairs_df = spark.createDataFrame(cell_pairs)
    for side in "left", "right":
        pairs_df = pairs_df.join(
            tiles_df.toDF(side, f"{side}_part", f"{side}_tile"), side
        )
    pairs_df = pairs_df.filter("left != right OR left_part < right_part").select(
        "left_tile", "right_tile"
    )
    return (
        tiles_df.select("tile")
        .mapInArrow(compare_tiles, LINK_COUNT_SCHEMA)
        .union(pairs_df.mapInArrow(compare_tiles, LINK_COUNT_SCHEMA))
    )


def _assign_cells(
    batch: pa.RecordBatch, pivots: dict[int, tuple[int, np.ndarray]]
) -> pa.RecordBatch:
    """Assign each vector to its nearest pivot's cell. Vectors of an unsampled dimension share the cell ``-dim``."""
    dims = batch["vector"].value_lengths().to_numpy().astype(np.int64)
    cells, distances = -dims, np.zeros(len(batch))
    for dim in pivots.keys() & set(dims.tolist()):
        row_idx, (first_cell, points) = np.flatnonzero(dims == dim), pivots[dim]
        cosines = _l2_normalize(_to_matrix(batch["vector"].take(row_idx))) @ points.T
        cells[row_idx], distances[row_idx] = first_cell + cosines.argmax(
            axis=1
        ), distance(cosines.max(axis=1))
    return batch.append_column("cell", pa.array(cells)).append_column(
        "distance", pa.array(distances)
    )


def _candidate_cell_pairs(
    pivot_trees: PivotTrees, radii: dict[int, float], max_distance: float
) -> pa.Table:
    """Return each cell paired with itself, plus the cell pairs not pruned by the pivot trees' covering radii."""
    pairs = [np.array([list(radii)] * 2, np.int64)]
    for first_cell, tree in pivot_trees.values():
        tree = tree.widened(
            np.array(
                [radii.get(first_cell + leaf, 0.0) for leaf in range(len(tree.points))]
            )
        )
        leaf_counts = tree.stop - tree.start
        for a, b, _ in traverse(tree, tree, max_distance):
            pairs.append(
                first_cell
                + np.array(
                    range_cross_product(
                        tree.start[a], leaf_counts[a], tree.start[b], leaf_counts[b]
                    )
                )
            )
    return pa.table(list(np.concatenate(pairs, axis=1)), names=["left", "right"])


def _build_tile(members: pa.Table) -> pa.Table:
    matrix = _to_matrix(members["vector"])
    tree, order = CoverTree.build(_l2_normalize(matrix))
    # Downcast when lossless: most embeddings are float32, and a tile is shuffled once for each tile it is paired with.
    with np.errstate(over="ignore"):
        matrix = (
            matrix_f32
            if np.array_equal(matrix_f32 := matrix.astype(np.float32), matrix)
            else matrix
        )
    vectors = pa.FixedSizeListArray.from_arrays(matrix[order].ravel(), matrix.shape[1])
    tile = {
        "members": serialize_table(
            members.select(["id", "digest", "copies"])
            .take(order)
            .append_column("vector", vectors)
        ),
        "nodes": serialize_table(
            pa.table({name: getattr(tree, name) for name in _NODE_FIELDS})
        ),
    }
    return (
        members.select(["cell", "part"])
        .slice(0, 1)
        .append_column("tile", pa.array([tile]))
    )


def _traverse_tiles(
    tiles: Iterable[pa.StructScalar], min_cosine: float
) -> LinkAccumulator:
    """Find links within one tile or between two. Borderline leaf pairs are verified on the unnormalized vectors."""
    members, vectors, trees = [], [], []
    for tile in tiles:
        members.append(deserialize_table(tile["members"]))
        vectors.append(_rescale(_to_matrix(members[-1]["vector"])))
        trees.append(
            CoverTree(
                _l2_normalize(vectors[-1]),
                *[
                    column.to_numpy()
                    for column in deserialize_table(tile["nodes"]).columns
                ],
            )
        )
    left = trees[0]
    right = trees[-1]
    right_offset = sum(map(len, members[:-1]))
    accumulator = LinkAccumulator(
        pa.concat_tables(table.drop_columns("vector") for table in members)
    )
    for a, b, is_linked in traverse(left, right, distance(min_cosine)):
        x = vectors[0][left.start[a[~is_linked]]]
        y = vectors[-1][right.start[b[~is_linked]]]
        is_linked[~is_linked] = (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        ) >= min_cosine
        a, b = a[is_linked], b[is_linked]
        accumulator.link_runs(
            left.start[a],
            left.stop[a],
            right_offset + right.start[b],
            right_offset + right.stop[b],
        )
    return accumulator


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pa.chunked_array(vectors).combine_chunks().flatten().to_numpy()
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
