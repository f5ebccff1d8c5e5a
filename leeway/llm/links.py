"""Cluster similar rows into connected components without materializing the matching pairs.

A similarity join supplies *rows* with an ``id`` and a content ``digest``. Exact duplicates collapse into one *item*.
Each task compares a bounded set of items and emits only a link count per item and a spanning forest of the links.
"""

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    struct,
)

from leeway.llm.rows import staged

LINK_COUNT_SCHEMA = (
    "id long, digest binary, links long, root_id long, root_digest binary"
)

_SALT_BUCKETS = 1024


def deduplicate_by_digest(df: DataFrame, content_columns: Sequence[str]) -> DataFrame:
    """Return one item per digest, with its minimum ``id`` and number of ``copies``. Null digests are dropped."""
    return (
        df.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            collect_set(_salt("id")).alias("salts"),
            *[first(name).alias(name) for name in content_columns],
        )
    )


class LinkAccumulator:
    """Tracks link counts and a union-find forest for one task's items (``id``, ``digest``, ``copies``)."""

    def __init__(self, items: pa.Table):
        self._items = items.select(["id", "digest"])
        self._copies_before = np.concatenate(
            [[0], np.cumsum(items["copies"].to_numpy())]
        )
        self._link_steps = np.zeros(len(items) + 1, np.int64)
        # Index the forest by id rank so that every task roots each component at the smallest id it sees.
        self._by_id = np.argsort(items["id"].to_numpy(), kind="stable")
        self._rank = np.argsort(self._by_id)
        self._root = np.arange(len(items))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between individual items. Each pair must be passed at most once."""
        self._count(left, left + 1, right, right + 1)
        self._unite(left, right)

    def link_runs(
        self,
        left: np.ndarray,
        left_stop: np.ndarray,
        right: np.ndarray,
        right_stop: np.ndarray,
    ) -> None:
        """Link every item in each range [left, left_stop) to every item in the corresponding [right, right_stop)."""
        self._count(left, left_stop, right, right_stop)
        size = len(self._root)
        start_counts = np.bincount(np.concatenate([left, right]), minlength=size)
        end_counts = np.bincount(
            np.concatenate([left_stop, right_stop]) - 1, minlength=size
        )
        linked_to_next = np.flatnonzero(np.cumsum(start_counts - end_counts))
        self._unite(
            np.concatenate([left, linked_to_next]),
            np.concatenate([right, linked_to_next + 1]),
        )

    def batches(self) -> list[pa.RecordBatch]:
        """Return one ``LINK_COUNT_SCHEMA`` row for each item with at least one link."""
        link_counts = np.cumsum(self._link_steps[:-1])
        linked = np.flatnonzero(link_counts)
        items = self._items.take(linked)
        roots = self._items.take(self._by_id[self._root[self._rank[linked]]])
        names = ["id", "digest", "links", "root_id", "root_digest"]
        return pa.table(
            [*items.columns, link_counts[linked], *roots.columns], names=names
        ).to_batches()

    def _count(
        self,
        left: np.ndarray,
        left_stop: np.ndarray,
        right: np.ndarray,
        right_stop: np.ndarray,
    ) -> None:
        for (start, stop), (other_start, other_stop) in permutations(
            [(left, left_stop), (right, right_stop)]
        ):
            neighbor_counts = (
                self._copies_before[other_stop] - self._copies_before[other_start]
            )
            np.add.at(self._link_steps, start, neighbor_counts)
            np.add.at(self._link_steps, stop, -neighbor_counts)

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        left = self._root[self._rank[left]]
        right = self._root[self._rank[right]]
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents
            left, right = self._root[left], self._root[right]


def with_components(
    df: DataFrame, items: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id``. Exact duplicates are linked; rows with a null digest are singletons."""
    link_counts = staged(link_counts)
    node = struct("id", "digest")
    root = struct(col("root_id").alias("id"), col("root_digest").alias("digest"))
    roots = connected_components(
        link_counts.select(node.alias("node"), root.alias("root"))
    )
    partial_stats = (
        items.select(
            "digest",
            (col("copies") - 1).alias("links"),
            col("id").alias("root_id"),
            "salts",
        )
        .unionByName(link_counts.select("digest", "links"), allowMissingColumns=True)
        .unionByName(
            roots.select("node.digest", col("root.id").alias("root_id")),
            allowMissingColumns=True,
        )
    )
    digest_stats = partial_stats.groupBy("digest").agg(
        F.sum("links").alias("n_links"),
        F.min("root_id").alias("component_id"),
        explode(first("salts", ignorenulls=True)).alias("salt"),
    )
    joined = (
        df.withColumn("salt", _salt("id"))
        .join(digest_stats, ["digest", "salt"])
        .drop("salt")
    )
    singletons = df.filter(col("digest").isNull()).withColumns(
        {"n_links": lit(0), "component_id": col("id")}
    )
    return joined.unionByName(singletons)


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (``node``, ``root``) to stars, where all other nodes in a component point to its minimum node.

    Alternates large-star and small-star steps (Kiveris et al., 2014), so even a path of n nodes converges in about
    log(n) steps. High-degree nodes are salted by each edge's other endpoint to avoid skew.
    """
    edges = _orient_edges(edges)
    while True:
        edges = staged(edges.distinct())
        endpoints = edges.unionByName(
            edges.select(col("root").alias("node"), _salt("node").alias("salt")),
            allowMissingColumns=True,
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("root").alias("lowest"),
            count("root").alias("roots"),
            collect_set("salt").alias("salts"),
        )
        if (
            nodes.filter(
                (col("roots") > 1) | (col("roots") == 1) & (F.size("salts") > 0)
            ).count()
            == 0
        ):
            return edges
        min_neighbors = nodes.select(
            col("node").alias("root"), "lowest", explode("salts").alias("salt")
        )
        large_star = edges.withColumn("salt", _salt("node")).join(
            min_neighbors, ["root", "salt"]
        )
        large_star = large_star.select(
            "node", coalesce("lowest", "root").alias("root")
        ).withColumn("salt", _salt("root"))
        salts = explode(collect_set("salt")).alias("salt")
        small_star = large_star.join(
            large_star.groupBy("node").agg(F.min("root").alias("lowest"), salts),
            ["node", "salt"],
        )
        edges = _orient_edges(
            small_star.selectExpr(
                "explode(array(node, root)) AS node", "lowest AS root"
            )
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return edges.filter(col("node") != col("root")).select(*endpoints)


def _salt(column: str) -> Column:
    return pmod(F.hash(column), lit(_SALT_BUCKETS))
