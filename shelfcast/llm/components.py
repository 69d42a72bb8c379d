"""Connected components of a table of links, without holding the graph in one place.

Links are dealt into partitions of bounded size.  Each partition reduces its
links to one row per node that names the smallest node it reaches there.  Nodes
that got different answers from different partitions link those answers, which
gives a much smaller table for the next level.  The levels are then resolved
from the smallest back to the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.stored import stored

LINKS_PER_PARTITION = 500_000


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links a-b, and for each the smallest node it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, nearer := root[root]):
            root = nearer
        if np.array_equal(root, before):
            return nodes, nodes[root]


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = [(x.column(0).to_numpy(), x.column(1).to_numpy()) for x in batches if x.num_rows]
    if links:
        nodes, roots = smallest_reachable(*(np.concatenate(x) for x in zip(*links, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots)], ["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node.

    ``links`` has two bigint columns without nulls; their names don't matter.
    Repeated links and links from a node to itself are allowed.  A table without
    links gives a table without rows.
    """
    a, b = links.columns
    links = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")), "links")
    levels = []
    while n := links.count():
        parts = -(-n // LINKS_PER_PARTITION)
        dealt = links.repartition(parts) if parts > 1 else links.coalesce(1)
        reduced = stored(dealt.mapInArrow(_reduce, "node bigint, root bigint"), "roots")
        if parts == 1:
            levels.append(reduced.withColumnRenamed("root", "component"))
            break
        nearest = reduced.groupBy("node").agg(F.min("root").alias("component"))
        levels.append(stored(nearest, "nearest"))
        links = stored(
            reduced.join(levels[-1], "node")
            .where("root != component")
            .select(F.col("root").alias("a"), F.col("component").alias("b"))
            .distinct(),
            "links",
        )
    if not levels:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = levels.pop()
    while levels:
        further = found.select(F.col("node").alias("component"), F.col("component").alias("_further"))
        found = stored(
            levels.pop()
            .join(further, "component", "left")
            .select("node", F.coalesce("_further", "component").alias("component")),
            "components",
        )
    return found
