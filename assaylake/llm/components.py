"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm.storage import stored

#: How many links a task contracts at once.
CHUNK = 1 << 18


def _stars(links: np.ndarray) -> np.ndarray:
    """A link from each id to the smallest one that it reaches by ``links``, those to itself left out."""
    ids, ends = np.unique(links, return_inverse=True)
    ends, root = ends.reshape(-1, 2), np.arange(len(ids))
    while True:
        roots = root[ends]
        if (roots[:, 0] == roots[:, 1]).all():
            return np.stack([ids, ids[root]], 1)[root != np.arange(len(ids))]
        np.minimum.at(root, roots.max(1), roots.min(1))
        while (root[root] != root).any():
            root = root[root]


def _contracted(links: DataFrame, chunk: int) -> DataFrame:
    """The links, as read by each task, with every ``chunk`` of them reduced to its stars."""

    def made(held: list[np.ndarray]) -> pa.RecordBatch:
        stars = _stars(np.concatenate(held))
        return pa.RecordBatch.from_arrays([pa.array(stars[:, 0]), pa.array(stars[:, 1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([batch.column(c).to_numpy() for c in ("a", "b")], 1))
            if sum(map(len, held)) >= chunk:
                yield made(held)
                held = []
        if held:
            yield made(held)

    return links.mapInArrow(run, "a long, b long")


def connected_components(links: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has integer columns ``a`` and ``b``; self-links, repeats and either direction are fine.
    Returns ``id`` and ``component`` for every id in a link to another id; ids without one are absent.

    Tasks first reduce their links, a ``chunk`` at a time, to one from each id to the smallest that it
    reaches there. Where chunks disagree, two steps follow: every node links its larger neighbours to its
    smallest one, then its smaller neighbours. Each is an aggregation and a join of links, so a node with very
    many links is never gathered into one group, and the number of steps grows with the logarithm of the
    component size.
    """
    pairs = links.where("a <> b").select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
    links = stored(_contracted(pairs, chunk), "links")
    while True:
        links = stored(_contracted(links.coalesce(links.count() // chunk + 1), chunk), "links")
        reached = links.select(F.col("a").alias("id"), "b").unionByName(links.select(F.col("b").alias("id"), "b"))
        found = stored(reached.groupBy("id").agg(F.min("b").alias("component"), F.max("b").alias("other")), "components")
        if found.where("component <> other").isEmpty():
            return found.select("id", "component")
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        grown = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = grown.where("a <> b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        joined = down.join(least, "a")
        links = stored(
            joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a <> b")
            .unionByName(least.withColumnRenamed("least", "b"))
            .distinct(),
            "links",
        )
