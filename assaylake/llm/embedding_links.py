"""Near-duplicate embeddings by lattice hashing, confirmed by cosine in double precision."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.components import connected_components
from assaylake.llm.storage import stored
from assaylake.llm.words import mixed

#: Independent random projections, each to BLOCKS times eight dimensions.
TABLES, BLOCKS = 8, 2
#: Lattice units that a distance of one between unit vectors takes in a projection, per dimension.
SCALE = 0.6
#: Nearest other lattice points that are probed in each block, besides the vector's own.
PROBES = 3
#: Vectors of a cell that one task compares with as many others at a time.
BLOCK_ROWS = 512


def _shortest_lattice_vectors() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice: two entries of +-1, or eight of +-1/2 with an even number of minuses."""
    pairs = []
    for i, j in combinations(range(8), 2):
        for x, y in product((1.0, -1.0), repeat=2):
            v = np.zeros(8)
            v[i], v[j] = x, y
            pairs.append(v)
    halves = [np.array(signs) / 2 for signs in product((1.0, -1.0), repeat=8) if np.prod(signs) > 0]
    return np.array(pairs + halves)


_STEPS = _shortest_lattice_vectors()


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row of eight numbers.

    E8 is the whole-number points with an even sum together with the same points moved by one half in
    every direction. In each of the two, round, and if the sum is odd round the worst entry the other way.
    """
    best, least = None, None
    for shift in (0.0, 0.5):
        y = x - shift
        point = np.rint(y)
        odd = np.flatnonzero(point.sum(1) % 2)
        rest = y[odd] - point[odd]
        worst = np.abs(rest).argmax(1)
        point[odd, worst] += np.where(rest[np.arange(len(odd)), worst] >= 0, 1, -1)
        point += shift
        far = ((x - point) ** 2).sum(1)
        if best is None:
            best, least = point, far
        else:
            closer = far < least
            best = np.where(closer[:, None], point, best)
    return best


def _hashed(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A hash of each row of lattice coordinates, which are multiples of one half."""
    return mixed(((2 * points).astype(np.int64).view(np.uint64) * weights).sum(-1, dtype=np.uint64))


def lattice_cells(unit: np.ndarray, seed: int = 7) -> np.ndarray:
    """The hashed cells, own and probed, of each unit vector in all tables."""
    rng = np.random.default_rng(seed)
    weights = rng.integers(0, 1 << 63, (BLOCKS, 8), np.uint64) * np.uint64(2) + np.uint64(1)
    cells = []
    for table in range(TABLES):
        own, near = [], []
        for block in range(BLOCKS):
            x = unit @ rng.standard_normal((unit.shape[1], 8)) * SCALE
            point = nearest_lattice_points(x)
            closest = np.argsort(-((x - point) @ _STEPS.T), axis=1)[:, :PROBES]
            own.append(_hashed(point, weights[block]))
            near.append(_hashed(point[:, None, :] + _STEPS[closest], weights[block]))
        salt = np.uint64(table + 1)
        cells.append(mixed(sum(own) + salt)[:, None])
        for block in range(BLOCKS):
            cells.append(mixed(near[block] + (sum(own) - own[block] + salt)[:, None]))
    return np.concatenate(cells, axis=1).view(np.int64)


def _unit_vectors(column: pa.Array) -> np.ndarray:
    """Each row's vector scaled to length one in double precision; the rows share one length."""
    raw = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    raw = raw / np.abs(raw).max(1, keepdims=True)
    return raw / np.sqrt((raw * raw).sum(1, keepdims=True))


def _block_links(key: tuple[pa.Scalar, ...], table: pa.Table, threshold: float) -> pa.Table:
    """Links within one pair of blocks of a cell: per vector their number and its smallest reachable id."""
    ids, side = table["vec_id"].to_numpy(), table["side"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, side = ids[order], side[order]
    unit = _unit_vectors(table["embedding"].combine_chunks())[order]
    cells = np.stack(table["cells"].to_numpy())[order]
    here, first, second = (x.as_py() for x in key)
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    if first != second:
        linked &= side[:, None] != side[None, :]
    # A pair that meets in several cells counts in the one with the smallest hash.
    earlier, member = np.unique(np.where(cells < here, cells, here), return_inverse=True)
    member = member.reshape(cells.shape)
    inside = np.zeros((len(ids), len(earlier)), bool)
    inside[np.arange(len(ids))[:, None], member] = True
    inside = inside[:, earlier != here].astype(np.float32)
    inside = inside[:, inside.sum(0) > 1]
    new = linked & (inside @ inside.T == 0)
    root = np.arange(len(ids))
    while True:
        reach = np.minimum(root, np.where(linked, root[None, :], len(ids)).min(1))
        if (reach == root).all():
            break
        root = reach
    found = np.flatnonzero(linked.any(1))
    return pa.Table.from_arrays(
        [pa.array(ids[found]), pa.array(new.sum(1)[found], pa.int64()), pa.array(ids[root[found]])],
        names=["vec_id", "n_links", "least"],
    )


def embedding_links(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link embeddings of the same label whose cosine is at least ``threshold``, and group them.

    ``vectors`` needs ``vec_id`` (unique integers), ``embedding`` (array of numbers) and ``label``;
    other columns are ignored. Returns per row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and ``kept`` (whether it is that
    id). A row whose label or vector is null, or whose vector is empty, zero or holds a null or
    non-finite number, links with nothing. Vectors of different lengths never link. An empty table
    gives an empty result.

    Random projections are decoded to points of the E8 lattice; vectors that share a cell, their own
    or a neighbouring one that they probe, are compared. A cell with many vectors is compared in
    pairs of blocks, each a group of its own, which return counts and one link per vector, not pairs.
    """
    numbers = F.col("embedding")
    usable = (
        F.col("label").isNotNull()
        & (F.size(numbers) > 0)
        & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(numbers, lambda x: x != 0)
    )
    plain = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    clean = plain.where(F.coalesce(usable, F.lit(False))).withColumn("kind", F.xxhash64("label", F.size("embedding")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                kind = part.column("kind").to_numpy().view(np.uint64)
                for at in range(0, len(part), 2000):
                    unit = _unit_vectors(part.column("embedding").slice(at, 2000))
                    cells = mixed(lattice_cells(unit).view(np.uint64) ^ kind[at : at + 2000, None]).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("vec_id").slice(at, 2000), pa.array(list(np.sort(cells, axis=1)), pa.list_(pa.int64()))],
                        names=["vec_id", "cells"],
                    )

    hashes = stored(clean.select("vec_id", "embedding", "kind").mapInArrow(hashed, "vec_id long, cells array<long>"), "lattice_cells")
    members = hashes.select("vec_id", F.explode(F.array_distinct("cells")).alias("cell"))
    shared = members.groupBy("cell").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("vec_id", "cell"), blocks).cast("int")
    dealt = (
        members.join(shared, "cell")
        .select("vec_id", "cell", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("vec_id", "cell", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), F.col("own").alias("side"))
    )
    parts = (
        dealt.join(clean.select("vec_id", "embedding"), "vec_id")
        .join(hashes, "vec_id")
        .groupBy("cell", "first", "second")
        .applyInArrow(lambda key, table: _block_links(key, table, threshold), "vec_id long, n_links long, least long")
    )
    parts = stored(parts.groupBy("vec_id", "least").agg(F.sum("n_links").alias("n_links")), "vector_links")
    groups = connected_components(parts.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    return (
        plain.select("vec_id")
        .join(parts.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")), "vec_id", "left")
        .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups over the whole ``embeddings`` table."""
    return embedding_links(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
