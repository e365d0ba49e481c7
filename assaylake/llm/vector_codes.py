"""Compress vectors to short codes: one codebook for each part, its nearest entries found by Orchard's search."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.storage import stored
from assaylake.llm.vectors import of_one_length, scaled_down

#: Vectors that a task searches for at a time.
BLOCK = 8192
#: Scaled components up to this size have exact squared distances in 64 bits, for parts of up to 128 of them.
LARGEST = 2**27


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each of ``points`` and its squared distance; ties go to the lower index.

    Every entry has a list of all entries by their distance from it. A point walks down the list of its best
    entry so far and changes to the list of a better one as soon as it meets one. It skips entries it has
    seen, and is done when the next one is more than twice as far from its best entry as the point is: no
    later entry can be as near. All points of the block take their steps together.
    """
    apart = ((entries[:, None] - entries[None]) ** 2).sum(2)
    lists = np.argsort(apart, axis=1, kind="stable")
    best = np.zeros(len(points), np.int64)
    distance = ((points - entries[0]) ** 2).sum(1)
    seen = np.zeros((len(points), len(entries)), bool)
    seen[:, 0] = True
    step = np.zeros(len(points), np.int64)
    walking = np.arange(len(points))
    while len(walking):
        near = lists[best[walking], step[walking]]
        # Twice as far is four times the square.
        within = apart[best[walking], near] <= 4 * distance[walking]
        walking, near = walking[within], near[within]
        step[walking] += 1
        new = ~seen[walking, near]
        at, entry = walking[new], near[new]
        seen[at, entry] = True
        found = ((points[at] - entries[entry]) ** 2).sum(1)
        better = (found < distance[at]) | ((found == distance[at]) & (entry < best[at]))
        at = at[better]
        best[at], distance[at], step[at] = entry[better], found[better], 0
        walking = walking[step[walking] < len(entries)]
    return best, distance


@dataclass
class Codebooks:
    """``entries[part, entry]`` are whole numbers: components times ``scale``, rounded down."""

    entries: np.ndarray
    scale: int

    def parts_of(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Blocks of vectors as (vector, part, component), each with the row at which it begins."""
        for at in range(0, len(column), BLOCK):
            block = scaled_down(column.slice(at, BLOCK), self.scale, LARGEST)
            yield at, block.reshape(len(block), len(self.entries), -1)

    def sha256(self) -> str:
        """Digest of all components, by part, entry and place, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> Codebooks | None:
    """Codebooks for the equal consecutive ``parts`` of the vectors, by ``rounds`` of assigning and averaging.

    ``vectors`` needs ``vec_id`` and ``embedding``, all finite and of one length, which ``parts`` divides.
    The first entries are the parts of the vectors with the smallest ids. Each round puts every part to its
    nearest entry and moves the entry to their mean, rounded down; an entry without parts stays. A task
    sends one sum per entry and component, whatever the number of its rows. None for an empty table.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    if not first.num_rows:
        return None
    start = scaled_down(first["embedding"].combine_chunks(), scale, LARGEST)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    books = Codebooks(start.reshape(len(start), parts, -1).transpose(1, 0, 2), scale)
    for _ in range(rounds):
        books = Codebooks(_moved(vectors, books), scale)
    return books


def _moved(vectors: DataFrame, books: Codebooks) -> np.ndarray:
    """The entries after one round over all vectors."""
    n_parts, n_entries, width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(books.entries.shape, np.int64)
        count = np.zeros((n_parts, n_entries), np.int64)
        for batch in batches:
            for _, block in books.parts_of(batch.column("embedding")):
                for part in range(n_parts):
                    best, _ = nearest_entries(block[:, part], books.entries[part])
                    np.add.at(total[part], best, block[:, part])
                    count[part] += np.bincount(best, minlength=n_entries)
        place = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()), pa.array(np.repeat(count.ravel(), width))], names=["place", "total", "n"])

    rows = (
        vectors.select("embedding")
        .mapInArrow(sums, "place long, total long, n long")
        .groupBy("place")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .where("n > 0")
        .toArrow()
    )
    moved = books.entries.copy().ravel()
    place = rows["place"].to_numpy()
    moved[place] = rows["total"].to_numpy() // rows["n"].to_numpy()
    return moved.reshape(books.entries.shape)


def vector_codes(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """The code of each vector: ``code``, two hex digits for the entry of each part, and ``error``.

    ``error`` is the squared distance between the scaled vector and what its code stands for. Needs
    ``vec_id``, ``label`` and ``embedding`` and returns the first two with the code.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in books.parts_of(batch.column("embedding")):
                found = [nearest_entries(block[:, part], entries) for part, entries in enumerate(books.entries)]
                codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
                rows = batch.slice(at, len(block))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id"), rows.column("label"), pa.array([c.tobytes().hex() for c in codes]), pa.array(sum(d for _, d in found))],
                    names=["vec_id", "label", "code", "error"],
                )

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    )


def compressed_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Fit codebooks to all vectors and return each one's code, its error and the error of its label.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Rows whose vector is
    null, empty or holds a null or non-finite number are left out, and so are those whose length isn't that of
    the smallest id's. ``label_error`` is the sum over all rows of a label, null labels together. Repeated
    rows count as often as they occur. An empty table gives an empty result.
    """
    usable = of_one_length(vectors.select("vec_id", "embedding", "label"))
    books = fit_codebooks(usable, parts, entries, rounds, scale)
    # Without vectors there is nothing to encode, but the columns are the same.
    codes = stored(vector_codes(usable, books or Codebooks(np.zeros((parts, 1, 0), np.int64), scale)), "vector_codes")
    # Written first, so Spark knows whether the totals are few enough to send to all tasks.
    totals = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors")
    return (
        codes.join(totals.withColumnRenamed("label", "of_label"), F.col("label").eqNullSafe(F.col("of_label")))
        .select("vec_id", "code", "error", "label_error")
        .withColumn("codebooks_sha256", F.lit(books.sha256() if books else None).cast("string"))
    )


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of eight parts for the whole ``embeddings`` table."""
    return compressed_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
