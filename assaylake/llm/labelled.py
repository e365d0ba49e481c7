"""Join texts with labels for training, and the rule that keeps some documents out of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept out of training: one of ``folds`` parts by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds == 0


def training_texts(docs: DataFrame, labels: DataFrame, label: str, fit_rows: int = 0, most_rows: int = 0) -> DataFrame:
    """Texts with a known ``label`` (0 or 1) from documents that are not held out.

    Returns ``text``, ``label`` and ``fit``, which marks ``fit_rows`` of them chosen by a hash of the id.
    Null ids, null labels and labels without a text are left out; a document labelled twice counts with
    its larger label. With ``most_rows``, at most so many labels are used, chosen by a hash of the id; they
    are small enough to send to every task, so no text is shuffled to meet its label.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    if most_rows:
        known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows).select("doc_id", F.lit(True).alias("fit"))
    known = known.join(chosen, "doc_id", "left") if fit_rows else known.withColumn("fit", F.lit(False))
    if most_rows:
        known = F.broadcast(known)
    return docs.select("doc_id", "text").join(known, "doc_id").select("text", "label", F.coalesce("fit", F.lit(False)).alias("fit"))
