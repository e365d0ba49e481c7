"""Random order for training files by a two-pass external shuffle, in built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.llm.storage import stored

#: Text that one bucket holds on average; a task shuffles one bucket in memory.
BUCKET_BYTES = 16 << 20


def shuffled_shards(rows: DataFrame, key: str, text: str, shards: int, seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Put all rows into ``shards`` shards in random order, row counts at most one apart.

    Returns the columns of ``rows`` with ``shard`` (from 0) and ``slot`` (place in the shard, gapless
    from 0); the names must be free in ``rows``. Any column may hold nulls, rows may repeat, an empty
    table gives an empty result. The first pass scatters rows over buckets by a seeded hash of ``key``
    and ``text``, the second shuffles each bucket in memory (Fisher-Yates) and writes it; the written
    order is final, so a lost executor cannot change places already given out. Buckets are laid end to
    end and dealt to the shards in turn.
    """
    total = rows.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    scattered = rows.select(
        F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(buckets)).alias("bucket"), F.struct(*(rows[c] for c in rows.columns)).alias("row")
    )
    order = F.shuffle(F.array_sort(F.collect_list("row")), seed)
    written = stored(
        scattered.repartition(buckets, "bucket").groupBy("bucket").agg(order.alias("rows")).select("bucket", F.posexplode("rows").alias("place", "row")),
        "shuffled_buckets",
    )
    sizes = written.groupBy("bucket").agg(F.count("*").alias("n"))
    # One row per bucket, so the running total over all of them is short.
    before = F.sum("n").over(Window.orderBy("bucket")) - F.col("n")
    place = F.col("place") + F.col("before")
    return written.join(sizes.select("bucket", before.alias("before")), "bucket").select(
        "row.*", F.pmod(place, F.lit(shards)).cast("int").alias("shard"), F.floor(place / shards).cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of the whole ``documents`` table: per document its shard, slot, size and text checksum."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return shuffled_shards(docs, "doc_id", "text", 8).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
