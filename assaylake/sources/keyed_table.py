"""Tables with one row per key that later rows update in place, and single-pass writes that count what they write."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from assaylake.operators.versions import first_per_key

#: A new table gets one bucket for about so many rows of its first merge, but no fewer than LEAST_BUCKETS.
#: One task reads and writes a whole bucket.
ROWS_PER_BUCKET, LEAST_BUCKETS = 100_000, 8


def _fs(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, target = _fs(spark, path)
    return fs.exists(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    fs, target = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(target) if f.isDirectory()]


@dataclass(frozen=True)
class Written:
    """A written table and the counts that were taken while it was written."""

    rows: DataFrame
    counts: dict[str, int]


def write_counted(df: DataFrame, path: str, counts: Mapping[str, Column], split_by: str | None = None) -> Written:
    """Write ``df`` to a new folder and return it with aggregates of its rows, all in one pass.

    The counts are taken in the tasks that write, so a task that runs again after a lost executor counts
    once. With ``split_by``, rows with each value of that column get a folder of their own, such as
    ``found=false``, which other jobs can read as a table.
    """
    seen = Observation()
    writer = df.observe(seen, *[c.alias(name) for name, c in counts.items()]).write
    (writer.partitionBy(split_by) if split_by else writer).parquet(path)
    return Written(df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns), dict(seen.get))


class KeyedTable:
    """One row per key, dealt into buckets by the key's hash; a merge rewrites only the buckets it changes.

    A merge writes new files for its buckets and then one row in the list of commits, which makes them the
    valid ones. A merge that stopped earlier leaves no trace in what readers see and can simply run again.
    Each merge also records where its rows came from (loads, stream batches); rows of a recorded source are
    skipped, so running a job twice changes nothing. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int | None = None) -> None:
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets

    def _commits(self) -> DataFrame | None:
        path = f"{self.path}/commits"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema("version INT, folder STRING, buckets INT, changed ARRAY<INT>").parquet(path)

    def version(self) -> int:
        """How many merges changed the table."""
        commits = self._commits()
        return 0 if commits is None else commits.count()

    def _files(self, commits: DataFrame) -> dict[int, str]:
        """The folder that holds each bucket now; as long as the number of buckets."""
        latest = commits.select("version", "folder", F.explode("changed").alias("bucket")).groupBy("bucket")
        return {r.bucket: f"{self.path}/rows/{r.folder}/_bucket={r.bucket}" for r in latest.agg(F.max_by("folder", "version").alias("folder")).collect()}

    def read(self) -> DataFrame:
        """All rows as of the last commit."""
        commits = self._commits()
        if commits is None:
            raise FileNotFoundError(f"no committed rows under {self.path}")
        return self.spark.read.parquet(*self._files(commits).values())

    def sources(self) -> DataFrame | None:
        """Where the merged rows came from, one ``source`` a row; None before the first merge."""
        commits = self._commits()
        if commits is None:
            return None
        folders = [r.folder for r in commits.select("folder").collect()]
        return self.spark.read.schema("source STRING").parquet(*[f"{self.path}/sources/{f}" for f in folders])

    def merge(
        self, rows: DataFrame, newest: Sequence[Column] = (), source: Column | str | None = None, expected: int | None = None
    ) -> int:
        """Put ``rows`` into the table and return how many buckets were rewritten.

        Per key the first row by ``newest`` stays, among stored and incoming ones; in a tie, an incoming one.
        ``source`` names each row's origin, or the one origin of all; rows of an origin that was merged before
        are left out.

        The first merge computes ``rows`` once if ``expected`` says about how many there are. Otherwise they are
        kept while they are counted and their buckets looked up.
        """
        commits, done = self._commits(), self.sources()
        if isinstance(source, Column):
            origins = rows.select(source.cast("string").alias("source")).distinct()
            if done is not None:
                rows = rows.withColumn("_source", source.cast("string")).join(done.withColumnRenamed("source", "_source"), "_source", "left_anti").drop("_source")
                origins = origins.join(done, "source", "left_anti")
        else:
            if done is not None and source is not None and not done.filter(F.col("source") == source).isEmpty():
                return 0
            origins = self.spark.createDataFrame([(source or uuid.uuid4().hex,)], "source STRING").coalesce(1)
        if commits is None and (self.buckets or expected is not None):
            return self._write(rows, newest, origins, self.buckets or self._bucket_count(expected))
        kept = rows.persist()
        try:
            if commits is None:
                return self._write(kept, newest, origins, self._bucket_count(kept.count()))
            return self._write(kept, newest, origins, commits.first().buckets, self._files(commits))
        finally:
            kept.unpersist()

    @staticmethod
    def _bucket_count(rows: int) -> int:
        return max(LEAST_BUCKETS, -(-rows // ROWS_PER_BUCKET))

    def _write(self, rows: DataFrame, newest: Sequence[Column], origins: DataFrame, buckets: int, files: Mapping[int, str] | None = None) -> int:
        """Write new files for the buckets of ``rows``, with what ``files`` holds of them so far, and commit them."""
        bucket = F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")
        merged = rows.withColumns({"_bucket": bucket, "_new": F.lit(1)})
        if files:
            changed = [r[0] for r in merged.select("_bucket").distinct().collect()]
            if stored := [files[b] for b in changed if b in files]:
                old = self.spark.read.parquet(*stored).select(rows.columns)
                merged = merged.unionByName(old.withColumns({"_bucket": bucket, "_new": F.lit(0)}))
        # Each bucket has a task of its own, which writes it as one file.
        merged = first_per_key(merged.repartitionById(buckets, "_bucket"), ["_bucket", self.key], [*newest, F.col("_new").desc()])
        folder = uuid.uuid4().hex
        merged.drop("_new").write.partitionBy("_bucket").parquet(f"{self.path}/rows/{folder}")
        changed = sorted(int(name.split("=")[1]) for name in folder_names(self.spark, f"{self.path}/rows/{folder}") if "=" in name)
        if not changed:
            return 0
        origins.write.parquet(f"{self.path}/sources/{folder}")
        commit = self.spark.createDataFrame([(self.version() + 1, folder, buckets, changed)], "version INT, folder STRING, buckets INT, changed ARRAY<INT>")
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return len(changed)
