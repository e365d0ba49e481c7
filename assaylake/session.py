"""Session settings the jobs rely on, and the shared folder for checkpoints and work tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for large runs: adaptive execution re-plans joins and partition counts at runtime and
# splits skewed join partitions (one assay holds a tenth of all activities).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(spark: SparkSession) -> None:
    """Set each recommended setting that the application did not configure when it started."""
    launched = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if not launched.contains(key):
            spark.conf.set(key, value)


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Another session of the same application with the settings of ``spark`` and these; ``spark`` keeps its own."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | settings).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir`` (or set on the context).

    A cluster must name one. A local session (one machine) without one gets a fresh temporary
    folder, recorded in the session so later calls use the same folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="assaylake-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/assaylake/{name}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a reliable checkpoint, cutting its lineage.

    Reliable checkpoints survive the loss of the executors that computed them.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, as a Parquet table in a work folder of the job ``name``, and read it from there.

    Unlike a checkpoint, which holds whole rows uncompressed, it lets later steps read single columns.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
