"""Where jobs keep intermediate tables, checkpoints and streaming state.

On a cluster this must be shared storage that every executor can reach; the session's
``spark.checkpoint.dir`` names it.  Jobs never fall back to a machine-local folder.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None under Spark Connect, whose server reads
    ``spark.checkpoint.dir`` itself."""
    try:
        return spark.sparkContext
    except PySparkNotImplementedError:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that cut lineage or keep state need a "
            "shared folder"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the SparkContext checkpoint directory follow ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    context = _context(spark)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession):
    """Free the shuffle files of each write as soon as it ends."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.unset(FREE_SHUFFLES) if before is None else spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back, with the shuffle files of that work freed.

    Later steps neither repeat the work nor depend on the executors that did it.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, purpose)
    with freed_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
