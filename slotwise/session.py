"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC.

    Instants are rendered and truncated in the session zone, and the published
    text is always UTC, so every job entry point calls this first.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their written tables and reliable checkpoints under it, so that
    lost executors never lose finished work. On a cluster the setting must be
    present; a local-mode session without it gets a fresh local folder.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster folder; use a fresh local one.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="slotwise-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder; return it."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def materialize(df):
    """Checkpoint ``df`` under the shared folder and return the checkpointed copy.

    Used where one expensive intermediate feeds several branches of a plan
    (for example the counts and the rows of a ranking): the branches then read
    the written copy instead of recomputing its lineage, and a lost executor
    never forces the lineage to run again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Write ``df`` as a compressed table under the shared folder and read it back.

    Serves like ``materialize`` where rows are many or wide: a checkpoint isn't compressed.
    Joins also know the size of a written table, so that a small one isn't shuffled.
    """
    path = f"{shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
