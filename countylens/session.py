"""Session helpers: where to put materialised data and checkpoints, and where to observe metrics."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir`` (session or context setting) or
    from the directory set with ``SparkContext.setCheckpointDir``.  Jobs that
    materialise intermediate tables or keep stream progress write below it,
    so lost executors never lose state held on one machine.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running this job."
        )
    return str(value).rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/countylens/{label}-{uuid.uuid4().hex[:12]}"


def sibling_session(spark: SparkSession) -> SparkSession:
    """Another session on the same cluster with the settings of ``spark``.

    Metrics are observed there (``DataFrame.observe``): in a session that has
    observed any, MLlib models with a summary can no longer be applied.
    """
    other = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if other.conf.get(key, None) != value:
            other.conf.set(key, value)
    return other


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint directory at the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan holds a non-deterministic step (row ids, sampled range
    bounds) whose result must stay identical across recomputation after an
    executor loss.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
