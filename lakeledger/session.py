"""Session helpers: shared work folders and task counts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


class WorkDirUnset(RuntimeError):
    """The session names no shared folder for intermediate data."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder) and
    makes sure ``DataFrame.checkpoint`` writes there. Executors may be lost
    at any time, so lineage is cut only with reliable checkpoints here.
    """
    sc = spark.sparkContext
    conf = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    current = sc.getCheckpointDir()
    if current is None:
        if not conf:
            raise WorkDirUnset(f"set {CHECKPOINT_DIR_CONF} to a folder all executors can reach")
        sc.setCheckpointDir(conf)
        current = sc.getCheckpointDir()
    return conf or current


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint folder for one run's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared work folder and
    return a DataFrame reading it back.

    This cuts the lineage (a lost executor never forces recomputation of the
    plan, and side effects in it run once) and is used before appending rows
    to a ledger the plan itself reads, so the appended rows do not change
    the result afterwards.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "staged")
    df.write.parquet(path)
    return spark.read.parquet(path)


def task_count(spark: SparkSession, items: int, per_core: int = 2) -> int:
    """Tasks for a per-file step over ``items`` files: one file per task up
    to ``per_core`` tasks per core of the cluster, then several files per
    task (a task costs a fixed start-up; a file rarely needs a whole core)."""
    return max(1, min(items, per_core * spark.sparkContext.defaultParallelism))
