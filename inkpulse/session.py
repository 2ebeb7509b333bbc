"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A local session with the settings the jobs expect (for tests and tools)."""
    builder = SparkSession.builder.master(master).config(
        "spark.sql.shuffle.partitions", str(shuffle_partitions)
    )
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir`.

    Jobs that cut lineage or keep stream state write only below this folder.
    A local-mode session without the setting gets a fresh folder of its own;
    on a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        import tempfile

        path = tempfile.mkdtemp(prefix="inkpulse-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def store_root(spark: SparkSession) -> str:
    """The folder whose tables and stream checkpoints later sessions find again: the one
    that `spark.checkpoint.dir` names, below which each session has a folder of its own."""
    return spark.conf.get("spark.checkpoint.dir", None) or os.path.dirname(checkpoint_dir(spark))


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Writes `df` once as Parquet below the shared checkpoint folder and
    reads it back: a lineage cut that costs one pass over the data (a
    reliable `checkpoint()` computes its input twice unless it is cached),
    and that a lost executor does not undo.
    """
    import uuid

    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "inkpulse-tables", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)
