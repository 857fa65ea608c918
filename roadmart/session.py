"""Session settings the warehouse jobs rely on, and where they keep state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a session running these jobs should carry.  Adaptive execution
# coalesces small shuffles, splits skewed join partitions (one street holds
# a large share of all crashes) and turns joins to small stored dimensions
# into broadcasts at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    State that must survive lost executors (warehouse snapshots, streaming
    progress, tables between the steps of an iteration) lives there.  A
    cluster session must name one; only a single-machine (``local``) session
    without one gets a fresh folder of its own, since there the machine is
    the whole cluster.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="roadmart-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at ``spark.checkpoint.dir``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept as a table in the shared folder.

    Later steps read the files: nothing is computed again when an executor is
    lost, and Spark knows the table's true size when it plans a join.
    """
    path = f"{checkpoint_root(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
