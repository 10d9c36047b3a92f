"""Session helpers: where jobs may write intermediate and published tables.

Everything this library writes on its own account goes under the cluster's shared checkpoint
folder, read from the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
Only a local-mode session without one gets a fresh folder of its own, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, creating one only in local mode."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach before running jobs"
        )
    root = tempfile.mkdtemp(prefix="xmlflux-checkpoint-")
    spark.sparkContext.setCheckpointDir(root)
    try:
        spark.conf.set(CHECKPOINT_CONF, root)
    except Exception:
        pass  # the context's checkpoint folder, set above, is what later calls read
    return spark.sparkContext.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/xmlflux/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the checkpoint root and read back, so that what follows doesn't compute it again."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
