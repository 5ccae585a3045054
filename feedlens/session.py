"""Session-level helpers: scratch folders on shared storage and checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh folder of its own, which is then
    recorded in the session so every later job uses the same root.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster (master {master!r})"
            )
        root = tempfile.mkdtemp(prefix="feedlens-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    context = _context(spark)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint root that no earlier run has used."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(spark._jsc.hadoopConfiguration()), there


def path_exists(spark: SparkSession, path: str) -> bool:
    files, there = _file_system(spark, path)
    return files.exists(there)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Gives a folder its final name in one step, so that readers see all of it or nothing."""
    files, there = _file_system(spark, target)
    files.mkdirs(there.getParent())
    if files.exists(there) or not files.rename(_file_system(spark, source)[1], there):
        raise FileExistsError(f"could not move {source} to {target}")


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after proving it holds at most ``max_rows`` rows.

    A larger side is returned unchanged, so the join falls back to a shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
