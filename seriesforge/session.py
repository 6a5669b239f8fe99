"""Where jobs keep intermediate and output tables.

Intermediate tables go to the folder the cluster names in
`spark.checkpoint.dir` (a shared file system on a cluster), so a lost
executor never loses them.  A private default is set only for a local
session that has none; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import math
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a fresh temporary one only if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="seriesforge-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/seriesforge/{name}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df to the shared checkpoint folder and continue from there.

    Reliable checkpoints survive executor loss, unlike local ones, and keep
    long plans (hundreds of lag columns, many folds) small.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of tasks that the session deals shuffled rows to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


#: Readings that one task groups or sorts, about.
TASK_ROWS = 500_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """The session's number of tasks, or more if these would get more than TASK_ROWS of that many rows each."""
    return max(shuffle_partitions(spark), math.ceil(rows / TASK_ROWS))


def workers_can_import(spark: SparkSession) -> None:
    """Let Python workers started by this session import this package.

    Functions handed to `applyInPandas` are pickled by reference, so workers
    must import `seriesforge`.  On a cluster the package is installed on every
    executor (or shipped with `--py-files`); for a source checkout on one
    machine, its folder is added to the workers' PYTHONPATH.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join(paths + [root])
