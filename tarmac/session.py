"""Where jobs keep their work: the cluster's shared checkpoint folder.

Jobs that write (exports, merged tables, stream checkpoints, saved models)
take their output paths as arguments.  The query functions that need a place
of their own ask for a fresh folder under `spark.checkpoint.dir`, the shared
folder the cluster names.  On a local master with no such setting a temporary
folder is named once, as tests do; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        key = id(sc)
        if key not in _LOCAL_ROOT:
            _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="tarmac-")
            sc.setCheckpointDir(_LOCAL_ROOT[key])
        return _LOCAL_ROOT[key]
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, eager: bool = True):
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    Long jobs (model fits, merges) restart from here instead of from the scan
    when executors are lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=eager)
