"""Where jobs keep their tables and checkpoints.

Everything goes under the session's checkpoint folder (spark.checkpoint.dir),
which on a cluster is a shared file system. Only when the session has none, as
in a local run, a fresh local folder is made and registered.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            root = tempfile.mkdtemp(prefix="busgrid-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def table_path(spark: SparkSession, *parts: str) -> str:
    root = work_root(spark)
    if "://" in root:
        return root.rstrip("/") + "/busgrid/" + "/".join(parts)
    return os.path.join(root, "busgrid", *parts)


def new_run_id() -> str:
    import uuid
    return uuid.uuid4().hex[:12]


def stage(df, name: str, run_id: str):
    """Write df as a table of this run under the checkpoint folder and return it read back.

    Cuts the lineage at a stage boundary: later steps plan against a plain scan,
    and a lost executor costs a re-read of this table, not the whole chain.
    """
    spark = df.sparkSession
    path = table_path(spark, "stages", run_id, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
