"""Session-level helpers: where shared output and checkpoints go, and lineage cutting.

Nothing here sets cluster configuration. The checkpoint folder is whatever the
session names in ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``);
side outputs go below ``featurelab.output.dir`` when set, else below the
checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, read from ``spark.checkpoint.dir`` where the context has none yet.

    A session that runs inside one process (master ``local`` or ``local[n]``) and names
    no folder gets a temporary one. A cluster session without a folder is an error:
    executors could not see each other's files.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            folder = tempfile.mkdtemp(prefix="featurelab-checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def shared_dir(spark: SparkSession, name: str) -> str:
    """Folder that jobs share under ``name``, the same on every call.

    Uses ``featurelab.output.dir`` when set, else a folder below the session's
    checkpoint folder.
    """
    base = spark.conf.get("featurelab.output.dir", None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/featurelab-output"
    return f"{base.rstrip('/')}/{name}"


def output_dir(spark: SparkSession, job: str) -> str:
    """Folder for side outputs of ``job`` (files, tables), unique per call."""
    return f"{shared_dir(spark, job)}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so later plans start from it (survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_small_side(small: DataFrame, max_rows: int = 1 << 20) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows, unchanged (a shuffled join) beyond."""
    return F.broadcast(small) if small.limit(max_rows + 1).count() <= max_rows else small
