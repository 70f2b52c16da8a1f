"""Keeping intermediate results in the checkpoint folder that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame


def ensure_checkpoints(frame: DataFrame) -> None:
    """Uses the checkpoint folder that the session names; only a local session may go without."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = frame.sparkSession.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if context.master.split("[")[0] != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)


def durable(frame: DataFrame) -> DataFrame:
    """Computes the frame once; what follows survives lost executors without computing it again."""
    ensure_checkpoints(frame)
    return frame.checkpoint()
