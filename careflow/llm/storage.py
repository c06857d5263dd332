"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from careflow.session import work_dir


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as a new Parquet table below the checkpoint folder and read it back.

    Later steps start from the written rows, so a lost executor costs a reread
    and not the steps before, and row numbers given once stay as they are.
    """
    path = work_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
