"""Saving intermediate tables of jobs that run many joins in a row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelflow.session import work_path


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Unlike a checkpoint, the copy has its true size. A checkpoint keeps the
    planner's estimate, which every join multiplies; over many rounds that makes
    numbers too long to compute with, and small tables are never broadcast.
    """
    path = work_path(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
