"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paceline.session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    What follows no longer depends on the tasks that made it, so a lost executor
    costs a reread, and values that depend on task order stay as written.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
