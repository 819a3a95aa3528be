"""Intermediate tables that later steps read again, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketlens.operators.common import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the session's shared folder and read it back.

    Later steps then start from files, not from the steps before, so a lost
    executor costs no more than the tasks it ran.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
