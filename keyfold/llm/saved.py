"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyfold.session import workspace


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the cluster's shared folder and returns it read back.

    This cuts the lineage like a checkpoint, so a lost executor only costs a
    re-read, and it gives Spark the true size of the table for its join choices.
    """
    path = f"{workspace(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
