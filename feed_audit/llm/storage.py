"""Intermediate tables in the cluster's shared folder, so that a lost executor costs no earlier step."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feed_audit.session import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the shared scratch folder and read back."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
