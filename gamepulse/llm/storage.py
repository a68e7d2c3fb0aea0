"""Intermediate tables, written once to the shared working folder and read back.

Writing cuts the lineage: a lost executor costs a reread, not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gamepulse.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
