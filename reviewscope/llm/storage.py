"""Intermediate tables of multi-step jobs, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewscope.session import run_scoped_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and return it read back.

    Cuts the lineage, so a lost executor costs one re-read instead of the whole
    job, and gives the optimizer the table's real size for its join choices.
    """
    path = run_scoped_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
