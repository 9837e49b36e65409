"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from queuelens.sources.tables import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    Later steps then start from files that outlive any executor, instead of
    repeating the work above them.
    """
    spark = df.sparkSession
    path = run_dir(spark, f"llm/{job}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
