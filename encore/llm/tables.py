"""Reading the corpus tables, and cutting lineage through tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.sources.storage import run_folder


def read(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One table of the corpus, by name, from the folder at `location`."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written under the session's shared checkpoint folder and read back.

    Later steps read the written rows, so a lost executor costs them nothing but a new read.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
