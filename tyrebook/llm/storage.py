"""Results written once to the cluster's shared folder and read back as plain tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tyrebook.session import shared_folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a folder for one run, beside the session's shared checkpoints."""
    return shared_folder(spark, f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str, rows_a_file: int = 0) -> DataFrame:
    """``df`` computed once and kept as Parquet in the shared folder.

    Later steps read only the columns they need, and a lost executor costs
    no recomputation.  ``rows_a_file`` bounds the rows of a file (0: no bound).
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.option("maxRecordsPerFile", rows_a_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
