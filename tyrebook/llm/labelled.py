"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, label: str, most: int, id_column: str = "doc_id") -> DataFrame:
    """At most ``most`` rows of each label, the same ones on every run.

    Rows come in the order of their id's hash.  A share by hash, computed from
    the label's count, thins each label where its rows lie, so that only about
    twice ``most`` of them are ranked together.  Labels are the classes of a
    classifier, so their counts are small enough for every task.
    """
    counts = rows.groupBy(F.col(label).alias("_label")).agg(F.count(F.lit(1)).alias("_size"))
    place = F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) / 1_000_000
    thin = (rows.join(F.broadcast(counts), F.col(label) == F.col("_label"))
            .where(place * F.col("_size") < F.lit(2.0 * most)))
    rank = F.row_number().over(Window.partitionBy("_label").orderBy(F.xxhash64(id_column), id_column))
    return thin.withColumn("_rank", rank).where(F.col("_rank") <= most).drop("_label", "_size", "_rank")
