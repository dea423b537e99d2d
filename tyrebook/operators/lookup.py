"""Substring lookups planned as equi-joins.

Substring containment ("catalogue name contains the requested name") would
plan as a nested-loop join of every needle against every row.  Instead each
haystack text is cut into its windows of exactly the lengths that occur
among the needles (a small set), and windows are equi-joined to needles:
linear in haystack size times the number of distinct needle lengths, exact,
and with a shuffle instead of an all-pairs comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def containing_rows(needles: DataFrame, haystack: DataFrame, text: str, id_col: str) -> DataFrame:
    """(needle, ``id_col``) for every haystack row whose ``text`` contains the needle.

    ``needles`` has one column ``needle`` (non-empty strings); comparison is
    exact and case-sensitive, so normalise both sides first.
    """
    wanted = needles.where(F.length("needle") > 0).distinct()
    lengths = wanted.select(F.length("needle").alias("len")).distinct()
    rows = haystack.select(F.col(id_col), F.col(text).alias("_text")).where(
        F.col("_text").isNotNull())
    starts = (rows.join(F.broadcast(lengths), F.length("_text") >= F.col("len"))
              .select(id_col, "_text", "len",
                      F.explode(F.sequence(F.lit(1), F.length("_text") - F.col("len") + 1))
                      .alias("start")))
    windows = starts.select(id_col, F.substring("_text", F.col("start"), F.col("len"))
                            .alias("needle")).distinct()
    return windows.join(wanted, "needle", "inner")
