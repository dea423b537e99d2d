"""Optional report filters: each applies only when its parameter is given."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tyrebook.functions.values import norm_upper

DateLike = str | dt.date | None


def as_date(value: DateLike) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def all_of(conditions: list[Column]) -> Column:
    """AND of the given conditions, true when there are none."""
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def branch_matches(column: str | Column, branch: str | None) -> list[Column]:
    """to_branch equal to ``branch`` ignoring case and outer blanks."""
    if branch is None or branch.strip() == "":
        return []
    return [norm_upper(column) == F.lit(branch.strip().upper())]


def day_in_range(day: Column, date_from: DateLike, date_to: DateLike) -> list[Column]:
    """Inclusive date range, applied only when both ends are given."""
    lo, hi = as_date(date_from), as_date(date_to)
    if lo is None or hi is None:
        return []
    return [day.between(F.lit(lo), F.lit(hi))]
