"""Dates on which a rate changed and stayed changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _score(n: np.ndarray, r: np.ndarray) -> np.ndarray:
    """The log-likelihood of ``r`` hits among ``n`` at their own rate; 0 ln 0 counts as 0."""
    def part(k):
        return k * np.log(np.where(k > 0, k, 1) / n)
    return part(r) + part(n - r)


def best_stretches(n: np.ndarray, r: np.ndarray, penalty: float) -> list[int]:
    """Where the stretches of the best cut begin, for days with ``n`` records and ``r`` hits.

    The best cut has the highest sum of scores less ``penalty`` for each change.
    It is built from the end: for every day, the best cut of the days from it
    on is one stretch followed by the best cut of the rest.  Ties go to fewer
    stretches, then to the earlier change.
    """
    days = len(n)
    sum_n, sum_r = (np.concatenate(([0], np.cumsum(x, dtype=np.int64))) for x in (n, r))
    value, count, end_of = np.full(days + 1, float(penalty)), np.zeros(days + 1, np.int64), np.zeros(days, np.int64)
    for day in range(days - 1, -1, -1):
        ends = np.arange(day + 1, days + 1)
        # The day after the last one begins with a penalty, which cancels that of the last stretch.
        values = _score(sum_n[ends] - sum_n[day], sum_r[ends] - sum_r[day]) - penalty + value[ends]
        best = values.max()
        ties = ends[values >= best - 1e-9 * max(1.0, abs(best))]
        end = ties[np.argmin(count[ties])]
        value[day], count[day], end_of[day] = best, count[end] + 1, end
    starts, day = [], 0
    while day < days:
        starts.append(day)
        day = int(end_of[day])
    return starts


def rate_periods(daily: DataFrame, key: str, penalty: float = 10.0) -> DataFrame:
    """The stretches of days in which each key's reject rate was steady.

    ``daily``: one row per ``key`` and ``day``, with ``records`` (at least one)
    and ``rejected``.  A key's days fit one task, however many records they had.
    """
    def cut(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("day", ignore_index=True)
        starts = best_stretches(group["records"].to_numpy(), group["rejected"].to_numpy(), penalty)
        stretch = np.searchsorted(starts, np.arange(len(group)), "right")
        out = group.groupby(stretch).agg(first_day=("day", "first"), last_day=("day", "last"), records=("records", "sum"),
                                         rejected=("rejected", "sum"))
        out.insert(0, key, group[key].iloc[0])
        return out

    periods = daily.select(key, "day", "records", "rejected").groupBy(key).applyInPandas(
        cut, f"{key} string, first_day date, last_day date, records long, rejected long")
    return periods.withColumn("reject_rate", F.col("rejected") / F.col("records"))
