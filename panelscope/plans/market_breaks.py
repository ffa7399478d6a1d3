"""Weeks in which a city market's bookings moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from panelscope.plans.market_share import BOOKED, CITY, DTYPE, WEEK, market_weekly_totals

#: Weeks that a level lasts at least, and what a further level costs, times the noise and the log of the series' length.
LEAST_WEEKS, PENALTY = 4, 3.0


def level_starts(values: np.ndarray) -> list[int]:
    """Where the cheapest split of ``values`` into levels begins a new one.

    A split costs the squared distances from its levels' means, plus a penalty
    for each cut that grows with the noise between neighbours. The best split up
    to each value is built from the best ones before it.
    """
    n = len(values)
    if n < 2 * LEAST_WEEKS:
        return []
    values = values - values.mean()  # large levels would swamp the small differences of sums
    cut = PENALTY * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    if cut == 0:
        return []
    sums, squares = np.r_[0, np.cumsum(values)], np.r_[0, np.cumsum(values ** 2)]
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    best[0] = -cut
    for end in range(LEAST_WEEKS, n + 1):
        first = np.arange(end - LEAST_WEEKS + 1)
        spread = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        costs = best[first] + cut + spread
        start[end] = np.argmin(costs)
        best[end] = costs[start[end]]
    found, at = [], int(start[n])
    while at:
        found.append(at)
        at = int(start[at])
    return found[::-1]


def market_breaks(weekly: DataFrame) -> DataFrame:
    """One row per lasting change: its first week and the mean bookings of the levels before and after.

    A market's series has one row per week at most, so it fits into one task.
    """
    def changes(market: pd.DataFrame) -> pd.DataFrame:
        market = market.sort_values(WEEK)
        values = market[BOOKED].to_numpy(float)
        starts = level_starts(values)
        means = [level.mean() for level in np.split(values, starts)]
        return pd.DataFrame({
            DTYPE: market[DTYPE].iloc[0], CITY: market[CITY].iloc[0], "break_week": market[WEEK].to_numpy()[starts],
            "booked_before": means[:-1], "booked_after": means[1:]})

    series = market_weekly_totals(weekly).select(DTYPE, CITY, WEEK, BOOKED).dropna(subset=[BOOKED])
    return series.groupBy(DTYPE, CITY).applyInPandas(
        changes, f"{DTYPE} string, {CITY} string, break_week date, booked_before double, booked_after double")
