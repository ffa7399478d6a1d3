"""Forecasts of weekly bookings per city market.

A single market's weeks are few and noisy, so markets lend each other strength.
Each has its own level, as means over its latest 1 to 26 weeks, but how far
every mean is to be trusted, and how much bookings grow until the forecast week,
is learned from all markets together: from the errors of the forecasts that the
same means would have given in the year before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscope.plans.market_share import BOOKED, CITY, DTYPE, WEEK, anchor_week, market_weekly_totals

#: Weeks in the means, weeks ahead, and days of past forecasts to learn from.
MEANS, AHEAD, LEARNED_DAYS = (1, 2, 4, 8, 13, 26), (1, 2, 3, 4), 364
#: Power by which a mean's weight falls with its error.
SHARPNESS = 4
ORIGIN = "origin_week"
_MARKET = [DTYPE, CITY]


def _series(totals: DataFrame) -> DataFrame:
    """Every market week with its trailing means and the totals of the weeks ahead; a market has one row per week."""
    day = F.unix_date(WEEK)
    weeks = Window.partitionBy(*_MARKET).orderBy(day)
    means = [F.struct(F.lit(n).alias("weeks"), F.avg(BOOKED).over(weeks.rangeBetween(-7 * (n - 1), 0)).alias("mean")) for n in MEANS]
    ahead = [F.struct(F.lit(n).alias("ahead"), F.sum(BOOKED).over(weeks.rangeBetween(7 * n, 7 * n)).alias("actual")) for n in AHEAD]
    wide = totals.select(*_MARKET, WEEK, BOOKED, F.array(*means).alias("means"), F.array(*ahead).alias("targets"))
    return wide.select(*_MARKET, WEEK, BOOKED, "means", F.inline("targets")).select(
        *_MARKET, WEEK, BOOKED, "ahead", "actual", F.inline("means"))


def market_demand_forecast(weekly: DataFrame) -> DataFrame:
    """Booked appointments of every market 1 to 4 weeks after the anchor week, and after the week 28 days before it.

    The earlier origin is a backtest. A forecast is learned from weeks up to its
    origin alone. Growth is halved, as it rarely goes on in full. Where there is
    nothing to learn from, a market is expected to stay as it was.
    """
    anchor = anchor_week(weekly)
    totals = market_weekly_totals(weekly).select(*_MARKET, WEEK, BOOKED).where(F.col(BOOKED).isNotNull())
    rows = _series(totals).select("*", F.explode(F.array(anchor, F.date_sub(anchor, 28))).alias(ORIGIN))
    target = F.date_add(WEEK, 7 * F.col("ahead"))
    tried = rows.where((target <= F.col(ORIGIN)) & (F.col(WEEK) > F.date_sub(ORIGIN, LEARNED_DAYS)) & F.col("actual").isNotNull())
    # A few dozen rows: one for each origin, week ahead and mean.
    case = [ORIGIN, "ahead", "weeks"]
    grown = tried.groupBy(*case).agg(F.try_divide(F.sum("actual"), F.sum("mean")).alias("growth"))
    growth = F.coalesce(F.when(F.col("growth") > 0, F.col("growth")), F.lit(1.0))
    trust = tried.join(F.broadcast(grown), case).groupBy(*case).agg(
        F.first(growth).alias("growth"), F.avg(F.abs(F.col("actual") - growth * F.col("mean"))).alias("error"))
    weight = F.pow(1 / (1 + F.col("error")), F.lit(SHARPNESS))
    latest = rows.where(F.col(WEEK) == F.col(ORIGIN)).join(F.broadcast(trust), case, "left")
    expected = F.try_divide(F.sum(weight * F.col("mean") * (1 + F.col("growth")) / 2), F.sum(weight))
    return latest.groupBy(ORIGIN, target.alias(WEEK), *_MARKET).agg(
        F.coalesce(expected, F.first(BOOKED).cast("double")).alias("booked_forecast"), F.first("actual").alias("booked_actual"))
