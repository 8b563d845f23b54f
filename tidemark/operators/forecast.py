"""Monthly forecasts: a trend line per group and the seasons all groups share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEASON_WEIGHT = 0.5
"""How far a month follows its season.  A season rests on few years, so half of it is taken for chance."""


def monthly_forecast(monthly: DataFrame, key: str, learn_months: int, horizon: int,
                     season_weight: float = SEASON_WEIGHT) -> DataFrame:
    """Forecast ``(key, n, forecast)`` for the ``horizon`` months after the learned ones.

    ``monthly`` holds ``(key, n, value)`` with ``n`` the month's number from 0; only rows with
    ``0 <= n < learn_months`` are learned from, and a month without a row counts as 0.  A group's level follows its least-squares line, never below
    0.  A calendar month's season is its total over all groups and years, relative to the lines' total there.  NULL is
    a group like any other; a group without a learned month gets no forecast.
    """
    known = monthly.where(F.col("n").between(0, learn_months - 1))
    grid = known.select(key).distinct().select(key, F.explode(F.sequence(F.lit(0), F.lit(learn_months - 1))).alias("n"))
    seen = known.select(F.col(key).alias("seen_key"), F.col("n").alias("seen_n"), "value")
    full = grid.join(seen, F.col(key).eqNullSafe(F.col("seen_key")) & (F.col("n") == F.col("seen_n")), "left").select(
        key, "n", F.coalesce("value", F.lit(0.0)).alias("value"))
    lines = full.groupBy(key).agg(
        F.coalesce(F.regr_slope("value", "n"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("value", "n"), F.avg("value")).alias("start"))

    def level(n):
        return F.greatest(F.col("start") + F.col("slope") * n, F.lit(0.0))

    fitted = full.join(lines.withColumnRenamed(key, "line_key"), F.col(key).eqNullSafe(F.col("line_key")))
    expected = F.sum(level(F.col("n")))
    seasons = fitted.groupBy((F.col("n") % 12).alias("season")).agg(
        F.when(expected > 0, F.sum("value") / expected).otherwise(1.0).alias("factor"))
    ahead = lines.select("*", F.explode(F.sequence(F.lit(learn_months), F.lit(learn_months + horizon - 1))).alias("n"))
    season = F.lit(1.0) + season_weight * (F.coalesce("factor", F.lit(1.0)) - 1)
    # At most twelve seasons are broadcast.
    return ahead.join(F.broadcast(seasons), F.col("n") % 12 == F.col("season"), "left").select(
        key, "n", F.greatest(level(F.col("n")) * season, F.lit(0.0)).alias("forecast"))
