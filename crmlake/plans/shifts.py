"""Days on which a pipeline's daily won amount moves to another level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions import utc_date
from crmlake.plans.common import current_deals
from crmlake.sources.tables import read_deal_records

LEAST_DAYS = 7
# Weight of a cut against the noise between consecutive days.
CUT_WEIGHT = 3.0


def cut_days(values: np.ndarray, least: int = LEAST_DAYS, weight: float = CUT_WEIGHT) -> list[int]:
    """Where to cut a series into segments of steady level, at the least total cost.

    Segments have ``least`` values or more. The cost is the squared distance of
    all values from their segment's mean, plus a price for each cut that grows
    with the noise and the length of the series. Of equal costs, the fewest and
    then the earliest cuts win.
    """
    n = len(values)
    if n < 2 * least:
        return []
    x = values - values.mean()
    price = weight * np.mean(np.diff(x) ** 2) / 2 * np.log(n)
    sums, squares = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(x**2)]
    # Costs this close are equal but for rounding.
    same = 1e-9 * squares[-1]
    cost, cuts = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    cost[0] = 0
    paths: list[tuple[int, ...]] = [()] * (n + 1)
    for end in range(least, n + 1):
        start = np.arange(0, end - least + 1)
        total = cost[start] + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start) + price * (start > 0)
        near = start[total <= total.min() + same]
        number = cuts[near] + (near > 0)
        near = near[number == number.min()]
        best = min(near.tolist(), key=lambda s: paths[s] + ((s,) if s else ()))
        cost[end], cuts[end] = total[best], number.min()
        paths[end] = paths[best] + ((best,) if best else ())
    return list(paths[n])


def amount_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline the days from which deals are won at another daily amount than before.

    Deals are counted on their close date. Days without won deals, or with a
    negative total, count as 0. Levels are compared on a logarithmic scale.
    """
    deals = current_deals(read_deal_records(spark, data_dir), ["pipeline", "dealstage", "closedate_ts", "amount_value"])
    won = deals.where((F.col("dealstage") == "closedwon") & F.col("closedate_ts").isNotNull() & F.col("amount_value").isNotNull())
    daily = won.groupBy("pipeline", utc_date("closedate_ts").alias("day")).agg(F.sum("amount_value").cast("double").alias("total"))

    def cuts(days: pd.DataFrame) -> pd.DataFrame:
        first = min(days["day"])
        place = np.array([(d - first).days for d in days["day"]])
        total = np.zeros(place.max() + 1)
        total[place] = np.maximum(days["total"], 0)
        edges = [0, *cut_days(np.log1p(total)), len(total)]
        level = [float(total[a:b].mean()) for a, b in zip(edges, edges[1:])]
        rows = [(days["pipeline"].iloc[0], first + dt.timedelta(days=c), a, b) for c, a, b in zip(edges[1:-1], level, level[1:])]
        return pd.DataFrame(rows, columns=["pipeline", "day", "amount_before", "amount_after"])

    # A pipeline has one row a day.
    return daily.groupBy("pipeline").applyInPandas(cuts, "pipeline string, day date, amount_before double, amount_after double")
