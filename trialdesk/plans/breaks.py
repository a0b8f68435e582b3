"""Months in which a sponsor's rate of completed studies moved to a new level.

A series of monthly counts is cut into stretches with a steady rate each.  The
division with the highest Poisson likelihood wins, less a price for each cut, so
that chance alone makes none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialdesk.functions.dates import date_of_text
from trialdesk.plans.studies import COMPLETED

#: Scores closer than this count as equal.
TOLERANCE = 1e-9


def best_cuts(counts: np.ndarray) -> list[int]:
    """Where to cut a series of counts: each cut is the place of the first month after it.

    Among equal scores the fewest cuts win, then the earliest first difference.
    ``score[i]`` is that of the best division from month i on, so going backwards
    leaves the earliest cuts to be chosen last.  Months before which nothing
    changes need no look: a cut beside a month of the same count never beats one
    at either end of that stretch."""
    n = len(counts)
    price = 2 * math.log(n)
    total = np.append(0, np.cumsum(counts))
    places = np.append(0, np.flatnonzero(np.diff(counts)) + 1)
    ends = np.append(places, n)
    score, cuts, following = np.zeros(len(ends)), np.zeros(len(ends), int), np.zeros(len(ends), int)
    for i in reversed(range(len(places))):
        studies, months = total[ends[i + 1 :]] - total[places[i]], ends[i + 1 :] - places[i]
        gain = np.where(studies > 0, studies * np.log(np.maximum(studies, 1) / months), 0.0)
        last = np.arange(i + 1, len(ends)) == len(ends) - 1
        value = gain + score[i + 1 :] - np.where(last, 0, price)
        number = cuts[i + 1 :] + ~last
        equal = np.flatnonzero(value >= value.max() - TOLERANCE)
        chosen = equal[np.argmin(number[equal])]
        score[i], cuts[i], following[i] = value[chosen], number[chosen], i + 1 + chosen
    found, at = [], following[0]
    while at < len(places):
        found.append(int(places[at]))
        at = following[at]
    return found


def month_of(number: int) -> date:
    return date(number // 12, number % 12 + 1, 1)


def breaks_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Divide the series of each row: a sponsor with its months and their counts."""
    for batch in batches:
        rows = []
        for sponsor, series in zip(batch["sponsor"], batch["series"]):
            months = np.array([point["month"] for point in series])
            counts = np.zeros(months.max() - months.min() + 1, int)
            counts[months - months.min()] = [point["n"] for point in series]
            cuts = best_cuts(counts)
            rates = [counts[i:j].mean() for i, j in zip([0, *cuts], [*cuts, len(counts)])]
            rows += [(sponsor, month_of(months.min() + cut), before, after)
                     for cut, before, after in zip(cuts, rates, rates[1:])]
        yield pd.DataFrame(rows, columns=["sponsor", "month", "rate_before", "rate_after"])


def sponsor_completion_breaks(records: DataFrame) -> DataFrame:
    """Every month in which a sponsor's rate of completed studies changed, with
    the rates of the stretches before and after it.

    ``records`` has one row per study.  A series runs from a sponsor's first month
    with a completed study to its last.  Studies are counted before they are
    gathered, so a sponsor is as many values as it has months."""
    day = date_of_text("completion")
    done = records.where((F.col("status") == COMPLETED) & (F.col("sponsor") != "") & day.isNotNull())
    monthly = done.groupBy("sponsor", (12 * F.year(day) + F.month(day) - 1).alias("month")).agg(F.count(F.lit(1)).alias("n"))
    series = monthly.groupBy("sponsor").agg(F.collect_list(F.struct("month", "n")).alias("series")).where(F.size("series") > 1)
    return series.mapInPandas(breaks_of, "sponsor STRING, month DATE, rate_before DOUBLE, rate_after DOUBLE")
