"""Counting, ranking, de-duplication and join operators.

Aggregations are plain ``groupBy`` so Spark adds a partial (map-side)
aggregate before every shuffle: a key holding a third of all rows still
arrives at its reducer as one row per map task.  Rankings put ``limit``
directly after ``orderBy`` so they plan as a per-partition top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialdesk.functions._util import as_col


def _names(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def group_count(df: DataFrame, keys, name: str = "n") -> DataFrame:
    """Rows per key; NULL is a group of its own."""
    return df.groupBy(*_names(keys)).agg(F.count(F.lit(1)).alias(name))


def sort_by_count(df: DataFrame, keys, n: str = "n") -> DataFrame:
    """Count descending, then keys ascending with NULL last (ties are stable)."""
    return df.orderBy(F.desc(n), *[F.asc_nulls_last(k) for k in _names(keys)])


def sort_by_key(df: DataFrame, keys) -> DataFrame:
    """Keys ascending, NULL last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in _names(keys)])


def sort_by_label(df: DataFrame, label) -> DataFrame:
    """Alphabetical order of a derived label (``Apr``, ``Aug``, ``Dec``, ...)."""
    return df.orderBy(F.asc_nulls_last(as_col(label)))


def top_k(df: DataFrame, k: int, keys, n: str = "n") -> DataFrame:
    """The ``k`` rows with the highest count, ties by key ascending."""
    return sort_by_count(df, keys, n).limit(k)


def top_k_per_group(df: DataFrame, group, k: int, keys, n: str = "n",
                    rank: str = "rank", salt_buckets: int = 32) -> DataFrame:
    """Ranks 1..k of ``keys`` within each ``group``, by count descending, then
    key ascending.  ``df`` holds one row per group and key.

    Two stages keep a group with very many keys from landing in one task:
    first the top k within (group, hash(key) mod ``salt_buckets``), then the
    top k of those at most ``salt_buckets * k`` rows per group.  Any overall
    top-k row is in its bucket's top k, so the result is exact.
    """
    from pyspark.sql import Window
    groups, key_names = _names(group), _names(keys)
    order = [F.desc(n), *[F.asc_nulls_last(c) for c in key_names]]
    salted = df.withColumn("_bucket", F.pmod(F.hash(*key_names), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    firsts = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_bucket")
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return firsts.withColumn(rank, F.row_number().over(w2)).where(F.col(rank) <= k)


def exact_median(df: DataFrame, group, value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for
    an even count), without gathering a group's values in one place.

    Values are first counted per (group, value), which shrinks a hot group to
    its distinct values; a running sum over those finds the middle ranks.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*_names(group), value).agg(F.count(F.lit(1)).alias("_c")))
    return median_of_counts(counts, group, value, "_c", name)


def median_of_counts(counts: DataFrame, group, value: str, count: str, name: str = "median") -> DataFrame:
    """Exact median per group from (group, value, count) rows, one row per
    group and value.  Rows with a NULL value weigh nothing, so the caller
    need not filter them out (and the counts can be shared with other
    aggregates of the same query)."""
    from pyspark.sql import Window
    groups = _names(group)
    weight = F.when(F.col(value).isNull(), F.lit(0)).otherwise(F.col(count))
    w = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*groups)
    ranked = (counts.withColumn("_w", weight)
              .withColumn("_cum", F.sum("_w").over(w))
              .withColumn("_m", F.sum("_w").over(total)))
    lo = F.floor((F.col("_m") + 1) / 2)
    hi = F.floor(F.col("_m") / 2) + 1
    start = F.col("_cum") - F.col("_w")
    return (ranked.groupBy(*groups).agg(
        ((F.min(F.when((start < lo) & (lo <= F.col("_cum")), F.col(value)))
          + F.min(F.when((start < hi) & (hi <= F.col("_cum")), F.col(value)))) / 2.0)
        .cast("double").alias(name)))


def preview_rows(df: DataFrame, n: int = 20, order=None) -> DataFrame:
    """The first ``n`` rows in a fixed order (``order`` columns, NULL last),
    so the preview repeats from run to run; planned as a top-k."""
    if order is None:
        return df.limit(n)
    return df.orderBy(*[F.asc_nulls_last(c) for c in _names(order)]).limit(n)


def distinct_values(df: DataFrame, cols) -> DataFrame:
    """The distinct values (or value tuples) of ``cols``."""
    return df.select(*_names(cols)).distinct()


def count_distinct_values(df: DataFrame, cols, name: str = "n") -> DataFrame:
    """One row: the number of distinct values (or value tuples), where NULL
    counts as a value, unlike ``count(DISTINCT ...)``."""
    return distinct_values(df, cols).agg(F.count(F.lit(1)).alias(name))


def join_left_outer(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Every left row with each right row whose key is equal; unmatched left
    rows once with NULLs.  Duplicate right keys multiply matches."""
    return left.join(right, F.col(left_on) == F.col(right_on), "left")


def join_anti(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Left rows with no equal right key.  NULL keys never match, so NULL
    right keys are ignored and NULL left keys are kept."""
    return left.join(right, F.col(left_on) == F.col(right_on), "left_anti")


def join_not_in(left: DataFrame, right: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """``left_col NOT IN (SELECT right_col FROM right)`` with SQL null logic:
    one NULL on the right empties the result, a NULL on the left qualifies only
    if the right side has no rows at all.

    Two scalar facts about the right side and an ordinary anti join, so Spark
    may shuffle both sides; a ``NOT IN`` subquery would need a broadcastable
    right side or a nested-loop join."""
    keys = right.select(F.col(right_col).alias("_not_in_key"))
    no_rows = keys.agg(F.count(F.lit(1)) == 0).scalar()
    no_nulls = keys.agg(F.count_if(F.col("_not_in_key").isNull()) == 0).scalar()
    passing = left.where(F.when(F.col(left_col).isNull(), no_rows).otherwise(no_nulls))
    return join_anti(passing, keys.distinct(), left_col, "_not_in_key")


def month_scaffold(spark: SparkSession, keys: dict[str, Sequence] | None = None,
                   month: str = "month") -> DataFrame:
    """Rows for months 1..12, repeated for every combination of ``keys``
    values (a small constant calendar table)."""
    import itertools
    key_names = list(keys or {})
    combos = list(itertools.product(*[list(v) for v in (keys or {}).values()])) or [()]
    rows = [tuple(c) + (m,) for c in combos for m in range(1, 13)]
    schema = ", ".join([f"`{k}` STRING" for k in key_names] + [f"`{month}` INT"])
    return spark.createDataFrame(rows, schema)


def fill_missing_months(counts: DataFrame, month: str = "month", n: str = "n",
                        keys: dict[str, Sequence] | None = None) -> DataFrame:
    """Expand sparse monthly counts to all 12 months (per key), zeros filled.

    ``counts`` has at most one row per key and month, so both join sides hold
    at most 12 x keys rows."""
    scaffold = month_scaffold(counts.sparkSession, keys, month)
    on = list(keys or {}) + [month]
    return (scaffold.join(counts, on=on, how="left")
            .select(*on, F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)))


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on same-named keys where NULL equals NULL (for group keys
    that include a NULL group); the keys appear once, from the left side."""
    keys = _names(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
