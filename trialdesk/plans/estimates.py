"""Estimated answers with fixed memory, and the stratified study sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialdesk.operators.sampling import bernoulli_by_key
from trialdesk.operators.sketches import approx_distinct, approx_quantiles
from trialdesk.plans.analysis import enrollment_number
from trialdesk.plans.studies import condition_tokens

QUARTILES_AND_P90 = (0.25, 0.5, 0.75, 0.9)


def approx_distinct_studies(studies: DataFrame) -> DataFrame:
    """HyperLogLog estimate of the distinct non-NULL study ids."""
    return approx_distinct(studies, "id", name="n_studies_estimate")


def approx_distinct_sponsors(studies: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL sponsors per funder type (NULL is a group)."""
    return approx_distinct(studies, "sponsor", by=["funder_type"], name="n_sponsors_estimate")


def approx_top_conditions(studies: DataFrame, share: float = 0.01, slack: float = 0.0005,
                          tracked: int = 10_000) -> DataFrame:
    """Conditions holding at least ``share`` of all condition mentions, with
    estimated counts, from one sketch of ``tracked`` items over one reading."""
    most = int(1 / (share - slack)) + 1
    summary = condition_tokens(studies).agg(
        F.expr(f"approx_top_k(condition, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (summary.select(F.explode("top").alias("t"), "total")
            .where(F.col("t.count") >= (share - slack) * F.col("total"))
            .select(F.col("t.item").alias("condition"), F.col("t.count").cast("double").alias("n_estimate")))


def approx_enrollment_quantiles(studies: DataFrame, qs=QUARTILES_AND_P90) -> DataFrame:
    """Approximate enrollment quartiles and 90th percentile per study type."""
    rows = studies.select("type", enrollment_number(F.col("enrollment")).alias("enrollment"))
    return approx_quantiles(rows, "enrollment", qs, by=["type"]).select(
        "type", F.col("q").cast("double"), F.col("value").cast("bigint").alias("enrollment"))


def stratified_study_sample(records: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each study id drawn independently with probability ``fraction``; as
    every id is drawn independently, each type's stratum gets about
    ``fraction`` of its ids."""
    return bernoulli_by_key(records, "id", fraction, seed).select("id", "type", "sponsor", "status")
