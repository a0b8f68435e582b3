"""Learned predictions over the current study records (Spark ML).

Both models are Spark ML pipelines trained on the labelled ids outside the
held-out set (ids ending in ``0``), so training is distributed and the
held-out ids give an honest quality measure.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialdesk.plans.analysis import enrollment_number
from trialdesk.plans.lines import OPEN_STATUSES
from trialdesk.plans.studies import COMPLETED, TERMINATED
from trialdesk.session import checkpoint_dir

STUDY_TYPES = ["INTERVENTIONAL", "OBSERVATIONAL", "EXPANDED_ACCESS"]


def held_out(id_col: str = "id") -> F.Column:
    """True for ids kept out of training (last character 0)."""
    return F.col(id_col).endswith("0")


def _tagged_text(cols: list[str]) -> F.Column:
    """Field-tagged tokens (``design:allocation``) so equal words in different
    fields are different features."""
    parts = [F.concat_ws(" ", F.transform(F.filter(F.split(F.lower(F.coalesce(F.col(c), F.lit(""))), r"[^a-z0-9_]+"),
                                                   lambda w: w != F.lit("")), lambda w: F.concat(F.lit(c + ":"), w)))
             for c in cols]
    return F.concat_ws(" ", *parts)


def predict_study_type(records: DataFrame, num_features: int = 1 << 16) -> DataFrame:
    """Predicted type (one of the three codes) for every id in ``records``."""
    feats = ["study_design", "interventions", "conditions", "funder_type", "acronym", "enrollment"]
    checkpoint_dir(records.sparkSession)
    # Fitting reads its input many times.
    data = records.select("id", "type", _tagged_text(feats).alias("text")).checkpoint()
    train = data.where(F.col("type").isin(STUDY_TYPES) & ~held_out())
    indexer = StringIndexer(inputCol="type", outputCol="label").fit(train)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\s+"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])
    model = pipeline.fit(indexer.transform(train))
    scored = model.transform(data)
    names = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=indexer.labels)
    return names.transform(scored).select("id", "predicted_type")


def termination_features(records: DataFrame) -> DataFrame:
    """Compact per-study features: funder and study type, enrollment (-1
    when absent), start year, list sizes, drug and randomisation flags."""
    enr = enrollment_number(F.col("enrollment"))
    start_year = F.regexp_extract(F.coalesce(F.col("start"), F.lit("")), r"^([0-9]{4})", 1).try_cast("double")

    def list_size(c: str) -> F.Column:
        return F.coalesce(F.size(F.split(F.col(c), "[|]")).cast("double"), F.lit(0.0))

    def flag(cond: F.Column) -> F.Column:
        return F.coalesce(cond.cast("double"), F.lit(0.0))

    return records.select(
        "id", "status",
        F.coalesce(F.col("funder_type"), F.lit("")).alias("funder"),
        F.coalesce(F.col("type"), F.lit("")).alias("study_type"),
        F.coalesce(enr.cast("double"), F.lit(-1.0)).alias("enrollment_n"),
        F.coalesce(start_year, F.lit(-1.0)).alias("start_year"),
        list_size("conditions").alias("n_conditions"),
        list_size("interventions").alias("n_interventions"),
        flag(F.col("interventions").contains("DRUG:")).alias("drug"),
        flag(F.col("study_design").contains("RANDOMIZED")).alias("randomized"),
        (F.col("status") == TERMINATED).cast("double").alias("label"))


def predict_termination(records: DataFrame, trees: int = 100, depth: int = 6, seed: int = 1) -> DataFrame:
    """p_terminated for every finished (COMPLETED/TERMINATED) or open study,
    from a random forest trained on finished studies outside the held-out ids.
    Trees capture the interaction that matters here: industry funding with
    small enrollment."""
    checkpoint_dir(records.sparkSession)
    finished_or_open = records.where(F.col("status").isin(COMPLETED, TERMINATED, *OPEN_STATUSES))
    data = termination_features(finished_or_open).checkpoint()
    train = data.where(F.col("status").isin(COMPLETED, TERMINATED) & ~held_out())
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["funder", "study_type"], outputCols=["funder_i", "study_type_i"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["funder_i", "study_type_i", "enrollment_n", "start_year", "n_conditions",
                                   "n_interventions", "drug", "randomized"], outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth,
                               seed=seed),
    ])
    model = pipeline.fit(train)
    return model.transform(data).select("id", vector_to_array("probability")[1].alias("p_terminated"))
