"""Registry jobs over a folder of delivered tables.

Each function takes a SparkSession and the folder holding
``registry_lines.parquet``, ``company_lines.parquet`` and
``export_archives.parquet``.  Questions return their answer as a lazy
DataFrame; ingest jobs write their tables under a new folder below the
session's ``spark.checkpoint.dir`` and return them read back.  They are the
entry points a scheduler calls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialdesk.plans import analysis as an
from trialdesk.plans import (
    answers,
    breaks,
    condition_sets,
    estimates,
    exports,
    incremental,
    models,
    network,
    related_tables,
    repair,
    subtotals,
    survival,
    title_search,
    topics,
)
from trialdesk.plans import companies as co
from trialdesk.plans import lines as ln
from trialdesk.plans import snapshots as sn
from trialdesk.plans import studies as st
from trialdesk.operators.similarity import similar_pairs
from trialdesk.session import shared_output_dir
from trialdesk.sources import tables
from trialdesk.sources.archives import archive_damage, scan_zip_lines

# Line columns carried into the study table by jobs that need them.
LINE_KEYS = ("line_id", "source_file", "line_no", "loaded_at")


def _studies(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return st.clean_studies(tables.registry_lines(spark, folder), **kw)


def _companies(spark: SparkSession, folder: str) -> DataFrame:
    return co.ingest_company_list(tables.company_lines(spark, folder))


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table under a new shared folder and return the table
    read back.  A failed write commits nothing."""
    path = shared_output_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- study table and the core questions ---------------------------------------

def clean_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 14-column study table (one row per data line, with its
    line_id) and return it."""
    return _written(spark, _studies(spark, folder), "studies")


def clean_studies_strict(spark: SparkSession, folder: str) -> DataFrame:
    """As clean_studies, but the job fails, writing nothing, when a kept line
    has more than 14 fields."""
    return _written(spark, _studies(spark, folder, strict=True), "studies_strict")


def study_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct study ids (NULL counted as one value)."""
    return st.study_count(_studies(spark, folder))


def study_type_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per non-NULL study type, most frequent first."""
    return st.study_type_frequencies(_studies(spark, folder))


def top_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent condition tokens."""
    return st.top_conditions(_studies(spark, folder))


def condition_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every condition token, most frequent first."""
    return st.condition_frequencies(_studies(spark, folder))


def top_non_pharma_sponsors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent sponsors that are not a listed parent company."""
    return st.top_non_pharma_sponsors(_studies(spark, folder), _companies(spark, folder))


def completed_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Completed rows per completion month of 2023, with month names."""
    return st.completed_by_month(_studies(spark, folder))


def top_sponsors(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent sponsors, NULL included."""
    return st.top_sponsors(_studies(spark, folder))


def terminated_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Terminated rows per completion month of 2023, with month abbreviations."""
    return st.terminated_by_month(_studies(spark, folder))


def monthly_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled monthly points of 2023 for completed and terminated rows."""
    return st.monthly_chart_series(_studies(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing (NULL or NaN-text) cells per study column, in one row."""
    return st.null_profile(_studies(spark, folder))


# --- company list ----------------------------------------------------------------

def ingest_company_list(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed company table and return it."""
    return _written(spark, _companies(spark, folder), "companies")


def penalty_totals_by_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Enforcement records and penalty totals per parent company."""
    return co.penalty_totals_by_parent(_companies(spark, folder))


def studies_with_company_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every study row with the company records of its sponsor, unmatched rows kept."""
    return co.studies_with_company_records(_studies(spark, folder), _companies(spark, folder))


def sponsors_not_in_parent_list(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per sponsor passing SQL NOT IN against all parent-company values."""
    return co.sponsors_not_in_parent_list(_studies(spark, folder), _companies(spark, folder))


def pharma_sponsor_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Study rows, distinct ids and penalties of parent companies that sponsor studies."""
    return co.pharma_sponsor_activity(_studies(spark, folder), _companies(spark, folder))


# --- raw lines ---------------------------------------------------------------------

def split_registry_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw line split on TAB, with no trimming or quote handling."""
    return ln.split_registry_fields(tables.registry_lines(spark, folder))


def strip_comma_padding(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw line after the legacy doubled-comma and end-trimming clean-up."""
    return ln.strip_comma_padding(tables.registry_lines(spark, folder))


def field_count_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines per number of TAB-separated fields."""
    return ln.field_count_profile(tables.registry_lines(spark, folder))


def file_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: line kinds, export time, landing delay and whether it was superseded."""
    return ln.file_load_audit(tables.registry_lines(spark, folder))


def validate_registry_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid lines as study rows and the quarantined lines with
    their reason; return the quarantine."""
    base = shared_output_dir(spark, "validated")
    ln.write_validated(tables.registry_lines(spark, folder), f"{base}/studies", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


# --- analyses of the study table ---------------------------------------------------

def _analysis(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(_studies(spark, folder))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


status_frequencies = _analysis(an.status_frequencies)
funder_type_status_counts = _analysis(an.funder_type_status_counts)
status_monthly_counts = _analysis(an.status_monthly_counts)
sponsor_type_mix = _analysis(an.sponsor_type_mix)
completion_lag_by_status = _analysis(an.completion_lag_by_status)
termination_rate_by_sponsor = _analysis(an.termination_rate_by_sponsor)
top_conditions_by_year = _analysis(an.top_conditions_by_year)
top_sponsors_by_condition = _analysis(an.top_sponsors_by_condition)
condition_pairs = _analysis(an.condition_pairs)
intervention_type_frequencies = _analysis(an.intervention_type_frequencies)
collaborator_frequencies = _analysis(an.collaborator_frequencies)
enrollment_by_type = _analysis(an.enrollment_by_type)
study_duration_by_type = _analysis(an.study_duration_by_type)
overdue_studies_by_sponsor = _analysis(an.overdue_studies_by_sponsor)
duplicate_ids = _analysis(an.duplicate_ids)
sponsor_completion_trend = _analysis(an.sponsor_completion_trend)
studies_completed_in_year = _analysis(an.studies_completed_in_year)
completion_date_parts = _analysis(an.completion_date_parts)
completed_months_alphabetical = _analysis(an.completed_months_alphabetical)
distinct_sponsors = _analysis(an.distinct_sponsors)
distinct_profile = _analysis(an.distinct_profile)
preview_studies = _analysis(an.preview_studies)
sponsor_name_variants = _analysis(an.sponsor_name_variants)
sponsor_collaboration_degree = _analysis(an.sponsor_collaboration_degree)


def _latest(spark: SparkSession, folder: str, columns: Sequence[str] = st.STUDY_COLUMNS) -> DataFrame:
    return an.latest_study_records(_studies(spark, folder, keep=LINE_KEYS), columns)


def latest_study_records(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per study id, from its most recently loaded line."""
    return _latest(spark, folder)


def running_studies_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Studies under way, starting and completing in each calendar month."""
    return an.running_studies_by_month(_latest(spark, folder, ["start", "completion"]))


def studies_running_at_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """For each enforcement action, the company's studies under way that day."""
    return co.studies_running_at_penalty(_latest(spark, folder, ["sponsor", "status", "start", "completion"]),
                                         co.enforcement_actions(tables.company_lines(spark, folder)))


def relational_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Write studies, names and links as related tables and return each study's names with their lasting keys."""
    return related_tables.write_related_tables(_studies(spark, folder, keep=LINE_KEYS), _latest(spark, folder),
                                               shared_output_dir(spark, "relational_registry"))


def study_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of studies that still run after so many months, per study type."""
    return survival.study_survival(_latest(spark, folder, ["type", "status", "start", "completion"]))


def condition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Write all frequent sets of conditions and return the rules that they imply."""
    sets = condition_sets.frequent_condition_sets(_latest(spark, folder, ["conditions"]))
    return condition_sets.condition_rules(_written(spark, sets, "condition_sets"))


def registry_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Write summaries of the export and return counts with every subtotal from them."""
    path = shared_output_dir(spark, "registry_summaries")
    subtotals.add_export(_studies(spark, folder), path)
    return subtotals.subtotals(spark.read.parquet(path))


def sponsor_completion_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a sponsor's rate of completed studies moved to a new level."""
    return breaks.sponsor_completion_breaks(_latest(spark, folder, ["status", "sponsor", "completion"]))


def search_study_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Write a search index of all study titles and answer the usual queries from it."""
    index = shared_output_dir(spark, "title_index")
    title_search.write_index(_latest(spark, folder, ["study_title"]), index)
    return title_search.search(spark, index, title_search.USUAL_QUERIES)


def repaired_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Write the study table with records joined again that line breaks had split, and return it."""
    return _written(spark, repair.repaired_studies(tables.registry_lines(spark, folder)), "repaired_studies")


def match_sponsors_to_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Each sponsor spelling with the parent company that it most likely means."""
    return co.match_sponsors_to_parents(_studies(spark, folder), _companies(spark, folder))


def normalized_non_pharma_sponsors(spark: SparkSession, folder: str) -> DataFrame:
    """Top sponsors by matching key (NFKC, case, spacing) outside the parent list."""
    return an.normalized_non_pharma_sponsors(_studies(spark, folder), _companies(spark, folder))


# --- zipped yearly snapshots -----------------------------------------------------------

def damaged_export_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table of archives that cannot be opened or fully read, and return it."""
    return _written(spark, archive_damage(tables.export_archives(spark, folder)), "damaged_archives")


def unzip_archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every readable archive member; damaged archives are written to a table of their own."""
    damaged_export_archives(spark, folder)
    return scan_zip_lines(tables.export_archives(spark, folder))


def ingest_export_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write the snapshot study table and the list of damaged archives;
    return the snapshot table."""
    base = shared_output_dir(spark, "snapshots")
    sn.write_snapshot_ingest(tables.export_archives(spark, folder), f"{base}/studies", f"{base}/damaged")
    return spark.read.parquet(f"{base}/studies")


def _snapshots_and_current(spark: SparkSession, folder: str, columns: Sequence[str] = st.STUDY_COLUMNS):
    return sn.ingest_export_archives(tables.export_archives(spark, folder)), _latest(spark, folder, columns)


def merge_study_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged study table (damaged archives set aside) and return it."""
    base = shared_output_dir(spark, "merged")
    sn.write_snapshot_ingest(tables.export_archives(spark, folder), f"{base}/snapshots", f"{base}/damaged")
    snapshot_rows = spark.read.parquet(f"{base}/snapshots")
    merged = sn.merge_study_snapshots(snapshot_rows, _latest(spark, folder))
    merged.write.mode("overwrite").parquet(f"{base}/studies")
    return spark.read.parquet(f"{base}/studies")


def study_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write each study's versions over the yearly snapshots and the current export, and return them."""
    return _written(spark, sn.study_history(*_snapshots_and_current(spark, folder)), "study_history")


def registered_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Studies held in each status at the start of each month, as the registry knew them then."""
    landed = tables.registry_lines(spark, folder).agg(F.max("loaded_at"))
    return sn.registered_status_by_month(sn.ingest_export_archives(tables.export_archives(spark, folder)),
                                         _studies(spark, folder, keep=LINE_KEYS), landed)


def snapshot_study_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct ids per yearly snapshot and in the current export."""
    snapshot_rows = sn.ingest_export_archives(tables.export_archives(spark, folder))
    return sn.snapshot_study_counts(snapshot_rows, _studies(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Ids per (2022 status, current status) pair."""
    return sn.status_transitions(*_snapshots_and_current(spark, folder, ["status"]))


def study_changes_between_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Each id as added, removed, changed or same between 2022 and now."""
    return sn.study_changes_between_snapshots(*_snapshots_and_current(spark, folder))


def archive_condition_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct studies per condition in the 2022 snapshot and now, and the change."""
    return sn.archive_condition_growth(*_snapshots_and_current(spark, folder, ["conditions"]))


# --- runs that write tables ------------------------------------------------------------

def registry_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and answer every registry question in one run; the study table,
    the null profile and each answer are written under a new shared folder."""
    out = shared_output_dir(spark, "registry_answers")
    return answers.registry_answers(tables.registry_lines(spark, folder), tables.company_lines(spark, folder), out)


def registry_answers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Write one study table of the yearly snapshots and the current export, and
    answer every registry question for each of its years.  Damaged archives are
    listed in a table beside it."""
    base = shared_output_dir(spark, "yearly")
    sn.write_snapshot_ingest(tables.export_archives(spark, folder), f"{base}/snapshots", f"{base}/damaged")
    sn.write_yearly_studies(spark.read.parquet(f"{base}/snapshots"), _studies(spark, folder), f"{base}/studies")
    found = answers.answers_by_year(spark.read.parquet(f"{base}/studies"), _companies(spark, folder), (2021, 2022, 2023))
    return _written(spark, found, "answers_by_year")


def partitioned_study_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the study table partitioned by completion year; rows per partition."""
    out = shared_output_dir(spark, "partitioned_study_export")
    return exports.partitioned_study_export(_studies(spark, folder), out)


def incremental_study_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all deliveries present in the folder's lines to a new study table."""
    base = shared_output_dir(spark, "incremental_study_ingest")
    incremental.ingest_new_deliveries(tables.registry_lines(spark, folder), f"{base}/table", f"{base}/ledger")
    return incremental.read_study_table(spark, f"{base}/table", f"{base}/ledger")


# --- network -----------------------------------------------------------------------------

def org_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each organisation with the smallest name in its collaboration cluster."""
    return network.org_components(_studies(spark, folder))


def org_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of each organisation in the sponsor-collaborator network."""
    return network.org_pagerank(_studies(spark, folder))


def org_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Write each organisation's community, and its quality beside that of the connected clusters."""
    base = shared_output_dir(spark, "org_communities")
    studies = _studies(spark, folder)
    network.org_communities(studies).write.parquet(f"{base}/communities")
    found = spark.read.parquet(f"{base}/communities")
    network.division_quality(studies, {"communities": found, "components": network.org_components(studies)}).write.parquet(
        f"{base}/modularity")
    return found


def org_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """How closely the partners of each organisation work with one another."""
    return network.org_clustering(_studies(spark, folder))


# --- estimates and samples -----------------------------------------------------------------

approx_distinct_studies = _analysis(estimates.approx_distinct_studies)
approx_distinct_sponsors = _analysis(estimates.approx_distinct_sponsors)
approx_top_conditions = _analysis(estimates.approx_top_conditions)
approx_enrollment_quantiles = _analysis(estimates.approx_enrollment_quantiles)


def stratified_study_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible one-percent sample of study ids, each drawn independently."""
    return estimates.stratified_study_sample(_latest(spark, folder, ["type", "sponsor", "status"]))


# --- similarity, learning and topics --------------------------------------------------------

def near_duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different ids whose titles have shingle Jaccard similarity >= 0.8."""
    pairs = similar_pairs(_studies(spark, folder), "id", "study_title", threshold=0.8)
    return pairs.select(F.col("key_a").alias("id_a"), F.col("key_b").alias("id_b"), "similarity")


def predict_study_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted study type for every id (learned from labelled, not held-out ids)."""
    return models.predict_study_type(latest_study_records(spark, folder))


def predict_termination(spark: SparkSession, folder: str) -> DataFrame:
    """Termination risk for finished and open studies (random forest)."""
    return models.predict_termination(latest_study_records(spark, folder))


def condition_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each condition's cluster, by the conditions that it occurs with."""
    return topics.condition_clusters(_studies(spark, folder))
