"""Streaming jobs run to completion over a folder of delivered tables.

Each function streams ``registry_lines`` through its job with an
``availableNow`` trigger (everything present is processed, then the query
stops), using a new output and checkpoint folder under the session's shared
checkpoint folder, and returns the final result read back from the sink.
Restarting the same query on the same checkpoint continues where it
stopped; see ``run_stream``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trialdesk.plans.companies import ENFORCEMENT_ACTIONS_SQL
from trialdesk.plans.sqltext import sql_date, with_studies
from trialdesk.plans.studies import _HEADER_SQL, CLEAN_STUDIES_SQL, STUDY_TYPE_FREQUENCIES_SQL
from trialdesk.session import shared_output_dir
from trialdesk.sources.csv_lines import read_header
from trialdesk.sources.tables import company_lines
from trialdesk.streaming import jobs as sj


def table_stream_path(folder: str, name: str) -> str:
    """A file-stream path for ``<folder>/<name>.parquet``: a glob matching
    exactly that file, since a stream source must name a folder or a glob."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return path[:-1] + "[" + path[-1] + "]"


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session sharing ``spark``'s context with its own SQL settings, where
    stateful streams get ``state_partitions`` partitions (default: the
    cluster's default parallelism).  The caller's session is not changed; a
    checkpoint keeps the partition count of its first run."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions",
                     str(state_partitions or spark.sparkContext.defaultParallelism))
    return session


def run_stream(spark: SparkSession, start: Callable, source_path: str, out: str, checkpoint: str,
               state_partitions: int | None = None, files_per_batch: int | None = None) -> None:
    """Run one availableNow pass of a streaming job; call again with the same
    folders after new files land (or after a stop) to continue.  With
    ``files_per_batch`` the result is updated after every so many files."""
    session = stream_session(spark, state_partitions)
    query = start(sj.registry_line_stream(session, source_path, files_per_batch), out, checkpoint)
    query.awaitTermination()


def _run(spark: SparkSession, folder: str, name: str, start: Callable, files_per_batch: int | None = None) -> str:
    base = shared_output_dir(spark, name)
    run_stream(spark, start, table_stream_path(folder, "registry_lines"), f"{base}/out", f"{base}/checkpoint",
               files_per_batch=files_per_batch)
    return f"{base}/out"


def stream_clean_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines into an appended study table; return the table."""
    out = _run(spark, folder, "stream_clean_studies", sj.start_clean_studies)
    return sj.read_table(spark, out, sj.STUDY_TABLE_COLUMNS)


def stream_type_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Stream running rows per study type; return the final totals."""
    out = _run(spark, folder, "stream_type_frequencies", sj.start_type_frequencies, files_per_batch=1)
    return sj.read_totals(spark, out, ["type"], ["n"])


def stream_sponsor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream running rows per sponsor; return the final totals."""
    out = _run(spark, folder, "stream_sponsor_counts", sj.start_sponsor_counts, files_per_batch=1)
    return sj.read_totals(spark, out, ["sponsor"], ["n"])


def stream_completed_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Stream running completed rows per completion year and month."""
    out = _run(spark, folder, "stream_completed_by_month", sj.start_completed_by_month)
    return sj.read_totals(spark, out, ["year", "month"], ["n"])


def stream_lines_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines and data lines per UTC hour of landing time."""
    out = _run(spark, folder, "stream_lines_per_hour", sj.start_lines_per_hour)
    return sj.read_totals(spark, out, ["window_start"], ["n_lines", "n_data"])


def stream_exports_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Stream data lines per export day, counting files that land late."""
    out = _run(spark, folder, "stream_exports_per_day", sj.start_exports_per_day)
    return sj.read_totals(spark, out, ["export_day"], ["n_data"])


def stream_late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream one alert per delivery landing over a day after its export."""
    out = _run(spark, folder, "stream_late_files", sj.start_late_files)
    return sj.read_table(spark, out, ["source_file", "loaded_at", "exported_at", "lag_hours"])


def stream_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every change of a study's status, in the order its lines landed."""
    out = _run(spark, folder, "stream_status_changes", sj.start_status_changes)
    return sj.read_table(spark, out, sj.STATUS_CHANGE_COLUMNS)


def run_penalty_alerts(spark: SparkSession, lines_path: str, company_path: str, company_columns: list[str], out: str,
                       checkpoint: str) -> None:
    """One availableNow pass of both streams; call again with the same folders to continue."""
    session = stream_session(spark)
    sj.start_penalty_alerts(sj.registry_line_stream(session, lines_path), sj.company_line_stream(session, company_path),
                            company_columns, out, checkpoint).awaitTermination()


def stream_penalty_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream an alert for each study line landing soon after an action against its sponsor."""
    base = shared_output_dir(spark, "stream_penalty_alerts")
    run_penalty_alerts(spark, table_stream_path(folder, "registry_lines"), table_stream_path(folder, "company_lines"),
                       read_header(company_lines(spark, folder)), f"{base}/out", f"{base}/checkpoint")
    return sj.read_table(spark, f"{base}/out", sj.PENALTY_ALERT_COLUMNS)


# --- DuckDB reference SQL: each stream's final state as a batch query ------------

_BODY = "regexp_replace(value, '^[\",]+|[\",]+$', '', 'g')"
_IS_DATA = f"({_BODY} <> {_HEADER_SQL} AND len(string_split({_BODY}, chr(9))) >= 2)"
_EXPORTED = "strptime(regexp_extract(source_file, 'ctg_([0-9]{8}T[0-9]{4})', 1), '%Y%m%dT%H%M')"

STREAM_CLEAN_STUDIES_SQL = CLEAN_STUDIES_SQL
STREAM_TYPE_FREQUENCIES_SQL = STUDY_TYPE_FREQUENCIES_SQL
STREAM_SPONSOR_COUNTS_SQL = with_studies(CLEAN_STUDIES_SQL, "SELECT sponsor, count(*) AS n FROM s GROUP BY 1")
STREAM_COMPLETED_BY_MONTH_SQL = with_studies(
    CLEAN_STUDIES_SQL,
    f"SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS n FROM "
    f"(SELECT {sql_date('completion')} AS d FROM s WHERE status = 'COMPLETED') WHERE d IS NOT NULL GROUP BY 1, 2")
STREAM_LINES_PER_HOUR_SQL = (
    f"SELECT date_trunc('hour', loaded_at) AS window_start, count(*) AS n_lines, CAST(count_if({_IS_DATA}) AS BIGINT) AS n_data "
    "FROM registry_lines GROUP BY 1")
STREAM_EXPORTS_PER_DAY_SQL = (
    f"SELECT CAST({_EXPORTED} AS DATE) AS export_day, count(*) AS n_data FROM registry_lines "
    f"WHERE {_IS_DATA} GROUP BY 1")
STREAM_LATE_FILES_SQL = (
    f"SELECT source_file, loaded_at, {_EXPORTED} AS exported_at, "
    f"(epoch_us(loaded_at) - epoch_us({_EXPORTED})) / 3600000000.0 AS lag_hours "
    f"FROM (SELECT DISTINCT source_file, loaded_at FROM registry_lines) "
    f"WHERE (epoch_us(loaded_at) - epoch_us({_EXPORTED})) / 3600000000.0 > 24")
STREAM_STATUS_CHANGES_SQL = with_studies(
    CLEAN_STUDIES_SQL,
    "SELECT line_id, id, old_status, status AS new_status, loaded_at FROM ("
    "SELECT s.line_id, id, status, loaded_at, "
    "lag(status) OVER (PARTITION BY id ORDER BY loaded_at, source_file, line_no, s.line_id) AS old_status "
    "FROM s JOIN registry_lines l ON l.line_id = s.line_id WHERE id <> '' AND status <> '') WHERE old_status <> status")
STREAM_PENALTY_ALERTS_SQL = with_studies(
    CLEAN_STUDIES_SQL,
    f", a AS ({ENFORCEMENT_ACTIONS_SQL})\n"
    "SELECT s.line_id, a.line_no AS company_line_no, s.id, parent_company, action_date, loaded_at "
    "FROM s JOIN registry_lines l ON l.line_id = s.line_id JOIN a ON sponsor = parent_company "
    "AND loaded_at BETWEEN CAST(action_date AS TIMESTAMP) AND CAST(action_date AS TIMESTAMP) + INTERVAL 90 DAY")
