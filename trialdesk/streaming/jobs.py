"""Streaming jobs over landing export lines.

Every ``start_*`` function takes a streaming DataFrame of registry lines
(schema ``REGISTRY_LINES_SCHEMA``), an output folder and a checkpoint
folder, and returns the started ``StreamingQuery``.  ``read_*`` functions
read the current result back as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialdesk.plans.companies import enforcement_actions
from trialdesk.plans.lines import exported_at
from trialdesk.plans.studies import COMPLETED, STUDY_COLUMNS, clean_studies, is_data_line, study_fields
from trialdesk.functions.dates import date_of_text
from trialdesk.sources.tables import COMPANY_LINES_SCHEMA, REGISTRY_LINES_SCHEMA
from trialdesk.streaming.sinks import keyed_totals_writer, read_keyed_totals, read_totals_before

#: The order in which a study's rows landed.
LANDING_ORDER = ["loaded_at", "source_file", "line_no", "line_id"]
STATUS_CHANGE_COLUMNS = ["line_id", "id", "old_status", "new_status", "loaded_at"]
#: Days after an action against a sponsor in which its studies are reported.
ALERT_DAYS = 90
#: Keys over which each sponsor's studies are spread.
ALERT_SPREAD = 16
PENALTY_ALERT_COLUMNS = ["line_id", "company_line_no", "id", "parent_company", "action_date", "loaded_at"]


def utc_instant(ntz) -> F.Column:
    """The TIMESTAMP instant of a UTC wall-clock TIMESTAMP_NTZ, whatever the
    session time zone (watermarks need TIMESTAMP columns)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ntz))


def registry_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Registry lines landing as Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(REGISTRY_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def company_line_stream(spark: SparkSession, path: str) -> DataFrame:
    """Company-file lines landing as Parquet files under ``path`` (a folder or a glob)."""
    return spark.readStream.schema(COMPANY_LINES_SCHEMA).parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_clean_studies(lines: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append cleaned study rows of every landing delivery to a Parquet table
    (file sink: exactly once per line across restarts)."""
    writer = (clean_studies(lines).writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def _start_totals(counts: DataFrame, keys: list[str], path: str, checkpoint: str,
                  available_now: bool) -> StreamingQuery:
    writer = (counts.writeStream.outputMode("update").foreachBatch(keyed_totals_writer(path, keys))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def start_type_frequencies(lines: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running rows per non-NULL study type."""
    studies = clean_studies(lines)
    counts = studies.where(F.col("type").isNotNull()).groupBy("type").agg(F.count(F.lit(1)).alias("n"))
    return _start_totals(counts, ["type"], path, checkpoint, available_now)


def start_sponsor_counts(lines: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running rows per sponsor (NULL and ``''`` are groups)."""
    counts = clean_studies(lines).groupBy("sponsor").agg(F.count(F.lit(1)).alias("n"))
    return _start_totals(counts, ["sponsor"], path, checkpoint, available_now)


def start_completed_by_month(lines: DataFrame, path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Running completed rows per completion year and month."""
    d = date_of_text(F.col("completion"))
    rows = clean_studies(lines).where((F.col("status") == COMPLETED) & d.isNotNull())
    counts = (rows.select(F.year(d).alias("year"), F.month(d).alias("month"))
              .groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")))
    return _start_totals(counts, ["year", "month"], path, checkpoint, available_now)


def start_lines_per_hour(lines: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Lines and data lines per UTC hour of landing time.  No watermark: every
    line counts however late; the state is one row per hour."""
    body, _ = study_fields()
    counts = (lines.groupBy(F.window("loaded_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(is_data_line(body)).alias("n_data"))
              .select(F.col("w.start").alias("window_start"), "n_lines", "n_data"))
    return _start_totals(counts, ["window_start"], path, checkpoint, available_now)


def start_exports_per_day(lines: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Data lines per UTC export day, the event time taken from the file name.

    The state is one row per day, so it needs no watermark and a file counts
    in its day however late it lands."""
    body, _ = study_fields()
    counts = (lines.where(is_data_line(body))
              .groupBy(F.to_date(exported_at(F.col("source_file"))).alias("export_day"))
              .agg(F.count(F.lit(1)).alias("n_data")))
    return _start_totals(counts, ["export_day"], path, checkpoint, available_now)


def start_late_files(lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                     late_after_hours: float = 24.0) -> StreamingQuery:
    """One alert row per delivery landing more than ``late_after_hours`` after
    its export time, appended once.  Late deliveries are few, so those alerted
    are remembered without a time limit, whatever order they are read in."""
    exp = exported_at(F.col("source_file"))
    lag = F.timestamp_diff("MICROSECOND", exp, F.col("loaded_at")) / F.lit(3_600_000_000.0)
    alerts = (lines.select("source_file", "loaded_at", exp.alias("exported_at"), lag.alias("lag_hours"))
              .where(F.col("lag_hours") > late_after_hours).dropDuplicates(["source_file", "loaded_at"]))
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def status_changes_writer(table_path: str, statuses_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes one batch's changes of status under
    ``table_path`` and the last status of its studies, as running totals, under ``statuses_path``."""
    save_statuses = keyed_totals_writer(statuses_path, ["id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if batch_id:
            earlier = read_totals_before(batch.sparkSession, statuses_path, batch_id, ["id"], ["status"])
            # Without a landing time these come first.
            rows = batch.unionByName(earlier.join(batch.select("id").distinct(), "id", "left_semi"),
                                     allowMissingColumns=True)
        by_id = Window.partitionBy("id").orderBy(*[F.col(c).asc_nulls_first() for c in LANDING_ORDER])
        rows = (rows.select("*", F.lag("status").over(by_id).alias("old_status"),
                            F.lead("status").over(by_id).isNull().alias("is_last"))
                .where("line_id IS NOT NULL AND (is_last OR old_status != status)").persist())
        changes = rows.where("old_status != status").withColumnRenamed("status", "new_status")
        changes.select(STATUS_CHANGE_COLUMNS).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
        save_statuses(rows.where("is_last").select("id", "status"), batch_id)
        rows.unpersist()

    return write


def start_status_changes(lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """One row per change of a study's status, written once.

    The last status of each study is kept for ever, beside the stream's progress in
    ``checkpoint``.  Deliveries must arrive in order of landing; within a
    micro-batch rows are put in order."""
    rows = clean_studies(lines, keep=LANDING_ORDER).where("id != '' AND status != ''").select(*LANDING_ORDER, "id", "status")
    writer = (rows.writeStream.foreachBatch(status_changes_writer(table_path, f"{checkpoint}/last_statuses"))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def start_penalty_alerts(lines: DataFrame, company_lines: DataFrame, company_columns: list[str], table_path: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """One row per study line that lands within ``ALERT_DAYS`` after an action
    against its sponsor, appended once.

    Lines must arrive in order of landing and company lines in order of their
    dates; either stream may run ahead.  Watermarks on both let a row go as soon as
    nothing to come can match it.  A sponsor's studies are spread over several keys,
    each of which gets the few actions."""
    acted = utc_instant(F.col("action_date").cast("timestamp_ntz"))
    actions = (enforcement_actions(company_lines, company_columns)
               .select(F.col("line_no").alias("company_line_no"), "parent_company", "action_date", acted.alias("acted"),
                       F.explode(F.sequence(F.lit(0), F.lit(ALERT_SPREAD - 1))).alias("part"))
               .withWatermark("acted", "1 second"))
    studies = (clean_studies(lines, keep=["line_id", "loaded_at"]).where("sponsor IS NOT NULL")
               .select("line_id", "id", "sponsor", "loaded_at", utc_instant(F.col("loaded_at")).alias("landed"),
                       F.pmod(F.hash("line_id"), F.lit(ALERT_SPREAD)).alias("study_part"))
               .withWatermark("landed", "1 second"))
    # Days can differ in length between time zones: a day more to keep state, and the exact time to match.
    in_reach = F.expr(f"landed >= acted AND landed <= acted + INTERVAL '{ALERT_DAYS + 1}' DAY")
    exact = F.unix_micros("landed") - F.unix_micros("acted") <= ALERT_DAYS * 86_400_000_000
    alerts = studies.join(actions, (F.col("sponsor") == F.col("parent_company")) & (F.col("study_part") == F.col("part"))
                          & in_reach & exact)
    writer = (alerts.select(PENALTY_ALERT_COLUMNS).writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_table(spark: SparkSession, path: str, columns) -> DataFrame:
    """A streamed table (file sink folder) read back with ``columns``."""
    return spark.read.parquet(path).select(*columns)


def read_totals(spark: SparkSession, path: str, keys, values) -> DataFrame:
    """Current running totals of a totals folder (latest batch per key)."""
    return read_keyed_totals(spark, path, keys, values)


STUDY_TABLE_COLUMNS = ["line_id", *STUDY_COLUMNS]
