"""Yearly snapshot exports (zipped) and their comparison with the current export.

A snapshot's record of a study is its row with the greatest archive path,
then the greatest line number; the current record is the row of the most
recently loaded line (``latest_study_records``).  All "one record per id"
steps are max-over-struct aggregations, so they keep a partial aggregate
before the shuffle; the comparisons are joins on id, where each side has one
row per id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialdesk.operators.relational import group_count
from trialdesk.plans.studies import STUDY_COLUMNS, clean_studies
from trialdesk.sources.archives import damaged_archives, readable_lines, unzip_archives

# Export member inside an archive: ctg_export_<year>.csv
EXPORT_MEMBER_PATTERN = r"ctg_export_([0-9]{4})\.csv"
SNAPSHOT_KEYS = ("path", "member", "line_no")


def unpack_export_archives(archives: DataFrame) -> DataFrame:
    """Unzipped lines of the export members, with quarantine rows for damaged archives."""
    return unzip_archives(archives, EXPORT_MEMBER_PATTERN)


def snapshot_studies(unpacked: DataFrame) -> DataFrame:
    """Cleaned snapshot study rows with the archive path, member, line_no and
    snapshot_year (the year in the member name)."""
    cleaned = clean_studies(readable_lines(unpacked), keep=SNAPSHOT_KEYS)
    year = F.regexp_extract(F.col("member"), EXPORT_MEMBER_PATTERN, 1).cast("int")
    return cleaned.select(*SNAPSHOT_KEYS, year.alias("snapshot_year"), *STUDY_COLUMNS)


def ingest_export_archives(archives: DataFrame) -> DataFrame:
    """The snapshot study table of all readable archives."""
    return snapshot_studies(unpack_export_archives(archives))


def write_snapshot_ingest(archives: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Unzip once into ``table_path``'s staging, then write the snapshot
    study table and the list of damaged archives."""
    staged = table_path.rstrip("/") + "_unzipped"
    unpack_export_archives(archives).write.mode("overwrite").parquet(staged)
    back = archives.sparkSession.read.parquet(staged)
    snapshot_studies(back).write.mode("overwrite").parquet(table_path)
    damaged_archives(back).write.mode("overwrite").parquet(quarantine_path)


def write_yearly_studies(snapshot_rows: DataFrame, studies: DataFrame, table_path: str,
                         years: Sequence[int] = (2021, 2022), current_year: int = 2023) -> None:
    """Write the snapshots of ``years`` and the current study rows as one table, partitioned by snapshot_year."""
    old = snapshot_rows.where(F.col("snapshot_year").isin(list(years))).select("snapshot_year", *STUDY_COLUMNS)
    current = studies.select(F.lit(current_year).alias("snapshot_year"), *STUDY_COLUMNS)
    old.unionByName(current).write.partitionBy("snapshot_year").parquet(table_path)


def study_history(snapshot_rows: DataFrame, current: DataFrame, years: Sequence[int] = (2021, 2022),
                  current_year: int = 2023) -> DataFrame:
    """One row per version of each study's record, with the first and last year that hold it.

    A study has at most one record a year, so the windows by id stay small."""
    others = [c for c in STUDY_COLUMNS if c != "id"]
    old = snapshot_records(snapshot_rows.where(F.col("snapshot_year").isin(list(years))))
    now = current.where(F.col("id").isNotNull()).select(F.lit(current_year).alias("snapshot_year"), *STUDY_COLUMNS)
    records = old.unionByName(now).select("id", F.col("snapshot_year").alias("year"), F.struct(*others).alias("record"))
    by_year = Window.partitionBy("id").orderBy("year")
    same = (F.lag("year").over(by_year).isNotNull()) & F.col("record").eqNullSafe(F.lag("record").over(by_year))
    versions = (records.withColumn("same", same)
                .withColumn("version", F.count_if(~F.col("same")).over(by_year))
                .withColumn("latest", F.max("year").over(Window.partitionBy("id")))
                .groupBy("id", "version").agg(F.first("record").alias("record"), F.min("year").alias("first_year"),
                                              F.max("year").alias("last_year"), F.first("latest").alias("latest")))
    return versions.select("id", *[F.col(f"record.{c}").alias(c) for c in others],
                           F.col("first_year").cast("int"), F.col("last_year").cast("int"),
                           (F.col("last_year") == F.col("latest")).alias("is_latest"))


def snapshot_records(snapshot_rows: DataFrame, columns: Sequence[str] = STUDY_COLUMNS) -> DataFrame:
    """One record per (snapshot_year, non-NULL id): greatest path, then line_no.

    It has the id and the other ``columns`` asked for; only those are shuffled."""
    others = [c for c in columns if c != "id"]
    rec = F.struct("path", "line_no", *others)
    best = (snapshot_rows.where(F.col("id").isNotNull())
            .groupBy("snapshot_year", "id").agg(F.max(rec).alias("r")))
    return best.select("snapshot_year", "id", *[F.col(f"r.{c}").alias(c) for c in others])


def merge_study_snapshots(snapshot_rows: DataFrame, current: DataFrame,
                          years=(2021, 2022), current_year: int = 2023) -> DataFrame:
    """Upsert the snapshots in year order and then the current records: each
    id keeps the record of the newest source holding it."""
    old = (snapshot_records(snapshot_rows.where(F.col("snapshot_year").isin(list(years))))
           .withColumnRenamed("snapshot_year", "source_year"))
    cur = current.select(F.lit(current_year).alias("source_year"), *STUDY_COLUMNS)
    both = old.select("source_year", *STUDY_COLUMNS).unionByName(cur)
    newest = both.groupBy("id").agg(F.max(F.struct("source_year", *STUDY_COLUMNS)).alias("r"))
    return newest.select(*[F.col(f"r.{c}").alias(c) for c in STUDY_COLUMNS],
                         F.col("r.source_year").cast("int").alias("source_year"))


def snapshot_study_counts(snapshot_rows: DataFrame, studies: DataFrame, years=(2021, 2022),
                          current_year: int = 2023) -> DataFrame:
    """Rows and distinct non-NULL ids per snapshot year and for the current export."""
    old = snapshot_rows.where(F.col("snapshot_year").isin(list(years))).select("snapshot_year", "id")
    cur = studies.select(F.lit(current_year).alias("snapshot_year"), "id")
    return (old.unionByName(cur).groupBy("snapshot_year")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids"))
            .select(F.col("snapshot_year").cast("int"), "n_rows", "n_ids"))


def _year_records(snapshot_rows: DataFrame, year: int, columns: Sequence[str] = STUDY_COLUMNS) -> DataFrame:
    return snapshot_records(snapshot_rows.where(F.col("snapshot_year") == year), columns).drop("snapshot_year")


def status_transitions(snapshot_rows: DataFrame, current: DataFrame, year: int = 2022) -> DataFrame:
    """Ids per (snapshot status, current status) pair."""
    old = _year_records(snapshot_rows, year, ["status"]).select("id", F.col("status").alias(f"status_{year}"))
    cur = current.select("id", F.col("status").alias("status_2023"))
    return group_count(old.join(cur, "id"), [f"status_{year}", "status_2023"])


def study_changes_between_snapshots(snapshot_rows: DataFrame, current: DataFrame, year: int = 2022) -> DataFrame:
    """added / removed / changed / same per id between a snapshot and now."""
    others = [c for c in STUDY_COLUMNS if c != "id"]
    old = _year_records(snapshot_rows, year).select("id", *[F.col(c).alias(f"o_{c}") for c in others],
                                                    F.lit(True).alias("_in_old"))
    cur = current.where(F.col("id").isNotNull()).select(
        "id", *[F.col(c).alias(f"c_{c}") for c in others], F.lit(True).alias("_in_cur"))
    joined = old.join(cur, "id", "full_outer")
    same = None
    for c in others:
        eq = F.col(f"o_{c}").eqNullSafe(F.col(f"c_{c}"))
        same = eq if same is None else same & eq
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_cur").isNull(), F.lit("removed"))
              .when(same, F.lit("same")).otherwise(F.lit("changed")))
    return joined.select("id", change.alias("change"))


def registered_status_by_month(snapshot_rows: DataFrame, studies: DataFrame, last_landing: DataFrame,
                               years: Sequence[int] = (2021, 2022)) -> DataFrame:
    """How many studies the registry held in each status at the start of each month.

    A snapshot's record is known from the start of the following year, a row of
    ``studies`` (with loaded_at, source_file and line_no) from when it landed; an
    id's state is its record that became known last.  ``last_landing`` holds the
    time up to which months are counted, in one row.

    First each id keeps one record a month, the last, so that an id repeated very
    often has few rows left.  A record then adds one study to its status, and takes
    one from that of the record before it; sums over time give the numbers held."""
    first = f"{min(years) + 1}-01-01"
    old = snapshot_records(snapshot_rows.where(F.col("snapshot_year").isin(list(years))), ["status"]).select(
        "id", "status", F.to_timestamp_ntz(F.concat(F.col("snapshot_year") + 1, F.lit("-01-01 00:00:00"))).alias("known"),
        F.lit(0).alias("current"), F.lit("").alias("source_file"), F.lit(0).cast("long").alias("line_no"))
    new = studies.where(F.col("id").isNotNull()).select(
        "id", "status", F.col("loaded_at").alias("known"), F.lit(1).alias("current"), "source_file", "line_no")
    records = old.unionByName(new).withColumn("as_of", F.greatest(F.lit(first).cast("date"), _next_month_start("known")))
    latest = (records.groupBy("id", "as_of")
              .agg(F.max(F.struct("known", "current", "source_file", "line_no", "status"))["status"].alias("status")))
    after = F.lead("as_of").over(Window.partitionBy("id").orderBy("as_of"))
    changes = latest.withColumn("until", after).select(F.inline(F.array(
        F.struct(F.col("as_of"), F.col("status"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("as_of"), F.col("status"), F.lit(-1).alias("change"))))).where("as_of IS NOT NULL")
    # From here on there is a row for each status and month.
    monthly = changes.groupBy("status", "as_of").agg(F.sum("change").alias("change"))
    by_month = Window.partitionBy("status").orderBy("as_of")
    held = monthly.select("status", "as_of", F.sum("change").over(by_month).alias("n"), F.lead("as_of").over(by_month).alias("until"))
    end = F.greatest(F.lit(f"{max(years) + 1}-01-01").cast("date"), _next_month_start("landed"))
    last = last_landing.toDF("landed").select(F.coalesce(end, F.lit(f"{max(years) + 1}-01-01").cast("date")).alias("last"))
    months = F.sequence("as_of", F.coalesce(F.add_months("until", -1), "last"), F.expr("INTERVAL 1 MONTH"))
    return (held.where("n > 0").join(F.broadcast(last), how="cross")
            .select(F.explode(months).alias("as_of"), "status", "n"))


def _next_month_start(moment: str):
    """The first day of a month that begins at ``moment`` or next after it."""
    month = F.trunc(moment, "month")
    return F.when(month.cast("timestamp_ntz") == F.col(moment), month).otherwise(F.add_months(month, 1))


def _condition_ids(records: DataFrame) -> DataFrame:
    from trialdesk.plans.studies import condition_tokens
    tokens = condition_tokens(records, keep=["id"], drop_empty_tokens=True)
    return tokens.groupBy("condition").agg(F.count_distinct("id").alias("n"))


def archive_condition_growth(snapshot_rows: DataFrame, current: DataFrame, year: int = 2022) -> DataFrame:
    """Distinct studies per condition in a snapshot and now, and the change."""
    old = _condition_ids(_year_records(snapshot_rows, year, ["conditions"])).withColumnRenamed("n", f"n_{year}")
    cur = _condition_ids(current).withColumnRenamed("n", "n_2023")
    joined = old.join(cur, "condition", "full_outer")
    n_old = F.coalesce(F.col(f"n_{year}"), F.lit(0)).cast("bigint")
    n_cur = F.coalesce(F.col("n_2023"), F.lit(0)).cast("bigint")
    return joined.select("condition", n_old.alias(f"n_{year}"), n_cur.alias("n_2023"),
                         (n_cur - n_old).alias("change"))


# --- DuckDB reference SQL over views ``snapshot_rows`` (the snapshot study
# table) and ``current`` (latest_study_records) --------------------------------

_COLS = ", ".join(STUDY_COLUMNS)
_SNAPSHOT_RECORDS_SQL = (
    "SELECT snapshot_year, " + _COLS + " FROM (SELECT *, row_number() OVER "
    "(PARTITION BY snapshot_year, id ORDER BY path DESC, line_no DESC) AS rn FROM snapshot_rows "
    "WHERE id IS NOT NULL) WHERE rn = 1")

MERGE_STUDY_SNAPSHOTS_SQL = (
    f"WITH r AS ({_SNAPSHOT_RECORDS_SQL}), u AS ("
    f"  SELECT snapshot_year AS source_year, {_COLS} FROM r WHERE snapshot_year IN (2021, 2022) "
    f"  UNION ALL SELECT 2023, {_COLS} FROM current)\n"
    f"SELECT {_COLS}, CAST(source_year AS INTEGER) AS source_year FROM ("
    f"  SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_year DESC) AS rn FROM u) WHERE rn = 1")

STATUS_TRANSITIONS_SQL = (
    f"WITH r AS ({_SNAPSHOT_RECORDS_SQL})\n"
    "SELECT r.status AS status_2022, c.status AS status_2023, count(*) AS n "
    "FROM r JOIN current c USING (id) WHERE r.snapshot_year = 2022 GROUP BY 1, 2")

STUDY_CHANGES_BETWEEN_SNAPSHOTS_SQL = (
    f"WITH r AS (SELECT * FROM ({_SNAPSHOT_RECORDS_SQL}) WHERE snapshot_year = 2022)\n"
    "SELECT coalesce(r.id, c.id) AS id, CASE WHEN r.id IS NULL THEN 'added' WHEN c.id IS NULL THEN 'removed' "
    "WHEN " + " AND ".join(f"r.{c} IS NOT DISTINCT FROM c.{c}" for c in STUDY_COLUMNS if c != "id")
    + " THEN 'same' ELSE 'changed' END AS change "
    "FROM r FULL OUTER JOIN (SELECT * FROM current WHERE id IS NOT NULL) c ON r.id = c.id")

ARCHIVE_CONDITION_GROWTH_SQL = (
    f"WITH r AS (SELECT * FROM ({_SNAPSHOT_RECORDS_SQL}) WHERE snapshot_year = 2022),\n"
    "o AS (SELECT t AS condition, count(DISTINCT id) AS n FROM (SELECT id, unnest(string_split(conditions, '|')) AS t "
    "  FROM r WHERE conditions IS NOT NULL AND conditions <> '') WHERE t <> '' GROUP BY 1),\n"
    "n AS (SELECT t AS condition, count(DISTINCT id) AS n FROM (SELECT id, unnest(string_split(conditions, '|')) AS t "
    "  FROM current WHERE conditions IS NOT NULL AND conditions <> '') WHERE t <> '' GROUP BY 1)\n"
    "SELECT coalesce(o.condition, n.condition) AS condition, coalesce(o.n, 0) AS n_2022, coalesce(n.n, 0) AS n_2023, "
    "coalesce(n.n, 0) - coalesce(o.n, 0) AS change FROM o FULL OUTER JOIN n ON o.condition = n.condition")

SNAPSHOT_STUDY_COUNTS_SQL = (
    "SELECT CAST(snapshot_year AS INTEGER) AS snapshot_year, count(*) AS n_rows, count(DISTINCT id) AS n_ids "
    "FROM (SELECT snapshot_year, id FROM snapshot_rows WHERE snapshot_year IN (2021, 2022) "
    "UNION ALL SELECT 2023, id FROM s) GROUP BY 1")

REGISTERED_STATUS_BY_MONTH_SQL = (
    f"WITH r AS ({_SNAPSHOT_RECORDS_SQL}), k AS ("
    "  SELECT id, status, make_timestamp(snapshot_year + 1, 1, 1, 0, 0, 0) AS known, 0 AS cur, '' AS source_file, 0 AS line_no "
    "  FROM r WHERE snapshot_year IN (2021, 2022) "
    "  UNION ALL SELECT id, status, loaded_at, 1, source_file, line_no FROM studies WHERE id IS NOT NULL),\n"
    "d AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2022-01-01', greatest(TIMESTAMP '2023-01-01', "
    "  (SELECT date_trunc('month', max(loaded_at) - INTERVAL 1 MICROSECOND) + INTERVAL 1 MONTH FROM registry_lines)), "
    "  INTERVAL 1 MONTH)) AS DATE) AS as_of)\n"
    "SELECT as_of, status, count(*) AS n FROM (SELECT as_of, id, arg_max(coalesce(status, chr(0)), "
    "  (known, cur, source_file, line_no)) AS status FROM d JOIN k ON known <= as_of GROUP BY 1, 2) GROUP BY 1, 2")
