"""Further questions over the study table: status and funder breakdowns,
per-year and per-condition rankings, enrollment and duration statistics,
duplicate and latest records, sponsor name variants and the
sponsor-collaborator network degree.

All counts are of study rows (a repeated line counts again) unless a job
says it counts distinct ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialdesk.functions.dates import date_of_text, date_text_parts, month_abbreviation
from trialdesk.functions.names import name_key
from trialdesk.functions.text import split_string
from trialdesk.operators.cleaning import explode_delimited, filter_non_empty
from trialdesk.operators.relational import (
    group_count,
    join_anti,
    join_null_safe,
    median_of_counts,
    preview_rows,
    sort_by_count,
    sort_by_key,
    top_k,
    top_k_per_group,
)
from trialdesk.plans.lines import OPEN_STATUSES
from trialdesk.plans.sqltext import MONTH_ABBR_SQL, sql_date, with_studies
from trialdesk.plans.studies import (
    CLEAN_STUDIES_SQL,
    COMPLETED,
    STUDY_COLUMNS,
    TERMINATED,
    condition_tokens,
)

# Leading digits only: enrollment must be one or more ASCII digits.
DIGITS_PATTERN = r"^[0-9]+$"


def status_frequencies(studies: DataFrame) -> DataFrame:
    """Rows per status (NULL and '' are groups), most frequent first."""
    return sort_by_count(group_count(studies, "status"), "status")


def funder_type_status_counts(studies: DataFrame) -> DataFrame:
    """Rows per (funder type, status) pair."""
    return group_count(studies, ["funder_type", "status"])


def status_monthly_counts(studies: DataFrame) -> DataFrame:
    """Rows per status, completion year and month (rows without a date left out)."""
    d = date_of_text(F.col("completion"))
    dated = studies.select("status", F.year(d).alias("year"), F.month(d).alias("month")).where(F.col("year").isNotNull())
    return sort_by_key(group_count(dated, ["status", "year", "month"]), ["status", "year", "month"])


def termination_rate_by_sponsor(studies: DataFrame) -> DataFrame:
    """Completed and terminated rows per sponsor and the terminated share."""
    finished = studies.where(F.col("sponsor").isNotNull() & F.col("status").isin(COMPLETED, TERMINATED))
    counts = finished.groupBy("sponsor").agg(
        F.count_if(F.col("status") == COMPLETED).alias("n_completed"),
        F.count_if(F.col("status") == TERMINATED).alias("n_terminated"))
    return counts.withColumn(
        "termination_rate", F.col("n_terminated") / (F.col("n_completed") + F.col("n_terminated")))


GOVERNMENT_FUNDERS = ("NIH", "FED", "OTHER_GOV")


def sponsor_type_mix(studies: DataFrame) -> DataFrame:
    """Rows of each sponsor and the shares funded by industry, government and others."""
    funder = F.coalesce("funder_type", F.lit(""))
    counts = studies.where(F.col("sponsor").isNotNull()).groupBy("sponsor").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(funder == "INDUSTRY").alias("i"),
        F.count_if(funder.isin(*GOVERNMENT_FUNDERS)).alias("g"))
    return counts.select("sponsor", "n", (F.col("i") / F.col("n")).alias("industry_share"),
                         (F.col("g") / F.col("n")).alias("government_share"),
                         ((F.col("n") - F.col("i") - F.col("g")) / F.col("n")).alias("other_share"))


def completion_lag_by_status(studies: DataFrame) -> DataFrame:
    """Calendar months from start to completion per status: count, mean and exact
    median, all from one table of (status, months, rows)."""
    start, end = date_of_text(F.col("start")), date_of_text(F.col("completion"))
    months = 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)
    counts = (studies.select("status", months.alias("months")).where("months >= 0")
              .groupBy("status", "months").agg(F.count(F.lit(1)).alias("_c")))
    stats = counts.groupBy("status").agg(
        F.sum("_c").alias("n"), (F.sum(F.col("months") * F.col("_c")) / F.sum("_c")).alias("mean_months"))
    medians = median_of_counts(counts, "status", "months", "_c", "median_months")
    return join_null_safe(stats, medians, "status", "left").select("status", "n", "mean_months", "median_months")


def top_conditions_by_year(studies: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent conditions of each completion year."""
    d = date_of_text(F.col("completion"))
    dated = studies.where(d.isNotNull()).withColumn("year", F.year(d))
    counts = group_count(condition_tokens(dated, keep=["year"]), ["year", "condition"])
    return (top_k_per_group(counts, "year", k, "condition")
            .select("year", F.col("rank").cast("int"), "condition", "n").orderBy("year", "rank"))


def top_sponsors_by_condition(studies: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` sponsors with most rows of each condition."""
    rows = studies.where(F.col("sponsor").isNotNull())
    counts = group_count(condition_tokens(rows, keep=["sponsor"]), ["condition", "sponsor"])
    return (top_k_per_group(counts, "condition", k, "sponsor")
            .select("condition", F.col("rank").cast("int"), "sponsor", "n"))


def condition_pairs(studies: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` condition pairs sharing most study rows.

    Pairs are built inside each row with array functions (no join); a row
    contributes each unordered pair of its distinct non-empty tokens once.
    """
    tokens = F.array_sort(F.array_distinct(F.filter(
        split_string(F.col("conditions"), "|"), lambda t: t != F.lit(""))))
    # The array is a column of its own, so that it is built once a row and not once a token.
    rows = filter_non_empty(studies, "conditions").select(tokens.alias("tokens")).where(F.size("tokens") > 1)
    pairs = F.flatten(F.transform("tokens", lambda a, i: F.transform(
        F.slice("tokens", i + 2, F.size("tokens")),
        lambda b: F.struct(a.alias("condition_a"), b.alias("condition_b")))))
    exploded = rows.select(F.explode(pairs).alias("p")).select("p.condition_a", "p.condition_b")
    return top_k(group_count(exploded, ["condition_a", "condition_b"]), k, ["condition_a", "condition_b"])


def intervention_type_frequencies(studies: DataFrame) -> DataFrame:
    """Intervention tokens per kind (the text before the first ': ')."""
    tokens = explode_delimited(filter_non_empty(studies, "interventions"), "interventions", "|",
                               "token", drop_empty_tokens=True)
    kinds = tokens.select(F.substring_index(F.col("token"), ": ", 1).alias("intervention_type"))
    return sort_by_count(group_count(kinds, "intervention_type"), "intervention_type")


def collaborator_tokens(studies: DataFrame, keep=()) -> DataFrame:
    """One row per non-empty collaborator token of each row."""
    return explode_delimited(filter_non_empty(studies, "collaborators"), "collaborators", "|",
                             "collaborator", keep=keep, drop_empty_tokens=True)


def collaborator_frequencies(studies: DataFrame) -> DataFrame:
    """Occurrences of each collaborator, most frequent first."""
    return sort_by_count(group_count(collaborator_tokens(studies), "collaborator"), "collaborator")


def enrollment_number(col) -> F.Column:
    """Enrollment as an integer when the trimmed text is all ASCII digits."""
    text = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))


def enrollment_by_type(studies: DataFrame) -> DataFrame:
    """Rows, enrollment count, sum, mean, exact median and maximum per study type.

    Everything comes from one table of (type, enrollment, rows): the
    statistics sum it, the median runs over it, and both read the same
    shuffle, so the study rows are scanned and shuffled once."""
    counts = (studies.select("type", enrollment_number(F.col("enrollment")).alias("enr"))
              .groupBy("type", "enr").agg(F.count(F.lit(1)).alias("_c")))
    with_value = F.col("enr").isNotNull()
    n_with = F.coalesce(F.sum(F.when(with_value, F.col("_c"))), F.lit(0))
    stats = counts.groupBy("type").agg(
        F.sum("_c").cast("bigint").alias("n_rows"),
        n_with.cast("bigint").alias("n_with_enrollment"),
        F.sum(F.col("enr") * F.col("_c")).cast("bigint").alias("total_enrollment"),
        F.max("enr").alias("max_enrollment"))
    stats = stats.withColumn("mean_enrollment", F.when(
        F.col("n_with_enrollment") > 0, F.col("total_enrollment") / F.col("n_with_enrollment")))
    medians = median_of_counts(counts, "type", "enr", "_c", "median_enrollment")
    return (join_null_safe(stats, medians, "type", "left")
            .select("type", "n_rows", "n_with_enrollment", "total_enrollment", "mean_enrollment",
                    "median_enrollment", "max_enrollment"))


def study_duration_by_type(studies: DataFrame) -> DataFrame:
    """Days from start to completion per type: count, mean and exact median,
    all from one table of (type, days, rows)."""
    start, end = date_of_text(F.col("start")), date_of_text(F.col("completion"))
    counts = (studies.select("type", F.datediff(end, start).alias("days"))
              .where(F.col("days").isNotNull() & (F.col("days") >= 0))
              .groupBy("type", "days").agg(F.count(F.lit(1)).alias("_c")))
    stats = counts.groupBy("type").agg(
        F.sum("_c").cast("bigint").alias("n"),
        (F.sum(F.col("days") * F.col("_c")) / F.sum("_c")).cast("double").alias("mean_days"))
    medians = median_of_counts(counts, "type", "days", "_c", "median_days")
    return join_null_safe(stats, medians, "type", "left").select("type", "n", "mean_days", "median_days")


def overdue_studies_by_sponsor(studies: DataFrame, before: str = "2023-01-01") -> DataFrame:
    """Distinct open studies per sponsor whose completion date lies before ``before``."""
    d = date_of_text(F.col("completion"))
    overdue = studies.where(F.col("sponsor").isNotNull() & F.col("status").isin(OPEN_STATUSES)
                            & (d < F.lit(before).cast("date")))
    counts = overdue.groupBy("sponsor").agg(F.count_distinct("id").alias("n_overdue"))
    return sort_by_count(counts, "sponsor", "n_overdue")


def duplicate_ids(studies: DataFrame) -> DataFrame:
    """Ids on two or more rows, with the number of distinct versions.

    Two aggregations: first one row per (id, version), then one per id.  A
    version is known by the SHA-256 of its columns, so no text is shuffled;
    JSON leaves NULL fields out, which tells them from empty ones."""
    version = F.sha2(F.to_json(F.struct(*STUDY_COLUMNS)), 256).alias("version")
    versions = (studies.where(F.col("id").isNotNull()).select("id", version)
                .groupBy("id", "version").agg(F.count(F.lit(1)).alias("_n")))
    per_id = versions.groupBy("id").agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return (per_id.where(F.col("n_rows") >= 2)
            .withColumn("conflicting", F.col("n_versions") > 1)
            .select("id", F.col("n_rows").cast("bigint"), "n_versions", "conflicting"))


def latest_study_records(studies: DataFrame, columns: Sequence[str] = STUDY_COLUMNS) -> DataFrame:
    """One record per non-NULL id: the row from the most recently loaded line
    (ties: greater source_file, then greater line_no), with its id, the other
    ``columns`` asked for and loaded_at.  Only those are shuffled.

    ``studies`` carries loaded_at, source_file and line_no.  A max over a
    struct is an ordinary aggregate with a partial step, so an id repeated
    very often still reaches its reducer as one row per map task."""
    others = [c for c in columns if c != "id"]
    rec = F.struct("loaded_at", "source_file", "line_no", *others)
    latest = studies.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(rec).alias("r"))
    return latest.select("id", *[F.col(f"r.{c}").alias(c) for c in [*others, "loaded_at"]])


def running_studies_by_month(records: DataFrame) -> DataFrame:
    """Studies under way, starting and completing in each calendar month.

    ``records`` has one row per study.  Those without both dates, or completed
    before the month they start in, are left out.  The window without partitions
    runs over one row per calendar month, however many studies there are."""
    start, end = (F.trunc(date_of_text(F.col(c)), "month") for c in ("start", "completion"))
    dated = records.select(start.alias("start"), end.alias("end")).where("end >= start")
    events = dated.select(F.inline(F.array(*[
        F.struct(F.col(date).alias("month"), F.lit(starts).alias("started"), F.lit(1 - starts).alias("completed"))
        for date, starts in (("start", 1), ("end", 0))])))
    months = events.groupBy("month").agg(F.sum("started").alias("n_started"), F.sum("completed").alias("n_completed"))
    order = Window.orderBy("month")
    known = months.select("*", F.sum(F.col("n_started") - F.col("n_completed")).over(order).alias("after"),
                          F.lead("month").over(order).alias("next"))
    filled = known.withColumnRenamed("month", "known").withColumn(
        "month", F.explode(F.sequence("known", F.coalesce(F.add_months("next", -1), "known"), F.expr("INTERVAL 1 MONTH"))))
    here = F.col("month") == F.col("known")
    return filled.select("month", (F.col("after") + F.when(here, F.col("n_completed")).otherwise(0)).alias("n_running"),
                         *[F.when(here, F.col(c)).otherwise(0).cast("long").alias(c) for c in ("n_started", "n_completed")])


def sponsor_completion_trend(studies: DataFrame) -> DataFrame:
    """Completed rows per sponsor and completion year."""
    d = date_of_text(F.col("completion"))
    rows = studies.where((F.col("status") == COMPLETED) & d.isNotNull()).select("sponsor", F.year(d).alias("year"))
    return group_count(rows, ["sponsor", "year"])


def studies_completed_in_year(studies: DataFrame, year: int = 2023) -> DataFrame:
    """Completed rows whose completion date lies in ``year``, with that date."""
    d = date_of_text(F.col("completion"))
    return (studies.where((F.col("status") == COMPLETED) & (F.year(d) == year))
            .select("line_id", "id", "sponsor", "completion", d.alias("completion_date")))


def completion_date_parts(studies: DataFrame) -> DataFrame:
    """Validated and text-token year and month of every row's completion."""
    d = date_of_text(F.col("completion"))
    text_year, text_month = date_text_parts(F.col("completion"))
    return studies.select("line_id", "completion", F.year(d).alias("year"), F.month(d).alias("month"),
                          text_year.alias("text_year"), text_month.alias("text_month"))


def completed_months_alphabetical(studies: DataFrame, year: int = 2023) -> DataFrame:
    """Completed rows per month abbreviation from text date tokens, sorted
    alphabetically (Apr, Aug, Dec, ...), as the legacy report prints them."""
    text_year, text_month = date_text_parts(F.col("completion"))
    abbr = month_abbreviation(text_month)
    rows = (studies.where((F.col("status") == COMPLETED) & (text_year == F.lit(str(year))) & abbr.isNotNull())
            .select(abbr.alias("month_abbr")))
    return group_count(rows, "month_abbr").orderBy("month_abbr")


def distinct_sponsors(studies: DataFrame) -> DataFrame:
    """The distinct sponsor values (NULL is one)."""
    return studies.select("sponsor").distinct()


def distinct_profile(studies: DataFrame, columns=STUDY_COLUMNS) -> DataFrame:
    """Distinct values per column (NULL counts as one).  The columns are
    unpivoted to (column_name, value) and de-duplicated in one aggregation."""
    long = studies.unpivot([], list(columns), "column_name", "value")
    return (long.groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
            .groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct")))


def preview_studies(studies: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by id (NULL last), then line_id: a repeatable preview."""
    return preview_rows(studies, n, ["id", "line_id"])


def sponsor_name_variants(studies: DataFrame) -> DataFrame:
    """Spellings of sponsors whose matching key (NFKC, case-folded, white
    space collapsed) has more than one exact spelling.  The key is computed on
    distinct spellings after counting, not per row."""
    counts = group_count(filter_non_empty(studies, "sponsor"), "sponsor")
    keyed = counts.withColumn("sponsor_key", name_key(F.col("sponsor")))
    multi = (keyed.groupBy("sponsor_key").agg(F.count(F.lit(1)).alias("_spellings"))
             .where(F.col("_spellings") >= 2).select("sponsor_key"))
    return keyed.join(multi, "sponsor_key", "left_semi").select("sponsor_key", "sponsor", "n")


def normalized_non_pharma_sponsors(studies: DataFrame, parents: DataFrame, k: int = 10,
                                   parent_col: str = "Parent_Company") -> DataFrame:
    """Top sponsors by matching key among those whose key is no parent's key."""
    counts = group_count(studies.where(F.col("sponsor").isNotNull()), "sponsor")
    keyed = counts.withColumn("sponsor_key", name_key(F.col("sponsor")))
    parent_keys = (
        parents.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias("_p")).distinct()
        .select(name_key(F.col("_p")).alias("_pkey")))
    kept = join_anti(keyed, parent_keys, "sponsor_key", "_pkey")
    return top_k(kept.groupBy("sponsor_key").agg(F.sum("n").alias("n")), k, "sponsor_key")


def organisation_links(studies: DataFrame) -> DataFrame:
    """Distinct undirected links (a < b) between each row's non-empty sponsor
    and its different non-empty collaborator tokens."""
    rows = filter_non_empty(studies, "sponsor")
    pairs = collaborator_tokens(rows, keep=["sponsor"]).where(F.col("collaborator") != F.col("sponsor"))
    return (pairs.select(F.least("sponsor", "collaborator").alias("a"),
                         F.greatest("sponsor", "collaborator").alias("b")).distinct())


def organisation_rows(studies: DataFrame) -> DataFrame:
    """(organization, n_rows): rows of the study table naming it as sponsor or collaborator."""
    sponsor = F.when(F.col("sponsor").isNotNull() & (F.col("sponsor") != ""), F.array(F.col("sponsor"))) \
        .otherwise(F.array().cast("array<string>"))
    collabs = F.coalesce(F.filter(split_string(F.col("collaborators"), "|"), lambda t: t != F.lit("")),
                         F.array().cast("array<string>"))
    orgs = studies.select(F.explode(F.array_distinct(F.concat(sponsor, collabs))).alias("organization"))
    return group_count(orgs, "organization", "n_rows")


def sponsor_collaboration_degree(studies: DataFrame) -> DataFrame:
    """Distinct partners and rows per organisation of the collaboration network."""
    links = organisation_links(studies)
    ends = links.select(F.col("a").alias("organization")).unionAll(links.select(F.col("b").alias("organization")))
    degree = group_count(ends, "organization", "degree")
    return (organisation_rows(studies).join(degree, "organization", "left")
            .select("organization", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"), "n_rows"))


# --- DuckDB reference SQL -----------------------------------------------------

def _s(body: str) -> str:
    return with_studies(CLEAN_STUDIES_SQL, body)


_D = sql_date("completion")

STATUS_FREQUENCIES_SQL = _s("SELECT status, count(*) AS n FROM s GROUP BY 1 ORDER BY n DESC, status NULLS LAST")
FUNDER_TYPE_STATUS_COUNTS_SQL = _s("SELECT funder_type, status, count(*) AS n FROM s GROUP BY 1, 2")
STATUS_MONTHLY_COUNTS_SQL = _s(
    f"SELECT status, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS n "
    f"FROM (SELECT status, {_D} AS d FROM s) WHERE d IS NOT NULL GROUP BY 1, 2, 3")
TERMINATION_RATE_BY_SPONSOR_SQL = _s(
    "SELECT sponsor, CAST(count_if(status = 'COMPLETED') AS BIGINT) AS n_completed, "
    "CAST(count_if(status = 'TERMINATED') AS BIGINT) AS n_terminated, "
    "count_if(status = 'TERMINATED') / count(*) AS termination_rate FROM s "
    "WHERE sponsor IS NOT NULL AND status IN ('COMPLETED', 'TERMINATED') GROUP BY 1")
TOP_CONDITIONS_BY_YEAR_SQL = _s(
    f"SELECT year, CAST(rank AS INTEGER) AS rank, condition, n FROM ("
    f"  SELECT year, condition, n, row_number() OVER (PARTITION BY year ORDER BY n DESC, condition) AS rank FROM ("
    f"    SELECT CAST(year(d) AS INTEGER) AS year, condition, count(*) AS n FROM ("
    f"      SELECT {_D} AS d, unnest(string_split(conditions, '|')) AS condition FROM s "
    f"      WHERE conditions IS NOT NULL AND conditions <> '') WHERE d IS NOT NULL GROUP BY 1, 2)"
    f") WHERE rank <= 5")
TOP_SPONSORS_BY_CONDITION_SQL = _s(
    "SELECT condition, CAST(rank AS INTEGER) AS rank, sponsor, n FROM ("
    "  SELECT condition, sponsor, n, row_number() OVER (PARTITION BY condition ORDER BY n DESC, sponsor) AS rank FROM ("
    "    SELECT condition, sponsor, count(*) AS n FROM ("
    "      SELECT sponsor, unnest(string_split(conditions, '|')) AS condition FROM s "
    "      WHERE sponsor IS NOT NULL AND conditions IS NOT NULL AND conditions <> '') GROUP BY 1, 2)"
    ") WHERE rank <= 3")
CONDITION_PAIRS_SQL = _s(
    "SELECT a.c AS condition_a, b.c AS condition_b, count(*) AS n FROM "
    "(SELECT DISTINCT line_id, unnest(string_split(conditions, '|')) AS c FROM s WHERE conditions IS NOT NULL AND conditions <> '') a "
    "JOIN (SELECT DISTINCT line_id, unnest(string_split(conditions, '|')) AS c FROM s WHERE conditions IS NOT NULL AND conditions <> '') b "
    "ON a.line_id = b.line_id AND a.c < b.c WHERE a.c <> '' AND b.c <> '' "
    "GROUP BY 1, 2 ORDER BY n DESC, 1, 2 LIMIT 20")
INTERVENTION_TYPE_FREQUENCIES_SQL = _s(
    "SELECT CASE WHEN position(': ' IN t) > 0 THEN substr(t, 1, position(': ' IN t) - 1) ELSE t END AS intervention_type, "
    "count(*) AS n FROM (SELECT unnest(string_split(interventions, '|')) AS t FROM s "
    "WHERE interventions IS NOT NULL AND interventions <> '') WHERE t <> '' GROUP BY 1 ORDER BY n DESC, 1")
COLLABORATOR_FREQUENCIES_SQL = _s(
    "SELECT t AS collaborator, count(*) AS n FROM (SELECT unnest(string_split(collaborators, '|')) AS t FROM s "
    "WHERE collaborators IS NOT NULL AND collaborators <> '') WHERE t <> '' GROUP BY 1 ORDER BY n DESC, 1")
_ENR = ("CASE WHEN regexp_full_match(regexp_replace(enrollment, '^\\s+|\\s+$', '', 'g'), '[0-9]+') "
        "THEN CAST(regexp_replace(enrollment, '^\\s+|\\s+$', '', 'g') AS BIGINT) END")
ENROLLMENT_BY_TYPE_SQL = _s(
    f"SELECT type, count(*) AS n_rows, count(e) AS n_with_enrollment, CAST(sum(e) AS BIGINT) AS total_enrollment, "
    f"avg(e) AS mean_enrollment, CAST(median(e) AS DOUBLE) AS median_enrollment, max(e) AS max_enrollment "
    f"FROM (SELECT type, {_ENR} AS e FROM s) GROUP BY 1")
STUDY_DURATION_BY_TYPE_SQL = _s(
    f"SELECT type, count(*) AS n, avg(days) AS mean_days, CAST(median(days) AS DOUBLE) AS median_days FROM ("
    f"  SELECT type, datediff('day', {sql_date('start')}, {_D}) AS days FROM s"
    f") WHERE days IS NOT NULL AND days >= 0 GROUP BY 1")
SPONSOR_TYPE_MIX_SQL = _s(
    "SELECT sponsor, n, i / n AS industry_share, g / n AS government_share, (n - i - g) / n AS other_share FROM ("
    "  SELECT sponsor, count(*) AS n, count(*) FILTER (funder_type = 'INDUSTRY') AS i,"
    "  count(*) FILTER (funder_type IN ('NIH', 'FED', 'OTHER_GOV')) AS g"
    "  FROM s WHERE sponsor IS NOT NULL GROUP BY 1)")
COMPLETION_LAG_BY_STATUS_SQL = _s(
    f"SELECT status, count(*) AS n, avg(m) AS mean_months, CAST(median(m) AS DOUBLE) AS median_months FROM ("
    f"  SELECT status, datediff('month', {sql_date('start')}, {_D}) AS m FROM s) WHERE m >= 0 GROUP BY 1")
OVERDUE_STUDIES_BY_SPONSOR_SQL = _s(
    f"SELECT sponsor, count(DISTINCT id) AS n_overdue FROM s WHERE sponsor IS NOT NULL "
    f"AND status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'NOT_YET_RECRUITING', 'ENROLLING_BY_INVITATION') "
    f"AND {_D} < DATE '2023-01-01' GROUP BY 1 ORDER BY n_overdue DESC, sponsor")
DUPLICATE_IDS_SQL = _s(
    "SELECT id, count(*) AS n_rows, count(DISTINCT (" + ", ".join(STUDY_COLUMNS) + ")) AS n_versions, "
    "count(DISTINCT (" + ", ".join(STUDY_COLUMNS) + ")) > 1 AS conflicting "
    "FROM s WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2")
SPONSOR_COMPLETION_TREND_SQL = _s(
    f"SELECT sponsor, CAST(year(d) AS INTEGER) AS year, count(*) AS n FROM "
    f"(SELECT sponsor, {_D} AS d FROM s WHERE status = 'COMPLETED') WHERE d IS NOT NULL GROUP BY 1, 2")
STUDIES_COMPLETED_IN_YEAR_SQL = _s(
    f"SELECT line_id, id, sponsor, completion, d AS completion_date FROM "
    f"(SELECT *, {_D} AS d FROM s WHERE status = 'COMPLETED') WHERE year(d) = 2023")
COMPLETION_DATE_PARTS_SQL = _s(
    f"SELECT line_id, completion, CAST(year({_D}) AS INTEGER) AS year, CAST(month({_D}) AS INTEGER) AS month, "
    "string_split(completion, '-')[1] AS text_year, string_split(completion, '-')[2] AS text_month FROM s")
COMPLETED_MONTHS_ALPHABETICAL_SQL = _s(
    f"SELECT {MONTH_ABBR_SQL.format(m='CAST(tm AS INTEGER)')} AS month_abbr, count(*) AS n FROM ("
    "  SELECT string_split(completion, '-')[1] AS ty, string_split(completion, '-')[2] AS tm FROM s "
    "  WHERE status = 'COMPLETED' AND completion IS NOT NULL"
    ") WHERE ty = '2023' AND tm IN ('01','02','03','04','05','06','07','08','09','10','11','12') "
    "GROUP BY 1 ORDER BY 1")
DISTINCT_SPONSORS_SQL = _s("SELECT DISTINCT sponsor FROM s")
DISTINCT_PROFILE_SQL = _s(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_distinct FROM (SELECT DISTINCT {c} FROM s)" for c in STUDY_COLUMNS))
PREVIEW_STUDIES_SQL = _s("SELECT * FROM s ORDER BY id NULLS LAST, line_id LIMIT 20")
_LINKS_SQL = (
    "links AS (SELECT DISTINCT least(sponsor, c) AS a, greatest(sponsor, c) AS b FROM ("
    "  SELECT sponsor, unnest(string_split(collaborators, '|')) AS c FROM s "
    "  WHERE sponsor IS NOT NULL AND sponsor <> '' AND collaborators IS NOT NULL AND collaborators <> ''"
    ") WHERE c <> '' AND c <> sponsor)")
_ORG_ROWS_SQL = (
    "org_rows AS (SELECT o AS organization, count(*) AS n_rows FROM ("
    "  SELECT DISTINCT line_id, o FROM ("
    "    SELECT line_id, sponsor AS o FROM s WHERE sponsor IS NOT NULL AND sponsor <> '' "
    "    UNION ALL SELECT line_id, unnest(string_split(collaborators, '|')) FROM s "
    "    WHERE collaborators IS NOT NULL AND collaborators <> '') WHERE o <> '') GROUP BY 1)")
SPONSOR_COLLABORATION_DEGREE_SQL = _s(
    f", {_LINKS_SQL}, {_ORG_ROWS_SQL}, ends AS (SELECT a AS o FROM links UNION ALL SELECT b FROM links)\n"
    "SELECT r.organization, coalesce(d.degree, 0) AS degree, r.n_rows FROM org_rows r "
    "LEFT JOIN (SELECT o, count(*) AS degree FROM ends GROUP BY o) d ON d.o = r.organization")

LATEST_STUDY_RECORDS_SQL = _s(
    ", r AS (SELECT s.*, l.loaded_at, l.source_file, l.line_no FROM s JOIN registry_lines l USING (line_id))\n"
    "SELECT " + ", ".join(STUDY_COLUMNS) + ", loaded_at FROM ("
    "  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) AS rn "
    "  FROM r WHERE id IS NOT NULL) WHERE rn = 1")

RUNNING_STUDIES_BY_MONTH_SQL = f"""
WITH d AS (SELECT date_trunc('month', {sql_date('start')}) AS a, date_trunc('month', {sql_date('completion')}) AS b
           FROM ({LATEST_STUDY_RECORDS_SQL})),
k AS (SELECT a, b, count(*) AS n FROM d WHERE b >= a GROUP BY a, b),
m AS (SELECT unnest(generate_series((SELECT min(a) FROM k), (SELECT max(b) FROM k), INTERVAL 1 MONTH)) AS month)
SELECT CAST(month AS DATE) AS month, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_running,
  CAST(coalesce(sum(n) FILTER (a = month), 0) AS BIGINT) AS n_started,
  CAST(coalesce(sum(n) FILTER (b = month), 0) AS BIGINT) AS n_completed
FROM m LEFT JOIN k ON month BETWEEN a AND b GROUP BY month
"""
