"""Small hand-built registry inputs with the dirt the export has: a repeated
header, a blank line, short and long lines, empty cells, partial and invalid
dates, a duplicate line, commas in names and a NULL parent company.  The rows
are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialdesk.plans.studies import REGISTRY_HEADER

# (id, status, conditions, sponsor, type, completion, n_fields, n_pad_commas);
# None marks a field past the end of a short line.
STUDY_ROWS = [
    ("S01", "COMPLETED", "Asthma|Obesity", "Uni A", "INTERVENTIONAL", "2023-01-15", 14, 4),
    ("S02", "COMPLETED", "Asthma", "Acme", "INTERVENTIONAL", "2023-01", 14, 3),
    ("S03", "COMPLETED", "Obesity|Diabetes,, Type 2", "Uni A", "OBSERVATIONAL", "2023-03-31", 14, 0),
    ("S04", "TERMINATED", "Asthma|Asthma", "Beta, Inc.", "INTERVENTIONAL", "2023-04", 14, 2),
    ("S05", "COMPLETED", "", "Uni B", "", "2022-12-31", 14, 1),
    ("S06", "RECRUITING", "Stroke|", "Uni B", "OBSERVATIONAL", "", 14, 5),
    ("S01", "COMPLETED", "Asthma|Obesity", "Uni A", "INTERVENTIONAL", "2023-01-15", 14, 4),
    ("S07", "COMPLETED", "Stroke", "Uni C", None, None, 7, 3),
    ("S08", "COMPLETED", None, None, None, None, 4, 2),
    ("S09", "COMPLETED", "Asthma", "acme", "EXPANDED_ACCESS", "2023-13", 14, 0),
    ("S10", "TERMINATED", "Obesity", "Acme", "INTERVENTIONAL", "2023-12-01", 15, 1),
]

COMPANY_TEXT = [
    '"Company","Parent_Company","Penalty","Note ""a"""',
    '"Acme Labs","Acme",100,"x"',
    '"Acme, East","Acme",250,"x"',
    '"Beta Bio","Beta, Inc.",75,"x"',
    '"Orphan",,10,"x"',
]


def study_line(row) -> str:
    sid, status, conditions, sponsor, type_, completion, n_fields, pad = row
    fields = [sid, "x", "x", status, conditions, "x", sponsor, "x", "x", "x", type_, "x", "x", completion]
    fields = [f if f is not None else "x" for f in fields][:n_fields] + ["x"] * max(0, n_fields - 14)
    return '"' + "\t".join(fields) + '"' + "," * pad


def study_lines_text() -> list[str]:
    header = '"' + "\t".join(REGISTRY_HEADER) + '"'
    return [header + ",,"] + [study_line(r) for r in STUDY_ROWS] + [header + ",,,,,", ""]


def registry_lines(spark: SparkSession) -> DataFrame:
    rows = [(i, "registry_export_2023/ctg_20230105T0930_000_00000.csv", i + 1, text, "2023-01-20 10:00:00")
            for i, text in enumerate(study_lines_text())]
    return spark.createDataFrame(rows, "line_id BIGINT, source_file STRING, line_no BIGINT, value STRING, "
                                       "loaded_at STRING").selectExpr(
        "line_id", "source_file", "line_no", "value", "CAST(loaded_at AS TIMESTAMP_NTZ) AS loaded_at")


def company_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(COMPANY_TEXT)], "line_no BIGINT, value STRING")
