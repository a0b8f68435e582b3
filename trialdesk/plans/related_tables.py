"""The study table's text lists as related tables with lasting keys.

Sponsors and collaborators are organisations and share one list of names;
conditions and interventions have a list each.  The key of a name is its hash
followed by a few bits that number the names of equal hash in the order in which
they first landed.  Later lines can only add names behind those, so a name keeps
its key, and two names never share one, without reading any earlier run's keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialdesk.functions.text import split_string

#: Bits of a name's hash in its key; 63 less this many number names of equal hash.
HASH_BITS = 56

LINK_COLUMNS = ["id", "role", "name", "name_key"]


def names_by_role(studies: DataFrame, *keep: str) -> DataFrame:
    """(..., list, role, name) of each distinct non-empty name in each role of a study row."""
    roles = [("organisation", "sponsor", F.array("sponsor")), ("organisation", "collaborator", split_string("collaborators", "|")),
             ("condition", "condition", split_string("conditions", "|")),
             ("intervention", "intervention", split_string("interventions", "|"))]

    def named(kind: str, role: str, names: Column) -> Column:
        return F.transform(F.array_distinct(names), lambda name: F.struct(
            F.lit(kind).alias("list"), F.lit(role).alias("role"), name.alias("name")))

    each = F.concat(*[F.coalesce(named(*role), F.array()) for role in roles])
    return studies.select(*keep, F.inline(each)).where("name != ''")


def first_key(name: Column, bits: int) -> Column:
    """The key of a name that no other name's hash stands in the way of."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(name), 64 - bits), 63 - bits)


def name_keys(studies: DataFrame, bits: int = HASH_BITS) -> DataFrame:
    """(list, name_key, name) of every name that any study row ever had.

    ``studies`` holds all landed rows with their loaded_at."""
    names = (names_by_role(studies.where("id IS NOT NULL"), "loaded_at").groupBy("list", "name")
             .agg(F.min("loaded_at").alias("first_loaded")).withColumn("key", first_key(F.col("name"), bits)))
    place = F.row_number().over(Window.partitionBy("list", "key").orderBy("first_loaded", "name")).cast("long") - 1
    key = F.when(F.col("place") < 1 << (63 - bits), F.col("key") + F.col("place")).otherwise(
        F.raise_error(F.lit("too many names of equal hash")).cast("long"))
    return names.withColumn("place", place).select("list", key.alias("name_key"), "name")


def with_name_keys(named: DataFrame, names: DataFrame, bits: int = HASH_BITS) -> DataFrame:
    """Add ``name_key`` to rows with a list and a name.

    Keys follow from the names; only where hashes met are they looked up."""
    first = first_key(F.col("name"), bits)
    moved = names.where(F.col("name_key") != first).withColumnRenamed("name_key", "moved")
    if moved.isEmpty():
        return named.withColumn("name_key", first)
    return named.join(moved, ["list", "name"], "left").withColumn("name_key", F.coalesce("moved", first)).drop("moved")


def write_related_tables(studies: DataFrame, records: DataFrame, path: str, bits: int = HASH_BITS) -> DataFrame:
    """Write the tables ``studies``, ``names`` and ``links`` under ``path`` and
    return (id, role, name, name_key) of every link.

    ``studies`` are all landed rows with loaded_at, ``records`` the current one of
    each id.  Organisations, conditions and interventions are the partitions of
    ``names``; names that no study has any more stay there, so their keys last.
    A link whose study or name is missing fails the job."""
    spark = studies.sparkSession
    records.write.parquet(f"{path}/studies")
    name_keys(studies, bits).write.partitionBy("list").parquet(f"{path}/names")
    current = spark.read.parquet(f"{path}/studies")
    names = spark.read.schema("name_key BIGINT, name STRING, list STRING").parquet(f"{path}/names")
    with_name_keys(names_by_role(current, "id"), names, bits).select("id", "list", "role", "name_key").write.parquet(
        f"{path}/links")

    links = spark.read.schema("id STRING, list STRING, role STRING, name_key BIGINT").parquet(f"{path}/links")
    for table, keys in ((current, ["id"]), (names, ["list", "name_key"])):
        if not links.select(keys).distinct().join(table, keys, "left_anti").isEmpty():
            raise ValueError(f"links without a matching row for {', '.join(keys)} in {path}")
    return links.join(names, ["list", "name_key"]).select(LINK_COLUMNS)


# --- DuckDB reference SQL: the links without their keys, over a view of current records ---

LINKS_SQL = "SELECT DISTINCT id, role, name FROM (" + " UNION ALL ".join(
    ["SELECT id, 'sponsor' AS role, sponsor AS name FROM records"] +
    [f"SELECT id, '{role}', unnest(string_split({role}s, '|')) FROM records"
     for role in ("collaborator", "condition", "intervention")]) + ") WHERE name <> ''"
