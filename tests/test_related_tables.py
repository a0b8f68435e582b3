"""Related tables of studies and names: every link, and keys that last."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from trialdesk import jobs
from trialdesk.plans import related_tables as rt


def records_and_links(spark, folder):
    con = duckdb.connect()
    con.register("records", jobs.latest_study_records(spark, folder).toArrow())
    return Counter(con.sql(rt.LINKS_SQL).fetchall())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_links_are_whole_and_keys_name_one_text(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    found = jobs.relational_registry(spark, folder).toPandas()
    assert Counter(found[["id", "role", "name"]].itertuples(index=False, name=None)) == records_and_links(spark, folder)
    kinds = found["role"].replace({"sponsor": "organisation", "collaborator": "organisation"})
    pairs = found.assign(kind=kinds)[["kind", "name", "name_key"]].drop_duplicates()
    assert not pairs.duplicated(["kind", "name"]).any() and not pairs.duplicated(["kind", "name_key"]).any()


def test_keys_last_when_further_lines_land_though_hashes_meet(spark, data_dir, scratch):
    lines = jobs.tables.registry_lines(spark, os.path.join(data_dir, "sf0.001"))
    half = lines.approxQuantile("line_id", [0.5], 0)[0]
    landed = lines.withColumn("loaded_at", F.when(F.col("line_id") < half, F.to_timestamp_ntz(F.lit("2023-01-01")))
                              .otherwise(F.to_timestamp_ntz(F.lit("2023-02-01"))))

    def keys(lines, run):
        studies = jobs.st.clean_studies(lines, keep=jobs.LINE_KEYS)
        # Six bits of hash, so that most names share theirs with others.
        links = rt.write_related_tables(studies, jobs.an.latest_study_records(studies), f"{scratch}/{run}", bits=6)
        names = spark.read.parquet(f"{scratch}/{run}/names").collect()
        assert links.select("name_key").distinct().count() > 64
        return {(r["list"], r["name"]): r["name_key"] for r in names}

    before, after = keys(landed.where(F.col("line_id") < half), "before"), keys(landed, "after")
    assert len(after) > len(before) and all(after[name] == key for name, key in before.items())
    assert len({(kind, key) for (kind, _), key in after.items()}) == len(after)
