"""Sponsor name keys (NFKC, case-folded, white space collapsed) against a
plain Python version of the same rules."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from trialdesk import jobs
from trialdesk.plans import analysis as an
from trialdesk.plans import companies as co
from trialdesk.plans import studies as st
from tests import fixtures


def key(name: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_name_variants(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    sponsors = [r.sponsor for r in jobs.clean_studies(spark, folder).collect() if r.sponsor]
    counts = Counter(sponsors)
    spellings = defaultdict(set)
    for s in counts:
        spellings[key(s)].add(s)
    want = {(k, s, counts[s]) for k, ss in spellings.items() if len(ss) > 1 for s in ss}
    got = {tuple(r) for r in jobs.sponsor_name_variants(spark, folder).collect()}
    assert got == want and want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_normalized_non_pharma_sponsors(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    parents = {key(r.Parent_Company) for r in jobs.ingest_company_list(spark, folder).collect() if r.Parent_Company}
    counts = Counter(key(r.sponsor) for r in jobs.clean_studies(spark, folder).collect()
                     if r.sponsor is not None and key(r.sponsor) not in parents)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [tuple(r) for r in jobs.normalized_non_pharma_sponsors(spark, folder).collect()]
    assert got == want


def test_case_and_spacing_do_not_change_the_ranking(spark):
    # Made-up sponsor spellings for the test.
    lines = fixtures.registry_lines(spark)
    studies = st.clean_studies(lines)
    companies = co.ingest_company_list(fixtures.company_lines(spark), infer=True)
    base = an.normalized_non_pharma_sponsors(studies, companies).collect()
    from pyspark.sql import functions as F
    shouted = studies.withColumn("sponsor", F.concat(F.lit("  "), F.upper("sponsor"), F.lit(" ")))
    assert an.normalized_non_pharma_sponsors(shouted, companies).collect() == base
