"""Joined records against a plain walk over each delivery's lines."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from trialdesk import jobs
from trialdesk.plans.repair import joined_records
from trialdesk.sources import tables


def walk(lines):
    """Records found line by line, in order."""
    records = []
    for line in sorted((r for r in lines if (r.value or "").strip('",')),
                       key=lambda r: (r.source_file, r.loaded_at, r.line_no, r.line_id)):
        delivery = (line.source_file, line.loaded_at)
        if (records and records[-1][0] == delivery and not line.value.startswith('"')
                and records[-1][2][0].startswith('"') and not records[-1][2][-1].rstrip(",").endswith('"')):
            records[-1][2].append(line.value)
        else:
            records.append((delivery, line.line_id, [line.value]))
    return Counter((line_id, "\n".join(parts), len(parts)) for _, line_id, parts in records)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_records_equal_a_walk_over_the_lines(spark, data_dir, size):
    lines = tables.registry_lines(spark, os.path.join(data_dir, size))
    got = Counter(map(tuple, joined_records(lines).collect()))
    assert got == walk(lines.collect())
    assert any(n > 1 for _, _, n in got)


def test_unbroken_records_are_those_of_the_study_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    whole = jobs.repaired_studies(spark, folder).where("n_lines = 1").drop("n_lines")
    assert not Counter(map(tuple, whole.collect())) - Counter(map(tuple, jobs.clean_studies(spark, folder).collect()))
