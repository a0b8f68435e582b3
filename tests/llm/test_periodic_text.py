"""Periodic runs of words.  The texts are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

import numpy as np

from trialdesk.llm.periodic_text import periodic_text, run_report
from trialdesk.llm.repeats import runs_of


def plain_runs(codes: list[int], min_length: int) -> list[tuple[int, int, int]]:
    """Every period, and for it every stretch that keeps it and goes no further."""
    seen: dict[tuple[int, int], int] = {}
    for period in range(1, len(codes) // 2 + 1):
        same = [codes[i] == codes[i + period] for i in range(len(codes) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start >= period:
                    seen.setdefault((start, i + period - start), period)
                start = None
    runs = [(start, length, period) for (start, length), period in seen.items() if length >= min_length]
    return sorted(runs, key=lambda r: (r[0], r[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=12), st.integers(1, 6), st.lists(st.integers(0, 3), max_size=8), st.integers(2, 12))
def test_runs_equal_brute_force(block, times, tail, min_length):
    codes = block * times + tail + block
    assert list(map(tuple, runs_of(np.array(codes, np.int64), min_length).tolist())) == plain_runs(codes, min_length)


def test_long_repetitive_sequences_take_few_steps():
    assert runs_of(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]
    block = np.random.default_rng(1).permutation(70_001)
    assert runs_of(np.resize(block, 300_000), 12).tolist() == [[0, 300_000, 70_001]]


def test_documents(spark):
    six = "one two three four five six"
    rows = [(1, f"start  {six}\n{six} one end"), (1, f"start  {six}\n{six} one end"), (2, None), (3, ""), (4, " \t\n"),
            (5, "no " * 11), (6, "no " * 12), (7, "é\u00a0x " * 13), (None, six), (8, six), (9, six)]
    table = spark.createDataFrame(rows, "doc_id INT, text STRING").selectExpr("*", "1 AS runs", "2 AS id")
    found = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_text(table).collect()]
    want = [(1, [(1, 13, 6)], f"start {six} end")] * 2 + [(i, [], "") for i in (2, 3, 4)]
    want += [(5, [], " ".join(["no"] * 11)), (6, [(0, 12, 1)], "no"), (7, [(0, 13, 1)], "é\u00a0x")]
    assert found == want + [(None, [], six), (8, [], six), (9, [], six)]

    report = {r["doc_id"]: r for r in run_report(table).collect()}
    digest = [hashlib.sha256(text.encode()).hexdigest() for text in ("1,13,6\n", f"start {six} end", "")]
    assert tuple(report[1])[1:] == (1, 1, 13, 6, 2166, digest[0], digest[1])
    assert tuple(report[2])[1:] == (0, None, None, None, None, digest[2], digest[2])
    assert run_report(table.where("false")).count() == 0
