"""Serialising study rows as export lines and cleaning them gives the rows back."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st_

from trialdesk.plans import studies as st

# Field text: anything but TAB and line breaks; inner quotes and commas allowed.
FIELD = st_.text(alphabet=st_.characters(blacklist_characters="\t\r\n", blacklist_categories=("Cs",)),
                 max_size=12)


def plain_edges(text: str) -> bool:
    return not text or (text[0] not in '",' and text[-1] not in '",')


ROW = st_.tuples(
    st_.text(alphabet="CTX0123456789", min_size=1, max_size=13),
    *[FIELD for _ in range(12)],
    st_.text(alphabet="0123456789-", max_size=10),
).filter(lambda r: r[-1] != "" and plain_edges(r[-1]) and "\t".join(r) != st.HEADER_TEXT)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st_.lists(ROW, min_size=1, max_size=20), pads=st_.lists(st_.integers(0, 8), min_size=20, max_size=20))
def test_rows_survive_export_and_clean(spark, rows, pads):
    lines = ['"' + "\t".join(r) + '"' + "," * pads[i] for i, r in enumerate(rows)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id BIGINT, value STRING")
    got = [tuple(r)[1:] for r in st.clean_studies(df).orderBy("line_id").collect()]
    assert got == [tuple(r) for r in rows]


def python_date(text):
    """The date rules in plain Python: trimmed yyyy, yyyy-M[M] or
    yyyy-M[M]-d[d] naming a real day; a missing month or day is 1."""
    import datetime
    import re
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    m = re.fullmatch(r"([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?", t)
    if not m:
        return None
    try:
        return datetime.date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1))
    except ValueError:
        return None


DATE_TEXT = st_.one_of(
    st_.builds(lambda y, m, d, pad, shape: pad + "-".join([f"{y:04d}", f"{m}", f"{d:02d}"][:shape]) + pad,
               st_.integers(1, 9999), st_.integers(0, 13), st_.integers(0, 32),
               st_.sampled_from(["", " ", "  "]), st_.integers(1, 3)),
    st_.text(alphabet="0123456789-/ T:", max_size=12),
    st_.none(),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st_.lists(DATE_TEXT, min_size=1, max_size=40))
def test_date_of_text_matches_python_rules(spark, texts):
    from trialdesk.functions.dates import date_of_text
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(date_of_text("t")).collect()]
    assert got == [python_date(t) for t in texts]
