"""CSV parsed from a table of lines, and text scans."""

from __future__ import annotations

import os

from trialdesk.sources.csv_lines import apply_types, infer_types, parse_csv_lines, select_columns_by_name
from trialdesk.sources.text_files import scan_delimited_raw, scan_text_lines

# Made-up company lines for the test: quoted commas, doubled quotes, empty
# fields (quoted and not), a big integer and a decimal.
LINES = [
    '"Name","Parent","Amount","Year","When","Note ""x"""',
    '"Acme, East","Acme",10,2001,"2001-02-03","say ""hi"""',
    '"Beta",,2.5,2002,"2002-12-31",""',
    '"Gamma","",30000000000,2003,"2003-01-01",plain',
]


def lines_df(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "line_no BIGINT, value STRING")


def test_parse_quotes_and_empty_fields(spark):
    df = parse_csv_lines(lines_df(spark, LINES))
    assert df.columns == ["Name", "Parent", "Amount", "Year", "When", 'Note "x"']
    rows = [tuple(r) for r in df.collect()]
    assert rows[0] == ("Acme, East", "Acme", "10", "2001", "2001-02-03", 'say "hi"')
    assert rows[1][1] is None and rows[1][5] is None and rows[2][1] is None


def test_infer_types_narrowest_fit(spark):
    df = select_columns_by_name(parse_csv_lines(lines_df(spark, LINES)))
    types = infer_types(df)
    assert types == {"Name": "string", "Parent": "string", "Amount": "double", "Year": "int", "When": "date"}
    typed = apply_types(df, types)
    assert dict(typed.dtypes) == {"Name": "string", "Parent": "string", "Amount": "double", "Year": "int",
                                  "When": "date"}
    assert typed.where("Name = 'Gamma'").first().Amount == 3e10


def test_text_scan_keeps_blank_lines(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    with open(path, "w") as fh:
        fh.write("a\tb\n\n\"c\"\td\n")
    rows = [r.value for r in scan_text_lines(spark, path, line_sep="\n").collect()]
    assert rows == ["a\tb", "", '"c"\td']
    fields = [r.fields for r in scan_delimited_raw(scan_text_lines(spark, path), "\t", delete='"').collect()]
    assert fields == [["a", "b"], [""], ["c", "d"]]
