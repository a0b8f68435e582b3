"""trialdesk: Spark DataFrame jobs for a clinical-study registry export.

The registry arrives as raw text: quoted, TAB-separated study lines with
comma padding, a quoted CSV list of pharmaceutical companies, and zipped
yearly snapshots.  The package turns those into typed DataFrames and answers
the registry questions (study counts, type frequencies, top conditions,
sponsor rankings, monthly completion counts and more) as lazy Spark plans.

Layout:
  functions/  Column -> Column helpers (text, dates, months, missing values)
  sources/    readers: table lines, CSV lines, text files, zip archives
  operators/  DataFrame -> DataFrame building blocks (cleaning, relational,
              graph, sketches, similarity, sampling, learning)
  plans/      the registry jobs composed from the operators
  streaming/  Structured Streaming versions of the ingest and counts
"""

__version__ = "0.1.0"
