"""DataFrame -> DataFrame building blocks.  They take column names as
arguments, know nothing about studies, and never collect, print or cache."""
