"""Lines of the text members inside zip archives held in a table.

Each archive row (``path``, ``content``) is opened inside a task with
``mapInPandas``; members are streamed line by line and emitted in bounded
chunks, so a large member never sits in memory as a whole.  Archives that
cannot be opened, and members that fail their size or CRC check, give one row
with the error instead of lines; the other members of the archive are kept.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNZIPPED_SCHEMA = "path STRING, member STRING, line_no BIGINT, value STRING, error STRING"
_COLUMNS = ["path", "member", "line_no", "value", "error"]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=_COLUMNS).astype({"line_no": "Int64"})


def member_error(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> str | None:
    """What keeps a member from being unpacked to its stated size and checksum."""
    try:
        with archive.open(info) as handle:
            size = sum(map(len, iter(lambda: handle.read(1 << 20), b"")))
        return None if size == info.file_size else f"{size} bytes instead of {info.file_size}"
    except Exception as exc:  # damage is reported, not fatal
        return f"{type(exc).__name__}: {exc}"


def archive_lines(path: str, content: bytes, member_pattern: str | None = None,
                  chunk_rows: int = 20_000) -> Iterator[pd.DataFrame]:
    """Frames of (path, member, line_no, value, error) for one archive.

    Lines split at ``\\n`` only; a final empty piece after the last ``\\n`` is
    no line; text is decoded as UTF-8 (invalid bytes replaced)."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except Exception as exc:  # a damaged archive is reported, not fatal
        yield _frame([(path, None, None, None, f"{type(exc).__name__}: {exc}")])
        return
    pattern = re.compile(member_pattern) if member_pattern else None
    rows: list[tuple] = []
    for info in archive.infolist():
        if info.is_dir() or (pattern is not None and not pattern.fullmatch(info.filename)):
            continue
        if error := member_error(archive, info):
            yield _frame([(path, info.filename, None, None, error)])
            continue
        with archive.open(info) as handle:
            for line_no, raw in enumerate(handle, start=1):
                if raw.endswith(b"\n"):
                    raw = raw[:-1]
                rows.append((path, info.filename, line_no, raw.decode("utf-8", "replace"), None))
                if len(rows) >= chunk_rows:
                    yield _frame(rows)
                    rows = []
    if rows:
        yield _frame(rows)


def unzip_archives(archives: DataFrame, member_pattern: str | None = None) -> DataFrame:
    """Every line of every (matching) member of every archive, plus one row
    with ``error`` set for each archive or member that cannot be read."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from archive_lines(path, content, member_pattern)

    return archives.select("path", "content").mapInPandas(run, UNZIPPED_SCHEMA)


def readable_lines(unzipped: DataFrame) -> DataFrame:
    """The line rows of unzipped archives (damaged-archive rows left out)."""
    return unzipped.where(F.col("error").isNull()).drop("error")


def damaged_archives(unzipped: DataFrame) -> DataFrame:
    """One row per archive or member that could not be read, with the error."""
    return unzipped.where(F.col("error").isNotNull()).select("path", "member", "error")


DAMAGE_SCHEMA = ("path STRING, modification_time TIMESTAMP_NTZ, length BIGINT, opens BOOLEAN, "
                 "bad_members ARRAY<STRING>, error STRING")


def archive_damage(archives: DataFrame) -> DataFrame:
    """One row per damaged archive: whether it opens, the members that cannot
    be unpacked, and what failed."""
    def inspect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, modified, length, content in batch.itertuples(index=False):
                try:
                    archive = zipfile.ZipFile(io.BytesIO(content or b""))
                except Exception as exc:  # damage is reported, not fatal
                    rows.append((path, modified, length, False, [], f"{type(exc).__name__}: {exc}"))
                    continue
                errors = {i.filename: e for i in archive.infolist() if (e := member_error(archive, i))}
                if errors:
                    text = "; ".join(f"{name}: {errors[name]}" for name in sorted(errors))
                    rows.append((path, modified, length, True, sorted(errors), text))
            yield pd.DataFrame(rows, columns=["path", "modification_time", "length", "opens", "bad_members", "error"])

    return archives.select("path", "modification_time", "length", "content").mapInPandas(inspect, DAMAGE_SCHEMA)


def scan_zip_lines(archives: DataFrame) -> DataFrame:
    """(path, member, line_no, value) of all members of the readable archives."""
    return readable_lines(unzip_archives(archives))
