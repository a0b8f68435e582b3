"""Credentials in document text.

Three plain patterns are always reported: values assigned to a secret-like
name, access key ids, and long hexadecimal runs.  Weaker parts - login names,
random-looking tokens, service addresses - mean nothing on their own, so they
are reported only when an identifier and a secret lie within one scope of each
other; an address is added when it lies in the scope of such a pair.

The parts of a whole Arrow batch are laid out on one number line, each text in
a stretch of its own, so linking them is an interval join by binary search:
no comparison of all parts with all parts, and no shuffle.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most characters between two parts of one credential, from the end of one to the start of the next.
SCOPE = 200

# Kinds in the order in which spans that start together are listed.
BASE_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("identifier", "secret", "endpoint")
KINDS = BASE_KINDS + WEAK_KINDS

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")

IDENTIFIER = re.compile(
    r"""\b(?:user(?:name|_id)?|login|client_id|key_id|account(?:_id)?)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""",
    re.IGNORECASE | re.ASCII)
RANDOM_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_=-])")
ENDPOINT = re.compile(
    r"""(?<![a-z0-9+_])[a-z][a-z0-9+]*+://[^\s"'<>]+|\b(?:(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[\w.:-]{3,})""",
    re.IGNORECASE | re.ASCII)

SCHEMA = "n_assign BIGINT, n_access BIGINT, n_hex BIGINT, base_sha256 STRING, spans STRING"

Span = tuple[int, int, int]  # start, index in KINDS, end


def base_spans(text: str) -> list[Span]:
    """The spans of the three plain patterns, ordered by start and kind."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    return sorted(spans)


def looks_random(token: str) -> bool:
    """Letters of both cases and digits, with at least 3.5 bits a character."""
    if not (re.search("[a-z]", token) and re.search("[A-Z]", token) and re.search("[0-9]", token)):
        return False
    n = len(token)
    return -sum(c / n * math.log2(c / n) for c in Counter(token).values()) >= 3.5


def weak_spans(text: str, known: list[Span]) -> list[Span]:
    """Parts that count only in company, without those inside known spans."""
    found = [(m.start(), 3, m.end()) for m in IDENTIFIER.finditer(text)]
    found += [(m.start(), 4, m.end()) for m in RANDOM_TOKEN.finditer(text) if looks_random(m[0])]
    found += [(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)]
    if not found or not known:
        return found
    # Known spans of different kinds can nest; the running maximum of their
    # ends tells whether anything that starts earlier reaches into a span.
    starts = np.array([s for s, _, _ in known])
    ends = np.maximum.accumulate([e for _, _, e in known])
    before = np.searchsorted(starts, [e for _, _, e in found]) - 1
    return [span for span, i in zip(found, before) if i < 0 or ends[i] <= span[0]]


def near(starts: np.ndarray, ends: np.ndarray, others: np.ndarray, scope: int) -> np.ndarray:
    """For each span, whether one of those marked in ``others`` lies within scope.

    That is so if more of them start before the end of its scope than end before its beginning."""
    return (np.searchsorted(np.sort(starts[others]), ends + scope, "right")
            > np.searchsorted(np.sort(ends[others]), starts - scope, "left"))


def linked_spans(texts: list[str], known: list[list[Span]], scope: int) -> list[list[Span]]:
    """The weak parts of each text that complete one another within scope."""
    weak = [weak_spans(text, spans) for text, spans in zip(texts, known)]
    stretch = np.cumsum([0] + [len(t) + 2 * scope + 1 for t in texts])
    rows = [(stretch[i] + span[0], span[1], i, span, stretch[i] + span[2])
            for i in range(len(texts)) if weak[i] for span in weak[i] + known[i]]
    out: list[list[Span]] = [[] for _ in texts]
    if not rows:
        return out
    starts, ends = np.array([r[0] for r in rows]), np.array([r[4] for r in rows])
    kind = np.array([r[1] for r in rows])
    is_id, is_secret = np.isin(kind, (1, 3)), np.isin(kind, (0, 2, 4))
    paired = (is_id & near(starts, ends, is_secret, scope)) | (is_secret & near(starts, ends, is_id, scope))
    kept = paired & np.isin(kind, (3, 4))
    kept |= (kind == 5) & near(starts, ends, paired, scope)
    for i in np.flatnonzero(kept):
        out[rows[i][2]].append(rows[i][3])
    return out


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     scope: int = SCOPE) -> DataFrame:
    """One row per document: the id, the number of spans of each plain pattern,
    a SHA-256 of their list, and all spans with the linked weak ones.

    Spans are ``kind:start:end`` in code points, end exclusive, by start.
    A null text counts as empty; repeated rows are each reported; other
    columns are ignored."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            base = [base_spans(t) for t in texts]
            extra = linked_spans(texts, base, scope)
            counts = [Counter(kind for _, kind, _ in spans) for spans in base]
            yield pd.DataFrame({
                "id": batch["id"],
                "n_assign": [c[0] for c in counts], "n_access": [c[1] for c in counts],
                "n_hex": [c[2] for c in counts],
                "base_sha256": [hashlib.sha256(listed(s).encode()).hexdigest() for s in base],
                "spans": [listed(sorted(s + more)) for s, more in zip(base, extra)]})

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInPandas(scan, f"id BIGINT, {SCHEMA}").withColumnRenamed("id", id_col)
