"""Tokens of two vocabularies over the same bytes.  The texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from trialdesk.llm.token_alignment import token_alignment, token_groups
from trialdesk.llm.token_ends import crossings, overlaps


@pytest.fixture(scope="module")
def files() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


sizes = st.lists(st.integers(1, 4), min_size=1, max_size=30)


@given(sizes, sizes, st.integers(1, 9))
def test_overlaps_equal_all_pairs(a_sizes, b_sizes, piece):
    a, b = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a, b = np.append(a, max(a[-1], b[-1]) + 1), np.append(b, max(a[-1], b[-1]) + 1)
    in_a, in_b, a_group, b_group = overlaps(a, b, piece)
    from_a, from_b = np.append(0, a[:-1]), np.append(0, b[:-1])
    want = [(i, j) for i in range(len(a)) for j in range(len(b)) if max(from_a[i], from_b[j]) < min(a[i], b[j])]
    assert sorted(zip(in_a, in_b)) == want
    cuts = sorted(set(a) & set(b))
    assert list(a_group) == [sum(c <= s for c in cuts) for s in from_a]
    assert list(b_group) == [sum(c <= s for c in cuts) for s in from_b]
    merged = sorted([(e, 0) for e in a] + [(e, 1) for e in b])
    assert list(crossings(a, b, np.arange(len(merged) + 1))) == [
        sum(side == 0 for _, side in merged[:d]) for d in range(len(merged) + 1)]


def plain_alignment(texts: list[str | None], files: list[str]) -> list[tuple]:
    """Groups and pair counts of each text, token by token."""
    byte_level = tokenizers.Tokenizer.from_file(files[0])
    byte_level.encode_special_tokens = True
    piece = sentencepiece.SentencePieceProcessor(model_file=files[1])
    out = []
    for text in texts:
        source = f" {text}"
        spans, at = [], 0
        encoded = byte_level.encode(source, add_special_tokens=False)
        for i, token in zip(encoded.ids, encoded.tokens):
            spans.append((i, at, at := at + len(token)))
        pieces, at = [], 0
        for i in piece.encode(text or ""):
            name = piece.id_to_piece(i)
            size = 1 if name.startswith("<0x") and len(name) == 6 else len(name.replace("▁", " ").encode())
            pieces.append((i, at, at := at + size))
        if not text or "▁" in text:
            out.append(("", [], [], []))
            continue
        links = [(i, j) for i, s, e in spans for j, t, f in pieces if max(s, t) < min(e, f)]
        cuts = sorted({e for _, _, e in spans} & {e for _, _, e in pieces})
        groups = ["|".join([",".join(str(i) for i, _, e in side if low < e <= high) for side in (spans, pieces)])
                  for low, high in zip([0, *cuts], cuts)]
        out.append((";".join(groups), spans, pieces, links))
    return out


def test_documents_equal_plain_alignment(spark, files):
    texts = ["Hello world, hello  there!", "naïve café — 東京 🙂 <|endoftext|> </s>", None, "", " ", "line\n\n\tindented  ",
             "a▁b", "Hello world, hello  there!", "hello " * 50, "x" * 300, "\x00 control", " 　 odd spaces"]
    table = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id INT, text STRING")
    table = table.selectExpr("*", "1 AS pair", "2 AS groups")
    plain = plain_alignment(texts, files)
    counts = Counter(link for row in plain for link in row[3])
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    want = Counter()
    for i, (groups, spans, pieces, links) in enumerate(plain):
        want[(i // 2, len(spans), len(pieces), groups.count("|"), len(links),
              sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
              hashlib.sha256(groups.encode()).hexdigest() if groups else "")] += 1
    assert Counter(map(tuple, token_alignment(table, *files).collect())) == want
    assert Counter((r["doc_id"], r["groups"]) for r in token_groups(table, *files).collect()) == Counter(
        (i // 2, row[0]) for i, row in enumerate(plain))
    assert token_alignment(table.where("false"), *files).count() == 0


def test_very_long_white_space(spark, files):
    table = spark.createDataFrame([(1, " " * 400_000 + "end")], "doc_id INT, text STRING")
    row = token_groups(table, *files).first()
    own = tokenizers.Tokenizer.from_file(files[0]).encode(" " * 400_001 + "end", add_special_tokens=False)
    assert row["n_a"] == len(own.ids) and row["n_b"] > 0
