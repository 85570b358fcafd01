"""Packing by the length histogram: every token lies in one place, and nothing is padded."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aqtraffic.llm import histogram_packing, tokens


@settings(deadline=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 300), max_size=20))
def test_plan(histogram):
    placed = histogram_packing.plan(histogram, 32)
    lookup = histogram_packing.Lookup(placed)
    sequences = defaultdict(list)
    for length, count in histogram.items():
        piece, found = lookup.find(np.full(count, length), np.arange(count))
        assert (np.bincount(piece, found[:, 1]) == length).all()
        at = 0
        for p, (start, size, sequence, offset) in zip(piece, found.tolist()):
            at = 0 if start == 0 else at
            assert start == at
            at += size
            sequences[sequence].append((offset, size))
    fills = []
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(size for _, size in parts[:k]) for k in range(len(parts))]
        fills.append(sum(size for _, size in parts))
    total = sum(k * n for k, n in histogram.items())
    assert sorted(fills, reverse=True) == [32] * (total // 32) + [1 << b for b in range(5, -1, -1) if total % 32 >> b & 1]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_packed_documents(spark):
    rng = np.random.default_rng(3)  # made-up texts
    words = ["road", "über", "air ", "\n\n", "北京", "12", "😀", "station"]
    texts = [None, "", " ", "same", "same"] + [" ".join(rng.choice(words, int(rng.integers(1, 400)))) for _ in range(60)] + ["long text " * 3000]
    rows = [(k if k != 7 else None, t, "x") for k, t in enumerate(texts)] + [(9, "same id", "y")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, length string")
    library = Tokenizer.from_file(tokens.default_file())
    expected = sorted([(-(2**63) if i is None else i, *library.encode(t or "", add_special_tokens=False).ids, 0) for i, t, _ in rows])
    by_sequence, by_row = defaultdict(list), defaultdict(list)
    for r in histogram_packing.packed_documents(frame.repartition(3), tokens.default_file(), size=128).collect():
        assert len(r.ids) == 4 * r.length
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_row[r.id, r.doc_tokens].append((r.start, r.ids))
    found = []
    for (id_, n), parts in by_row.items():
        ids = np.frombuffer(b"".join(ids for _, ids in sorted(parts, key=lambda p: p[0])), "<u4").tolist()
        found.append((id_, *ids))
    assert sorted(found) == expected
    fills = []
    for parts in by_sequence.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0
        fills.append(sum(n for _, n in parts))
    assert all(f & (f - 1) == 0 for f in fills) and max(fills) == 128
    assert histogram_packing.packed_documents(frame.limit(0), tokens.default_file()).count() == 0
