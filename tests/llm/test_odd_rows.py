"""Repeated rows, missing ids, clashing columns and tables without rows. All texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from aqtraffic.llm import packing, quality, tokenfile, tokens, topk, toxicity, warc


def pages(spark, rows, folder):
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return sorted(((r.page_id or -1, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(spark, str(folder)).collect()), key=str)


def test_archived_pages_that_share_or_lack_an_id(spark, tmp_path):
    long = "<p>" + "x" * 40_000
    rows = [(None, "a", long + "1"), (None, "b", long + "22"), (7, "c", long + "333"), (7, "d", long + "4444"), (8, "e", "same" * 9000), (8, "e", "same" * 9000), (3, "f", "same" * 9000), (4, None, None)]
    expected = [(-1 if i is None else i, len(html or ""), "revisit" if i == 3 else "response", 8 if i == 3 else None) for i, _, html in rows]
    assert pages(spark, rows, tmp_path / "some") == sorted(expected, key=str)
    assert pages(spark, [], tmp_path / "none") == []


def test_inner_products_of_repeated_rows(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(40)]
    schema = "vec_id long, embedding array<double>"
    once, twice = ({tuple(r) for r in topk.top_inner_products(spark.createDataFrame(x, schema), F.col("id") % 10 == 0).collect()} for x in (rows, rows + rows))
    assert once == twice and len(once) == 20
    assert topk.top_inner_products(spark.createDataFrame([], schema), F.col("id") == 0).count() == 0


def test_limits_follow_the_habits_of_a_source(spark):
    """Price lists are full of symbols, letters are not: the same text is usual in one source only."""
    rng = np.random.default_rng(9)
    words = [f"word{k}" for k in range(400)]

    def text(symbols):
        return " ".join([*rng.choice(words, 100, replace=False), *["#"] * symbols])

    rows = [(i, text(int(rng.integers(5, 40))), "en", "prices") for i in range(400)] + [(1000 + i, text(0), "en", "letters") for i in range(400)]
    rows += [(2000, text(30), "en", "prices"), (2001, text(30), "en", "letters"), (2002, text(30), "en", "new"), (2003, text(0), "en", "new")]
    found = {r.doc_id: r.kept for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert found[2000] and not found[2001] and found[2003]
    assert sum(found.values()) >= 795


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_tables_without_rows(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert toxicity.toxicity(none, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
    assert packing.packed_documents(none, tokens.default_file()).count() == 0
    tokenfile.write_tokens(none, f"{tmp_path}/t", tokens.default_file(), end=2)
    assert tokenfile.token_spans(spark, f"{tmp_path}/t").count() == 0


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ or "TOKENIZER_DIR" not in os.environ, reason="needs tables and tokenizer files")
def test_pipeline_keeps_columns_of_any_name(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    more = docs.withColumns({c: F.lit(1) for c in ("row", "_row", "_text", "id", "kept", "a.b")})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, more, folder)
        assert found.columns == more.columns and found.count() == stage(spark, docs, folder).count(), name
    assert corpus_pipeline.STAGES[-1][1](spark, more, folder).count() > 0
