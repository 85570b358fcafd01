"""The text operators against plain versions of the same rules, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aqtraffic.llm import bytespans, packing, pieces, quality, simhash, substring, tokenfile, tokens, topk, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `found_id` string"


def sentence(rng, n):
    return " ".join(rng.choice(["the", "cat", "sat", "on", "a", "mat", "été", "x1", "dogs", "ran"], n))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    passage = sentence(rng, 60)
    texts = [None, "", "   ", "one", "a  b\n\nc\t d"] + [sentence(rng, int(rng.integers(5, 200))) for _ in range(30)]
    texts += [f"{sentence(rng, 9)} {passage} {sentence(rng, 7)}\n{passage}" for _ in range(6)] + [texts[10]] * 3 + [sentence(rng, 6000)]
    return [(i if i else None, t, "en", "s1" if i % 3 else None, 0, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(documents, rows, empty):
    got = {r.id: r for r in substring.without_repeats(documents, window=20, one_space=True).collect()}
    seen = set()
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - 19):
            window = tuple(words[k: k + 20])
            gone[k: k + 20] |= window in seen
            seen.add(window)
        found = got[-(2**63) if i is None else i]
        assert (found.n_words, found.n_removed) == (len(words), gone.sum())
        assert found.kept == " ".join(w for w, g in zip(words, gone) if not g)
    assert substring.without_repeats(empty).count() == 0


@pytest.mark.parametrize("parts", [1, 2])
def test_a_repeated_row_keeps_its_text_once(spark, parts):
    text = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(7, text, "en", "s1", 0, "x")] * 2, SCHEMA).repartition(parts)
    assert sorted(r.kept for r in substring.without_repeats(docs).collect()) == ["", text]
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    one = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert [r.text for r in corpus_pipeline.without_repeated_passages(spark, one, "").collect()] == [text]


@pytest.mark.parametrize("shared_id", [None, 7])
def test_rows_without_an_id_of_their_own_are_judged_each_for_itself(spark, shared_id):
    passage = " ".join(f"p{k}" for k in range(100))
    own = [" ".join(f"{name}{k}" for k in range(n)) for name, n in (("a", 300), ("b", 25), ("c", 120))]
    texts = [f"{own[0]} {passage}", own[1], own[2]]
    docs = spark.createDataFrame([(shared_id, t, "en", "s1", 0, "x") for t in texts] + [(9, passage, "en", "s1", 0, "x")], SCHEMA).repartition(2)
    assert sorted(r.kept for r in substring.without_repeats(docs).collect()) == sorted([*texts, ""])
    left = {bytes(r.kept).decode() for r in bytespans.without_repeated_bytes(docs, 300).collect()}
    assert left == {f"{own[0]} ", own[1], own[2], ""}

    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    alone = docs.where("doc_id is null or doc_id = 7")
    one = corpus_pipeline.one_of_each_group(spark, alone, "")
    assert sorted(r.text for r in one.collect()) == sorted(texts)
    assert sorted(r.text for r in corpus_pipeline.without_repeated_passages(spark, alone, "").collect()) == sorted(texts)
    assert sorted(r.text for r in corpus_pipeline.without_poor(spark, alone, "").collect()) == sorted([texts[0], texts[2]])


def test_unchanged_texts_keep_their_white_space(documents, rows):
    got = {r.id: r for r in substring.without_repeats(documents).collect()}
    assert all(got[i].kept == (t or "") for i, t, *_ in rows if i is not None and not got[i].n_removed)


@pytest.mark.parametrize("window", [20, 33])
def test_repeated_bytes(documents, rows, empty, window):
    got = {r.id: r for r in bytespans.without_repeated_bytes(documents, window).collect()}
    texts = [(t or "").encode() for _, t, *_ in rows]
    count = Counter(t[k: k + window] for t in texts for k in range(len(t) - window + 1))
    for (i, *_), text in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - window + 1):
            if count[text[k: k + window]] > 1:
                gone[k: k + window] = True
        found = got[-(2**63) if i is None else i]
        assert (found.n_bytes, found.n_removed, bytes(found.kept)) == (len(text), gone.sum(), bytes(np.frombuffer(text, np.uint8)[~gone]))
    assert bytespans.without_repeated_bytes(empty).count() == 0


def test_near_duplicates_link_within_the_distance(spark, empty):
    rng = np.random.default_rng(8)
    centres = rng.integers(-(2**62), 2**62, 20)
    prints = np.unique([int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 62, (30, 2))])
    classes = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    want = {(int(a), int(b)) for a in prints for b in prints if a < b and (int(a) ^ int(b)).bit_count() <= 2}
    for crowd in (4096, 3):  # the second deals nearly all keys out anew
        assert {(min(r), max(r)) for r in simhash.links(classes, 2, crowd=crowd).collect()} == want
    assert simhash.near_duplicates(empty).count() == 0


def test_copies_share_a_group(documents, rows):
    got = {r.id: r for r in simhash.near_duplicates(documents).collect()}
    assert len(got) == len(rows) and got[10].group == got[len(rows) - 2].group
    assert got[1].fingerprint == 0 and got[1].group == -(2**63)  # as empty as the row without an id


def test_archives_come_back_whole(spark, tmp_path):
    pages = [(1, "http://a", "x" * 5000), (2, None, None), (3, "http://b\r\nX: y", "WARC/1.1\r\n\r\né" * 400), (4, "c", "x" * 5000), (5, "d", "")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/w", segment=700)
    got = {r.id: r for r in warc.read_archives(spark, f"{tmp_path}/w").collect()}
    assert {i: (r.type, r.refers_to) for i, r in got.items()} == {1: ("revisit", 4), 2: ("revisit", 5), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    for i, _, html in pages:
        assert got[i].complete and got[i].digest == base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        assert got[i].type == "revisit" or bytes(got[i].payload) == html.encode()


def test_highest_inner_products(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(300, 6)).round(1)
    values[50:150] = values[50]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [1.0])]
    got = topk.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 10 == 0, k=4).collect()
    ids, whole = np.array([*range(300), 903]), np.floor(np.vstack([values, [1, 0, 0, 0, 0, 0]]) * 256).astype(int)
    want = set()
    for q in range(0, 300, 10):
        order = [j for j in np.lexsort((ids, -(whole @ whole[q]))) if j != q][:4]
        want |= {(q, n + 1, int(ids[j]), int(whole[j] @ whole[q])) for n, j in enumerate(order)}
    assert {tuple(r) for r in got} == want


def test_packing_places_every_token_once(documents, rows, empty):
    got = packing.packed_documents(documents, tokens.default_file(), size=64).toPandas().sort_values(["sequence_id", "offset"])
    by_sequence = got.groupby("sequence_id").length
    assert (by_sequence.cumsum() - got.length == got.offset).all() and by_sequence.sum().max() <= 64
    assert len(by_sequence) <= got.length.sum() / 64 * 1.03 + 1
    assert got.doc_id.nunique(dropna=False) == len(rows)
    assert packing.packed_documents(empty, tokens.default_file()).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_packing(bits):
    values = np.random.default_rng(bits).integers(0, 1 << bits, 777)
    packed = tokenfile.pack(values, bits)
    assert packed.nbytes * 8 < 777 * bits + 64
    assert (tokenfile.unpack(packed, bits, 0, 777) == values).all() and (tokenfile.unpack(packed, bits, 300, 50) == values[300:350]).all()


def test_token_files_hold_the_ids_of_whole_texts(spark, documents, rows, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokens.default_file())
    tokenfile.write_tokens(documents, f"{tmp_path}/t", tokens.default_file(), end=2)
    got, at = tokenfile.token_spans(spark, f"{tmp_path}/t").orderBy("id").collect(), 0
    for r, (_, text, *_) in zip(got, rows, strict=True):
        n = len(plain.encode(text or "", add_special_tokens=False).ids) + 1
        assert (r.start, r.n_tokens) == (at, n)
        at += n


def test_toxic_words_tell_texts_apart(spark):
    rng = np.random.default_rng(4)
    # invented insults; half of the texts have two of them
    texts = [(i, sentence(rng, 40) + (" you glorpish " + sentence(rng, 5) + " zarkface" if i % 2 else "")) for i in range(400)]
    documents = spark.createDataFrame([*texts, (1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(5000, 1), (7, None)], "doc_id long, toxic int")
    got = {r.id: r.predicted for r in toxicity.toxicity(documents, labels).collect()}
    assert all(got[i] == i % 2 for i in range(400)) and got[1000] == 0
    assert toxicity.toxicity(documents, labels.where("toxic = 0")).where("score > 0").count() == 0


def test_quality_counts_and_limits(spark, documents, rows, empty):
    got = {r.doc_id: r for r in quality.quality_verdicts(documents).collect()}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        triples = Counter(zip(words, words[1:], words[2:]))
        inside = {k + j for k, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for j in range(3)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert not (r.kept and r.base_failed)
    assert quality.quality_verdicts(empty).count() == 0


def test_pieces_equal_the_library(rows):
    import sentencepiece

    file = pieces.default_file()
    library, model = sentencepiece.SentencePieceProcessor(model_file=file), pieces.pieces(file)
    texts = [t or "" for _, t, *_ in rows] + ["日本語 😀", "a" * 300, "  x=1    y ", "naïve l'été\x00b"]
    ids, firsts = model.encode([t.encode() for t in texts])
    assert [ids[a:b].tolist() for a, b in zip(firsts, firsts[1:])] == [library.encode(t) for t in texts]
    assert model.decode(ids, firsts) == [t.encode() for t in texts]


def test_pipeline_over_a_folder(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = corpus_pipeline.run(spark, folder).toPandas()
    assert 0 < got.doc_id.nunique() < spark.read.parquet(f"{folder}/documents.parquet").count()
    assert got.groupby("sequence_id").length.sum().max() <= 1024
