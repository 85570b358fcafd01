"""Range-bucketed ordered scans agree with a single sorted pass, at several bucket counts."""

import random
from datetime import datetime, timedelta

import pandas as pd
import pytest

from aqtraffic.operators.clean import clean_traffic_points
from aqtraffic.operators.ordered import forward_fill, row_index, running_sum


def _rows(seed, n=300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["a", "b", "c"])
        t = rnd.randint(0, 40)  # many ties on t, broken by i
        v = None if rnd.random() < 0.4 else float(rnd.randint(0, 9))
        w = None if rnd.random() < 0.7 else rnd.randint(0, 5)
        rows.append((key, t, i, v, w))
    rows[0] = ("a", -1, -1, None, None)  # leading nulls stay null
    return rows


SCHEMA = "k string, t int, i int, v double, w long"


@pytest.mark.parametrize("buckets", [1, 3, 8])
@pytest.mark.parametrize("by", [[], ["k"]])
def test_forward_fill_matches_pandas(spark, buckets, by):
    rows = _rows(buckets)
    got = forward_fill(spark.createDataFrame(rows, SCHEMA), ["t", "i"], ["v", "w"], by=by, buckets=buckets)
    got = {r.i: (r.v, r.w) for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "i", "v", "w"]).sort_values(["k", "t", "i"] if by else ["t", "i"])
    filled = pdf.groupby("k")[["v", "w"]].ffill() if by else pdf[["v", "w"]].ffill()
    for i, v, w in zip(pdf["i"], filled["v"], filled["w"]):
        want = (None if pd.isna(v) else v, None if pd.isna(w) else int(w))
        assert got[i] == want


@pytest.mark.parametrize("buckets", [1, 4, 8])
def test_row_index_and_running_sum(spark, buckets):
    rows = _rows(10 + buckets)
    df = spark.createDataFrame(rows, SCHEMA)
    idx = {r.i: r.pos for r in row_index(df, ["t", "i"], name="pos", buckets=buckets).collect()}
    order = [r[2] for r in sorted(rows, key=lambda r: (r[1], r[2]))]
    assert [idx[i] for i in order] == list(range(len(rows)))
    sums = {(r.k, r.i): r.s for r in running_sum(df, ["t", "i"], "v", "s", by=["k"], buckets=buckets).collect()}
    for k in "abc":
        total = 0.0
        for r in sorted([r for r in rows if r[0] == k], key=lambda r: (r[1], r[2])):
            total += r[3] or 0.0
            assert sums[(k, r[2])] == pytest.approx(total)


def test_hot_key_is_split(spark):
    # A third of the rows share one time value; the range split still spreads them.
    rows = [("a", 5 if i % 3 == 0 else i, i, float(i) if i % 7 else None, None) for i in range(300)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = row_index(df, ["t", "i"], name="pos", buckets=6)
    sizes = [r["count"] for r in out.groupBy("_range").count().collect()]
    assert max(sizes) < 100
    assert sorted(r.pos for r in out.collect()) == list(range(300))


@pytest.mark.parametrize("buckets", [2, 3, 8])
def test_cleaning_moves_points_once(spark, buckets):
    rnd = random.Random(buckets)
    start = datetime(1900, 1, 1, 9)
    rows = [("a", "train", i, start + timedelta(seconds=rnd.randint(0, 30)), rnd.choice([None, 1, 2]), rnd.choice([None, 17.4]), 78.3, None)
            for i in range(300)]
    typed = spark.createDataFrame(rows, "source string, split string, line_no long, ts timestamp_ntz, image_idx long, latitude double, longitude double, altitude double")
    want, last, seen = [], [None, None], set()
    for r in sorted(rows, key=lambda r: (r[3], r[2])):
        last = [r[4] or last[0], r[5] or last[1]]
        if (r[3], *last) not in seen:
            seen.add((r[3], *last))
            want.append((len(want), r[2], *last))
    got = clean_traffic_points(typed, buckets=buckets).orderBy("row_id")
    assert [(r.row_id, r.line_no, r.image_idx, r.latitude) for r in got.collect()] == want
    plan = clean_traffic_points(typed, with_row_id=False, buckets=buckets)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the points, and the last values of each range
