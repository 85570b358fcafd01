"""Conflict report of the readings ingest against a brute-force count, with odd rows."""

from collections import Counter

from aqtraffic.operators.ingest import reading_conflicts

SCHEMA = "location string, ts long, indicator string, value double, latitude double, longitude double"


def test_conflicts_are_long_rows_per_key_and_value(spark):
    # Made-up readings: a key with two values (one twice, at two positions), a key with one row,
    # a key whose second row has a null value, and a key differing only in position.
    rows = [("A", 1, "NO2", 1.0, 0.0, 0.0), ("A", 1, "NO2", 2.0, 0.0, 0.0), ("A", 1, "NO2", 2.0, 1.0, 0.0),
            ("B", 1, "NO2", 3.0, 0.0, 0.0), ("C", 2, "CO", None, 0.0, 0.0), ("C", 2, "CO", 4.0, 0.0, 0.0),
            ("D", 3, "SO2", 5.0, 0.0, 0.0), ("D", 3, "SO2", 5.0, 0.0, 1.0)]
    got = {(r.location, r.ts, r.indicator, r.value): (r.copies, r.rows, r.distinct_values)
           for r in reading_conflicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    per_key = Counter(r[:3] for r in rows)
    per_value = Counter(r[:4] for r in rows)
    want = {}
    for k4, copies in per_value.items():
        if per_key[k4[:3]] > 1:
            distinct = len({r[3] for r in rows if r[:3] == k4[:3]})
            want[k4] = (copies, per_key[k4[:3]], distinct)
    assert got == want
    assert ("B", 1, "NO2", 3.0) not in got
