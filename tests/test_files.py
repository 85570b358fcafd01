"""Delimited text that gives back exactly what was written, and the jobs that read it."""

from __future__ import annotations

import datetime

import pytest
from aqtraffic.sources.files import scan_csv, write_delimited

# Made-up texts that delimited files tend to damage.
AWKWARD = [None, "", " ", "  a b\t", 'say "hi"', '"', '""', ",", "a,b", "line\nbreak", "\r\n", "\\", "\\N", "\\n", "\\\\s", "N", "NULL", "null",
           "#x", "é漢😀", "'", ";", " ", "1e5", "\x0b", "-", "end\\"]


def test_text_survives(spark, tmp_path):
    moment = datetime.datetime(2019, 4, 15, 21, 31, 32, 70001)
    rows = [(k, t, AWKWARD[-k], 0.1 * k if k % 3 else None, moment if k % 2 else None) for k, t in enumerate(AWKWARD)]
    rows += [(100, "", None, float("inf"), None), (101, None, "", -5e-324, None)]
    frame = spark.createDataFrame(rows, "k long, `a b` string, c string, value double, at timestamp_ntz").repartition(3)
    path = write_delimited(frame, f"{tmp_path}/text")
    back = scan_csv(spark, path, {"k": "bigint", "value": "double", "at": "timestamp_ntz"}).drop("_metadata")
    assert back.dtypes == frame.dtypes
    assert sorted(back.collect(), key=lambda r: r.k) == sorted(frame.collect(), key=lambda r: r.k)


def _deliver(spark, root, folder, columns, rows):
    frame = spark.createDataFrame(rows, "line_no long, timestamp string, latitude double, longitude double")
    write_delimited(frame.select(*columns), f"{root}/{folder}/train.csv")
