"""Finished model steps, found again by what they were made from.

Training takes far longer than scoring, so each step writes its models and tables to a folder
of its own and then records that folder under a key: the step, its settings, and the names,
sizes and change times of the input files. A later call, in this process or another one that
shares the folder, reads the outputs; changed files or other settings give another key.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from ..session import new_output_dir, shared_dir
from ..sources.tables import table_path

#: Part of every key; raise it when a change to the training makes saved models outdated.
TRAINING = 1


def _filesystem(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _filesystem(spark, path)
    return fs.exists(p)


def input_stamp(spark: SparkSession, folder: str, tables: list[str]) -> list[tuple[str, int, int]]:
    """Name, size and change time of every file of the tables."""
    stamp = []
    for table in tables:
        fs, p = _filesystem(spark, table_path(folder, table))
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            stamp.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(stamp)


def saved_step(spark: SparkSession, folder: str, step: str, settings: object, make: Callable[[str], None],
               tables: tuple[str, ...] = ("traffic_frames", "air_readings")) -> str:
    """The folder with the outputs of ``step``; ``make(out)`` writes them if none is recorded.

    The record is written last and only ever added to, so a run that is cut short leaves none,
    and two runs at once each leave a whole one.
    """
    what = json.dumps([TRAINING, step, settings, input_stamp(spark, folder, list(tables))])
    record = f"{shared_dir(spark)}/aqtraffic-saved/{step}-{hashlib.sha256(what.encode()).hexdigest()[:32]}"
    if _exists(spark, f"{record}/_SUCCESS"):
        for row in spark.read.schema("out string").parquet(record).collect():
            if _exists(spark, row["out"]):
                return row["out"]
    out = new_output_dir(spark, step)
    make(out)
    spark.createDataFrame([(out,)], "out string").coalesce(1).write.mode("append").parquet(record)
    return out
