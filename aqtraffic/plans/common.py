"""Shared inputs of the jobs: the typed and cleaned tables every job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import clean as C
from ..operators.ingest import ingest_air_readings, ingest_stations, ingest_traffic_frames
from ..schemas import FRAME_VALUE_COLUMNS
from ..sources.files import sink_parquet
from ..sources.tables import read_parquet, read_table
from .saved import saved_step


def raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def typed_frames(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_traffic_frames(raw(spark, folder, "traffic_frames"))


def split_frames(spark: SparkSession, folder: str, split: str) -> DataFrame:
    """Typed frames of one split.

    Rows sharing (source, line_no) are copies of one delivery, so filtering the split
    before collapsing repeats gives the same rows, and lets the filter reach the scan.
    """
    frames = raw(spark, folder, "traffic_frames").filter(f"split = '{split}'")
    return ingest_traffic_frames(frames)


def write_clean_points(spark: SparkSession, folder: str, split: str, out: str) -> None:
    """The clean points of one split, with a report of nulls before and after filling."""
    # The typed split feeds three passes (column check, cleaning, null report); writing it once
    # costs one scan and one de-duplication shuffle instead of three. None of them reads the raw
    # time text or the arrival, which would fill a third of the file.
    typed = split_frames(spark, folder, split).select("source", "split", "line_no", "ts", *FRAME_VALUE_COLUMNS)
    sink_parquet(typed, f"{out}/typed")
    typed = read_parquet(spark, f"{out}/typed")
    C.check_folder_columns(typed, split)

    def keep(placed: DataFrame) -> DataFrame:
        return read_parquet(spark, sink_parquet(placed, f"{out}/placed"))

    sink_parquet(C.clean_traffic_points(typed, split, keep=keep), f"{out}/points")
    points = read_parquet(spark, f"{out}/points")
    sink_parquet(C.fill_report(C.split_rows(typed, split), points).coalesce(1), f"{out}/null_report")


def clean_points(spark: SparkSession, folder: str, split: str = "train") -> DataFrame:
    """Clean points of one split, cleaned once for each state of the input files and then read by every job."""
    out = saved_step(spark, folder, f"clean_points_{split}", split, lambda out: write_clean_points(spark, folder, split, out),
                     tables=("traffic_frames",))
    return read_parquet(spark, f"{out}/points")


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean long readings, also cleaned once for each state of the input files."""
    out = saved_step(spark, folder, "clean_readings", None, lambda out: sink_parquet(ingest_air_readings(raw(spark, folder, "air_readings")), f"{out}/readings"),
                     tables=("air_readings",))
    return read_parquet(spark, f"{out}/readings")


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_stations(raw(spark, folder, "stations"))
