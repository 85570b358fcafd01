"""Delimited-text and Parquet sources and sinks with the settings the study's files need."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.geo import wkt_point
from ..operators.columns import check_same_columns, coerce_types

# Text options that keep values intact through a round trip: no trimming, full
# microseconds, a byte-order mark stripped on read by the UTF-8 decoder.
_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


# Text that survives a round trip: each null is \N, and a backslash starts every other code, so that line
# breaks never stand inside a value and files can be split anywhere between lines.
_CODES = [("\\", r"\s"), ("\n", r"\n"), ("\r", r"\r")]
_EXACT_TEXT = {"header": "true", "nullValue": r"\N", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def write_delimited(df: DataFrame, path: str) -> str:
    """Delimited text with a header from which :func:`scan_csv` reads back exactly what ``df`` holds."""
    def coded(name: str) -> Column:
        text = F.col(f"`{name}`").cast("string")
        for character, code in _CODES:
            text = F.replace(text, F.lit(character), F.lit(code))
        return text.alias(name)

    df.select(*map(coded, df.columns)).write.options(**_EXACT_TEXT).csv(path)
    return path


def scan_csv(spark: SparkSession, path: str | list[str], types: Mapping[str, str] | None = None) -> DataFrame:
    """Delimited text as :func:`write_delimited` writes it; columns are text unless ``types`` names another type.

    The first file's header names the columns. Spark holds the header of every other file against it while it
    reads, and stops where one differs; :func:`check_headers` then tells how.
    """
    reader = spark.read.options(**_EXACT_TEXT)
    names = reader.csv(path).columns
    rows = reader.option("enforceSchema", "false").schema(StructType([StructField(n, StringType()) for n in names])).csv(path)

    def decoded(name: str) -> Column:
        text = F.col(f"`{name}`")
        for character, code in reversed(_CODES):
            text = F.replace(text, F.lit(code), F.lit(character))
        return text.alias(name)

    return coerce_types(rows.select(*map(decoded, names), "_metadata"), {k: t for k, t in (types or {}).items() if k in names})


def check_headers(spark: SparkSession, path: str | list[str]) -> None:
    """Raise naming each file whose columns, or their order, differ from the first file's, and how they differ."""
    reader = spark.read.options(**_EXACT_TEXT)
    files = [r["path"] for r in spark.read.format("binaryFile").load(path).select("path").orderBy("path").collect()]
    different = []
    for file in files:
        try:
            check_same_columns(reader.csv(files[0]), reader.csv(file))
        except ValueError as error:
            different.append(f"{file}: {error}")
    if different:
        raise ValueError("files have different columns\n" + "\n".join(different))


def scan_csv_glob(spark: SparkSession, root: str, split: str, types: Mapping[str, str] | None = None, depth: int = 2) -> DataFrame:
    """Stack one split's text of every folder ``depth`` levels below ``root``, with the folder as ``source``.

    The split of a folder is one file, ``<split>.csv``, or a folder of that name with several.
    """
    rows = scan_csv(spark, split_path(root, split, depth), types)
    folder = F.regexp_extract(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))),
                              "/(" + "/".join(["[^/]+"] * depth) + f")/{re.escape(split)}[.]csv(/[^/]*)?$", 1)
    return rows.withColumns({"source": folder, "split": F.lit(split)}).drop("_metadata")


def split_path(root: str, split: str, depth: int = 2) -> str:
    return "/".join([root.rstrip("/"), *["*"] * depth, f"{split}.csv"])


def sink_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Overwrite ``path`` with header-first CSV files; values are written untrimmed."""
    writer = df.write.mode("overwrite").options(**_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def csv_text(*columns: str) -> Column:
    """These columns as a piece of a line, written as :func:`sink_csv` writes them."""
    return F.to_csv(F.struct(*columns), {k: v for k, v in _WRITE_OPTIONS.items() if k != "header"})


def sink_csv_lines(df: DataFrame, line: Column, names: Sequence[str], path: str) -> str:
    """Overwrite ``path`` with header-first text files that hold one ``line`` for each row.

    This is for wide joins: pieces of a line are made once by :func:`csv_text` instead of once for each joined row.
    """
    header = ",".join(names)
    if df.isEmpty():
        lines = df.sparkSession.range(0, 1, 1, 1).select(F.lit(header).alias("line"))
    else:
        # Each task writes one file; the low 33 bits of this id number the rows of a task.
        first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
        lines = df.select(F.when(first, F.concat(F.lit(f"{header}\n"), line)).otherwise(line).alias("line"))
    lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)
    return path


def sink_points_wkt(df: DataFrame, path: str, lon: str = "longitude", lat: str = "latitude") -> str:
    """CSV with an extra ``geometry`` column holding ``POINT (lon lat)``."""
    return sink_csv(df.withColumn("geometry", wkt_point(lon, lat)), path)


def sink_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
