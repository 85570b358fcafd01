"""Reading the text tables, and keeping intermediate tables where every executor finds them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir

#: Stands for a null id, so that such a row is kept and comes before all others.
NULL_ID = -(2**63)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def column(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col(f"`{name}`")


def id_of(name: str) -> Column:
    return F.coalesce(column(name).cast("long"), F.lit(NULL_ID))


def id_back(name: str = "id") -> Column:
    """The id as it was given: null where ``id_of`` put its stand-in."""
    return F.when(column(name) != NULL_ID, column(name))


def id_and_text(frame: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and the UTF-8 bytes of ``text`` (null: empty), whatever else the table holds."""
    text = F.coalesce(column(text_column).cast("string"), F.lit("")).cast("binary")
    return frame.select(id_of(id_column).alias("id"), text.alias("text"))


def row_key(frame: DataFrame) -> Column:
    """Tells rows apart whatever their ids: a hash of all that a row holds, so every reading of it agrees.

    Only rows that are equal in every column share a key. Maps cannot be hashed and are left out.
    """
    columns = [column(name) for name, kind in frame.dtypes if "map<" not in kind]
    return F.xxhash64(*columns, *(c.isNull() for c in columns))


def rows_and_text(frame: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``text`` as ``id_and_text`` gives them, and ``row``, the row's key."""
    text = F.coalesce(column(text_column).cast("string"), F.lit("")).cast("binary")
    return frame.select(row_key(frame).alias("row"), id_of(id_column).alias("id"), text.alias("text"))


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that does not exist yet, under the cluster's shared folder."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex[:12]}"


def kept(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, read from a table in the shared folder: computed once, safe from lost executors."""
    path = new_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)
