"""From raw documents to training sequences, in five stages.

Toxic documents go, then those of poor quality; one document of each near-duplicate group stays;
passages that stand earlier already are cut; what is left is packed into sequences. Each stage is a
function of (spark, docs, folder) and works on what the stage before it wrote. All but the last return
the columns of ``documents``.

Rows without an id, or sharing one, are judged each for itself; a document of which nothing is left after cutting goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqtraffic.llm import packing, quality, simhash, substring, tokens, toxicity
from aqtraffic.llm.tables import column, kept, read, row_key


def _free(docs: DataFrame, name: str) -> str:
    """A column name that the documents do not have yet."""
    taken = {c.lower() for c in docs.columns}
    return next(n for n in (name + "_" * k for k in range(len(taken) + 1)) if n not in taken)


def _only(docs: DataFrame, found: DataFrame, once: bool = False) -> DataFrame:
    """The documents whose key is in the column ``row``; with ``once``, one of each set of equal rows."""
    key, wanted = _free(docs, "_row"), _free(docs, "_wanted")
    chosen = docs.withColumn(key, row_key(docs)).join(found.select(F.col("row").alias(wanted)), F.col(key) == F.col(wanted), "left_semi")
    return (chosen.dropDuplicates([key]) if once else chosen).drop(key)


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = toxicity.toxicity(docs, read(spark, folder, "labels"), ~toxicity.held_out())
    return _only(docs, found.where("predicted = 0"))


def without_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = quality.quality_verdicts(docs).where("kept")
    return _only(docs, found)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = simhash.near_duplicates(docs, shingle=3, distance=2)
    return _only(docs, found.where("row = first_row"), once=True)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    key, found, text = _free(docs, "_row"), _free(docs, "_found"), _free(docs, "_text")
    cut = substring.without_repeats(docs, window=20).select(F.col("row").alias(found), F.col("kept").alias(text)).where(F.col(text) != "")
    others = docs.select(row_key(docs).alias(key), *(column(c) for c in docs.columns if c not in ("text", "n_chars"))).dropDuplicates([key])
    joined = others.join(cut, F.col(key) == F.col(found)).withColumns({"text": F.col(text), "n_chars": F.length(text).cast("long")})
    return joined.select(*map(column, docs.columns))


def in_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.packed_documents(docs, tokens.default_file(), size=1024, end=2)


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", without_poor),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("packing", in_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; every stage's result is written and read again."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
