"""Projection helpers and data checks: column guards, alignment and null profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ordered projection; a missing column is an error naming it."""
    require_columns(df, cols)
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns present in ``mapping``; absent names are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*[c for c in cols if c in df.columns])


def drop_nulls(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    return df.dropna(how="any", subset=list(subset))


def align_features(df: DataFrame, expected: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Absent expected columns become 0.0, in model order; nulls in present columns stay."""
    cols = [F.col(c) for c in keep]
    cols += [F.col(c).cast("double").alias(c) if c in df.columns else F.lit(0.0).alias(c) for c in expected]
    return df.select(*cols)


def check_same_columns(a: DataFrame, b: DataFrame) -> list[str]:
    """Raise unless both frames have the same column names in the same order (types ignored)."""
    if a.columns != b.columns:
        diff = sorted(set(a.columns) ^ set(b.columns))
        raise ValueError(f"column lists differ: {a.columns} vs {b.columns}; names not shared: {diff}")
    return []


def require_columns(df: DataFrame, cols: Sequence[str], allow_empty: bool = True) -> DataFrame:
    """Raise naming every required column the frame lacks, and optionally on empty input."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    if not allow_empty and df.isEmpty():
        raise ValueError("input has no rows")
    return df


def null_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, name, simple type, null and non-null counts.

    One aggregate pass over the table; NaN counts as a value, not a null.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(i).cast("int").alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"), F.col(f"_nn{i}").alias("non_nulls"))
               for i, f in enumerate(fields)]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast to string, or to a number with null on failure; a null stays null."""
    out = {}
    for c, t in types.items():
        out[c] = F.col(c).cast("string") if t == "string" else F.col(c).try_cast(t)
    return df.withColumns(out)
