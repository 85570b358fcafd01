"""Normalising names as the study compares them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import INDICATORS
from .timefmt import WHITE_SPACE, strip_ws


def collapse_ws(c) -> Column:
    """Trim both ends and turn each inner run of white space into one space; case is kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(strip_ws(col), r"\s+", " ")


def indicator_name(c) -> Column:
    """Match a pollutant name with all white space removed and case ignored.

    Returns the study's spelling (PM2.5, NO2, Ozone, CO, SO2), or null for anything else.
    """
    col = F.col(c) if isinstance(c, str) else c
    key = F.lower(F.translate(col, WHITE_SPACE, ""))
    expr = None
    for name in INDICATORS:
        cond = key == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def decimal_text(c) -> Column:
    """A trimmed decimal number written as text, as a double; anything else gives null."""
    t = strip_ws(c)
    ok = F.coalesce(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), F.lit(False))
    return F.when(ok, t.try_cast("double"))


def nan_to_null(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)
