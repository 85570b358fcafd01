"""Aggregate expressions for correlation and error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(y, x) -> Column:
    """Pearson r over pairs where both sides are non-null.

    Null when there are fewer than two pairs or either side has zero variance. Built from
    ``regr_*`` so a constant column gives null instead of a division error.
    """
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def pair_count(y, x) -> Column:
    return F.regr_count(y, x)


def pearson_from_sums(n, sx, sy, sxx, syy, sxy) -> Column:
    """Pearson r from raw sums of a weighted fan-out; null below two pairs or at zero variance.

    A variance within the rounding of the sums it is the difference of counts as zero.
    """
    rounding = F.lit(1e-13)
    cov = n * sxy - sx * sy
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    r = F.try_divide(cov, F.sqrt(vx * vy))
    return F.when((n >= 2) & (vx > rounding * n * sxx) & (vy > rounding * n * syy), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
