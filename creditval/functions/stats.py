"""Null-safe ratios and moments for aggregate back-test metrics.

Spark runs in ANSI mode, where ``x / 0`` raises; every ratio here is
``try_divide`` so an empty or degenerate group yields NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(num), _col(den))


def pct(c: Column | str) -> Column:
    """A fraction expressed in percent."""
    return _col(c) * F.lit(100.0)


def pearson(x: Column | str, y: Column | str) -> list[Column]:
    """Aggregates whose combination is Pearson's correlation on complete pairs.

    Returns the aggregate columns ``_n, _cxy, _vx, _vy`` (pair count,
    population covariance and variances); use :func:`pearson_from_moments`
    on them.  The moments are fixed-width aggregates, so they combine
    partially before the shuffle, and the result is NULL for fewer than two
    pairs or a constant column, where Spark's ``corr`` would raise or give NaN.
    """
    xc, yc = _col(x), _col(y)
    both = xc.isNotNull() & yc.isNotNull()
    xv = F.when(both, xc)
    yv = F.when(both, yc)
    return [
        F.count(xv).alias("_n"),
        F.covar_pop(xv, yv).alias("_cxy"),
        F.var_pop(xv).alias("_vx"),
        F.var_pop(yv).alias("_vy"),
    ]


def pearson_from_moments() -> Column:
    """Correlation from the columns produced by :func:`pearson`."""
    den = F.sqrt(F.col("_vx")) * F.sqrt(F.col("_vy"))
    return F.when(
        (F.col("_n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
        F.try_divide(F.col("_cxy"), den),
    )


PEARSON_HELPERS = ("_n", "_cxy", "_vx", "_vy")
