"""Red/amber/green grading of a metric column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGHER = "higher"  # larger values are better (AUC, Gini)
LOWER = "lower"  # smaller values are better (PSI)
ABSOLUTE = "abs"  # the size of a signed error matters (bias)

# Digits a metric is rounded to before it is compared with a bound, so that
# floating-point noise at a threshold does not change the grade.
GRADE_DIGITS = 12


def rag_status(
    metric: Column | str,
    green: float,
    amber: float,
    mode: str = HIGHER,
    digits: int | None = GRADE_DIGITS,
) -> Column:
    """Grade ``metric`` GREEN, AMBER or RED against inclusive bounds.

    ``mode`` is ``"higher"`` (GREEN when metric >= green), ``"lower"``
    (GREEN when metric <= green) or ``"abs"`` (the absolute value is graded
    as lower-is-better).  A NULL metric is graded ``N/A``.
    """
    m = F.col(metric) if isinstance(metric, str) else metric
    if mode == ABSOLUTE:
        m = F.abs(m)
    if digits is not None:
        m = F.round(m, digits)
    if mode == HIGHER:
        graded = F.when(m >= F.lit(green), "GREEN").when(m >= F.lit(amber), "AMBER")
    elif mode in (LOWER, ABSOLUTE):
        graded = F.when(m <= F.lit(green), "GREEN").when(m <= F.lit(amber), "AMBER")
    else:
        raise ValueError(f"unknown grading mode {mode!r}")
    return F.when(m.isNull(), F.lit("N/A")).otherwise(graded.otherwise("RED"))


def rag_to_severity(rag: Column | str) -> Column:
    """Finding severity of a grade: RED is high (2), AMBER medium (3)."""
    r = F.col(rag) if isinstance(rag, str) else rag
    return F.when(r == "RED", F.lit(2)).when(r == "AMBER", F.lit(3)).otherwise(F.lit(4))
