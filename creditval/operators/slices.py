"""Search for the parts of a portfolio where predicted PDs miss the observed default rate."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditval.config import DEFAULT_THRESHOLDS, DIMENSIONS, Thresholds
from creditval.functions.grading import ABSOLUTE, rag_status
from creditval.functions.labels import normalize_text
from creditval.functions.stats import safe_ratio


def _choices(dimensions: Sequence[str]) -> list[tuple[str, ...]]:
    """Every choice of at least one dimension."""
    return [chosen for n in range(1, len(dimensions) + 1) for chosen in combinations(dimensions, n)]


def _name(fixed: Sequence[str]) -> Column:
    """One string for the slice that the columns ``fixed`` describe; null if one of them is free."""
    return F.to_json(F.array(*[F.struct(F.lit(d).alias("d"), F.col(d).alias("v")) for d in fixed]))


def calibration_weak_spots(current: DataFrame, dimensions: Sequence[str] = DIMENSIONS, min_rows: int = 1000, pd_col: str = "predicted_pd",
                           default_col: str = "default_12m", thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The widest slices whose calibration bias is RED.

    A slice fixes some of ``dimensions`` to a value and holds all rows that match.  Rows are added up
    once by all dimensions; every slice is a sum of these cells.  Slices of fewer than ``min_rows`` rows are not judged,
    and a slice inside another RED one is not listed.  Columns that a slice leaves free are null.
    """
    d = list(dimensions)
    cells = current.groupBy(*[normalize_text(F.col(c).cast("string")).alias(c) for c in d]).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(default_col).alias("_d"), F.count(default_col).alias("_nd"), F.sum(pd_col).alias("_p"), F.count(pd_col).alias("_np"),
    )
    choices = F.array(*[F.array(*[F.lit(c in chosen) for c in d]) for chosen in _choices(d)])
    chosen = cells.withColumn("_fixed", F.explode(choices))
    chosen = chosen.where(~F.exists(F.arrays_zip("_fixed", F.array(*d).alias("_v")), lambda x: x["_fixed"] & x["_v"].isNull()))
    sums = chosen.groupBy("_fixed", *[F.when(F.get("_fixed", F.lit(i)), F.col(c)).alias(c) for i, c in enumerate(d)]).agg(
        *[F.sum(c).alias(c) for c in ("_n", "_d", "_nd", "_p", "_np")]
    )
    slices = sums.where(F.col("_n") >= min_rows).select(
        *d, F.col("_n").alias("n_obs"), F.col("_d").cast("long").alias("n_defaults"),
        (safe_ratio("_p", "_np") * 100.0).alias("predicted_pd_pct"), (safe_ratio("_d", "_nd") * 100.0).alias("observed_dr_pct"),
    ).withColumn("bias_pct", F.col("observed_dr_pct") - F.col("predicted_pd_pct"))
    grade = rag_status(F.col("bias_pct") / 100.0, thresholds.pd_bias_green, thresholds.pd_bias_amber, ABSOLUTE)

    def names(within: Column) -> Column:
        """Names of the slices given by some of a slice's fixed columns, if ``within`` holds for their number."""
        return F.array_compact(F.array(*[
            F.when(within(len(c)) & F.array_position(F.array(*[F.col(x).isNull() for x in c]), True).eqNullSafe(0), _name(c)) for c in _choices(d)
        ]))

    n_fixed = sum((F.col(c).isNotNull().cast("int") for c in d), F.lit(0))
    red = slices.where(grade == "RED").withColumns({"_own": F.element_at(names(lambda n: n_fixed == n), 1), "_wider": names(lambda n: n_fixed > n)})
    inside = red.select("_own", F.explode("_wider").alias("_name")).join(red.select(F.col("_own").alias("_name")), "_name", "left_semi")
    return red.join(inside.select("_own"), "_own", "left_anti").select(*slices.columns)
