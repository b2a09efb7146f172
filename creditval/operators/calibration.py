"""Do predicted PDs match observed default rates?

Calibration in the large, by segment or any dimension, by PD decile, the
calibration line across deciles and the Hosmer-Lemeshow test.  Percent
columns are 100 times the fraction; bias is always observed minus predicted.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditval.config import DEFAULT_THRESHOLDS, DIMENSIONS, Thresholds
from creditval.functions.chi2 import chi2_upper_tail
from creditval.functions.grading import ABSOLUTE, rag_status
from creditval.functions.labels import normalize_text
from creditval.functions.stats import safe_ratio
from creditval.operators.discrimination import dimension_values
from creditval.operators.ranking import binned_histogram


def _rate_aggs(pd_col: str, default_col: str) -> list:
    return [
        F.count(F.lit(1)).alias("n_obs"),
        F.sum(default_col).cast("long").alias("n_defaults"),
        (F.avg(pd_col) * 100.0).alias("predicted_pd_pct"),
        (F.avg(default_col) * 100.0).alias("observed_dr_pct"),
    ]


def calibration_overall(df: DataFrame, pd_col: str = "predicted_pd", default_col: str = "default_12m",
                        thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Observed default rate against average PD over the whole portfolio.

    ``accuracy_ratio`` is observed over predicted.  The grade is on
    ``abs(bias_pct) / 100`` against the PD bias limits.
    """
    a = df.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.sum(default_col).cast("long").alias("n_defaults"),
        (F.avg(default_col) * 100.0).alias("observed_dr_pct"),
        (F.avg(pd_col) * 100.0).alias("predicted_pd_pct"),
    )
    return a.select(
        "n_total",
        "n_defaults",
        "observed_dr_pct",
        "predicted_pd_pct",
        (F.col("observed_dr_pct") - F.col("predicted_pd_pct")).alias("bias_pct"),
        safe_ratio("observed_dr_pct", "predicted_pd_pct").alias("accuracy_ratio"),
    ).withColumn(
        "rag_status",
        rag_status(F.col("bias_pct") / 100.0, thresholds.pd_bias_green, thresholds.pd_bias_amber, ABSOLUTE),
    )


def calibration_by_segment(df: DataFrame, segment: str = "segment", pd_col: str = "predicted_pd",
                           default_col: str = "default_12m") -> DataFrame:
    """Per segment (trimmed, upper-cased; NULL is its own group); no grade."""
    out = df.groupBy(normalize_text(F.col(segment).cast("string")).alias("segment")).agg(*_rate_aggs(pd_col, default_col))
    return out.select(
        "segment", "n_obs", "n_defaults", "predicted_pd_pct", "observed_dr_pct",
        (F.col("observed_dr_pct") - F.col("predicted_pd_pct")).alias("bias_pct"),
    )


def calibration_by_dimension(df: DataFrame, dimensions: Sequence[str] = DIMENSIONS,
                             pd_col: str = "predicted_pd", default_col: str = "default_12m") -> DataFrame:
    """Per value of each dimension at once; NULL values form their own group."""
    stacked = dimension_values(df.select(pd_col, default_col, *dimensions), dimensions)
    out = stacked.groupBy("dimension", "value").agg(*_rate_aggs(pd_col, default_col))
    return out.select(
        "dimension", "value", "n_obs", "n_defaults", "predicted_pd_pct", "observed_dr_pct",
        (F.col("observed_dr_pct") - F.col("predicted_pd_pct")).alias("bias_pct"),
    )


def decile_histogram(df: DataFrame, pd_col: str, default_col: str, k: int) -> DataFrame:
    """PD histogram with quantile bins and per-value default counts."""
    return binned_histogram(
        df,
        pd_col,
        k,
        sums={
            "_d": F.sum(default_col),
            "_dl": F.count(default_col),
            "_spd": F.sum(F.col(pd_col)),
        },
    )


def calibration_deciles(df: DataFrame, pd_col: str = "predicted_pd", default_col: str = "default_12m",
                        k: int = 10) -> DataFrame:
    """Per non-empty PD bin: size, defaults and, in percent, mean PD, observed
    rate, bias and PD range.  Rows with a NULL PD are left out.

    Computed from the PD histogram alone: the bins and every column come from
    per-value counts and sums, so the rows are scanned once.
    """
    h = decile_histogram(df, pd_col, default_col, k)
    a = h.groupBy(F.col("_bin").alias("decile")).agg(
        F.sum("_n").alias("n_obs"),
        F.sum("_d").cast("long").alias("n_defaults"),
        F.sum("_dl").alias("_dl"),
        F.sum("_spd").alias("_spd"),
        F.min(pd_col).alias("_min"),
        F.max(pd_col).alias("_max"),
    )
    pred = F.col("_spd") / F.col("n_obs") * 100.0
    obs = safe_ratio(F.col("n_defaults").cast("double"), F.col("_dl")) * 100.0
    return a.select(
        "decile",
        "n_obs",
        "n_defaults",
        pred.alias("predicted_pd"),
        obs.alias("observed_dr"),
        (obs - pred).alias("bias"),
        (F.col("_min") * 100.0).alias("pd_min"),
        (F.col("_max") * 100.0).alias("pd_max"),
    )


def calibration_line(deciles: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Least-squares line of observed rate on mean PD across the deciles.

    One point per decile, as fractions, equally weighted; points without an
    observed rate are left out.  NULL slope and intercept with fewer than two
    points or a constant x.
    """
    pts = deciles.where(F.col("observed_dr").isNotNull()).select(
        (F.col("predicted_pd") / 100.0).alias("x"), (F.col("observed_dr") / 100.0).alias("y")
    )
    a = pts.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.var_pop("x").alias("_vx"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    )
    ok = (F.col("n_points") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok, F.try_divide(F.col("_cxy"), F.col("_vx")))
    out = a.select("n_points", slope.alias("slope"), "_mx", "_my")
    out = out.withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
    return out.select(
        "n_points",
        "slope",
        "intercept",
        F.col("slope").between(thresholds.calibration_slope_min, thresholds.calibration_slope_max).alias("slope_ok"),
        (F.abs(F.col("intercept")) <= F.lit(thresholds.calibration_intercept_max)).alias("intercept_ok"),
    )


@F.pandas_udf(T.DoubleType())
def _chi2_sf(stat: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(
        [None if (s is None or d is None or pd.isna(s) or pd.isna(d) or d < 1) else chi2_upper_tail(float(s), int(d))
         for s, d in zip(stat, df)],
        dtype="float64",
    )


def hosmer_lemeshow(df: DataFrame, pd_col: str = "predicted_pd", default_col: str = "default_12m",
                    k: int = 10, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Hosmer-Lemeshow test over ``k`` PD bins.

    Rows with a NULL outcome or a PD outside [0, 1] are left out.  Per bin
    ``O`` defaults and ``E`` summed PD; bins with ``E = 0`` or ``E = n`` are
    skipped.  ``p_value`` is the chi-square upper tail with ``n_bins - 2``
    degrees of freedom; the test passes at the configured significance.
    """
    used = df.where(F.col(default_col).isNotNull() & F.col(pd_col).between(0.0, 1.0))
    h = decile_histogram(used, pd_col, default_col, k)
    bins = h.groupBy("_bin").agg(
        F.sum("_n").cast("double").alias("n"),
        F.sum("_d").cast("double").alias("o"),
        F.sum("_spd").alias("e"),
    ).where((F.col("e") != 0) & (F.col("e") != F.col("n")))
    term = (F.col("o") - F.col("e")) * (F.col("o") - F.col("e")) / (F.col("e") * (F.lit(1.0) - F.col("e") / F.col("n")))
    a = bins.agg(F.sum(term).alias("_stat"), F.count(F.lit(1)).cast("int").alias("n_bins"))
    dof = (F.col("n_bins") - 2).cast("int")
    valid = dof >= 1
    out = a.select(
        F.when(valid, F.col("_stat")).alias("hl_statistic"),
        "n_bins",
        F.when(valid, dof).alias("df"),
    )
    out = out.withColumn("p_value", F.when(F.col("df").isNotNull(), _chi2_sf(F.col("hl_statistic"), F.col("df"))))
    return out.withColumn("passes", F.col("p_value") >= F.lit(thresholds.hl_significance))
