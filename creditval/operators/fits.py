"""PD model fits: the logistic regression of default on PD and the
per-segment logistic recalibration of PD."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditval.functions.labels import normalize_text
from creditval.operators.discrimination import auc_table
from creditval.operators.regression import logistic_fit, score_histogram


def pd_logistic_fit(df: DataFrame, pd_col: str = "predicted_pd", default_col: str = "default_12m") -> DataFrame:
    """One row: ``n_obs``, ``n_defaults``, ``intercept`` and ``slope`` of
    ``P(default) = 1 / (1 + exp(-(intercept + slope * pd)))``, the
    log-likelihood at the fit and the concordance of the fitted model (the
    AUC oriented by the sign of the slope).  Rows with a null PD or default
    are left out; without any other the counts are 0 and the fit is null."""
    used = df.where(F.col(pd_col).isNotNull() & F.col(default_col).isNotNull())
    fit = logistic_fit(score_histogram(used, pd_col, default_col)).select(F.lit(0).alias("_k"), "a", "b", "log_likelihood")
    auc = auc_table(used, pd_col, default_col).select(F.lit(0).alias("_k"), "n_obs", "n_defaults", "auc_raw")
    b = F.col("b")
    concordance = (
        F.when(b.isNull(), F.lit(None).cast("double"))
        .when(b > 0, F.col("auc_raw"))
        .when(b < 0, F.lit(1.0) - F.col("auc_raw"))
        .otherwise(F.lit(0.5))
    )
    return auc.join(fit, "_k", "left").select(
        "n_obs",
        "n_defaults",
        F.col("a").alias("intercept"),
        F.col("b").alias("slope"),
        "log_likelihood",
        concordance.alias("concordance"),
    )


def logit(c) -> F.Column:
    return F.log(c / (F.lit(1.0) - c))


def pd_recalibration_fit(df: DataFrame, segment: str = "segment", pd_col: str = "predicted_pd",
                         default_col: str = "default_12m") -> DataFrame:
    """Per segment (trimmed, upper-cased, null left out): ``a`` and ``b`` of
    ``logit(P(default)) = a + b * logit(pd)``, the observed default rate,
    the mean PD before and the mean recalibrated PD after.  Rows with a null
    default or a PD outside (0, 1) are left out."""
    p = F.col(pd_col)
    used = df.select(
        normalize_text(F.col(segment).cast("string")).alias("segment"), p.alias("_pd"), F.col(default_col).alias("_y")
    ).where(F.col("segment").isNotNull() & F.col("_y").isNotNull() & (p > 0) & (p < 1))
    means = used.groupBy("segment").agg(
        F.avg("_y").cast("double").alias("observed_dr"), F.avg("_pd").alias("avg_pd_before")
    )
    fit = logistic_fit(score_histogram(used, logit(F.col("_pd")), "_y", ["segment"]), ["segment"])
    return fit.join(means, "segment", "inner").select(
        "segment",
        "n_obs",
        "a",
        "b",
        "observed_dr",
        "avg_pd_before",
        F.col("fitted_mean").alias("avg_pd_after"),
    )
