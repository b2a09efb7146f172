"""Back-tests of exposure at default (EAD) and credit conversion factors (CCF).

The realized CCF is the share of the undrawn limit drawn by default:
``(ead_at_default - drawn) / (limit - drawn)``, clipped to the configured
floor and cap, after which the realized EAD is recomputed from the clipped
value.  Only defaulted facilities with undrawn limit and an observed exposure
take part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditval.config import DEFAULT_THRESHOLDS, Thresholds
from creditval.functions.grading import ABSOLUTE, rag_status
from creditval.functions.labels import normalize_text
from creditval.functions.stats import PEARSON_HELPERS, pearson, pearson_from_moments, safe_ratio


CCF_ACCURACY = ("n_defaults", "predicted_ccf", "realized_ccf", "bias", "mae", "correlation", "rag_status")


def ccf_population(
    df: DataFrame,
    default_col: str = "default_12m",
    limit: str = "credit_limit",
    drawn: str = "current_drawn",
    predicted_ccf: str = "predicted_ccf",
    ead_at_default: str = "ead_realized",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Defaulted rows with undrawn limit, with realized CCF and both EADs.

    Adds ``undrawn``, ``realized_ccf`` (clipped), ``ead_predicted`` (NULL
    without a predicted CCF) and replaces ``ead_realized`` by the exposure
    recomputed from the clipped CCF.
    """
    undrawn = F.col(limit) - F.col(drawn)
    base = df.where(
        (F.col(default_col) == 1)
        & F.col(limit).isNotNull()
        & F.col(drawn).isNotNull()
        & F.col(ead_at_default).isNotNull()
        & (undrawn > 0)
    ).withColumn("undrawn", undrawn)
    raw = (F.col(ead_at_default) - F.col(drawn)) / F.col("undrawn")
    clipped = F.least(F.greatest(raw, F.lit(thresholds.ccf_floor)), F.lit(thresholds.ccf_cap))
    out = base.withColumn("realized_ccf", clipped)
    return out.withColumns(
        {
            "ead_predicted": F.col(drawn) + F.col("undrawn") * F.col(predicted_ccf),
            "ead_realized": F.col(drawn) + F.col("undrawn") * F.col("realized_ccf"),
        }
    )


def _ccf_means(predicted_ccf: str) -> list:
    return [
        F.count(F.lit(1)).alias("n_defaults"),
        (F.avg(predicted_ccf) * 100.0).alias("predicted_ccf"),
        (F.avg("realized_ccf") * 100.0).alias("realized_ccf"),
    ]


def _ccf_errors(predicted_ccf: str) -> list:
    both = F.col(predicted_ccf).isNotNull() & F.col("realized_ccf").isNotNull()
    diff = F.when(both, F.col("realized_ccf") - F.col(predicted_ccf))
    return [(F.avg(F.abs(diff)) * 100.0).alias("mae"), *pearson(predicted_ccf, "realized_ccf")]


def _ead_means() -> list:
    return [F.avg("ead_predicted").alias("avg_ead_predicted"), F.avg("ead_realized").alias("avg_ead_realized")]


def _graded(a: DataFrame, thresholds: Thresholds) -> DataFrame:
    out = a.withColumn("bias", F.col("realized_ccf") - F.col("predicted_ccf"))
    out = out.withColumn("correlation", pearson_from_moments()).drop(*PEARSON_HELPERS)
    return out.withColumn(
        "rag_status", rag_status(F.col("bias") / 100.0, thresholds.ccf_bias_green, thresholds.ccf_bias_amber, ABSOLUTE)
    )


def ccf_accuracy(pop: DataFrame, predicted_ccf: str = "predicted_ccf",
                 thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Bias, MAE, correlation and grade of the CCF over the population."""
    return _graded(pop.agg(*_ccf_means(predicted_ccf), *_ccf_errors(predicted_ccf)), thresholds).select(*CCF_ACCURACY)


def ead_ccf_accuracy(pop: DataFrame, group_cols: Sequence[str], predicted_ccf: str = "predicted_ccf",
                     thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The accuracy of CCF and EAD per group, in one pass."""
    a = pop.groupBy(*group_cols).agg(*_ccf_means(predicted_ccf), *_ccf_errors(predicted_ccf), *_ead_means())
    out = _graded(a, thresholds).withColumn("ead_ratio", safe_ratio("avg_ead_realized", "avg_ead_predicted"))
    return out.select(*group_cols, *CCF_ACCURACY, "avg_ead_predicted", "avg_ead_realized", "ead_ratio")


def ccf_by_segment(pop: DataFrame, segment: str = "segment", predicted_ccf: str = "predicted_ccf") -> DataFrame:
    """Per segment (trimmed, upper-cased; NULL is its own group)."""
    out = pop.groupBy(normalize_text(F.col(segment).cast("string")).alias("segment")).agg(*_ccf_means(predicted_ccf))
    return out.withColumn("bias", F.col("realized_ccf") - F.col("predicted_ccf"))


def ead_accuracy(pop: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Mean predicted and realized EAD, in currency units, and their ratio."""
    a = pop.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_defaults"),
        *_ead_means(),
    )
    return a.withColumns(
        {
            "avg_ead_bias": F.col("avg_ead_realized") - F.col("avg_ead_predicted"),
            "ead_ratio": safe_ratio("avg_ead_realized", "avg_ead_predicted"),
        }
    )
