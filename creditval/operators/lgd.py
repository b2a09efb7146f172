"""Back-tests of loss given default (LGD) on defaulted facilities.

All LGD checks run on the *LGD population*: rows with ``default = 1`` and a
realized LGD.  Means are simple (not exposure-weighted) and reported in
percent; bias is realized minus predicted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditval.config import (
    DEFAULT_THRESHOLDS,
    LGD_STRESS_SCENARIOS,
    RECOVERY_BUCKET_OVER,
    RECOVERY_BUCKET_UNKNOWN,
    RECOVERY_BUCKETS,
    StressScenario,
    Thresholds,
)
from creditval.functions.grading import ABSOLUTE, rag_status
from creditval.functions.labels import normalize_text
from creditval.functions.stats import PEARSON_HELPERS, pearson, pearson_from_moments


def lgd_population(df: DataFrame, default_col: str = "default_12m", realized: str = "realized_lgd") -> DataFrame:
    """Defaulted rows with a realized LGD; values outside [0, 1] are kept."""
    return df.where((F.col(default_col) == 1) & F.col(realized).isNotNull())


def _means(predicted: str, realized: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_defaults"),
        (F.avg(predicted) * 100.0).alias("predicted_lgd"),
        (F.avg(realized) * 100.0).alias("realized_lgd"),
    ]


def _with_bias(df: DataFrame) -> DataFrame:
    return df.withColumn("bias", F.col("realized_lgd") - F.col("predicted_lgd"))


def lgd_accuracy(pop: DataFrame, predicted: str = "predicted_lgd", realized: str = "realized_lgd",
                 thresholds: Thresholds = DEFAULT_THRESHOLDS, group_cols: Sequence[str] = ()) -> DataFrame:
    """Bias, MAE, RMSE, Pearson correlation and grade over the population,
    or per group of ``group_cols``.

    MAE, RMSE and correlation use rows with both values.
    """
    g = list(group_cols)
    both = F.col(predicted).isNotNull() & F.col(realized).isNotNull()
    diff = F.when(both, F.col(realized) - F.col(predicted))
    a = pop.groupBy(*g).agg(
        *_means(predicted, realized),
        (F.avg(F.abs(diff)) * 100.0).alias("mae"),
        (F.sqrt(F.avg(diff * diff)) * 100.0).alias("rmse"),
        *pearson(predicted, realized),
    )
    out = _with_bias(a).withColumn("correlation", pearson_from_moments()).drop(*PEARSON_HELPERS)
    out = out.withColumn(
        "rag_status", rag_status(F.col("bias") / 100.0, thresholds.lgd_bias_green, thresholds.lgd_bias_amber, ABSOLUTE)
    )
    return out.select(*g, "n_defaults", "predicted_lgd", "realized_lgd", "bias", "mae", "rmse", "correlation", "rag_status")


def lgd_by_segment(pop: DataFrame, segment: str = "segment", predicted: str = "predicted_lgd",
                   realized: str = "realized_lgd") -> DataFrame:
    """Per segment (trimmed, upper-cased; NULL is its own group)."""
    out = pop.groupBy(normalize_text(F.col(segment).cast("string")).alias("segment")).agg(*_means(predicted, realized))
    return _with_bias(out)


def recovery_bucket(months: Column | str) -> Column:
    """Recovery-period bucket label of a month count."""
    m = F.col(months) if isinstance(months, str) else months
    expr = F.when(m.isNull(), F.lit(RECOVERY_BUCKET_UNKNOWN))
    for upper, label in RECOVERY_BUCKETS:
        expr = expr.when(m <= upper, F.lit(label))
    return expr.otherwise(F.lit(RECOVERY_BUCKET_OVER))


def lgd_backtest_horizon(pop: DataFrame, recovery: str = "recovery_months", predicted: str = "predicted_lgd",
                         realized: str = "realized_lgd") -> DataFrame:
    """Predicted against realized LGD per recovery-period bucket."""
    out = pop.groupBy(recovery_bucket(recovery).alias("recovery_bucket")).agg(
        F.count(F.lit(1)).alias("n_defaults"),
        F.avg(recovery).alias("avg_months"),
        (F.avg(predicted) * 100.0).alias("predicted_lgd"),
        (F.avg(realized) * 100.0).alias("realized_lgd"),
    )
    return _with_bias(out)


def lgd_by_year(pop: DataFrame, date_col: str = "obs_date", predicted: str = "predicted_lgd",
                realized: str = "realized_lgd") -> DataFrame:
    """Predicted against realized LGD per calendar year of observation."""
    return _with_bias(pop.groupBy(F.year(date_col).alias("year")).agg(*_means(predicted, realized)))


def lgd_stress_test(
    pop: DataFrame,
    group_cols: Sequence[str] = (),
    predicted: str = "predicted_lgd",
    realized: str = "realized_lgd",
    scenarios: Sequence[StressScenario] = LGD_STRESS_SCENARIOS,
) -> DataFrame:
    """Realized LGD under recovery haircuts, against model LGD.

    ``lgd_pct = 100 * mean(1 - (1 - realized) * (1 - h))``, which is linear
    in the mean realized LGD, so one aggregate serves every scenario; the
    scenarios are expanded from a literal array afterwards.
    """
    a = pop.groupBy(*group_cols).agg(F.avg(realized).alias("_r"), (F.avg(predicted) * 100.0).alias("model_lgd"))
    cells = F.array(*[F.struct(F.lit(s.name).alias("scenario"), F.lit(float(s.haircut)).alias("_h")) for s in scenarios])
    stressed = a.select(*group_cols, "_r", "model_lgd", F.inline(cells))
    lgd = (F.lit(1.0) - (F.lit(1.0) - F.col("_r")) * (F.lit(1.0) - F.col("_h"))) * 100.0
    return stressed.select(
        *group_cols, "scenario", lgd.alias("lgd_pct"), "model_lgd", (lgd - F.col("model_lgd")).alias("gap")
    )


def lgd_mape(pop: DataFrame, predicted: str = "predicted_lgd", realized: str = "realized_lgd",
             thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Mean absolute percentage error of predicted LGD, as a fraction.

    Pairs need a predicted value and a non-zero realized value.
    """
    ok = F.col(predicted).isNotNull() & (F.col(realized) != 0)
    ape = F.when(ok, F.abs(F.col(realized) - F.col(predicted)) / F.abs(F.col(realized)))
    a = pop.agg(F.count(ape).alias("n_pairs"), F.avg(ape).alias("mape"))
    return a.withColumn("passes", F.col("mape") <= F.lit(thresholds.lgd_mape_max))
