"""How well a score ranks defaults: AUC (concordance) and Gini.

The AUC is the Mann-Whitney statistic, computed exactly from the score
histogram of each group: every defaulted row earns one for each non-default
with a lower score and one half for each with an equal score.  This equals
the concordance of a one-predictor logistic fit, whose sign is that of the
defaulted rows' mean score minus the others', so ``auc`` is oriented by that
sign and ``auc_raw`` keeps the unoriented value to expose an inverted model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditval.config import DEFAULT_THRESHOLDS, DIMENSIONS, Thresholds
from creditval.functions.grading import HIGHER, rag_status
from creditval.functions.labels import cohort_quarter, normalize_text
from creditval.operators.ranking import cumulative_counts

AUC_COLUMNS = ("n_obs", "n_defaults", "auc_raw", "auc", "gini", "rag_status")


def auc_table(
    df: DataFrame,
    score: str = "predicted_pd",
    target: str = "default_12m",
    group_cols: Sequence[str] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """AUC, Gini and grade per group (one row overall without groups).

    Rows with a NULL score or target are left out; ``target = 1`` marks a
    default.  A group with one class, or without usable rows, has NULL metrics
    graded ``N/A``.
    """
    g = list(group_cols)
    usable = F.col(score).isNotNull() & F.col(target).isNotNull()
    is_pos, is_neg = usable & (F.col(target) == 1), usable & (F.col(target) != 1)
    s = F.col(score).cast("double")
    # Rows that are not usable count for neither class, so that their groups stay.
    hist = df.groupBy(*g, score).agg(
        F.count_if(is_pos).alias("_pos"),
        F.count_if(is_neg).alias("_neg"),
        F.sum(F.when(is_pos, s).otherwise(0.0)).alias("_spos"),
        F.sum(F.when(is_neg, s).otherwise(0.0)).alias("_sneg"),
    )
    out = auc_from_histogram(hist, g, score, thresholds)
    return out.withColumns({
        "n_obs": F.coalesce("n_obs", F.lit(0)).cast("long"),
        "n_defaults": F.coalesce("n_defaults", F.lit(0)).cast("long"),
        "rag_status": F.coalesce("rag_status", F.lit("N/A")),
    })


def auc_from_histogram(hist: DataFrame, group_cols: Sequence[str], key: str,
                       thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """AUC per group from a score histogram, with the mean score.

    ``hist`` has one row per (group, ``key``) with ``_pos`` and ``_neg``
    counts and ``_spos`` and ``_sneg``, the score sums of each class (they
    orient the AUC).  Rows of one ``key`` count as tied scores.
    """
    g = list(group_cols)
    cum = cumulative_counts(hist, g, key, ["_neg"])
    agg = cum.groupBy(*g).agg(
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_q"),
        F.sum(F.col("_pos").cast("double") * (F.col("_neg_below").cast("double") + F.col("_neg") / F.lit(2.0))).alias("_conc"),
        F.sum("_spos").alias("_spos"),
        F.sum("_sneg").alias("_sneg"),
    )
    p, q = F.col("_p"), F.col("_q")
    raw = F.when((p > 0) & (q > 0), F.col("_conc") / (p.cast("double") * q.cast("double")))
    mean_pos = F.try_divide(F.col("_spos"), p)
    mean_neg = F.try_divide(F.col("_sneg"), q)
    oriented = (
        F.when(raw.isNull(), F.lit(None).cast("double"))
        .when(mean_pos > mean_neg, raw)
        .when(mean_pos < mean_neg, F.lit(1.0) - raw)
        .otherwise(F.lit(0.5))
    )
    out = agg.select(
        *g,
        (p + q).alias("n_obs"),
        p.alias("n_defaults"),
        raw.alias("auc_raw"),
        oriented.alias("auc"),
        F.try_divide(F.col("_spos") + F.col("_sneg"), p + q).alias("mean_score"),
    ).withColumn("gini", F.lit(2.0) * F.col("auc") - F.lit(1.0))
    return out.withColumn("rag_status", rag_status("auc", thresholds.auc_green, thresholds.auc_amber, HIGHER))


def auc_overall(df: DataFrame, score: str = "predicted_pd", target: str = "default_12m",
                thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One row, segment ``OVERALL``."""
    return auc_table(df, score, target, (), thresholds).select(F.lit("OVERALL").alias("segment"), *AUC_COLUMNS)


def auc_by_segment(df: DataFrame, segment: str = "segment", score: str = "predicted_pd",
                   target: str = "default_12m", thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One row per non-null segment value (trimmed, upper-cased text)."""
    seg = df.withColumn("_segment", normalize_text(F.col(segment).cast("string"))).where(F.col("_segment").isNotNull())
    return auc_table(seg, score, target, ["_segment"], thresholds).select(F.col("_segment").alias("segment"), *AUC_COLUMNS)


def auc_by_cohort(df: DataFrame, date_col: str = "obs_date", score: str = "predicted_pd",
                  target: str = "default_12m", thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One row per observation quarter, named in column ``segment``."""
    q = df.withColumn("_quarter", cohort_quarter(date_col)).where(F.col("_quarter").isNotNull())
    return auc_table(q, score, target, ["_quarter"], thresholds).select(F.col("_quarter").alias("segment"), *AUC_COLUMNS)


def dimension_values(df: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Stack the dimension columns: one row per input row and dimension.

    Adds ``dimension`` (the column name) and ``value`` (text trimmed and
    upper-cased, numbers as digits, NULL kept).
    """
    cells = F.array(
        *[
            F.struct(F.lit(d).alias("dimension"), normalize_text(F.col(d).cast("string")).alias("value"))
            for d in dimensions
        ]
    )
    return df.select("*", F.inline(cells))


def auc_by_dimension(df: DataFrame, dimensions: Sequence[str] = DIMENSIONS, score: str = "predicted_pd",
                     target: str = "default_12m", thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """AUC for every non-null value of each dimension, in one pass."""
    stacked = dimension_values(df.select(score, target, *dimensions), dimensions).where(F.col("value").isNotNull())
    return auc_table(stacked, score, target, ["dimension", "value"], thresholds).select("dimension", "value", *AUC_COLUMNS)
