"""Headline metrics graded by the rule that suits each one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditval.config import DEFAULT_THRESHOLDS, Thresholds
from creditval.functions.grading import ABSOLUTE, HIGHER, LOWER, rag_status
from creditval.functions.labels import normalize_text
from creditval.operators.discrimination import auc_table

COLUMNS = ("segment", "metric", "value", "direction", "green_bound", "amber_bound", "rag_status")


def graded_metrics(df: DataFrame, segment: str = "segment", pd_col: str = "predicted_pd",
                   default_col: str = "default_12m", thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per scope (``OVERALL`` and every non-null segment, trimmed and
    upper-cased), three graded rows: ``auc`` (higher is better),
    ``calibration_bias`` (observed default rate minus mean PD, graded by its
    absolute value) and ``missing_pd_share`` (share of rows without a PD,
    lower is better).  Bounds are inclusive; a null metric is ``N/A``."""
    scopes = F.array(
        F.struct(F.lit(0).alias("_scope"), F.lit("OVERALL").alias("segment")),
        F.struct(F.lit(1).alias("_scope"), normalize_text(F.col(segment).cast("string")).alias("segment")),
    )
    stacked = df.select(
        F.when(~F.isnan(F.col(pd_col)), F.col(pd_col)).alias(pd_col), default_col, F.inline(scopes)
    ).where(F.col("segment").isNotNull())
    keys = ["_scope", "segment"]
    auc = auc_table(stacked, pd_col, default_col, keys, thresholds).select(*keys, "auc")
    rates = stacked.groupBy(*keys).agg(
        (F.avg(default_col) - F.avg(pd_col)).alias("calibration_bias"),
        (F.count_if(F.col(pd_col).isNull()) / F.count(F.lit(1))).alias("missing_pd_share"),
    )
    wide = rates.join(auc, keys, "left")
    rules = [
        ("auc", HIGHER, thresholds.auc_green, thresholds.auc_amber),
        ("calibration_bias", ABSOLUTE, thresholds.pd_bias_green, thresholds.pd_bias_amber),
        ("missing_pd_share", LOWER, thresholds.missing_warn_pct / 100.0, thresholds.missing_fail_pct / 100.0),
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("metric"),
                F.col(name).cast("double").alias("value"),
                F.lit(mode).alias("direction"),
                F.lit(green).alias("green_bound"),
                F.lit(amber).alias("amber_bound"),
                rag_status(F.col(name), green, amber, mode).alias("rag_status"),
            )
            for name, mode, green, amber in rules
        ]
    )
    return wide.select("_scope", "segment", F.inline(rows)).orderBy("_scope", "segment", "metric").select(*COLUMNS)
