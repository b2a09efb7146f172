"""Executive summary: the headline metrics and finding counts in one long table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("module", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("n_observations", T.LongType()),
        T.StructField("calculation_date", T.DateType()),
        T.StructField("rag_status", T.StringType()),
    ]
)

# (result table, module, metric name, value column, count column, grade column)
HEADLINES: tuple[tuple[str, str, str, str, str, str | None], ...] = (
    ("auc_overall", "PD", "AUC", "auc", "n_obs", "rag_status"),
    ("auc_overall", "PD", "Gini", "gini", "n_obs", "rag_status"),
    ("calibration_overall", "PD", "Calibration_Bias_Pct", "bias_pct", "n_total", "rag_status"),
    ("calibration_overall", "PD", "Default_Rate_Pct", "observed_dr_pct", "n_total", None),
    ("lgd_accuracy_overall", "LGD", "LGD_Bias_Pct", "bias", "n_defaults", "rag_status"),
    ("ccf_accuracy", "EAD_CCF", "CCF_Bias_Pct", "bias", "n_defaults", "rag_status"),
    ("ead_accuracy", "EAD_CCF", "EAD_Ratio", "ead_ratio", "n_defaults", None),
)
GRADES = ("RED", "AMBER", "GREEN")


def _row(module: str, metric: str, value: Column, n: Column, rag: Column, as_of: dt.date) -> list[Column]:
    return [
        F.lit(module).alias("module"),
        F.lit("OVERALL").alias("segment"),
        F.lit(metric).alias("metric_name"),
        value.cast("double").alias("metric_value"),
        n.cast("long").alias("n_observations"),
        F.lit(as_of).cast("date").alias("calculation_date"),
        rag.cast("string").alias("rag_status"),
    ]


def executive_summary(spark: SparkSession, results: Mapping[str, DataFrame], findings: DataFrame | None,
                      as_of: dt.date) -> DataFrame:
    """Headline rows from the one-row result tables, plus finding counts.

    Tables that are absent (their module did not run) contribute no rows.
    """
    parts = []
    for table, module, metric, value, n, rag in HEADLINES:
        if table in results:
            grade = F.col(rag) if rag else F.lit(None)
            parts.append(results[table].select(*_row(module, metric, F.col(value), F.col(n), grade, as_of)))
    if findings is not None:
        counts = findings.agg(
            F.count(F.lit(1)).alias("_total"),
            *[F.count_if(F.col("rag_status") == g).alias(f"_{g}") for g in GRADES],
        )
        cells = F.array(*[F.struct(F.lit(g).alias("_grade"), F.col(f"_{g}").alias("_count")) for g in GRADES])
        per_grade = counts.select("_total", F.inline(cells))
        parts.append(
            per_grade.select(
                *_row("FINDINGS", "", F.col("_count"), F.col("_total"), F.col("_grade"), as_of)
            ).withColumn("metric_name", F.concat(F.lit("Findings_"), F.col("rag_status")))
        )
    if not parts:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
