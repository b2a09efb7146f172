"""The findings log: one row per breached metric, with severity and advice.

Each rule reads one small result table (a handful of rows), keeps the rows
that breach, and formats them; the rules are unioned and numbered
``F001, F002, ...`` in rule order, then by segment.  A metric graded
``N/A`` raises nothing.  Severity is 2 (high) for RED and 3 (medium) for
AMBER unless a rule states otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditval.config import DEFAULT_THRESHOLDS, Thresholds
from creditval.functions.grading import rag_to_severity

FINDINGS_SCHEMA = T.StructType(
    [
        T.StructField("finding_id", T.StringType()),
        T.StructField("module", T.StringType()),
        T.StructField("test_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("severity", T.IntegerType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("rag_status", T.StringType()),
        T.StructField("finding_text", T.StringType()),
        T.StructField("recommendation", T.StringType()),
        T.StructField("finding_date", T.DateType()),
    ]
)
FINDING_COLUMNS = [f.name for f in FINDINGS_SCHEMA.fields]

DATA_QUALITY = "DATA_QUALITY"
PD = "PD"
LGD = "LGD"
EAD_CCF = "EAD_CCF"

# Rules by module, with the result table each reads.
RULE_TABLES: dict[str, tuple[tuple[int, str], ...]] = {
    DATA_QUALITY: ((1, "dq_record_summary"), (2, "dq_missing_values"), (3, "dq_duplicates"), (4, "dq_range_checks")),
    PD: ((5, "auc_overall"), (6, "auc_by_segment"), (7, "calibration_overall"), (8, "psi_summary")),
    LGD: ((9, "lgd_accuracy_overall"),),
    EAD_CCF: ((10, "ccf_accuracy"),),
}


@dataclass(frozen=True)
class Wording:
    """What findings call the columns of the portfolio.

    ``keys`` are the columns that should be unique, ``other_names`` the caller's names by the default
    ones where they differ.
    """

    keys: Sequence[str] = ("facility_id", "obs_date")
    other_names: Mapping[str, str] = field(default_factory=dict)

    def column(self, name: Column) -> Column:
        out = name
        for default, other in self.other_names.items():
            out = F.when(name == default, other).otherwise(out)
        return out

    def key(self) -> str:
        return " ".join(self.other_names.get(k, k) for k in self.keys)


def _fmt(c: Column, digits: int) -> Column:
    """``c`` with ``digits`` decimals, rounded half away from zero first."""
    return F.format_string(f"%.{digits}f", F.round(c, digits))


def _finding(
    rule: int,
    module: str,
    test_name: str,
    segment: Column,
    severity: Column,
    metric_name: str,
    metric_value: Column,
    threshold: float,
    rag: Column,
    text: Column,
    recommendation: str,
    place: Column | None = None,
) -> list[Column]:
    """The columns of a finding; findings of a rule go by ``place``, by default the segment."""
    return [
        F.lit(rule).alias("_rule"),
        (segment if place is None else place).cast("string").alias("_place"),
        F.lit(module).alias("module"),
        F.lit(test_name).alias("test_name"),
        segment.cast("string").alias("segment"),
        severity.cast("int").alias("severity"),
        F.lit(metric_name).alias("metric_name"),
        metric_value.cast("double").alias("metric_value"),
        F.lit(float(threshold)).alias("threshold"),
        rag.alias("rag_status"),
        text.alias("finding_text"),
        F.lit(recommendation).alias("recommendation"),
    ]


def _overall() -> Column:
    return F.lit("OVERALL")


def rule_sample_size(t: DataFrame, th: Thresholds, wording: Wording) -> DataFrame:
    n = F.col("n_records")
    return t.where(n < th.min_records).select(*_finding(
        1, DATA_QUALITY, "Sample Size", _overall(), F.lit(2), "N_Records", n, th.min_records, F.lit("RED"),
        F.concat(F.lit("Sample size "), n.cast("string"), F.lit(f" below minimum {th.min_records}")),
        "Pool additional cohorts"))


def rule_missing(t: DataFrame, th: Thresholds, wording: Wording) -> DataFrame:
    pct = F.col("pct_missing")
    high, name = pct > th.missing_red_pct, wording.column(F.col("variable"))
    return t.where(pct > th.missing_fail_pct).select(*_finding(
        2, DATA_QUALITY, "Missing Values", name, F.when(high, 2).otherwise(3), "Missing_Pct",
        F.round(pct, 2), th.missing_fail_pct, F.when(high, "RED").otherwise("AMBER"),
        F.concat(F.lit("Variable "), name, F.lit(" has "), _fmt(pct, 1), F.lit("% missing")),
        "Review data sourcing", F.col("variable")))


def rule_duplicates(t: DataFrame, th: Thresholds, wording: Wording) -> DataFrame:
    pct = F.col("dupe_pct")
    return t.where(F.col("n_dupes") > 0).select(*_finding(
        3, DATA_QUALITY, "Duplicates", _overall(), F.when(pct > th.duplicate_high_pct, 2).otherwise(4), "Duplicate_Pct",
        pct, 0.0, F.when(pct > th.duplicate_fail_pct, "AMBER").otherwise("GREEN"),
        F.concat(F.col("n_dupes").cast("string"), F.lit(" duplicates on keys " + wording.key())),
        "Review deduplication logic"))


def rule_pd_range(t: DataFrame, th: Thresholds, wording: Wording) -> DataFrame:
    n = F.col("n_violations")
    return t.where(n > 0).select(*_finding(
        4, DATA_QUALITY, "PD Range Check", _overall(), F.lit(2), "PD_Violations", n, 0.0, F.lit("RED"),
        F.concat(n.cast("string"), F.lit(" PD values outside CRR range")), "Review PD floor application"))


def _breached(rag: Column) -> Column:
    return rag.isin("RED", "AMBER")


def rule_overall_auc(t: DataFrame, th: Thresholds, wording: Wording) -> DataFrame:
    rag = F.col("rag_status")
    return t.where(_breached(rag)).select(*_finding(
        5, PD, "Overall AUC", _overall(), rag_to_severity(rag), "AUC", F.round("auc", 4), th.auc_green, rag,
        F.concat(F.lit("AUC="), _fmt(F.col("auc"), 4), F.lit(" ("), rag, F.lit(")")), "Monitor or recalibrate"))


def rule_segment_auc(t: DataFrame, th: Thresholds, wording: Wording) -> DataFrame:
    return t.where(F.col("rag_status") == "RED").select(*_finding(
        6, PD, "Segment AUC", F.col("segment"), F.lit(2), "AUC", F.round("auc", 4), th.auc_amber, F.lit("RED"),
        F.concat(F.lit("Segment "), F.col("segment"), F.lit(" AUC="), _fmt(F.col("auc"), 4), F.lit(" is RED")),
        "Investigate segment model performance"))


def rule_calibration(t: DataFrame, th: Thresholds, wording: Wording) -> DataFrame:
    rag = F.col("rag_status")
    return t.where(_breached(rag)).select(*_finding(
        7, PD, "Calibration Bias", _overall(), rag_to_severity(rag), "Bias_Pct", F.round("bias_pct", 4),
        th.pd_bias_green * 100.0, rag,
        F.concat(F.lit("Calibration bias "), _fmt(F.col("bias_pct"), 3), F.lit("% ("), rag, F.lit(")")),
        "Consider PD scaling adjustment"))


def rule_psi(t: DataFrame, th: Thresholds, wording: Wording) -> DataFrame:
    rag = F.col("rag_status")
    return t.where(_breached(rag)).select(*_finding(
        8, PD, "PSI Score Stability", F.col("period"), rag_to_severity(rag), "PSI", F.round("psi", 4), th.psi_green, rag,
        F.concat(F.lit("PSI="), _fmt(F.col("psi"), 4), F.lit(" for "), F.col("period"), F.lit(" - "), F.col("interpretation")),
        "Investigate population changes"))


def rule_lgd(t: DataFrame, th: Thresholds, wording: Wording) -> DataFrame:
    rag = F.col("rag_status")
    return t.where(_breached(rag)).select(*_finding(
        9, LGD, "LGD Accuracy", _overall(), rag_to_severity(rag), "LGD_Bias", F.round("bias", 4), th.lgd_bias_green * 100.0,
        rag, F.concat(F.lit("LGD bias "), _fmt(F.col("bias"), 2), F.lit("% ("), rag, F.lit(")")),
        "Review LGD estimation methodology"))


def rule_ccf(t: DataFrame, th: Thresholds, wording: Wording) -> DataFrame:
    rag = F.col("rag_status")
    return t.where(_breached(rag)).select(*_finding(
        10, EAD_CCF, "CCF Accuracy", _overall(), rag_to_severity(rag), "CCF_Bias", F.round("bias", 4),
        th.ccf_bias_green * 100.0, rag, F.concat(F.lit("CCF bias "), _fmt(F.col("bias"), 2), F.lit("% ("), rag, F.lit(")")),
        "Review CCF estimation methodology"))


#: The result tables that findings are made of.
FINDING_TABLES = tuple(table for rules in RULE_TABLES.values() for _, table in rules)

RULES: dict[int, Callable[[DataFrame, Thresholds, Wording], DataFrame]] = {
    1: rule_sample_size,
    2: rule_missing,
    3: rule_duplicates,
    4: rule_pd_range,
    5: rule_overall_auc,
    6: rule_segment_auc,
    7: rule_calibration,
    8: rule_psi,
    9: rule_lgd,
    10: rule_ccf,
}


def findings_log(
    spark: SparkSession,
    results: Mapping[str, DataFrame],
    as_of: dt.date,
    modules: Sequence[str] = (DATA_QUALITY, PD, LGD, EAD_CCF),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    wording: Wording = Wording(),
) -> DataFrame:
    """Apply the finding rules of ``modules`` to the result tables they read.

    ``results`` maps result names (such as ``auc_overall``) to their tables;
    a rule whose table is absent is skipped.  The findings are numbered over
    the rows returned, so a single module's log is numbered on its own.  The
    numbers do not depend on what ``wording`` calls the columns.
    """
    parts = []
    for module in modules:
        for rule, table in RULE_TABLES.get(module, ()):
            if table in results:
                parts.append(RULES[rule](results[table], thresholds, wording))
    if not parts:
        return spark.createDataFrame([], FINDINGS_SCHEMA)
    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    # The log holds a handful of rows per rule, so numbering them in one
    # window partition is bounded by the number of rules and segments.
    order = Window.orderBy("_rule", F.col("_place").asc_nulls_first())
    numbered = allf.withColumn("finding_id", F.format_string("F%03d", F.row_number().over(order)))
    numbered = numbered.withColumn("finding_date", F.lit(as_of).cast("date"))
    return numbered.select(*FINDING_COLUMNS)
