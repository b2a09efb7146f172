"""The report pack: result tables exported as seven reports of named sheets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creditval.sources.sinks import SKIPPED, export_table

# Report layout: (report, sheet, result table), in export order.
REPORT_LAYOUT: tuple[tuple[str, str, str], ...] = (
    ("01_PD_Discrimination", "Overall_AUC", "auc_overall"),
    ("01_PD_Discrimination", "AUC_By_Segment", "auc_by_segment"),
    ("02_PD_Calibration", "Deciles", "calibration_deciles"),
    ("02_PD_Calibration", "Overall", "calibration_overall"),
    ("02_PD_Calibration", "By_Segment", "calibration_by_segment"),
    ("03_LGD_Validation", "Overall", "lgd_accuracy_overall"),
    ("03_LGD_Validation", "By_Segment", "lgd_accuracy_by_segment"),
    ("03_LGD_Validation", "Recovery_Horizon", "lgd_backtest_horizon"),
    ("03_LGD_Validation", "Stress_Test", "lgd_stress_test"),
    ("03_LGD_Validation", "By_Year", "lgd_by_year"),
    ("04_Validation_Findings", "Findings_Log", "validation_findings"),
    ("05_PSI_Stability", "PSI_Summary", "psi_summary"),
    ("06_EAD_CCF_Validation", "CCF_Overall", "ccf_accuracy"),
    ("06_EAD_CCF_Validation", "CCF_By_Segment", "ccf_by_segment"),
    ("06_EAD_CCF_Validation", "EAD_Accuracy", "ead_accuracy"),
    ("07_Override_Analysis", "Summary", "override_summary"),
    ("07_Override_Analysis", "Direction", "override_direction"),
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def report_pack(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every sheet to ``<out_dir>/<report>/<sheet>/`` and return the manifest.

    One manifest row per sheet of the layout: rows written and ``written``,
    or 0 and ``skipped`` when the table is absent or empty (nothing is
    written for it then).
    """
    rows = []
    for report, sheet, table in REPORT_LAYOUT:
        res = export_table(tables.get(table), f"{out_dir.rstrip('/')}/{report}/{sheet}")
        rows.append((report, sheet, res.n_rows if res.status != SKIPPED else 0, res.status))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)
