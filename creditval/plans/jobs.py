"""Back-test jobs over a folder of Parquet tables.

Every job takes a session and the folder that holds ``loan_portfolio``,
``portfolio_extract`` and ``override_log`` and returns a DataFrame.  Model
checks run on the *current portfolio* (latest load per facility and
observation date, NaN read as NULL) with only the columns they need; data
quality checks run on the portfolio as delivered.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditval.config import (
    DEFAULT_COLUMNS,
    DEFAULT_ONLY_COLUMNS,
    DEFAULT_THRESHOLDS,
    DIMENSIONS,
    LOAD_FIELDS,
    MEASURE_COLUMNS,
    PORTFOLIO_FIELDS,
    Columns,
)
from creditval.functions.labels import cohort_quarter, normalize_text
from creditval.operators import calibration as cal
from creditval.operators import discrimination as disc
from creditval.operators import ead, lgd, quality, stability
from creditval.operators import approximate as approx
from creditval.operators import challenger, fits, grades, losses, slices
from creditval.operators import overrides as ovr
from creditval.operators.metric_grades import graded_metrics
from creditval.operators.ranking import rank_groups as _rank_groups
from creditval.plans.findings import FINDING_TABLES
from creditval.plans.follow_up import follow_up, known_at, remediation_plan
from creditval.plans.metrics_history import metrics_history
from creditval.plans.reports import report_pack as _report_pack
from creditval.plans.runs import ALL_MODULES, ValidationRun, run_summary, run_validation
from creditval.session import new_run_dir, work_root
from creditval.sources.history import version_history
from creditval.sources.overrides import conform_overrides, effective_overrides
from creditval.sources.portfolio import (
    EXTRACT_TABLE,
    OVERRIDE_TABLE,
    current_portfolio,
    date_filter,
    read_portfolio,
    read_table,
    scan_portfolio,
    validation_base,
)
from creditval.sources import extract as ext
from creditval.sources.sinks import export_result_frame, export_table as _export_table, write_table
from creditval.sources.store import merge_into_store
from creditval.sources.swap import append_table, replace_table
from creditval.streaming import monitors as mon

KEYS = ["facility_id", "obs_date"]
ALL_FIELDS = [n for n, _ in PORTFOLIO_FIELDS + LOAD_FIELDS]
CSI_CHARACTERISTICS = ("rating_grade", "credit_limit", "current_drawn", "predicted_ccf")


def _current(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    return current_portfolio(read_portfolio(spark, data_dir), list(columns))


def _current_checkpointed(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """The pruned current portfolio, written once as Parquet below the shared
    folder for jobs that pass over it several times (ranks, bins, stability):
    the deduplicating shuffle runs once, and later passes read the written
    table, compressed, column-pruned and safe from executor loss."""
    return write_table(_current(spark, data_dir, columns), f"{new_run_dir(spark, 'current_portfolio')}/table")


# ---------------------------------------------------------------- sources


def portfolio_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered portfolio bound to its roles with fixed types, NaN as NULL."""
    return scan_portfolio(read_portfolio(spark, data_dir))


def portfolio_date_filter(spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01") -> DataFrame:
    """Delivered rows observed on or after the cutoff, all columns unchanged."""
    raw = read_portfolio(spark, data_dir)
    return date_filter(raw.select(*ALL_FIELDS), cutoff)


def cohort_quarter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered row's observation quarter, recomputed from obs_date."""
    raw = read_portfolio(spark, data_dir)
    return raw.select("facility_id", "obs_date", "loaded_at", cohort_quarter("obs_date").alias("cohort_quarter"))


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, defaults, default rate, average PD and date range in one row."""
    cur = _current(spark, data_dir, ["predicted_pd", "default_12m"])
    return cur.agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("default_12m").cast("long").alias("defaults"),
        (F.avg("default_12m") * 100.0).alias("default_rate"),
        (F.avg("predicted_pd") * 100.0).alias("avg_pd"),
        F.min("obs_date").alias("min_date"),
        F.max("obs_date").alias("max_date"),
    )


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations, average PD and observed default rate per segment and quarter."""
    cur = _current(spark, data_dir, ["segment", "predicted_pd", "default_12m"])
    return cur.groupBy(
        normalize_text("segment").alias("segment"), cohort_quarter("obs_date").alias("cohort_quarter")
    ).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.avg("predicted_pd").alias("avg_pd"),
        F.avg("default_12m").cast("double").alias("observed_dr"),
    )


# ---------------------------------------------------------------- PD discrimination


def auc_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, Gini and grade of the PD over the whole current portfolio."""
    return disc.auc_overall(_current(spark, data_dir, ["predicted_pd", "default_12m"]))


def auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, Gini and grade per segment."""
    return disc.auc_by_segment(_current(spark, data_dir, ["segment", "predicted_pd", "default_12m"]))


def auc_by_cohort_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, Gini and grade per observation quarter."""
    return disc.auc_by_cohort(_current(spark, data_dir, ["predicted_pd", "default_12m"]))


def auc_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per value of segment, industry, region and rating grade."""
    return disc.auc_by_dimension(_current(spark, data_dir, ["predicted_pd", "default_12m", *DIMENSIONS]))


def gini_floor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall Gini against the minimum acceptable Gini."""
    floor = DEFAULT_THRESHOLDS.gini_floor
    g = auc_overall(spark, data_dir).select("gini")
    return g.select(
        "gini",
        F.lit(floor).alias("gini_floor"),
        (F.round(F.col("gini"), 12) >= F.lit(floor)).alias("passes"),
    )


# ---------------------------------------------------------------- PD calibration


def rank_groups(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each current row's PD quantile bin; tied PDs share a bin."""
    cur = _current_checkpointed(spark, data_dir, ["predicted_pd"])
    return _rank_groups(cur, "predicted_pd", k).select(*KEYS, "predicted_pd", "bin")


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PD against observed default rate per PD decile."""
    cur = _current(spark, data_dir, ["predicted_pd", "default_12m"])
    return cal.calibration_deciles(cur).orderBy("decile")


def calibration_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration in the large, graded on the absolute bias."""
    return cal.calibration_overall(_current(spark, data_dir, ["predicted_pd", "default_12m"]))


def calibration_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed default rate against average PD per segment."""
    return cal.calibration_by_segment(_current(spark, data_dir, ["segment", "predicted_pd", "default_12m"]))


def calibration_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed default rate against average PD per value of each dimension."""
    cur = _current(spark, data_dir, ["predicted_pd", "default_12m", *DIMENSIONS])
    return cal.calibration_by_dimension(cur, ("segment", "rating_grade", "industry", "region"))


def calibration_slope_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares calibration line across the PD deciles, checked against limits."""
    cur = _current(spark, data_dir, ["predicted_pd", "default_12m"])
    return cal.calibration_line(cal.calibration_deciles(cur))


def hosmer_lemeshow_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosmer-Lemeshow goodness of fit over ten PD bins."""
    return cal.hosmer_lemeshow(_current(spark, data_dir, ["predicted_pd", "default_12m"]))


# ---------------------------------------------------------------- PD stability


def _split(spark: SparkSession, data_dir: str, columns: Sequence[str], base_year: int = 2021,
           checkpointed: bool = True) -> DataFrame:
    cur = _current_checkpointed(spark, data_dir, columns) if checkpointed else _current(spark, data_dir, columns)
    return stability.period_split(cur, base_year=base_year)


def psi_period_split(spark: SparkSession, data_dir: str, base_year: int = 2021) -> DataFrame:
    """Current rows tagged as base year or a later comparison year."""
    split = _split(spark, data_dir, ["predicted_pd"], base_year, checkpointed=False)
    return split.select(*KEYS, "predicted_pd", "population", "period")


def psi_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI components per year and PD bin, bins anchored on the base year."""
    return stability.psi_detail(_split(spark, data_dir, ["predicted_pd"]), binning="base")


def psi_detail_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI components per year and bin, each population cut by its own deciles."""
    return stability.psi_detail(_split(spark, data_dir, ["predicted_pd"]), binning="independent")


def psi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of the PD per year against the base year, graded."""
    return stability.psi_summary(_split(spark, data_dir, ["predicted_pd"]), binning="base")


def psi_summary_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per year with each population cut by its own deciles."""
    return stability.psi_summary(_split(spark, data_dir, ["predicted_pd"]), binning="independent")


def psi_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per segment and year, each segment anchored on its own base."""
    cur = _current_checkpointed(spark, data_dir, ["segment", "predicted_pd"]).withColumn("segment", normalize_text("segment"))
    cur = cur.where(F.col("segment").isNotNull())
    return stability.psi_summary(stability.period_split(cur), group_cols=["segment"], groups=cur.select("segment").distinct()).select(
        "segment", "period", "psi", "rag_status", "interpretation"
    )


def psi_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per year for every value of each segmentation column (segment,
    industry, region, rating grade), each value anchored on its own 2021
    base; one pass over the stacked values, values with a small base get the
    guard row."""
    cur = _current_checkpointed(spark, data_dir, ["predicted_pd", *DIMENSIONS])
    stacked = disc.dimension_values(cur, DIMENSIONS).where(F.col("value").isNotNull())
    values = ["dimension", "value"]
    return stability.psi_summary(stability.period_split(stacked), group_cols=values, groups=stacked.select(*values).distinct()).select(
        "dimension", "value", "period", "psi", "rag_status", "interpretation"
    )


def csi_by_characteristic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability index of model input characteristics per year."""
    split = _split(spark, data_dir, list(CSI_CHARACTERISTICS))
    cells = F.array(
        *[F.struct(F.lit(c).alias("characteristic"), F.col(c).cast("double").alias("_value")) for c in CSI_CHARACTERISTICS]
    )
    long = split.select("population", "period", F.inline(cells))
    names = spark.createDataFrame([(c,) for c in CSI_CHARACTERISTICS], "characteristic string")
    s = stability.psi_summary(long, "_value", group_cols=["characteristic"], groups=names)
    return s.select("characteristic", "period", F.col("psi").alias("csi"), "rag_status")


# ---------------------------------------------------------------- overrides


def _overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OVERRIDE_TABLE)


def override_log_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """One effective approved override per facility and observation date."""
    out = conform_overrides(_overrides(spark, data_dir), read_portfolio(spark, data_dir))
    return out.select(*KEYS, "override_id", "pd_model", "pd_final", "decided_at", "n_decisions", "in_portfolio")


def _matched(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current(spark, data_dir, ["predicted_pd", "default_12m"])
    return ovr.with_overrides(cur, effective_overrides(_overrides(spark, data_dir)))


def override_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rates and PDs of overridden against not overridden rows."""
    return ovr.override_summary(_matched(spark, data_dir))


def override_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overridden rows by direction of the override."""
    return ovr.override_direction(_matched(spark, data_dir))


def override_effect_on_pd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrimination and calibration of the PDs before and after overrides."""
    return ovr.override_effect(_matched(spark, data_dir))


def pd_challenger_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's PDs of 2024 against a challenger trained on the years before 2023."""
    return challenger.challenger_benchmark(_current_checkpointed(spark, data_dir, ["predicted_pd", "default_12m", *DIMENSIONS]))


def calibration_weak_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The widest parts of the portfolio whose observed default rate is far from the average PD."""
    return slices.calibration_weak_spots(_current(spark, data_dir, ["predicted_pd", "default_12m", *DIMENSIONS]))


def expected_loss_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected against realized credit loss per segment and year."""
    columns = ["segment", "predicted_pd", "default_12m", "predicted_lgd", "realized_lgd", *CCF_COLUMNS[2:]]
    return losses.expected_loss_backtest(_current(spark, data_dir, columns))


def portfolio_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each portfolio record, its validity period and what changed."""
    return version_history(read_portfolio(spark, data_dir))


def validation_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline metrics at every past quarter end, on the data known by then."""
    return metrics_history(read_portfolio(spark, data_dir))


# ---------------------------------------------------------------- rating grades


def rating_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of facilities between rating grades from one year to the next."""
    rows = read_portfolio(spark, data_dir).select(*KEYS, "loaded_at", "rating_grade")
    # Dealt by facility alone, the rows stay where they are for all further steps.
    return grades.rating_migration(current_portfolio(rows.repartition("facility_id"), ["rating_grade"]))


def long_run_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating grade's average PD against its mean yearly default rate."""
    return grades.long_run_default_rate(_current(spark, data_dir, ["rating_grade", "predicted_pd", "default_12m"]))


# ---------------------------------------------------------------- LGD

LGD_COLUMNS = ["segment", "default_12m", "predicted_lgd", "realized_lgd", "recovery_months"]


def _lgd_pop(spark: SparkSession, data_dir: str) -> DataFrame:
    return lgd.lgd_population(_current(spark, data_dir, LGD_COLUMNS))


def lgd_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaulted facilities with a realized LGD."""
    pop = _lgd_pop(spark, data_dir)
    return pop.select(*KEYS, normalize_text("segment").alias("segment"), "predicted_lgd", "realized_lgd", "recovery_months")


def lgd_accuracy_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """LGD bias, MAE, RMSE, correlation and grade."""
    return lgd.lgd_accuracy(_lgd_pop(spark, data_dir))


def lgd_accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against realized LGD per segment."""
    return lgd.lgd_by_segment(_lgd_pop(spark, data_dir))


def lgd_accuracy_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """LGD bias, error, correlation and grade for every value of each
    segmentation column, in one pass over the stacked values."""
    pop = lgd.lgd_population(_current(spark, data_dir, ["default_12m", "predicted_lgd", "realized_lgd", *DIMENSIONS]))
    stacked = disc.dimension_values(pop.select("predicted_lgd", "realized_lgd", *DIMENSIONS), DIMENSIONS)
    return lgd.lgd_accuracy(stacked.where(F.col("value").isNotNull()), group_cols=["dimension", "value"])


def lgd_backtest_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against realized LGD per recovery-period bucket."""
    return lgd.lgd_backtest_horizon(_lgd_pop(spark, data_dir))


def lgd_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against realized LGD per observation year."""
    return lgd.lgd_by_year(_lgd_pop(spark, data_dir))


def lgd_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realized LGD under recovery haircuts of 0 to 30%."""
    return lgd.lgd_stress_test(_lgd_pop(spark, data_dir))


def lgd_stress_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four LGD stress scenarios within each segment."""
    pop = _lgd_pop(spark, data_dir).withColumn("segment", normalize_text("segment"))
    return lgd.lgd_stress_test(pop, ["segment"])


def lgd_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute percentage error of predicted LGD."""
    return lgd.lgd_mape(_lgd_pop(spark, data_dir))


# ---------------------------------------------------------------- EAD / CCF

CCF_COLUMNS = ["segment", "default_12m", "credit_limit", "current_drawn", "predicted_ccf", "ead_realized"]


def _ccf_pop(spark: SparkSession, data_dir: str) -> DataFrame:
    return ead.ccf_population(_current(spark, data_dir, CCF_COLUMNS))


def ccf_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realized CCF and predicted and realized EAD of defaulted facilities."""
    pop = _ccf_pop(spark, data_dir)
    return pop.select(*KEYS, "segment", "undrawn", "predicted_ccf", "realized_ccf", "ead_predicted", "ead_realized")


def ccf_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """CCF bias, MAE, correlation and grade."""
    return ead.ccf_accuracy(_ccf_pop(spark, data_dir))


def ccf_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against realized CCF per segment."""
    return ead.ccf_by_segment(_ccf_pop(spark, data_dir))


def ead_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted against realized EAD and their ratio."""
    return ead.ead_accuracy(_ccf_pop(spark, data_dir))


def ead_accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted against realized EAD per segment."""
    pop = _ccf_pop(spark, data_dir).withColumn("segment", normalize_text("segment"))
    return ead.ead_accuracy(pop, ["segment"])


def ead_ccf_accuracy_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of CCF and EAD for every value of each segmentation column."""
    pop = ead.ccf_population(_current(spark, data_dir, list(dict.fromkeys([*CCF_COLUMNS, *DIMENSIONS]))))
    return ead.ead_ccf_accuracy(disc.dimension_values(pop, DIMENSIONS), ["dimension", "value"])


# ---------------------------------------------------------------- data quality


def dq_record_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, date range and periods of the delivered portfolio."""
    return quality.dq_record_summary(read_portfolio(spark, data_dir))


def dq_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of each numeric and date column."""
    return quality.dq_missing_values(read_portfolio(spark, data_dir))


def dq_missing_on_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing loss, recovery and exposure values on defaulted rows only."""
    return quality.dq_missing_on_defaults(read_portfolio(spark, data_dir), DEFAULT_ONLY_COLUMNS)


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating a facility and observation date."""
    return quality.dq_duplicates(read_portfolio(spark, data_dir))


def dq_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of every numeric measure column."""
    return quality.dq_quartiles(read_portfolio(spark, data_dir), MEASURE_COLUMNS)


def dq_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """PDs outside the interquartile fences."""
    return quality.dq_outliers(read_portfolio(spark, data_dir))


def dq_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """PDs outside the regulatory range."""
    return quality.dq_range_checks(read_portfolio(spark, data_dir))


# ---------------------------------------------------------------- runs and reports


def findings_log_path(spark: SparkSession) -> str:
    """The shared findings log, a table that full runs replace and module runs append to."""
    return f"{work_root(spark)}/validation/findings_log"


def reports_path(spark: SparkSession) -> str:
    """The shared folder of the report pack; each run replaces the sheets it has."""
    return f"{work_root(spark)}/reports"


def _run(spark: SparkSession, data_dir: str, name: str, modules=ALL_MODULES, as_of=None,
         columns: Columns = DEFAULT_COLUMNS) -> ValidationRun:
    overrides = _overrides(spark, data_dir) if "PD" in [m.upper() for m in modules] else None
    return run_validation(spark, read_portfolio(spark, data_dir), overrides, new_run_dir(spark, name), modules, as_of, columns=columns)


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed data-quality checks of the delivered portfolio, written as a table."""
    return _run(spark, data_dir, "dq_report", ["DQ"]).tables["dq_report"]


def validation_findings(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Findings of a full run; replaces the shared findings log."""
    run = _run(spark, data_dir, "validation_findings", as_of=as_of)
    replace_table(run.findings, findings_log_path(spark))
    return run.findings


def validate_portfolio(spark: SparkSession, portfolio: DataFrame, override_log: DataFrame | None, columns: Columns = DEFAULT_COLUMNS,
                       as_of=None) -> DataFrame:
    """Findings of a full run on any portfolio, whose ``columns`` may have other names.

    Writes the result tables and replaces the shared findings log.
    """
    run = run_validation(spark, portfolio, override_log, new_run_dir(spark, "validate_portfolio"), as_of=as_of, columns=columns)
    replace_table(run.findings, findings_log_path(spark))
    return run.findings


def _findings_only(spark: SparkSession, portfolio: DataFrame, as_of: dt.date) -> DataFrame:
    """The findings on ``portfolio``, computing no other result and logging nothing."""
    return run_validation(spark, portfolio, None, new_run_dir(spark, "findings"), as_of=as_of, only=FINDING_TABLES).findings


def findings_remediation_plan(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Severity level, timeline and due date of every finding."""
    return remediation_plan(_findings_only(spark, read_portfolio(spark, data_dir), as_of), as_of)


def findings_follow_up(spark: SparkSession, data_dir: str, previous_date: dt.date = dt.date(2024, 12, 31),
                       current_date: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Which findings are new, open or resolved between two dates, each judged on what had been loaded by then."""
    portfolio = read_portfolio(spark, data_dir)
    previous, current = (_findings_only(spark, known_at(portfolio, date), date) for date in (previous_date, current_date))
    return follow_up(previous, current)


def executive_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Headline metrics and finding counts of a full run."""
    return run_summary(spark, _run(spark, data_dir, "executive_summary", as_of=as_of))


def _module_run(spark: SparkSession, data_dir: str, module: str, as_of=None) -> DataFrame:
    run = _run(spark, data_dir, f"{module.lower()}_module_run", [module], as_of)
    append_table(run.findings, findings_log_path(spark))
    return run.findings


def dq_module_run(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Data-quality battery alone: writes its tables, appends and returns its findings."""
    return _module_run(spark, data_dir, "DQ", as_of)


def pd_module_run(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """PD battery alone: writes its tables, appends and returns its findings."""
    return _module_run(spark, data_dir, "PD", as_of)


def lgd_module_run(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """LGD battery alone: writes its tables, appends and returns its findings."""
    return _module_run(spark, data_dir, "LGD", as_of)


def ead_ccf_module_run(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """EAD/CCF battery alone: writes its tables, appends and returns its findings."""
    return _module_run(spark, data_dir, "EAD_CCF", as_of)


def full_validation_run(spark: SparkSession, data_dir: str, modules=ALL_MODULES, as_of=None,
                        columns: Columns = DEFAULT_COLUMNS) -> DataFrame:
    """All batteries, the findings log and the report pack; returns the manifest."""
    run = _run(spark, data_dir, "full_validation_run", modules, as_of, columns)
    replace_table(run.findings, findings_log_path(spark))
    return _report_pack(spark, run.tables, reports_path(spark))


def report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 result sheets of a full run as seven reports; returns the manifest."""
    run = _run(spark, data_dir, "report_pack")
    return _report_pack(spark, run.tables, reports_path(spark))


def export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the portfolio summary to the shared folder, in place of the earlier copy."""
    res = _export_table(portfolio_summary(spark, data_dir), f"{work_root(spark)}/exports/portfolio_summary")
    return export_result_frame(spark, res)


def validation_base_build(spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01") -> DataFrame:
    """The deduplicated validation base, written in place of the earlier copy."""
    return _replaced(validation_base(read_portfolio(spark, data_dir), cutoff), "validation_base")


def _replaced(df: DataFrame, name: str) -> DataFrame:
    """``df`` as the shared table ``name``, read back."""
    folder = f"{work_root(df.sparkSession)}/tables/{name}"
    replace_table(df, folder)
    return df.sparkSession.read.parquet(folder)


# ---------------------------------------------------------------- deliveries

VERSION_COLUMNS = ("updated_at", "origin", "record_no")


def version_order() -> list:
    """Newest version first: later time, then a delivery over the portfolio,
    then the larger delivery record number."""
    return [
        F.col("updated_at").desc(),
        F.when(F.col("origin") == "extract", 1).otherwise(0).desc(),
        F.col("record_no").desc(),
    ]


BASE_FIELDS = [n for n, _ in PORTFOLIO_FIELDS]


def _validated_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return ext.validate_extract(read_table(spark, data_dir, EXTRACT_TABLE))


def _parsed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed and validated delivery, written once: filters on it would otherwise repeat the parsing expressions."""
    return write_table(_validated_extract(spark, data_dir), new_run_dir(spark, "extract_validated"))


def portfolio_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated delivery rows; rejected lines go to a quarantine table.

    Both tables replace the previous delivery's below the shared work folder.
    """
    validated = _parsed_extract(spark, data_dir)
    _replaced(ext.quarantine(validated), "portfolio_extract_quarantine")
    return _replaced(ext.typed_rows(validated), "portfolio_extract_typed")


def extract_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected delivery lines per file and first failing column."""
    return ext.quarantine_summary(_parsed_extract(spark, data_dir))


def extract_dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The portfolio quality checks on a validated delivery, before merging it."""
    rows = ext.typed_rows(_parsed_extract(spark, data_dir))
    columns = [c if c != "loaded_at" else "received_at" for c in quality_missing_columns()]
    return quality.dq_report(
        quality.dq_missing_values(rows, columns),
        quality.dq_duplicates(rows),
        quality.dq_outliers(rows),
        quality.dq_range_checks(rows),
    )


def quality_missing_columns() -> list[str]:
    from creditval.config import MISSING_VALUE_COLUMNS

    return list(MISSING_VALUE_COLUMNS)


def portfolio_versions(current: DataFrame) -> DataFrame:
    """Current portfolio rows as versions of the stored base."""
    out = current.withColumns({c: normalize_text(c) for c in ("cohort_quarter", "segment", "industry", "region")})
    return out.select(
        *BASE_FIELDS,
        F.col("loaded_at").alias("updated_at"),
        F.lit("portfolio").alias("origin"),
        F.lit(None).cast("bigint").alias("record_no"),
    )


def extract_versions(typed: DataFrame) -> DataFrame:
    """Validated delivery rows as versions of the stored base."""
    return typed.select(
        *BASE_FIELDS,
        F.col("received_at").alias("updated_at"),
        F.lit("extract").alias("origin"),
        F.col("record_no"),
    )


def stored_base_path(spark: SparkSession, data_dir: str) -> str:
    """The stored base of a data folder.  It outlives the runs that merge into it."""
    return f"{work_root(spark)}/bases/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _merged_base(spark: SparkSession, data_dir: str, typed: DataFrame) -> DataFrame:
    """The stored base with the newest version of each key in the portfolio and the delivery ``typed``."""
    store = stored_base_path(spark, data_dir)
    cur = _current(spark, data_dir, [c for c in BASE_FIELDS if c not in KEYS] + ["loaded_at"])
    for versions in (portfolio_versions(cur), extract_versions(typed)):
        merged = merge_into_store(spark, store, versions, version_order(), VERSION_COLUMNS)
    return merged.select(*BASE_FIELDS, "updated_at", "origin")


def portfolio_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the portfolio and the validated delivery into the stored base in place;
    each key keeps its newest version, and what the base holds already is not written again."""
    return _merged_base(spark, data_dir, ext.typed_rows(_parsed_extract(spark, data_dir)))


def delivery_validation_cycle(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The reporting cycle: check a delivery, merge it into the stored base, validate the models on that base.

    Quality findings are about the delivery and never stop the cycle.  Bad lines go to the quarantine table;
    the report pack and the findings log are replaced.  A repeated run gives the same findings and leaves the base
    as it is.
    """
    typed = portfolio_extract_ingest(spark, data_dir)
    base = _merged_base(spark, data_dir, typed)
    run = run_validation(spark, typed, _overrides(spark, data_dir), new_run_dir(spark, "delivery_validation_cycle"), as_of=as_of,
                         columns=Columns(loaded_at="received_at"), current=base)
    replace_table(run.findings, findings_log_path(spark))
    _report_pack(spark, run.tables, reports_path(spark))
    return run.findings


# ---------------------------------------------------------------- streams


def portfolio_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered portfolio into a stored base that keeps, per
    facility and observation date, the row with the latest load."""
    run = new_run_dir(spark, "portfolio_stream_ingest")
    source = mon.read_stream(spark, data_dir, "loan_portfolio")
    mon.run_stream(source, mon.ingest_batch(spark, f"{run}/base"), f"{run}/checkpoint")
    return mon.stream_base(spark, f"{run}/base").select(*ALL_FIELDS)


def stream_calibration_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PD against observed default rate per observation quarter, kept up
    to date as portfolio rows and restatements stream in."""
    run = new_run_dir(spark, "stream_calibration_monitor")
    source = mon.read_stream(spark, data_dir, "loan_portfolio")
    mon.run_stream(source, mon.calibration_batch(spark, f"{run}/base", f"{run}/monitor"), f"{run}/checkpoint")
    return mon.read_monitor(spark, f"{run}/monitor").select("cohort_quarter", "n_obs", "n_labelled", "avg_pd", "observed_dr")


def stream_psi_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each quarter from 2022Q1 against the 2021 base, kept up to date."""
    run = new_run_dir(spark, "stream_psi_monitor")
    source = mon.read_stream(spark, data_dir, "loan_portfolio")
    mon.run_stream(source, mon.psi_batch(spark, f"{run}/base", f"{run}/monitor"), f"{run}/checkpoint")
    return mon.read_monitor(spark, f"{run}/monitor").select("period", "psi", "rag_status", "interpretation")


def stream_lgd_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against realized LGD per observation year, kept up to date
    as defaulted facilities and their recoveries stream in."""
    run = new_run_dir(spark, "stream_lgd_monitor")
    source = mon.read_stream(spark, data_dir, "loan_portfolio")
    mon.run_stream(source, mon.lgd_batch(spark, f"{run}/base", f"{run}/monitor"), f"{run}/checkpoint")
    return mon.read_monitor(spark, f"{run}/monitor").select("year", "n_defaults", "predicted_lgd", "realized_lgd", "bias")


def stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows, missing and out-of-range PDs and first-seen keys per load day."""
    run = new_run_dir(spark, "stream_dq_monitor")
    source = mon.read_stream(spark, data_dir, "loan_portfolio")
    mon.run_stream(source, mon.dq_batch(spark, run), f"{run}/checkpoint")
    return mon.dq_monitor_table(spark, run)


def stream_override_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override decisions and their mean PDs per month and decision, kept up to date."""
    run = new_run_dir(spark, "stream_override_monitor")
    source = mon.read_stream(spark, data_dir, OVERRIDE_TABLE)
    mon.run_stream(source, mon.override_batch(spark, f"{run}/log", f"{run}/monitor"), f"{run}/checkpoint")
    return mon.read_monitor(spark, f"{run}/monitor").select(
        "decision_month", "decision", "n_decisions", "n_pairs", "avg_pd_model", "avg_pd_final"
    )


# ---------------------------------------------------------------- grading


def rag_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline metrics of the whole portfolio and of each segment, each
    graded red, amber or green by its own rule: AUC higher-is-better, the
    calibration bias by absolute value, the missing-PD share lower-is-better."""
    return graded_metrics(_current_checkpointed(spark, data_dir, ["segment", "predicted_pd", "default_12m"]))


# ---------------------------------------------------------------- approximate and model fits


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC overall and per segment within 0.0005, from score cells that split where they are crowded."""
    cur = _current(spark, data_dir, ["segment", "predicted_pd", "default_12m"])
    return approx.approx_auc_overall_and_segments(cur)


def approx_calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """PD decile calibration with sketch cut points and exact bin columns."""
    cur = _current_checkpointed(spark, data_dir, ["predicted_pd", "default_12m"])
    return approx.approx_calibration_deciles(cur).orderBy("decile")


def approx_dq_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles of every measure column and the PD outliers they imply."""
    raw = read_portfolio(spark, data_dir).select(*MEASURE_COLUMNS)
    return approx.approx_quartiles(raw, MEASURE_COLUMNS)


def pd_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of default on predicted PD with its concordance."""
    cur = _current_checkpointed(spark, data_dir, ["predicted_pd", "default_12m"])
    return fits.pd_logistic_fit(cur)


def pd_recalibration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment logistic recalibration of PD and the recalibrated mean PD."""
    cur = _current_checkpointed(spark, data_dir, ["segment", "predicted_pd", "default_12m"])
    return fits.pd_recalibration_fit(cur)
