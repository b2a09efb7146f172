"""Validation runs: the data-quality, PD, LGD and EAD/CCF batteries end to end.

A run deduplicates the portfolio once and writes that current portfolio as a
table in the run folder; every model check then scans only the columns it
needs from that table.  Each result table is written to the run folder and
read back, so the findings log, the executive summary and the report pack
reuse the small written tables instead of recomputing their plans, and a
lost executor costs at most the step it was running.  Tables that do not need
one another are computed side by side, so that the last tasks of one do not
leave the cluster idle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditval.config import (
    DEFAULT_COLUMNS,
    DEFAULT_THRESHOLDS,
    PORTFOLIO_FIELDS,
    Columns,
    Thresholds,
)
from creditval.operators import calibration as cal
from creditval.operators import discrimination as disc
from creditval.operators import ead, lgd, quality, stability
from creditval.operators import overrides as ovr
from creditval.plans.findings import DATA_QUALITY, EAD_CCF, LGD, PD, Wording, findings_log
from creditval.plans.summary import executive_summary
from creditval.session import checkpoint_root
from creditval.sources.overrides import effective_overrides
from creditval.sources.portfolio import bind_columns, current_portfolio
from creditval.sources.sinks import write_table

DQ = "DQ"
ALL_MODULES = (DQ, "PD", "LGD", "EAD_CCF")
FINDING_MODULES = {DQ: DATA_QUALITY, "PD": PD, "LGD": LGD, "EAD_CCF": EAD_CCF}

# So many result tables are computed at the same time.
TABLES_AT_ONCE = 4

# Result tables each module writes, in order.
MODULE_TABLES = {
    DQ: ("dq_record_summary", "dq_missing_values", "dq_duplicates", "dq_outliers", "dq_range_checks", "dq_report"),
    "PD": ("auc_overall", "auc_by_segment", "calibration_deciles", "calibration_overall", "calibration_by_segment",
           "psi_summary", "override_summary", "override_direction"),
    "LGD": ("lgd_accuracy_overall", "lgd_accuracy_by_segment", "lgd_backtest_horizon", "lgd_by_year", "lgd_stress_test"),
    "EAD_CCF": ("ccf_accuracy", "ccf_by_segment", "ead_accuracy"),
}


@dataclass
class ValidationRun:
    """Result tables of a run (written and read back) and its findings."""

    run_dir: str
    as_of: dt.date
    tables: dict[str, DataFrame] = field(default_factory=dict)
    findings: DataFrame | None = None


def latest_load_date(portfolio: DataFrame, loaded_at: str = "loaded_at") -> dt.date:
    """UTC date of the latest load: the date a run's data is as of."""
    value = portfolio.agg(F.max(F.to_date(loaded_at)).alias("d")).first()["d"]
    return value or dt.date.today()


def _normalize_modules(modules: Sequence[str]) -> list[str]:
    wanted = [m.strip().upper() for m in modules]
    unknown = [m for m in wanted if m not in ALL_MODULES]
    if unknown:
        raise ValueError(f"unknown modules {unknown}; choose from {list(ALL_MODULES)}")
    return [m for m in ALL_MODULES if m in wanted]


def run_validation(
    spark: SparkSession,
    portfolio: DataFrame,
    override_log: DataFrame | None,
    run_dir: str,
    modules: Sequence[str] = ALL_MODULES,
    as_of: dt.date | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    base_year: int = 2021,
    duplicate_keys: Sequence[str] = ("facility_id", "obs_date"),
    columns: Columns = DEFAULT_COLUMNS,
    current: DataFrame | None = None,
    only: Sequence[str] | None = None,
) -> ValidationRun:
    """Run the chosen batteries on one delivered portfolio.

    Data quality runs first, on the portfolio as delivered; its failures
    never stop the run.  The model batteries run on the current portfolio, or on
    the table ``current`` if the base to validate is stored already.
    ``columns`` names the portfolio's columns where they differ from the
    default; result tables use the default names, findings the caller's.
    ``only`` limits the run to some result tables.
    """
    portfolio = bind_columns(portfolio, columns)
    mods = _normalize_modules(modules)
    run = ValidationRun(run_dir=run_dir.rstrip("/"), as_of=as_of or latest_load_date(portfolio))

    def write(name: str, result: Callable[..., DataFrame], *args, **options) -> DataFrame:
        return write_table(result(*args, **options), f"{run.run_dir}/tables/{name}")

    checkpoint_root(spark)
    in_thread = inheritable_thread_target(spark)(write)
    started: dict[str, Future[DataFrame]] = {}
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        def keep(name: str, *step, **options) -> None:
            if only is None or name in only:
                started[name] = pool.submit(in_thread, name, *step, **options)

        if DQ in mods:
            keep("dq_record_summary", quality.dq_record_summary, portfolio, thresholds=thresholds)
            keep("dq_missing_values", quality.dq_missing_values, portfolio, thresholds=thresholds)
            keep("dq_duplicates", quality.dq_duplicates, portfolio, duplicate_keys, thresholds)
            keep("dq_outliers", quality.dq_outliers, portfolio, thresholds=thresholds)
            keep("dq_range_checks", quality.dq_range_checks, portfolio, thresholds=thresholds)

        if mods != [DQ]:
            cur = current
            if cur is None:
                names = [n for n, _ in PORTFOLIO_FIELDS if n not in ("facility_id", "obs_date")]
                cur = write_table(current_portfolio(portfolio, names), f"{run.run_dir}/current_portfolio")

            if "PD" in mods:
                keep("auc_overall", disc.auc_overall, cur, thresholds=thresholds)
                keep("auc_by_segment", disc.auc_by_segment, cur, thresholds=thresholds)
                keep("calibration_deciles", cal.calibration_deciles, cur)
                keep("calibration_overall", cal.calibration_overall, cur, thresholds=thresholds)
                keep("calibration_by_segment", cal.calibration_by_segment, cur)
                keep("psi_summary", stability.psi_summary, stability.period_split(cur, base_year=base_year), thresholds=thresholds)
                if override_log is not None:
                    matched = ovr.with_overrides(cur, effective_overrides(override_log))
                    keep("override_summary", ovr.override_summary, matched)
                    keep("override_direction", ovr.override_direction, matched)

            if "LGD" in mods:
                pop = lgd.lgd_population(cur)
                keep("lgd_accuracy_overall", lgd.lgd_accuracy, pop, thresholds=thresholds)
                keep("lgd_accuracy_by_segment", lgd.lgd_by_segment, pop)
                keep("lgd_backtest_horizon", lgd.lgd_backtest_horizon, pop)
                keep("lgd_by_year", lgd.lgd_by_year, pop)
                keep("lgd_stress_test", lgd.lgd_stress_test, pop)

            if "EAD_CCF" in mods:
                pop = ead.ccf_population(cur, thresholds=thresholds)
                keep("ccf_accuracy", ead.ccf_accuracy, pop, thresholds=thresholds)
                keep("ccf_by_segment", ead.ccf_by_segment, pop)
                keep("ead_accuracy", ead.ead_accuracy, pop)

    run.tables.update({name: table.result() for name, table in started.items()})
    checks = ("dq_missing_values", "dq_duplicates", "dq_outliers", "dq_range_checks")
    if (only is None or "dq_report" in only) and all(c in run.tables for c in checks):
        run.tables["dq_report"] = write("dq_report", quality.dq_report, *[run.tables[c] for c in checks], duplicate_keys, thresholds.iqr_multiplier)

    wording = Wording(duplicate_keys, columns.other_names)
    run.findings = write_table(
        findings_log(spark, run.tables, run.as_of, [FINDING_MODULES[m] for m in mods], thresholds, wording), f"{run.run_dir}/tables/validation_findings"
    )
    run.tables["validation_findings"] = run.findings
    return run


def run_summary(spark: SparkSession, run: ValidationRun) -> DataFrame:
    """Executive summary of a finished run."""
    return executive_summary(spark, run.tables, run.findings, run.as_of)
