"""Whole validation runs: other column names, the report manifest and module runs."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from creditval.config import Columns
from creditval.operators import calibration, stability
from creditval.plans import jobs
from creditval.plans.reports import REPORT_LAYOUT, report_pack
from creditval.plans.runs import run_validation
from creditval.sources.portfolio import read_portfolio

AS_OF = dt.date(2026, 1, 31)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def full_run(spark, folder):
    log = jobs.read_table(spark, folder, "override_log")
    return run_validation(spark, read_portfolio(spark, folder), log, f"{tempfile.mkdtemp(prefix='run-')}/run", as_of=AS_OF)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_other_column_names_give_the_same_tables(spark, folder, full_run):
    names = {"predicted_pd": "pd_12m", "facility_id": "loan", "default_12m": "bad", "segment": "book"}
    portfolio = read_portfolio(spark, folder).withColumnsRenamed(names).withColumn("segment", F.lit("not the segment"))
    columns = Columns(pd="pd_12m", facility_id="loan", default="bad", segment="book")
    run = run_validation(spark, portfolio, None, f"{tempfile.mkdtemp(prefix='run-')}/run", ["PD"], AS_OF, columns=columns)
    for table in ("auc_by_segment", "calibration_overall", "psi_summary"):
        got, expected = rows(run.tables[table]), rows(full_run.tables[table])
        assert [len(r) for r in got] == [len(r) for r in expected]
        for a, b in zip(got, expected, strict=True):
            assert a == pytest.approx(b)


def test_module_runs_find_what_a_full_run_finds(spark, folder, full_run):
    columns = [c for c in full_run.findings.columns if c != "finding_id"]
    separate = [jobs._module_run(spark, folder, m, AS_OF).select(columns) for m in ("DQ", "PD", "LGD", "EAD_CCF")]
    assert rows(full_run.findings.select(columns)) == sorted((r for part in separate for r in rows(part)), key=repr)


def test_report_pack_writes_every_sheet_and_skips_missing_ones(spark, full_run):
    out = tempfile.mkdtemp(prefix="reports-")
    tables = {k: v for k, v in full_run.tables.items() if k != "override_summary"}
    manifest = report_pack(spark, tables, out).collect()
    assert [(r.report, r.sheet) for r in manifest] == [layout[:2] for layout in REPORT_LAYOUT]
    for r, (_, _, table) in zip(manifest, REPORT_LAYOUT, strict=True):
        if table == "override_summary" or tables[table].isEmpty():
            assert (r.n_rows, r.status) == (0, "skipped")
        else:
            sheet = spark.read.parquet(f"{out}/{r.report}/{r.sheet}")
            assert sheet.columns == tables[table].columns and rows(sheet) == rows(tables[table])
            assert (r.n_rows, r.status) == (sheet.count(), "written")


def test_hosmer_lemeshow_statistic(spark):
    # Three bins of 100 loans: expected 10, 20 and 40 defaults, observed 13, 20 and 34.
    loans = [(p, int(i < n)) for p, n in ((0.1, 13), (0.2, 20), (0.4, 34)) for i in range(100)]
    r = calibration.hosmer_lemeshow(spark.createDataFrame(loans, "predicted_pd double, default_12m int"), k=3).first()
    assert (r.n_bins, r.df) == (3, 1)
    assert r.hl_statistic == pytest.approx(9 / 9 + 36 / 24)
    assert r.p_value == pytest.approx(0.113846, abs=1e-6)


def test_stability_bins_rows_before_it_groups_them(spark):
    # Base: 1 to 100, ten per bin.  Later year: 50 values in the first bin, 50 above all.
    base = [("base", "2021", float(v)) for v in range(1, 101)]
    later = [("comparison", "2022", v) for v in [1.0] * 50 + [500.0] * 50]
    split = spark.createDataFrame(base + later, "population string, period string, predicted_pd double")
    shares = {r.score_bin: (r.base_pct, r.comp_pct) for r in stability.psi_detail(split).collect()}
    n = {b: sum(v * 10 // 101 == b for v in range(1, 101)) / 100 for b in range(10)}
    assert shares == {b: (pytest.approx(n[b]), 0.5 if b in (0, 9) else 0.0001) for b in range(10)}
    grouped = stability.psi_detail(split.withColumn("g", F.lit(None).cast("string")), group_cols=["g"])
    assert {r.score_bin: (r.base_pct, r.comp_pct) for r in grouped.collect()} == shares
