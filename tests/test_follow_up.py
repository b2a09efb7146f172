"""Findings over time, other column names, the reporting cycle and the history of metrics."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from dataclasses import fields

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditval.config import Columns
from creditval.operators.challenger import fit_challenger
from creditval.operators.grades import long_run_default_rate, rating_migration
from creditval.plans import jobs
from creditval.plans.follow_up import follow_up, known_at, remediation_plan
from creditval.plans.metrics_history import metrics_history
from creditval.plans.runs import run_summary, run_validation
from creditval.sources.portfolio import read_portfolio

AS_OF = dt.date(2025, 12, 31)
FINDING = "finding_id string, module string, test_name string, segment string, severity int, metric_value double, rag_status string, recommendation string"


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_findings_are_new_open_or_resolved(spark):
    a, b, c = (("F001", "PD", name, "OVERALL", 2, value, "RED", "Check") for name, value in (("AUC", 0.5), ("PSI", 0.3), ("Bias", 2.0)))
    before, now = spark.createDataFrame([a, b], FINDING), spark.createDataFrame([("F001", *b[1:5], 0.2, "AMBER", "Check"), c], FINDING)
    assert rows(follow_up(before, now)) == [
        ("PD", "AUC", "OVERALL", "RESOLVED", 0.5, None, "RED", None), ("PD", "Bias", "OVERALL", "NEW", None, 2.0, None, "RED"),
        ("PD", "PSI", "OVERALL", "OPEN", 0.3, 0.2, "RED", "AMBER"),
    ]


def test_deadlines_end_with_shorter_months(spark):
    found = spark.createDataFrame([(f"F{s}", "PD", "AUC", "OVERALL", s, 0.5, "RED", "Check") for s in range(1, 6)], FINDING)
    due = {r.severity: (r.severity_level, r.due_date) for r in remediation_plan(found, dt.date(2025, 8, 31)).collect()}
    assert due == {1: ("Critical", dt.date(2025, 8, 31)), 2: ("High", dt.date(2025, 11, 30)), 3: ("Medium", dt.date(2026, 2, 28)), 4: ("Low", None), 5: ("Note", None)}


def test_later_loads_are_not_known(spark):
    loads = spark.sql("SELECT timestamp '2024-12-31 23:59:59Z' AS loaded_at, 1 AS x UNION ALL SELECT timestamp '2025-01-01 00:00:00Z', 2")
    assert [r.x for r in known_at(loads, dt.date(2024, 12, 31)).collect()] == [1]


def test_follow_up_of_equal_dates_is_open(spark, folder):
    found = jobs.findings_follow_up(spark, folder, AS_OF, AS_OF).collect()
    assert found and all(r.status == "OPEN" and (r.previous_value, r.previous_rag) == (r.current_value, r.current_rag) for r in found)


def test_findings_use_the_names_of_the_caller(spark, folder):
    """Columns named and ordered otherwise change no finding, nor its number, but for the names in it."""
    portfolio = read_portfolio(spark, folder)
    names = {c: f"{chr(122 - i)}_{c}" for i, c in enumerate(portfolio.columns)}  # sorts the other way round
    renamed = portfolio.select(*[F.col(c).alias(names[c]) for c in reversed(portfolio.columns)])
    columns = Columns(**{f.name: names[f.default] for f in fields(Columns)})
    log = jobs.read_table(spark, folder, "override_log")
    want = jobs.validate_portfolio(spark, portfolio, log, as_of=AS_OF).collect()
    got = jobs.validate_portfolio(spark, renamed, log, columns, AS_OF).collect()

    def other(text: str) -> str:
        return " ".join(names.get(word, word) for word in text.split(" "))

    assert [tuple(r) for r in got] == [
        (*r[:3], other(r.segment) if r.test_name == "Missing Values" else r.segment, *r[4:9], other(r.finding_text), *r[10:]) for r in want
    ]
    assert spark.read.parquet(jobs.findings_log_path(spark)).count() == len(got)  # the last run's findings alone


def files(folder: str) -> dict:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_a_repeated_cycle_changes_nothing(spark, folder):
    first = rows(jobs.delivery_validation_cycle(spark, folder, AS_OF))
    base = jobs.stored_base_path(spark, folder).removeprefix("file:")
    stored = files(base)
    assert rows(jobs.delivery_validation_cycle(spark, folder, AS_OF)) == first
    assert stored and files(base) == stored
    assert any("received_at" not in r[9] for r in first)


def test_grades_of_consecutive_years(spark):
    day = dt.date
    seen = [(1, day(2021, 3, 31), 3), (1, day(2021, 6, 30), 4), (1, day(2021, 9, 30), None), (1, day(2022, 1, 31), 4), (1, day(2024, 1, 31), 5),
            (2, day(2021, 1, 31), 4), (2, day(2022, 1, 31), 2), (3, day(2022, 1, 31), None)]
    moves = rating_migration(spark.createDataFrame(seen, "facility_id long, obs_date date, rating_grade int"))
    assert rows(moves) == [(2021, 4, 2, 1, 50.0), (2021, 4, 4, 1, 50.0)]


def test_each_year_weighs_the_same(spark):
    loans = [(7, dt.date(2021, 1, 31), 0.2, int(i < 1)) for i in range(10)] + [(7, dt.date(2022, 1, 31), None, int(i < 30)) for i in range(100)]
    found = long_run_default_rate(spark.createDataFrame([*loans, (8, dt.date(2021, 1, 31), 0.1, None)], "rating_grade int, obs_date date, predicted_pd double, default_12m int"))
    (r,) = found.collect()
    assert (r.n_years, r.n_obs, r.n_defaults, r.rag_status) == (2, 110, 31, "GREEN")
    assert (r.long_run_dr_pct, r.predicted_pd_pct) == (pytest.approx(20), pytest.approx(20))


def test_last_snapshot_is_the_summary_of_today(spark, folder):
    portfolio = read_portfolio(spark, folder)
    history = metrics_history(portfolio).collect()
    ends = sorted({r.as_of for r in history})
    assert ends[0] == dt.date(2019, 3, 31) and len(history) == 7 * len(ends) and len(ends) == 4 * (ends[-1].year - 2019) + (ends[-1].month // 3)
    for date in (ends[9], ends[-1]):
        run = run_validation(spark, known_at(portfolio, date), None, f"{tempfile.mkdtemp(prefix='run-')}/run", ["PD", "LGD", "EAD_CCF"], date)
        want = {(r.module, r.metric_name): (r.metric_value, r.n_observations, r.rag_status) for r in run_summary(spark, run).collect() if r.module != "FINDINGS"}
        got = {(r.module, r.metric_name): (r.metric_value, r.n_observations, r.rag_status) for r in history if r.as_of == date}
        assert got.keys() == want.keys()
        for key, (value, n, rag) in want.items():
            assert got[key] == (pytest.approx(value), n, rag)


def test_summary_names_each_headline_metric(spark, folder):
    run = run_validation(spark, read_portfolio(spark, folder), None, f"{tempfile.mkdtemp(prefix='run-')}/run", as_of=AS_OF)
    got = {(r.module, r.metric_name): (r.metric_value, r.n_observations, r.rag_status) for r in run_summary(spark, run).collect()}
    auc, bias, ead = (run.tables[t].first() for t in ("auc_overall", "calibration_overall", "ead_accuracy"))
    found = [r.rag_status for r in run.findings.collect()]
    assert got["PD", "Gini"] == (auc.gini, auc.n_obs, auc.rag_status)
    assert got["PD", "Default_Rate_Pct"] == (bias.observed_dr_pct, bias.n_total, None)
    assert got["EAD_CCF", "EAD_Ratio"] == (ead.ead_ratio, ead.n_defaults, None)
    assert [got["FINDINGS", f"Findings_{g}"][:2] for g in ("RED", "AMBER", "GREEN")] == [(found.count(g), len(found)) for g in ("RED", "AMBER", "GREEN")]


def test_challenger_is_at_the_minimum(spark):
    """At the minimum the gradient is zero: for each value, expected less observed defaults cancel its weight."""
    rng = np.random.default_rng(2)
    loans = [(str(s), None if g > 2 else int(g), int(d)) for s, g, d in zip(rng.choice(["a", "B ", "c"], 400), rng.integers(0, 4, 400), rng.random(400) < 0.2, strict=True)]
    df = spark.createDataFrame(loans, "segment string, rating_grade int, default_12m int")
    found = fit_challenger(df, ["segment", "rating_grade"])
    scored = df.withColumn("pd", found.pd()).toPandas()
    gap = scored["pd"] - scored["default_12m"]
    assert gap.sum() == pytest.approx(0, abs=1e-6)
    for value, weight in found.weights["segment"].items():
        assert gap[scored["segment"].str.strip().str.upper() == value].sum() + weight == pytest.approx(0, abs=1e-6)
    assert gap[scored["rating_grade"].isna()].sum() + found.weights["rating_grade"][None] == pytest.approx(0, abs=1e-6)
    unseen = spark.createDataFrame([("new", 9)], "segment string, rating_grade int").select(found.pd()).first()[0]
    assert unseen == pytest.approx(1 / (1 + np.exp(-found.intercept)))
    assert fit_challenger(df.where("default_12m = 0"), ["segment"]) is None
