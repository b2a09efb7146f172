"""Hand-computed cases for the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from creditval.config import Thresholds
from creditval.functions.chi2 import chi2_upper_tail
from creditval.functions.grading import ABSOLUTE, HIGHER, LOWER, rag_status
from creditval.operators import calibration as cal
from creditval.operators import discrimination as disc
from creditval.operators import ead, lgd, quality, stability
from creditval.operators import overrides as ovr
from creditval.operators import ranking
from creditval.plans.findings import findings_log


def scores(spark, pairs, segment="A"):
    return spark.createDataFrame([(segment, s, d) for s, d in pairs], "segment string, predicted_pd double, default_12m int")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


# ---------------------------------------------------------------- AUC


def test_auc_with_a_tie(spark):
    r = one(disc.auc_overall(scores(spark, [(0.1, 0), (0.2, 0), (0.2, 1), (0.3, 0), (0.4, 1)])))
    assert r.auc == pytest.approx(0.75) and r.gini == pytest.approx(0.5)
    assert (r.n_obs, r.n_defaults) == (5, 2)


def test_auc_inverted_score_is_oriented(spark):
    r = one(disc.auc_overall(scores(spark, [(0.1, 1), (0.2, 1), (0.2, 0), (0.3, 1), (0.4, 0)])))
    assert r.auc_raw == pytest.approx(0.25) and r.auc == pytest.approx(0.75)


def test_auc_below_half_when_defaults_score_higher_on_average(spark):
    r = one(disc.auc_overall(scores(spark, [(0.01, 1), (0.02, 1), (0.9, 1), (0.1, 0), (0.2, 0)])))
    assert r.auc == pytest.approx(1 / 3) and r.auc_raw == pytest.approx(1 / 3)


def test_auc_one_class_is_not_graded(spark):
    r = one(disc.auc_overall(scores(spark, [(0.1, 0), (0.2, 0), (None, 1), (0.3, None)])))
    assert r.auc is None and r.auc_raw is None and r.gini is None and r.rag_status == "N/A"
    assert r.n_obs == 2


def test_auc_by_segment_drops_null_segment_and_trims(spark):
    df = spark.createDataFrame(
        [(" sme", 0.1, 0), ("SME ", 0.2, 1), (None, 0.3, 1), ("RETAIL", 0.5, 0), ("RETAIL", 0.4, 1)],
        "segment string, predicted_pd double, default_12m int",
    )
    rows = {r.segment: r for r in disc.auc_by_segment(df).collect()}
    assert set(rows) == {"SME", "RETAIL"}
    assert rows["SME"].auc == pytest.approx(1.0)


def brute_force_auc(pairs):
    pos = [s for s, d in pairs if d == 1]
    neg = [s for s, d in pairs if d == 0]
    conc = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return conc / (len(pos) * len(neg))


@pytest.fixture
def many_ranges(spark):
    """Keep all ranges of a shuffle apart, however small they are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, "true")


def test_auc_matches_pair_counting_over_several_ranges(spark, many_ranges):
    # Many distinct and tied scores, split into several ranges.
    pairs = [((i * 37) % 101 / 100.0, 1 if (i * 7) % 5 == 0 else 0) for i in range(400)]
    df = scores(spark, pairs)
    hist = df.groupBy("predicted_pd").agg(
        F.sum(F.when(F.col("default_12m") == 1, 1).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col("default_12m") == 1, 0).otherwise(1)).alias("_neg"),
    )
    cum = ranking.cumulative_counts(hist, [], "predicted_pd", ["_neg"])
    conc = sum(r["_pos"] * (r["_neg_below"] + r["_neg"] / 2) for r in cum.collect())
    pos = sum(1 for _, d in pairs if d == 1)
    raw = conc / (pos * (len(pairs) - pos))
    assert raw == pytest.approx(brute_force_auc(pairs))
    assert one(disc.auc_overall(df)).auc_raw == pytest.approx(brute_force_auc(pairs))


def test_cumulative_counts_over_several_ranges(spark, many_ranges):
    rows = [(g, float(v), 1 + (v % 3)) for g in ("x", "y", None) for v in range(0, 90, 1 if g == "x" else 7)]
    hist = spark.createDataFrame(rows, "g string, v double, c long")
    got = {(r.g, r.v): (r.c_below, r.c_total) for r in ranking.cumulative_counts(hist, ["g"], "v", ["c"]).collect()}
    assert got == {
        (g, v): (sum(c for h, w, c in rows if h == g and w < v), sum(c for h, _, c in rows if h == g)) for g, v, _ in rows
    }


# ---------------------------------------------------------------- bins and quantiles


def test_rank_groups_ties_share_a_bin(spark):
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate([1, 2, 2, 2, 3, 4, None])], "id int, v double")
    got = {r.id: r.bin for r in ranking.rank_groups(df, "v", 3).collect()}
    assert [got[i] for i in range(7)] == [0, 1, 1, 1, 2, 2, None]


def test_rank_groups_with_groups_and_ranges(spark, many_ranges):
    data = [("a", float(v)) for v in [1, 2, 2, 2, 3, 4]] + [("b", float(v)) for v in range(10)]
    df = spark.createDataFrame(data, "g string, v double")
    got = sorted((r.g, r.v, r.bin) for r in ranking.rank_groups(df, "v", 3, ["g"]).collect())
    a = [b for g, _, b in got if g == "a"]
    assert a == [0, 1, 1, 1, 2, 2]
    b = [b for g, _, b in got if g == "b"]
    assert b == [math.floor((i + 1) * 3 / 11) for i in range(10)]


def test_rank_groups_with_very_many_bins(spark):
    df = spark.range(30_000).select(F.col("id").cast("double").alias("v"))
    wrong = ranking.rank_groups(df, "v", 20_000).where(F.col("bin") != F.floor((F.col("v") + 1) * 20_000 / 30_001))
    assert wrong.count() == 0


def test_exact_quartiles_use_averaged_definition(spark):
    df = spark.createDataFrame([(float(i * i),) for i in range(1, 9)] + [(None,), (float("nan"),)], "x double")
    r = one(quality.dq_quartiles(df, ["x"]))
    assert (r.q1, r.q3) == (6.5, 42.5)


def test_quartiles_of_empty_column_are_null(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "x double, y double")
    rows = {r.variable: r for r in quality.dq_quartiles(df, ["x", "y"]).collect()}
    assert rows["x"].q1 is None and rows["y"].q1 == 1.0


def test_calibration_deciles_sum_to_rows(spark):
    pairs = [(round(i / 1000, 3), i % 2) for i in range(250)] + [(None, 1)]
    out = cal.calibration_deciles(scores(spark, pairs)).collect()
    assert sum(r.n_obs for r in out) == 250
    assert sorted(r.decile for r in out) == list(range(10))


# ---------------------------------------------------------------- stability


def split_frame(spark, base, comp):
    rows = [(dt.date(2021, 6, 30), v) for v in base] + [(dt.date(2022, 6, 30), v) for v in comp]
    return stability.period_split(spark.createDataFrame(rows, "obs_date date, predicted_pd double"))


def test_psi_disjoint_populations(spark):
    sp = split_frame(spark, [float(i) for i in range(1, 101)], [float(i) for i in range(101, 201)])
    base = one(stability.psi_summary(sp, binning="base"))
    ind = one(stability.psi_summary(sp, binning="independent"))
    assert base.psi == pytest.approx(8.2831, abs=1e-4) and base.rag_status == "RED"
    assert ind.psi == 0.0 and ind.rag_status == "GREEN"


def test_psi_small_base_gives_guard_row(spark):
    sp = split_frame(spark, [float(i) for i in range(99)], [float(i) for i in range(200)])
    r = one(stability.psi_summary(sp))
    assert (r.period, r.psi, r.rag_status, r.interpretation) == ("N/A", None, "N/A", "Insufficient base data")
    assert stability.psi_detail(sp).count() == 0


def test_psi_against_itself_is_zero_and_nulls_form_a_bin(spark):
    vals = [float(i % 37) for i in range(300)] + [None] * 12
    sp = split_frame(spark, vals, vals)
    assert one(stability.psi_summary(sp)).psi == 0.0
    bins = {r.score_bin for r in stability.psi_detail(sp).collect()}
    assert None in bins


def test_psi_by_group_guards_each_group(spark):
    rows = [("BIG", dt.date(2021, 3, 31), float(i % 50)) for i in range(150)]
    rows += [("BIG", dt.date(2023, 3, 31), float(i % 50) + 10) for i in range(150)]
    rows += [("SMALL", dt.date(2021, 3, 31), 1.0)] * 5 + [("SMALL", dt.date(2023, 3, 31), 2.0)] * 5
    sp = stability.period_split(spark.createDataFrame(rows, "segment string, obs_date date, predicted_pd double"))
    out = {(r.segment, r.period): r for r in stability.psi_summary(sp, group_cols=["segment"]).collect()}
    assert out[("SMALL", "N/A")].interpretation == "Insufficient base data"
    assert out[("BIG", "2023")].psi > 0.25


# ---------------------------------------------------------------- data quality


def test_duplicates_treat_null_keys_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "facility_id int, obs_date int")
    r = one(quality.dq_duplicates(df))
    assert (r.n_total, r.n_unique, r.n_dupes, r.result) == (3, 2, 1, "FAIL")
    assert r.dupe_pct == pytest.approx(100 / 3)
    f = one(findings_log(spark, {"dq_duplicates": quality.dq_duplicates(df)}, dt.date(2026, 1, 31), ["DATA_QUALITY"]))
    assert (f.severity, f.rag_status, f.finding_id) == (2, "AMBER", "F001")
    assert f.finding_text == "1 duplicates on keys facility_id obs_date"


def test_missing_shares_grades_and_findings(spark):
    counts = [1, 2, 5, 6, 20, 21]
    cols = [f"c{i}" for i in range(len(counts))]
    rows = [tuple(None if r < n else 1.0 for n in counts) for r in range(100)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    res = quality.dq_missing_values(df, cols)
    grades = {r.variable: r.result for r in res.collect()}
    assert [grades[c] for c in cols] == ["PASS", "WARNING", "WARNING", "FAIL", "FAIL", "FAIL"]
    f = findings_log(spark, {"dq_missing_values": res}, dt.date(2026, 1, 31), ["DATA_QUALITY"]).collect()
    assert [(r.segment, r.rag_status, r.severity) for r in f] == [("c3", "AMBER", 3), ("c4", "AMBER", 3), ("c5", "RED", 2)]
    assert f[2].finding_text == "Variable c5 has 21.0% missing" and f[2].metric_value == 21.0


def test_pd_range_ignores_null_and_nan(spark):
    df = spark.createDataFrame([(v,) for v in [0.0002, 0.0003, 1.0, 1.01, None, float("nan")]], "predicted_pd double")
    r = one(quality.dq_range_checks(df))
    assert (r.n_checked, r.n_violations, r.result) == (4, 2, "FAIL")


def test_outliers_never_count_null(spark):
    vals = [0.01] * 50 + [0.02] * 50 + [5.0, None, float("nan")]
    r = one(quality.dq_outliers(spark.createDataFrame([(v,) for v in vals], "predicted_pd double")))
    assert (r.n_valid, r.n_outliers) == (101, 1)


# ---------------------------------------------------------------- LGD and EAD


def test_recovery_buckets(spark):
    rows = [(1, 0.5, 0.4, m) for m in [None, 12, 13, 24, 36, 37]]
    df = spark.createDataFrame(rows, "default_12m int, realized_lgd double, predicted_lgd double, recovery_months int")
    got = {r.recovery_bucket: r.n_defaults for r in lgd.lgd_backtest_horizon(df).collect()}
    assert got == {"Unknown": 1, "0-12 months": 1, "13-24 months": 2, "25-36 months": 1, "36+ months": 1}


def test_stress_rises_with_haircut_and_constant_prediction_has_no_correlation(spark):
    rows = [(1, r, 0.4) for r in [0.1, 0.5, 0.9, -0.2, 1.3]]
    pop = spark.createDataFrame(rows, "default_12m int, realized_lgd double, predicted_lgd double")
    stressed = [r.lgd_pct for r in lgd.lgd_stress_test(pop).collect()]
    assert stressed == sorted(stressed)
    acc = one(lgd.lgd_accuracy(pop))
    assert acc.correlation is None and acc.rmse > acc.mae > 0


def test_ccf_population_example(spark):
    rows = [(i, 1, 100.0, 60.0, 0.5, e) for i, e in enumerate([90.0, 50.0, 140.0, None])]
    df = spark.createDataFrame(
        rows, "id int, default_12m int, credit_limit double, current_drawn double, predicted_ccf double, ead_realized double"
    )
    pop = {r.id: r for r in ead.ccf_population(df).collect()}
    assert sorted(pop) == [0, 1, 2]
    assert [pop[i].realized_ccf for i in range(3)] == [0.75, 0.0, 1.5]
    assert [pop[i].ead_realized for i in range(3)] == [90.0, 60.0, 120.0]
    assert pop[0].ead_predicted == 80.0


def test_override_directions(spark):
    port = spark.createDataFrame(
        [(i, dt.date(2024, 1, 31), 0.5, 0) for i in range(4)],
        "facility_id int, obs_date date, predicted_pd double, default_12m int",
    )
    eff = spark.createDataFrame(
        [(0, dt.date(2024, 1, 31), 0.4), (1, dt.date(2024, 1, 31), 0.5), (2, dt.date(2024, 1, 31), 0.6)],
        "facility_id int, obs_date date, pd_final double",
    )
    got = {r.direction: r.n_overrides for r in ovr.override_direction(ovr.with_overrides(port, eff)).collect()}
    assert got == {"Risk Downgraded": 1, "No Material Change": 1, "Risk Upgraded": 1}
    summary = {r.override_status: r.n_accounts for r in ovr.override_summary(ovr.with_overrides(port, eff)).collect()}
    assert summary == {"Overridden": 3, "Not Overridden": 1}


# ---------------------------------------------------------------- grading and statistics


def test_rag_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(0.70, 0.10), (0.60, 0.25), (0.5999, 0.2501), (None, None)], "auc double, psi double")
    out = df.select(
        rag_status("auc", 0.70, 0.60, HIGHER).alias("a"), rag_status("psi", 0.10, 0.25, LOWER).alias("p")
    ).collect()
    assert [(r.a, r.p) for r in out] == [("GREEN", "GREEN"), ("AMBER", "AMBER"), ("RED", "RED"), ("N/A", "N/A")]
    neg = spark.createDataFrame([(-0.01,)], "b double").select(rag_status("b", 0.01, 0.02, ABSOLUTE).alias("g"))
    assert one(neg).g == "GREEN"


def test_chi2_upper_tail_known_values():
    assert chi2_upper_tail(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_upper_tail(15.50731305586545, 8) == pytest.approx(0.05, rel=1e-9)
    assert chi2_upper_tail(0.0, 3) == 1.0


def test_hosmer_lemeshow_on_a_calibrated_score(spark):
    pairs = []
    for i in range(2000):
        p = 0.01 + (i % 20) / 100
        pairs.append((p, 1 if (i * 7919) % 1000 < p * 1000 else 0))
    r = one(cal.hosmer_lemeshow(scores(spark, pairs)))
    assert r.n_bins >= 3 and r.df == r.n_bins - 2
    assert 0.0 <= r.p_value <= 1.0


def test_calibration_line_needs_two_points(spark):
    deciles = spark.createDataFrame([(0, 1.0, 2.0)], "decile int, predicted_pd double, observed_dr double")
    r = one(cal.calibration_line(deciles))
    assert r.slope is None and r.slope_ok is None


def test_findings_numbered_by_rule_then_segment(spark):
    thresholds = Thresholds()
    results = {
        "auc_overall": spark.createDataFrame([(0.65, "AMBER")], "auc double, rag_status string"),
        "auc_by_segment": spark.createDataFrame(
            [("SME", 0.5, "RED"), ("CORPORATE", 0.55, "RED"), ("RETAIL", 0.8, "GREEN")],
            "segment string, auc double, rag_status string",
        ),
        "psi_summary": spark.createDataFrame(
            [("N/A", None, "N/A", "Insufficient base data")], "period string, psi double, rag_status string, interpretation string"
        ),
    }
    f = findings_log(spark, results, dt.date(2026, 1, 31), ["PD"], thresholds).collect()
    assert [(r.finding_id, r.test_name, r.segment) for r in f] == [
        ("F001", "Overall AUC", "OVERALL"),
        ("F002", "Segment AUC", "CORPORATE"),
        ("F003", "Segment AUC", "SME"),
    ]
    assert f[0].finding_text == "AUC=0.6500 (AMBER)" and f[0].severity == 3
    assert f[2].finding_text == "Segment SME AUC=0.5000 is RED"
