"""Approximate statistics against their exact versions, logistic fits against
a plain Newton fit in numpy, and graded metrics on rows built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditval.operators import approximate as approx
from creditval.operators import discrimination as disc
from creditval.operators import fits
from creditval.operators.metric_grades import graded_metrics
from creditval.operators.regression import logistic_fit, score_histogram
from creditval.sources.portfolio import current_portfolio, read_portfolio

SCHEMA = "segment string, predicted_pd double, default_12m int"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def brute_auc(pairs):
    pos = [s for s, d in pairs if d == 1]
    neg = [s for s, d in pairs if d != 1]
    conc = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return conc / (len(pos) * len(neg))


def newton_logistic(x, y, iterations=100):
    """Plain Newton fit of y on (1, x) by maximum likelihood."""
    X = np.column_stack([np.ones_like(x), x])
    beta = np.array([math.log(y.mean() / (1 - y.mean())), 0.0])
    for _ in range(iterations):
        p = 1 / (1 + np.exp(-X @ beta))
        step = np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
        beta = beta + step
        if np.max(np.abs(step)) < 1e-13:
            break
    p = 1 / (1 + np.exp(-X @ beta))
    return beta, float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p))), p


# ---------------------------------------------------------------- approximate AUC


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_approx_auc_within_tolerance_of_exact(spark, data_root, dataset):
    cur = current_portfolio(read_portfolio(spark, f"{data_root}/{dataset}"), ["segment", "predicted_pd", "default_12m"])
    got = {r.segment: r for r in approx.approx_auc_overall_and_segments(cur).collect()}
    exact = {r.segment: r for r in disc.auc_overall(cur).unionByName(disc.auc_by_segment(cur)).collect()}
    assert got.keys() == exact.keys()
    for seg, e in exact.items():
        a = got[seg]
        assert (a.n_obs, a.n_defaults) == (e.n_obs, e.n_defaults)
        assert a.auc_raw == pytest.approx(e.auc_raw, abs=5e-4)
        assert a.auc == pytest.approx(e.auc, abs=5e-4)
        assert a.gini == pytest.approx(e.gini, abs=1e-3)


def test_approx_auc_splits_crowded_grid_cells(spark):
    # Every score lies in one grid cell, so the coarse count would call all
    # pairs ties (AUC 0.5); the crowded cell must be split.
    rng = random.Random(7)
    pairs = []
    for i in range(400):
        s = 0.5 + i * 1e-7
        pairs.append((s, 1 if rng.random() < i / 400 else 0))
    pairs += [(0.5 + 5e-5, 1), (0.5 - 1e-9, 0), (0.5 - 1e-9, 1)]
    df = frame(spark, [("A", s, d) for s, d in pairs])
    r = approx.approx_auc_table(df).collect()[0]
    assert r.auc_raw == pytest.approx(brute_auc(pairs), abs=5e-4)
    assert r.auc_raw > 0.6


def test_approx_auc_splits_a_crowded_cell_no_further_than_needed(spark, monkeypatch):
    # 400,000 different scores fill a narrow range; two more stretch its cell, so that one split is not enough.
    n = 400_000
    defaulted = F.col("id") * 7919 % n < F.col("id")
    near = spark.range(n).select((0.5 + F.col("id") * 1e-12).alias("predicted_pd"), defaulted.cast("int").alias("default_12m"))
    df = near.unionByName(spark.createDataFrame([(0.49999, 1), (0.50001, 0)], near.schema))
    n_cells = []
    exactly = approx.auc_from_histogram

    def counted(hist, *args):
        n_cells.append(hist.count())
        return exactly(hist, *args)

    monkeypatch.setattr(approx, "auc_from_histogram", counted)
    got, exact = approx.approx_auc_table(df).first(), disc.auc_table(df).first()
    assert (got.n_obs, got.n_defaults) == (exact.n_obs, exact.n_defaults)
    assert exact.auc_raw > 0.6 and got.auc_raw == pytest.approx(exact.auc_raw, abs=5e-4)
    assert n_cells[0] < n / 4


def test_approx_auc_handles_zero_negative_and_one_class(spark):
    pairs = [(-0.2, 0), (0.0, 0), (0.0, 1), (0.3, 1), (2.5, 0), (1e-300, 1)]
    df = frame(spark, [("A", s, d) for s, d in pairs] + [("B", 0.1, 0), ("B", 0.2, 0)])
    got = {r.segment: r for r in approx.approx_auc_overall_and_segments(df).collect()}
    assert got["A"].auc_raw == pytest.approx(brute_auc(pairs), abs=1e-12)
    assert got["B"].auc is None and got["B"].rag_status == "N/A"


def test_grid_cells_are_monotone(spark):
    values = [-1e6, -3.0, -1e-9, -1e-300, 0.0, 1e-300, 1e-9, 0.5, 0.5005, 1.0, 7.0, 1e300, float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", approx.grid_cell("v").alias("c"))
    cells = [r.c for r in df.orderBy("v").collect()]
    assert cells == sorted(cells)
    assert cells[4] == 0


# ---------------------------------------------------------------- approximate deciles and quartiles


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_approx_deciles_bins_close_to_exact(spark, data_root, dataset):
    from creditval.operators import calibration as cal

    cur = current_portfolio(read_portfolio(spark, f"{data_root}/{dataset}"), ["predicted_pd", "default_12m"])
    got = {r.decile: r for r in approx.approx_calibration_deciles(cur).collect()}
    exact = {r.decile: r for r in cal.calibration_deciles(cur).collect()}
    pds = np.sort(np.array([r[0] for r in cur.where(F.col("predicted_pd").isNotNull()).select("predicted_pd").collect()]))
    n = len(pds)
    assert sum(r.n_obs for r in got.values()) == n
    # Upper boundary rank of each bin, allowed 0.001 n plus the tie block there.
    g_cum = np.cumsum([got[d].n_obs if d in got else 0 for d in range(10)])
    e_cum = np.cumsum([exact[d].n_obs if d in exact else 0 for d in range(10)])
    for gb, eb in zip(g_cum[:-1], e_cum[:-1]):
        value = pds[min(eb, n - 1)]
        tie = int(np.sum(pds == value))
        assert abs(int(gb) - int(eb)) <= 0.001 * n + tie
    for r in got.values():
        if r.n_obs:
            assert r.pd_min <= r.predicted_pd <= r.pd_max


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_approx_quartiles_ranks_within_error(spark, data_root, dataset):
    raw = read_portfolio(spark, f"{data_root}/{dataset}")
    columns = ["rating_grade", "predicted_pd", "credit_limit", "ead_realized"]
    got = {r.variable: r for r in approx.approx_quartiles(raw, columns).collect()}
    for c in columns:
        v = np.array([x[0] for x in raw.select(F.col(c).cast("double")).collect()], dtype=float)
        v = np.sort(v[~np.isnan(v)])
        n = len(v)
        for q, p in ((got[c].q1, 0.25), (got[c].q3, 0.75)):
            lo, hi = np.searchsorted(v, q, "left") + 1, np.searchsorted(v, q, "right")
            assert lo <= hi, f"{c}: {q} is not a value of the column"
            # Ranks are whole numbers, so n * p itself may lie up to one rank away.
            assert lo - 0.001 * n - 1 <= n * p <= hi + 0.001 * n + 1
    q1, q3 = got["predicted_pd"].q1, got["predicted_pd"].q3
    pd_ = np.array([x[0] for x in raw.select("predicted_pd").collect()], dtype=float)
    pd_ = pd_[~np.isnan(pd_)]
    fence = 3 * (q3 - q1)
    assert got["predicted_pd"].n_outliers == int(np.sum((pd_ < q1 - fence) | (pd_ > q3 + fence)))
    assert got["credit_limit"].n_outliers is None


def test_approx_quartiles_of_empty_column(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0)], "predicted_pd double, credit_limit double")
    got = {r.variable: r for r in approx.approx_quartiles(df, ["predicted_pd", "credit_limit"]).collect()}
    assert got["predicted_pd"].q1 is None and got["predicted_pd"].n_outliers == 0
    assert got["credit_limit"].q1 in (1.0, 2.0)


# ---------------------------------------------------------------- logistic fits


def test_logistic_fit_matches_numpy_newton(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 0.3, 600).round(3)
    y = (rng.uniform(size=600) < 1 / (1 + np.exp(-(-3 + 9 * x)))).astype(int)
    df = frame(spark, [("A", float(a), int(b)) for a, b in zip(x, y)] + [("A", None, 1), ("A", 0.2, None)])
    r = fits.pd_logistic_fit(df).collect()[0]
    (a, b), ll, _ = newton_logistic(x, y.astype(float))
    assert (r.n_obs, r.n_defaults) == (600, int(y.sum()))
    assert r.intercept == pytest.approx(a, rel=1e-6)
    assert r.slope == pytest.approx(b, rel=1e-6)
    assert r.log_likelihood == pytest.approx(ll, rel=1e-8)
    assert r.concordance == pytest.approx(brute_auc(list(zip(x, y))), abs=1e-12)


def test_logistic_fit_null_for_one_class_and_separation(spark):
    one_class = frame(spark, [("A", 0.1, 0), ("A", 0.2, 0)])
    separated = frame(spark, [("A", 0.1, 0), ("A", 0.2, 0), ("A", 0.2, 1), ("A", 0.3, 1)])
    for df in (one_class, separated):
        r = fits.pd_logistic_fit(df).collect()[0]
        assert r.intercept is None and r.slope is None and r.log_likelihood is None and r.concordance is None


def test_negative_slope_gives_reversed_concordance(spark):
    pairs = [(0.1, 1), (0.2, 1), (0.2, 0), (0.3, 0), (0.35, 1), (0.4, 0), (0.5, 0)]
    r = fits.pd_logistic_fit(frame(spark, [("A", s, d) for s, d in pairs])).collect()[0]
    assert r.slope < 0
    assert r.concordance == pytest.approx(1 - brute_auc(pairs), abs=1e-12)


def test_recalibration_per_segment(spark):
    rng = np.random.default_rng(11)
    rows = []
    truth = {}
    for seg, (a, b) in {"RETAIL": (0.4, 1.1), "SME": (-0.3, 0.8)}.items():
        p = rng.uniform(0.005, 0.4, 800).round(4)
        eta = a + b * np.log(p / (1 - p))
        y = (rng.uniform(size=800) < 1 / (1 + np.exp(-eta))).astype(int)
        truth[seg] = (p, y)
        rows += [(f"  {seg.lower()} ", float(pi), int(yi)) for pi, yi in zip(p, y)]
    rows += [("RETAIL", 0.0, 1), ("RETAIL", 1.0, 0), ("SME", None, 1), (None, 0.1, 1), ("ONE", 0.1, 0), ("ONE", 0.2, 0)]
    got = {r.segment: r for r in fits.pd_recalibration_fit(frame(spark, rows)).collect()}
    assert set(got) == {"RETAIL", "SME", "ONE"}
    for seg, (p, y) in truth.items():
        (a, b), _, fitted = newton_logistic(np.log(p / (1 - p)), y.astype(float))
        r = got[seg]
        assert r.n_obs == 800
        assert r.a == pytest.approx(a, rel=1e-6) and r.b == pytest.approx(b, rel=1e-6)
        assert r.observed_dr == pytest.approx(y.mean())
        assert r.avg_pd_before == pytest.approx(p.mean())
        assert r.avg_pd_after == pytest.approx(r.observed_dr, rel=1e-8)
    assert got["ONE"].a is None and got["ONE"].avg_pd_after is None and got["ONE"].observed_dr == 0.0


def test_logistic_fit_groups_converge_independently(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g, slope in (("A", 2.0), ("B", -4.0)):
        x = rng.normal(size=300).round(2)
        y = (rng.uniform(size=300) < 1 / (1 + np.exp(-(0.5 + slope * x)))).astype(int)
        rows += [(g, float(a), int(b)) for a, b in zip(x, y)]
    df = spark.createDataFrame(rows, "g string, x double, y int")
    got = {r.g: r for r in logistic_fit(score_histogram(df, "x", "y", ["g"]), ["g"]).collect()}
    for g in ("A", "B"):
        sub = [(x, y) for gg, x, y in rows if gg == g]
        (a, b), ll, _ = newton_logistic(np.array([s[0] for s in sub]), np.array([s[1] for s in sub], dtype=float))
        assert got[g].a == pytest.approx(a, rel=1e-6) and got[g].b == pytest.approx(b, rel=1e-6)


# ---------------------------------------------------------------- graded metrics


def test_graded_metrics_rules(spark):
    rows = [("a", 0.1, 0), ("a", 0.2, 1), ("A ", 0.3, 1), ("A", None, 0), ("B", 0.5, 1), ("B", 0.5, 1)]
    got = {(r.segment, r.metric): r for r in graded_metrics(frame(spark, rows)).collect()}
    assert got[("A", "auc")].value == pytest.approx(1.0) and got[("A", "auc")].rag_status == "GREEN"
    assert got[("A", "missing_pd_share")].value == pytest.approx(0.25)
    assert got[("A", "missing_pd_share")].rag_status == "RED"
    bias = 0.5 - 0.2
    assert got[("A", "calibration_bias")].value == pytest.approx(bias)
    assert got[("A", "calibration_bias")].rag_status == "RED"
    assert got[("B", "auc")].rag_status == "N/A"
    assert got[("OVERALL", "auc")].direction == "higher"
    assert got[("OVERALL", "calibration_bias")].direction == "abs"
