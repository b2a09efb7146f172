"""Legal input that leaves a metric nothing to work on, and values at the edge of their type."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from creditval.functions.labels import utc_date
from creditval.operators import approximate, discrimination, fits, quality, stability
from creditval.operators.ranking import assign_bins
from creditval.sources.extract import PARSERS

LOANS = "segment string, predicted_pd double, default_12m int"


def test_outliers_without_valid_values(spark):
    row = quality.dq_outliers(spark.createDataFrame([("SME", None, 0)], LOANS)).first()
    assert (row["q1"], row["n_valid"], row["n_outliers"], row["result"]) == (None, 0, 0, "PASS")


def test_missing_on_defaults_without_defaults(spark):
    rows = quality.dq_missing_on_defaults(spark.createDataFrame([("SME", 0.1, 0)], LOANS), ["predicted_pd"]).collect()
    assert [r["result"] for r in rows] == ["PASS"]


def test_auc_keeps_groups_without_outcomes(spark):
    loans = spark.createDataFrame([("SME", 0.1, 0), ("SME", 0.2, 1), ("RETAIL", 0.1, None)], LOANS)
    got = {r["segment"]: (r["n_obs"], r["n_defaults"], r["rag_status"]) for r in discrimination.auc_by_segment(loans).collect()}
    assert got["RETAIL"] == (0, 0, "N/A") and got["SME"][:2] == (2, 1)
    overall = discrimination.auc_overall(loans.filter("default_12m is null")).first()
    assert (overall["n_obs"], overall["n_defaults"]) == (0, 0)


def test_whole_number_beyond_its_type_fails_the_field(spark):
    value, ok = PARSERS["recovery_months"](F.col("t"))
    got = spark.createDataFrame([("12",), ("3000000000",), (None,)], "t string").select(value.alias("v"), ok.alias("ok")).collect()
    assert [tuple(r) for r in got] == [(12, True), (None, False), (None, True)]


def test_values_between_and_above_many_edges(spark):
    edges = spark.range(10_500).select(F.col("id").cast("int").alias("_bin"), F.col("id").cast("double").alias("_edge"))
    rows = assign_bins(spark.createDataFrame([(5.5,), (99999.0,), (None,)], "v double"), "v", edges).collect()
    assert [r["bin"] for r in rows] == [6, 10_499, None]


def test_utc_date_ignores_the_session_time_zone(spark):
    moment = spark.range(1).select(F.timestamp_seconds(F.lit(1_700_006_500)).alias("t"))  # 2023-11-15 00:01:40 UTC
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert moment.select(utc_date("t")).first()[0] == dt.date(2023, 11, 15)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_groups_without_any_base_row_say_so(spark):
    split = spark.createDataFrame([("SME", "comparison", "2022", 0.1)], "segment string, population string, period string, predicted_pd double")
    groups = spark.createDataFrame([("SME",), ("RETAIL",)], "segment string")
    found = stability.psi_summary(split, group_cols=["segment"], groups=groups).collect()
    assert sorted(tuple(r) for r in found) == [(s, "N/A", None, "N/A", stability.INSUFFICIENT) for s in ("RETAIL", "SME")]


def test_approximate_auc_keeps_segments_without_outcomes(spark):
    loans = spark.createDataFrame([("SME", 0.1, 0), ("SME", 0.2, 1), ("RETAIL", 0.1, None)], LOANS)
    got = {r["segment"]: (r["n_obs"], r["n_defaults"], r["auc"], r["rag_status"]) for r in approximate.approx_auc_overall_and_segments(loans).collect()}
    assert got == {"OVERALL": (2, 1, 1.0, "GREEN"), "SME": (2, 1, 1.0, "GREEN"), "RETAIL": (0, 0, None, "N/A")}
    nothing = approximate.approx_auc_overall_and_segments(loans.limit(0)).collect()
    assert [(r["segment"], r["n_obs"], r["rag_status"]) for r in nothing] == [("OVERALL", 0, "N/A")]


def test_logistic_fit_without_outcomes(spark):
    row = fits.pd_logistic_fit(spark.createDataFrame([("SME", 0.1, None)], LOANS)).first()
    assert tuple(row) == (0, 0, None, None, None, None)
