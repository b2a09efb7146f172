"""Finding rules on hand-made result tables, repeated merges into the stored base and exact quantiles."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditval.operators.ranking import exact_quantiles
from creditval.plans.findings import findings_log
from creditval.sources.store import merge_into_store

GRADED = [("RED", 2), ("AMBER", 3), ("GREEN", None), ("N/A", None)]


def found(spark, table, module, row, schema):
    log = findings_log(spark, {table: spark.createDataFrame([row], schema)}, dt.date(2026, 1, 31), [module]).collect()
    return [(r.test_name, r.segment, r.severity, r.metric_value, r.rag_status, r.finding_text) for r in log]


def test_small_samples_are_found(spark):
    text = "Sample size 12 below minimum "
    (finding,) = found(spark, "dq_record_summary", "DATA_QUALITY", (12,), "n_records long")
    assert finding[:5] == ("Sample Size", "OVERALL", 2, 12.0, "RED") and finding[5].startswith(text)
    minimum = int(finding[5].removeprefix(text))
    assert not found(spark, "dq_record_summary", "DATA_QUALITY", (minimum,), "n_records long")


def test_default_probabilities_out_of_range_are_found(spark):
    assert found(spark, "dq_range_checks", "DATA_QUALITY", (7,), "n_violations long") == [
        ("PD Range Check", "OVERALL", 2, 7.0, "RED", "7 PD values outside CRR range")
    ]
    assert not found(spark, "dq_range_checks", "DATA_QUALITY", (0,), "n_violations long")


@pytest.mark.parametrize(("rag", "severity"), GRADED)
def test_graded_metrics_are_found_when_red_or_amber(spark, rag, severity):
    def check(table, module, row, schema, *expected):
        name, segment, value, text = expected
        assert found(spark, table, module, (*row, rag), f"{schema}, rag_status string") == (
            [(name, segment, severity, value, rag, text)] if severity else []
        )

    check("calibration_overall", "PD", (-12.34567,), "bias_pct double", "Calibration Bias", "OVERALL", -12.3457, f"Calibration bias -12.346% ({rag})")
    check("psi_summary", "PD", ("2024", "Shifted", 0.31254), "period string, interpretation string, psi double",
          "PSI Score Stability", "2024", 0.3125, "PSI=0.3125 for 2024 - Shifted")
    check("lgd_accuracy_overall", "LGD", (8.125,), "bias double", "LGD Accuracy", "OVERALL", 8.125, f"LGD bias 8.13% ({rag})")
    check("ccf_accuracy", "EAD_CCF", (-3.5,), "bias double", "CCF Accuracy", "OVERALL", -3.5, f"CCF bias -3.50% ({rag})")


def test_merging_the_same_rows_again_changes_nothing(spark):
    schema = "facility_id long, obs_date date, pd double, updated_at int"
    january, february = dt.date(2024, 1, 31), dt.date(2024, 2, 29)
    base = spark.createDataFrame([(1, january, 0.1, 1), (2, february, 0.2, 1), (3, None, 0.3, 1)], schema)
    updates = spark.createDataFrame([(1, january, 0.5, 2), (4, january, 0.4, 2), (2, february, 0.9, 0), (5, None, 0.6, 2)], schema)
    store, order = f"{tempfile.mkdtemp(prefix='store-')}/base", [F.col("updated_at").desc()]
    merge_into_store(spark, store, base, order, ["updated_at"])
    for _ in range(2):
        merged = merge_into_store(spark, store, updates, order, ["updated_at"])
        assert sorted((r.facility_id, r.pd) for r in merged.collect()) == [(1, 0.5), (2, 0.2), (3, 0.3), (4, 0.4), (5, 0.6)]


def test_quantiles_are_exact_at_any_size(spark):
    rng = np.random.default_rng(3)
    groups = {f"n{n}": rng.normal(size=n).tolist() for n in (1, 2, 3, 4, 7, 8, 40_000, 60_001)}
    groups |= {"ties": [0.0] * 30_000 + [1.0] * 10_000, "none": [None]}
    values = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    got = {r.g: (r.q0, r.q1, r.q2) for r in exact_quantiles(values, "g", "v", [0.25, 0.5, 0.75]).collect()}
    del groups["none"]
    assert got == {g: pytest.approx(np.quantile(vs, [0.25, 0.5, 0.75], method="averaged_inverted_cdf")) for g, vs in groups.items()}
