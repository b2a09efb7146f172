"""Every job with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from compare import duck, spark_vs_sql
from creditval.plans import jobs
from creditval.plans.reference_sql import reference_sql, reference_sql_names

JOB_NAMES = {"cohort_quarter": "cohort_quarter_labels"}
DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: duck(f"{data_root}/{d}") for d in DATASETS}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_root, connections, name, dataset):
    job = getattr(jobs, JOB_NAMES.get(name, name))
    problems = spark_vs_sql(job(spark, f"{data_root}/{dataset}"), connections[dataset], reference_sql(name))
    assert not problems, problems
