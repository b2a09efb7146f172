"""Per-dimension stability equals the ungrouped stability of each value's rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditval.config import DIMENSIONS
from creditval.functions.labels import normalize_text
from creditval.operators import stability
from creditval.plans import jobs
from creditval.sources.portfolio import current_portfolio, read_portfolio


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_psi_by_dimension_matches_each_value_alone(spark, data_root, dataset):
    src = f"{data_root}/{dataset}"
    got = {}
    for r in jobs.psi_by_dimension(spark, src).collect():
        got.setdefault((r.dimension, r.value), set()).add((r.period, r.psi, r.rag_status, r.interpretation))
    cur = current_portfolio(read_portfolio(spark, src), ["predicted_pd", *DIMENSIONS])
    split = stability.period_split(cur)
    values = split.select(
        *[normalize_text(F.col(d).cast("string")).alias(d) for d in DIMENSIONS]
    )
    expected_keys = {
        (d, r[0]) for d in DIMENSIONS for r in values.select(d).distinct().collect() if r[0] is not None
    }
    assert set(got) == expected_keys
    for d, v in sorted(expected_keys):
        alone = split.where(normalize_text(F.col(d).cast("string")) == v)
        want = {(r.period, r.psi, r.rag_status, r.interpretation) for r in stability.psi_summary(alone).collect()}
        assert got[(d, v)] == want, (d, v)
