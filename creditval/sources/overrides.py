"""The manual PD override log, reduced to the overrides that take effect.

A facility and observation date can carry several decisions; the effective
override is the latest APPROVED decision with a final PD.  A later rejected
or pending decision does not cancel it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditval.functions.labels import normalize_text
from creditval.sources.portfolio import latest_per_key

KEYS = ("facility_id", "obs_date")


def effective_overrides(log: DataFrame) -> DataFrame:
    """One row per (facility_id, obs_date) with an effective override: the
    winning decision's ``override_id, pd_model, pd_final, decided_at`` (latest
    ``decided_at``, ties by larger ``override_id``)."""
    approved = log.where((normalize_text("decision") == "APPROVED") & ~F.isnan(F.coalesce("pd_final", F.lit(float("nan")))))
    return latest_per_key(
        approved.select(*KEYS, "override_id", "pd_model", "pd_final", "decided_at"),
        KEYS,
        [F.col("decided_at").desc(), F.col("override_id").desc()],
    )


def conform_overrides(log: DataFrame, portfolio: DataFrame | None = None) -> DataFrame:
    """The effective overrides with ``n_decisions``, all log rows of the pair.

    With ``portfolio``, ``in_portfolio`` tells whether the pair has a
    portfolio row; orphans are kept.
    """
    n_decisions = log.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_decisions"))
    out = effective_overrides(log).join(n_decisions, list(KEYS), "left")
    if portfolio is not None:
        present = portfolio.select(*KEYS).distinct().withColumn("in_portfolio", F.lit(True))
        out = out.join(present, list(KEYS), "left").withColumn("in_portfolio", F.coalesce(F.col("in_portfolio"), F.lit(False)))
    return out
