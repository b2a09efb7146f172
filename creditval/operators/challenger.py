"""A simple challenger for the PD model: default rates by segmentation values, learned on earlier years."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditval.config import DEFAULT_THRESHOLDS, DIMENSIONS, Thresholds
from creditval.functions.labels import normalize_text
from creditval.operators.discrimination import auc_table

MODEL, CHALLENGER = "Model", "Challenger"


def _value(column: str) -> Column:
    return normalize_text(F.col(column).cast("string"))


@dataclass(frozen=True)
class Challenger:
    """A logistic regression with a weight for each value of each column; unseen values add nothing."""

    intercept: float
    weights: dict[str, dict[str | None, float]] = field(default_factory=dict)

    def pd(self) -> Column:
        """The predicted default probability of a row."""
        score = F.lit(self.intercept)
        for column, weights in self.weights.items():
            known = F.create_map(*[F.lit(x) for v, w in weights.items() if v is not None for x in (v, w)]) if set(weights) - {None} else None
            weight = F.lit(weights.get(None, 0.0)) if known is None else F.when(_value(column).isNull(), weights.get(None, 0.0)).otherwise(F.try_element_at(known, _value(column)))
            score = score + F.coalesce(weight, F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))


def fit_challenger(rows: DataFrame, columns: Sequence[str] = DIMENSIONS, default_col: str = "default_12m", penalty: float = 1.0) -> Challenger | None:
    """Fit the regression, with half the sum of squared weights times ``penalty`` added to the negative log-likelihood.

    Spark counts rows and defaults by combination of values; the driver fits these counts, whose number
    depends on the values the columns can take and not on the rows.  None if the rows have one class only.
    """
    cells = rows.groupBy(*[_value(c).alias(c) for c in columns]).agg(F.count(F.lit(1)).alias("n"), F.sum(default_col).cast("long").alias("d")).collect()
    n, d = np.array([r["n"] for r in cells], float), np.array([r["d"] for r in cells], float)
    if not 0 < d.sum() < n.sum():
        return None
    indicators = [(c, v) for c in columns for v in sorted({r[c] for r in cells}, key=lambda v: (v is not None, v))]
    x = np.array([[1.0, *(float(r[c] == v) for c, v in indicators)] for r in cells])
    ridge = np.diag([0.0, *[penalty] * len(indicators)])

    def loss(w: np.ndarray) -> float:
        return float(n @ np.logaddexp(0, x @ w) - d @ (x @ w) + w @ ridge @ w / 2)

    weights = np.zeros(x.shape[1])
    weights[0] = np.log(d.sum() / (n.sum() - d.sum()))
    for _ in range(100):  # Newton's method, halving steps that overshoot; the loss is convex
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (n * p - d) + ridge @ weights)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-12:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-10:
            break
    found: dict[str, dict] = {c: {} for c in columns}
    for (c, v), w in zip(indicators, weights[1:].tolist(), strict=True):
        found[c][v] = w
    return Challenger(float(weights[0]), found)


def challenger_benchmark(current: DataFrame, train_before: dt.date = dt.date(2023, 1, 1), test_year: int = 2024, date_col: str = "obs_date",
                         pd_col: str = "predicted_pd", default_col: str = "default_12m", thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The model's PDs of ``test_year`` against those of a challenger that learned from rows before ``train_before``.

    Both rank the same rows, those with a PD and an outcome.
    """
    used = current.where(F.col(pd_col).isNotNull() & F.col(default_col).isNotNull())
    challenger = fit_challenger(used.where(F.col(date_col) < F.lit(train_before)), default_col=default_col)
    other = challenger.pd() if challenger else F.lit(None).cast("double")
    both = F.array(F.struct(F.lit(MODEL).alias("pd_source"), F.col(pd_col).alias("_pd")), F.struct(F.lit(CHALLENGER).alias("pd_source"), other.alias("_pd")))
    scored = used.where(F.year(date_col) == test_year).select(default_col, F.inline(both))
    found = auc_table(scored, "_pd", default_col, ["pd_source"], thresholds)
    out = current.sparkSession.createDataFrame([(MODEL,), (CHALLENGER,)], "pd_source string").join(found, "pd_source", "left")
    shared = Window.partitionBy()  # two rows
    return out.select(
        "pd_source", *[F.coalesce(F.max(c).over(shared), F.lit(0)).alias(c) for c in ("n_obs", "n_defaults")],
        "auc_raw", "auc", F.coalesce("rag_status", F.lit("N/A")).alias("rag_status"), (F.col("mean_score") * 100.0).alias("avg_pd_pct"),
    )
