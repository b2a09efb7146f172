"""Logistic regression of default on one score, fitted per group in Spark.

The rows are first reduced to a histogram: one row per (group, distinct
score) with default and non-default counts.  Newton's method then runs on
that histogram, one aggregation per iteration that returns, per group, the
log-likelihood, gradient and 2x2 Hessian at the current coefficients.  The
coefficients of few groups go through the driver from one iteration to the next;
those of many live in a checkpointed table joined to the histogram.
A step that lowers a group's log-likelihood is halved instead of taken, so
every group climbs to its maximum.

Without both classes, or when the classes are separated by the score
(every non-default at or below every default, or the reverse), the maximum
does not exist and the coefficients are null, as they are for a group whose
fit has not converged after ``max_iterations``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditval.session import checkpoint_root

MAX_ITERATIONS = 100
# Coefficient tables with at most this many groups are held by the driver and
# broadcast to the histogram; larger ones are joined by a shuffle on the group keys.
BROADCAST_GROUPS = 100_000
# Newton stops when no coefficient moves by more than this, relative to its size.
STEP_TOLERANCE = 1e-10


def _softplus(z: Column) -> Column:
    """ln(1 + e^z) without overflow."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def score_histogram(df: DataFrame, score: Column | str, target: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per (group, ``_x``) the defaults ``_pos`` (target = 1) and others ``_neg``."""
    x = F.col(score) if isinstance(score, str) else score
    is_pos = F.col(target) == 1
    return df.groupBy(*group_cols, x.cast("double").alias("_x")).agg(
        F.sum(F.when(is_pos, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(is_pos, 0).otherwise(1)).cast("long").alias("_neg"),
    )


def _moments(hist: DataFrame, params: DataFrame, g: list[str], broadcast: bool) -> DataFrame:
    """Log-likelihood, gradient and Hessian per group at ``params`` (a, b)."""
    j = hist.join(F.broadcast(params) if broadcast else params, g, "inner")
    x = F.col("_x")
    eta = F.col("a") + F.col("b") * x
    n = (F.col("_pos") + F.col("_neg")).cast("double")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    resid = F.col("_pos").cast("double") - n * p
    w = n * p * (F.lit(1.0) - p)
    loglik = -(F.col("_pos").cast("double") * _softplus(-eta) + F.col("_neg").cast("double") * _softplus(eta))
    return j.groupBy(*g).agg(
        F.sum(loglik).alias("ll"),
        F.sum(resid).alias("ga"),
        F.sum(resid * x).alias("gb"),
        F.sum(w).alias("haa"),
        F.sum(w * x).alias("hab"),
        F.sum(w * x * x).alias("hbb"),
        F.sum(n * p).alias("fitted_sum"),
    )


def logistic_fit(hist: DataFrame, group_cols: Sequence[str] = (), max_iterations: int = MAX_ITERATIONS,
                 tolerance: float = STEP_TOLERANCE) -> DataFrame:
    """Maximum-likelihood ``P(y=1) = 1 / (1 + exp(-(a + b x)))`` per group.

    ``hist`` is a :func:`score_histogram`.  Returns per group ``n_obs``,
    ``n_pos``, ``a``, ``b``, ``log_likelihood`` and ``fitted_mean`` (the mean
    fitted probability), the last four null when the fit does not exist or
    has not converged.
    """
    spark = hist.sparkSession
    checkpoint_root(spark)
    if not group_cols:
        out = logistic_fit(hist.withColumn("_all", F.lit(0)), ["_all"], max_iterations, tolerance)
        return out.drop("_all")
    g = list(group_cols)
    hist = hist.checkpoint(eager=True)
    x = F.col("_x")
    stats = hist.groupBy(*g).agg(
        F.sum("_pos").alias("n_pos"),
        (F.sum("_pos") + F.sum("_neg")).alias("n_obs"),
        F.min(F.when(F.col("_pos") > 0, x)).alias("_min_pos"),
        F.max(F.when(F.col("_pos") > 0, x)).alias("_max_pos"),
        F.min(F.when(F.col("_neg") > 0, x)).alias("_min_neg"),
        F.max(F.when(F.col("_neg") > 0, x)).alias("_max_neg"),
    )
    both = (F.col("n_pos") > 0) & (F.col("n_pos") < F.col("n_obs"))
    separated = (F.col("_max_neg") <= F.col("_min_pos")) | (F.col("_max_pos") <= F.col("_min_neg"))
    stats = stats.withColumn("_fits", both & ~separated).checkpoint(eager=True)
    small = stats.count() <= BROADCAST_GROUPS

    def computed(table: DataFrame) -> DataFrame:
        return spark.createDataFrame(table.toArrow()) if small else table.checkpoint(eager=True)

    rate = F.col("n_pos").cast("double") / F.col("n_obs").cast("double")
    # State per group: current (a, b); the last accepted point (a0, b0, ll0).
    state = computed(stats.where("_fits").select(
        *g,
        F.log(rate / (F.lit(1.0) - rate)).alias("a"),
        F.lit(0.0).alias("b"),
        F.lit(None).cast("double").alias("a0"),
        F.lit(None).cast("double").alias("b0"),
        F.lit(None).cast("double").alias("ll0"),
        F.lit(False).alias("done"),
    ))

    for _ in range(max_iterations):
        if state.where(~F.col("done")).isEmpty():
            break
        m = _moments(hist, state.where(~F.col("done")).select(*g, "a", "b"), g, small)
        s = state.join(m, g, "left")
        # Rounding in the sums must not count as a worse step.
        worse = F.col("ll0").isNotNull() & (F.col("ll") < F.col("ll0") - F.lit(1e-12) * (F.lit(1.0) + F.abs("ll0")))
        raw_det = F.col("haa") * F.col("hbb") - F.col("hab") * F.col("hab")
        det = F.when(raw_det > 0, raw_det)
        da = (F.col("hbb") * F.col("ga") - F.col("hab") * F.col("gb")) / det
        db = (F.col("haa") * F.col("gb") - F.col("hab") * F.col("ga")) / det
        half_a = (F.col("a") + F.col("a0")) / 2.0
        half_b = (F.col("b") + F.col("b0")) / 2.0
        step = F.greatest(F.abs(da) / (F.lit(1.0) + F.abs(F.col("a"))), F.abs(db) / (F.lit(1.0) + F.abs(F.col("b"))))
        active = ~F.col("done")
        state = computed(s.select(
            *g,
            F.when(~active, F.col("a")).when(worse, half_a).otherwise(F.coalesce(F.col("a") + da, F.col("a"))).alias("a"),
            F.when(~active, F.col("b")).when(worse, half_b).otherwise(F.coalesce(F.col("b") + db, F.col("b"))).alias("b"),
            F.when(~active | worse, F.col("a0")).otherwise(F.col("a")).alias("a0"),
            F.when(~active | worse, F.col("b0")).otherwise(F.col("b")).alias("b0"),
            F.when(~active | worse, F.col("ll0")).otherwise(F.col("ll")).alias("ll0"),
            (F.col("done") | det.isNull() | (~worse & (step < F.lit(tolerance)))).alias("done"),
        ))

    final = _moments(hist, state.select(*g, "a", "b"), g, small)
    fitted = state.where("done").select(*g, "a", "b").join(final.select(*g, "ll", "fitted_sum"), g, "inner")
    out = stats.join(fitted, g, "left")
    ok = F.col("_fits")
    return out.select(
        *g,
        F.col("n_obs").cast("long").alias("n_obs"),
        F.col("n_pos").cast("long").alias("n_pos"),
        F.when(ok, F.col("a")).alias("a"),
        F.when(ok, F.col("b")).alias("b"),
        F.when(ok, F.col("ll")).alias("log_likelihood"),
        F.when(ok, F.col("fitted_sum") / F.col("n_obs").cast("double")).alias("fitted_mean"),
    )
