"""Impact of manual PD overrides on default rates.

Each portfolio row is matched to its effective override; the pre-override PD
is the model PD and the post-override PD is the override's final PD, or the
model PD where there is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditval.config import DEFAULT_THRESHOLDS, Thresholds
from creditval.operators.discrimination import AUC_COLUMNS, auc_from_histogram

KEYS = ["facility_id", "obs_date"]
ALL = "All"
OVERRIDDEN = "Overridden"
NOT_OVERRIDDEN = "Not Overridden"
DOWNGRADED = "Risk Downgraded"
UPGRADED = "Risk Upgraded"
NO_CHANGE = "No Material Change"
MODEL, FINAL = "Model", "Final"
DOWN_FACTOR = 0.95
UP_FACTOR = 1.05


def with_overrides(portfolio: DataFrame, effective: DataFrame, pd_col: str = "predicted_pd") -> DataFrame:
    """Portfolio rows with ``_overridden``, ``pd_pre`` and ``pd_post``.

    Overrides without a portfolio row play no part.  The effective-override
    table has at most one row per key, so the join never multiplies rows; a
    skewed key is handled by the adaptive skew join.
    """
    eff = effective.select(*KEYS, F.col("pd_final").alias("_pd_final"), F.lit(True).alias("_overridden"))
    joined = portfolio.join(eff, KEYS, "left")
    return joined.withColumns(
        {
            "_overridden": F.coalesce(F.col("_overridden"), F.lit(False)),
            "pd_pre": F.col(pd_col),
            "pd_post": F.when(F.col("_overridden"), F.col("_pd_final")).otherwise(F.col(pd_col)),
        }
    ).drop("_pd_final")


def override_effect(matched: DataFrame, default_col: str = "default_12m", thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Discrimination and calibration of the PDs before (``Model``) and after overrides (``Final``).

    Both over all rows with a model PD and an outcome, and over the overridden ones among them.  The two PDs
    of a row are stacked and counted by value; what overridden rows add to both populations follows from
    these counts, so all four rows come from one ranking.  A population without rows keeps its rows.
    """
    populations, stages = (ALL, OVERRIDDEN), {MODEL: "pd_pre", FINAL: "pd_post"}
    usable = matched.where(F.col("pd_pre").isNotNull() & F.col(default_col).isNotNull())
    both = F.array(*[F.struct(F.lit(stage).alias("pd_stage"), F.col(c).cast("double").alias("_pd")) for stage, c in stages.items()])
    defaulted, sums = F.col(default_col) == 1, ("_pos", "_neg", "_spos", "_sneg")
    counts = usable.select("_overridden", default_col, F.inline(both)).groupBy("_overridden", "pd_stage", "_pd").agg(
        F.count_if(defaulted).alias("_pos"), F.count_if(~defaulted).alias("_neg"),
        F.sum(F.when(defaulted, F.col("_pd")).otherwise(0.0)).alias("_spos"), F.sum(F.when(defaulted, 0.0).otherwise(F.col("_pd"))).alias("_sneg"),
    )
    within = F.when(F.col("_overridden"), F.array(*map(F.lit, populations))).otherwise(F.array(F.lit(ALL)))
    hist = counts.withColumn("population", F.explode(within)).groupBy("population", "pd_stage", "_pd").agg(*[F.sum(c).alias(c) for c in sums])
    found = auc_from_histogram(hist, ["population", "pd_stage"], "_pd", thresholds)
    frame = matched.sparkSession.createDataFrame([(p, s) for p in populations for s in stages], "population string, pd_stage string")
    out = frame.join(found, ["population", "pd_stage"], "left").withColumns({
        "n_obs": F.coalesce("n_obs", F.lit(0)).cast("long"),
        "n_defaults": F.coalesce("n_defaults", F.lit(0)).cast("long"),
        "rag_status": F.coalesce("rag_status", F.lit("N/A")),
        "avg_pd_pct": F.col("mean_score") * 100.0,
    }).withColumn("observed_dr_pct", F.try_divide(F.col("n_defaults") * 100.0, F.col("n_obs")))
    return out.select("population", "pd_stage", *AUC_COLUMNS, "avg_pd_pct", "observed_dr_pct", (F.col("observed_dr_pct") - F.col("avg_pd_pct")).alias("bias_pct"))


def override_summary(matched: DataFrame, default_col: str = "default_12m") -> DataFrame:
    """Default rate and PDs of overridden against not overridden rows."""
    status = F.when(F.col("_overridden"), F.lit(OVERRIDDEN)).otherwise(F.lit(NOT_OVERRIDDEN))
    return matched.groupBy(status.alias("override_status")).agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.sum(default_col).cast("long").alias("n_defaults"),
        (F.avg(default_col) * 100.0).alias("default_rate_pct"),
        (F.avg("pd_pre") * 100.0).alias("avg_pd_pct"),
        (F.avg("pd_post") * 100.0).alias("avg_post_pd_pct"),
    )


def override_direction(matched: DataFrame, default_col: str = "default_12m") -> DataFrame:
    """Overridden rows by direction; downgraded means a lower PD.

    ``post < 0.95 * pre`` is a downgrade, ``post > 1.05 * pre`` an upgrade,
    anything else (a NULL pre PD included) no material change.
    """
    pre, post = F.col("pd_pre"), F.col("pd_post")
    direction = (
        F.when(post < pre * DOWN_FACTOR, F.lit(DOWNGRADED))
        .when(post > pre * UP_FACTOR, F.lit(UPGRADED))
        .otherwise(F.lit(NO_CHANGE))
    )
    return matched.where(F.col("_overridden")).groupBy(direction.alias("direction")).agg(
        F.count(F.lit(1)).alias("n_overrides"),
        (F.avg(default_col) * 100.0).alias("default_rate_pct"),
        (F.avg("pd_pre") * 100.0).alias("avg_original_pd"),
        (F.avg("pd_post") * 100.0).alias("avg_final_pd"),
    )
