"""Headline metrics as they would have been reported at the end of every past quarter.

A load of a record counts at the quarter ends from its own quarter on until the record is loaded again.
Rows are first added up by these spans, and only the sums are spread over the quarter ends.  So the whole
history takes one deduplicating shuffle and two aggregates, however many quarters there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditval.config import DEFAULT_THRESHOLDS, Thresholds
from creditval.functions.grading import ABSOLUTE, rag_status
from creditval.functions.labels import nan_to_null, utc_date
from creditval.functions.stats import safe_ratio
from creditval.operators.discrimination import auc_from_histogram
from creditval.operators.ead import ccf_population
from creditval.session import new_run_dir
from creditval.sources.sinks import write_table

KEYS = ["facility_id", "obs_date"]
MEASURES = ["predicted_pd", "default_12m", "predicted_lgd", "realized_lgd", "credit_limit", "current_drawn", "predicted_ccf", "ead_realized"]


def _quarter(date: Column) -> Column:
    """Number of a date's quarter, counted on over the years."""
    return F.year(date) * 4 + F.quarter(date) - 1


def _mean(sums: str) -> Column:
    return safe_ratio(f"_sum_{sums}", f"_n_{sums}")


def metrics_history(portfolio: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Seven PD, LGD and EAD/CCF metrics for each quarter end between the first load and the last.

    Each snapshot sees only what had been loaded by then.  A metric that cannot be computed yet is null.
    """
    spark = portfolio.sparkSession
    next_load = F.lead("loaded_at").over(Window.partitionBy(*KEYS).orderBy("loaded_at"))
    loads = portfolio.select(*KEYS, "loaded_at", *MEASURES).withColumn("_next", next_load)
    loads = loads.select(_quarter(utc_date("loaded_at")).alias("_from"), _quarter(utc_date("_next")).alias("_until"), *MEASURES)
    loads = write_table(nan_to_null(loads.where(F.col("_until").isNull() | (F.col("_until") > F.col("_from")))), f"{new_run_dir(spark, 'metrics_history')}/loads")
    first, last = loads.agg(F.min("_from"), F.max("_from")).first()
    if first is None:
        return spark.createDataFrame([], "as_of date, module string, metric_name string, metric_value double, n_observations bigint, rag_status string")
    ends = F.explode(F.sequence("_from", F.coalesce(F.col("_until") - 1, F.lit(last)))).alias("_end")

    def spread(sums: DataFrame, *keys: str) -> DataFrame:
        """Sums by span and ``keys`` as sums by quarter end and ``keys``."""
        columns = [c for c in sums.columns if c not in ("_from", "_until", *keys)]
        return sums.select(ends, *keys, *columns).groupBy("_end", *keys).agg(*[F.sum(c).alias(c) for c in columns])

    pd_, default = F.col("predicted_pd"), F.col("default_12m")
    usable = loads.where(pd_.isNotNull() & default.isNotNull())
    hist = usable.groupBy("_from", "_until", "predicted_pd").agg(
        F.count_if(default == 1).alias("_pos"), F.count_if(default != 1).alias("_neg"),
        F.sum(F.when(default == 1, pd_).otherwise(0.0)).alias("_spos"), F.sum(F.when(default == 1, 0.0).otherwise(pd_)).alias("_sneg"),
    )
    auc = auc_from_histogram(spread(hist, "predicted_pd"), ["_end"], "predicted_pd", thresholds).select("_end", "n_obs", "auc", "gini")

    lgd = (default == 1) & F.col("realized_lgd").isNotNull()
    drawable = ccf_population(loads.withColumn("_row", F.lit(1)), thresholds=thresholds)
    means = {"pd": pd_, "dr": default, "lgd_predicted": F.when(lgd, F.col("predicted_lgd")), "lgd_realized": F.when(lgd, F.col("realized_lgd"))}
    of_defaults = {"ccf_predicted": "predicted_ccf", "ccf_realized": "realized_ccf", "ead_predicted": "ead_predicted", "ead_realized": "ead_realized"}

    def sums(rows: DataFrame, measures: dict) -> DataFrame:
        added = [f(c).alias(f"_{n}_{m}") for m, c in measures.items() for n, f in (("sum", F.sum), ("n", F.count))]
        return spread(rows.groupBy("_from", "_until").agg(F.count(F.lit(1)).alias("_rows"), *added))

    quarters = spark.range(first, last + 1).select(F.col("id").cast("int").alias("_end"))
    wide = quarters.join(sums(loads, means), "_end", "left").join(sums(drawable, of_defaults).withColumnRenamed("_rows", "_n_ccf"), "_end", "left").join(auc, "_end", "left")
    bias, lgd_bias, ccf_bias = _mean("dr") - _mean("pd"), _mean("lgd_realized") - _mean("lgd_predicted"), _mean("ccf_realized") - _mean("ccf_predicted")
    th, none = thresholds, F.lit(None).cast("string")
    by_auc = rag_status("auc", th.auc_green, th.auc_amber)
    metrics = [
        ("PD", "AUC", F.col("auc"), "n_obs", by_auc),
        ("PD", "Gini", F.col("gini"), "n_obs", by_auc),
        ("PD", "Calibration_Bias_Pct", bias * 100.0, "_rows", rag_status(bias, th.pd_bias_green, th.pd_bias_amber, ABSOLUTE)),
        ("PD", "Default_Rate_Pct", _mean("dr") * 100.0, "_rows", none),
        ("LGD", "LGD_Bias_Pct", lgd_bias * 100.0, "_n_lgd_realized", rag_status(lgd_bias, th.lgd_bias_green, th.lgd_bias_amber, ABSOLUTE)),
        ("EAD_CCF", "CCF_Bias_Pct", ccf_bias * 100.0, "_n_ccf", rag_status(ccf_bias, th.ccf_bias_green, th.ccf_bias_amber, ABSOLUTE)),
        ("EAD_CCF", "EAD_Ratio", safe_ratio(_mean("ead_realized"), _mean("ead_predicted")), "_n_ccf", none),
    ]
    rows = F.array(*[
        F.struct(F.lit(module).alias("module"), F.lit(name).alias("metric_name"), value.cast("double").alias("metric_value"),
                 F.coalesce(F.col(n), F.lit(0)).cast("long").alias("n_observations"), rag.alias("rag_status"))
        for module, name, value, n, rag in metrics
    ])
    year, quarter = F.floor(F.col("_end") / 4).cast("int"), F.col("_end") % 4
    return wide.select(F.last_day(F.make_date(year, quarter * 3 + 3, F.lit(1))).alias("as_of"), F.inline(rows))
