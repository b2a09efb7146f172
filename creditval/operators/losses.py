"""Expected against realized credit loss in money: the PD, LGD and EAD models together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditval.functions.labels import normalize_text
from creditval.functions.stats import safe_ratio


def expected_loss_backtest(current: DataFrame) -> DataFrame:
    """Expected and realized loss per segment and observation year.

    Expected loss is PD x LGD x exposure.  A predicted LGD exists for defaults only, so the mean of a segment's
    defaults, over all years, stands for each of its rows; it is a common factor, and sums of PD x
    exposure are enough.  A default whose loss or exposure is not known yet counts with the predicted one.
    Rows need an outcome, limit, drawn balance, CCF and a PD within [0, 1].
    """
    pd_, limit, drawn, ccf, lgd, ead = map(F.col, ("predicted_pd", "credit_limit", "current_drawn", "predicted_ccf", "realized_lgd", "ead_realized"))
    complete = F.col("default_12m").isNotNull() & limit.isNotNull() & drawn.isNotNull() & ccf.isNotNull() & pd_.between(0, 1)
    defaulted, predicted = F.col("default_12m") == 1, drawn + F.greatest(limit - drawn, F.lit(0.0)) * ccf
    exposure, lgd_predicted = F.coalesce(ead, predicted), F.when(defaulted, F.col("predicted_lgd"))
    sums = current.where(complete).groupBy(normalize_text("segment").alias("segment"), F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count_if(defaulted).alias("n_defaults"),
        F.count_if(defaulted & (lgd.isNull() | ead.isNull())).alias("n_open"),
        F.sum(pd_ * predicted).alias("_expected"),
        F.coalesce(F.sum(F.when(defaulted, lgd * exposure)), F.lit(0.0)).alias("_realized"),
        F.coalesce(F.sum(F.when(defaulted & lgd.isNull(), exposure)), F.lit(0.0)).alias("_open"),
        F.sum(lgd_predicted).alias("_lgd"),
        F.count(lgd_predicted).alias("_n_lgd"),
    )
    segment = Window.partitionBy("segment")
    sums = sums.withColumn("_lgd", safe_ratio(F.sum("_lgd").over(segment), F.sum("_n_lgd").over(segment)))
    losses = sums.withColumns({
        "expected_loss": F.col("_expected") * F.col("_lgd"),
        "realized_loss": F.when(F.col("_lgd").isNotNull(), F.col("_realized") + F.col("_open") * F.col("_lgd")),
    })
    return losses.select(
        "segment", "year", "n_obs", "n_defaults", "n_open", "expected_loss", "realized_loss", safe_ratio("realized_loss", "expected_loss").alias("loss_ratio")
    )
