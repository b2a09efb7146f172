"""Rating grades over time: how facilities move between them, and what each one's defaults say about its PD."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditval.config import DEFAULT_THRESHOLDS, Thresholds
from creditval.functions.grading import ABSOLUTE, rag_status
from creditval.functions.stats import safe_ratio


def rating_migration(current: DataFrame, facility: str = "facility_id", date_col: str = "obs_date", grade: str = "rating_grade") -> DataFrame:
    """Moves of facilities between grades from one calendar year to the next.

    A facility's grade in a year is that of its latest observation with a grade.  Years without one
    are not bridged.  ``share_pct`` is the share of a move among all from the same grade and year.
    ``current`` has one row per facility and date; if it is partitioned by facility, no row is shuffled again.
    """
    graded = current.where(F.col(grade).isNotNull())
    yearly = graded.groupBy(facility, F.year(date_col).alias("from_year")).agg(F.max_by(grade, date_col).alias("from_grade"))
    by_facility = Window.partitionBy(facility).orderBy("from_year")
    paired = yearly.select(
        "from_year", "from_grade", F.lead("from_year").over(by_facility).alias("_next"), F.lead("from_grade").over(by_facility).alias("to_grade")
    )
    moves = paired.where(F.col("_next") == F.col("from_year") + 1).groupBy("from_year", "from_grade", "to_grade").agg(F.count(F.lit(1)).alias("n_facilities"))
    leaving = F.sum("n_facilities").over(Window.partitionBy("from_year", "from_grade"))
    return moves.withColumn("share_pct", F.col("n_facilities") * 100.0 / leaving)


def long_run_default_rate(current: DataFrame, grade: str = "rating_grade", date_col: str = "obs_date", pd_col: str = "predicted_pd",
                          default_col: str = "default_12m", thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Each grade's plain mean of yearly default rates against its average PD.

    Every year weighs the same, whatever its size.  Rows without a grade or an outcome are left out.
    """
    known = current.where(F.col(grade).isNotNull() & F.col(default_col).isNotNull())
    yearly = known.groupBy(F.col(grade).alias("rating_grade"), F.year(date_col).alias("_year")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(default_col).alias("_d"), F.sum(pd_col).alias("_pd"), F.count(pd_col).alias("_n_pd"),
    )
    out = yearly.groupBy("rating_grade").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.sum("_n").alias("n_obs"),
        F.sum("_d").cast("long").alias("n_defaults"),
        (F.avg(F.col("_d") / F.col("_n")) * 100.0).alias("long_run_dr_pct"),
        (safe_ratio(F.sum("_pd"), F.sum("_n_pd")) * 100.0).alias("predicted_pd_pct"),
    ).withColumn("bias_pct", F.col("long_run_dr_pct") - F.col("predicted_pd_pct"))
    return out.withColumn("rag_status", rag_status(F.col("bias_pct") / 100.0, thresholds.pd_bias_green, thresholds.pd_bias_amber, ABSOLUTE))
