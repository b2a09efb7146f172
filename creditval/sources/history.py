"""Every version of each portfolio record, from the loads that delivered it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditval.config import PORTFOLIO_FIELDS
from creditval.functions.labels import nan_to_null
from creditval.sources.portfolio import normalize_dimensions

KEYS = ["facility_id", "obs_date"]
VALUES = [n for n, _ in PORTFOLIO_FIELDS if n not in (*KEYS, "cohort_quarter")]


def version_history(portfolio: DataFrame) -> DataFrame:
    """One row per version of a (facility_id, obs_date), with its validity period and the columns that changed.

    A load opens a version if a value differs from the load before, null being equal to null, so a file
    loaded twice opens none.  The portfolio as known at an instant is the versions with ``valid_from`` at or before
    it and ``valid_to`` after it or null.
    """
    rows = normalize_dimensions(nan_to_null(portfolio.select(*KEYS, "loaded_at", *VALUES)))
    loads = Window.partitionBy(*KEYS).orderBy("loaded_at")
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.lag(c).over(loads)), F.lit(c)) for c in VALUES])
    loaded = rows.withColumns({"_load": F.row_number().over(loads), "changed_columns": changed})
    opened = loaded.where((F.col("_load") == 1) | (F.col("changed_columns") != ""))
    return opened.select(
        *KEYS, F.row_number().over(loads).alias("version"), F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(loads).alias("valid_to"),
        F.when(F.col("_load") > 1, F.col("changed_columns")).alias("changed_columns"), *VALUES,
    )
