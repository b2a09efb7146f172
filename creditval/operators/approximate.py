"""Approximate back-test statistics for portfolios too large for exact ranking.

Exact ranks need a histogram with one row per distinct score, which for a
continuous score grows with the data.  These versions keep the work bounded
by the stated error instead:

* AUC: scores are counted in cells, first on a fixed logarithmic grid (cells
  0.1% wide in relative terms, so their number is bounded whatever the row
  count).  Pairs inside one cell count as ties, which moves the AUC by at most
  ``pos_c * neg_c / (2 P Q)``; a cell with a single score moves nothing.
  Cells that could add too much are split into equal parts of the range
  their scores cover, again and again until the total error stays below half
  the tolerance.  Only few cells can be that crowded, so the table of cells
  stays small even if every score is different.
* Deciles and quartiles: cut points come from ``percentile_approx`` (a
  mergeable quantile sketch, one partial per task), whose rank error is
  ``n / accuracy``; rows are then binned and every column computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditval.config import DEFAULT_THRESHOLDS, Thresholds
from creditval.functions.labels import normalize_text
from creditval.functions.stats import safe_ratio
from creditval.operators.discrimination import AUC_COLUMNS, auc_from_histogram
from creditval.operators.ranking import BROADCAST_EDGES, null_safe_join
from creditval.session import checkpoint_root

# Relative width of a grid cell and the offset that keeps cell numbers of
# positive scores above zero (the log of the smallest double is about -745).
GRID_STEP = math.log1p(1e-3)
GRID_OFFSET = 1_000_000
# Sketch accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Largest AUC error the cells may add (half of it is used as the bound).
AUC_TOLERANCE = 1e-3
# A crowded cell is split into so many.
CELL_PARTS = 64


def grid_cell(value: Column | str) -> Column:
    """Monotone integer cell of a double on a logarithmic grid: zero for 0,
    positive cells for positive values, negative cells for negative ones."""
    v = F.col(value) if isinstance(value, str) else value
    a = F.abs(v)
    finite = a < F.lit(float("inf"))
    k = F.floor(F.log(a) / F.lit(GRID_STEP)).cast("long") + F.lit(GRID_OFFSET)
    top = F.lit(4 * GRID_OFFSET).cast("long")
    magnitude = F.when(finite, k).otherwise(top)
    return F.when(v > 0, magnitude).when(v < 0, -magnitude).otherwise(F.lit(0).cast("long"))


def approx_auc_table(df: DataFrame, score: str = "predicted_pd", target: str = "default_12m",
                     group_cols: Sequence[str] = (), tolerance: float = AUC_TOLERANCE,
                     thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """AUC per group with ``|auc - exact| <= tolerance / 2``; counts exact.

    Same inputs, rows used and columns as :func:`auc_table`.
    """
    g = list(group_cols)
    if not g:
        out = approx_auc_table(df.withColumn("_all", F.lit(0)), score, target, ["_all"], tolerance, thresholds)
        return out.drop("_all")
    # Rows that are not usable have neither score nor class: they only keep their group.
    usable = F.col(score).isNotNull() & F.col(target).isNotNull()
    s = F.when(usable, F.col(score).cast("double"))
    # A cell is a numbered part of the cell above it, which goes by its lowest score.
    cell = [*g, "_above", "_part"]
    rows = df.select(*g, F.lit(0.0).alias("_above"), grid_cell(s).alias("_part"), s.alias("_s"),
                     F.when(usable, F.col(target) == 1).alias("_is_pos"))
    checkpoint_root(df.sparkSession)
    cells = _count_cells(rows, cell)
    # The roots of all cells' products pos * neg add up to sqrt(P * Q) at most (Cauchy-Schwarz).  So if none is above
    # tolerance * sqrt(P * Q), the products stay below tolerance * P * Q, and at most 1 / tolerance cells are above it.
    limit = F.lit(tolerance**2) * F.sum("_pos").cast("double") * F.sum("_neg").cast("double")
    limits = cells.groupBy(*g).agg(limit.alias("_limit"))
    too_many_ties = F.col("_pos").cast("double") * F.col("_neg").cast("double") > F.col("_limit")
    crowding = F.coalesce((F.col("_low") != F.col("_high")) & too_many_ties, F.lit(False))
    finished = None
    while True:
        marked = null_safe_join(cells, limits, g).withColumn("_crowded", crowding)
        kept = marked.where(~F.col("_crowded")).select(*g, F.col("_low").alias("_key"), "_pos", "_neg", "_spos", "_sneg")
        finished = kept if finished is None else finished.unionByName(kept)
        crowded = marked.where("_crowded").select(*cell, "_low", "_high")
        n_crowded = crowded.count()
        if not n_crowded:
            return auc_from_histogram(finished, g, "_key", thresholds)
        inside = F.floor((F.col("_s") - F.col("_low")) / (F.col("_high") - F.col("_low")) * CELL_PARTS)
        # The lowest and the highest score always part, so cells cannot be split forever.
        part = F.when(F.col("_s") == F.col("_low"), 0).when(F.col("_s") == F.col("_high"), CELL_PARTS - 1)
        part = part.otherwise(F.least(inside, F.lit(CELL_PARTS - 1))).cast("long")
        rows = null_safe_join(rows, F.broadcast(crowded) if n_crowded <= BROADCAST_EDGES else crowded, cell).select(
            *g, F.col("_low").alias("_above"), part.alias("_part"), "_s", "_is_pos"
        ).checkpoint(eager=True)
        cells = _count_cells(rows, cell)


def _count_cells(rows: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Per cell the rows and score sums of both classes, the lowest and the highest score."""
    is_pos, s = F.col("_is_pos"), F.col("_s")
    return rows.groupBy(*cell).agg(
        F.count_if(is_pos).alias("_pos"),
        F.count_if(~is_pos).alias("_neg"),
        F.sum(F.when(is_pos, s).otherwise(0.0)).alias("_spos"),
        F.sum(F.when(~is_pos, s).otherwise(0.0)).alias("_sneg"),
        F.min(s).alias("_low"),
        F.max(s).alias("_high"),
    ).checkpoint(eager=True)


def approx_auc_overall_and_segments(df: DataFrame, segment: str = "segment", score: str = "predicted_pd",
                                    target: str = "default_12m", tolerance: float = AUC_TOLERANCE,
                                    thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One row ``OVERALL`` and one per non-null segment (trimmed, upper-cased),
    from a single pass: every row is counted once overall and once in its segment."""
    scopes = F.array(
        F.struct(F.lit(0).alias("_scope"), F.lit("OVERALL").alias("_segment")),
        F.struct(F.lit(1).alias("_scope"), normalize_text(F.col(segment).cast("string")).alias("_segment")),
    )
    stacked = df.select(score, target, F.inline(scopes)).where(F.col("_segment").isNotNull())
    out = approx_auc_table(stacked, score, target, ["_scope", "_segment"], tolerance, thresholds)
    whole = df.sparkSession.createDataFrame([(0, "OVERALL")], "_scope int, _segment string")  # has its row even if df is empty
    out = out.join(whole, ["_scope", "_segment"], "full").fillna(0, ["n_obs", "n_defaults"]).fillna("N/A", ["rag_status"])
    return out.select(F.col("_segment").alias("segment"), *AUC_COLUMNS)


def approx_cut_points(df: DataFrame, value_col: str, fractions: Sequence[float],
                      accuracy: int = QUANTILE_ACCURACY) -> list[float]:
    """Sketch quantiles of the non-null values at ``fractions`` (a handful of
    numbers, returned to the driver)."""
    row = df.where(F.col(value_col).isNotNull()).agg(
        F.percentile_approx(F.col(value_col).cast("double"), list(fractions), accuracy)
    ).first()
    return list(row[0]) if row and row[0] is not None else []


def approx_calibration_deciles(df: DataFrame, pd_col: str = "predicted_pd", default_col: str = "default_12m",
                               k: int = 10, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Calibration per PD decile, binned by ``k - 1`` sketch cut points.

    A PD goes to the bin numbered by how many cut points lie below it, so
    tied PDs share a bin; every column is then exact for those bins.
    """
    used = df.where(F.col(pd_col).isNotNull())
    cuts = approx_cut_points(used, pd_col, [i / k for i in range(1, k)], accuracy)
    p = F.col(pd_col)
    decile = sum((F.when(p > F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    a = used.groupBy(decile.cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.sum(default_col).cast("long").alias("n_defaults"),
        F.count(default_col).alias("_dl"),
        F.avg(pd_col).alias("_mean"),
        F.min(pd_col).alias("_min"),
        F.max(pd_col).alias("_max"),
    )
    pred = F.col("_mean") * 100.0
    obs = safe_ratio(F.col("n_defaults").cast("double"), F.col("_dl")) * 100.0
    return a.select(
        "decile",
        "n_obs",
        "n_defaults",
        pred.alias("predicted_pd"),
        obs.alias("observed_dr"),
        (obs - pred).alias("bias"),
        (F.col("_min") * 100.0).alias("pd_min"),
        (F.col("_max") * 100.0).alias("pd_max"),
    )


def approx_quartiles(df: DataFrame, columns: Sequence[str], outlier_col: str = "predicted_pd",
                     multiplier: float | None = None, accuracy: int = QUANTILE_ACCURACY,
                     thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Sketch first and third quartiles of each column (NaN left out) in one
    scan, and the count of ``outlier_col`` values strictly outside the
    ``multiplier`` * IQR fences those quartiles give (null on other rows)."""
    mult = thresholds.iqr_multiplier if multiplier is None else multiplier
    spark = df.sparkSession

    def clean(c: str) -> Column:
        v = F.col(c).cast("double")
        return F.when(~F.isnan(v), v)

    row = df.agg(
        *[F.percentile_approx(clean(c), [0.25, 0.75], accuracy).alias(c) for c in columns]
    ).first()
    quartiles = {c: (row[c][0], row[c][1]) if row[c] is not None else (None, None) for c in columns}
    n_outliers = None
    if outlier_col in quartiles and quartiles[outlier_col][0] is not None:
        q1, q3 = quartiles[outlier_col]
        lo, hi = q1 - mult * (q3 - q1), q3 + mult * (q3 - q1)
        v = clean(outlier_col)
        n_outliers = df.agg(F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias("n")).first()["n"]
    elif outlier_col in quartiles:
        n_outliers = 0
    rows = [
        (c, quartiles[c][0], quartiles[c][1], n_outliers if c == outlier_col else None) for c in columns
    ]
    return spark.createDataFrame(rows, "variable string, q1 double, q3 double, n_outliers bigint")
