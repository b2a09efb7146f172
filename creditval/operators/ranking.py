"""Exact ranks, quantile bins and quantiles, computed without a one-task window.

Everything that needs "how many rows lie below this value" (AUC, decile bins,
PSI bins, exact quartiles) goes through :func:`cumulative_counts`, which works
on a histogram: one row per (group, value) with counts.  For scores with many
repeats the histogram is tiny; for continuous values it can be as large as
the input, so it is never put through a single window partition:

1. the histogram is cut into ranges of (group, value), as for a sort, and
   checkpointed with the number of each row's range,
2. range totals (one row per group and range) give running offsets per group,
3. a running sum inside each (group, range) adds the rest.

A histogram of any size takes this path; like any shuffle it has as many
ranges as the session's shuffle partitions, fewer where these would be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditval.session import checkpoint_root

# Edge tables of at most this many rows (groups x bins) are sent to all tasks;
# larger ones are joined by a shuffle on the group columns.
BROADCAST_EDGES = 1_000_000
# The sketch that brackets an exact quantile errs by one in so many ranks.
SKETCH_ACCURACY = 10_000


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; one copy of each key column."""
    keys = list(keys)
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("full", "outer", "full_outer", "right", "right_outer"):
        others = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
        return joined.select(*[F.coalesce(left[k], F.col(f"_r_{k}")).alias(k) for k in keys], *others)
    return joined.drop(*[f"_r_{k}" for k in keys])


def _window(partition: Sequence[str]) -> Window:
    return Window.partitionBy(*partition) if partition else Window.partitionBy()


def cumulative_counts(
    hist: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_cols: Sequence[str],
) -> DataFrame:
    """Add ``<c>_below`` and ``<c>_total`` for every count column ``c``.

    ``hist`` has one row per (group, value).  ``<c>_below`` sums ``c`` over
    the group's smaller values (NULL is the smallest) and ``<c>_total`` over
    the whole group.
    """
    g = list(group_cols)
    # The rows must keep their range while they are read twice, so they are
    # written to the shared folder, which also cuts the lineage.
    checkpoint_root(hist.sparkSession)
    ranges = hist.repartitionByRange(*g, value_col).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.unboundedPreceding
    by_group = _window(g)
    earlier = by_group.orderBy("_range").rowsBetween(before, -1)
    totals = ranges.groupBy(*g, "_range").agg(*[F.sum(c).alias(f"_rt_{c}") for c in count_cols])
    offsets = totals.select(
        *g,
        "_range",
        *[F.coalesce(F.sum(f"_rt_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}") for c in count_cols],
        *[F.sum(f"_rt_{c}").over(by_group).alias(f"{c}_total") for c in count_cols],
    )
    within = Window.partitionBy(*g, "_range").orderBy(value_col).rowsBetween(before, -1)
    return null_safe_join(ranges, offsets, [*g, "_range"]).select(
        *hist.columns,
        *[(F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"{c}_below") for c in count_cols],
        *[f"{c}_total" for c in count_cols],
    )


def quantile_bin(below: Column | str, count: Column | str, total: Column | str, k: int) -> Column:
    """``floor(r * k / (n + 1))`` with ``r`` the average rank of a tied value.

    ``r = below + (count + 1) / 2``; all operands are whole numbers, so the
    quotient is computed as ``(2*below + count + 1) * k / (2 * (n + 1))``.
    """
    b = F.col(below) if isinstance(below, str) else below
    c = F.col(count) if isinstance(count, str) else count
    n = F.col(total) if isinstance(total, str) else total
    num = (F.lit(2) * b + c + F.lit(1)).cast("double") * F.lit(float(k))
    return F.floor(num / (F.lit(2.0) * (n.cast("double") + F.lit(1.0)))).cast("int")


def value_histogram(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per (group, non-null value): ``_n`` rows plus extra aggregates."""
    extra = [agg.alias(name) for name, agg in (sums or {}).items()]
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_n"), *extra)
    )


def binned_histogram(
    df: DataFrame,
    value_col: str,
    k: int,
    group_cols: Sequence[str] = (),
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """The value histogram with each value's quantile bin (``_bin``)."""
    hist = value_histogram(df, value_col, group_cols, sums)
    cum = cumulative_counts(hist, group_cols, value_col, ["_n"])
    return cum.withColumn("_bin", quantile_bin("_n_below", "_n", "_n_total", k)).drop("_n_below")


def bin_edges(binned: DataFrame, value_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per (group, bin) its largest value, the bin's upper edge."""
    return binned.groupBy(*group_cols, "_bin").agg(F.max(value_col).alias("_edge"))


def assign_bins(
    df: DataFrame,
    value_col: str,
    edges: DataFrame,
    group_cols: Sequence[str] = (),
    out: str = "bin",
) -> DataFrame:
    """Give each row the first bin whose edge is at least its value.

    Values above every edge go to the last bin; a NULL value, or one of a
    group without edges, gets a NULL bin.  Each row finds its bin by a binary
    search in its group's sorted edges, so any number of bins will do.
    """
    g = list(group_cols)
    v = F.col(value_col)
    if g:
        checkpoint_root(df.sparkSession)
        edges = edges.checkpoint(eager=True)
    by_edge = F.array_sort(F.collect_list(F.struct(F.col("_edge").alias("edge"), F.col("_bin").alias("bin"))))
    halvings = F.sequence(F.ceil(F.log2(F.size("_edges") + 1)).cast("int"), F.lit(0))
    steps = F.transform(halvings, lambda i: F.pow(F.lit(2.0), i).cast("int"))
    lookup = edges.groupBy(*g).agg(by_edge.alias("_edges")).select(*g, F.struct("_edges", steps.alias("_steps")).alias("_lookup"))
    if g:
        small = edges.count() <= BROADCAST_EDGES
        found = null_safe_join(df, F.broadcast(lookup) if small else lookup, g, "left")
    else:
        found = df.withColumn("_lookup", lookup.scalar())
    sorted_edges = F.col("_lookup._edges")
    n_smaller = F.aggregate(
        F.col("_lookup._steps"), F.lit(0),
        lambda n, step: F.when(F.get(sorted_edges, n + step - 1)["edge"] < v, n + step).otherwise(n),
    )
    bin_ = F.get(sorted_edges, F.least(n_smaller, F.size(sorted_edges) - 1))["bin"]
    return found.withColumn(out, F.when(v.isNotNull(), bin_).cast("int")).drop("_lookup")


def rank_groups(df: DataFrame, value_col: str, k: int = 10, group_cols: Sequence[str] = (), out: str = "bin") -> DataFrame:
    """Add a 0-based quantile bin of ``value_col``; ties always share a bin.

    ``bin = floor(r * k / (n + 1))`` where ``n`` counts the group's non-null
    values and ``r`` is the average ascending rank of the row's value.  Bins
    may be unequal or empty; a NULL value gets a NULL bin.  Unlike ``ntile``,
    tied values are never split between bins.
    """
    binned = binned_histogram(df, value_col, k, group_cols)
    return assign_bins(df, value_col, bin_edges(binned, value_col, group_cols), group_cols, out)


def exact_quantiles(
    long_df: DataFrame,
    group_col: str,
    value_col: str,
    probs: Sequence[float],
) -> DataFrame:
    """Averaged empirical quantiles per group (Hyndman and Fan definition 2).

    With the ``n`` non-null values sorted, the p-quantile is the mean of the
    j-th and (j+1)-th values when ``n*p`` is a whole number ``j``, else the
    value at position ``ceil(n*p)``.  Returns one row per group that has
    values, with a column ``q<i>`` per probability.

    A sketch brackets each quantile first.  Only the values inside a bracket
    are ranked; those below it count as one value, those above not at all.
    The groups are few, such as column names: the driver holds their brackets.
    """
    spark, v = long_df.sparkSession, F.col(value_col)
    margin = 5 / SKETCH_ACCURACY
    ends = [min(1.0, max(0.0, p + side)) for p in probs for side in (-margin, margin)]
    sketch = long_df.groupBy(group_col).agg(F.count(v).alias("n"), F.percentile_approx(v, ends, SKETCH_ACCURACY).alias("ends"))
    brackets = [
        (r[group_col], i, float(p), r["n"], float(r["ends"][2 * i]), float(r["ends"][2 * i + 1]))
        for r in sketch.collect() if r["n"] for i, p in enumerate(probs)
    ]
    kind = long_df.schema[group_col].dataType.simpleString()
    brackets = spark.createDataFrame(brackets, f"`{group_col}` {kind}, _q int, _p double, _all bigint, _low double, _high double")
    near = null_safe_join(long_df, F.broadcast(brackets), [group_col]).where(v <= F.col("_high"))
    near = near.withColumn(value_col, F.when(v < F.col("_low"), float("-inf")).otherwise(v))
    keys = [group_col, "_q", "_p", "_all"]
    cum = cumulative_counts(value_histogram(near, value_col, keys), keys, value_col, ["_n"])

    def value_at(position: Column) -> Column:
        """The value at a 1-based position: that of the row with below < position <= below + n."""
        return F.max(F.when((F.col("_n_below") < position) & (position <= F.col("_n_below") + F.col("_n")), v))

    np_ = F.col("_all") * F.col("_p")
    first = F.greatest(F.ceil(np_), F.lit(1))
    second = F.least(F.greatest(F.floor(np_) + 1, F.lit(1)), F.col("_all"))
    found = cum.groupBy(group_col, "_q").agg(((value_at(first) + value_at(second)) / 2).alias("_value"))
    return found.groupBy(group_col).agg(*[F.max(F.when(F.col("_q") == i, F.col("_value"))).alias(f"q{i}") for i in range(len(probs))])
