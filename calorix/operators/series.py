"""Ordered series with neighbour access that stays parallel when one series is huge.

Many operators need, for every row of a series, its position, its two
predecessors and its successor in series order, and a few whole-series
statistics. The direct plan is one window partitioned by the series key. That
plan puts each series into one task, which breaks down when a single series
(a faulty sensor, say) holds a large share of all rows.

:func:`ordered_series` therefore splits every series whose estimated size
exceeds ``max_rows`` into ``k`` contiguous time chunks and runs the window per
chunk. A small table with one row per chunk (its count, moments, first two and
last two values) then repairs what crosses chunk edges: positions, neighbours
and whole-series statistics. That table has at most ``total_rows / max_rows``
plus ``#hot series`` rows, so broadcasting it is safe. Series below the
threshold (normally all of them) take the one-window path with no extra work.

Sizes are estimated from a sample; the estimate only decides how the work is
split, never what is computed, so results are exact whatever the sample says.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calorix.session import checkpoint_root

#: Default largest number of rows one window task should hold for one series.
DEFAULT_MAX_ROWS = 4_000_000
#: Rows that one task of a series shuffle should hold, at some 450 bytes each while they are grouped, sorted and framed.
TASK_ROWS = 250_000
#: Default fraction of rows sampled to find oversized series.
DEFAULT_SAMPLE_FRACTION = 0.01

SERIES_COLUMNS = ("pos", "n", "prev1", "prev2", "next1", "sd", "vmin", "vmax", "last1", "last2")


def task_count(spark: SparkSession, rows: int) -> int:
    """Tasks for a series shuffle of ``rows`` rows, so that the memory of one does not grow with the table.

    Adaptive execution joins shuffle partitions by their compressed size, which says little about the memory that
    series need; it leaves explicit counts alone.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def _millis(c: Column) -> Column:
    return F.unix_millis(c)


def find_hot_series(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_rows: int = DEFAULT_MAX_ROWS,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    seed: int = 17,
    presampled: bool = False,
) -> DataFrame:
    """Series whose estimated row count exceeds ``max_rows``, with a chunk count ``_k``.

    With ``presampled=True``, ``df`` is already a ``fraction`` sample (taken, for
    instance, from raw records before an expensive decode).

    Returns at most about ``total_rows / max_rows`` rows (each has an estimated
    ``max_rows`` or more behind it), which is what makes broadcasting it safe.
    """
    sample = df.select(*keys, time_col)
    if fraction < 1.0 and not presampled:
        sample = sample.sample(withReplacement=False, fraction=fraction, seed=seed)
    est = sample.groupBy(*keys).agg(
        (F.count(F.lit(1)) / F.lit(fraction)).alias("_est"),
        F.min(_millis(F.col(time_col))).alias("_tmin"),
        F.max(_millis(F.col(time_col))).alias("_tmax"),
    )
    return est.where(F.col("_est") > F.lit(max_rows)).select(
        *keys, F.ceil(F.col("_est") / F.lit(max_rows)).cast("long").alias("_k"), "_tmin", "_tmax"
    )


def find_hot_copies(
    sample: DataFrame,
    identity: Sequence[str],
    max_rows: int = DEFAULT_MAX_ROWS,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
) -> DataFrame:
    """Record identities whose copies alone exceed ``max_rows`` (estimated from a ``fraction`` sample).

    Each returned identity stands for at least ``max_rows`` rows, so the result
    has at most ``total_rows / max_rows`` rows.
    """
    est = sample.groupBy(*identity).agg((F.count(F.lit(1)) / F.lit(fraction)).alias("_copies"))
    return est.where(F.col("_copies") > F.lit(max_rows)).select(*identity)


def _collapse_hot_copies(df: DataFrame, identity: Sequence[str], hot_ids: DataFrame) -> DataFrame:
    """Rows of ``df`` with the copies of hot identities reduced to one row each.

    Those rows go through a partial aggregate, so their copies collapse within
    every map task before any shuffle; all other rows are untouched.
    """
    ids = F.broadcast(hot_ids)
    normal = df.join(ids, list(identity), "left_anti")
    collapsed = df.join(ids, list(identity), "left_semi").dropDuplicates(list(identity))
    return normal.unionByName(collapsed)


def _tag_chunks(df: DataFrame, keys: Sequence[str], time_col: str, hot: DataFrame | None) -> DataFrame:
    if hot is None:
        return df
    tagged = df.join(F.broadcast(hot), list(keys), "left")
    span = F.col("_tmax") - F.col("_tmin") + F.lit(1)
    raw = F.floor((_millis(F.col(time_col)) - F.col("_tmin")) * F.col("_k") / span)
    chunk = F.when(F.col("_k").isNull(), F.lit(0)).otherwise(
        F.least(F.greatest(raw, F.lit(0)), F.col("_k") - 1)
    )
    return (
        tagged.withColumn("_chunk", chunk.cast("long"))
        .withColumn("_hot", F.col("_k").isNotNull())
        .drop("_k", "_tmin", "_tmax")
    )


def _chunk_window(df: DataFrame, part: Sequence[str], order: Sequence[Column], value: str) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(*order)
    wall = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    v = F.col(value)
    first_pass = df.select(
        "*",
        (F.row_number().over(w) - 1).alias("_rn"),
        F.count(F.lit(1)).over(wall).alias("_cn"),
        F.lag(v, 1).over(w).alias("prev1"),
        F.lag(v, 2).over(w).alias("prev2"),
        F.lead(v, 1).over(w).alias("next1"),
        F.stddev_samp(v).over(wall).alias("_c_sd"),
        F.avg(v).over(wall).alias("_c_mean"),
        F.min(v).over(wall).alias("_c_min"),
        F.max(v).over(wall).alias("_c_max"),
        F.first(v).over(wall).alias("_c_first1"),
        F.last(v).over(wall).alias("_c_last1"),
    )
    return first_pass.withColumn(
        "_c_last2", F.max(F.when(F.col("_rn") == F.col("_cn") - 2, v)).over(wall)
    )


def _chunk_repairs(hot_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per chunk of an oversized series: offsets, edge neighbours, whole-series stats."""
    summary = hot_rows.where(F.col("_rn") == 0).select(
        *keys, "_chunk", "_cn", "_c_sd", "_c_mean", "_c_min", "_c_max", "_c_first1", "_c_last1", "_c_last2"
    )
    m2 = F.coalesce(F.pow(F.col("_c_sd"), 2) * (F.col("_cn") - 1), F.lit(0.0))
    summary = summary.withColumn("_c_m2", m2).withColumn("_c_sum", F.col("_c_mean") * F.col("_cn"))
    by_series = Window.partitionBy(*keys)
    ordered = by_series.orderBy("_chunk")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    all_ordered = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rep = summary.select(
        "*",
        F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cn").over(by_series).alias("_sn"),
        F.sum("_c_sum").over(by_series).alias("_ssum"),
        F.min("_c_min").over(by_series).alias("_smin"),
        F.max("_c_max").over(by_series).alias("_smax"),
        F.lag("_c_last1", 1).over(ordered).alias("_p_last1"),
        F.lag("_c_last2", 1).over(ordered).alias("_p_last2"),
        F.lag("_cn", 1).over(ordered).alias("_p_cn"),
        F.lag("_c_last1", 2).over(ordered).alias("_pp_last1"),
        F.lead("_c_first1", 1).over(ordered).alias("_n_first1"),
        F.last("_c_last1").over(all_ordered).alias("_s_last1"),
    )
    mean = F.col("_ssum") / F.col("_sn")
    rep = rep.withColumn("_smean", mean)
    rep = rep.withColumn(
        "_dev", F.col("_c_m2") + F.col("_cn") * F.pow(F.col("_c_mean") - F.col("_smean"), 2)
    )
    full = by_series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rep = rep.withColumn("_sm2", F.sum("_dev").over(full))
    last_chunk = F.col("_chunk") == F.max("_chunk").over(full)
    # Second-to-last value of the series: inside the last chunk when it has two rows,
    # else the last value of the chunk before it.
    s_last2_here = F.when(last_chunk, F.when(F.col("_cn") >= 2, F.col("_c_last2")).otherwise(F.col("_p_last1")))
    rep = rep.withColumn("_s_last2", F.max(s_last2_here).over(full))
    prev_last2 = F.when(F.col("_p_cn") >= 2, F.col("_p_last2")).otherwise(F.col("_pp_last1"))
    return rep.select(
        *keys,
        "_chunk",
        F.col("_offset").alias("_r_offset"),
        F.col("_sn").alias("_r_n"),
        F.when(F.col("_sn") > 1, F.sqrt(F.col("_sm2") / (F.col("_sn") - 1))).alias("_r_sd"),
        F.col("_smin").alias("_r_min"),
        F.col("_smax").alias("_r_max"),
        F.col("_s_last1").alias("_r_last1"),
        F.col("_s_last2").alias("_r_last2"),
        F.col("_p_last1").alias("_r_prev_last1"),
        prev_last2.alias("_r_prev_last2"),
        F.col("_n_first1").alias("_r_next_first1"),
    )


def ordered_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    time_col: str,
    distinct_on: Sequence[str] | None = None,
    max_rows: int = DEFAULT_MAX_ROWS,
    sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
    hot: DataFrame | None = None,
    detect_hot: bool = True,
    sample: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add per-row series context to ``df``.

    Series are the groups of ``keys`` ordered by ``order`` (ascending, nulls first);
    ``time_col`` is the leading time column used to split oversized series.
    ``distinct_on`` names columns that identify a row; copies are removed inside
    the same shuffle that groups the series, so deduplication costs no extra exchange.

    Added columns: ``pos`` (0-based), ``n``, ``prev1``/``prev2`` (values one and two
    rows earlier), ``next1``, ``sd`` (sample standard deviation, null for one row),
    ``vmin``, ``vmax``, ``last1``/``last2`` (last and second-to-last value).

    ``sample`` optionally gives rows already sampled at ``sample_fraction`` with
    the same key columns; without it ``df`` itself is sampled. ``tasks`` is the number of
    tasks that share the series (see :func:`task_count`); without it Spark chooses.
    """
    keys = list(keys)
    if hot is None and detect_hot:
        source = df if sample is None else sample
        if sample is None and sample_fraction < 1.0:
            source = df.sample(withReplacement=False, fraction=sample_fraction, seed=17)
        candidates = find_hot_series(source, keys, time_col, max_rows, sample_fraction, presampled=True)
        hot_rows = candidates.collect()  # bounded: at most total_rows / max_rows entries
        if hot_rows:
            hot = df.sparkSession.createDataFrame(hot_rows, candidates.schema)
        if distinct_on and all(c in source.columns for c in distinct_on):
            copies = find_hot_copies(source, distinct_on, max_rows, sample_fraction)
            copy_rows = copies.collect()  # bounded like the hot series
            if copy_rows:
                df = _collapse_hot_copies(df, distinct_on, df.sparkSession.createDataFrame(copy_rows, copies.schema))
    tagged = _tag_chunks(df, keys, time_col, hot)
    # ``_hot`` depends on the key only; keeping it in the partitioning lets the
    # filter on it reach below the window, so the chunk summaries touch hot rows only.
    part = keys if hot is None else keys + ["_chunk", "_hot"]
    if hot is not None:
        # Materialise once (in the shared checkpoint folder): the chunk summaries
        # read the oversized series a second time.
        checkpoint_root(df.sparkSession)
        tagged = tagged.checkpoint(eager=True)
    staged = tagged.repartition(tasks, *part) if tasks else tagged.repartition(*part)
    if distinct_on:
        staged = staged.dropDuplicates(list(distinct_on) + part)
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    windowed = _chunk_window(staged, part, order_cols, value)
    plain = windowed.select(
        "*",
        F.col("_rn").alias("pos"),
        F.col("_cn").alias("n"),
        F.col("_c_sd").alias("sd"),
        F.col("_c_min").alias("vmin"),
        F.col("_c_max").alias("vmax"),
        F.col("_c_last1").alias("last1"),
        F.col("_c_last2").alias("last2"),
    )
    if hot is None:
        return _drop_internal(plain)
    repairs = _chunk_repairs(windowed.where(F.col("_hot")), keys)
    fixed = plain.join(F.broadcast(repairs), keys + ["_chunk"], "left")
    is_hot = F.col("_r_n").isNotNull()

    def pick(repaired: Column, name: str) -> Column:
        return F.when(is_hot, repaired).otherwise(F.col(name)).alias(name)

    rn = F.col("_rn")
    out = fixed.select(
        *[c for c in plain.columns if c not in SERIES_COLUMNS],
        pick(F.col("_r_offset") + rn, "pos"),
        pick(F.col("_r_n"), "n"),
        pick(F.when(rn == 0, F.col("_r_prev_last1")).otherwise(F.col("prev1")), "prev1"),
        pick(
            F.when(rn == 0, F.col("_r_prev_last2"))
            .when(rn == 1, F.col("_r_prev_last1"))
            .otherwise(F.col("prev2")),
            "prev2",
        ),
        pick(F.when(rn == F.col("_cn") - 1, F.col("_r_next_first1")).otherwise(F.col("next1")), "next1"),
        pick(F.col("_r_sd"), "sd"),
        pick(F.col("_r_min"), "vmin"),
        pick(F.col("_r_max"), "vmax"),
        pick(F.col("_r_last1"), "last1"),
        pick(F.col("_r_last2"), "last2"),
    )
    return _drop_internal(out)


def _drop_internal(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])
