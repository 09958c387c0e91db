"""Exact and approximate order statistics per group, without gathering any group in one task.

Exact statistics narrow down the value at the wanted rank by histogram refinement. Each (group, quantile)
keeps a bracket ``[lo, hi]`` known to hold the target position and the number of values below it. One pass
counts the values of every open bracket into ``bins`` equal-width buckets (a partial/final aggregate, so a
group holding a third of all rows is counted by every task in parallel) and keeps the bucket containing the
target. Once a bracket holds at most ``final_rows`` distinct values, or a single one, those are ranked
exactly. The bracket table has one row per group and quantile; it is broadcast behind a size check. When no
group has more than ``final_rows`` distinct values to begin with, the values are ranked directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlake.operators.joins import bounded_broadcast
from demandlake.sources.fs import cut_lineage, new_run_folder, shared_root


def _stored(df: DataFrame) -> DataFrame:
    """``df``, a small table, written to the shared folder and read back, so that Spark knows its size. A checkpoint
    keeps the size estimated from the joins before it, and these estimates multiply from round to round."""
    path = new_run_folder(df.sparkSession, "percentiles")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exact_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    count_name: str = "n",
    bins: int = 1024,
    final_rows: int = 50_000,
    max_rounds: int = 12,
) -> DataFrame:
    """Per group: the count of non-NULL values and, for each quantile q, the value at position
    ``ceil(q * n)`` (1-based) of the group's values sorted ascending, repeats kept (NaN sorts last).
    Results are input values, never interpolated.

    The source is read once, into a table of (group, value, copies) kept in the shared checkpoint folder
    (its partial aggregate collapses repeated values inside each task). Every later step reads that table.
    The result (one row per group) is materialised too, so using it more than once repeats no work.
    """
    group = list(group)
    shared_root(df.sparkSession)
    finite = ~F.isnan("_v")
    counts = cut_lineage(
        df.select(*group, F.col(value).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*group, "_v")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    stats = cut_lineage(counts.groupBy(*group).agg(
        F.sum("_k").alias("_n"),
        F.coalesce(F.sum(F.when(~finite, F.col("_k"))), F.lit(0)).alias("_nan"),
        F.count(F.lit(1)).alias("_distinct"),
        F.min(F.when(finite, F.col("_v"))).alias("_lo"),
        F.max(F.when(finite, F.col("_v"))).alias("_hi"),
    ))
    widest = stats.agg(F.max("_distinct")).first()[0] or 0
    if widest <= final_rows:
        return _stored(_rank_directly(counts, stats, group, quantiles, count_name))

    per_q = F.explode(F.array(*[F.struct(F.lit(k).alias("q"), F.lit(float(p)).alias("p")) for k, p in quantiles.items()]))
    brackets = stats.select(*group, "_n", "_nan", "_lo", "_hi", "_distinct", per_q.alias("_qq")).select(
        *group, "_n", "_nan", "_lo", "_hi", F.col("_qq.q").alias("_q"),
        F.greatest(F.ceil(F.col("_qq.p") * F.col("_n")), F.lit(1)).cast("long").alias("_t"),
        F.lit(0).cast("long").alias("_below"), F.col("_distinct").alias("_cnt"),
    )
    brackets = _stored(brackets)
    keys = [*group, "_q"]
    is_nan_answer = F.col("_t") > F.col("_n") - F.col("_nan")
    narrow_enough = (F.col("_cnt") <= final_rows) | (F.col("_lo") == F.col("_hi")) | is_nan_answer

    for _ in range(max_rounds):
        open_ = brackets.where(~narrow_enough).select(*keys, "_lo", "_hi", "_below", "_t")
        if open_.limit(1).count() == 0:
            break
        rows = counts.join(bounded_broadcast(open_), group).where(
            finite & (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
        )
        bucket = F.least(F.floor((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * bins), F.lit(bins - 1))
        hist = rows.groupBy(*keys, bucket.alias("_b")).agg(
            F.sum("_k").alias("_k"), F.count(F.lit(1)).alias("_d"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax")
        )
        upto = F.sum("_k").over(Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0))
        hist = hist.withColumn("_upto", upto).join(bounded_broadcast(open_.select(*keys, "_below", "_t")), keys)
        hit = (F.col("_below") + F.col("_upto") - F.col("_k") < F.col("_t")) & (F.col("_below") + F.col("_upto") >= F.col("_t"))
        chosen = hist.where(hit).select(
            *keys, F.col("_bmin").alias("_nlo"), F.col("_bmax").alias("_nhi"),
            (F.col("_below") + F.col("_upto") - F.col("_k")).alias("_nbelow"), F.col("_d").alias("_ncnt"),
        )
        brackets = _stored(brackets.join(chosen, keys, "left").select(
            *group, "_n", "_nan", F.coalesce("_nlo", "_lo").alias("_lo"), F.coalesce("_nhi", "_hi").alias("_hi"), "_q", "_t",
            F.coalesce("_nbelow", "_below").alias("_below"), F.coalesce("_ncnt", "_cnt").alias("_cnt"),
        ))

    settled = brackets.select(
        *keys, F.when(is_nan_answer, F.lit(float("nan"))).when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("_single"),
    )
    to_rank = brackets.where(~is_nan_answer & (F.col("_lo") != F.col("_hi"))).select(*keys, "_lo", "_hi", "_below", "_t")
    in_bracket = counts.join(bounded_broadcast(to_rank), group).where(
        finite & (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    )
    running = F.sum("_k").over(Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    walked = in_bracket.withColumn("_upto", F.col("_below") + running)
    ranked = walked.where((F.col("_upto") - F.col("_k") < F.col("_t")) & (F.col("_upto") >= F.col("_t"))).select(
        *keys, F.col("_v").alias("_ranked")
    )
    answers = settled.join(ranked, keys, "left").select(*keys, F.coalesce("_single", "_ranked").alias("_answer"))
    wide = answers.groupBy(*group).agg(*[F.max(F.when(F.col("_q") == k, F.col("_answer"))).alias(k) for k in quantiles])
    result = stats.select(*group, "_n").join(wide, group).select(*group, F.col("_n").alias(count_name), *quantiles.keys())
    return _stored(result)


def _rank_directly(
    counts: DataFrame, stats: DataFrame, group: list[str], quantiles: dict[str, float], count_name: str
) -> DataFrame:
    """The answer when no group has more distinct values than the final-step bound: walk each group's
    distinct values in order with a running count of copies and keep the value covering each target."""
    running = Window.partitionBy(*group).orderBy(F.col("_v").asc()).rowsBetween(Window.unboundedPreceding, 0)
    walked = counts.select(*group, "_v", "_k", F.sum("_k").over(running).alias("_upto")).join(
        bounded_broadcast(stats.select(*group, "_n")), group
    )
    aggs = [F.first("_n").alias(count_name)]
    for name, q in quantiles.items():
        target = F.greatest(F.ceil(F.lit(float(q)) * F.col("_n")), F.lit(1))
        hit = (F.col("_upto") - F.col("_k") < target) & (F.col("_upto") >= target)
        aggs.append(F.max(F.when(hit, F.col("_v"))).alias(name))
    return walked.groupBy(*group).agg(*aggs)


def approx_percentiles(
    df: DataFrame, group: Sequence[str], value: str, quantiles: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Per group: the row count and approximate quantiles from a mergeable sketch.

    Each task builds a bounded-size sketch per group and the sketches merge after the shuffle, so memory
    does not grow with the group's rows; the rank error is at most ``n / accuracy``.
    """
    qs = list(quantiles.values())
    sketch = F.percentile_approx(value, qs, accuracy)
    out = df.groupBy(*group).agg(F.count(F.lit(1)).alias("trip_count"), sketch.alias("_q"))
    return out.select(*group, "trip_count", *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])
