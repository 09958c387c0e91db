"""Statistical fits as distributed aggregates: least squares, per-group trends, Poisson bootstrap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_trend(df: DataFrame, group: Sequence[str], x: str, y: str) -> DataFrame:
    """Per group: points, and the least-squares slope and intercept of ``y`` on ``x``.

    ``covar_pop`` and ``var_pop`` are computed with Spark's numerically stable merging of partial
    moments, so the fit is one partial/final aggregate. Fewer than two distinct ``x`` give NULLs.
    """
    fitted = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("days"),
        F.covar_pop(F.col(x).cast("double"), F.col(y).cast("double")).alias("_cov"),
        F.var_pop(F.col(x).cast("double")).alias("_var"),
        F.avg(F.col(x).cast("double")).alias("_mx"),
        F.avg(F.col(y).cast("double")).alias("_my"),
    )
    slope = F.when(F.col("_var") > 0, F.col("_cov") / F.col("_var"))
    return fitted.select(
        *group, "days", slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept")
    )


def poisson_weight(seed: int, *keys: Column) -> Column:
    """A Poisson(1) count per row, derived from a hash of ``keys`` and ``seed`` (the same on every retry).

    Inverse-CDF sampling on a uniform value built from a 64-bit hash; the Poisson(1) CDF is
    ``P(K <= k) = e^-1 * sum_{i<=k} 1/i!``.
    """
    u = (F.abs(F.xxhash64(F.lit(seed), *keys)) % F.lit(1 << 53)) / F.lit(float(1 << 53))
    cdf, term, out = 0.0, 1.0, F.lit(8)
    bounds = []
    for k in range(8):
        term = 1.0 if k == 0 else term / k
        cdf += term * 0.36787944117144233
        bounds.append((k, cdf))
    for k, c in reversed(bounds):
        out = F.when(u < F.lit(c), F.lit(k)).otherwise(out)
    return out


def binned_auc(scored: DataFrame, label: str, score: Column, bins: int = 10_000) -> float | None:
    """Area under the ROC curve from per-bin positive and negative counts (scores in one bin are ties).

    One aggregate to at most ``bins`` rows, then a running sum over those rows; the trapezoid rule over
    tied scores gives the usual tie-averaged AUC. NULL when either class is absent.
    """
    binned = scored.select(
        F.least(F.floor(score * bins), F.lit(bins - 1)).alias("_bin"), F.col(label).cast("double").alias("_y")
    )
    counts = binned.groupBy("_bin").agg(F.sum("_y").alias("_pos"), F.sum(1 - F.col("_y")).alias("_neg"))
    down = Window.orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, 0)
    curve = counts.select(
        "_pos", "_neg", F.sum("_pos").over(down).alias("_tp"), F.sum("_neg").over(down).alias("_fp")
    )
    area = curve.agg(
        F.sum(F.col("_neg") * (F.col("_tp") - F.col("_pos") / 2)).alias("_area"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    ).first()
    if not area or not area["_p"] or not area["_n"]:
        return None
    return float(area["_area"] / (area["_p"] * area["_n"]))
