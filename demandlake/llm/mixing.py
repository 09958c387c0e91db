"""Mix sources in wanted proportions by repeating documents a random, Poisson-distributed number of times.

Each source has a mean repetition rate: the volume wanted from it over the volume it has. A document's hash
is its uniform draw, and its number of copies is the Poisson quantile of that draw. No document needs to
know of any other, so the result is the same however the rows are distributed, and when a task runs again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.llm.text import stored

#: Sources are weighted by their volume to this power: 1 keeps their shares, 0 makes all equal.
FLATTENING = 0.7
_UNITS = float(1 << 52)


def uniform(seed: int, *columns: Column) -> Column:
    """A number from 0 (included) to 1 (excluded) that depends on the columns' values and the seed alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) / _UNITS


def poisson_quantile(mean: Column, draw: Column) -> Column:
    """The least number whose Poisson distribution function exceeds ``draw``.

    The sum runs to where less probability is left than a draw can tell apart. That end comes from the
    mean, so no draw is cut short.
    """
    last = F.ceil(mean + 12 * F.sqrt(mean) + 40).cast("int")
    start = F.struct((-mean).alias("log_p"), F.exp(-mean).alias("reached"), F.lit(0).alias("count"))

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(mean) - F.log(k)
        return F.struct(
            log_p.alias("log_p"),
            (state["reached"] + F.exp(log_p)).alias("reached"),
            F.when(state["reached"] <= draw, k).otherwise(state["count"]).alias("count"),
        )

    counted = F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["count"])
    return F.when(mean > 0, F.when(draw < F.exp(-mean), F.lit(0)).otherwise(counted)).otherwise(F.lit(0))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, total: float = 1.0) -> DataFrame:
    """(``source``, ``rate``): how often, on average, a document of each source is to appear.

    ``weights`` are wanted shares by source, in any unit; a source that it leaves out gets none. Without
    them, shares follow the sources' characters to the power ``FLATTENING``. ``total`` is the wanted
    volume as a multiple of the volume there is.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.char_length(F.coalesce("text", F.lit(""))) + 1).cast("double").alias("size"))
    if weights is None:
        wanted = sizes.withColumn("weight", F.pow("size", F.lit(FLATTENING)))
    else:
        table = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "_source string, weight double")
        wanted = sizes.join(table, sizes["source"].eqNullSafe(table["_source"]), "left").drop("_source").fillna(0.0, ["weight"])
    sums = wanted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.lit(total) * F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")
    return wanted.join(F.broadcast(sums), F.lit(True)).select("source", F.when(F.col("all_weight") > 0, rate).otherwise(F.lit(0.0)).alias("rate"))


def mixed(docs: DataFrame, weights: Mapping[str, float] | None = None, total: float = 1.0, seed: int = 7) -> DataFrame:
    """``docs`` with every row repeated by its Poisson count, in random order.

    All columns are kept; ``copy`` (from 0), ``rate`` and ``draw_key`` are added, but for those whose names ``docs``
    has already. Rows are dealt to
    partitions by a hash of document and copy and sorted by it there, which is a global shuffle. A NULL
    source is a source like any other, a NULL text counts as one character. Rows that agree in ``doc_id``
    and text share their draw, so repeated rows get equal counts. No rows, or no weight, give no rows.
    """
    rates = stored(repetition_rates(docs, weights, total), "rates").toDF("_source", "_rate")
    marked = docs.withColumn("_draw", F.xxhash64("doc_id", "text"))
    known = marked.join(rates, marked["source"].eqNullSafe(rates["_source"])).drop("_source")
    copies = poisson_quantile(F.col("_rate"), uniform(seed, F.col("_draw")))
    each = known.withColumn("_copies", copies).where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
    keyed = each.withColumn("_draw_key", F.xxhash64(F.lit(seed + 1), "_draw", "_copy"))
    added = [F.col(f"_{c}").alias(c) for c in ("rate", "copy", "draw_key") if c not in docs.columns]
    return keyed.repartition("_draw_key").sortWithinPartitions("_draw_key").select(*docs.columns, *added)
