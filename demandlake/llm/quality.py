"""Quality rules: plain limits, then robust detection of documents unlike others of their language and source.

Each document is described by a few statistics. Per language and source, the minimum covariance
determinant method finds the centre and spread of the most concentrated three quarters of the documents,
which odd documents cannot distort. A document whose Mahalanobis distance from that centre is too large is
rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.llm.text import space_words, stored

MIN_WORDS = 50
CORE_SHARE = 0.75
MIN_GROUP = 200
#: Squared distance beyond which a document is rejected: the chi-square quantile that one in a million
#: documents exceeds under a normal distribution of four features.
MAX_DISTANCE2 = 33.4
#: The nearest CORE_SHARE of normal data in four dimensions vary less than all of it; this evens their variances out.
CORE_SCALE = 1.49
#: (name, least standard deviation): keeps a feature that hardly varies from rejecting small deviations. Where
#: none is usual, one symbol in nine words or a quarter of the words repeated is too far.
FEATURES = (("word_length", 0.08), ("symbols", 0.2), ("repeats", 0.2), ("dup_lines", 0.2))

#: Lines added to each document's number when its repeated ones are weighed: one of four is no sign, ten of thirty are.
SPARE_LINES = 10


def _sum(array: Column) -> Column:
    return F.aggregate(array, F.lit(0).cast("long"), lambda a, x: a + x)


def _repeated_words(words: Column, windows: Column) -> Column:
    """Words covered by windows of three words that occur at least twice. ``windows``: a hash per position.

    Sorting (hash, position) puts equal windows side by side; each repeated window then adds its three
    words, less those that the next repeated window covers too.
    """
    order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(order: Column) -> Column:
        same = F.filter(order, lambda x, k: (F.get(order, k - 1)["h"] == x["h"]) | (F.get(order, k + 1)["h"] == x["h"]))
        return F.sort_array(F.transform(F.filter(same, lambda x: x.isNotNull()), lambda x: x["i"]))

    def bound(value: Column, use) -> Column:
        """``use(value)`` with ``value`` computed once per row."""
        return F.element_at(F.transform(F.array(value), use), 1)

    covered = bound(order, lambda o: bound(repeated(o), lambda p: _sum(F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(covered)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text, with ``doc_id``, ``lang`` and ``source``; a NULL text counts as empty.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: characters that markup and code
    use; ``n_lines``: lines with a word; ``n_dup_lines``: of these, the ones that equal an earlier line; ``n_repeat_words``: words in
    three-word windows that occur twice or more.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \t-\r]"))
    split = docs.select("doc_id", "lang", "source", text.alias("text"), space_words(text).alias("words"), lines.alias("lines"))
    w = F.col("words")
    windows = F.when(F.size(w) >= 3, F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))).otherwise(
        F.array().cast("array<bigint>")
    )
    counted = split.select(
        "doc_id",
        "lang",
        "source",
        F.size(w).cast("long").alias("n_words"),
        _sum(F.transform(w, F.char_length)).alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        w,
        windows.alias("windows"),
    )
    return counted.withColumn("n_repeat_words", _repeated_words(w, F.col("windows"))).drop("words", "windows")


def fails_limits(stats_words: Column, repeated: Column) -> Column:
    """Too short, or more than half of the words repeat."""
    return (stats_words < MIN_WORDS) | (repeated * 100 > stats_words * 50)


def _features() -> list[Column]:
    """Means and shares on scales where ordinary documents are spread evenly around a centre."""
    n = F.greatest("n_words", F.lit(1))
    return [
        F.log((F.col("word_chars") + 1) / (n + 1) + 0.5),
        F.log(F.lit(1.0) + F.lit(20.0) * F.col("n_symbols") / n),
        F.log(F.lit(1.0) + F.lit(10.0) * F.col("n_repeat_words") / n),
        F.log(F.lit(1.0) + F.lit(10.0) * F.col("n_dup_lines") / (F.col("n_lines") + SPARE_LINES)),
    ]


def _moments(x: list[Column]) -> list[Column]:
    d = range(len(x))
    means = [F.avg(x[i]).alias(f"m{i}") for i in d]
    return means + [(F.covar_pop(x[i], x[j]) * CORE_SCALE).alias(f"c{i}{j}") for i in d for j in range(i + 1)]


def _factor(groups: DataFrame) -> DataFrame:
    """Add ``det`` and the lower triangular factor ``l*`` of each group's covariance, least spreads added."""
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            if i == j:
                rest = F.sqrt(F.greatest(rest + FEATURES[i][1] ** 2, F.lit(FEATURES[i][1] ** 2)))
            else:
                rest = rest / F.col(f"l{j}{j}")
            groups = groups.withColumn(f"l{i}{j}", rest)
    det = F.lit(1.0)
    for i in range(len(FEATURES)):
        det = det * F.col(f"l{i}{i}")
    return groups.withColumn("det", det * det)


def _distance2(x: list[Column]) -> Column:
    """Squared Mahalanobis distance of ``x`` from the group's centre, by forward substitution."""
    solved: list[Column] = []
    for i in range(len(x)):
        rest = x[i] - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * solved[k]
        solved.append(rest / F.col(f"l{i}{i}"))
    total = F.lit(0.0)
    for s in solved:
        total = total + s * s
    return total


def _pooled(stats: DataFrame) -> DataFrame:
    """Add ``pool``: language and source where they have enough documents, else the language, else all."""
    sizes = stats.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    by_lang = sizes.where(F.col("n") < MIN_GROUP).groupBy("lang").agg(F.sum("n").alias("rest"))
    sizes = sizes.withColumnsRenamed({"lang": "_l", "source": "_s"})
    joined = sizes.join(by_lang, sizes["_l"].eqNullSafe(by_lang["lang"]), "left").drop("lang")
    both = F.to_json(F.struct(F.lit(2).alias("level"), "_l", "_s"))
    pool = F.when(F.col("n") >= MIN_GROUP, both).when(F.col("rest") >= MIN_GROUP, F.to_json(F.struct(F.lit(1).alias("level"), "_l"))).otherwise(F.lit("all"))
    pools = joined.select("_l", "_s", pool.alias("pool"))
    return stats.join(pools, stats["lang"].eqNullSafe(pools["_l"]) & stats["source"].eqNullSafe(pools["_s"])).drop("_l", "_s")


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Per ``pool``, centre and spread of its most concentrated documents (``x0``, ``x1``, ... of ``vectors``).

    Starts from medians and quartile ranges and repeats concentration steps: keep the nearest
    ``CORE_SHARE`` of the documents and estimate anew from them. No step can enlarge the determinant of
    the covariance, so the steps end when no pool's determinant falls by over one part in a hundred.
    """
    d = range(len(FEATURES))
    x = [F.col(f"x{i}") for i in d]
    quartiles = vectors.groupBy("pool").agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, c in enumerate(x)])
    start = [F.get(f"q{i}", F.lit(1)).alias(f"m{i}") for i in d]
    spread = [F.pow((F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.35, 2) if i == j else F.lit(0.0) for i in d for j in range(i + 1)]
    names = [f"c{i}{j}" for i in d for j in range(i + 1)]
    now = _factor(stored(quartiles.select("pool", *start, *[s.alias(n) for s, n in zip(spread, names)]), "estimates"))
    before = None
    while True:
        far = vectors.join(now, "pool").select("pool", *x, _distance2(x).alias("d2"))
        edge = far.groupBy("pool").agg(F.percentile_approx("d2", CORE_SHARE, 1000).alias("edge"))
        core = far.join(edge, "pool").where("d2 <= edge")
        new = _factor(stored(core.groupBy("pool").agg(*_moments(x)), "estimates"))
        if before is not None:
            both = new.select("pool", "det").join(now.select("pool", F.col("det").alias("was")), "pool")
            if not both.where("det < 0.99 * was").limit(1).count():
                return now
        before = now = new


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The statistics of each document with ``base_failed``, ``distance2`` and ``kept``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored, and a NULL
    language or source forms a group like any other. One row per input row, repeated rows included. A
    document that fails the plain limits is not kept and does not shape the estimates. Sources with under
    ``MIN_GROUP`` such documents share their language's estimate, and small languages one for all; if even
    that has too few, nothing is rejected by distance.
    """
    stats = text_statistics(docs).withColumn("base_failed", fails_limits(F.col("n_words"), F.col("n_repeat_words")))
    stats = stored(stats.withColumns({f"x{i}": c for i, c in enumerate(_features())}), "statistics")
    passed = _pooled(stats.where("not base_failed"))
    vectors = passed.select("pool", *[f"x{i}" for i in range(len(FEATURES))])
    enough = vectors.groupBy("pool").agg((F.count(F.lit(1)) >= MIN_GROUP).alias("enough"))
    judged = passed.join(robust_estimates(vectors), "pool").join(enough, "pool")
    d2 = _distance2([F.col(f"x{i}") for i in range(len(FEATURES))])
    columns = ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    good = judged.select(*columns, d2.alias("distance2"), (~F.col("enough") | (d2 <= MAX_DISTANCE2)).alias("kept"))
    return good.unionByName(stats.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance2"), F.lit(False).alias("kept")))
