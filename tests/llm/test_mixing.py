import math
from collections import Counter

from pyspark.sql import functions as F

from demandlake.llm.mixing import mixed, poisson_quantile, repetition_rates


def quantile(mean, draw):
    k, p, total = 0, math.exp(-mean), math.exp(-mean)
    while total <= draw:
        k += 1
        p *= mean / k
        total += p
    return k


def test_poisson_quantiles(spark):
    cases = [(m, u) for m in (0.01, 0.5, 1.0, 3.7, 40.0) for u in (0.0, 0.2, 0.5, 0.9, 0.999, 1 - 1e-9)]
    rows = spark.createDataFrame(cases, "m double, u double").select("m", "u", poisson_quantile(F.col("m"), F.col("u")).alias("k")).collect()
    assert {(r.m, r.u): r.k for r in rows} == {(m, u): quantile(m, u) for m, u in cases}


def test_weights_are_met_on_average_and_rows_keep_their_columns(make_docs):
    texts = [f"text {i:06d}" for i in range(6000)]
    sources = ["big"] * 5000 + ["small"] * 900 + [None] * 100
    docs = make_docs(texts, sources=sources)
    out = mixed(docs, {"big": 1, "small": 1})
    rows = out.collect()
    count = Counter(r.source for r in rows)
    assert set(count) == {"big", "small"}
    assert all(abs(count[s] - 3000) < 5 * math.sqrt(3000 * 4) for s in count)
    copies = Counter(r.doc_id for r in rows)
    assert sum(copies.values()) == len({(r.doc_id, r.copy) for r in rows})
    assert out.columns[: len(docs.columns)] == docs.columns
    order = [r.doc_id for r in rows]
    assert abs(sum(a < b for a, b in zip(order, order[1:])) / len(order) - 0.5) < 0.05


def test_odd_rows(make_docs, odd_texts):
    docs = make_docs(odd_texts + odd_texts, ids=[*range(len(odd_texts))] * 2, sources=[None, "a"] * len(odd_texts))
    again = lambda: sorted((r.doc_id, r.copy) for r in mixed(docs).collect())
    assert again() == again()
    rates = {r.source: r.rate for r in repetition_rates(docs).collect()}
    assert set(rates) == {None, "a"} and all(r > 0 for r in rates.values())
    assert mixed(docs.limit(0)).count() == 0 and mixed(docs, {"none": 1}).count() == 0


def test_columns_named_like_the_added_ones_stay(make_docs):
    docs = make_docs(["one", "two"]).selectExpr("doc_id", "text", "source", "'r' AS rate", "'c' AS copy")
    rows = mixed(docs, total=20.0).collect()
    assert rows and {(r.rate, r["copy"]) for r in rows} == {("r", "c")}
