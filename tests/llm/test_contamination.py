import re

from demandlake.llm.contamination import contamination_report, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(texts, items):
    out = []
    for text in texts:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            w = words_of(item)
            for part in [w[i : i + 13] for i in range(max(1, len(w) - 12))] if w else []:
                for at in range(len(words) - len(part) + 1):
                    if words[at : at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        found.add(str(item_id))
        out.append((len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    return out


def test_matches_a_search_for_every_window(spark, make_docs, odd_texts):
    long_item = " ".join(f"w{i}" for i in range(30))
    items = [(1, long_item), (2, "One-TWO, three"), (3, "é Été"), (4, None), (5, " . "), (12, "one two three"), (12, "alpha alpha alpha")]
    filler = " ".join(f"clean{i}" for i in range(500))
    texts = odd_texts + [
        long_item.upper(),
        f"{filler} {' '.join(long_item.split()[4:17])} {filler}",
        " ".join(long_item.split()[:12]),
        "x One two; three four one two three",
        "é été É été",
        "alpha alpha alpha alpha alpha",
        f"{long_item} and {long_item}",
    ]
    docs = make_docs(texts)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contamination_report(docs, bench).collect()}
    want = dict(enumerate(brute_force(texts, items)))
    assert got == want
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, w in want.items() if not w[3]]


def test_repeated_rows_and_ids_each_get_an_answer(spark, make_docs):
    docs = make_docs(["one two three", "one two three", "clean", "one two three"], ids=[7, 7, 7, None])
    bench = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    got = sorted((r.doc_id or -1, r.n_hit, r.contaminated) for r in contamination_report(docs, bench).collect())
    assert got == [(-1, 3, True), (7, 0, False), (7, 3, True), (7, 3, True)]
    assert contamination_report(docs.limit(0), bench).count() == 0
    assert {r.contaminated for r in contamination_report(docs, bench.limit(0)).collect()} == {False}
