import random

import numpy as np
import xxhash

from demandlake.llm.near_duplicates import MAX_BITS, _codewords, components, drop_near_duplicates, fingerprint, fingerprint_links, golay_keys, near_duplicate_groups


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(prints):
    """The smallest member of each fingerprint's component, by comparing all pairs."""
    parent = {p: p for p in prints}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for x in prints:
        for y in prints:
            if (x ^ y).bit_count() <= MAX_BITS:
                a, b = sorted((find(x), find(y)))
                parent[b] = a
    return {p: find(p) for p in prints}


def test_fingerprint_bits(odd_texts):
    for text in odd_texts[:6] + odd_texts[8:]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_golay_code_is_perfect_and_close_fingerprints_share_a_key():
    assert set(np.bincount(_codewords())) == {1 + 23 + 253 + 1771}
    rng = random.Random(2)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
        rows, keys = golay_keys(np.array([a, b], "u8"))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_links_connect_crowded_and_sparse_neighbourhoods(spark):
    """300 fingerprints around one centre share keys, so both ways of linking are used."""
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    prints = {rng.getrandbits(64) for _ in range(200)} | {centre}
    while len(prints) < 500:
        p = centre
        for _ in range(rng.randint(1, 5)):
            p ^= 1 << rng.randrange(64)
        prints.add(p)
    frame = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    found = {r.node: r.root for r in components(fingerprint_links(frame)).collect()}
    groups = roots(prints)
    ours = {p: found.get(signed(p), signed(p)) for p in prints}
    assert len(set(ours.values())) == len(set(groups.values()))
    assert len({(ours[p], groups[p]) for p in prints}) == len(set(groups.values()))


def test_long_chains_end_in_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(150)] + [(500, 400)], "a long, b long")
    assert {(r.node, r.root) for r in components(links).collect()} == {(i, 0) for i in range(151)} | {(400, 400), (500, 400)}


def test_groups_of_odd_rows_and_one_survivor_each(make_docs, odd_texts):
    texts = odd_texts + odd_texts[10:12]
    ids = [*range(100, 100 + len(texts) - 2), 5, None]
    prints = [fingerprint(t) for t in texts]
    root = roots(set(prints))
    least = {}
    for i, p in zip(ids, prints):
        least[root[p]] = min((x for x in (least.get(root[p]), i) if x is not None), default=None)
    docs = make_docs(texts, ids=ids)
    got = sorted(((r.doc_id or -1), r.component_id) for r in near_duplicate_groups(docs).collect())
    assert got == sorted((i or -1, least[root[p]]) for i, p in zip(ids, prints))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(least.values())
    assert near_duplicate_groups(docs.limit(0)).count() == 0 and drop_near_duplicates(docs.limit(0)).count() == 0
