import random
import zlib
from collections import defaultdict

from demandlake.llm.sharding import balanced_shards


def check(rows, texts, shards):
    assert len(rows) == len(texts)
    slots = defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert 0 <= r.shard < shards
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_near_equal_and_copies_stay_together(make_docs):
    rng = random.Random(1)
    texts = ["x" * rng.randint(1, 400) + str(i) for i in range(3000)] + ["copy " * 30] * 200 + [None, "", ""]
    rows = balanced_shards(make_docs(texts, langs=[rng.choice(["en", "fr", None]) for _ in texts]), 8).collect()
    check(rows, texts, 8)
    sizes, places = defaultdict(int), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r.size
        places[texts[r.doc_id] or ""].add(r.shard)
    assert max(sizes.values()) < 1.05 * sum(sizes.values()) / 8
    assert all(len(p) == 1 for p in places.values())


def test_a_text_larger_than_a_shard_is_spread(make_docs):
    texts = ["same text " * 10] * 600 + [f"other {i}" for i in range(300)]
    rows = balanced_shards(make_docs(texts), 4).collect()
    check(rows, texts, 4)
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.shard] += r.size
    assert len(sizes) == 4 and max(sizes.values()) < 1.2 * sum(sizes.values()) / 4


def test_few_or_no_rows(make_docs):
    check(balanced_shards(make_docs(["a"]), 16).collect(), ["a"], 16)
    assert balanced_shards(make_docs(["a"]).limit(0), 16).count() == 0
