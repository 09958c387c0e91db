"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

Two documents are linked if their 64-bit fingerprints differ in at most two bits; groups are the connected
components of these links. Fingerprints are cut into three segments of at most 23 bits. With two differing
bits at most, one segment is equal, and the next one differs in two bits or fewer. The perfect binary Golay
code turns the latter into equality: it assigns each 23-bit word to one codeword, and two words within two
bits of each other have a common neighbour (one bit from both), so the codewords of a word and its 23
neighbours, at most six in all, always include a shared one. Every fingerprint therefore gets up to 18 keys
(equal segment, codeword), and linked fingerprints share at least one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from demandlake.llm.text import stored
from demandlake.sources.fs import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints sharing a key are compared pair by pair up to this number; larger buckets are linked
#: through shared one-bit neighbours, which finds the same links with work in proportion to the bucket.
PAIRWISE_BUCKET = 64
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR = 0b101011100011


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """64 bits; a bit is set if it is set in over half of the hashes of the text's word shingles.

    Letters A to Z count as lower case; words are separated by spaces and the control characters tab to
    carriage return. A text with fewer words than a shingle is hashed whole; one without words gives zero.
    """
    if text is None:
        return 0
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(words[i : i + shingle]), 42) for i in range(n)), "<u8", n)
    ones = np.zeros(64, "i8")
    for at in range(0, n, 1 << 16):  # so that a very long text needs no more memory than this many hashes
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
    return int.from_bytes(np.packbits(ones * 2 > n, bitorder="little").tobytes(), "little")


_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


@F.arrow_udf(LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprints as signed numbers of the same 64 bits."""
    return pa.array(np.array([fingerprint(t.as_py()) for t in texts], "u8").view("i8"))


@cache
def _codewords() -> np.ndarray:
    """For each 23-bit word, the number (its upper 12 bits) of the one codeword at most three bits away."""
    def remainder(words: np.ndarray) -> np.ndarray:
        words = words.copy()
        for bit in range(22, 10, -1):
            words ^= np.where(words >> bit & 1, _GENERATOR << (bit - 11), 0)
        return words

    bits = [1 << i for i in range(23)]
    errors = np.array([0] + bits + [a | b for a in bits for b in bits if a < b] + [a | b | c for a in bits for b in bits if a < b for c in bits if b < c])
    leader = np.zeros(1 << 11, "i8")
    leader[remainder(errors)] = errors
    words = np.arange(1 << 23)
    return ((words ^ leader[remainder(words)]) >> 11).astype("i2")


def _segment(prints: np.ndarray, k: int) -> np.ndarray:
    start, width = _SEGMENTS[k]
    return (prints >> np.uint64(start) & np.uint64((1 << width) - 1)).astype("i8")


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the fingerprint, key) for every key of each of the 64-bit ``prints``, none repeated."""
    code = _codewords()
    flips = np.array([0] + [1 << i for i in range(23)])
    rows, keys = [], []
    for k in range(3):
        exact, near = _segment(prints, k), _segment(prints, (k + 1) % 3)
        found = np.sort(code[near[:, None] ^ flips], axis=1)
        new = np.ones(found.shape, bool)
        new[:, 1:] = found[:, 1:] != found[:, :-1]
        row, at = np.nonzero(new)
        rows.append(row)
        keys.append((exact[row] << 14) | (found[row, at].astype("i8") << 2) | k)
    return np.concatenate(rows), np.concatenate(keys)


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("print").to_numpy(zero_copy_only=False)
        for at in range(0, len(prints), 20_000):
            part = prints[at : at + 20_000]
            row, key = golay_keys(part.view("u8"))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(part[row])], names=["key", "print"])


def _differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``print`` values at most two bits apart.

    Most links are the pairs themselves. Where many fingerprints share a key, those with a common one-bit
    neighbour are linked to the smallest of them instead of to each other, which connects the same ones.
    """
    keys = stored(prints.mapInArrow(_key_rows, "key long, print long"), "fingerprint-keys")
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sizes = stored(sizes, "bucket-sizes")
    small = keys.join(sizes.where(F.col("n") <= PAIRWISE_BUCKET), "key").select("key", "print")
    a, b = small.withColumnRenamed("print", "a"), small.withColumnRenamed("print", "b")
    pairs = a.join(b, (a["key"] == b["key"]) & (a["a"] < b["b"]) & (_differing_bits(a["a"], b["b"]) <= MAX_BITS)).select("a", "b")
    crowded = keys.join(sizes.where(F.col("n") > PAIRWISE_BUCKET), "key", "left_semi").select("print").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    near = crowded.select("print", F.explode(flips).alias("flip")).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("near"))
    centres = near.groupBy("near").agg(F.min("print").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").select("near", "a")
    stars = near.join(centres, "near").where("a <> print").select("a", F.col("print").alias("b"))
    return pairs.unionByName(stars).distinct()


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every end of the links (``a``, ``b``); the root is the component's least node.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest of its
    neighbourhood. Components shrink to stars in a number of rounds that grows with the logarithm of
    their diameter, and the rounds end only when nothing changes.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        lower = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lower, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        new = cut_lineage(small.where("u <> v").distinct())
        state = lambda e: e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state(new) == state(edges):
            return new.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(new.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        edges = new


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``print`` (64 bits as a signed number) and ``component_id`` of each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` among all documents that links lead to, the document itself
    included. Equal fingerprints are one node, however many documents share it, so copies cost nothing.
    NULL and wordless texts have fingerprint zero and are linked like any other; repeated rows and ids are
    kept; a NULL id counts only if its whole group has no other.
    """
    marked = stored(docs.select("doc_id", _fingerprints("text").alias("print")), "fingerprints")
    nodes = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(fingerprint_links(nodes.select("print")))
    rooted = nodes.join(groups, nodes["print"] == groups["node"], "left").select("print", "first_id", F.coalesce("root", "print").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(least, "root").select(F.col("print").alias("_print"), "component_id")
    return marked.join(labels, marked["print"] == labels["_print"]).drop("_print")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, all columns kept: the one with the smallest ``doc_id``.

    Where several rows of a group share that id, or all ids are NULL, the row with the smallest text hash
    stays, and one copy of fully equal rows.
    """
    rows = docs.select("*", _fingerprints("text").alias("_print"), F.monotonically_increasing_id().alias("_row"))
    rows = stored(rows, "documents-with-fingerprints")
    nodes = stored(rows.groupBy("_print").agg(F.min(F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), "_row")).alias("best")), "distinct-fingerprints")
    groups = components(fingerprint_links(nodes.select(F.col("_print").alias("print"))))
    rooted = nodes.join(groups, nodes["_print"] == groups["node"], "left").select("best", F.coalesce("root", "_print").alias("root"))
    kept = rooted.groupBy("root").agg(F.min("best").alias("best")).select(F.col("best._row").alias("_row"))
    return rows.join(kept, "_row", "left_semi").drop("_print", "_row")
