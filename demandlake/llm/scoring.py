"""Score texts with a language model that mixes the predictions of several contexts, within and across words.

Across words, a first bit says whether the next word is the one that mostly follows the two or three words
before it. Every occurrence of these contexts in the corpus counts: tasks exchange hashes of them, so that what
is known grows with the corpus and no task needs all of it. A text to learn from is judged by the other
occurrences, never by its own.

A word that was not guessed is looked up among the common ones or spelled, bit by bit. Each predictor of a bit knows how
often it was one after some hashed context: the last few bytes, or all of the word so far. Log odds are added with
weights that a gate picks, learned online, and a last table corrects the mixed odds where they proved wrong.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.language import is_held_out
from demandlake.llm.text import stored, text_slices
from demandlake.llm.word_contexts import STEPS, chances, context_keys, judge_contexts, pack, pack_rows, word_hashes

#: Bytes of context for each predictor (None: the whole word so far) and the base-2 logarithm of its table size.
CONTEXTS: tuple[tuple[int | None, int], ...] = ((1, 14), (2, 18), (4, 21), (None, 21))
#: Words looked up within a task, the most frequent ones; all others are joined.
COMMON_WORDS = 500_000
#: Words with their contexts that a task judges at once.
CONTEXTS_PER_TASK = 1_000_000
PRIOR = 0.4
LEARNING_RATE = 0.3
_BLOCK = 1 << 10
#: Bytes coded in 5 bits; code 31 announces any other byte, whose 8 bits follow.
_SHORT = b" abcdefghijklmnopqrstuvwxyz,.-\xc3"
_CODE = np.full(256, 31, "i8")
_CODE[list(_SHORT)] = range(len(_SHORT))
_GATES = 8 * 13
_CORRECTIONS = 33
_END = b""


def text_tokens(text: str | None) -> list[bytes]:
    """Words with A to Z in lower case, then the end token, an empty word."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), _END]


@dataclass
class ContextMixer:
    """``odds``: log odds of a one per predictor and slot; ``weights``: per gate and predictor;
    ``corrections``: log odds by gate and mixed log odds."""

    odds: list[np.ndarray]
    weights: np.ndarray
    corrections: np.ndarray

    def log10_probabilities(self, words: list[bytes]) -> np.ndarray:
        out = np.zeros(len(words))
        for rows, gate, bit, slots in word_bits(words):
            mixed = sum(self.weights[gate, i] * self.odds[i][s] for i, s in enumerate(slots))
            mixed = (mixed + self.corrections[gate, correction_bin(mixed)]) / 2
            out[rows] -= np.logaddexp(0, np.where(bit, -mixed, mixed)) / np.log(10)
        return out


def correction_bin(odds: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(odds * 2) + _CORRECTIONS // 2, 0, _CORRECTIONS - 1).astype("i8")


def word_bits(words: list[bytes]) -> Iterator[tuple[np.ndarray, int, np.ndarray, list[np.ndarray]]]:
    """Every bit of the words and of the space that ends each: the words that have it, its gate, its value
    and its slot in each predictor's table. Longer words come first, so those still running are a prefix."""
    sizes = np.array([len(w) + 1 for w in words])
    order = np.argsort(-sizes, kind="stable")
    text = np.zeros((len(words), int(sizes.max(initial=0))), "u1")
    for at, k in enumerate(order):
        text[at, : sizes[k]] = np.frombuffer(words[k] + b" ", "u1")
    falling = -sizes[order]
    whole = np.zeros(len(words), "u8")
    for place in range(text.shape[1]):
        n = int(np.searchsorted(falling, -place, side="left"))
        rows, hashes = order[:n], []
        for i, (reach, _) in enumerate(CONTEXTS):
            if reach is None:
                context = whole[:n].copy()
            else:
                context = np.zeros(n, "u8")
                for back in range(1, min(reach, place) + 1):
                    context = context * np.uint64(257) + text[:n, place - back] + np.uint64(1)
            hashes.append((context * np.uint64(5) + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15))
        code = _CODE[text[:n, place]]
        yield from _code_bits(rows, min(place, 7) * 13, code, 5, hashes, np.uint64(0))
        rare = np.flatnonzero(code == 31)
        if len(rare):
            yield from _code_bits(rows[rare], min(place, 7) * 13 + 5, text[rare, place].astype("i8"), 8, [h[rare] for h in hashes], np.uint64(512))
        whole[:n] = (whole[:n] + text[:n, place] + np.uint64(1)) * np.uint64(0x100000001B3)


def _code_bits(rows, gate: int, code: np.ndarray, size: int, hashes: list[np.ndarray], base: np.uint64) -> Iterator[tuple]:
    node = np.full(len(code), base + np.uint64(1))
    for k in range(size):
        bit = (code >> (size - 1 - k) & 1).astype(bool)
        step = node * np.uint64(0xC2B2AE3D27D4EB4F)
        yield rows, gate + k, bit, [((h + step) >> np.uint64(64 - bits)).view("i8") for h, (_, bits) in zip(hashes, CONTEXTS)]
        node = base + (node - base) * np.uint64(2) + bit


def _batches(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part.column("word").to_pylist(), part.column("n").to_numpy().astype("f4")


def _gather(words: DataFrame) -> list[np.ndarray]:
    """Count the bits after every context over all training words: each task fills tables of its own, and
    equal blocks of them are added up where they meet. A table has the zeros and ones of each slot in turn."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [np.zeros(2 << size, "f4") for _, size in CONTEXTS]
        for part, n in _batches(batches, 10_000):
            for rows, _, bit, slots in word_bits(part):
                share = n[rows]
                for table, s in zip(tables, slots):
                    np.add.at(table, s * 2 + bit, share)
        for i, table in enumerate(tables):
            blocks = table.reshape(-1, 2 * _BLOCK)
            used = np.flatnonzero(blocks.any(1))
            if len(used):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), i, "i4")), pa.array(used.astype("i4")), pa.array([blocks[b].tobytes() for b in used], pa.binary())], names=["i", "block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([key[0]], pa.int32()), pa.array([key[1]], pa.int32()), pa.array([total.tobytes()])], names=["i", "block", "counts"])
        for batch in batches:
            for i, block, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if key != (i, block):
                    if key:
                        yield row()
                    key, total = (i, block), np.zeros(2 * _BLOCK, "f4")
                total += np.frombuffer(counts, "f4")
        if key:
            yield row()

    shape = "i int, block int, counts binary"
    summed = words.mapInArrow(count, shape).repartition("i", "block").sortWithinPartitions("i", "block").mapInArrow(add, shape)
    tables = [np.zeros(2 << size, "f4") for _, size in CONTEXTS]
    for row in summed.collect():
        tables[row.i][row.block * 2 * _BLOCK : (row.block + 1) * 2 * _BLOCK] = np.frombuffer(row.counts, "f4")
    return tables


def learn_weights(batches: Iterator[tuple[list[bytes], np.ndarray]], tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """One online pass over words and their counts: weights, correction counts (ones, all) and words' weight.

    A word's own occurrence is taken out of the counts before they predict it, as if it had not been seen.
    """
    pairs = [t.view("u8") for t in tables]  # both counts of a slot in one look-up
    weights = np.full((_GATES, len(CONTEXTS)), 1 / len(CONTEXTS), "f4")
    hits, trials, total = np.zeros((_GATES, _CORRECTIONS)), np.zeros((_GATES, _CORRECTIONS)), 0.0
    for words, n in batches:
        total += float(n.sum())
        for rows, gate, bit, slots in word_bits(words):
            inputs = np.empty((len(slots), len(bit)), "f4")
            for i, s in enumerate(slots):
                counts = pairs[i][s].view("f4")
                inputs[i] = (counts[1::2] - bit + np.float32(PRIOR)) / (counts[::2] - ~bit + np.float32(PRIOR))
            np.log(inputs, out=inputs)
            mixed = weights[gate] @ inputs
            share = n[rows]
            at = correction_bin(mixed)
            hits[gate] += np.bincount(at, share * bit, _CORRECTIONS)
            trials[gate] += np.bincount(at, share, _CORRECTIONS)
            wrong = bit - 1 / (1 + np.exp(-mixed))
            weights[gate] += LEARNING_RATE * (inputs @ (share * wrong)) / share.sum()
    return weights, hits, trials, total


def train(words: DataFrame) -> ContextMixer:
    """Fit a model to all of ``words`` (``word``, ``n``: its occurrences). Tasks learn weights side by side,
    and the model takes their mean, each counted by what it has learned from."""
    counts = _gather(words)
    tables = words.sparkSession.sparkContext.broadcast(counts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, hits, trials, total = learn_weights(_batches(batches, 5000), tables.value)
        yield pa.RecordBatch.from_arrays([pa.array([a.ravel().tolist()]) for a in (weights * total, hits, trials)] + [pa.array([total])], names=["weights", "hits", "trials", "total"])

    learned = words.mapInArrow(learn, "weights array<double>, hits array<double>, trials array<double>, total double")
    weights, hits, trials, total = np.zeros(_GATES * len(CONTEXTS)), np.zeros(_GATES * _CORRECTIONS), np.zeros(_GATES * _CORRECTIONS), 0.0
    for row in learned.collect():
        weights, hits, trials, total = weights + row.weights, hits + row.hits, trials + row.trials, total + row.total
    middle = np.tile((np.arange(_CORRECTIONS) - _CORRECTIONS // 2) / 2, _GATES)
    prior = 20 / (1 + np.exp(-middle))
    share = (hits + prior) / (trials + 20)
    corrections = np.log(share / (1 - share))
    tables.unpersist()
    odds = [np.log((t[1::2] + np.float32(PRIOR)) / (t[::2] + np.float32(PRIOR))) for t in counts]
    return ContextMixer(odds, (weights / max(total, 1.0)).reshape(_GATES, -1).astype("f4"), corrections.reshape(_GATES, -1).astype("f4"))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of words in training texts (``n``; 0: only in others), added up within the task."""
    counts: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text, held_out in zip(batch.column("text"), batch.column("held_out").to_pylist()):
            words = text_tokens(text.as_py())
            if held_out:
                for w in words:
                    counts.setdefault(w, 0)
            else:
                counts.update(words)
            if len(counts) > 1_000_000:
                yield flush()
                counts.clear()
    yield flush()


@dataclass
class CommonWords:
    """The most frequent words: how often each was seen, and its log10 probability without any context.

    A common word is either picked by its count or spelled, any other word is spelled. ``total`` counts all tokens.
    """

    words: pa.Array
    counts: np.ndarray
    total: int

    def log10_probabilities(self, words: pa.Array, found: np.ndarray, model: ContextMixer) -> np.ndarray:
        """Of distinct ``words``; ``found``: their places in the list, or -1."""
        share = self.counts / (self.total + 1)
        spelled = np.zeros(len(words))
        for at in range(0, len(words), 5000):
            spelled[at : at + 5000] = model.log10_probabilities(words[at : at + 5000].to_pylist())
        picked = np.append(share, 0.0)[found]
        with np.errstate(divide="ignore"):
            return np.logaddexp(np.log(picked), np.log(1 - share.sum()) + spelled * np.log(10)) / np.log(10)


def _read_texts(batches: Iterator[pa.RecordBatch], common: CommonWords, model: ContextMixer, costs: np.ndarray, parts: int, whole: float) -> Iterator[pa.RecordBatch]:
    """Sums over the words of each text, as ``doc``, and its contexts for each of ``parts`` tasks."""
    base = np.log10((common.counts + 0.5) / whole)
    for batch in text_slices(batches, 4 << 20):
        texts = [text_tokens(t.as_py()) for t in batch.column("text")]
        sizes = np.fromiter(map(len, texts), "i8", len(texts))
        coded = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode()
        words, codes = coded.dictionary, coded.indices.to_numpy()
        found = pc.fill_null(pc.index_in(words, common.words), -1).to_numpy()
        rare = np.flatnonzero(found < 0)
        cost = np.append(costs, 0)[found]
        cost[rare] = word_costs(common.log10_probabilities(words.take(pa.array(rare)), found[rare], model))
        starts = np.cumsum(sizes) - sizes
        known = found[codes] >= 0
        lengths = pc.binary_length(words).to_numpy()[codes]
        rest = np.flatnonzero(~known)
        ends = np.append(0, np.cumsum(~known))[np.append(starts, len(codes))]
        total = lambda values: pa.array(np.add.reduceat(values, starts))
        doc = pa.StructArray.from_arrays(
            [
                *(batch.column(c) for c in ("row", "doc_id", "held_out")),
                pa.array(sizes),
                pa.array(np.add.reduceat(lengths, starts) + sizes),
                total(known.astype("i8")),
                total(np.append(base, 0)[found][codes]),
                total(-cost[codes] / STEPS),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.take(pa.array(codes[rest]))),
            ],
            names=["row", "doc_id", "held_out", "n_tokens", "n_bytes", "n_known", "base_score", "score", "rest"],
        )
        rows = batch.column("row").to_numpy()
        none = pa.nulls(len(doc), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array((rows % parts).astype("i4")), doc, none, none, none], names=["part", "doc", "keys", "rows", "costs"])
        learned = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        seen = np.append(common.counts, 0)[found]
        part, keys, at = context_keys(word_hashes(words.to_pylist())[codes], seen[codes], np.repeat(rows, sizes), np.repeat(starts, sizes), np.repeat(learned, sizes), parts)
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        owner, price = np.repeat(rows, sizes)[at], np.minimum(cost[codes[at]], 65535).astype("u2")
        ranges = list(zip(cuts, np.append(cuts[1:], len(part))))
        blocks = [pa.array([f(a[i:j]) for i, j in ranges], pa.binary()) for f, a in ((np.ndarray.tobytes, keys), (pack_rows, owner), (pack, price))]
        yield pa.RecordBatch.from_arrays([pa.array(part[cuts].astype("i4")), pa.nulls(len(cuts), doc.type), *blocks], names=["part", "doc", "keys", "rows", "costs"])


def word_costs(log10_probabilities: np.ndarray) -> np.ndarray:
    """Digits that words take, rounded up to whole steps: sums of them are exact in any order."""
    return np.ceil(-log10_probabilities * STEPS).astype("i8")


def text_scores(docs: DataFrame) -> DataFrame:
    """Score every whole text of ``docs``, learning from four fifths of them.

    Returns a row per row, repeated rows included: ``doc_id``, ``held_out`` (not learned from),
    ``n_tokens`` (words and the end), ``n_known`` (of these, the ones seen in training), ``train_tokens``,
    ``base_score`` (log10 probability from the training counts of words, half a count added to each),
    ``score`` (log10 probability by the mixed contexts) and ``bits_per_byte``. A NULL text is empty: it has
    only the end. A NULL id is learned from.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", is_held_out(F.col("doc_id"), 1).alias("held_out"), "text")
    counted = texts.select("held_out", "text").mapInArrow(_word_counts, "word binary, n long")
    words = stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    seen = words.where("n > 0")
    size = seen.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    whole = size.tokens + 0.5 * (size.distinct + 1)
    model = train(seen)
    top = seen.where("n > 1").orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    common = CommonWords(top.column("word").combine_chunks(), top.column("n").to_numpy(), size.tokens)
    known = spark.sparkContext.broadcast((common, model))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, speller = known.value
        for batch in batches:
            at = batch.column("id")
            yield pa.RecordBatch.from_arrays([at, pa.array(word_costs(listed.log10_probabilities(listed.words.take(at), at.to_numpy(), speller)))], names=["id", "cost"])

    priced = spark.range(len(common.words)).mapInArrow(price, "id long, cost long").toArrow().sort_by("id")
    costs = spark.sparkContext.broadcast(priced.column("cost").to_numpy())
    parts = 8 + size.tokens // CONTEXTS_PER_TASK

    kind = docs.schema["doc_id"].dataType.simpleString()
    doc = f"doc struct<row: bigint, doc_id: {kind}, held_out: boolean, n_tokens: bigint, n_bytes: bigint, n_known: bigint, base_score: double, score: double, rest: array<binary>>"
    read = texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        lambda batches: _read_texts(batches, *known.value, costs.value, parts, whole), f"part int, {doc}, keys binary, rows binary, costs binary"
    )
    judged = stored(read.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(judge_contexts, f"{doc}, source long, rows binary, states binary, costs binary"), "contexts")
    guessed = chances(judged.where("doc IS NULL").select("source", "rows", "states", "costs"))

    own = judged.where("doc IS NOT NULL").select("doc.*")
    rare = own.select("row", F.explode("rest").alias("word")).join(words, "word").groupBy("row")
    rare = rare.agg(F.sum((F.col("n") > 0).cast("long")).alias("_known"), F.sum(F.log10((F.col("n") + 0.5) / whole)).alias("_base"))
    add = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    total = own.join(rare, "row", "left").join(guessed, "row", "left").select(
        "doc_id", "held_out", "n_tokens", add("n_known", "_known"), F.lit(size.tokens).cast("long").alias("train_tokens"), add("base_score", "_base"), add("score", "gain"), "n_bytes"
    )
    return total.withColumn("bits_per_byte", -F.col("score") * F.log2(F.lit(10.0)) / F.col("n_bytes")).drop("n_bytes")
