"""Guess each word of a text from the words before it, by what followed them everywhere else in the corpus.

The last two words, and the last three, are hashed contexts. All occurrences of a context meet in one task, which
finds the word that most often follows it. One bit a word then says whether the guess is right; its probability
mixes the evidence of both contexts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps that a digit of probability is counted in.
STEPS = 512
#: The same for what guesses add to a text.
_GAIN_STEPS = 1 << 32
#: Contexts of words seen more often than this are split, by text, into several that each know enough.
SPLIT = 4_000_000
_WORD_BITS = 15
_WORDS = (1 << _WORD_BITS) - 1
_LEVELS = 32
_GATES = 3
_STATES = _GATES * _LEVELS * _LEVELS
#: Rows are numbered by ``monotonically_increasing_id``, which puts the partition that a row was read in above these bits.
_ROW_BITS = 33


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))


def pack_rows(rows: np.ndarray) -> bytes:
    """Ascending numbers of rows: the first, then the steps from one to the next in the smallest type that holds them."""
    steps = np.diff(rows, prepend=rows[:1])
    return rows[:1].astype("<i8").tobytes() + steps.astype(np.min_scalar_type(steps.max())).tobytes()


def unpack_rows(packed: bytes, n: int) -> np.ndarray:
    steps = np.frombuffer(packed, f"<u{(len(packed) - 8) // n}", offset=8)
    return np.frombuffer(packed, "<i8", 1) + np.cumsum(steps, dtype="i8")


def pack(numbers: np.ndarray) -> bytes:
    """How many numbers, then all their first bytes, all their second bytes and so on, compressed: high bytes are much alike."""
    planes = numbers.view("u1").reshape(-1, numbers.itemsize).T.tobytes()
    return len(numbers).to_bytes(4, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: bytes, kind: str) -> np.ndarray:
    n, size = int.from_bytes(packed[:4], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed[4:], n * size, codec="zstd", asbytes=True), "u1")
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a ^ (b >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(32))


def context_keys(words: np.ndarray, counts: np.ndarray, rows: np.ndarray, starts: np.ndarray, learned: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The task that judges each word, a key, and the word's place, ordered by task.

    All arguments have an element a word: its hash, its count in the corpus, the row and start of its text and
    whether that is learned from. A key holds 32 bits of the two words before, 16 of the third, 15 of the word itself
    and one for ``learned``. The first two words of a text have no context.
    """
    at = np.flatnonzero(np.arange(len(words)) - starts >= 2)
    split = np.minimum(counts[at - 1], counts[at - 2]) // SPLIT + 1
    two = _mix(_mix(words[at - 1], words[at - 2]), (rows[at] % split).astype("u8"))
    third = np.where(at - starts[at] >= 3, words[at - 3], np.uint64(0))
    part = ((two >> np.uint64(32)) % np.uint64(parts)).astype(np.min_scalar_type(parts))
    keys = two << np.uint64(32) | (third & np.uint64(0xFFFF)) << np.uint64(16) | (words[at] & np.uint64(_WORDS)) << np.uint64(1) | learned[at].astype("u8")
    order = np.argsort(part, kind="stable")
    return part[order].astype("i8"), keys[order], at[order]


def guesses(context: np.ndarray, word: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each occurrence of a context: the word that follows its other learned occurrences most often (of equals, the
    smallest), how often it does, and how many of them there are. Contexts have up to 48 bits."""
    pairs = (context << _WORD_BITS) | word
    order = np.argsort(pairs)
    ranked = pairs[order]
    new = np.diff(ranked, prepend=-1) != 0
    at = np.empty(len(pairs), "i8")
    at[order] = np.cumsum(new) - 1
    pair = ranked[new]
    n = np.bincount(at, learned, len(pair)).astype("i8")
    first = np.diff(pair >> _WORD_BITS, prepend=-1) != 0
    group, first = np.cumsum(first) - 1, np.flatnonzero(first)
    rank = n << _WORD_BITS | (_WORDS - (pair & _WORDS))
    best = np.maximum.reduceat(rank, first)[group]
    second = np.maximum.reduceat(np.where(rank == best, 0, rank), first)[group]
    total = np.add.reduceat(n, first)[group]
    without = rank[at] - (learned.astype("i8") << _WORD_BITS)
    top = np.where(rank[at] == best[at], np.maximum(without, second[at]), best[at])
    return _WORDS - (top & _WORDS), top >> _WORD_BITS, total[at] - learned


def _level(times: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Log odds that a guess is right, in quarters from -15 to 15, counted from 0."""
    return (np.clip(np.rint(4 * np.log((times + 0.4) / (total - times + 0.4))), -15, 15) + 15).astype("i8")


def judge(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``keys`` where there is a guess, and its state times four, plus two if it is right, plus one if learned from.

    The state is the evidence of both contexts and a gate: only the shorter one is known, both guess the same, or not.
    """
    keys = keys.astype("u8")
    word, learned = (keys >> np.uint64(1)).astype("i8") & _WORDS, (keys & np.uint64(1)).astype("i8")
    short, times, total = guesses((keys >> np.uint64(32)).astype("i8"), word, learned)
    long, long_times, long_total = guesses((keys >> np.uint64(16)).astype("i8"), word, learned)
    both = long_times > 0
    gate = np.where(both, np.where(long == short, 1, 2), 0)
    state = (gate * _LEVELS + np.where(both, _level(long_times, long_total), 15)) * _LEVELS + _level(times, total)
    right = np.where(both, long, short) == word
    known = np.flatnonzero(times > 0)
    return known, (state * 4 + right * 2 + learned)[known].astype("u2")


def judge_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge the keys of each ``part``, whose rows follow each other, and hand on the rows with a ``doc``.

    What is known about texts that were read in the same partition, the ``source``, stays together. ``costs`` has only
    those of right guesses.
    """
    names = ["doc", "source", "rows", "states", "costs"]
    part, blocks, kind = None, [], None

    def judged() -> pa.RecordBatch:
        blocks.sort(key=lambda block: int.from_bytes(block[1][:8], "little"))  # by their first row
        keys, costs = np.frombuffer(b"".join(k for k, _, _ in blocks), "u8"), np.concatenate([unpack(c, "u2") for _, _, c in blocks])
        known, states = judge(keys)
        rows = np.concatenate([unpack_rows(packed, len(k) // 8) for k, packed, _ in blocks])[known]
        costs, right = costs[known], states & 2 > 0
        source = rows >> _ROW_BITS
        cuts = np.flatnonzero(np.diff(source, prepend=-1))
        ranges = [slice(i, j) for i, j in zip(cuts, np.append(cuts[1:], len(rows)))]
        found = [pack_rows(rows[r]) for r in ranges], [pack(states[r]) for r in ranges], [pack(costs[r][right[r]]) for r in ranges]
        return pa.RecordBatch.from_arrays([pa.nulls(len(cuts), kind), pa.array(source[cuts]), *(pa.array(f, pa.binary()) for f in found)], names=names)

    for batch in batches:
        kind = batch.column("doc").type
        docs = batch.filter(batch.column("doc").is_valid())
        if docs.num_rows:
            none = pa.nulls(docs.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays([docs.column("doc"), pa.nulls(docs.num_rows, pa.int64()), none, none, none], names=names)
        found = batch.filter(batch.column("keys").is_valid())
        for p, *block in zip(*(found.column(c).to_pylist() for c in ("part", "keys", "rows", "costs"))):
            if p != part and blocks:
                yield judged()
                blocks = []
            part = p
            blocks.append(block)
    if blocks:
        yield judged()


def mixed_chances(trials: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """The probability that a guess is right in each state, from how often guesses were tried and right in it.

    Weights of both contexts' log odds are learned for each gate; a context that guesses another word speaks against the
    guess. Each state then corrects the mixed probability by its own hits, as far as it has been tried.
    """
    state = np.arange(_STATES)
    gate, long, short = state // _LEVELS**2, (state // _LEVELS % _LEVELS - 15) / 4, (state % _LEVELS - 15) / 4
    inputs = np.stack([long, np.where(gate == 2, -short, short), np.ones(_STATES)])
    chance = np.empty(_STATES)
    for g in range(_GATES):
        x, n, h = inputs[:, gate == g], trials[gate == g], hits[gate == g]
        weights = np.array([0.5, 0.5, 0.0])
        for _ in range(500):
            wrong = h - n / (1 + np.exp(-weights @ x))
            weights += 0.1 * (x @ wrong) / max(n.sum(), 1)
        chance[gate == g] = 1 / (1 + np.exp(-weights @ x))
    return np.clip((hits + 20 * chance) / (trials + 20), 1e-6, 1 - 1e-6)


def chances(judged: DataFrame) -> DataFrame:
    """``gain`` per ``row``: what its guesses add to the log10 probability of a text whose words have no context.

    A right guess saves the digits in ``costs``, up to 128 for a word. The gains of all texts of a ``source`` travel
    together and are added up in one task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(_STATES * 4, "i8")
        for batch in batches:
            for states in batch.column("states"):
                seen += np.bincount(unpack(states.as_py(), "u2"), minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], names=["state", "n"])

    seen = np.zeros(_STATES * 4)
    for row in judged.select("states").mapInArrow(count, "state long, n long").groupBy("state").agg(F.sum("n").alias("n")).collect():
        seen[row.state] = row.n
    missed, hit = seen[1::4], seen[3::4]
    chance = mixed_chances(missed + hit, hit)
    digits = np.stack([np.log10(1 - chance)] * 2 + [np.log10(chance)] * 2, 1).ravel()
    digits = np.rint(digits * _GAIN_STEPS).astype("i8")  # whole steps add up to the same in any order

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, gains = [], []
            for rows, states, saved in zip(*(batch.column(c).to_pylist() for c in ("rows", "states", "costs"))):
                states = unpack(states, "u2")
                gain = digits[states]
                gain[states & 2 > 0] += unpack(saved, "u2").astype("i8") * (_GAIN_STEPS // STEPS)
                rows = unpack_rows(rows, len(states))
                starts = np.flatnonzero(np.diff(rows, prepend=-1))
                packed.append(pack_rows(rows[starts]))
                gains.append(pack(np.add.reduceat(gain, starts)))
            yield pa.RecordBatch.from_arrays([batch.column("source"), pa.array(packed, pa.binary()), pa.array(gains, pa.binary())], names=["source", "rows", "gains"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for source, rows, gains in zip(*(c.to_pylist() for c in batch.columns)):
                gain = unpack(gains, "i8")
                at = unpack_rows(rows, len(gain)) - (source << _ROW_BITS)
                held = totals.get(source, np.zeros(0, "i8"))
                if at[-1] >= len(held):
                    held = totals[source] = np.append(held, np.zeros(at[-1] + 1, "i8"))
                held[at] += gain
        for source, held in totals.items():
            at = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array(at + (source << _ROW_BITS)), pa.array(held[at] / _GAIN_STEPS)], names=["row", "gain"])

    gains = judged.mapInArrow(add, "source long, rows binary, gains binary")
    return gains.repartition("source").mapInArrow(total, "row long, gain double")
