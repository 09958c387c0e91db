"""Token ids of a collection in wavelet-matrix shards: compressed files that answer queries as they are.

A shard holds the ids of consecutive documents as 16 bit-planes. The first plane has every id's highest bit
in order; each next plane has the next bit, after a stable reordering of the ids by the bit before, zeros
first. With the number of ones before every 512th bit, the planes give the id at a position, the count of
an id before a position and the position of an id's n-th occurrence without unpacking the shard.

Files are Parquet with one row per shard, so Spark commits them whole on any file system, and a lost task
leaves nothing behind.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlake.llm.prefix_bpe import SPLIT
from demandlake.llm.text import Known, cut_at_spaces, join_parts, text_slices
from demandlake.sources.fs import join, new_run_folder

END_ID = 2
SHARD_TOKENS = 1 << 18
_LEVELS = 16
_STEP = 512
_SHORT = 100

SCHEMA = "part int, shard int, first long, n long, planes array<binary>, ones array<binary>, doc_ids array<bigint>, lengths array<bigint>"


def _byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1 characters for
    themselves, the others in turn from number 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + i) for i, b in enumerate(others)}


_BYTE_SYMBOLS = _byte_symbols()


class Encoder:
    """Encodes texts as the tokenizer of a file does, but each different word only once.

    With ``special_tokens``, their names in a text stand for these tokens, as the tokenizer has it by default.
    """

    #: Letters beyond these may count as such in one release of Unicode and not in another.
    _LAST_KNOWN = "\u024f"

    def __init__(self, path: str, special_tokens: bool = True, cached_words: int = 1_500_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_tokens
        self._special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] if special_tokens else []
        self._tokenize = self.tokenizer.model.tokenize
        self._words = Known(self.encode, cached_words)

    def token_bytes(self) -> list[bytes]:
        """What each id stands for."""
        back = {_BYTE_SYMBOLS.get(byte, chr(byte)): byte for byte in range(256)}
        vocabulary = sorted(self.tokenizer.get_vocab().items(), key=lambda item: item[1])
        return [bytes(back[c] for c in token) for token, _ in vocabulary]

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u2").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of one text as little-endian unsigned 16-bit numbers.

        Letters with or without a space before them go to the tokenizer's model directly, other short texts in the
        pieces that the tokenizer splits them into.
        """
        plain = text.isascii()
        if len(text) > _SHORT or not plain and max(text) > self._LAST_KNOWN:
            return self._ids(text)
        if not text.removeprefix(" ").isalpha():
            if any(t in text for t in self._special):
                return self._ids(text)
            pieces = SPLIT.findall(text)
            if len(pieces) != 1:
                return b"".join(map(self._words.__getitem__, pieces))
        if plain and text.isprintable():  # only a space has another symbol
            symbols = text.replace(" ", _BYTE_SYMBOLS[32])
        else:
            symbols = text.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        return array("H", [t.id for t in self._tokenize(symbols)]).tobytes()

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many texts behind each other, and where those of each text end."""
        parts, places, ends = cut_at_spaces(texts)
        return join_parts(list(map(self._words.__getitem__, parts)), places, ends, "<u2")


@cache
def _encoder(path: str) -> Encoder:
    return Encoder(path)


@dataclass
class WaveletMatrix:
    """A sequence of ids below 65,536, kept as bit-planes."""

    n: int
    planes: list[bytes]
    ones: list[bytes]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, ones = [], []
        for level in range(_LEVELS):
            high = (ids & np.uint16(1 << (_LEVELS - 1 - level))) != 0
            packed = np.packbits(high, bitorder="little")
            planes.append(packed.tobytes())
            ones.append(cls._ones_before(packed))
            ids = np.concatenate([ids[np.flatnonzero(~high)], ids[np.flatnonzero(high)]])  # faster than by masks
        return cls(len(ids), planes, ones)

    @staticmethod
    def _ones_before(packed: np.ndarray) -> bytes:
        steps = np.zeros(-(-len(packed) // (_STEP // 8)) * (_STEP // 8), "u1")
        steps[: len(packed)] = packed
        counts = np.bitwise_count(steps.view("u8")).reshape(-1, _STEP // 64).sum(1, dtype="u4")
        return np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes()

    @cached_property
    def _zeros(self) -> list[int]:
        return [self.n - int(np.frombuffer(o, "<u4")[-1]) for o in self.ones]

    def _rank(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        step = at // _STEP
        part = self.planes[level][step * _STEP // 8 : -(-at // 8)]
        total = int.from_bytes(part, "little") & ((1 << (at - step * _STEP)) - 1)
        return int.from_bytes(self.ones[level][4 * step : 4 * step + 4], "little") + total.bit_count()

    def access(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.n:
            raise IndexError(at)
        value = 0
        for level in range(_LEVELS):
            bit = self.planes[level][at // 8] >> (at % 8) & 1
            value = value << 1 | bit
            before = self._rank(level, at)
            at = self._zeros[level] + before if bit else at - before
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the last reordering puts the occurrences of ``value`` before ``end``."""
        start = 0
        for level in range(_LEVELS):
            a, b = self._rank(level, start), self._rank(level, end)
            if value >> (_LEVELS - 1 - level) & 1:
                start, end = self._zeros[level] + a, self._zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of an id before position ``end`` (default: all)."""
        start, stop = self._range(value, self.n if end is None else end)
        return stop - start

    def _select(self, level: int, bit: int, nth: int) -> int:
        """The position of the ``nth`` (from 0) bit of a value in a plane, by bisection over the counts."""
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > nth:
                high = middle
            else:
                low = middle + 1
        return low

    def occurrence(self, value: int, nth: int) -> int:
        """The position of the ``nth`` occurrence (from 0) of an id."""
        start, end = self._range(value, self.n)
        if not 0 <= nth < end - start:
            raise IndexError(nth)
        at = start + nth
        for level in reversed(range(_LEVELS)):
            bit = value >> (_LEVELS - 1 - level) & 1
            at = self._select(level, bit, at - self._zeros[level] if bit else at)
        return at

    def ids(self) -> np.ndarray:
        """All ids in order, by undoing the reorderings from the last plane to the first."""
        out = np.zeros(self.n, "<u2")
        for level in reversed(range(_LEVELS)):
            high = np.unpackbits(np.frombuffer(self.planes[level], "u1"), count=self.n, bitorder="little").view(bool)
            back = np.empty_like(out)
            zeros = self._zeros[level]
            back[np.flatnonzero(~high)] = out[:zeros]
            back[np.flatnonzero(high)] = out[zeros:] | np.uint16(1 << (_LEVELS - 1 - level))
            out = back
        return out


def write_token_shards(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode every text of ``docs`` and write the ids, in ascending ``doc_id`` order, as shards to ``path``.

    ``tokenizer`` is the tokenizer's file, ``byte_bpe_50k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names on the executors by default. ``END_ID`` follows each document. NULL
    texts are empty, NULL ids come first, and rows with one id are ordered by a hash of the text.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        part, number, first = TaskContext.get().partitionId(), 0, 0
        ids, doc_ids, lengths, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(ids))
            values = [part, number, first, matrix.n, matrix.planes, matrix.ones, doc_ids, lengths]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _ARROW.types)], schema=_ARROW)

        for batch in text_slices(batches):
            found, ends = encoder.encode_all(batch.column("text"))
            found, ends = np.insert(found, ends, END_ID), ends + np.arange(1, len(ends) + 1)
            start = 0
            for doc_id, stop in zip(batch.column("doc_id").to_pylist(), ends.tolist()):
                ids.append(found[start:stop])
                doc_ids.append(doc_id)
                lengths.append(stop - start)
                held, start = held + stop - start, stop
                if held >= SHARD_TOKENS:
                    yield shard()
                    number, first, held = number + 1, first + held, 0
                    ids, doc_ids, lengths = [], [], []
        if doc_ids:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(shards, SCHEMA).write.option("compression", "zstd").option("parquet.block.size", 16 << 20).parquet(path)


_ARROW = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("first", pa.int64()), ("n", pa.int64())]
    + [("planes", pa.list_(pa.binary())), ("ones", pa.list_(pa.binary())), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))]
)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, _, first, n, planes, ones, doc_ids, lengths = (c[row].as_py() for c in batch.columns)
            ids = WaveletMatrix(n, planes, ones).ids().astype("<u4")
            ends = np.cumsum(np.array(lengths, "i8"))
            starts = ends - lengths
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
            arrays = [np.full(len(doc_ids), part, "i4"), pa.array(doc_ids, pa.int64()), first + starts, np.array(lengths, "i8"), np.array(crc, "i8")]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["part", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the end id) and
    ``ids_crc32`` (checksum of the ids as little-endian 32-bit numbers), unpacked from the shards."""
    table = spark.read.schema(SCHEMA).parquet(path)
    parts = table.groupBy("part").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(F.col("part").alias("_part"), F.coalesce(before, F.lit(0)).alias("_before"))
    found = table.mapInArrow(_documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(starts), found["part"] == starts["_part"]).select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32")


def count_token(spark: SparkSession, path: str, token: int) -> int:
    """Occurrences of a token in all shards, from the planes alone."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [WaveletMatrix(n.as_py(), p.as_py(), o.as_py()).count(token) for n, p, o in zip(*batch.columns)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["n"])

    shards = spark.read.schema(SCHEMA).parquet(path).select("n", "planes", "ones")
    return shards.mapInArrow(counts, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def token_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token shards to a new shared folder and return their documents as read back."""
    path = join(new_run_folder(docs.sparkSession, "tokens"), "shards")
    write_token_shards(docs, path, tokenizer)
    return read_token_documents(docs.sparkSession, path)
