"""Byte-level BPE by dynamic programming over prefixes, so that texts can grow or change without encoding them anew.

The encoding of a byte string ends in exactly one token. Stored for every prefix, these last tokens hold the
encodings of all prefixes at once: walking back from any place gives the ids up to there. A token can end a prefix
if the prefix before it ends in a token that no merge would join or break up with it. Bytes added later never
change what is stored, and an edit changes it only up to where the old and the new tokens agree again.
"""

from __future__ import annotations

import base64
import os
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from demandlake.llm.text import Known, cut_at_spaces, join_parts, text_slices

#: Splits a text into the pieces that are encoded by themselves: common English endings, letters, digits and other
#: marks with at most one space before them, and white space.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: A match of ``SPLIT`` depends on no character further than this behind its end.
_LOOKAHEAD = 3

_CACHED_WORDS = 1_000_000
_SLICE_BYTES = 4 << 20  # of texts encoded at once
_CACHED_PAIRS = 4_000_000


class Vocabulary:
    """Tokens with their ranks, which are also their ids, as read from a file of base64 tokens and ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._apart: dict[tuple[int, int], bool] = {}
        self._halves: dict[int, tuple[int, int]] = {}  # the two tokens that a token's merge joins
        for rank, token in sorted(self.tokens.items()):
            for at in range(1, len(token)):
                first, second = ranks.get(token[:at], rank), ranks.get(token[at:], rank)
                if first < rank and second < rank and self._check(first, second, rank):
                    self._halves[rank] = first, second
                    break
        # For every beginning of a token, the tokens that it ends in, longest first.
        begun = {token[:end] for token in ranks for end in range(1, len(token) + 1)}
        self._ending = {b: tuple((len(b) - at, ranks[b[at:]]) for at in range(len(b)) if b[at:] in ranks) for b in begun}

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines)
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two adjacent tokens are what BPE makes of their joined bytes.

        Undoes the merges that made them, latest first, and looks at each pair of parts that touched at the
        border: a merge across it must not have come before the merge that took one of the two away. Of equal
        merges, the one further left comes first.
        """
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) >= _CACHED_PAIRS:
                self._apart.clear()
            known = self._apart[left, right] = self._check(left, right, 1 << 32)
        return known

    def _check(self, left: int, right: int, limit: int) -> bool:
        """:meth:`stay_apart` with the merges below ``limit`` only."""
        tokens, ranks, halves = self.tokens, self.ranks, self._halves
        next_left = next_right = limit  # the merges that took the two parts away
        while True:
            across = ranks.get(tokens[left] + tokens[right])
            if across is not None and across < next_left and across <= next_right:
                return False
            if left in halves and (left > right or right not in halves):
                next_left, left = left, halves[left][1]
            elif right in halves:
                next_right, right = right, halves[right][0]
            else:
                return True

    def grow(self, data: bytes, last: list[int]) -> Iterator[int]:
        """Extend ``last``, the last tokens of the prefixes of 1, 2, ... bytes, prefix by prefix to all of ``data``."""
        ending, apart, check = self._ending, self._apart, self.stay_apart
        size = min(len(last), self.longest)  # of the longest end so far that a token begins with, or more
        for stop in range(len(last) + 1, len(data) + 1):
            size += 1
            while (tokens := ending.get(data[stop - size : stop])) is None:
                size -= 1
            for length, token in tokens:
                if length == stop:
                    break
                before = last[stop - length - 1]
                fits = apart.get((before, token))
                if check(before, token) if fits is None else fits:
                    break
            last.append(token)
            yield token

    def ids(self, last: list[int]) -> list[int]:
        """The tokens of the longest prefix, walking back through the last tokens."""
        at, out = len(last), []
        while at:
            out.append(last[at - 1])
            at -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode(self, data: bytes) -> list[int]:
        """The ids of one piece."""
        last: list[int] = []
        for _ in self.grow(data, last):
            pass
        return self.ids(last)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class EncodedText:
    """A text that keeps its tokens while it changes: only what lies near an edit is encoded again."""

    def __init__(self, vocabulary: Vocabulary, text: str = ""):
        self.vocabulary = vocabulary
        self._pieces: list[str] = []
        self._last: list[list[int]] = []
        self.append(text)

    @property
    def text(self) -> str:
        return "".join(self._pieces)

    def ids(self) -> list[int]:
        return [i for last in self._last for i in self.vocabulary.ids(last)]

    def append(self, text: str) -> None:
        end = sum(map(len, self._pieces))
        self.replace(end, end, text)

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in place of the characters from ``start`` to before ``end``."""
        ends = list(accumulate(map(len, self._pieces)))
        first = bisect_left(ends, start - _LOOKAHEAD + 1)  # pieces before this one can't see the edit
        begin = ends[first - 1] if first else 0
        rest = "".join(self._pieces[first:])
        changed = rest[: start - begin] + text + rest[end - begin :]
        shift = len(text) - (end - start)
        old_starts = {at + shift: i for i, at in enumerate([0, *ends]) if at >= end}  # where old pieces begin now
        pieces, last, at, until = [], [], begin, len(self._pieces)
        while at - begin < len(changed):
            if at in old_starts and at >= start + len(text):
                until = old_starts[at]
                break
            piece = SPLIT.match(changed, at - begin)[0]
            near = first + len(pieces)
            old = (self._pieces[near], self._last[near]) if near < len(self._pieces) else ("", [])
            pieces.append(piece)
            last.append(self._changed(piece.encode(), old[0].encode(), old[1]))
            at += len(piece)
        self._pieces[first:until], self._last[first:until] = pieces, last

    def _changed(self, data: bytes, old: bytes, kept: list[int]) -> list[int]:
        """The last tokens of ``data`` from those of ``old``: the same up to the first byte that differs, and again
        behind the last one, once as many in a row agree as the longest token has bytes."""
        same = len(os.path.commonprefix([data, old]))
        tail = len(os.path.commonprefix([data[same:][::-1], old[same:][::-1]]))
        last, agree = kept[:same], 0
        for end, token in enumerate(self.vocabulary.grow(data, last), same + 1):
            at = end + len(old) - len(data)
            agree = agree + 1 if end > len(data) - tail and token == kept[at - 1] else 0
            if agree == self.vocabulary.longest:
                return last + kept[at:]
        return last


class _Encoder:
    """Encodes many texts at once, each different piece only once."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._words = Known(self._word, _CACHED_WORDS)

    def _word(self, word: str) -> bytes:
        pieces = SPLIT.findall(word)
        if len(pieces) != 1:
            return b"".join(map(self._words.__getitem__, pieces))
        return array("I", self.vocabulary.encode(word.encode())).tobytes()

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts behind each other, and where those of each text end."""
        parts, places, ends = cut_at_spaces(texts)
        return join_parts(list(map(self._words.__getitem__, parts)), places, ends, "<u4")


@cache
def _encoder(path: str) -> _Encoder:
    return _Encoder(Vocabulary.read(path))


def _vocabulary_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _as_binary(numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of 32-bit numbers, cut behind each of ``ends``."""
    offsets = pa.py_buffer(np.append(0, 4 * ends).astype("i4"))
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(numbers)])


def _decode(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    return pa.array([vocabulary.decode(np.frombuffer(i.as_buffer(), "<u4").tolist()) for i in ids], pa.binary())


def encoded(docs: DataFrame, vocabulary: str | None = None, decode: bool = False) -> DataFrame:
    """``doc_id`` and the token ids of each text, as ``ids``: little-endian unsigned 32-bit numbers.

    ``vocabulary`` is a file of base64 tokens and their ranks, by default ``byte_bpe_50k.tiktoken`` in the folder
    that the environment variable ``TOKENIZER_DIR`` names on the executors. Every row gives one row; NULL and empty
    texts have no ids, and the names of special tokens are plain text. With ``decode``, the column ``data`` of
    :func:`decoded` is added in the same pass.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(_vocabulary_path(vocabulary))
        for batch in text_slices(batches, _SLICE_BYTES):
            ids = _as_binary(*encoder.encode_all(batch.column("text")))
            columns = {"doc_id": batch.column("doc_id"), "ids": ids} | ({"data": _decode(encoder.vocabulary, ids)} if decode else {})
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary" + ", data binary" * decode)


def decoded(ids: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The rows of :func:`encoded` with ``data``, the bytes that the ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _encoder(_vocabulary_path(vocabulary)).vocabulary
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _decode(known, batch.column("ids"))], names=["doc_id", "ids", "data"])

    return ids.mapInArrow(run, "doc_id long, ids binary, data binary")
