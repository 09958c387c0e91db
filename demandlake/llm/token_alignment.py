"""Where the tokens of two tokenizers cover the same text, and which of their ids belong together in a corpus.

Both tokenizers cut one byte string, so an alignment is a merge of two sorted lists: the places where tokens of A
end, and those where tokens of B end. Places in both lists close a group; each different place closes one overlap of
an A and a B token. The merge runs over many documents at once. A binary search on its diagonals cuts it into pieces
of equal work, whatever the lengths of the documents, and each piece finds its overlaps by itself. Groups that
reach over the border of two pieces are put together by counting the groups closed before each piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.text import Known, cut_at_spaces, join_parts, small_side, stored, text_slices
from demandlake.llm.tokens import Encoder

PIECE = 1 << 16  # ends in a piece
_HELD_BYTES = 4 << 20  # of texts aligned at once
_B_BITS = 32


def split_merge(a_ends: np.ndarray, b_ends: np.ndarray, piece: int = PIECE) -> list[tuple[slice, slice]]:
    """Cut the merge of two sorted lists into pieces of ``piece`` elements, or one more to keep equal ends together.

    Every diagonal ``i + j = d`` of the merge crosses its path once: at the least ``i`` for which the next end of A
    comes after the ``d - i``-th of B.
    """
    total = len(a_ends) + len(b_ends)
    diagonals = np.arange(piece, total, piece)
    low, high = np.maximum(diagonals - len(b_ends), 0), np.minimum(diagonals, len(a_ends))
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) // 2, 0)
        later = a_ends[middle] > b_ends[np.where(open_, diagonals - middle - 1, 0)]
        high, low = np.where(open_ & later, middle, high), np.where(open_ & ~later, middle + 1, low)
    next_b = diagonals - low
    next_b += (low > 0) & (a_ends[low - 1] == b_ends[np.minimum(next_b, len(b_ends) - 1)])
    i = [0, *low.tolist(), len(a_ends)]
    j = [0, *np.minimum(next_b, len(b_ends)).tolist(), len(b_ends)]
    return [(slice(*a), slice(*b)) for a, b in zip(zip(i, i[1:]), zip(j, j[1:]))]


@dataclass
class Alignment:
    a: np.ndarray  # of each overlap, the place of its A token
    b: np.ndarray  # and of its B token
    a_groups: np.ndarray  # the group of each A token, from 0
    b_groups: np.ndarray


def align(a_ends: np.ndarray, b_ends: np.ndarray, piece: int = PIECE) -> Alignment:
    """Overlaps and groups of two tokenizations of one byte string, from the ends of their tokens."""
    parts, closed = [], 0
    for a, b in split_merge(a_ends, b_ends, piece):
        ends_a, ends_b = a_ends[a], b_ends[b]
        over_a = b.start + np.searchsorted(ends_b, ends_a)  # the B token that covers the last byte of each A token
        over_b = a.start + np.searchsorted(ends_a, ends_b)
        shared = ends_a[b_ends[over_a] == ends_a]
        alone = a_ends[over_b] != ends_b  # the end of both tokens of an overlap counts once
        parts.append(
            (
                np.concatenate([np.arange(a.start, a.stop), over_b[alone]]),
                np.concatenate([over_a, np.arange(b.start, b.stop)[alone]]),
                closed + np.searchsorted(shared, ends_a),
                closed + np.searchsorted(shared, ends_b),
            )
        )
        closed += len(shared)
    return Alignment(*(np.concatenate(p) for p in zip(*parts)))


class _Tokenizers:
    """Both tokenizers' ids of a text behind a space, and the bytes of every token."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor

        self._a, self._b = Encoder(byte_level, special_tokens=False, cached_words=100_000), SentencePieceProcessor(model_file=pieces)
        self.a_tokens = self._a.token_bytes()
        names = map(self._b.id_to_piece, range(self._b.get_piece_size()))
        self.b_tokens = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(names)]
        self._words = Known(self._encode, 225_000)

    def _encode(self, text: str) -> tuple[bytes, bytes] | None:
        """The ids of a text that starts with a space, as 16-bit numbers; None if they don't stand for its bytes."""
        if not text:
            return b"", b""
        a, b = self._a.encode(text), np.array(self._b.encode(text[1:]), "<u2")
        data = text.encode()
        same = b"".join([self.b_tokens[i] for i in b.tolist()]) == data == b"".join([self.a_tokens[i] for i in np.frombuffer(a, "<u2").tolist()])
        return (a, b.tobytes()) if same else None

    def encode_all(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Of both tokenizers, the ids of the texts behind each other and where those of each text end."""
        spaced = pc.if_else(pc.equal(texts.fill_null(""), ""), "", pc.binary_join_element_wise("", texts, " "))
        words, places, ends = cut_at_spaces(spaced)  # pieces hold spaces only at their start, so B can be cut there too
        parts = [self._words[w] for w in words]
        wrong = np.append(0, np.cumsum(np.array([p is None for p in parts])[places]))[np.append(0, ends)]
        places[np.repeat(np.diff(wrong) > 0, np.diff(ends, prepend=0))] = len(parts)
        kinds = zip(*(p or (b"", b"") for p in [*parts, None]))
        return [join_parts(list(kind), places, ends, "<u2") for kind in kinds]


@cache
def _tokenizers(byte_level: str, pieces: str) -> _Tokenizers:
    return _Tokenizers(byte_level, pieces)


class _Notation:
    """Writes groups as text: ids with commas between them, ``|`` between A and B and ``;`` between groups."""

    def __init__(self, size: int):
        self._text = np.array([f"{i}{mark}" for i in range(size) for mark in ",|;"], "S")
        self._length = np.char.str_len(self._text)

    def write(self, a: np.ndarray, b: np.ndarray, found: Alignment, ends: np.ndarray) -> list[str]:
        """The groups of each text, given where its tokens of both kinds end in the whole."""
        a_in, b_in = np.bincount(found.a_groups), np.bincount(found.b_groups)
        coded = np.empty(len(a) + len(b), "i4")
        coded[np.arange(len(a)) + (np.cumsum(b_in) - b_in)[found.a_groups]] = 3 * a + np.append(np.diff(found.a_groups), 1)
        coded[np.arange(len(b)) + np.cumsum(a_in)[found.b_groups]] = 3 * b + 2 * np.append(np.diff(found.b_groups), 1)
        text = self._text[coded].view("u1")
        data = text[text != 0].tobytes()
        stops = np.append(0, np.cumsum(self._length[coded]))[ends].tolist()
        return [data[start : max(start, stop - 1)].decode() for start, stop in zip([0, *stops], stops)]


_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"


def aligned(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Both tokenizations of every text, group by group, and the ids that overlap.

    ``byte_level`` is the file of a byte-level tokenizer (A) and ``pieces`` that of a sentence-piece model (B), by
    default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that the environment variable
    ``TOKENIZER_DIR`` names on the executors. Both encode the text behind one space; names of special tokens are
    plain text. Texts that are NULL or empty, or whose tokens stand for other bytes than theirs, have no tokens.

    Columns: ``doc_id``, ``n_a``, ``n_b`` and ``n_groups``; ``groups``, such as ``1,2|7;3|8,9``; ``pairs``, the
    different pairs of overlapping ids, as ``a << 32 | b``, and ``times``, how often each of them overlaps.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        both = _tokenizers(byte_level or os.path.join(folder, "byte_bpe_50k.json"), pieces or os.path.join(folder, "piece_bpe_32k.model"))
        a_sizes, b_sizes = (np.array(list(map(len, t))) for t in (both.a_tokens, both.b_tokens))
        notation = _Notation(max(len(a_sizes), len(b_sizes)))

        for batch in text_slices(batches, _HELD_BYTES):
            (a, a_ends), (b, b_ends) = both.encode_all(batch.column("text"))
            a, b = a.astype("i4"), b.astype("i4")
            n_a, n_b = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
            if len(a):
                found = align(np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b]))
            else:
                found = Alignment(*[np.zeros(0, "i8")] * 4)
            groups = np.append(0, found.a_groups + 1)[np.append(0, a_ends)]
            text = np.repeat(np.arange(len(n_a)), n_a)[found.a]
            pairs = a[found.a].astype("i8") << _B_BITS | b[found.b]
            order = np.lexsort((pairs, text))
            text, pairs = text[order], pairs[order]
            first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(pairs, prepend=-1) != 0))
            offsets = np.searchsorted(text[first], np.arange(len(n_a) + 1)).astype("i4")
            times = np.diff(first, append=len(order)).astype("i4")
            columns = [batch.column("doc_id"), n_a.astype("i8"), n_b.astype("i8"), np.diff(groups), notation.write(a, b, found, a_ends + b_ends)]
            lists = [pa.ListArray.from_arrays(offsets, values) for values in (pairs[first], times)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns] + lists, names=["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    return docs.select("doc_id", "text").mapInArrow(run, _SCHEMA)


def link_counts(pairs: DataFrame) -> DataFrame:
    """For every pair of ids that overlap in some text: ``n_docs``, the rows of ``pairs`` that hold it, and ``best``,
    whether no other B id overlaps the A id in more."""
    counts = stored(pairs.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n_docs")), "link-counts")
    a = F.shiftright("pair", _B_BITS).alias("a")
    most = counts.groupBy(a).agg(F.max("n_docs").alias("most"))
    return counts.select("pair", a, "n_docs").join(most, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def alignment_report(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of each text align, and how usual its links are in the whole corpus.

    A link is an overlap of an A and a B token. Columns: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links with the B id that most documents link to the A id, ties included), ``count_sum`` (summed over
    links, the documents that have a link of the same ids) and ``groups_sha256`` (of ``groups``, see
    :func:`aligned`; empty without tokens). Every row gives one row.
    """
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    found = aligned(docs, byte_level, pieces).select(F.monotonically_increasing_id().alias("_row"), "*", checksum).drop("groups")
    found = stored(found, "alignments")
    counts = small_side(stored(link_counts(found), "link-best"))
    links = found.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("_link")).select("_row", "_link.pairs", "_link.times")
    usual = links.join(counts, F.col("pairs") == F.col("pair")).groupBy("_row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
    )
    sums = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return found.drop("pairs", "times").join(usual, "_row", "left").select("doc_id", "n_a", "n_b", "n_groups", *sums, "groups_sha256")
