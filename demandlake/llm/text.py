"""Column expressions for splitting text, and gapless numbering of rows, shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.sources.fs import join, new_run_folder

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def space_words(text: Column) -> Column:
    """The runs of characters other than space and the control characters tab to carriage return; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \t-\r]+"), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared area and read it back, so that later steps
    neither repeat its work nor depend on the executors that did it."""
    path = join(new_run_folder(df.sparkSession, purpose), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """A stored table, marked to be sent whole to all tasks of a join if it has at most ``limit`` rows."""
    return F.broadcast(table) if table.count() <= limit else table


def number_rows(df: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in ``order``.

    Rows are dealt out by ranges of (group, order), so a group that holds most of the table is numbered by
    many tasks: each range numbers its own rows, and the counts of the ranges before it are added.
    """
    dealt = stored(df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "numbered")
    counts = dealt.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col(group).alias("_group"), F.col("_range").alias("_r"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy(group, "_range").orderBy(*order)
    numbered = dealt.withColumn("_n", F.row_number().over(inside) - 1)
    return (
        numbered.join(starts, numbered[group].eqNullSafe(starts["_group"]) & (numbered["_range"] == starts["_r"]))
        .withColumn(name, (F.col("_start") + F.col("_n")).cast("long"))
        .drop("_range", "_n", "_group", "_r", "_start")
    )


#: White space, and the nothing between two spaces.
_BLANK = {"", *(chr(c) for c in range(0x3001) if chr(c).isspace())}


def cut_at_spaces(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The parts of texts that byte-level tokenizers encode by themselves, each different one only once.

    Such tokenizers start anew at a space between two marks that are not white space. A text with a space before
    other white space or at its end is one part. Returns the different parts, the number of the part at every place,
    and where the places of each text end. NULL is an empty text.
    """
    split = pc.split_pattern(texts.fill_null(""), " ")
    coded = split.flatten().dictionary_encode()
    words, places = pc.binary_join_element_wise("", coded.dictionary, " ").to_pylist(), coded.indices.to_numpy()
    first, ends = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py(), split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
    blank = np.array([w[1:2] in _BLANK for w in words], "i8")[places]
    blank[first] = 0
    whole = np.add.reduceat(blank, first) > 0 if len(first) else first > 0
    starts = [texts[i].as_py() if w else words[p][1:] for i, (w, p) in enumerate(zip(whole.tolist(), places[first].tolist()))]
    places = places.copy()
    places[first] = len(words) + np.arange(len(first))
    kept = ~np.repeat(whole, ends - first)
    kept[first] = True
    return words + starts, places[kept], np.append(0, np.cumsum(kept))[ends]


def join_parts(parts: list[bytes], places: np.ndarray, ends: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of type ``kind`` in ``parts``, put together as :func:`cut_at_spaces` took them apart, and where
    those of each text end."""
    numbers = np.frombuffer(b"".join(parts), kind)
    sizes = np.fromiter(map(len, parts), "i4", len(parts)) // np.dtype(kind).itemsize
    starts, sizes = (np.cumsum(sizes, dtype="i4") - sizes)[places], sizes[places]
    stops = np.cumsum(sizes, dtype="i4")
    found = numbers[np.repeat(starts - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0, dtype="i4")]
    return found, np.append(0, stops)[ends]


def text_slices(batches: Iterable[pa.RecordBatch], size: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices whose ``text`` has about ``size`` bytes, or more in a single row."""
    for batch in batches:
        lengths = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        slice_ = np.cumsum(lengths, dtype="i8") // size
        cuts = [0, *(np.flatnonzero(np.diff(slice_)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


class Known(dict):
    """Results of a function by argument. Once there are ``limit``, it starts anew; those of long texts aren't kept."""

    def __init__(self, function: Callable[[str], Any], limit: int):
        super().__init__()
        self._function = function
        self._limit = limit

    def __missing__(self, argument: str) -> Any:
        found = self._function(argument)
        if len(argument) <= 100:
            if len(self) >= self._limit:
                self.clear()
            self[argument] = found
        return found
