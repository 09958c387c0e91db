"""Cut a collection into shards of near equal size with a k-d tree over document metadata.

The tree splits all documents at a weighted median of the dimension in which they spread most, then each
half again, until the leaves reach the target size. Documents of similar language and length meet in a
shard. Medians come from weighted histograms that Spark gathers, so the driver sees only a few thousand
counts per node, never documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.llm.text import number_rows, stored

BINS = 4096
#: A group of equal texts above this share of a shard is placed first and whole; the tree fills the rest.
HEAVY_SHARE = 0.02


def _fraction(salt: int) -> Column:
    """Between 0 and 1, equal for equal texts: spreads documents that tie in a dimension."""
    return F.pmod(F.xxhash64("text_key", F.lit(salt)), F.lit(1 << 30)) / float(1 << 30)


def _dimensions() -> dict[str, Column]:
    """Coordinates between 0 and 1."""
    language = F.pmod(F.crc32(F.col("lang").cast("binary")), F.lit(64))
    return {
        "length": (F.floor(F.log2(F.col("size")) * 16) + _fraction(1)) / 1024,
        "language": (language + _fraction(2)) / 64,
    }


@dataclass
class _Node:
    """Shards ``first`` to ``last - 1`` and the bytes that the tree still has to put there."""

    first: int
    last: int
    where: Column
    dimension: str = ""
    low: float = 0.0
    width: float = 1.0
    wanted: float = 0.0


def _place_heavy(heavy: list, target: float, shards: int) -> tuple[dict[int, list[int]], list[float]]:
    """Shards of each heavy text, largest first to the emptiest shard, and the room left in each shard.
    A text with more bytes than a shard holds is spread over several."""
    room, places = [target] * shards, {}
    for row in heavy:
        parts = int(row["bytes"] // (target * 1.001)) + 1
        places[row["text_key"]] = sorted(range(shards), key=lambda s: -room[s])[:parts]
        for s in places[row["text_key"]]:
            room[s] -= row["bytes"] / parts
    return places, room


def _histogram(points: DataFrame, nodes: list[_Node], names: list[str]) -> dict[tuple[int, str], list[tuple[int, int]]]:
    """Bytes in each of ``BINS`` bins between a node's bounds, per node and dimension, in one pass."""
    node = F.coalesce(*[F.when(n.where, i) for i, n in enumerate(nodes)])
    found = []
    for name in names:
        used = [(i, n) for i, n in enumerate(nodes) if n.dimension in ("", name)]
        low = F.coalesce(*[F.when(F.col("node") == i, F.lit(n.low)) for i, n in used], F.lit(2.0))
        width = F.coalesce(*[F.when(F.col("node") == i, F.lit(n.width)) for i, n in used], F.lit(1.0))
        found.append(F.struct(F.lit(name).alias("name"), F.floor((F.col(name) - low) / width * BINS).cast("int").alias("bin")))
    rows = (
        points.select("size", *names, node.alias("node"))
        .where("node is not null")
        .select("node", "size", F.explode(F.array(*found)).alias("at"))
        .where(f"at.bin >= 0 and at.bin < {BINS}")
        .groupBy("node", "at.name", "at.bin")
        .agg(F.sum("size").alias("bytes"))
        .collect()
    )
    out: dict[tuple[int, str], list[tuple[int, int]]] = {}
    for r in sorted(rows, key=lambda r: r["bin"]):
        out.setdefault((r["node"], r["name"]), []).append((r["bin"], r["bytes"]))
    return out


def _reach(bins: list[tuple[int, int]], wanted: float) -> tuple[int, float]:
    """The bin in which the running total passes ``wanted``, and what is wanted of that bin."""
    total = 0.0
    for at, size in bins:
        if total + size > wanted:
            return at, wanted - total
        total += size
    return bins[-1][0] + 1, 0.0


def _spread(bins: list[tuple[int, int]]) -> int:
    """Bins between the weighted tenth and ninetieth percentile."""
    total = sum(size for _, size in bins)
    return _reach(bins, 0.9 * total)[0] - _reach(bins, 0.1 * total)[0]


def _split_tree(points: DataFrame, room: list[float]) -> Column:
    """An expression for the shard of each of ``points``: leaves take bytes in proportion to ``room``."""
    names = list(_dimensions())
    nodes, leaves = [_Node(0, len(room), F.lit(True))], []
    while nodes:
        leaves += [n for n in nodes if n.last - n.first == 1]
        nodes = [_Node(n.first, n.last, n.where) for n in nodes if n.last - n.first > 1]
        if not nodes:
            break
        coarse = _histogram(points, nodes, names)
        for i, n in enumerate(nodes):
            own = {d: coarse[i, d] for d in names if (i, d) in coarse}
            if not own:
                continue
            n.dimension = max(own, key=lambda d: _spread(own[d]))
            middle = (n.first + n.last) // 2
            left, right = (sum(max(r, 0.0) for r in room[a:b]) for a, b in ((n.first, middle), (middle, n.last)))
            total = sum(size for _, size in own[n.dimension])
            at, n.wanted = _reach(own[n.dimension], total * left / (left + right) if left + right else total / 2)
            n.low, n.width = at / BINS, 1 / BINS
        fine = _histogram(points, nodes, names)
        halves = []
        for i, n in enumerate(nodes):
            at = _reach(fine[i, n.dimension], n.wanted)[0] if (i, n.dimension) in fine else 0
            left = F.col(n.dimension or names[0]) < F.lit(n.low + n.width * at / BINS)
            middle = (n.first + n.last) // 2
            halves += [_Node(n.first, middle, n.where & left), _Node(middle, n.last, n.where & ~left)]
        nodes = halves
    return F.coalesce(*[F.when(n.where, n.first) for n in leaves])


def _one_language_each(rows: DataFrame) -> DataFrame:
    """Give copies of a text that are marked with different languages the first of these."""
    marks = rows.groupBy("text_key").agg(F.min("lang").alias("_first"), F.max("lang").alias("_last"))
    varied = marks.where("_first < _last").select(F.col("text_key").alias("_key"), "_first")
    same = rows.join(varied, rows["text_key"] == varied["_key"], "left")
    return same.withColumn("lang", F.coalesce("_first", "lang")).drop("_key", "_first")


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards of near equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``, ``shard`` and ``slot``,
    the row's gapless position in its shard. Equal texts stay together unless they alone overfill a shard.
    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored. A NULL text counts as
    empty, a NULL language as a language of its own; repeated rows each get a place; no rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
        F.coalesce("lang", F.lit("")).alias("lang"),
    )
    rows = stored(_one_language_each(stored(rows, "documents")).withColumns(_dimensions()), "points")
    total = rows.agg(F.sum("size")).first()[0] or 0
    target = total / shards
    heavy = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    heavy = heavy.where((F.col("bytes") > HEAVY_SHARE * target) & (F.col("n") > 1)).orderBy(F.desc("bytes"), "text_key").collect()
    places, room = _place_heavy(heavy, target, shards)
    if places:
        table = docs.sparkSession.createDataFrame([(k, v) for k, v in places.items()], "_key long, _places array<int>")
        rows = rows.join(F.broadcast(table), rows["text_key"] == table["_key"], "left").drop("_key")
    else:
        rows = rows.withColumn("_places", F.lit(None).cast("array<int>"))
    leaf = _split_tree(rows.where("_places is null"), room)
    part = F.pmod(F.xxhash64("doc_id"), F.size("_places")).cast("int")
    placed = rows.select("doc_id", "size", "text_crc32", F.coalesce(F.get("_places", part), leaf).cast("int").alias("shard"))
    return number_rows(placed, "shard", ["doc_id", "text_crc32"], "slot")
