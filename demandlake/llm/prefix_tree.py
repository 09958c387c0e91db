"""The tree of shared beginnings of conversations, with what storing each beginning once would save.

A node stands for a sequence of first turns; its members are the conversations that start with it. Sorted by their
turns, the members of a node lie side by side. Each task gets a range of this order and peels it: from the longest
conversations down, those that end at a depth join the nodes left of longer ones, then every node loses its last
turn and the rest is grouped anew. Only beginnings of a range's first and last conversation can have members
elsewhere: two paths a range, which are put together afterwards. So deep trees need no more jobs than flat ones,
and copies of one conversation spread over as many tasks as they fill.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.text import small_side, stored

_DIGEST = 16  # bytes that stand for a turn
_OUT_ROWS = 10_000

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODES = pa.schema(
    [("part", pa.int32()), ("key", pa.binary()), ("parent_key", pa.binary()), ("whole", pa.bool_())]
    + [(c, pa.int64()) for c in ("depth", "size", "conv_id", "parent_conv_id", *_COUNTS)]
    + [("ends", pa.string())]
)
_SCHEMA = (
    "part int, key binary, parent_key binary, whole boolean, depth long, size long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
)


@dataclass(slots=True)
class _Conversation:
    conv_id: int
    keys: list[bytes]  # a name for each of its beginnings, from the empty one to the whole
    sizes: list[int]  # of the last turn of each beginning

    @classmethod
    def read(cls, conv_id: int, path: bytes, sizes: list[int]) -> _Conversation:
        keys = [b""]
        for at in range(0, len(path), _DIGEST):
            keys.append(hashlib.blake2b(keys[-1] + path[at : at + _DIGEST], digest_size=_DIGEST).digest())
        return cls(conv_id, keys, [0, *sizes])


@dataclass(slots=True)
class _Node:
    member: _Conversation
    conv_id: int  # the smallest
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    parent: _Node | None = None

    def count(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = min(self.conv_id, conv_id)
        self.n_convs += n_convs

    def close(self, size: int) -> None:
        """Count the node itself, once all nodes below it are counted."""
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * size

    def adopt(self, child: _Node) -> None:
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved += child.saved


def _checksum(ends: Iterable[str]) -> str:
    """Of the parts of a comma-separated list of ids."""
    total, mark = hashlib.sha256(), ""
    for part in filter(None, ends):
        total.update((mark + part).encode())
        mark = ","
    return total.hexdigest()


def _peel(part: int, range_: list[_Conversation]) -> Iterator[tuple]:
    """The nodes of a range of sorted conversations.

    Nodes that may have members in other ranges are left open: they count the members here and all below their
    closed children, and list the conversations that end in them.
    """
    shared = {*range_[0].keys, *range_[-1].keys}
    ending = defaultdict(list)
    for conversation in range_:
        ending[len(conversation.keys) - 1].append(conversation)

    def row(node: _Node, depth: int) -> tuple:
        key, parent_key = node.member.keys[depth], node.member.keys[depth - 1] if depth else None
        ends, parent = ",".join(map(str, node.ends)), None
        if whole := key not in shared:
            ends = _checksum([ends])
        if depth and parent_key not in shared:
            parent_key, parent = None, node.parent.conv_id
        counts = node.n_convs, node.n_children, node.n_leaves, node.saved
        return part, key, parent_key, whole, depth, node.member.sizes[depth], node.conv_id, parent, *counts, ends

    left: dict[bytes, _Node] = {}
    children: list[_Node] = []
    for depth in range(max(ending), -1, -1):
        for member in ending[depth]:
            node = left.setdefault(member.keys[depth], _Node(member, member.conv_id))
            node.count(member.conv_id, 1)
            node.ends.append(member.conv_id)
        yield from (row(child, depth + 1) for child in children)  # only now their parents have all members
        children, left = list(left.values()), {}
        for node in children:
            if closed := node.member.keys[depth] not in shared:
                node.close(node.member.sizes[depth])
            if depth:
                node.parent = left.setdefault(node.member.keys[depth - 1], _Node(node.member, node.conv_id))
                node.parent.count(node.conv_id, node.n_convs)
                if closed:
                    node.parent.adopt(node)
    yield from (row(root, 0) for root in children)


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, _OUT_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), _NODES.types)], schema=_NODES)


def _peel_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    range_ = [_Conversation.read(*row) for b in batches for row in zip(*(c.to_pylist() for c in b.columns))]
    if range_:
        yield from _batches(_peel(TaskContext.get().partitionId(), range_))


def _join_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the parts of open nodes together, deepest first, each node's parts in the order of their ranges."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))

    def nodes() -> Iterator[tuple]:
        above: dict[bytes, _Node] = {}  # what the open nodes so far add to their parents
        for key, parts in groupby(rows, key=lambda row: row[1]):
            node, first = above.pop(key, None) or _Node(None, 0), None

            def ends() -> Iterator[str]:
                nonlocal first
                for row in parts:
                    if first is None:
                        first, node.conv_id = row, row[6]
                    node.count(row[6], row[8])
                    node.n_children += row[9]
                    node.n_leaves += row[10]
                    node.saved += row[11]
                    yield row[12]

            checksum = _checksum(ends())
            _, _, parent_key, _, depth, size, *_ = first
            node.close(size)
            if depth:
                above.setdefault(parent_key, _Node(None, 0)).adopt(node)
            counts = node.n_convs, node.n_children, node.n_leaves, node.saved
            yield 0, key, parent_key, True, depth, size, node.conv_id, None, *counts, checksum

    yield from _batches(nodes())


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct beginnings of conversations, one row each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may list further ``conv_id`` that
    have no turns. Turns are taken in order, NULL first and equal ones by a hash of role and text; NULL role and
    text count as empty. Rows without a ``conv_id`` belong to no conversation and are left out. No rows give no
    nodes.

    A node is named by its smallest member and its ``depth``. Columns: ``conv_id``, ``depth`` (turns),
    ``parent_conv_id`` (the parent's name; NULL for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes in its subtree), ``saved_tokens`` (summed over its subtree, the code points of each node's last
    text for all members but one) and ``ends_sha256`` (checksum of the comma-separated ids of the members that have
    no further turn). A subtree includes its top.

    A task holds a range of conversations as 16 bytes a turn; the texts themselves are read once and not shuffled.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * _DIGEST)
    turn = F.struct("turn", digest.alias("digest"), F.length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = ordered.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"))
    ranges = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    peeled = stored(ranges.mapInArrow(_peel_range, _SCHEMA), "conversation-tree")

    parts = peeled.where(~F.col("whole")).repartition(1).sortWithinPartitions(F.desc("depth"), "key", "part")
    joined = stored(parts.mapInArrow(_join_open, _SCHEMA), "conversation-tree-top")
    parents = small_side(joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent")))
    return (
        peeled.where("whole")
        .unionByName(joined)
        .join(parents, "parent_key", "left")
        .select("conv_id", "depth", F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id"), *_COUNTS, F.col("ends").alias("ends_sha256"))
    )
