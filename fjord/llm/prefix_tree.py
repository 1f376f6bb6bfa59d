"""The tree of all conversations' beginnings: which first turns conversations share.

Each distinct sequence of first turns is a node, named by a hash of these turns. Tasks insert
conversations into a z-fast trie of their own, whose nodes are the ends of conversations and the
places where they part. A hash table holds each node under one depth of its edge, the one that
the largest power of two divides; a binary search over such depths finds where a conversation
leaves the trie in logarithmic time. The edges are then expanded to one row for each depth, and
the tasks' tries are merged by grouping these rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjord.llm.scratch import Scratch

ROOT = b""
# Turns in a task's trie before it is handed on and a new one begun.
TRIE_TURNS = 200_000
# Conversation ids written together.
CHUNK = 50_000


def fattest(low: int, high: int) -> int:
    """The number above `low` and up to `high` that the largest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Node:
    """An edge of the trie and its lower end: the turns from `top` to `depth` of a conversation."""

    def __init__(self, path: list[bytes], chars: list[int], top: int, depth: int, parent: Node | None) -> None:
        self.path, self.chars, self.top, self.depth, self.parent = path, chars, top, depth, parent
        self.children: dict[bytes, Node] = {}
        self.members, self.row, self.conv_id = 0, None, None

    def add(self, members: int, row: int | None, conv_id: int | None) -> None:
        self.members += members
        self.row = min((x for x in (self.row, row) if x is not None), default=None)
        self.conv_id = min((x for x in (self.conv_id, conv_id) if x is not None), default=None)


class Trie:
    """Conversations given as the names of their nodes from depth 1 on."""

    def __init__(self) -> None:
        self.root = Node([], [], 0, 0, None)
        self.nodes, self.handles, self.turns = [self.root], {}, 0

    def exit_node(self, path: list[bytes]) -> Node:
        """The node on whose edge, or at whose end, the conversation leaves the trie."""
        found, low, high = self.root, 0, len(path)
        while low < high:
            middle = fattest(low, high)
            node = self.handles.get(path[middle - 1])
            if node is None:
                high = middle - 1
            elif node.depth <= len(path) and node.path[node.depth - 1] == path[node.depth - 1]:
                found, low = node, node.depth
            else:
                return node
        return found.children.get(path[found.depth], found) if found.depth < len(path) else found

    def _hang(self, node: Node) -> None:
        node.parent.children[node.path[node.top]] = node
        self.handles[node.path[fattest(node.top, node.depth) - 1]] = node

    def insert(self, path: list[bytes], chars: list[int], row: int, conv_id: int | None) -> None:
        node = self.exit_node(path)
        same, high = node.top, min(node.depth, len(path))
        while same < high:  # the last depth at which both are alike
            middle = (same + high + 1) // 2
            same, high = (middle, high) if node.path[middle - 1] == path[middle - 1] else (same, middle - 1)
        if same < node.depth:
            upper = Node(node.path, node.chars, node.top, same, node.parent)
            self.nodes.append(upper)
            self._hang(upper)
            node.top, node.parent = same, upper
            self._hang(node)
            node = upper
        if same < len(path):
            node = Node(path, chars, same, len(path), node)
            self.nodes.append(node)
            self._hang(node)
        node.add(1, row, conv_id)
        self.turns += len(path) + 1

    def expand(self) -> Iterator[tuple]:
        """One row for each depth of each edge: key, parent, depth, chars, n_convs, row, conv_id."""
        for node in sorted(self.nodes, key=lambda x: -x.depth):
            if node.parent:
                node.parent.add(node.members, node.row, node.conv_id)
            for depth in range(node.top + 1, node.depth + 1):
                parent = node.path[depth - 2] if depth > 1 else ROOT
                yield node.path[depth - 1], parent, depth, node.chars[depth - 1], node.members, node.row, node.conv_id
        yield ROOT, None, 0, 0, self.root.members, self.root.row, self.root.conv_id


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its turns, an array of role and text.

    turns: conv_id, turn, role, text. They are ordered by turn, a null one first, ties by role and
    text. A null role or text is empty. Repeated rows are turns of their own.
    """
    fields = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ordered = F.sort_array(F.collect_list(fields))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda x: F.struct(x["role"], x["text"])).alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """Names of each conversation's nodes from depth 1 on, and the length of the turns' texts."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, chars = [], []
            for turns in batch.column(1).to_pylist():
                path, key = [], ROOT
                for turn in turns or []:
                    role, text = (turn["role"] or "").encode(), (turn["text"] or "").encode()
                    key = blake2b(b"%b%d:%b%b" % (key, len(role), role, text), digest_size=16).digest()
                    path.append(key)
                paths.append(path)
                chars.append([len(turn["text"] or "") for turn in turns or []])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(paths, pa.list_(pa.binary())), pa.array(chars, pa.list_(pa.int64()))],
                names=["conv_id", "path", "chars"])

    return conversations.select(F.col("conv_id").cast("long"), "turns").mapInArrow(
        name, "conv_id long, path array<binary>, chars array<long>")


def _tries(paths: DataFrame) -> DataFrame:
    """Rows of the tasks' tries, for any part of the conversations."""
    names = ["key", "parent", "depth", "chars", "n_convs", "row", "conv_id"]
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 5]

    def rows(trie: Trie) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*trie.expand(), strict=True), kinds, strict=True)], names=names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie()
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                trie.insert(*row)
                if trie.turns >= TRIE_TURNS:
                    yield rows(trie)
                    trie = Trie()
        if trie.turns:
            yield rows(trie)

    return paths.select("path", "chars", "row", "conv_id").mapInArrow(
        build, "key binary, parent binary, depth long, chars long, n_convs long, row long, conv_id long")


def _digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids under each key, ascending and joined by commas: key, ends_sha256.

    Ids are written in runs by the tasks that sort them, so a key with very many of them is
    read as few rows, one after the other.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids = None, []

        def chunk() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"key": key, "first": ids[0], "last": ids[-1], "ids": ",".join(map(str, ids))}],
                pa.schema([("key", pa.binary()), ("first", pa.int64()), ("last", pa.int64()), ("ids", pa.string())]))

        for batch in batches:
            for own, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if ids and (own != key or len(ids) == CHUNK):
                    yield chunk()
                    ids = []
                key = own
                ids.append(conv_id)
        if ids:
            yield chunk()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for own, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own == key:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((key, state.hexdigest()))
                key, state = own, sha256(ids.encode())
            yield result(done)
        if state:
            yield result([(key, state.hexdigest())])

    def result(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.binary()),
                                           pa.array([x[1] for x in done], pa.string())], names=["key", "ends_sha256"])

    chunks = (ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
              .mapInArrow(write, "key binary, first long, last long, ids string"))
    return (chunks.repartition("key").sortWithinPartitions("key", "first", "last").select("key", "ids")
            .mapInArrow(digest, "key binary, ends_sha256 string"))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one at depth 0 on.

    conversations: conv_id (a whole number) and turns, an array of role and text; null turns are
    none, a null role or text is empty. Each row is a conversation, also if its id or all of it
    is repeated. Without rows there is no tree.

    Returns conv_id (the smallest of the conversations that begin so), depth, parent_conv_id,
    n_convs, n_children, n_leaves (nodes below without children, or the node itself), saved_tokens
    (characters of the node's and all lower nodes' last turns that need not be stored or
    computed again for each conversation after the first) and ends_sha256 (of the ids of those
    that end here; null ids are left out). conv_id and depth tell where a node's text stands.

    Sums over all nodes below one are taken without going through the tree level by level: each
    node belongs to its first conversation, which adds the sum of its nodes to those above them.
    """
    scratch = Scratch(conversations.sparkSession)
    # The row number is stored before it is used, so that a repeated task sees the same one.
    paths = scratch.table(_paths(conversations).withColumn("row", F.monotonically_increasing_id()), "paths")
    merged = scratch.table(_tries(paths).groupBy("key", "parent", "depth", "chars").agg(
        F.sum("n_convs").alias("n_convs"), F.min("row").alias("row"), F.min("conv_id").alias("conv_id")), "merged")
    children = merged.filter("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    upward = Window.partitionBy("row").orderBy(F.desc("depth"))
    nodes = scratch.table(
        merged.join(children, "key", "left").fillna(0, ["n_children"])
        .withColumns({"own_leaves": F.sum(F.when(F.col("n_children") == 0, 1).otherwise(0)).over(upward),
                      "own_saved": F.sum((F.col("n_convs") - 1) * F.col("chars")).over(upward)}), "nodes")

    firsts = nodes.groupBy("row").agg(F.min("depth").alias("above"), F.max("own_leaves").alias("leaves"),
                                      F.max("own_saved").alias("saved")).filter("above > 0")
    keys = F.slice(F.concat(F.array(F.lit(ROOT)), "path"), F.lit(1), F.col("above").cast("int"))
    below = paths.join(firsts, "row").select(F.explode(keys).alias("key"), "leaves", "saved").groupBy("key").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    last = F.coalesce(F.get("path", F.size("path") - 1), F.lit(ROOT))
    ends = _digest_ends(paths.filter("conv_id IS NOT NULL").select(last.alias("key"), "conv_id"))
    return (nodes.join(below, "key", "left").join(parents, "parent", "left").join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("own_leaves") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
        (F.col("own_saved") + F.coalesce("saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256")))
