"""The tree of all beginnings that conversations share.

Conversations are paths of turns. Sorted by path, all that begin alike stand together, so a range
of the sorted paths can finish almost every node of the tree by itself. Only nodes on the paths at
which ranges are split can reach into several ranges. These few, the skeleton, are known to every
task. Each range adds up its share of them, and the shares are then put together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firegrid.llm.storage import stored

#: Bytes that stand for a turn in a path.
KEY = 16
WORD = r"[^\x20\x09-\x0D]+"
#: Ids of conversations that end at one skeleton node are passed on in texts of this many ids.
ENDS = 50_000

NUMBERS = "n_convs long, n_children long, n_leaves long, saved_tokens long"
#: What a range of paths returns: finished nodes, whose parent is another finished node or number
#: ``above`` of the skeleton, and shares of skeleton nodes, which have a number ``node`` themselves.
FOUND = f"conv_id long, depth long, parent_conv_id long, {NUMBERS}, ends_sha256 string, above int, node int, words long, part long, ends string"


class Skeleton:
    """The tree of some paths. Nodes are numbered from the root, 0, each after its parent."""

    def __init__(self, paths: list[bytes]):
        self.below: dict[tuple[int, bytes], int] = {}
        self.above, self.depths = [-1], [0]
        for path in paths:
            node = 0
            for at in range(0, len(path), KEY):
                step = node, path[at:at + KEY]
                if step not in self.below:
                    self.below[step] = len(self.above)
                    self.above.append(node)
                    self.depths.append(self.depths[node] + 1)
                node = self.below[step]


class Node:
    """A node of the tree while paths through it still come."""

    __slots__ = ("number", "words", "least", "convs", "children", "leaves", "saved", "ends", "waiting", "hash")

    def __init__(self, number: int | None, words: int):
        self.number, self.words, self.least = number, words, None
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends, self.waiting, self.hash = [], [], None

    def add(self, least: int | None, convs: int, leaves: int, saved: int) -> None:
        if least is not None:
            self.least = least if self.least is None else min(self.least, least)
        self.convs += convs
        self.leaves += leaves
        self.saved += saved

    def end(self, conv_id: int) -> None:
        """A conversation ends here; these come in the order of their ids."""
        self.add(conv_id, 1, 0, 0)
        self.ends.append(str(conv_id))

    def finish(self) -> None:
        self.leaves += not self.children
        self.saved += (self.convs - 1) * self.words


def finished_nodes(rows: Iterator[tuple[int, int, bytes, list[int]]], skeleton: Skeleton) -> Iterator[tuple]:
    """Rows of ``FOUND`` for sorted paths, given as range, conversation, path and words of each turn."""
    part, before = 0, None

    def share(node: Node, depth: int) -> tuple:
        nonlocal part
        part += 1
        ends, node.ends = ",".join(node.ends), []
        return (node.least, depth, None, node.convs, node.children, node.leaves, node.saved, None, None, node.number, node.words, (before << 33) + part, ends)

    def close(stack: list[Node]) -> Iterator[tuple]:
        depth, node = len(stack) - 1, stack.pop()
        if node.number is not None:
            yield share(node, depth)
        else:
            node.finish()
            above = stack[-1]
            above.children += 1
            above.add(node.least, node.convs, node.leaves, node.saved)
            row = (node.convs, node.children, node.leaves, node.saved, sha256(",".join(node.ends).encode()).hexdigest())
            # A child's row waits for the smallest conversation of its parent, unless that is in the skeleton.
            if above.number is None:
                above.waiting.append((node.least, depth, row))
            else:
                yield (node.least, depth, None, *row, above.number, None, None, None, None)
        for least, below, row in node.waiting:
            yield (least, below, node.least, *row, None, None, None, None, None)

    stack = []
    for piece, conv_id, path, words in rows:
        if piece != before:
            while stack:
                yield from close(stack)
            before, last, stack = piece, b"", [Node(0, 0)]
        same = 0
        while same < min(len(last), len(path)) and last[same:same + KEY] == path[same:same + KEY]:
            same += KEY
        while len(stack) > same // KEY + 1:
            yield from close(stack)
        for at in range(same, len(path), KEY):
            above = stack[-1].number
            stack.append(Node(None if above is None else skeleton.below.get((above, path[at:at + KEY])), words[at // KEY]))
        stack[-1].end(conv_id)
        if stack[-1].number is not None and len(stack[-1].ends) >= ENDS:
            yield share(stack[-1], len(path) // KEY)
            stack[-1] = Node(stack[-1].number, stack[-1].words)
        last = path
    while stack:
        yield from close(stack)


def joined_shares(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row for each skeleton node from its shares, sorted by node and part."""
    node = digest = None
    for number, least, convs, children, leaves, saved, words, ends in rows:
        if node is None or number != node.number:
            if node:
                yield node.number, node.least, node.convs, node.children, node.leaves, node.saved, node.words, digest.hexdigest()
            node, digest, first = Node(number, 0), sha256(), True
        node.words = max(node.words, words)
        node.children += children
        node.add(least, convs, leaves, saved)
        if ends:
            digest.update((ends if first else "," + ends).encode())
            first = False
    if node:
        yield node.number, node.least, node.convs, node.children, node.leaves, node.saved, node.words, digest.hexdigest()


def batches_of(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*batch), schema)], schema=schema)
            batch = []
    if batch:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*batch), schema)], schema=schema)


def arrow_schema(text: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (column.split() for column in text.split(", "))])


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id`` with its ``path``, a key for each turn, and the number of ``words`` of each turn."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("key"),
                    F.regexp_count(text, F.lit(WORD)).alias("words"))
    said = turns.where("conv_id is not null").select("conv_id", turn.alias("said"))
    if conversations is not None:
        said = said.union(conversations.where("conv_id is not null").select("conv_id", F.lit(None)))
    return said.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said")).select(
        "conv_id", F.unhex(F.array_join(F.transform("said", lambda t: t["key"]), "")).alias("path"),
        F.transform("said", lambda t: t["words"]).alias("words"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are equal if role and text
    are. ``conversations`` may list ids of conversations that have no turns. Returns ``conv_id``,
    the smallest conversation that begins so, ``depth`` in turns, ``parent_conv_id``, that of the
    beginning without the last turn, ``n_convs`` that begin so, ``n_children`` longer by one turn,
    ``n_leaves`` below or at this node that nothing continues, ``saved_tokens``, the words of turns
    at or below it that needn't be processed again, and ``ends_sha256`` of the sorted ids of
    conversations that end here.

    The skeleton has one path for each range, and the driver puts its nodes together. A
    conversation is a row of some 20 bytes a turn. The number of equal conversations isn't
    limited: they spread over ranges by their ids.

    Odd input: null roles and texts are empty. Turns without a number come first, and turns that
    share one follow each other by role and a digest of the text; repeated rows are turns of their own. Rows
    without a ``conv_id`` are no conversation. Without any, the result is empty. Other columns are ignored.
    """
    order = ["path", "conv_id"]
    ranged = stored(conversation_paths(turns, conversations).repartitionByRange(*order)
                    .withColumn("piece", F.spark_partition_id()), "conversation-paths")
    splits = ranged.groupBy("piece").agg(F.min(F.struct(*order)).alias("first")).select("first.path").collect()
    skeleton = Skeleton([bytes(row["path"]) for row in splits])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(finished_nodes(rows_of(batches), skeleton), arrow_schema(FOUND))

    found = stored(ranged.select("piece", "conv_id", "path", "words").repartition("piece").sortWithinPartitions("piece", *order)
                   .mapInArrow(finish, FOUND), "conversation-nodes")
    top = skeleton_rows(found, skeleton)
    spark, numbers = turns.sparkSession, [column.split()[0] for column in NUMBERS.split(", ")]
    top_table = spark.createDataFrame(top, f"number int, conv_id long, depth long, parent_conv_id long, {NUMBERS}, ends_sha256 string")
    above = F.broadcast(top_table.select(F.col("number").alias("above"), F.col("conv_id").alias("above_id")))
    columns = ["conv_id", "depth", "parent_conv_id", *numbers, "ends_sha256"]
    rest = found.where("node is null").join(above, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_id"))
    return rest.select(*columns).union(top_table.select(*columns))


def skeleton_rows(found: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """The finished nodes of the skeleton, put together from the shares in ``found``."""
    schema = f"node int, conv_id long, {NUMBERS}, words long, ends_sha256 string"

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(joined_shares(row[:8] for row in rows_of(batches)), arrow_schema(schema))

    shares = found.where("node is not null").select(
        "node", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "words", "ends", "part")
    nodes = {row["node"]: row for row in shares.repartition("node").sortWithinPartitions("node", "part").mapInArrow(join, schema).collect()}
    whole = {}
    for number in sorted(nodes, reverse=True):  # children before their parents
        row = nodes[number]
        node = whole.setdefault(number, Node(number, 0))
        node.words = row["words"]
        node.children += row["n_children"]
        node.add(row["conv_id"], row["n_convs"], row["n_leaves"], row["saved_tokens"])
        node.finish()
        if number:
            above = whole.setdefault(skeleton.above[number], Node(skeleton.above[number], 0))
            above.children += 1
            above.add(node.least, node.convs, node.leaves, node.saved)
    return [(number, node.least, skeleton.depths[number], whole[skeleton.above[number]].least if number else None,
             node.convs, node.children, node.leaves, node.saved, nodes[number]["ends_sha256"]) for number, node in whole.items()]
