"""The prefix trie of a set of conversations: which of them begin with the same turns.

A node is a distinct sequence of first turns, and its members are the conversations that
begin so.  Sorted by their turns, the members of a node stand next to each other:

* The sorted conversations are cut into ranges.  What the last conversation of a range and
  the first of the next have in common are the only nodes that reach beyond one range.
  These form the skeleton, a small trie that every task receives.
* Each range is swept once, holding only the nodes of the current conversation.  Nodes off
  the skeleton are finished there.
* A node of the skeleton gets partial figures from each range.  They are added up, first by
  node and then along the skeleton, in which a subtree is a run of consecutive numbers.

So a beginning that all conversations share costs no task more than others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from custpulse.llm.common import stored

_KEY = 32  # characters of a turn's key
_SWEPT = ("skeleton bigint, above bigint, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
          "n_children bigint, n_leaves bigint, saved bigint, size bigint, part bigint, ends array<bigint>")
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def turn_key(role: Column, text: Column) -> Column:
    """A digest that tells turns apart by role and text; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, _KEY)


def turn_size(text: Column) -> Column:
    """The UTF-8 bytes of a turn's text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


class _Node:
    """A node of the conversation being read, with what its closed children add up to."""

    __slots__ = ("skeleton", "size", "first", "convs", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, skeleton: int | None, size: int):
        self.skeleton, self.size = skeleton, size
        self.first, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.waiting = [], []


def _sweep(rows: Iterator[tuple], skeleton: dict[tuple[int, str], int], part: int) -> Iterator[list]:
    """The nodes of one range of sorted conversations (conv_id, path, sizes)."""
    stack, before = [_Node(0, 0)], ""

    def close() -> Iterator[list]:
        node, depth = stack.pop(), len(stack)
        parent = stack[-1] if stack else None
        if node.skeleton is None:
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * node.size
        row = [node.skeleton, None, node.first, depth, None, node.convs, node.children, node.leaves, node.saved,
               node.size, part, node.ends]
        for child in node.waiting:
            child[4] = node.first
            yield child
        if parent:
            parent.convs += node.convs
            parent.first = node.first if parent.first is None else min(parent.first, node.first)
        if node.skeleton is not None:
            yield row
            return
        parent.children += 1
        parent.leaves += node.leaves
        parent.saved += node.saved
        if parent.skeleton is None:
            parent.waiting.append(row)
        else:
            row[1] = parent.skeleton
            yield row

    for conv_id, path, sizes in rows:
        shared = len(commonprefix((before, path))) // _KEY
        while len(stack) > shared + 1:
            yield from close()
        for depth in range(shared, len(sizes)):
            above = stack[-1].skeleton
            known = None if above is None else skeleton.get((above, path[depth * _KEY:(depth + 1) * _KEY]))
            stack.append(_Node(known, sizes[depth]))
        node = stack[-1]
        node.convs += 1
        node.first = conv_id if node.first is None else min(node.first, conv_id)
        node.ends.append(conv_id)
        before = path
    while stack:
        yield from close()


def _skeleton(paths: list[str]) -> tuple[dict[tuple[int, str], int], list[list]]:
    """The trie of sorted paths: numbers by parent and turn, and a row per node.

    Numbers go up along the sorted paths, so a node's subtree ends where ``end`` says.
    """
    numbers, nodes = {}, [[0, None, 0, 0, 0]]  # number, parent, depth, children, end
    for path in paths:
        at = 0
        for depth in range(len(path) // _KEY):
            step = (at, path[depth * _KEY:(depth + 1) * _KEY])
            if step not in numbers:
                numbers[step] = len(nodes)
                nodes.append([len(nodes), at, depth + 1, 0, len(nodes)])
                nodes[at][3] += 1
            at = numbers[step]
    for node in reversed(nodes[1:]):
        nodes[node[1]][4] = max(nodes[node[1]][4], node[4])
    return numbers, nodes


class ConversationTrie(NamedTuple):
    """``nodes``: one row per node.  ``endings``: the conversations that end at a node, in
    ascending order, split into parts; a node without such conversations has no row."""

    nodes: DataFrame
    endings: DataFrame


def conversation_trie(turns: DataFrame) -> ConversationTrie:
    """The prefix trie of all conversations, from one row per turn.

    ``turns`` has conv_id, position, key (``turn_key``) and size (``turn_size``).  A row
    without position adds a conversation but no turn.  A node is known by its smallest
    member (conv_id) and its depth; parent_conv_id is the parent's smallest member.
    saved_tokens adds up, over the subtree, what members beyond the first repeat.

    Rows without conv_id are left out; turns at one position follow by key; other columns
    don't matter.  An empty table has no nodes.  A task holds one conversation at a time,
    without its texts.
    """
    spark = turns.sparkSession
    listed = F.array_sort(F.collect_list(F.when(F.col("position").isNotNull(), F.struct("position", "key", "size"))))
    paths = (turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(listed.alias("turns"))
             .select("conv_id", F.array_join("turns.key", "").alias("path"), F.col("turns.size").alias("sizes")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(paths.repartitionByRange(parts, "path", "conv_id").withColumn("part", F.spark_partition_id()), "paths")

    # One row per range.
    edges = ranged.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("part").collect()
    shared = [commonprefix((a.last, b.first)) for a, b in zip(edges, edges[1:])]
    numbers, nodes = _skeleton(shared)
    numbers = spark.sparkContext.broadcast(numbers)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("part", "conv_id", "path", "sizes"))))
        names = [field.split()[0] for field in _SWEPT.split(", ")]
        types = [pa.int64()] * (len(names) - 1) + [pa.list_(pa.int64())]

        def packed(found: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

        found = []
        for part, group in groupby(rows, lambda row: row[0]):
            for node in _sweep((row[1:] for row in group), numbers.value, part):
                found.append(node)
                if len(found) == 5_000:
                    yield packed(found)
                    found = []
        if found:
            yield packed(found)

    swept = stored(ranged.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "path", "conv_id")
                   .mapInArrow(sweep, _SWEPT), "trie-nodes")

    skeleton = spark.createDataFrame(nodes, "number bigint, above bigint, depth bigint, inner bigint, end bigint")
    sums = (swept.where("skeleton IS NOT NULL").groupBy(F.col("skeleton").alias("number"))
            .agg(F.min("conv_id").alias("conv_id"), F.max("size").alias("size"),
                 *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")])
            .join(skeleton, "number").withColumn("n_children", F.col("n_children") + F.col("inner"))
            .withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")))
            .withColumn("saved", F.col("saved") + (F.col("n_convs") - 1) * F.col("size")))
    # The skeleton is small: at most a conversation's turns for each range.
    upto = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = stored(sums.select("*", *[F.sum(c).over(upto).alias(f"upto_{c}") for c in ("n_leaves", "saved")]), "skeleton")
    ends = sums.select(F.col("number").alias("end"), F.col("upto_n_leaves").alias("a"), F.col("upto_saved").alias("b"))
    parents = sums.select(F.col("number").alias("above"), F.col("conv_id").alias("parent"))
    wide = (sums.join(ends, "end").join(parents, "above", "left")
            .select("conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
                    (F.col("a") - F.col("upto_n_leaves") + F.col("n_leaves")).alias("n_leaves"),
                    (F.col("b") - F.col("upto_saved") + F.col("saved")).alias("saved_tokens")))
    local = (swept.where("skeleton IS NULL").join(F.broadcast(parents), "above", "left")
             .select("conv_id", "depth", F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"), "n_convs",
                     "n_children", "n_leaves", F.col("saved").alias("saved_tokens")))

    members = F.broadcast(sums.select(F.col("number").alias("skeleton"), F.col("conv_id").alias("smallest")))
    endings = (swept.where(F.size("ends") > 0).join(members, "skeleton", "left")
               .select(F.coalesce("smallest", "conv_id").alias("conv_id"), "depth", "part", F.col("ends").alias("conv_ids")))
    return ConversationTrie(wide.unionByName(local), endings)


def ending_digests(endings: DataFrame) -> DataFrame:
    """SHA-256 of each node's ending conversations as comma-joined numbers, read part by part."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for conv_id, depth, listed in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "conv_ids"))):
                text = ",".join(map(str, listed)).encode()
                if node == (conv_id, depth):
                    state.update(b"," + text)
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (conv_id, depth), hashlib.sha256(text)
            yield packed(done)
        if node:
            yield packed([(*node, state.hexdigest())])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    return (endings.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
            .mapInArrow(digest, "conv_id bigint, depth bigint, ends_sha256 string"))


def node_digests(trie: ConversationTrie) -> DataFrame:
    """The trie's nodes with a digest of the conversations that end there (none: of an empty text)."""
    return (trie.nodes.join(ending_digests(trie.endings), ["conv_id", "depth"], "left")
            .select(*NODE_COLUMNS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
