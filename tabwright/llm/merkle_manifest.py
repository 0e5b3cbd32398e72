"""A manifest of a table: one digest for every row, and a witness that ties it to a single root.

Rows are the leaves of one Merkle tree per group, in ascending key order; the
roots of these trees are the leaves of a last tree over the groups. A node is the SHA-256
digest of up to ``FAN`` consecutive nodes below it. A row's witness lists the nodes
beside its path to the root, so anyone who holds the root can check that row alone.

Trees grow by appending. A worker appends the leaves of one aligned block in
order; each leaf carries the part of its witness that is known so far, and the part grows
whenever a subtree above it is completed. The roots of the blocks are appended to the next,
shorter round in the same way, so no task ever sees more than one block.

Nulls in any column count (as ``-``, apart from the text ``-``). A null group or
key comes first. Rows that repeat a key are all leaves, ordered by their digests. An
empty table gives an empty manifest. Other columns of the table play no part.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tabwright.session import ship_package, work_path

#: Nodes that a node of the next level covers.
FAN = 8
#: Levels that one task closes: a block holds FAN ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 4

WITNESS = "array<struct<before:string,after:string>>"
Steps = tuple[tuple[str, str], ...]


def leaf_digest(*columns: Column | str) -> Column:
    """The digest of a row: every value with its length in bytes before it, so that no two rows look alike."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values)), 256)


def fold(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf and its witness lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def witness_text(witness: Column | str) -> Column:
    """All digests of a witness in one text, from the leaf's level up and from left to right."""
    return F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), "")


class OpenTree:
    """A tree that takes nodes one by one and remembers only what is not complete yet."""

    def __init__(self, levels: int, fan: int = FAN):
        self.levels, self.fan = levels, fan
        self.open: list[list[tuple[str, list[Steps]]]] = [[] for _ in range(levels + 1)]

    def append(self, node: str) -> None:
        self._put(0, node, [()])

    def _put(self, level: int, node: str, witnesses: list[Steps]) -> None:
        self.open[level].append((node, witnesses))
        if level < self.levels and len(self.open[level]) == self.fan:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Join the open nodes of a level; each is a sibling to the witnesses of the others."""
        run, self.open[level] = self.open[level], []
        nodes = [node for node, _ in run]
        longer = []
        for i, (_, witnesses) in enumerate(run):
            step = ("".join(nodes[:i]), "".join(nodes[i + 1:]))
            longer += [(*w, step) for w in witnesses]
        self._put(level + 1, sha256("".join(nodes).encode()).hexdigest(), longer)

    def close(self) -> tuple[str, list[Steps]]:
        """The root, and the witness of every appended node in order."""
        for level in range(self.levels):
            if self.open[level]:
                self._complete(level)
        return self.open[self.levels][0]


def levels_of(nodes: int, fan: int = FAN) -> int:
    levels = 0
    while fan ** levels < nodes:
        levels += 1
    return levels


def _close_block(table: pa.Table, fan: int, most: int) -> tuple[str, list[Steps]]:
    tree = OpenTree(min(most, levels_of(table.column("size")[0].as_py(), fan)), fan)
    for node in table.column("node").to_pylist():
        tree.append(node)
    return tree.close()


def _stored(df: DataFrame) -> DataFrame:
    path = work_path(df.sparkSession, "manifest")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _place(nodes: DataFrame) -> DataFrame:
    """Add each node's place in its tree, from 0, and the size of the tree."""
    order = ["tree", "key", "node"]
    copy = F.monotonically_increasing_id()  # deals out rows that are equal in everything
    sorted_nodes = _stored(nodes.withColumn("copy", copy).repartitionByRange(*order, "copy").sortWithinPartitions(*order)
                           .drop("copy").withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    runs = sorted_nodes.groupBy(F.col("tree").alias("of"), part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("of")
    runs = runs.select("of", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                       F.sum("n").over(tree).alias("size"))
    return (sorted_nodes.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (part == F.col("part")))
            .withColumn("place", F.col("at") + F.col("shift")).drop("of", "part", "shift", "at"))


def _grow(nodes: DataFrame, fan: int, levels: int) -> list[DataFrame]:
    """The nodes, then the roots of their blocks, and so on until each tree has one node left."""
    block, kind = fan ** levels, nodes.schema["tree"].dataType.simpleString()

    def close(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        left = -(-table.column("size")[0].as_py() // block)
        return pa.table({"tree": table.column("tree")[:1], "place": pa.array([key[1].as_py()], pa.int64()),
                         "size": pa.array([left], pa.int64()), "node": [_close_block(table, fan, levels)[0]]})

    rounds, widest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while len(rounds) == 1 or widest > 1:
        numbered = rounds[-1].select("tree", "place", "size", "node", F.floor(F.col("place") / block).alias("block"))
        rounds.append(_stored(numbered.groupBy("tree", "block").applyInArrow(close, f"tree {kind}, place long, size long, node string")))
        widest = -(-widest // block)
    return rounds


def _extend(nodes: DataFrame, above: DataFrame, fan: int, levels: int) -> DataFrame:
    """Give every node its witness: the part inside its block, then that of the block's root."""
    block = fan ** levels
    added = above.schema["witness"].dataType

    def join(table: pa.Table, root: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        rest = tuple((s["before"], s["after"]) for s in root.column("witness")[0].as_py())
        witnesses = [w + rest for w in _close_block(table, fan, levels)[1]]
        steps = [s for w in witnesses for s in w]
        steps = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], ["before", "after"])
        ends = [0]
        for w in witnesses:
            ends.append(ends[-1] + len(w))
        table = table.drop_columns("block").append_column("witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))
        for name in ("subroot", "root"):
            table = table.append_column(name, pa.array(root.column(name).to_pylist() * len(table), pa.string()))
        return table

    schema = nodes.limit(0).withColumns({"witness": F.lit(None).cast(added), "subroot": F.lit(""), "root": F.lit("")}).schema
    numbered = nodes.withColumn("block", F.floor(F.col("place") / block))
    return numbered.groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(join, schema)


def _witnesses(rounds: list[DataFrame], top: DataFrame, fan: int, levels: int) -> DataFrame:
    for nodes in reversed(rounds[:-1]):
        top = _extend(nodes, top, fan, levels)
    return top


def build_manifest(docs: DataFrame, columns: list[str], *, key: str = "doc_id", group: str = "lang",
                   extra: Column | None = None, fan: int = FAN, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row per row of ``docs``: group and key, ``leaf`` (the digest of ``columns``), ``witness``, ``subroot`` and ``root``.

    ``witness`` has a step for each level: the nodes before and after the path,
    as joined hexadecimal digests. ``extra`` is a column to carry along under that name.
    """
    ship_package(docs.sparkSession)
    leaves = docs.select(F.col(group).alias("tree"), F.col(key).alias("key"), leaf_digest(*columns).alias("node"),
                         *([] if extra is None else [extra.alias("extra")]))
    rounds = _grow(_place(_stored(leaves)), fan, block_levels)
    groups = _grow(_place(rounds[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "node")), fan, block_levels)
    end = groups[-1].select("tree", "place", F.array().cast(WITNESS).alias("witness"), F.col("node").alias("subroot"),
                            F.col("node").alias("root"))
    tops = _witnesses(groups, end, fan, block_levels).select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("place"),
                                                             "witness", F.col("node").alias("subroot"), "root")
    return (_witnesses(rounds, tops, fan, block_levels).drop("place", "size")
            .withColumnsRenamed({"tree": group, "key": key, "node": "leaf"}))
