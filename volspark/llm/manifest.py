"""Merkle manifest of a table: digests that prove which rows were published, and in which version.

The rows of a group, in order of their id, are the leaves of a tree in which every run of eight
nodes has one parent; the groups' roots are the leaves of a last tree above them.  Trees are
persistent: an edited row makes a version of its own that copies only the nodes between its
leaf and the root and shares all others.

The work is cut into aligned blocks of ``RUN ** HEIGHT`` leaves.  A block's nodes depend on nothing
outside it, so blocks are built side by side, whatever the size of a group; their roots are
the leaves of the next, far smaller stage.  Versions then go the other way: each block gets
the path above it once and continues it for every leaf.

Defined results: a null field counts as "-", so it differs from an empty text.  Rows with null
ids come first.  Repeated rows are leaves of their own, side by side.  Rows of a null group are
a group like any other, the first.  Columns that are not named as fields play no part.  An
empty table has no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volspark.llm.frames import saved
from volspark.operators.splits import with_global_position

RUN = 8
HEIGHT = 4


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 over all fields, each as its length in bytes, a colon and its text, or "-" if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def parent(nodes: str) -> str:
    """Digest of a run's joined digests."""
    return hashlib.sha256(nodes.encode()).hexdigest()


def climb(nodes: list[str], count: int, height: int) -> list[list[str]]:
    """Levels of one block from its ``nodes`` up; ``count`` is how many nodes the whole tree has at their level."""
    levels = [nodes]
    while count > 1 and len(levels) <= height:
        below = levels[-1]
        levels.append([parent("".join(below[i:i + RUN])) for i in range(0, len(below), RUN)])
        count = -(-count // RUN)
    return levels


def siblings(levels: list[list[str]], place: int) -> list[str]:
    """For each level of a block, the joined digests left and right of the path from the node at ``place``."""
    path = []
    for level in levels[:-1]:
        first = place - place % RUN
        path += ["".join(level[first:place]), "".join(level[place + 1:first + RUN])]
        place //= RUN
    return path


def copied_nodes(leaf: str, proof: list[str]) -> list[str]:
    """The nodes that a version with this leaf has for itself, from its parent to the root."""
    nodes = [leaf]
    for left, right in zip(proof[::2], proof[1::2]):
        nodes.append(parent(left + nodes[-1] + right))
    return nodes[1:] or nodes


def _stages(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Blocks of ``nodes`` (tree, place, count, node), then blocks of those blocks' roots, until each tree has one."""
    @F.pandas_udf("string")
    def block_root(digests: pd.Series, count: pd.Series) -> pd.Series:
        return pd.Series([climb(list(d), n, height)[-1][0] for d, n in zip(digests, count)], dtype=object)

    stages, span = [], RUN ** height
    while True:
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / span).alias("block")).agg(
            F.max("count").alias("count"),
            F.transform(F.array_sort(F.collect_list(F.struct("place", "node"))), lambda x: x.node).alias("nodes"))
        blocks = saved(blocks.withColumn("block_root", block_root("nodes.digest", "count")), "manifest-blocks")
        stages.append(blocks)
        if (blocks.agg(F.max("count")).first()[0] or 0) <= span:
            return stages
        nodes = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("count") / span).alias("count"),
                              F.struct(F.col("block_root").alias("digest")).alias("node"))


def _below(batches: Iterator[pa.RecordBatch], names: tuple[str, ...], height: int,
           versions: bool) -> Iterator[pa.RecordBatch]:
    """One row per node of each block: the block's columns, its place, and its path to the root."""
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1)
            nodes = block["nodes"].flatten()
            digests = nodes.field("digest").to_pylist()
            levels, above = climb(digests, block["count"][0].as_py(), height), block["proof"][0].as_py()
            proofs = [siblings(levels, k) + above for k in range(len(digests))]
            repeated = pa.array([0] * len(digests))
            columns = {"node": nodes, "proof": pa.array(proofs, pa.list_(pa.string())),
                       "place": pa.array(range(len(digests)), pa.int64())}
            if versions:
                edited = nodes.field("edited").to_pylist()
                copies = [copied_nodes(e, p) for e, p in zip(edited, proofs)]
                columns["version"] = pa.array(copies, pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [columns[c] if c in columns else block[c].take(repeated) for c in names], names=list(names))


def _paths(stages: list[DataFrame], above: DataFrame, height: int, versions: bool = False) -> DataFrame:
    """From the paths above each tree's root down to every node of the first stage.

    ``above`` has tree, place, proof and columns that all nodes of the tree inherit.
    """
    inherited = [c for c in above.columns if c not in ("tree", "place", "proof")]
    for stage in reversed(stages):
        last = versions and stage is stages[0]
        upper = above.select(F.col("tree").alias("upper_tree"), F.col("place").alias("upper_place"), "proof", *inherited)
        joined = stage.join(upper, F.col("tree").eqNullSafe(F.col("upper_tree")) & (F.col("block") == F.col("upper_place")))
        rows = joined.select("tree", "block", "count", "nodes", "proof", *inherited)
        fields = [rows.schema[c] for c in ("tree", "block", "proof", *inherited)]
        fields += [T.StructField("place", T.LongType()), T.StructField("node", rows.schema["nodes"].dataType.elementType)]
        fields += [T.StructField("version", T.ArrayType(T.StringType()))] * last
        schema = T.StructType(fields)

        def below(batches, last=last, names=tuple(schema.names)):
            return _below(batches, names, height, last)

        above = rows.mapInArrow(below, schema).withColumn("place", F.col("block") * RUN ** height + F.col("place")).drop("block")
    return above


def build_manifest(rows: DataFrame, fields: list[str], id_col: str = "doc_id", group_col: str = "lang",
                   edits: dict[str, Column] | None = None, height: int = HEIGHT) -> DataFrame:
    """Every row's leaf, its group's root, the root of all, its proof and its version.

    ``edits`` are fields as another copy of the table has them.  Columns of the result: ``id``, ``group``,
    ``leaf``, ``subroot``, ``root``; ``proof``: for each level from the leaf up, the joined digests left and
    right of its path; ``version``: the nodes that the edited row's version has for itself, from the leaf's
    parent to the version's root (without edits they are the tree's own).  One task handles ``8 ** height`` leaves.
    """
    edited = [(edits or {}).get(f, F.col(f"`{f}`")) for f in fields]
    leaves = saved(rows.select(
        F.col(f"`{group_col}`").alias("tree"), F.col(f"`{id_col}`").alias("id"),
        leaf_digest(*(F.col(f"`{f}`") for f in fields)).alias("digest"), leaf_digest(*edited).alias("edited")),
        "manifest-leaves").withColumn("tie", F.monotonically_increasing_id())
    order = [F.asc_nulls_first(c) for c in ("tree", "id", "digest", "tie")]
    placed = with_global_position(leaves, order).withColumnRenamed("position", "place")
    trees = saved(placed.groupBy(F.col("tree").alias("of")).agg(
        F.min("place").alias("start"), F.count(F.lit(1)).alias("count")), "manifest-trees")
    nodes = placed.join(trees, F.col("tree").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("place") - F.col("start")).alias("place"), "count", F.struct("digest", "edited", "id").alias("node"))
    stages = _stages(nodes, height)

    groups = stages[-1].select(F.col("tree").alias("group"), F.col("block_root").alias("digest"))
    ranked = with_global_position(groups, [F.asc_nulls_first("group")]).withColumnRenamed("position", "place")
    upper = _stages(ranked.select(F.lit(0).alias("tree"), "place", F.lit(trees.count()).cast("long").alias("count"),
                                  F.struct("digest", "group").alias("node")), height)
    top = upper[-1].select("tree", F.col("block").alias("place"), F.col("block_root").alias("root"),
                           F.array().cast("array<string>").alias("proof"))
    above = _paths(upper, top, height).select(
        F.col("node.group").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("node.digest").alias("subroot"),
        "root", "proof")
    return _paths(stages, saved(above, "manifest-groups"), height, versions=True).select(
        F.col("node.id").alias("id"), F.col("tree").alias("group"), F.col("node.digest").alias("leaf"),
        "subroot", "root", "proof", "version")
