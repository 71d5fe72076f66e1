"""A Merkle tree over a table: one root vouches for all rows, and each row gets a proof.

Every group of rows has a tree of its own, in which up to eight neighbours
become one node of the next level; the groups' roots are the leaves of a last
tree.  Nodes are appended in order.  An open subtree keeps the witnesses of
what lies below it, and each sibling that is completed later extends them.

Trees grow in parallel, in aligned blocks of 4096 leaves.  The root of a block
is appended to a tree of block roots like any other leaf, and its witness
continues those from inside the block.  Eight neighbouring leaves share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.common import staged
from tripwise.session import ship_by_value

ship_by_value(__name__)

#: Nodes that become one, and levels that grow in one task.
WIDTH = 8
LEVELS = 4
BLOCK = WIDTH**LEVELS
#: Characters of a digest.
DIGEST = 64

RUNS = "tree string, run long, nodes long, digests string, path array<struct<place:int,siblings:string>>, top string"


def digest(*values: Column) -> Column:
    """Lowercase SHA-256 over all values, each with its size in bytes before it, null as a dash."""
    sized = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*sized).cast("binary"), 256)


class _Frontier:
    """The open subtrees of a tree that grows by appending."""

    def __init__(self):
        self.open: list[list[tuple[str, list]]] = [[]]  # by level: digest and the witnesses below
        self.runs: list[tuple[list[str], list]] = []  # digests of neighbouring leaves, and their common witness

    def append(self, digest: str) -> None:
        self._add(0, digest, [])

    def _add(self, level: int, digest: str, witnesses: list) -> None:
        if level == len(self.open):
            self.open.append([])
        siblings = self.open[level]
        for _, earlier in siblings:
            for witness in earlier:
                witness[-1][1].append(digest)
        known = [d for d, _ in siblings]
        for witness in witnesses:
            witness.append((len(known), list(known)))
        siblings.append((digest, witnesses))
        if len(siblings) == WIDTH:
            self._close(level)

    def _close(self, level: int) -> None:
        nodes, self.open[level] = self.open[level], []
        digests = [d for d, _ in nodes]
        below = [witness for _, own in nodes for witness in own]
        if level == 0:
            below = [[]]
            self.runs.append((digests, below[0]))
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), below)

    def finish(self, levels: int) -> str:
        """Close what is open below the root, which lies ``levels`` above the leaves, and return it."""
        for level in range(levels):
            if self.open[level]:
                self._close(level)
        return self.open[levels][0][0]


def _height(nodes: int) -> int:
    levels = 0
    while WIDTH**levels < nodes and levels < LEVELS:
        levels += 1
    return levels


def _grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each block of nodes (tree, position, nodes, digest), which come in order."""
    names = ["tree", "run", "nodes", "digests", "path", "top"]
    path_type = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.string())]))

    def finished() -> pa.RecordBatch:
        tree, block, nodes = at
        levels = _height(nodes)
        alone = frontier.open[0][0][0] if not levels else None
        top = frontier.finish(levels)
        # the last step leads beside the root and has no place in the tree
        runs = [([alone], None)] if alone else [(d, [{"place": k, "siblings": "".join(s)} for k, s in w[: levels - 1]]) for d, w in frontier.runs]
        n, first = len(runs), block * (BLOCK // WIDTH)
        return pa.RecordBatch.from_arrays([
            pa.array([tree] * n), pa.array(range(first, first + n), pa.int64()), pa.array([nodes] * n, pa.int64()),
            pa.array(["".join(d) for d, _ in runs]), pa.array([w for _, w in runs], path_type), pa.array([top] * n)], names)

    at, frontier = None, _Frontier()
    for batch in batches:
        for tree, position, nodes, own in zip(*(batch[c].to_pylist() for c in ("tree", "position", "nodes", "digest"))):
            if (tree, position // BLOCK, nodes) != at:
                if at:
                    yield finished()
                at, frontier = (tree, position // BLOCK, nodes), _Frontier()
            frontier.append(own)
    if at:
        yield finished()


def _step(digests: Column, place: Column) -> Column:
    """The first step of a proof: the digests of a run without the one at ``place``."""
    place = place.cast("int")
    others = F.concat(digests.substr(F.lit(1), place * DIGEST), digests.substr((place + 1) * DIGEST + 1, F.lit(WIDTH * DIGEST)))
    return F.array(F.struct(place.alias("place"), others.alias("siblings")))


def _witnesses(nodes: DataFrame) -> DataFrame:
    """tree, run, digests, path and root for each run of neighbouring ``nodes`` (tree, position, nodes, digest).

    ``path`` leads from the run's node to the root; it is null in a tree of a single node.
    """
    block = F.floor(F.col("position") / BLOCK)
    dealt = nodes.select("tree", "position", "nodes", "digest").repartition("tree", block).sortWithinPartitions("tree", "position")
    runs = staged(dealt.mapInArrow(_grown, RUNS), "merkle-runs")
    per_block = BLOCK // WIDTH
    tops = runs.where((F.col("run") % per_block == 0) & (F.col("nodes") > BLOCK))
    tops = tops.select("tree", F.floor(F.col("run") / per_block).alias("position"), F.ceil(F.col("nodes") / BLOCK).alias("nodes"), F.col("top").alias("digest"))
    if tops.isEmpty():
        return runs.select("tree", "run", "digests", "path", F.col("top").alias("root"))
    above = _witnesses(tops).select("tree", F.col("run").alias("_above"), F.col("digests").alias("_digests"), F.col("path").alias("_path"), "root")
    block = F.floor(F.col("run") / per_block)
    joined = runs.withColumn("_above", F.floor(block / WIDTH)).join(above, ["tree", "_above"], "left")
    path = F.when(F.col("root").isNull(), F.col("path")).otherwise(F.concat("path", _step(F.col("_digests"), block % WIDTH), "_path"))
    return joined.select("tree", "run", "digests", path.alias("path"), F.coalesce("root", "top").alias("root"))


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``position`` in their ``tree``, from 0, and the number of its ``nodes``.

    A tree may hold most rows, so they are sorted in ranges, and only the sizes of the ranges are summed up.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = staged(ranged.withColumn("_row", F.monotonically_increasing_id()), "merkle-leaves").withColumn("_range", F.shiftright("_row", 33))
    sizes = ranged.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_size"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_size").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("tree", "_range", (before - F.col("_first")).alias("_shift"), F.sum("_size").over(tree).alias("nodes"))
    return ranged.join(sizes, ["tree", "_range"]).withColumn("position", F.col("_row") + F.col("_shift")).drop("_range", "_row", "_shift")


def _proofs(placed: DataFrame, runs: DataFrame) -> DataFrame:
    """``placed`` with the ``path`` from each node to the ``root`` of its tree, by the witnesses of their ``runs``."""
    joined = placed.withColumn("run", F.floor(F.col("position") / WIDTH)).join(runs.withColumnRenamed("path", "_path"), ["tree", "run"])
    path = F.when(F.col("_path").isNull(), F.array().cast("array<struct<place:int,siblings:string>>"))
    return joined.withColumn("path", path.otherwise(F.concat(_step(F.col("digests"), F.col("position") % WIDTH), "_path"))).drop("run", "digests", "_path", "nodes", "position")


def manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """``leaves`` with ``subroot`` (of their group), ``root`` (of all groups) and ``path``, the proof.

    ``leaves`` has a column ``leaf`` with a digest.  Within a group, leaves
    stand by ``order``, equal ones by their digest; groups stand by the bytes
    of their name, null first.  ``path`` has a step for each level up to the
    root: the siblings' digests, and how many of them stand to the left.  An
    empty table has no root.  Columns that begin with an underscore or are
    named like the added ones are not kept.
    """
    others = [c for c in leaves.columns if c[0] != "_" and c not in ("subroot", "root", "path")]
    kept = leaves.select(F.struct(*others).alias("row"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(order).alias("_order"), F.col("leaf").alias("digest"))
    placed = _placed(kept, "_order", "digest")
    runs = _witnesses(placed)
    groups = _placed(runs.where("run = 0").select(F.lit("").alias("tree"), F.col("tree").alias("_group"), F.col("root").alias("digest")), "_group")
    tops = _proofs(groups, _witnesses(groups)).select(F.col("_group").alias("tree"), F.col("path").alias("_path"), F.col("root").alias("_root"))
    joined = _proofs(placed, runs).join(tops, "tree")
    return joined.select("row.*", F.col("root").alias("subroot"), F.col("_root").alias("root"), F.concat("path", "_path").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    def parent(own: Column, step: Column) -> Column:
        left = step["place"] * DIGEST
        return F.sha2(F.concat(step["siblings"].substr(F.lit(1), left), own, step["siblings"].substr(left + 1, F.lit(WIDTH * DIGEST))).cast("binary"), 256)

    return F.aggregate(path, leaf, parent)


def siblings_digest(path: Column) -> Column:
    """One digest over all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: step["siblings"]), "").cast("binary"), 256)
