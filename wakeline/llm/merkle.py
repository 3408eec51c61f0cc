"""A Merkle manifest of a dataset: one hash that commits to every row, and a witness that proves each row's place.

Every group of rows (such as a source) has a hash tree over its leaves in
order, and the groups' roots have a tree above. Trees grow by appending. A new
node carries no witness yet; each time the siblings beside an open subtree are
complete, the witnesses of all its leaves are extended by them. Long groups are
cut into aligned blocks, which tasks grow on their own; the roots of the blocks
are then appended to the tree above like any other nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wakeline.sources.tables import stored

#: Children of a node.
ARITY = 3

WITNESS = "array<struct<before: string, after: string>>"


def leaf_hash(*columns: str | Column) -> Column:
    """SHA-256, in lower-case hexadecimal, of all ``columns``: ``-`` for NULL, else the UTF-8 length, ``:`` and the value.

    The lengths keep neighbouring values apart, so different rows have
    different inputs. Numbers are written in decimal.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _parent(children: Iterable[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


class GrowingTree:
    """A tree that takes one leaf after another and extends the witnesses of those before.

    ``witnesses[i]`` holds, level by level, the hashes before and after leaf
    ``i``'s ancestor within its run of siblings, as far as these are complete.
    """

    def __init__(self):
        self.witnesses: list[list[tuple[str, str]]] = []
        #: Per level, the roots of complete subtrees that wait for siblings, each with its first leaf.
        self.open: list[list[tuple[str, int]]] = [[]]

    def append(self, leaf: str) -> None:
        self.open[0].append((leaf, len(self.witnesses)))
        self.witnesses.append([])
        level = 0
        while len(self.open[level]) == ARITY:
            self._join(level, len(self.witnesses))
            level += 1

    def _join(self, level: int, end: int) -> None:
        """Turns the siblings waiting at ``level`` into one node of the next."""
        siblings, self.open[level] = self.open[level], []
        hashes = [node for node, _ in siblings]
        edges = [*(first for _, first in siblings), end]
        for i, (low, high) in enumerate(zip(edges, edges[1:])):
            beside = "".join(hashes[:i]), "".join(hashes[i + 1 :])
            for witness in self.witnesses[low:high]:
                witness.append(beside)
        if level + 1 == len(self.open):
            self.open.append([])
        self.open[level + 1].append((_parent(hashes), edges[0]))

    def close(self, levels: int | None = None) -> str:
        """Joins what is left and returns the root, ``levels`` above the leaves or as soon as one node remains."""
        level = 0
        while level < levels if levels is not None else sum(map(len, self.open)) > 1:
            if self.open[level]:
                self._join(level, len(self.witnesses))
            level += 1
        return next(nodes[0][0] for nodes in reversed(self.open) if nodes)


def _grown(rows: Iterable[dict], levels: int) -> tuple[GrowingTree, str]:
    """The tree of one block, ``levels`` high; only a group's single block may be lower."""
    tree, single = GrowingTree(), True
    for row in rows:
        tree.append(row["node"])
        single = row["n"] <= ARITY**levels
    return tree, tree.close(None if single else levels)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _block_roots(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """One node per block, for the tree above."""
    blocks = groupby(_rows(batches), key=lambda row: (row["tree"], row["block"], row["n"]))
    roots = (
        {"tree": tree, "place": block, "n": -(-n // ARITY**levels), "node": _grown(rows, levels)[1]}
        for (tree, block, n), rows in blocks
    )
    while part := list(islice(roots, 1000)):
        yield pa.RecordBatch.from_pylist(part)


def _witness_array(witnesses: list[list[tuple[str, str]]]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, witnesses)]).astype(np.int32)
    pairs = [pair for witness in witnesses for pair in witness]
    sides = [pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)]
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(sides, names=["before", "after"]))


def _witnessed(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """Every node with its witness within the block, extended by that of the block's root, which comes first."""
    first = next(batches, None)
    if first is None:
        return
    for _, rows in groupby(_rows(chain([first], batches)), key=lambda row: (row["tree"], row["block"])):
        above = next(rows)
        nodes = list(rows)
        tree, _ = _grown(nodes, levels)
        upper = [(step["before"], step["after"]) for step in above["witness"]]
        columns = {field.name: pa.array([node[field.name] for node in nodes], field.type) for field in first.schema}
        columns |= {name: pa.array([above[name]] * len(nodes), pa.string()) for name in ("subroot", "root")}
        columns["witness"] = _witness_array([witness + upper for witness in tree.witnesses])
        yield pa.RecordBatch.from_pydict(columns)


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _with_witnesses(nodes: DataFrame, levels: int, above_roots: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Adds each node's ``witness``, its tree's root as ``subroot``, and the ``root`` of all.

    ``nodes`` has ``tree``, ``place`` from 0 on, ``n`` (the tree's nodes),
    ``node`` and ``entry``. ``above_roots`` does the same for the trees' roots.
    """
    blocks = nodes.withColumn("block", F.expr(f"place div {ARITY**levels}"))
    hashes = _in_blocks(blocks.drop("entry")).mapInArrow(
        partial(_block_roots, levels=levels), "tree string, place long, n long, node string"
    )
    roots = stored(hashes.withColumn("entry", F.lit(None).cast("string")), "block-roots")
    settled = roots.filter(F.col("n") > 1).isEmpty()
    above = above_roots(roots) if settled else _with_witnesses(roots, levels, above_roots)
    heads = above.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "witness", "subroot", "root")
    joined = _in_blocks(blocks.unionByName(heads, allowMissingColumns=True))
    return joined.mapInArrow(partial(_witnessed, levels=levels), joined.schema).drop("block")


def _tree_of_roots(subroots: DataFrame, levels: int) -> DataFrame:
    """The tree above all groups, whose leaves are their roots by name."""
    named = subroots.select(F.lit("").alias("tree"), "node", F.col("tree").alias("entry"))
    top = _with_witnesses(_numbered(named, ["entry"]), levels, lambda root: root.select(
        "*", F.array().cast(WITNESS).alias("witness"), F.col("node").alias("subroot"), F.col("node").alias("root")
    ))
    return top.select(F.col("entry").alias("tree"), F.lit(0).alias("place"), "witness", F.col("node").alias("subroot"), "root")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's ``place`` in its ``tree`` by ``order`` and the tree's size ``n``, without one task per tree."""
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("at", 33)
    pieces = placed.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    whole = Window.partitionBy("tree")
    before = F.sum("size").over(whole.orderBy("part")) - F.col("size")
    shifts = pieces.select(
        F.col("tree").alias("own_tree"), F.col("part").alias("own_part"),
        (before - F.col("first")).alias("shift"), F.sum("size").over(whole).alias("n"),
    )
    found = placed.join(shifts, (F.col("tree") == F.col("own_tree")) & (part == F.col("own_part")))
    return found.select("tree", (F.col("at") + F.col("shift")).alias("place"), "n", "node", "entry")


def build_manifest(leaves: DataFrame, block_levels: int = 8) -> DataFrame:
    """Witnesses and roots for rows with ``source``, ``doc_id`` and ``leaf``, the row's hash.

    A source's leaves are ordered by ``doc_id`` (NULL first), then hash. While
    several nodes remain, every ``ARITY`` consecutive ones, the last run perhaps
    fewer, become the hash of their hexadecimal text. The roots of all sources,
    by name (bytewise, NULL first), form the tree above in the same way.

    Returns the input row as the struct ``entry``, so give only columns that
    are needed; its source's ``subroot``, the ``root`` of all, and ``witness``:
    level by level up to the root, the siblings ``before`` and ``after``.
    Repeated rows each have a place of their own; an empty table gives an empty
    result. A task grows blocks of ``ARITY ** block_levels`` leaves, which doesn't
    change the result.
    """
    # NULL sorts before every name, and an equal sign marks those that aren't.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col("leaf").alias("node"), "doc_id", F.struct("*").alias("entry"))
    placed = _numbered(stored(rows, "leaves"), ["doc_id", "node"])
    return _with_witnesses(placed, block_levels, partial(_tree_of_roots, levels=block_levels)).select("entry", "subroot", "root", "witness")


def fold(leaf: str | Column, witness: str | Column) -> Column:
    """The root that ``leaf`` and its witness lead to; equal to the manifest's root only for an unchanged row."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, start, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def describe_proofs(manifest: DataFrame, received: str) -> DataFrame:
    """Checks the rows as they were received against the manifest.

    ``received`` names the field of ``entry`` that holds the hash of the row as
    received. Adds ``proof_sha256``, a digest of all siblings from the leaf up,
    each level from left to right; ``folded_root``, what the received row and the
    witness lead to; and whether that is the root (``verified``).
    """
    siblings = F.array_join(F.transform("witness", lambda beside: F.concat(beside["before"], beside["after"])), "")
    return manifest.select(
        "entry.doc_id", "entry.leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.col("entry")[received], "witness").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
