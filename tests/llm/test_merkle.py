"""The manifest against a tree built level by level, and proofs of changed rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from wakeline.llm.merkle import GrowingTree, build_manifest, describe_proofs, leaf_hash


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_witnesses_grow_with_every_append():
    for size in range(1, 40):
        leaves = [digest(str(i)) for i in range(size)]
        tree = GrowingTree()
        for leaf in leaves:
            tree.append(leaf)
        root = tree.close()
        assert root == root_of(leaves)
        for leaf, witness in zip(leaves, tree.witnesses):
            for before, after in witness:
                leaf = digest(before + leaf + after)
            assert leaf == root


@pytest.mark.parametrize("block_levels", [1, 2, 8])
def test_manifest_of_uneven_sources(spark, block_levels):
    sizes = {None: 1, "": 2, "b": 3, "a": 80, "é": 10, "c": 28}
    rows = [(s, i, f"{s}-{i}", i) for s, n in sizes.items() for i in range(n)] + [("c", None, "odd", 0), ("c", 5, "c-5", 0)]
    leaves = spark.createDataFrame(rows, "source string, doc_id long, text string, root long").repartition(7).withColumn(
        "leaf", F.sha2("text", 256)
    )
    changed = F.when(F.col("doc_id") == 3, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf"))
    checked = describe_proofs(build_manifest(leaves.withColumn("received", changed), block_levels), "received").collect()
    subroots = []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r for r in rows if r[0] == source), key=lambda r: (r[1] is not None, r[1], digest(r[2])))
        subroots.append(root_of([digest(r[2]) for r in own]))
    assert len(checked) == len(rows)
    assert {r["root"] for r in checked} == {root_of(subroots)} and {r["subroot"] for r in checked} == set(subroots)
    assert all(r["verified"] == (r["doc_id"] != 3) for r in checked)


def test_leaf_hash_marks_nulls_and_lengths(spark):
    row = spark.createDataFrame([(12, None, "é")], "a long, b string, c string").select(leaf_hash("a", "b", "c").alias("h")).first()
    assert row["h"] == digest("2:12-2:é")


def test_empty_table(spark):
    leaves = spark.createDataFrame([], "source string, doc_id long, leaf string")
    assert build_manifest(leaves).count() == 0
